"""Parsers for raw input lines.

Each returns one row per line: ``line_id``, ``line``, a ``status`` that is 'ok' or the first failed validation
check, and the typed fields, which are only meaningful for 'ok' lines. A malformed line never affects other lines.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    least,
    lit,
    md5,
    min_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    split,
    transform,
    trim,
    when,
)

from minespark.functions.numbers import DECIMAL_NUMBER
from minespark.functions.ratings import is_in_star_range
from minespark.operators.skew import skew_join

OK = "ok"
SURVEY_HEADER = "Respondent"

# One RFC 4180 field, including any text after its closing quote. Possessive quantifiers keep matching linear and
# avoid stack overflows on long answers.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'"{_QUOTED}"[^,]*+|[^",][^,]*+|'
_INTEGER = r"\A[+-]?[0-9]++\z"
_PLAIN_DECIMAL = r"\A[0-9]++(?:\.[0-9]++)?\z"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Maps each user field to its target type and allowed JSON types.
_USER_FIELDS = {
    "review_count": ("bigint", "VOID|BIGINT"),
    "useful": ("bigint", "VOID|BIGINT"),
    "average_stars": ("double", "VOID|BIGINT|DECIMAL|DOUBLE"),
}
_LARGEST_USER_VALUE = 1e19


def parse_survey_lines(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse CSV lines into one column per entry in ``column_names``, with the names lowercased.

    Statuses: blank, malformed (unclosed quote or wrong number of fields), header.
    """
    terminated_line = concat("line", lit(","))
    # Each match must start where the previous one ended, so matching stops at the first malformed field.
    split_df = lines.withColumn(
        "_raw", regexp_extract_all(terminated_line, lit(rf"\G({_CSV_FIELD}),"))
    )
    is_well_formed = (size("_raw") == len(column_names)) & (
        array_join("_raw", ",") == col("line")
    )
    split_df = split_df.withColumn(
        "_fields", when(is_well_formed, transform("_raw", _unquote))
    )
    fields = col("_fields")
    status = _status(
        blank=_is_blank(), malformed=fields.isNull(), header=fields[0] == SURVEY_HEADER
    )
    columns = (
        fields[position].alias(name.lower())
        for position, name in enumerate(column_names)
    )
    return split_df.select("line_id", "line", status, *columns)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user_id,business_id,stars`` lines from multiple files, each with its own header row.

    Statuses: blank, header, short, no_id, bad_stars.
    """
    headers = lines.groupBy("file_name").agg(min_by("line", "line_id").alias("_header"))
    user, business, stars = _leading_fields(3)
    rating = when(stars.rlike(_PLAIN_DECIMAL), stars.try_cast("double"))
    status = _status(
        blank=_is_blank(),
        header=col("line") == col("_header"),
        short=stars.isNull(),
        no_id=(user == "") | (business == ""),
        bad_stars=~is_in_star_range(rating),
    )
    return _split(skew_join(lines, headers, "file_name"), 3).select(
        "line_id",
        "line",
        status,
        user.alias("user_id"),
        business.alias("business_id"),
        rating.alias("stars"),
    )


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """Parse ``review_id,word`` lines. Statuses: blank, short, bad_id, no_word."""
    raw_id, word = _leading_fields(2)
    review_id = when(raw_id.rlike(_INTEGER), raw_id.try_cast("bigint"))
    status = _status(
        blank=_is_blank(),
        short=word.isNull(),
        bad_id=review_id.isNull(),
        no_word=word == "",
    )
    return _split(lines, 2).select(
        "line_id", "line", status, review_id.alias("review_id"), word.alias("word")
    )


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON user records, keeping the id and three top-level fields.

    Statuses: malformed (not exactly one JSON object), no_id, bad_value (such as a quoted or fractional count).
    """
    type_checks = [
        _has_type(name, type_pattern)
        for name, (_, type_pattern) in _USER_FIELDS.items()
    ]
    value_cols = (
        _json_field(name).try_cast(dtype).alias(name)
        for name, (dtype, _) in _USER_FIELDS.items()
    )
    return _user_records(lines, value_cols, bad_value=~least(*type_checks))


def cast_user_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON user records leniently: numbers and numeric strings become doubles, other values become null.

    Statuses: malformed, no_id.
    """

    def parse_number(name: str) -> Column:
        text = trim(_json_field(name).try_cast("string"))
        is_number = _has_type(name, "BIGINT|DECIMAL|DOUBLE|STRING") & text.rlike(
            DECIMAL_NUMBER
        )
        return when(
            is_number & (F.abs(text.try_cast("double")) < _LARGEST_USER_VALUE),
            text.try_cast("double"),
        )

    return _user_records(
        lines, (parse_number(name).alias(name) for name in _USER_FIELDS)
    )


def valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and typed fields of rows with status 'ok'."""
    return parsed_df.filter(col("status") == OK).drop("line", "status")


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason."""
    return parsed_df.filter(col("status") != OK).select("line_id", "status", "line")


def _user_records(
    lines: DataFrame, value_cols: Iterable[Column], **error_conditions: Column
) -> DataFrame:
    # Spark's parser stops after the first value. To detect trailing content, wrap the line in a two-element array
    # that ends with a sentinel record. The sentinel holds the line's checksum, so the input cannot forge it.
    checksum = md5("line")
    wrapped_json = concat(
        lit('{"values":['), "line", lit(',{"user_id":"'), checksum, lit('"}]}')
    )
    fields_ddl = ", ".join(f"{name}: variant" for name in ("user_id", *_USER_FIELDS))
    schema = f"values array<struct<{fields_ddl}>>, unreadable string"
    df = lines.withColumn("_json", from_json(wrapped_json, schema, _STRICT_JSON))
    # Nested values with duplicate keys are invalid variants and are skipped. Reparse as text to see if one came last.
    string_fields = from_json(
        "line", f"struct<{fields_ddl.replace('variant', 'string')}>", _STRICT_JSON
    )
    df = df.withColumn("_text", when(isnotnull("_json.unreadable"), string_fields))
    has_sentinel = (
        get("_json.values", 1)["user_id"].try_cast("string").eqNullSafe(checksum)
    )
    is_malformed = get("_json.values", 0).isNull() | ~has_sentinel
    status = _status(
        malformed=is_malformed,
        no_id=~_has_type("user_id", "STRING"),
        **error_conditions,
    )
    return df.select(
        "line_id",
        "line",
        status,
        _json_field("user_id").try_cast("string").alias("user_id"),
        *value_cols,
    )


def _json_field(name: str) -> Column:
    return get("_json.values", 0)[name]


def _has_type(name: str, type_pattern: str) -> Column:
    last_value = col(f"_text.{name}")
    is_nested = last_value.rlike(r"^[{\[]") & ~last_value.eqNullSafe(
        _json_field(name).try_cast("string")
    )
    actual_type = coalesce(
        when(is_nested, "NESTED"), schema_of_variant(_json_field(name)), lit("VOID")
    )
    return actual_type.rlike(f"^(?:{type_pattern})")


def _status(**error_conditions: Column) -> Column:
    """Return the name of the first matching error condition, or 'ok' if none match."""
    return coalesce(
        *(when(cond, name) for name, cond in error_conditions.items()), lit(OK)
    ).alias("status")


def _is_blank() -> Column:
    return col("line").isNull() | (col("line") == "")


def _split(lines: DataFrame, num_fields: int) -> DataFrame:
    return lines.withColumn("_fields", split("line", ",", num_fields + 1))


def _leading_fields(num_fields: int) -> list[Column]:
    """Return the leading fields from ``_split``, trimmed of spaces and carriage returns; null where missing."""
    return [
        btrim(get("_fields", position), lit(" \r")) for position in range(num_fields)
    ]


def _unquote(field: Column) -> Column:
    quoted_text, trailing_text = (
        regexp_extract(field, rf'(?s)"({_QUOTED})"(.*)', group) for group in (1, 2)
    )
    unescaped = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
