"""Readers for the raw input files of end-to-end jobs. Explicit schemas avoid a second scan for inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftleft,
)

from minespark.sources.schemas import TABLE_SCHEMAS, USER_FIELDS
from minespark.sources.scratch import materialize

# RFC 4180 quoting. With NUL as the null marker, an empty field reads as null and a quoted "" as an empty string.
CSV_DIALECT = {"quote": '"', "escape": '"', "nullValue": "\0"}

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
ROW_BITS = 33


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    """Read survey CSV files as 129 positional string columns. Header lines are returned as data rows.

    Answers may contain line breaks, so each file is read by one task. Split a large survey into many files.
    """
    return spark.read.csv(
        path, schema=TABLE_SCHEMAS["survey_responses"], multiLine=True, **CSV_DIALECT
    )


def read_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``column,question`` CSV file with a header as (column_name, question, col_pos), in file order."""
    schema = "column_name string, question string"
    questions = spark.read.csv(
        path, schema=schema, header=True, multiLine=True, **CSV_DIALECT
    )
    return questions.withColumn("col_pos", monotonically_increasing_id())


def read_ratings(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Read ``user,business,stars`` CSV files, each with a header, as (line_id, user_id, business_id, stars).

    ``line_id`` orders ratings by recency. It is read from a fourth column of that name if present, and otherwise
    generated in file name and line order. Non-numeric stars become null.
    """
    options = CSV_DIALECT | {"header": True} | csv_options
    base_schema = "user_id string, business_id string, stars double"
    if spark.read.csv(path, **options).columns[3:4] == ["line_id"]:
        ratings = spark.read.csv(
            path, schema=f"{base_schema}, line_id bigint", **options
        )
    else:
        ratings = add_line_ids(
            spark.read.csv(path, schema=base_schema, **options), "line_id"
        )
    return ratings.select("line_id", "user_id", "business_id", "stars")


def read_baskets(
    spark: SparkSession, path: str, quoted: bool = False, **csv_options
) -> DataFrame:
    """Read headerless ``review_id,word`` lines. IDs may be padded; non-integer IDs become null.

    Unless ``quoted`` is set, the word is the raw text between the first comma and the next, including any quotes.
    """
    dialect = CSV_DIALECT if quoted else {"quote": ""}
    lines = spark.read.csv(
        path, schema="review_id string, word string", **dialect | csv_options
    )
    return lines.withColumn("review_id", col("review_id").try_cast("bigint"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one document per line as (review_id, text). IDs increase in line order."""
    lines = add_line_ids(spark.read.text(path), "review_id")
    return lines.select("review_id", col("value").alias("text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as unparsed (line_id, file_name, line) rows, the raw ingestion format."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )
    return add_line_ids(lines, "line_id").select("line_id", "file_name", "line")


def read_users(
    spark: SparkSession, path: str, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Read JSON lines as the user ID plus ``fields`` cast to double, so ``4``, ``4.0`` and ``"4"`` are equal.

    Non-numeric values become null, and malformed lines become all-null rows. Other fields are not parsed.
    """
    users = spark.read.json(
        path, schema=", ".join(f"{name} string" for name in ("user_id", *fields))
    )
    return users.withColumns({name: col(name).try_cast("double") for name in fields})


def add_line_ids(scan_df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique ID to a file scan, increasing by file name and then by position within the file."""
    split_keys = ["file_path", "file_block_start"]
    row_index = (
        monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1).alias(id_column)
    )
    lines = materialize(
        scan_df.select("*", *(f"_metadata.{key}" for key in split_keys), row_index),
        "lines",
    )
    # The unpartitioned window is safe because it only sees one row per input split.
    split_index = row_number().over(Window.orderBy(*split_keys)).cast("long") - 1
    offsets = (
        lines.select(*split_keys)
        .distinct()
        .withColumn("_start", shiftleft(split_index, ROW_BITS))
    )
    return lines.join(offsets, split_keys).select(
        *scan_df.columns, (col("_start") + col(id_column)).alias(id_column)
    )
