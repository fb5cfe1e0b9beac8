"""Test helpers for comparing results and building small tables."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minespark.sources.schemas import TABLE_SCHEMAS


def run_duckdb_query(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def select(data_dir, sql: str) -> list[tuple]:
    return run_duckdb_query(data_dir, sql)[1]


def assert_matches_sql(actual_df: DataFrame, data_dir, sql: str) -> None:
    columns, expected = run_duckdb_query(data_dir, sql)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, expected)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def write_rows(data_dir, table_name: str, rows) -> None:
    """Append tuples or dicts to a table as a new Parquet file; columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    add_file(data_dir, table_name, pa.Table.from_pylist(records, schema))


def add_file(data_dir, table_name: str, arrow_table: pa.Table) -> None:
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    )


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def write_edge_case_ratings(data_dir) -> str:
    """Write synthetic rating tables and a feed with skewed user and business keys, duplicates, ties and invalid rows."""
    rng = random.Random(1)
    users = ["heavy"] * 8 + [f"u{n}" for n in range(20)] + ["U1", " u1", "", None]
    businesses = (
        ["hot"] * 9
        + [f"b{n}" for n in range(14)]
        + ["B1", "\uff5e", "\U0001f36a", None]
    )
    stars = [1.0, 2.0, 3.0, 3.5, 4.0, 5.0] * 4 + [0.5, 45.0, math.nan, None]

    def generate_ratings(count: int, *cold_start_ids: str) -> list[tuple]:
        choices = [*users, *cold_start_ids], [*businesses, *cold_start_ids], stars
        return [(2**40 + i, *map(rng.choice, choices)) for i in range(count)]

    events = [
        (*rating, timestamp_at_hour(rng.randrange(12) * 6))
        for rating in generate_ratings(90, "new")
    ]
    write_rows(data_dir, "ratings_train", generate_ratings(220)[::-1])
    write_rows(data_dir, "ratings_test", generate_ratings(80, *["cold"] * 8))
    profiles = [
        (f"u{n}", count, 0, 3.0) for n, count in enumerate([None, 0, 9, 10, 99, 100])
    ]
    write_rows(data_dir, "user_profiles", profiles)
    write_rows(
        data_dir, "rating_feed", [*events, *events[::7], (1, "u1", "b1", 3.0, None)]
    )
    return str(data_dir)


def write_edge_case_texts(data_dir) -> str:
    """Write synthetic reviews on three topics, with duplicates, blank texts, unusual whitespace and a very long text."""
    rng = random.Random(2)
    topics = [
        ["tea", "Tea", "pot", "café"],
        ["car", "wash\t", "tyre", "café"],
        ["a b", "x\ny", "\U0001f36a"],
    ]
    texts = [
        " ".join(["the", *rng.choices(rng.choice(topics), k=rng.randint(1, 9))])
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        "   ",
        "the",
        f"  {texts[0].replace(' ', '  ')} ",
        "the " + "long tea " * 200,
        *[texts[1]] * 30,
    ]
    rows = [
        (2**40 - i, rng.choice(["p", "P", "q", None]), text)
        for i, text in enumerate(texts)
    ]
    write_rows(data_dir, "review_texts", rows)
    return str(data_dir)


def list_part_files(output_dir) -> list[Path]:
    return sorted(Path(output_dir).glob("part-*"))


def read_output_text(output_dir) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return "".join(part.read_bytes().decode() for part in list_part_files(output_dir))


def _to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        return list(
            zip(*(column.to_pylist() for column in rows.toArrow().columns), strict=True)
        )
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so that rounding errors cannot reorder rows."""
    values = [
        (value is not None, value.timestamp() if isinstance(value, datetime) else value)
        for value in row
    ]
    return [
        (0, 0) if _is_float_or_null(value) else (is_not_null, value)
        for is_not_null, value in values
    ], values


def _is_float_or_null(value) -> bool:
    return value is None or isinstance(value, float)


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    is_float_comparison = isinstance(actual, float) and isinstance(
        expected, int | float
    )
    return is_float_comparison and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
