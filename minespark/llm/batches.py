"""Apply vectorised functions to a column inside Spark tasks, in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
# Spark's default batch of 10,000 rows suits numeric data. For documents it is tens of megabytes, with several copies
# held in memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitise_text(name: str) -> Column:
    """Apply the text cleanup shared by all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(named(name), lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def annotate(
    df: DataFrame,
    value: Column,
    schema: str,
    batch_fn: Callable[[pa.Array], Sequence],
    keep_cols: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Select ``keep_cols`` (all by default) and add the columns in ``schema``, replacing any of the same name.

    ``batch_fn`` takes ``value`` for a batch of rows and returns one array per new column. It receives at most
    ``slice_bytes`` per call, unless a single row is larger. Sets ``BATCH_SETTING`` on the session if it is unset.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    added_schema = StructType.fromDDL(schema)
    types = to_arrow_schema(added_schema).types
    cols = [
        name
        for name in (df.columns if keep_cols is None else keep_cols)
        if name.lower() not in added_schema.names
    ]
    input_df = df.select(
        *(named(name).alias(f"_{i}") for i, name in enumerate(cols)),
        value.alias("_value"),
    )
    output_schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch, slice_bytes):
                *passthrough, values = sub_batch.columns
                computed = [
                    pa.array(column, dtype)
                    for column, dtype in zip(batch_fn(values), types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    passthrough + computed, output_schema.names
                )

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *cols, *added_schema.names
    )


def filter_rows(
    df: DataFrame, value: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return, unchanged, the rows whose ``value`` satisfies the vectorised ``predicate``."""
    mask = unique_column_name(df, "passes")
    return (
        annotate(df, value, f"{mask} boolean", lambda values: [predicate(values)])
        .where(mask)
        .drop(mask)
    )


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.columns[-1].nbytes > max_bytes:
        mid = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, mid), max_bytes)
        yield from _split_batch(batch.slice(mid), max_bytes)
    elif batch.num_rows:
        yield batch


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class WorkerCache:
    """Lazily build an expensive object, such as a tokenizer, and cache it across tasks in each Python worker.

    ``source`` is broadcast, so executors do not need the file it was loaded from.
    """

    def __init__(self, spark: SparkSession, build: Callable, *source):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["source"])
        return cache["built"]
