"""Build the capture index of a web archive with an external merge sort.

Each task sorts its captures into runs of bounded length. The runs are range-partitioned by sort key, and a loser
tree merges the run segments within each partition. A URL with very many captures spans several partitions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from minespark.llm.batches import named, lengths_to_offsets
from minespark.operators.skew import skew_join
from minespark.sources.scratch import materialize
from minespark.sources.tables import create_small_dataframe

RUN_CAPTURES = 100_000
RANGE_CAPTURES = 200_000

_SORT_KEYS = ["url_key", "moment", "file", "offset"]
_KEYS_PER_READ = 1024


def url_key(url: Column) -> Column:
    """A key under which the forms of one address sort together: ``com,example,blog)/path?a=1&b=2``.

    Case, scheme, user, ``www``, default port, fragment, a final slash and the order of parameters do not count.
    Text that is no web address is its own key, in lower case, and null is the empty key.
    """
    normalised = lower(trim(coalesce(url, lit(""))))
    pattern = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]+)(?::(?:80|443)\b)?(:\d+)?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        regexp_extract(normalised, pattern, group) for group in range(1, 5)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    sorted_query = when(
        query != "", concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
    )
    key = concat_ws(
        "",
        reversed_host,
        port,
        lit(")/"),
        regexp_replace(path, r"^/|/\z", ""),
        sorted_query,
    )
    return when(host != "", key).otherwise(normalised)


def build_capture_index(
    captures: DataFrame,
    run_captures: int = RUN_CAPTURES,
    range_captures: int = RANGE_CAPTURES,
) -> DataFrame:
    """Add ``url_key``, ``position`` (global row number) and ``capture`` (row number within the URL key).

    ``captures`` requires ``url``, ``captured_at``, ``file`` and ``offset``, as returned by ``read_archives``, and
    should not include payloads. Both row numbers are zero-based. Rows are ordered by key and capture time (nulls
    first), with ties broken by file and offset. Duplicate rows each get their own position. Existing columns with
    the output names are replaced.
    """
    spark = captures.sparkSession
    keyed_df = captures.select(
        url_key(col("url")),
        coalesce(unix_micros("captured_at"), lit(-(1 << 63))),
        coalesce("file", lit("")),
        coalesce("offset", lit(-1)),
        struct(*map(named, captures.drop("url_key", "position", "capture").columns)),
    ).toDF(*_SORT_KEYS, "row")
    runs_df = keyed_df.mapInArrow(
        partial(_sorted_runs, run_captures),
        _schema_with_long_columns(keyed_df, "_run", "_place"),
    )
    runs_df = materialize(runs_df, "runs")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(runs_df.count() / range_captures),
    )
    segments_df = runs_df.repartitionByRange(
        num_partitions, *_SORT_KEYS
    ).sortWithinPartitions("_run", "_place")
    # Range boundaries are sampled, so materialize to keep them stable before computing global positions.
    merged_df = materialize(
        segments_df.mapInArrow(
            _merge_range, _schema_with_long_columns(keyed_df, "_range", "_place")
        ),
        "index",
    )
    sizes = dict(sorted(merged_df.groupBy("_range").count().collect()))
    offsets_df = create_small_dataframe(
        spark,
        zip(sizes, lengths_to_offsets(list(sizes.values())).tolist()),
        "_range bigint, _start bigint",
    )
    indexed_df = merged_df.join(broadcast(offsets_df), "_range").withColumn(
        "position", col("_start") + col("_place")
    )
    first_positions_df = indexed_df.groupBy("url_key").agg(
        F.min("position").alias("first")
    )
    capture_number = (col("position") - col("first")).alias("capture")
    return skew_join(indexed_df, first_positions_df, "url_key").select(
        "row.*", "url_key", "position", capture_number
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """K-way merge sorted runs using a loser tree. The merge is stable: equal items are yielded in run order.

    Each internal node stores the loser of its comparison, so replacing the winner replays a single path to the root.
    """
    readers = [iter(run) for run in runs]
    k = len(runs)

    def read_next(run_index: int) -> tuple:
        for item in readers[run_index]:
            return False, item, run_index
        return True, None, run_index

    winners = [None] * k + [read_next(run_index) for run_index in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if k else (True,)
    while not winner[0]:
        _, item, run_index = winner
        yield item
        winner = read_next(run_index)
        node = (k + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def _schema_with_long_columns(df: DataFrame, *names: str) -> StructType:
    return StructType(
        df.schema.fields + [StructField(name, LongType()) for name in names]
    )


def _to_indexed_batches(
    table: pa.Table, group_col: str, group_id: int
) -> list[pa.RecordBatch]:
    table = table.append_column(group_col, pa.array(np.full(len(table), group_id)))
    return table.append_column("_place", pa.array(np.arange(len(table)))).to_batches(
        10_000
    )


def _sorted_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for run_id, table in enumerate(
        _rebatch(batches, length), TaskContext.get().partitionId() << 32
    ):
        yield from _to_indexed_batches(
            table.sort_by([(key, "ascending") for key in _SORT_KEYS]), "_run", run_id
        )


def _rebatch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= length:
            yield table[:length]
            table = table[length:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    table = pa.Table.from_batches(buffered)
    keys = table.select(_SORT_KEYS)

    def iter_segment_keys(segment_start: int, end: int) -> Iterator[tuple]:
        for start in range(segment_start, end, _KEYS_PER_READ):
            yield from zip(
                *keys[start : min(start + _KEYS_PER_READ, end)].to_pydict().values(),
                range(start, end),
            )

    bounds = [
        *np.unique(table["_run"].to_numpy(), return_index=True)[1].tolist(),
        len(table),
    ]
    order = [
        key[-1] for key in merge_runs(list(map(iter_segment_keys, bounds, bounds[1:])))
    ]
    yield from _to_indexed_batches(
        table.drop_columns(["_run", "_place"]).take(order),
        "_range",
        TaskContext.get().partitionId(),
    )
