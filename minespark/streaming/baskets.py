"""Incrementally maintain frequent word pairs from a stream of basket rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from minespark.operators.baskets import Baskets, Support
from minespark.operators.pair_updates import PAIRS, compute_pair_update
from minespark.plans.baskets import build_word_baskets
from minespark.sources.scratch import new_scratch_path
from minespark.sources.store import TableStore
from minespark.sources.tables import stream_table
from minespark.streaming.runner import stream_to_store, materialize_batch

PAIR_SUPPORT = Support(share=0.01, at_least=2)


def maintain_frequent_pairs(
    baskets: Baskets, store: TableStore, support: Support, every: str | None = None
) -> StreamingQuery:
    """Maintain the frequent ``pairs`` table with exact support counts. A basket may span multiple batches."""
    return stream_to_store(
        baskets.rows,
        store,
        lambda batch: compute_pair_update(
            store, materialize_batch(batch, store), support
        ),
        every=every,
    )


def stream_frequent_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    support: Support = PAIR_SUPPORT,
) -> DataFrame:
    """Return the word pairs that meet ``support`` (by default 1% of streamed reviews), with exact counts."""
    store = TableStore(spark, output or new_scratch_path(spark, "frequent-pairs"))
    maintain_frequent_pairs(
        build_word_baskets(stream_table(spark, data_dir, "review_words")),
        store,
        support,
    ).awaitTermination()
    return store.read_or_empty("pairs", PAIRS).toDF("word_a", "word_b", "support")
