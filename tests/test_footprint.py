"""Tests for the shuffle, storage and memory footprint of the recommenders and text clustering. All input is synthetic."""

import random
import tracemalloc
from collections.abc import Iterator

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from minespark import limits
from minespark.operators import document_blocks, document_kmeans, rating_updates
from minespark.operators.centroids import Centroids
from minespark.operators.text_model import TextModel
from minespark.sources import store
from minespark.sources.tables import create_small_dataframe, write_table
from minespark.streaming import predictions
from tests.support import assert_same_rows, timestamp_at_hour, write_rows

RATINGS_SCHEMA = "user_id string, business_id string, stars double"


@pytest.fixture(scope="module")
def ratings(spark, tmp_path_factory) -> DataFrame:
    """Return 400 ratings that produce 7,800 co-rated pairs."""
    rng = random.Random(5)
    rows = [
        (f"u{u}", f"b{b:03}", float(rng.randint(1, 5)))
        for u in range(10)
        for b in rng.sample(range(300), 40)
    ]
    return write_table(
        create_small_dataframe(spark, rows, RATINGS_SCHEMA),
        f"{tmp_path_factory.mktemp('footprint')}/all ratings",
    )


def max_plan_metric(metric: str, df: DataFrame) -> int:
    """Execute the query and return the maximum value of ``metric`` across its physical plan nodes."""

    def iter_metric_values(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_metric_values(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_metric_values(node.plan())
        elif node.metrics().contains(metric):
            yield node.metrics().apply(metric).value()
        for i in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(i))

    df.collect()
    return max(iter_metric_values(df._jdf.queryExecution().executedPlan()))


def write_ratings_and_feed(data_dir) -> None:
    """Write ratings with a business rated by all users and one long user history, plus a feed of updates and inserts."""
    rng = random.Random(6)
    pairs = [
        (f"u{user}", f"b{n}")
        for user in range(60)
        for n in (50, *rng.sample(range(100), user % 5))
    ]
    pairs += [("u0", f"b{n}") for n in range(0, 100, 7)]
    write_rows(
        data_dir,
        "ratings_train",
        [
            (line_id, *pair, float(rng.randint(1, 5)))
            for line_id, pair in enumerate(pairs)
        ],
    )
    pairs = rng.sample(pairs, 20) + [
        (f"u{rng.randrange(70)}", f"b{rng.randrange(120)}") for _ in range(30)
    ]
    write_rows(
        data_dir,
        "rating_feed",
        [
            (n, *pair, rng.randint(2, 10) / 2, timestamp_at_hour(n))
            for n, pair in enumerate(pairs)
        ],
    )


def test_initial_ratings_are_bucketed_without_intermediate_write(
    spark, ratings, tmp_path, configure, monkeypatch
):
    configure(limits.BUCKET_BYTES, 2000)
    monkeypatch.setattr(
        store, "write_table", lambda *_: pytest.fail("the rows were written undivided")
    )
    table_store = store.TableStore(spark, tmp_path)
    table_store.commit(ratings=rating_updates.initial_ratings(ratings))
    actual_df = table_store.read(
        "ratings", matching=create_small_dataframe(spark, [["u3"]], "user_id string")
    )
    assert_same_rows(
        actual_df.select(ratings.columns), ratings.filter("user_id = 'u3'")
    )


def test_serving_model_is_bucketed_without_intermediate_write(
    spark, ratings, tmp_path, configure, monkeypatch
):
    configure(limits.BUCKET_BYTES, 2000)
    monkeypatch.setattr(
        store, "write_table", lambda *_: pytest.fail("the rows were written undivided")
    )
    table_store = store.TableStore(spark, tmp_path)
    predictions.seed_model(ratings, table_store)
    assert_same_rows(table_store.read("histories"), ratings)
    assert_same_rows(table_store.read("raters"), ratings.drop("stars"))


def test_distance_computation_on_full_block_has_bounded_peak_memory(spark):
    text = lit(" ".join(f"w{n}" for n in range(200)))
    documents_df = spark.range(9000, numPartitions=1).select(
        col("id").alias("review_id"), text.alias("text")
    )
    (record_batch,) = (
        document_blocks.pack_documents(documents_df, None).toArrow().to_batches()
    )
    tracemalloc.start()
    try:
        distances = document_kmeans._distances(
            document_blocks.Block(record_batch, unit_length=True),
            {"cluster": [0], "slot": [0], "weight": [0.0]},
            np.zeros(1),
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert distances.shape == (9000, 1) and np.allclose(distances, 1)
    assert peak_bytes < 12e6


def test_assign_words_sizes_partitions_by_row_count(spark, configure):
    configure("spark.minespark.taskWords", 100)
    words_df = spark.range(3000).selectExpr(
        "id % 1000 AS review_id", "if(id < 2000, 'tea', 'pot') AS term"
    )
    centroids = Centroids.of_table(
        create_small_dataframe(
            spark, [(0, "tea", 1.0)], "cluster int, term string, weight double"
        ),
        1,
    )
    assignments_df = TextModel(centroids).assign_words(words_df)
    assert sum("word-counts" in file for file in assignments_df.inputFiles()) >= 30
    assert_same_rows(
        assignments_df, [(review_id, 3, 1, 0, 2.0) for review_id in range(1000)]
    )
