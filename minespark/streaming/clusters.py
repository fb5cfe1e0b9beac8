"""Streaming clustering: assign reviews to stored centroids and learn user centroids online."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.streaming import StreamingQuery

from minespark.operators.kmeans import Points, fit_kmeans
from minespark.operators.text_model import TextModel
from minespark.plans.text import text_kmeans_centroids
from minespark.plans.users import KMEANS_CLUSTERS
from minespark.sources.scratch import new_scratch_path
from minespark.sources.store import Append, Replace, TableStore
from minespark.sources.tables import create_small_dataframe, stream_table
from minespark.streaming.runner import stream_to_store

_CENTRES_SCHEMA = "cluster int, centre double, users bigint, total_users bigint"


def maintain_review_clusters(
    reviews: DataFrame, model: TextModel, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each review's nearest centroid to ``assignments``, or null if its text has no tokens."""
    return stream_to_store(
        reviews,
        store,
        lambda batch: {"assignments": Append(model.assign(batch))},
        every=every,
    )


def maintain_user_centres(
    profiles: DataFrame,
    store: TableStore,
    k: int = KMEANS_CLUSTERS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain review-count centroids in the ``centres`` table without rereading earlier batches.

    Each centroid is weighted by its user count and reclustered together with the new batch. Unlike
    updating only the nearest centroid, this recovers from an unrepresentative first batch.
    """

    def process_batch(batch: DataFrame) -> dict:
        weighted = batch.select(
            col("review_count").alias("centre"), lit(1).alias("users")
        ).dropna()
        if "centres" in store:
            weighted = weighted.union(store.read("centres").select("centre", "users"))
        points = Points.of(weighted, array("centre"), col("users"))
        clusters = sorted(
            fit_kmeans(points, k).summary(points).select("mean", "size").collect()
        )
        total_users = sum(cluster.size for cluster in clusters)
        rows = (
            (cluster_id, *cluster, total_users)
            for cluster_id, cluster in enumerate(clusters)
        )
        return {
            "centres": Replace(
                create_small_dataframe(store.spark, rows, _CENTRES_SCHEMA)
            )
        }

    return stream_to_store(profiles, store, process_batch, every=every)


def stream_review_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Assign streamed reviews to the centroids saved at ``model``, training them first if missing."""
    store = TableStore(spark, output or new_scratch_path(spark, "review-clusters"))
    model = model or f"{store.path}/model"
    if "centroids" not in TableStore(spark, model):
        text_kmeans_centroids(spark, data_dir, model)
    text_model = TextModel.load(TableStore(spark, model))
    maintain_review_clusters(
        stream_table(spark, data_dir, "review_texts"), text_model, store
    ).awaitTermination()
    return store.read_or_empty(
        "assignments", "review_id bigint, cluster int, sq_distance double"
    )


def stream_user_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return three review-count centroids fitted to the streamed profiles, with each cluster's user count."""
    store = TableStore(spark, output or new_scratch_path(spark, "user-centres"))
    maintain_user_centres(
        stream_table(spark, data_dir, "user_profiles"), store
    ).awaitTermination()
    return store.read_or_empty("centres", _CENTRES_SCHEMA)
