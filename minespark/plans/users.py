"""Clustering jobs for users (by review count or all three profile fields) and for dense embeddings."""

import logging
import math
from collections.abc import Sequence
from dataclasses import astuple
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    forall,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from minespark.functions.vectors import is_finite
from minespark.operators import cluster_quality, records
from minespark.operators.bisecting import bisect, predict_leaf
from minespark.operators.kmeans import ITERATIONS, Points, fit_kmeans
from minespark.operators.mixture import (
    Mixture,
    fit_mixture,
    fit_mixtures,
    log_likelihoods,
)
from minespark.operators.ratings import current_ratings
from minespark.operators.scaling import Scaling, Segmenter
from minespark.operators.skew import skew_join, repartition_small_input
from minespark.session import run_concurrently
from minespark.sources.files import read_lines, read_users
from minespark.sources.reports import write_json_report
from minespark.sources.schemas import USER_FIELDS
from minespark.sources.scratch import frees_scratch, materialize, new_scratch_path
from minespark.sources.tables import read_table, create_small_dataframe, write_table

log = logging.getLogger(__name__)

ACTIVITY_COLUMNS = ("review_count",)
KMEANS_CLUSTERS = 3
MIXTURE_COMPONENTS = 3
BISECTING_CLUSTERS = 4
# At this variance the density peaks at 1, so a component that collapses onto one integer has likelihood at most 1.
WHOLE_NUMBER_VARIANCE = 1 / (2 * math.pi)

_CLUSTER_SCHEMA = """cluster int, centre array<double>, users bigint, min_reviews double, max_reviews double, sse double,
               wssse double, total_users bigint"""


@frees_scratch
def run_user_kmeans(
    spark: SparkSession,
    input_path: str,
    output: str,
    k: int = KMEANS_CLUSTERS,
    iterations: int = ITERATIONS,
    cols: Sequence[str] = ACTIVITY_COLUMNS,
) -> DataFrame:
    """Cluster users from a JSON file on ``cols`` with k-means, and write the clusters and errors as JSON."""
    _, points, skipped_count = _load_user_points(spark, input_path, cols)
    clusters = _summarise_clusters(
        spark, fit_kmeans(points, k, iterations).summary(points).collect(), cols
    )
    write_json_report(clusters.withColumn("left_out", skipped_count), output)
    return clusters


@frees_scratch
def run_user_bisecting(
    spark: SparkSession,
    input_path: str,
    output: str,
    k: int = BISECTING_CLUSTERS,
    cols: Sequence[str] = ACTIVITY_COLUMNS,
) -> DataFrame:
    """Cluster users from a JSON file on ``cols`` with bisecting k-means, and write the centres and errors as JSON."""
    _, points, skipped_count = _load_user_points(spark, input_path, cols)
    clusters = _summarise_clusters(spark, _leaves(points, k), cols)
    write_json_report(clusters.withColumn("left_out", skipped_count), output)
    return clusters


@frees_scratch
def run_user_mixture(
    spark: SparkSession,
    input_path: str,
    output: str,
    k: int = MIXTURE_COMPONENTS,
    cols: Sequence[str] = ACTIVITY_COLUMNS,
) -> DataFrame:
    """Fit a Gaussian mixture on ``cols`` for the users in a JSON file.

    Saves the ``model``, then reloads it to write the per-user ``assignments`` and a ``report``.
    """
    users, points, skipped_count = _load_user_points(spark, input_path, cols)
    model = _fit_and_save_mixture(spark, points, k, f"{output}/model")
    write_table(
        model.score(users.dropna(how="all"), _feature_vector(cols)),
        f"{output}/assignments",
    )
    report = model.report(points)
    if len(cols) == 1:
        report = report.withColumns(
            {"mean": col("mean")[0], "covariance": col("covariance")[0]}
        )
        report = report.withColumnRenamed("covariance", "variance")
    write_json_report(report.withColumn("left_out", skipped_count), f"{output}/report")
    return report


@frees_scratch
def run_user_hierarchy(
    spark: SparkSession,
    input_path: str,
    output: str,
    k: int = BISECTING_CLUSTERS,
    cols: Sequence[str] = USER_FIELDS,
) -> DataFrame:
    """Run bisecting k-means on the standardised ``cols`` of a JSON file and assign each user to a leaf cluster.

    Writes each user's leaf and squared distance to its centre as ``assignments`` (null if a field is missing),
    and the leaf centres and errors as ``report``.
    """
    users = materialize(read_users(spark, input_path, cols).dropna(how="all"), "users")
    vector = col("vector")
    scaled = users.withColumn(
        "vector",
        Scaling.fit(users, _feature_vector(cols), len(cols)).apply(
            _feature_vector(cols)
        ),
    )
    scaled = materialize(scaled.select("user_id", "vector"), "scaled-users")
    labelled = scaled.withColumn(
        "node", predict_leaf(bisect(Points.of(scaled, vector), k).collect(), vector)
    )
    mean = array(*(avg(vector[axis]) for axis in range(len(cols)))).alias("centre")
    leaves = create_small_dataframe(
        spark,
        labelled.groupBy("node").agg(mean).collect(),
        "node int, centre array<double>",
    )
    sq_distance = sum(
        (vector[axis] - col("centre")[axis]) ** 2 for axis in range(len(cols))
    ).alias("sq_distance")
    with_distances = labelled.join(broadcast(leaves), "node", "left").select(
        "user_id", "node", sq_distance
    )
    assignments = write_table(with_distances, f"{output}/assignments")
    errors = assignments.groupBy("node").agg(
        count("*").alias("users"), F.sum("sq_distance").alias("sse")
    )
    leaf_stats = sort_array(
        collect_list(struct("node", "users", "sse", "centre"))
    ).alias("leaves")
    write_json_report(
        errors.join(leaves, "node").agg(F.sum("sse").alias("wssse"), leaf_stats),
        f"{output}/report",
    )
    return assignments


@frees_scratch
def run_user_line_kmeans(
    spark: SparkSession, input_path: str, output: str, k: int = KMEANS_CLUSTERS
) -> DataFrame:
    """Cluster each user's latest record in raw JSON files by review count, and record a status for every line."""
    return cluster_user_lines(read_lines(spark, input_path), output, k)


def users_json_clustering(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users directly from raw JSON lines, whose numeric fields may be loosely typed."""
    return cluster_user_lines(
        read_table(spark, data_dir, "user_lines"),
        output or new_scratch_path(spark, "user-clusters"),
    )


def cluster_user_lines(
    lines: DataFrame, output: str, k: int = KMEANS_CLUSTERS
) -> DataFrame:
    """Write each line's status, fields, cluster and centre as ``lines``, and the counts and error as ``report``.

    Statuses: malformed, no_id, no_count, superseded (a later line for the same user has a review count), clustered.
    """
    status = col("status")
    is_valid = col("status") == records.OK
    fields = (
        when(is_valid, col(name)).alias(name) for name in ("user_id", *USER_FIELDS)
    )
    parsed = materialize(
        records.cast_user_lines(repartition_small_input(lines)).select(
            "line_id", "status", *fields
        ),
        "user-records",
    )
    with_count = parsed.filter("review_count IS NOT NULL")
    latest_line_ids = with_count.groupBy("user_id").agg(
        F.max("line_id").alias("newest")
    )
    dedup_status = when(col("line_id") == col("newest"), "clustered").otherwise(
        "superseded"
    )
    with_count = materialize(
        skew_join(with_count, latest_line_ids, "user_id")
        .withColumn("status", dedup_status)
        .drop("newest"),
        "counted",
    )
    vector = when(status == "clustered", _review_count_vector())
    points = Points.of(with_count, vector)
    centres = fit_kmeans(points, k).ordered_by(points, "centre")
    rejected = parsed.filter("review_count IS NULL").withColumn(
        "status", when(is_valid, "no_count").otherwise(status)
    )
    labelled = rejected.unionByName(with_count).withColumn(
        "cluster", centres.nearest(vector)
    )
    assignments = write_table(
        labelled.withColumn("centre", centres.centre(col("cluster"))[0]),
        f"{output}/lines",
    )
    sse = F.sum((col("review_count") - col("centre")) ** 2).alias("sse")
    status_stats = assignments.groupBy("status").agg(count("*").alias("lines"), sse)
    lines_by_status = map_from_entries(
        sort_array(collect_list(struct("status", "lines")))
    ).alias("lines")
    write_json_report(
        status_stats.agg(lines_by_status, F.sum("sse").alias("wssse")),
        f"{output}/report",
    )
    return assignments


def user_gmm_assign(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the review-count mixture, then score every user. A low density indicates an outlier."""
    users = _read_profiles(spark, data_dir).select("user_id", "review_count")
    model = _fit_and_save_mixture(
        spark,
        _build_activity_points(users),
        MIXTURE_COMPONENTS,
        output or new_scratch_path(spark, "mixture"),
    )
    return model.score(users, _review_count_vector())


def user_gmm_three_features(
    spark: SparkSession, data_dir: str, k: int = MIXTURE_COMPONENTS
) -> DataFrame:
    """Fit and summarise a full-covariance Gaussian mixture on review count, useful votes and mean stars."""
    points = Points.of(_read_profiles(spark, data_dir), _feature_vector())
    return fit_mixture(points, k).report(points)


def user_gmm_selection(
    spark: SparkSession, data_dir: str, patience: int = 4
) -> DataFrame:
    """Select the number of review-count mixture components by lowest Bayesian information criterion (BIC).

    The search has no upper bound: it stops once the next ``patience`` larger mixtures fail to improve on the best.
    """
    schema = "components int, log_likelihood double, bic double, is_best boolean"
    points = _build_activity_points(_read_profiles(spark, data_dir))
    if points.count == 0:
        return create_small_dataframe(spark, [], schema)
    user_count, trials, best_k = points.table.agg(F.sum("weight")).first()[0], [], 1
    while len(trials) < best_k + patience:
        mixtures = fit_mixtures(
            points, range(len(trials) + 1, best_k + patience + 1), WHOLE_NUMBER_VARIANCE
        )
        trials += [
            (
                len(mixture.weights),
                log_likelihood,
                mixture.free_parameters * math.log(user_count)
                - 2 * user_count * log_likelihood,
            )
            for mixture, log_likelihood in zip(
                mixtures, log_likelihoods(points, mixtures), strict=True
            )
        ]
        best_k = min(trials, key=lambda trial: trial[-1])[0]
    return create_small_dataframe(
        spark, [(*trial, trial[0] == best_k) for trial in trials], schema
    )


def user_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build raw and standardised feature vectors. Users missing a field are skipped and counted in a JSON report."""
    users = _read_profiles(spark, data_dir).select(
        "user_id", _feature_vector().alias("features")
    )
    valid_count, skipped_count = users.agg(
        count("features"), count_if(isnull("features"))
    ).first()
    log.info(
        "%d users have all three features and %d were left out",
        valid_count,
        skipped_count,
    )
    counts = create_small_dataframe(
        spark, [(valid_count, skipped_count)], "users bigint, left_out bigint"
    )
    write_json_report(counts, output or new_scratch_path(spark, "feature-report"))
    scaling = Scaling.fit(users, col("features"), len(USER_FIELDS))
    return users.filter("features IS NOT NULL").withColumn(
        "scaled", scaling.apply(col("features"))
    )


def user_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = KMEANS_CLUSTERS,
) -> DataFrame:
    """Segment users by the three standardised fields, least active segment first, and save the scaling and centres."""
    output = output or new_scratch_path(spark, "segmenter")
    users = _read_profiles(spark, data_dir).select(
        "user_id", _feature_vector().alias("features")
    )
    Segmenter.fit(users, col("features"), len(USER_FIELDS), k).save(spark, output)
    return users.select(
        "user_id",
        Segmenter.load(spark, output).segment(col("features")).alias("segment"),
    )


def user_kmeans_elbow(spark: SparkSession, data_dir: str, max_k: int = 8) -> DataFrame:
    """Return review-count cluster centres and squared error for each k up to ``max_k``, for the elbow method."""
    points = _build_activity_points(_read_profiles(spark, data_dir))

    def evaluate_k(k: int) -> tuple:
        centres = fit_kmeans(points, k, seeds=(k,))
        wssse, user_count = (
            centres.summary(points).agg(F.sum("sse"), F.sum("size")).first()
        )
        return k, centres.vectors[:, 0].tolist(), wssse or 0.0, user_count or 0

    rows = run_concurrently(spark, evaluate_k, range(1, max_k + 1))
    return create_small_dataframe(
        spark, rows, "k int, centres array<double>, wssse double, users bigint"
    )


def user_bisecting_tree(
    spark: SparkSession, data_dir: str, num_leaves: int = 8
) -> DataFrame:
    """Return the full review-count cluster tree, which can be cut at any depth. Node n has children 2n and 2n+1."""
    return bisect(
        _build_activity_points(_read_profiles(spark, data_dir)), num_leaves
    ).select(
        "node",
        "is_leaf",
        col("size").alias("users"),
        col("least").cast("bigint").alias("min_reviews"),
        col("greatest").cast("bigint").alias("max_reviews"),
        col("centre")[0].alias("centre"),
        "sse",
    )


def user_clustering_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means, a Gaussian mixture and bisecting k-means on the same users by WSSSE and silhouette score."""
    points = _build_activity_points(_read_profiles(spark, data_dir))
    vector, value = col("vector"), col("value")
    points_1d = points.table.withColumn("value", vector[0])

    def assign_kmeans() -> DataFrame:
        return points_1d.withColumn(
            "cluster", fit_kmeans(points, KMEANS_CLUSTERS).nearest(vector)
        )

    def assign_mixture() -> DataFrame:
        return (
            fit_mixture(points, MIXTURE_COMPONENTS)
            .score(points_1d, vector)
            .withColumnRenamed("component", "cluster")
        )

    def assign_bisecting() -> DataFrame:
        exceeds_leaf_max = (
            (value > leaf.greatest).cast("int")
            for leaf in _leaves(points, BISECTING_CLUSTERS)
        )
        return points_1d.withColumn("cluster", lit(sum(exceeds_leaf_max)))

    methods = {
        "kmeans": assign_kmeans,
        "gmm": assign_mixture,
        "bisecting": assign_bisecting,
    }

    def evaluate_method(method: str) -> tuple:
        quality = cluster_quality.evaluate_clusters(methods[method]())
        return method, sum(quality.sizes), *astuple(quality)

    schema = "method string, users bigint, sizes array<bigint>, wssse double, silhouette double"
    return create_small_dataframe(
        spark, run_concurrently(spark, evaluate_method, methods), schema
    )


def user_segment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rater count, rating count and mean stars for each k-means activity cluster."""
    profiles = _read_profiles(spark, data_dir).filter("review_count IS NOT NULL")
    centres = fit_kmeans(_build_activity_points(profiles), KMEANS_CLUSTERS)
    ratings = current_ratings(read_table(spark, data_dir, "ratings_train"))
    user_totals = ratings.groupBy("user_id").agg(
        count("*").alias("ratings"), F.sum("stars").alias("stars")
    )
    members = profiles.withColumn(
        "cluster", centres.nearest(_review_count_vector())
    ).join(user_totals, "user_id", "left")
    return members.groupBy("cluster").agg(
        count("*").alias("users"),
        F.min("review_count").alias("min_reviews"),
        F.max("review_count").alias("max_reviews"),
        count("ratings").alias("raters"),
        coalesce(F.sum("ratings"), lit(0)).alias("ratings"),
        (F.sum("stars") / F.sum("ratings")).alias("mean_stars"),
    )


def embedding_kmeans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 10,
    width: int = 64,
) -> DataFrame:
    """Cluster the embeddings, numbering clusters by descending size, and write the centres and errors as JSON.

    Embeddings that do not consist of exactly ``width`` finite values get a null cluster.
    """
    embedding = col("embedding")
    valid_embedding = when(
        (size(embedding) == width) & forall(embedding, is_finite), embedding
    )
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", valid_embedding
    )
    points = Points.of(embeddings, embedding)
    centres = fit_kmeans(points, k, seeds=(1,)).ordered_by(points, desc("size"))
    clusters = sort_array(
        collect_list(struct("cluster", "size", "sse", "centre"))
    ).alias("clusters")
    report = centres.summary(points).agg(F.sum("sse").alias("wssse"), clusters)
    write_json_report(report, output or new_scratch_path(spark, "embedding-clusters"))
    return embeddings.select("vec_id", centres.nearest(embedding).alias("cluster"))


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def _review_count_vector() -> Column:
    return when(isnotnull("review_count"), array(col("review_count").cast("double")))


def _feature_vector(cols: Sequence[str] = USER_FIELDS) -> Column:
    """Assemble ``cols`` into a feature vector, which is null unless all values are finite."""
    values = [col(name).cast("double") for name in cols]
    return when(reduce(and_, map(is_finite, values)), array(*values))


def _load_user_points(
    spark: SparkSession, path: str, cols: Sequence[str]
) -> tuple[DataFrame, Points, Column]:
    """Read a JSON file and return its users, their points and the count of malformed or incomplete lines."""
    vector = _feature_vector(cols)
    observation = Observation()
    users = materialize(
        read_users(spark, path, cols).observe(observation, count_if(vector.isNull())),
        "users",
    )
    (skipped_count,) = observation.get.values()
    log.info(
        "left out %d lines without a number in each of %s",
        skipped_count,
        ", ".join(cols),
    )
    return users, Points.of(users, vector), lit(skipped_count)


def _build_activity_points(users: DataFrame) -> Points:
    return Points.of(users, _review_count_vector())


def _fit_and_save_mixture(
    spark: SparkSession, points: Points, k: int, path: str
) -> Mixture:
    fit_mixture(points, k).save(spark, path)
    return Mixture.load(spark, path)


def _leaves(points: Points, k: int) -> list[Row]:
    return bisect(points, k).filter("is_leaf").collect()


def _summarise_clusters(
    spark: SparkSession, clusters: list[Row], cols: Sequence[str]
) -> DataFrame:
    """Return one row per cluster, numbered by ascending centre, with the overall totals on each row.

    The minimum and maximum review counts are included only when clustering by review count alone.
    """
    wssse = sum(cluster.sse for cluster in clusters)
    user_count = sum(cluster.size for cluster in clusters)
    log.info("within-set sum of squared errors over %d users: %s", user_count, wssse)
    rows = (
        (
            cluster_id,
            cluster.centre,
            cluster.size,
            cluster.least,
            cluster.greatest,
            cluster.sse,
            wssse,
            user_count,
        )
        for cluster_id, cluster in enumerate(
            sorted(clusters, key=lambda cluster: cluster.centre)
        )
    )
    summary = create_small_dataframe(spark, rows, _CLUSTER_SCHEMA)
    range_cols = ("min_reviews", "max_reviews")
    if tuple(cols) != ACTIVITY_COLUMNS:
        return summary.drop(*range_cols)
    return summary.withColumns(
        {"centre": col("centre")[0]}
        | {name: col(name).try_cast("bigint") for name in range_cols}
    )
