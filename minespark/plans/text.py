"""Term weighting and clustering jobs for review texts.

Texts are split on spaces into non-empty tokens and deduplicated by token sequence. Clustering defaults to
5 clusters and 20 iterations; see ``operators.document_kmeans`` for details.
"""

from collections.abc import Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
)

from minespark.functions.numbers import round_to_nine_decimals
from minespark.operators import documents
from minespark.operators.centroids import Centroids
from minespark.operators.document_kmeans import DEFAULT_SEED, DocumentVectors
from minespark.operators.ranking import top_n
from minespark.operators.text_model import TextModel
from minespark.sources.files import read_documents
from minespark.sources.reports import write_json_report
from minespark.sources.scratch import frees_scratch, materialize, new_scratch_path
from minespark.sources.store import TableStore
from minespark.sources.tables import (
    read_table,
    create_small_dataframe,
    table_path,
    write_table,
)

CLUSTERS = 5
ITERATIONS = 20
TOP_TERMS = 10
TOPIC_INITIALISATIONS = 3
INPUT_FORMATS = ("text", "parquet")


@frees_scratch
def run_text_kmeans(
    spark: SparkSession,
    input_path: str,
    feature: str,
    clusters: int,
    iterations: int,
    output: str,
    input_format: str = "text",
    slots: int | None = None,
    model: str | None = None,
) -> DataFrame:
    """Cluster documents by their 'tf' or 'tfidf' vectors and write sizes, errors and top terms to a JSON report.

    The input is text with one document per line, or Parquet with ``review_id`` and ``text``. If ``slots`` is set,
    terms are hashed into that many features to bound the model size. If ``model`` is set, the model is saved there.
    """
    distinct_docs = materialize(
        documents.deduplicate_documents(_read_texts(spark, input_path, input_format)),
        "documents",
    )
    vectors = DocumentVectors(distinct_docs, feature, slots=slots)
    centroids = vectors.fit([clusters], iterations)
    if model:
        TextModel(centroids, feature, vectors.idf, slots).save(TableStore(spark, model))
    summary = materialize(vectors.report(centroids, TOP_TERMS), "clusters")

    cluster_struct = struct(col("cluster").alias("id"), "size", "error", "terms")
    report = summary.agg(
        lit("K-Means").alias("algorithm"),
        coalesce(F.max("wsse"), lit(0.0)).alias("WSSE"),
        sort_array(collect_list(cluster_struct)).alias("clusters"),
    )
    write_json_report(report, output)
    return summary


@frees_scratch
def run_text_assignment(
    spark: SparkSession,
    input_path: str,
    model: str,
    output: str,
    input_format: str = "text",
) -> DataFrame:
    """Assign new documents to a saved model's clusters using its term weights, and write the assignments table."""
    return write_table(
        TextModel.load(TableStore(spark, model)).assign(
            _read_texts(spark, input_path, input_format)
        ),
        output,
    )


@frees_scratch
def run_word_assignment(
    spark: SparkSession, input_path: str, model: str, output: str
) -> DataFrame:
    """Assign reviews in Parquet (``review_id``, ``word``) rows to a saved model's clusters and write a table."""
    rows = spark.read.parquet(input_path).filter("review_id IS NOT NULL AND word != ''")
    words = rows.select("review_id", col("word").alias("term"))
    return write_table(
        TextModel.load(TableStore(spark, model)).assign_words(words), output
    )


def text_kmeans_tf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the reviews by term frequency and write the JSON report."""
    return _cluster_reviews(spark, data_dir, "tf", output)


def text_kmeans_tfidf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the reviews by TF-IDF weights and write the JSON report."""
    return _cluster_reviews(spark, data_dir, "tfidf", output)


def text_kmeans_hashed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the reviews by TF-IDF weights over 2 ** 20 hashed features. The report lists the original terms."""
    return _cluster_reviews(
        spark, data_dir, "tfidf", output, slots=documents.HASH_SLOTS
    )


def text_tfidf_assign_new(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a TF-IDF model on ``review_texts``, then reload it to assign the reviews in ``review_words``."""
    output = output or new_scratch_path(spark, "text-model")
    _cluster_reviews(
        spark, data_dir, "tfidf", f"{output}/report", model=f"{output}/model"
    )
    return run_word_assignment(
        spark,
        table_path(data_dir, "review_words"),
        f"{output}/model",
        f"{output}/assignments",
    )


def review_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated, tokenised documents with the number of source reviews for each."""
    distinct_docs = documents.deduplicate_documents(
        read_table(spark, data_dir, "review_texts")
    )
    tokenised = distinct_docs.withColumn("tokens", documents.tokens())
    table = tokenised.select(
        "review_id", "tokens", size("tokens").alias("token_count"), "copies"
    )
    return write_table(table, output or new_scratch_path(spark, "documents"))


def doc_hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sparse term-frequency vector over 2 ** 20 hashed features."""
    return documents.hashed_counts(
        documents.deduplicate_documents(read_table(spark, data_dir, "review_texts"))
    )


def term_idf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vocabulary with document frequencies and IDF weights, for reuse on new texts."""
    vocabulary = documents.vocabulary(_load_distinct_documents(spark, data_dir))
    return write_table(vocabulary, output or new_scratch_path(spark, "vocabulary"))


def doc_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's term frequencies and TF-IDF weights."""
    return documents.tf_idf(_load_distinct_documents(spark, data_dir))


def business_top_terms(
    spark: SparkSession, data_dir: str, n: int = TOP_TERMS
) -> DataFrame:
    """Return the ``n`` most distinctive terms in each business's reviews, ranked by TF-IDF."""
    return documents.top_tfidf_terms(
        read_table(spark, data_dir, "review_texts"), "business_id", n
    )


def text_kmeans_assignments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each document's TF-IDF cluster and its squared distance to the centroid."""
    vectors = DocumentVectors(_load_distinct_documents(spark, data_dir), "tfidf")
    assignments = vectors.assign(vectors.fit([CLUSTERS], ITERATIONS))
    return write_table(assignments, output or new_scratch_path(spark, "assignments"))


def text_kmeans_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the term-frequency model and save its sparse centroids for assigning new reviews."""
    store = TableStore(spark, output or new_scratch_path(spark, "centroids"))
    DocumentVectors(_load_distinct_documents(spark, data_dir)).fit(
        [CLUSTERS], ITERATIONS
    ).save(store)
    return store.read("centroids")


def text_kmeans_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run term-frequency k-means, checkpointing each iteration to ``output`` and resuming from any saved state.

    Returns the training history: the squared error and number of reassigned documents for each iteration.
    """
    store = TableStore(spark, output or new_scratch_path(spark, "kmeans-progress"))
    trace = store.properties.get("trace", [])
    if len(trace) < iterations:
        vectors = DocumentVectors(_load_distinct_documents(spark, data_dir))
        if "centroids" not in store:
            vectors.start([CLUSTERS]).save(store, trace=trace)
        current_centroids = Centroids.load(store)
        # The previous version holds the centroids used for assignment in the last completed iteration.
        previous_centroids = (
            Centroids.load(TableStore(spark, store.path, store.version - 1))
            if trace
            else None
        )
        with vectors.iterations(
            current_centroids, previous_centroids
        ) as iteration_results:
            for iteration in islice(iteration_results, iterations - len(trace)):
                trace = [
                    *trace,
                    [
                        len(trace) + 1,
                        float(iteration.errors.sum()),
                        int(iteration.moved.sum()),
                    ],
                ]
                if iteration.moved.any():
                    iteration.centroids.save(store, trace=trace)
                else:
                    store.commit(trace=trace)
    return create_small_dataframe(
        spark, trace[:iterations], "iteration int, wsse double, moved bigint"
    )


def text_kmeans_k_sweep(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = (2, 5, 8)
) -> DataFrame:
    """Return cluster sizes and squared error for each k, fitting all models in the same passes over the data."""
    vectors = DocumentVectors(_load_distinct_documents(spark, data_dir))
    centroids = vectors.fit(k_values, ITERATIONS)
    metrics = vectors.measure(centroids)
    rows = [
        (k, metrics.sizes[span].tolist(), float(metrics.errors[span].sum()))
        for k, span in zip(k_values, centroids.spans, strict=True)
    ]
    return create_small_dataframe(
        spark, rows, "k int, sizes array<bigint>, wsse double"
    )


def text_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster L2-normalised TF-IDF vectors so that clusters reflect topic rather than document length.

    Uses the best of several initialisations. Returns each document's cluster, numbered by descending size,
    and writes each cluster's size and top terms.
    """
    vectors = DocumentVectors(_load_distinct_documents(spark, data_dir), "unit")
    centroids = _fit_topic_centroids(vectors)
    topics = vectors.report(centroids, TOP_TERMS).select("cluster", "size", "terms")
    write_table(topics, output or new_scratch_path(spark, "topics"))
    return vectors.assign(centroids).select("review_id", "cluster")


def text_cluster_exemplars(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` reviews nearest each centroid in L2-normalised TF-IDF space, to help label the topics."""
    vectors = DocumentVectors(_load_distinct_documents(spark, data_dir), "unit")
    assignments = vectors.assign(_fit_topic_centroids(vectors)).withColumn(
        "sq_distance", round_to_nine_decimals(col("sq_distance"))
    )
    # Safe to broadcast: at most n rows per topic.
    nearest = broadcast(
        top_n(assignments, ["cluster"], ["sq_distance", "review_id"], n)
    )
    return vectors.documents.join(nearest, "review_id").select(
        "cluster", "rank", "review_id", "sq_distance", "text"
    )


def text_cluster_word_pairs(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` word pairs by document frequency in each term-frequency cluster."""
    vectors = DocumentVectors(_load_distinct_documents(spark, data_dir))
    labels = vectors.assign(vectors.fit([CLUSTERS], ITERATIONS)).select(
        "review_id", "cluster"
    )
    labelled = materialize(
        vectors.documents.join(labels, "review_id"), "labelled-documents"
    )
    return documents.top_word_pairs(labelled, n, min_support=2)


def _fit_topic_centroids(vectors: DocumentVectors) -> Centroids:
    """Fit several initialisations and return the best model's centroids, largest cluster first.

    The best model has the fewest empty clusters, with ties broken by lowest squared error.
    """
    seeds = [
        f"{DEFAULT_SEED}-{init_index}" for init_index in range(TOPIC_INITIALISATIONS)
    ]
    candidates = vectors.fit([CLUSTERS] * TOPIC_INITIALISATIONS, ITERATIONS, seeds)
    metrics = vectors.measure(candidates)
    best_span = min(
        candidates.spans,
        key=lambda span: ((metrics.sizes[span] == 0).sum(), metrics.errors[span].sum()),
    )
    return candidates.renumbered(
        (
            best_span.start + np.argsort(-metrics.sizes[best_span], kind="stable")
        ).tolist()
    )


def _read_texts(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"input_format must be one of {INPUT_FORMATS}, not {input_format!r}"
        )
    return (
        read_documents(spark, path)
        if input_format == "text"
        else spark.read.parquet(path)
    )


def _cluster_reviews(
    spark: SparkSession, data_dir: str, feature: str, output: str | None, **options
) -> DataFrame:
    input_path = table_path(data_dir, "review_texts")
    output = output or new_scratch_path(spark, "cluster-report")
    return run_text_kmeans(
        spark,
        input_path,
        feature,
        CLUSTERS,
        ITERATIONS,
        output,
        input_format="parquet",
        **options,
    )


def _load_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        documents.deduplicate_documents(read_table(spark, data_dir, "review_texts")),
        "documents",
    )
