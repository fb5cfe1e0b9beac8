"""Build packed training sequences from raw documents: apply two quality filters, deduplicate, mask secrets, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the ``labels`` table.
All stages except the last preserve their input columns. See each operator for its handling of nulls, duplicate rows
and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from minespark.llm import corpus, jobs, quality_classifier, quality_rules
from minespark.llm.batches import unique_column_name
from minespark.llm.jaccard_join import JaccardJoin
from minespark.llm.secret_scan import ScanResultStore, redact
from minespark.sources.scratch import materialize, new_scratch_path, scratch_scope
from minespark.sources.tables import write_table


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short, repetitive or anomalous in their rule statistics."""
    metrics_df = materialize(quality_rules.measure(docs), "measured")
    return quality_rules.fit(metrics_df, corpus.read(spark, sf_dir, "labels")).select(
        docs
    )


def drop_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely low quality than high quality.

    The model is trained on labelled documents from the full corpus, since the rule filter leaves few negative examples.
    """
    model = quality_classifier.fit(
        corpus.read(spark, sf_dir, "documents"), corpus.read(spark, sf_dir, "labels")
    )
    return model.select(docs, jobs.GOOD_GRADE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with ``[SECRET]`` and update ``n_chars``. No documents are dropped."""
    findings_col = unique_column_name(docs, "findings")
    scanned_df = ScanResultStore(spark, new_scratch_path(spark, "ledger")).scan(
        docs, findings=findings_col
    )
    n_chars = when(size(findings_col) > 0, length("text")).otherwise(col("n_chars"))
    return (
        scanned_df.withColumn("text", redact("text", findings_col))
        .withColumn("n_chars", n_chars)
        .drop(findings_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", drop_by_rules),
    ("quality_classifier", drop_by_grade),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each writes Parquet under ``output`` and then cleans up its scratch tables."""
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
