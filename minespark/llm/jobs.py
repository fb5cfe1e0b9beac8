"""Jobs that run each corpus operator over its full input table with production settings.

Each job returns one row per input row or chunk. Large outputs such as token ids are replaced with digests.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from minespark.llm import (
    corpus,
    licenses,
    quality_classifier,
    quality_rules,
    toxicity,
    warc,
)
from minespark.llm.bpe import BytePairCodec, read_ranks
from minespark.llm.capture_index import build_capture_index
from minespark.llm.embedding_dedup import near_duplicates
from minespark.llm.jaccard_join import JaccardJoin
from minespark.llm.packing import pack
from minespark.llm.pieces import chunk_documents
from minespark.llm.secret_scan import BASE_RULES, ScanResultStore
from minespark.sources.scratch import materialize, new_scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
GOOD_GRADE = 1


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of base rule findings, plus all ``spans``.

    Spans are formatted as ``kind:start:end``. Pass a ``ledger`` directory to make subsequent scans incremental.
    """
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    scanned = ScanResultStore(spark, ledger or new_scratch_path(spark, "ledger")).scan(
        docs
    )
    base_findings = F.filter(
        "findings", lambda finding: finding["rule"] < len(BASE_RULES)
    )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(base_findings, lambda finding: finding["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(count_findings(rule.kind) for rule in BASE_RULES),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's multilingual BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(
        spark,
        read_ranks(corpus.tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)),
    )
    return codec.round_trip(
        corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and ``predicted`` label. Training excludes ``held_out`` labels."""
    docs = corpus.read(spark, data_dir, "documents")
    labels = corpus.read(spark, data_dir, "labels")
    scored = toxicity.fit(docs, labels.filter(~_is_holdout())).score(
        docs, keep=["doc_id"]
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base license phrase positions, all matched template ``labels`` and maximum coverage."""
    scanned = licenses.scan(corpus.read(spark, data_dir, "documents"))
    scanned = scanned.withColumn(
        "base",
        F.filter("spans", lambda span: span["template"] < len(licenses.BASE_PHRASES)),
    )

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document chunk a position in a 1,024-token training sequence."""
    return build_packing_plan(corpus.read(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack ``docs``, returning each chunk's document position, token id checksum and sequence position."""
    tokenizer_path = corpus.tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    chunks = chunk_documents(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (same label, cosine similarity >= 0.93), connected component and keep flag."""
    return near_duplicates(corpus.read(spark, data_dir, "embeddings"))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawled_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Write the pages to WARC files in ``output``, read them back and return each page's capture index entry.

    The source table has no capture timestamps, so ``crawled_at`` is used for every page.
    """
    output_dir = output or new_scratch_path(spark, "warc")
    warc.write_archives(
        corpus.read(spark, data_dir, "pages"), output_dir, lit(crawled_at)
    )
    records = materialize(
        warc.read_archives(spark, output_dir, payloads=False), "records"
    )
    captures = warc.resolve_revisits(records).drop("record_id", "refers_to_record")
    return build_capture_index(captures).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture",
        "position",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of a good grade, and whether that is at least 0.5."""
    docs = corpus.read(spark, data_dir, "documents")
    labels = corpus.read(spark, data_dir, "labels")
    scored = quality_classifier.fit(docs, labels).score(
        docs, GOOD_GRADE, keep=["doc_id"]
    )
    return scored.withColumn("kept", col("tail_probability") >= 0.5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, base rule failure flag, keep flag and anomaly score."""
    metrics = materialize(
        quality_rules.measure(corpus.read(spark, data_dir, "documents")), "measured"
    )
    results = quality_rules.fit(metrics, corpus.read(spark, data_dir, "labels")).judge(
        metrics
    )
    return results.select(
        "doc_id", *quality_rules.COUNTS[:5], "base_failed", "kept", "anomaly"
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster id and link count at a word 5-gram Jaccard similarity of at least 0.8."""
    return JaccardJoin().classes(corpus.read(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    """Return a predicate that selects a deterministic 20% holdout set by hashing ``doc_id``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
