"""Convert review texts into documents, term counts and term weights.

*Documents* have the schema (review_id, text, copies), where ``text`` is the tokens joined by single spaces.
"""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    split,
    struct,
    unwrap_udt,
    zip_with,
)

from minespark.functions.numbers import round_to_nine_decimals
from minespark.functions.text import (
    has_token,
    inverse_document_frequency,
    normalise_spaces,
    tokenize,
)
from minespark.operators.cooccurrence import Groups, frequent_pairs
from minespark.operators.ranking import top_n
from minespark.operators.skew import skew_join, repartition_small_input
from minespark.sources.scratch import materialize

HASH_SLOTS = 1 << 20


def deduplicate_documents(texts: DataFrame) -> DataFrame:
    """Deduplicate texts by token sequence, keeping the smallest id. Texts with no tokens are dropped."""
    cleaned = texts.filter(has_token(col("text"))).withColumn(
        "text", normalise_spaces(col("text"))
    )
    deduplicated = cleaned.groupBy("text").agg(
        F.min("review_id").alias("review_id"), F.count("*").alias("copies")
    )
    return deduplicated.select("review_id", "text", "copies")


def tokens() -> Column:
    """Split a document into tokens, preserving order and duplicates."""
    return split("text", " ")


def term_counts(documents: DataFrame) -> DataFrame:
    """Return (review_id, term, tf). Repartitions before exploding to avoid shuffling one row per token."""
    terms = documents.repartition("review_id").select(
        "review_id", explode(tokens()).alias("term")
    )
    return terms.groupBy("review_id", "term").agg(F.count("*").alias("tf"))


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return (term, documents, occurrences, idf) for materialized documents, using one aggregation by term."""
    tokenized = documents.select(tokens().alias("tokens")).withColumn(
        "distinct", array_distinct("tokens")
    )
    # Explode each document's distinct terms followed by all its tokens, so one aggregation can count both.
    exploded = tokenized.select(
        size("distinct").alias("distinct"),
        posexplode(concat("distinct", "tokens")).alias("place", "term"),
    )
    is_distinct_term = col("place") < col("distinct")
    counts = exploded.groupBy("term").agg(
        count_if(is_distinct_term).alias("documents"),
        count_if(~is_distinct_term).alias("occurrences"),
    )
    return counts.withColumn(
        "idf", inverse_document_frequency(col("documents"), documents.count())
    )


@dataclass(frozen=True)
class Idf:
    """Fitted IDF ``weights`` (term, idf), reusable on new texts. ``documents`` is the training corpus size."""

    weights: DataFrame
    documents: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "Idf":
        return cls(vocabulary(documents).select("term", "idf"), documents.count())

    @property
    def of_unseen(self) -> Column:
        """The IDF weight of an out-of-vocabulary term."""
        return inverse_document_frequency(lit(0), self.documents)


def tf_idf(documents: DataFrame) -> DataFrame:
    """Return (review_id, term, tf, tfidf) for materialized documents, without normalisation or frequency cutoffs."""
    weights = materialize(vocabulary(documents).select("term", "idf"), "idf")
    weighted = skew_join(
        materialize(term_counts(documents), "term-counts"), weights, "term"
    )
    return weighted.select(
        "review_id", "term", "tf", (col("tf") * col("idf")).alias("tfidf")
    )


def hashed_counts(documents: DataFrame, num_slots: int = HASH_SLOTS) -> DataFrame:
    """Return (review_id, slots, counts, token_count): fixed-size sparse count vectors that need no vocabulary."""
    hashing_tf = HashingTF(inputCol="tokens", outputCol="vector", numFeatures=num_slots)
    vector = unwrap_udt("vector")
    return hashing_tf.transform(documents.withColumn("tokens", tokens())).select(
        "review_id",
        vector["indices"].alias("slots"),
        vector["values"].cast("array<int>").alias("counts"),
        size("tokens").alias("token_count"),
    )


def hashed_documents(documents: DataFrame, num_slots: int) -> DataFrame:
    """Return (review_id, text) with each token replaced by its hash slot index, for weighting and clustering."""
    repeated = zip_with(
        "slots", "counts", lambda slot, count: array_repeat(slot.cast("string"), count)
    )
    return hashed_counts(documents, num_slots).select(
        "review_id", array_join(flatten(repeated), " ").alias("text")
    )


def hashed_terms(df: DataFrame, num_slots: int) -> DataFrame:
    """Replace each row's ``term`` with its hash slot index, using the same hashing as ``hashed_documents``."""
    hashing_tf = HashingTF(inputCol="term", outputCol="vector", numFeatures=num_slots)
    hashed = hashing_tf.transform(df.withColumn("term", array("term")))
    return hashed.withColumn(
        "term", unwrap_udt("vector")["indices"][0].cast("string")
    ).drop("vector")


def top_tfidf_terms(texts: DataFrame, key: str, n: int) -> DataFrame:
    """Return the top ``n`` terms by TF-IDF for each ``key``, treating all of a key's texts as one document."""
    terms = repartition_small_input(texts.filter(col(key).isNotNull())).select(
        key, explode(tokenize(col("text"))).alias("term")
    )
    counts = materialize(
        terms.groupBy(key, "term").agg(F.count("*").alias("tf")), "pooled-terms"
    )
    num_documents = counts.select(key).distinct().count()
    weights = counts.groupBy("term").agg(
        inverse_document_frequency(F.count("*"), num_documents).alias("idf")
    )
    scored = skew_join(counts, weights, "term").withColumn(
        "score", round_to_nine_decimals(col("tf") * col("idf"))
    )
    return top_n(scored, [key], [desc("score"), "term"], n).select(
        key, "rank", "term", "tf", "score"
    )


def top_word_pairs(documents: DataFrame, n: int, min_support: int) -> DataFrame:
    """Return the top ``n`` word pairs by document frequency for each ``cluster`` of materialized documents.

    A pair's support cannot exceed that of either word. The first pass pairs each cluster's most frequent words
    to get a lower bound on support, and the exact second pass pairs only the words that meet that bound.
    """
    words = documents.select(
        "review_id", "cluster", explode(array_distinct(tokens())).alias("term")
    )
    words = materialize(words, "words")
    doc_freqs = (
        words.groupBy("cluster", "term").count().filter(col("count") >= min_support)
    )
    doc_freqs = materialize(doc_freqs, "cluster-terms")

    def find_top_pairs(terms: DataFrame) -> DataFrame:
        members = skew_join(words, terms, ["cluster", "term"], "left_semi")
        members = materialize(
            members.select("review_id", struct("cluster", "term").alias("word")),
            "members",
        )
        pairs = frequent_pairs(
            Groups.of(members, ["review_id"], "word"), min_support
        ).select(
            "word_a.cluster",
            col("word_a.term").alias("word_a"),
            col("word_b.term").alias("word_b"),
            "support",
        )
        return top_n(pairs, ["cluster"], [desc("support"), "word_a", "word_b"], n)

    first_pass = find_top_pairs(
        top_n(doc_freqs, ["cluster"], [desc("count"), "term"], n)
    )
    bounds = first_pass.filter(col("rank") == n).select(
        "cluster", col("support").alias("bar")
    )
    candidates = skew_join(doc_freqs, bounds, "cluster", "left").filter(
        col("count") >= coalesce("bar", lit(0))
    )
    cluster_sizes = documents.groupBy("cluster").count()
    share = (col("support") / col("count")).alias("share")
    top_pairs = find_top_pairs(materialize(candidates, "contenders")).join(
        cluster_sizes, "cluster"
    )
    return top_pairs.select("cluster", "rank", "word_a", "word_b", "support", share)
