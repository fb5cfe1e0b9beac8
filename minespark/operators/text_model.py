"""A fitted document clustering model, with the state needed to assign new texts to clusters."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    nullif,
    sign,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from minespark import limits
from minespark.functions.numbers import zero_below
from minespark.functions.text import has_token, normalise_spaces
from minespark.operators.centroids import Centroids
from minespark.operators.document_kmeans import (
    NEGLIGIBLE,
    TIE_TOLERANCE,
    DocumentVectors,
)
from minespark.operators.documents import Idf, hashed_terms
from minespark.operators.skew import fan_out_join
from minespark.session import get_full_parallelism
from minespark.sources.scratch import materialize
from minespark.sources.store import Replace, TableStore

# Salt frequent terms into shards this many times smaller than usual, since several may land in the same task.
SHARD_MULTIPLIER = 4


@dataclass(frozen=True)
class TextModel:
    """Centroids and their ``feature`` type, with optional ``idf`` weights and hash bucket count (``slots``)."""

    centroids: Centroids
    feature: str = "tf"
    idf: Idf | None = None
    slots: int | None = None

    @classmethod
    def load(cls, store: TableStore) -> "TextModel":
        idf = (
            Idf(store.read("idf"), store.properties["documents"])
            if "idf" in store
            else None
        )
        return cls(
            Centroids.load(store),
            store.properties.get("feature", "tf"),
            idf,
            store.properties.get("slots"),
        )

    def save(self, store: TableStore) -> None:
        """Save centroids and IDF weights in one atomic commit, so readers never see a mix of different fits."""
        idf_kwargs = (
            {"idf": Replace(self.idf.weights), "documents": self.idf.documents}
            if self.idf
            else {}
        )
        self.centroids.save(store, feature=self.feature, slots=self.slots, **idf_kwargs)

    def assign(self, texts: DataFrame) -> DataFrame:
        """Return (review_id, cluster, sq_distance) for every row; the last two are null for texts without tokens."""
        text = col("text")
        documents = texts.filter(has_token(text)).withColumn(
            "text", normalise_spaces(text)
        )
        assigned = DocumentVectors(
            documents, self.feature, self.idf, self.slots
        ).assign(self.centroids)
        return assigned.unionByName(
            texts.filter(~has_token(text)).select("review_id"), allowMissingColumns=True
        )

    def assign_words(self, words: DataFrame) -> DataFrame:
        """Return (review_id, word_count, unknown_words, cluster, sq_distance) from one (review_id, term) row per word.

        Distances are summed over terms, so a review is never collected into one row. If there are no centroids,
        ``cluster`` and ``sq_distance`` are null.
        """
        # Word rows compress so well that partitions sized by bytes would hold far too many rows.
        num_partitions = max(
            get_full_parallelism(words),
            math.ceil(words.count() / limits.TASK_WORDS.of(words)),
        )
        words = hashed_terms(words, self.slots) if self.slots else words
        counts = (
            words.repartition(num_partitions, "review_id", "term")
            .groupBy("review_id", "term")
            .count()
        )
        counts = materialize(counts, "word-counts")
        coordinates = map_from_entries(collect_list(struct("cluster", "weight"))).alias(
            "coordinates"
        )
        vocab, weight = self.centroids.table.groupBy("term").agg(coordinates), col(
            "count"
        ).cast("double")
        if self.idf:
            vocab, weight = vocab.join(
                self.idf.weights, "term", "right"
            ), weight * coalesce("idf", self.idf.of_unseen)
        centroid_sq_norms = self.centroids.squared_lengths.tolist()
        dot_products = [
            F.sum(weight * coalesce(col("coordinates")[n], lit(0.0)))
            for n in range(len(centroid_sq_norms))
        ]
        doc_sq_norm = F.sum(weight * weight)
        if self.feature == "unit":
            dot_products = [
                coalesce(try_divide(dot, sqrt(doc_sq_norm)), lit(0.0))
                for dot in dot_products
            ]
            doc_sq_norm = sign(doc_sq_norm)
        distances = array(
            *(
                doc_sq_norm - 2 * dot + sq_norm
                for dot, sq_norm in zip(dot_products, centroid_sq_norms)
            )
        )
        joined = fan_out_join(
            counts,
            vocab.withColumn("known", lit(True)),
            "term",
            SHARD_MULTIPLIER,
            num_partitions,
            "left",
        )
        reviews = joined.groupBy("review_id").agg(
            F.sum("count").alias("word_count"),
            F.sum(when(col("known"), 0).otherwise(col("count"))).alias("unknown_words"),
            distances.cast("array<double>").alias("distances"),
        )
        is_nearest = transform(
            "distances",
            lambda distance: distance <= array_min("distances") + TIE_TOLERANCE,
        )
        labelled = reviews.withColumn(
            "cluster", nullif(array_position(is_nearest, True), lit(0)).cast("int") - 1
        )
        distance = zero_below(get("distances", "cluster"), NEGLIGIBLE)
        return labelled.withColumn("sq_distance", distance).drop("distances")
