"""Lloyd's k-means on sparse document vectors, with initialization that is reproducible on any Spark cluster.

Spark ML's k-means does not accept initial centroids and keeps dense, vocabulary-sized centroids on every executor.
Here each iteration is a single pass: a task assigns the documents in its blocks and emits deltas per cluster and
term for the reassigned documents only, so the shuffle shrinks as the clustering converges.
Small centroids are broadcast. Large ones stay in a DataFrame, and each block is joined to the rows for its terms.
Several clusterings can be fitted in the same passes.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    sha2,
    sort_array,
    struct,
)

from minespark import limits
from minespark.functions.numbers import zero_below
from minespark.operators.centroids import Centroids
from minespark.operators.document_blocks import (
    Block,
    block_terms,
    pack_documents,
    with_term_rows,
)
from minespark.operators.documents import Idf, hashed_documents, tokens
from minespark.operators.ranking import top_n
from minespark.session import cached, get_full_parallelism
from minespark.sources.scratch import materialize

# 'tf' is raw term counts, 'tfidf' weights them by IDF, and 'unit' is L2-normalised TF-IDF.
FEATURES = ("tf", "tfidf", "unit")
DEFAULT_SEED = "20181031"
# Distances within this tolerance are tied; ties resolve to the lowest cluster index.
TIE_TOLERANCE = 1e-9
# Squared distances below this are reported as 0.
NEGLIGIBLE = 1e-6

# A row with a null term holds cluster-level statistics: squared error, size and newly assigned document count.
_SUMS = "cluster int, term string, total double, documents long, moved long"

# The labels from a pass: materialized per block or, when recomputing is cheaper, the centroids that produced them.
Assignment = DataFrame | Centroids


@dataclass(frozen=True)
class Iteration:
    """Per-cluster size, squared error and newly assigned document count, along with the updated centroids."""

    sizes: np.ndarray
    errors: np.ndarray
    moved: np.ndarray
    centroids: Centroids
    # Provides this iteration's labels to the next iteration.
    assignment: Assignment


class DocumentVectors:
    """Feature vectors for materialized documents, and the k-means operations on them.

    IDF weights are fitted on the documents unless a fitted ``idf`` is given. If ``slots`` is set, terms are
    hashed into that many features, so the model stores no vocabulary.
    """

    def __init__(
        self,
        documents: DataFrame,
        feature: str = "tf",
        idf: Idf | None = None,
        slots: int | None = None,
    ):
        if feature not in FEATURES:
            raise ValueError(f"feature must be one of {FEATURES}, not {feature!r}")
        self.spark = documents.sparkSession
        self.documents = documents
        self._unit_length = feature == "unit"
        self._is_hashed = bool(slots)
        corpus = (
            materialize(hashed_documents(documents, slots), "hashed-documents")
            if slots
            else documents
        )
        self.idf = None if feature == "tf" else idf or Idf.fit(corpus)
        self._blocks = pack_documents(corpus, self.idf)
        # For distributed centroids, partition and sort the inputs of both joins once rather than in every pass.
        num_partitions = get_full_parallelism(documents)
        self._blocks_by_id = self._blocks.repartition(
            num_partitions, "block"
        ).sortWithinPartitions("block")
        self._terms = (
            block_terms(self._blocks)
            .repartition(num_partitions, "term")
            .sortWithinPartitions("term")
        )

    def start(self, ks: Sequence[int], seeds: Sequence[str] | None = None) -> Centroids:
        """Initialize each clustering's centroids from the ``k`` documents with the smallest SHA-256 of seed + text."""
        if min(ks) < 1:
            raise ValueError("a clustering needs at least one cluster")
        seeds = seeds or [DEFAULT_SEED] * len(ks)
        ids_by_seed = {seed: self._draw(seed, max(ks)) for seed in set(seeds)}
        samples = [ids_by_seed[seed][:k] for k, seed in zip(ks, seeds, strict=True)]
        initial_ids = np.array(
            [review_id for ids in samples for review_id in ids], dtype=np.int64
        )

        def init_centroids(
            block: Block, _: list[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            for cluster, review_id in enumerate(initial_ids):
                yield _term_sums(
                    block, cluster, (block.ids == review_id).astype(np.int8)
                )

        table = self._scan([], init_centroids, _SUMS).select(
            "cluster", "term", col("total").alias("weight")
        )
        coordinates = (
            table.toArrow()
            if self._means_stay_small(len(initial_ids))
            else materialize(table, "centroids")
        )
        return Centroids(self.spark, coordinates, tuple(map(len, samples)))

    @contextmanager
    def iterations(
        self, centroids: Centroids, previous: Centroids | None = None
    ) -> Iterator[Iterator[Iteration]]:
        """Iterate indefinitely from ``centroids``. After convergence, the last result repeats without recomputation."""

        def generate_iterations(
            current: Centroids, prev_assignment: Assignment | None
        ) -> Iterator[Iteration]:
            while (iteration := self._iterate(current, prev_assignment)).moved.any():
                if isinstance(prev_assignment, Centroids):
                    prev_assignment.release()
                yield iteration
                current = iteration.centroids
                prev_assignment = iteration.assignment
            yield from repeat(iteration)

        centroids = self._ready_to_move(centroids)
        with ExitStack() as stack:
            for df in (
                [self._blocks]
                if centroids.is_small
                else [self._blocks_by_id, self._terms]
            ):
                stack.enter_context(cached(df))
            yield generate_iterations(centroids, previous)

    def fit(
        self, ks: Sequence[int], num_iterations: int, seeds: Sequence[str] | None = None
    ) -> Centroids:
        """Return the centroids after ``num_iterations`` updates. An empty cluster keeps its centroid."""
        centroids = self.start(ks, seeds)
        with self.iterations(centroids) as iterations:
            for iteration in islice(iterations, num_iterations):
                centroids = iteration.centroids
        return centroids

    def measure(self, centroids: Centroids) -> Iteration:
        """Run one assignment pass to compute cluster sizes and squared errors."""
        return self._iterate(self._ready_to_move(centroids), None)

    def assign(self, centroids: Centroids) -> DataFrame:
        """Return (review_id, cluster, sq_distance) for each document's nearest centroid in a single clustering."""

        def assign_block(
            block: Block, distances: list[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            clusters, sq_distances = _nearest_centroids(distances[0])
            yield pa.record_batch(
                {
                    "review_id": block.ids,
                    "cluster": clusters,
                    "sq_distance": sq_distances,
                }
            )

        assignments = self._scan(
            [centroids], assign_block, "review_id long, cluster int, sq_distance double"
        )
        return assignments.withColumn(
            "sq_distance", zero_below(col("sq_distance"), NEGLIGIBLE)
        )

    def report(self, centroids: Centroids, num_terms: int) -> DataFrame:
        """Return (cluster, size, error, terms, wsse) for one clustering; ``terms`` lists the most frequent tokens."""
        sums = materialize(
            self._sums(replace(centroids, sums=None), None, raw_counts=True),
            "cluster-terms",
        )
        counts = sums.filter("term IS NOT NULL")
        if self._is_hashed:
            words = self.documents.join(self.assign(centroids), "review_id").withColumn(
                "term", explode(tokens())
            )
            counts = words.groupBy("cluster", "term").agg(count("*").alias("total"))
        top_terms = top_n(counts, ["cluster"], [desc("total"), "term"], num_terms)
        ranked_terms = sort_array(collect_list(struct("rank", "term")))["term"].alias(
            "terms"
        )
        clusters = sums.filter("term IS NULL").join(
            top_terms.groupBy("cluster").agg(ranked_terms), "cluster", "left"
        )
        error = zero_below(col("total"), NEGLIGIBLE)
        wsse = sums.filter("term IS NULL").agg(F.sum(error)).first()[0]
        return clusters.select(
            "cluster",
            col("documents").alias("size"),
            error.alias("error"),
            coalesce("terms", array()).alias("terms"),
            lit(wsse).cast("double").alias("wsse"),
        )

    @cached_property
    def _vocabulary_size(self) -> int:
        return block_terms(self._blocks).select("term").distinct().count()

    def _means_stay_small(self, num_clusters: int) -> bool:
        return self._vocabulary_size * num_clusters <= limits.BROADCAST_COORDINATES.of(
            self.documents
        )

    def _ready_to_move(self, centroids: Centroids) -> Centroids:
        """Clear sums from earlier runs, and convert the centroids to a DataFrame if they could later outgrow memory."""
        can_broadcast = self._means_stay_small(sum(centroids.ks))
        return replace(
            centroids,
            coordinates=centroids.coordinates if can_broadcast else centroids.table,
            sums=None,
        )

    def _draw(self, seed: str, sample_size: int) -> list[int]:
        sample = self.documents.orderBy(sha2(concat(lit(seed), "text"), 256)).limit(
            sample_size
        )
        return [row.review_id for row in sample.select("review_id").collect()]

    def _iterate(self, centroids: Centroids, previous: Assignment | None) -> Iteration:
        if centroids.is_small:
            sums = self._sums(centroids, previous).toArrow()
            assignment = centroids
            cluster_stats, deltas = sums.filter(
                pc.field("term").is_null()
            ), sums.drop_null().drop_columns("moved")
        else:
            sums = materialize(
                self._sums(centroids, previous, with_labels=True), "cluster-changes"
            )
            assignment = sums.select("block", "labels").dropna()
            sums = sums.filter("block IS NULL").drop("block", "labels")
            cluster_stats, deltas = sums.filter(
                "term IS NULL"
            ).toArrow(), sums.dropna().drop("moved")
        cluster_stats = cluster_stats.sort_by("cluster")
        sizes, errors, moved = (
            cluster_stats[name].to_numpy() for name in ("documents", "total", "moved")
        )
        return Iteration(
            sizes, errors, moved, centroids.moved(deltas, sizes), assignment
        )

    def _sums(
        self,
        centroids: Centroids,
        previous: Assignment | None,
        raw_counts: bool = False,
        with_labels: bool = False,
    ) -> DataFrame:
        """Assign the documents and return deltas to the centroids' sums, or full sums if the centroids have none.

        ``with_labels`` adds one row per ``block`` containing only its ``labels``.
        """
        spans = centroids.spans
        full_sums = centroids.sums is None
        has_stored_labels = isinstance(previous, DataFrame)

        def aggregate_block(
            block: Block, distances: list[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            batches, all_labels = [], []
            for index, span in enumerate(spans):
                (labels, errors), *prev_results = (
                    _nearest_centroids(matrix[:, span]) for matrix in distances
                )
                if has_stored_labels:
                    prev_labels = np.frombuffer(block.field("labels")[index], np.int32)
                else:
                    prev_labels = (
                        prev_results[0][0] if prev_results else np.full(len(labels), -1)
                    )
                all_labels.append(labels.tobytes())
                for label, cluster in enumerate(range(span.start, span.stop)):
                    is_member = labels == label
                    was_member = prev_labels == label
                    signs = is_member.astype(np.int8) - (0 if full_sums else was_member)
                    batches.append(_term_sums(block, cluster, signs, raw_counts))
                    stats = (
                        cluster,
                        None,
                        errors[is_member].sum(),
                        is_member.sum(),
                        (is_member & ~was_member).sum(),
                    )
                    batches.append(
                        pa.record_batch(
                            [[value] for value in stats], schema=batches[0].schema
                        )
                    )
            tables = [pa.Table.from_batches(batches)]
            if with_labels:
                tables.append(
                    pa.table({"block": [block.field("block")], "labels": [all_labels]})
                )
            yield from pa.concat_tables(
                tables, promote_options="default"
            ).combine_chunks().to_batches()

        models = (
            [centroids, previous] if isinstance(previous, Centroids) else [centroids]
        )
        schema = _SUMS + ", block long, labels array<binary>" * with_labels
        partial_sums = self._scan(
            models, aggregate_block, schema, previous if has_stored_labels else None
        )
        sum_cols = ["total", "documents", "moved"]
        keys = [name for name in partial_sums.columns if name not in sum_cols]
        return partial_sums.groupBy(keys).sum(*sum_cols).toDF(*keys, *sum_cols)

    def _scan(
        self,
        models: list[Centroids],
        func: Callable,
        schema: str,
        labels: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``func(block, distances)`` on every block, with a documents-by-clusters distance matrix per model."""
        blocks = (
            self._blocks
            if all(model.is_small for model in models)
            else self._blocks_by_id
        )
        if labels is not None:
            blocks = blocks.join(labels.hint("merge"), "block")
        for index, model in enumerate(models):
            if not model.is_small:
                blocks = with_term_rows(
                    blocks, self._terms, model.table, f"model_{index}"
                )
        unit_length = self._unit_length
        model_data = [(model.shared, model.squared_lengths) for model in models]

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    block = Block(batch[row : row + 1], unit_length)
                    distances = [
                        _distances(
                            block,
                            _coordinates_for(block, broadcast, f"model_{index}"),
                            squared_norms,
                        )
                        for index, (broadcast, squared_norms) in enumerate(model_data)
                    ]
                    yield from func(block, distances)
                    pa.default_memory_pool().release_unused()

        return blocks.mapInArrow(process_partition, schema)


def _coordinates_for(
    block: Block, broadcast: Broadcast | None, model_col: str
) -> dict[str, np.ndarray]:
    """Return the centroids' (slot, cluster, weight) for the block's terms, from ``broadcast`` or ``model_col``."""
    if broadcast is None:
        return block.delivered(model_col)
    terms, term_indices, clusters, weights = broadcast.value
    slots = pc.index_in(terms, block.terms).fill_null(-1).to_numpy()[term_indices]
    in_block = slots >= 0
    return {
        "slot": slots[in_block],
        "cluster": clusters[in_block],
        "weight": weights[in_block],
    }


def _distances(
    block: Block, coordinates: dict[str, np.ndarray], squared_norms: np.ndarray
) -> np.ndarray:
    weights = np.zeros((len(squared_norms), len(block.terms)))
    weights[coordinates["cluster"], coordinates["slot"]] = coordinates["weight"]
    distances = np.empty((len(block.ids), len(squared_norms)))
    for chunk in block.pieces(np.arange(len(block.ids))):
        dot_products = np.column_stack(
            [chunk.per_document(chunk.values * row[chunk.slots]) for row in weights]
        )
        distances[chunk.documents] = (
            chunk.per_document(chunk.values**2)[:, None]
            - 2 * dot_products
            + squared_norms
        )
    return distances


def _nearest_centroids(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    clusters = (
        distances <= distances.min(axis=1, keepdims=True) + TIE_TOLERANCE
    ).argmax(axis=1)
    return clusters.astype(np.int32), np.maximum(
        distances[np.arange(len(distances)), clusters], 0.0
    )


def _term_sums(
    block: Block, cluster: int, signs: np.ndarray, raw_counts: bool = False
) -> pa.RecordBatch:
    """Return per-term ``_SUMS`` rows for the documents added to (sign 1) or removed from (sign -1) a cluster."""
    totals, doc_counts, is_updated = (
        np.zeros(len(block.terms), dtype) for dtype in (np.float64, np.int64, bool)
    )
    for chunk in block.pieces(np.flatnonzero(signs)):
        values = chunk.counts.astype(np.float64) if raw_counts else chunk.values
        entry_signs = np.repeat(
            signs[chunk.documents].astype(np.int64), chunk.lengths
        ) * (values != 0)
        np.add.at(totals, chunk.slots, values * entry_signs)
        np.add.at(doc_counts, chunk.slots, entry_signs)
        is_updated[chunk.slots[entry_signs != 0]] = True
    slots = np.flatnonzero(is_updated)
    return pa.record_batch(
        {
            "cluster": np.full(len(slots), cluster, dtype=np.int32),
            "term": block.terms.take(slots),
            "total": totals[slots],
            "documents": doc_counts[slots],
            "moved": np.zeros(len(slots), dtype=np.int64),
        }
    )
