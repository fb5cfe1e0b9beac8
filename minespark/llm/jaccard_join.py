"""Jaccard similarity self-join on word n-grams, using a MinHash LSH forest (Bawa et al., 2005).

Each text's signature provides one label per tree. Sorting the labels is equivalent to building a prefix trie,
since texts with a common prefix become adjacent. The prefix is shortened until the target recall is reached, and
texts that share a prefix are then verified with exact Jaccard similarity.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from minespark.llm import minhash
from minespark.llm.batches import annotate, named, sanitise_text, unique_column_name
from minespark.llm.blobs import content_hash, row_key, split_by_bloom_filter, with_text
from minespark.llm.links import BLOCK_NODES, classes, verify_candidate_pairs
from minespark.operators.skew import skew_join
from minespark.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are lowercased and split on ASCII whitespace. A text shorter than ``width`` words is a single shingle; null
    or blank texts have no shingles and never match. There are no false positives, exact duplicates always match, and
    recall on other pairs is approximately ``recall`` or better. Each label has ``depth`` bytes, one per MinHash.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    seed: int = 0
    block_nodes: int = BLOCK_NODES

    def classes(
        self, docs: DataFrame, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``class_id`` (minimum id in its connected component) and ``n_links`` (direct matches).

        Repeated rows count as exact duplicates. Rows with a null id are matched like any other.
        """
        signatures, clusters = self._join(docs, id, text)
        return skew_join(
            signatures.select("id", "key"), clusters, "key", "left"
        ).select(
            col("id").alias(id),
            coalesce("class_id", "id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def deduplicate(
        self, docs: DataFrame, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Remove near-duplicates, keeping all unmatched rows and exactly one row with the minimum id per cluster."""
        signatures, clusters = self._join(docs, id, text)
        hash_col, row_key_col, keep_col = (
            unique_column_name(docs, name) for name in ("key", "holder", "stays")
        )
        is_canonical = col("leads") & col("id").eqNullSafe(col("class_id"))
        keep_flags = skew_join(
            signatures.drop("signature").distinct(), clusters, "key"
        ).select("key", "holder", is_canonical)
        keep_flags = materialize(
            keep_flags.toDF(hash_col, row_key_col, keep_col), "verdicts"
        )
        # Texts with no words get a null key so they are never treated as duplicates.
        keyed = docs.withColumns(
            {
                hash_col: when(sanitise_text(text).rlike(r"\S"), content_hash(text)),
                row_key_col: row_key([id]),
            }
        )
        candidates, unmatched = split_by_bloom_filter(
            keyed, hash_col, clusters.select("key")
        )
        flagged = skew_join(candidates, keep_flags, [hash_col, row_key_col], "left")
        deduplicated = (
            flagged.filter(coalesce(keep_col, lit(True)))
            .drop(keep_col)
            .dropDuplicates([hash_col, row_key_col])
        )
        return unmatched.unionByName(deduplicated).select(*map(named, docs.columns))

    @property
    def shortest_prefix(self) -> int:
        """Lower bound on prefix length: the longest that finds a pair at the threshold with probability ``recall``."""
        for length in range(self.depth, 0, -1):
            if 1 - (1 - self.threshold**length) ** self.trees >= self.recall:
                return length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def _join(self, docs: DataFrame, id: str, text: str) -> tuple[DataFrame, DataFrame]:
        key_cols = ["id", "key", "holder"]
        keyed = docs.select(
            named(id), content_hash(text), row_key([id]), sanitise_text(text)
        ).toDF(*key_cols, "text")
        signature_fn = partial(
            minhash.signatures,
            width=self.width,
            length=self.trees * self.depth,
            seed=self.seed,
        )
        signatures = annotate(
            keyed,
            col("text"),
            "signature binary",
            lambda texts: [signature_fn(texts)],
            key_cols,
        )
        signatures = materialize(signatures, "signatures")
        distinct_texts = (
            signatures.filter("signature IS NOT NULL")
            .groupBy("key", "signature")
            .agg(
                count("*").alias("weight"),
                F.min("id").alias("first_id"),
                F.min("holder").alias("holder"),
            )
        )
        nodes = materialize(
            distinct_texts.withColumn("node", monotonically_increasing_id()), "texts"
        )
        leaves = materialize(self._matched_leaves(nodes), "leaves")
        prefix = substring("label", 1, self._prefix_for_recall(leaves, nodes))

        def with_payload(members: DataFrame) -> DataFrame:
            candidates = nodes.select(
                "node", "weight", "holder", col("key").alias("blob")
            ).join(members, "node", "semi")
            texts = with_text(
                materialize(candidates, "wanted"), docs, [id], text
            ).dropDuplicates(["node"])
            payloads = texts.select("node", "weight", col("text").alias("payload"))
            return payloads.withColumn("bytes", octet_length("payload")).join(
                members, "node"
            )

        node_buckets = leaves.select("node", xxhash64("tree", prefix).alias("bucket"))
        within = partial(minhash.within_distance, self.width)
        links = verify_candidate_pairs(
            node_buckets, with_payload, within, 1 - self.threshold, self.block_nodes
        )
        return signatures, classes(nodes, links)

    def _matched_leaves(self, nodes: DataFrame) -> DataFrame:
        """Sort each tree's leaves by label and keep those that may share the shortest prefix with an adjacent leaf."""
        labels = (
            substring("signature", tree * self.depth + 1, self.depth)
            for tree in range(self.trees)
        )
        leaves = nodes.select("node", posexplode(array(*labels)).alias("tree", "label"))
        sorted_leaves = leaves.repartitionByRange(
            "tree", "label", "node"
        ).sortWithinPartitions("tree", "label", "node")
        leaf = struct(
            "node",
            xxhash64("tree", substring("label", 1, self.shortest_prefix)).alias(
                "ancestor"
            ),
        )
        return (
            annotate(
                sorted_leaves, leaf, "matched boolean, neighbour bigint", _neighbours
            )
            .filter("matched")
            .drop("matched")
        )

    def _prefix_for_recall(self, leaves: DataFrame, nodes: DataFrame) -> int:
        """Shorten the prefix until it covers ``recall`` of the adjacent leaf pairs that may meet the threshold."""
        signatures = nodes.select("node", "signature")
        pairs = (
            leaves.filter("neighbour IS NOT NULL")
            .select("node", "neighbour")
            .distinct()
        )
        pairs = pairs.join(signatures, "node").join(
            signatures.toDF("neighbour", "other"), "neighbour"
        )
        compare = partial(
            _longest_common_prefixes, self.trees, self.depth, self.threshold
        )
        matches = annotate(
            pairs, struct("signature", "other"), "longest int", compare, []
        )
        counts_by_length = dict(
            matches.filter("longest IS NOT NULL").groupBy("longest").count().collect()
        )
        length = self.depth
        n_covered = counts_by_length.get(self.depth, 0)
        while length > self.shortest_prefix and n_covered < self.recall * sum(
            counts_by_length.values()
        ):
            length -= 1
            n_covered += counts_by_length.get(length, 0)
        return length


def _longest_common_prefixes(
    trees: int, depth: int, threshold: float, pairs: pa.StructArray
) -> list:
    """Return each pair's longest common prefix length across trees, or null if the signatures are too dissimilar."""
    left, right = (
        np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        for column in pairs.flatten()
    )
    is_equal = (left == right).reshape(len(pairs), trees, depth)
    standard_error = np.sqrt(threshold * (1 - threshold) / (trees * depth))
    longest = np.logical_and.accumulate(is_equal, axis=2).sum(axis=2).max(axis=1)
    return [
        pa.array(
            longest, mask=is_equal.mean(axis=(1, 2)) < threshold - 4 * standard_error
        )
    ]


def _neighbours(leaves: pa.StructArray) -> list:
    """Return whether each sorted leaf may share its ancestor, and the previous node if it has the same ancestor."""
    node, ancestor = (column.to_numpy() for column in leaves.flatten())
    same_ancestor = ancestor[1:] == ancestor[:-1]
    # Always keep the first and last leaves, since their matches may be in another batch.
    return [
        np.r_[True, same_ancestor] | np.r_[same_ancestor, True],
        pa.array(np.roll(node, 1), mask=~np.r_[False, same_ancestor]),
    ]
