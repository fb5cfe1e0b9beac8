"""Predict quality grades using ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features gives each document a latent score, and ordered thresholds map scores to
grades. The outputs are an expected grade for ranking and the probability of reaching a given grade for filtering.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from minespark.llm.batches import (
    annotate,
    filter_rows,
    lengths_to_offsets,
    sanitise_text,
)
from minespark.llm.training import (
    Adagrad,
    SparseRows,
    labelled_sample,
    minibatches,
    sigmoid,
)
from minespark.llm.words import Words, hash_strings, mix64

MAX_EXAMPLES = 20_000

_BUCKET_BITS = 16
_STEPS = 1000
# Binary layout of one sparse feature in the training sample.
_ENTRY = np.dtype([("column", "<u2"), ("value", "<f2")])


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model whose ascending ``thresholds`` separate adjacent ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(
        self,
        docs: DataFrame,
        min_grade: int,
        text: str = "text",
        keep: list[str] | None = None,
    ) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

        Retains the ``keep`` columns (all by default), replacing any named like an output column. Null text is treated
        as empty. A model trained without ratings returns a null grade and a probability of 1 for every text.
        """

        def score_batch(texts: pa.Array) -> list:
            if not len(self.grades):
                return [[None] * len(texts), np.ones(len(texts))]
            probs = self._chances(texts)
            return [
                probs @ self.grades,
                np.minimum(1, probs @ (self.grades >= min_grade)),
            ]

        return annotate(
            docs,
            sanitise_text(text),
            "expected_grade double, tail_probability double",
            score_batch,
            keep,
        )

    def select(
        self,
        docs: DataFrame,
        min_grade: int,
        min_probability: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Filter to rows whose probability of ``min_grade`` or higher is at least ``min_probability``."""
        if not len(self.grades):
            return docs
        meets_min = self.grades >= min_grade
        return filter_rows(
            docs,
            sanitise_text(text),
            lambda texts: self._chances(texts) @ meets_min >= min_probability,
        )

    def _chances(self, texts: pa.Array) -> np.ndarray:
        cumulative_probs = sigmoid(
            self.thresholds - text_features(texts).times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    grade: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a model on at most ``max_examples`` rated documents. Grades are integers; higher is better.

    Null grades and ids are ignored. Examples are deduplicated by id, keeping the highest grade.
    """
    sample_df = labelled_sample(docs, ratings, grade, max_examples, id, text)
    features_df = annotate(
        sample_df, col("text"), "entries binary", _packed_features, ["id", "label"]
    )
    examples = sorted(
        features_df.groupBy("id", "label")
        .agg(F.min("entries").alias("entries"))
        .toLocalIterator(True)
    )
    ratings = np.array([example.label for example in examples], np.int64)
    return train([example.entries for example in examples], ratings, seed)


def text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features: words, word shapes, shape bigrams, and log-bucketed word frequency and text length.

    Each value is ``sqrt(feature count / word count)``, so similar texts of different lengths get similar vectors.
    """
    words = Words.of(texts)
    vocabulary = words.vocabulary
    lengths = words.count()
    shape_hashes = hash_strings(_word_shapes(vocabulary))[words.code]
    term_counts = SparseRows.counting(words.row, words.code, len(texts))
    bigram_starts = np.flatnonzero(words.row[1:] == words.row[:-1])
    is_repeat = words.code[bigram_starts] == words.code[bigram_starts + 1]
    families = [
        (words.row, hash_strings(pc.utf8_lower(vocabulary))[words.code]),
        (words.row, shape_hashes),
        (
            words.row[bigram_starts],
            mix64(shape_hashes[bigram_starts])
            + shape_hashes[bigram_starts + 1]
            + is_repeat,
        ),
        (
            words.row,
            np.repeat(
                np.frexp(term_counts.value)[1], term_counts.value.astype(np.int64)
            ),
        ),
        (words.row, np.frexp(lengths)[1][words.row]),
    ]
    hashes = np.concatenate(
        [
            mix64(mix64(keys) + np.uint64(family))
            for family, (_, keys) in enumerate(families)
        ]
    )
    buckets = hashes >> np.uint64(64 - _BUCKET_BITS)
    counts = SparseRows.counting(
        np.concatenate([rows for rows, _ in families]), buckets, len(texts)
    )
    return replace(
        counts,
        value=np.sqrt(counts.value / counts.per_entry(lengths), dtype=np.float32),
    )


def train(examples: list[bytes], ratings: np.ndarray, seed: int) -> QualityModel:
    """Train by maximum likelihood, sorting the thresholds after every step to keep them ordered."""
    grades, grade_indices, counts = np.unique(
        ratings, return_inverse=True, return_counts=True
    )
    cum_counts = np.cumsum(counts)[:-1]
    model = QualityModel(
        grades,
        np.log(cum_counts / (len(ratings) - cum_counts)),
        np.zeros(1 << _BUCKET_BITS),
    )
    weight_opt = Adagrad(model.weights, 0.5)
    threshold_opt = Adagrad(model.thresholds, 0.5)
    for indices in minibatches(len(ratings), _STEPS, np.random.default_rng(seed)):
        packed = [examples[i] for i in indices]
        entries = np.frombuffer(b"".join(packed), _ENTRY)
        offsets = lengths_to_offsets(list(map(len, packed))) // _ENTRY.itemsize
        batch = SparseRows(
            offsets, entries["column"], entries["value"].astype(np.float32)
        )
        y = grade_indices[indices]
        cutpoints = np.r_[-np.inf, model.thresholds, np.inf]
        scores = batch.times(model.weights)
        lower_cdf = sigmoid(cutpoints[y] - scores)
        upper_cdf = sigmoid(cutpoints[y + 1] - scores)
        scaled_probs = np.maximum(upper_cdf - lower_cdf, 1e-9) * len(indices)
        cutpoint_grad = np.bincount(
            y, lower_cdf * (1 - lower_cdf) / scaled_probs, len(cutpoints)
        )
        cutpoint_grad -= np.bincount(
            y + 1, upper_cdf * (1 - upper_cdf) / scaled_probs, len(cutpoints)
        )
        weight_opt.step(
            batch.transposed_times(
                (1 - lower_cdf - upper_cdf) / len(indices), len(model.weights)
            )
        )
        threshold_opt.step(cutpoint_grad[1:-1])
        model.thresholds.sort()
    return model


def _packed_features(texts: pa.Array) -> list:
    features = text_features(texts)
    entries = np.empty(len(features.column), _ENTRY)
    entries["column"], entries["value"] = features.column, features.value
    return [
        [
            row_entries.tobytes()
            for row_entries in np.split(entries, features.offsets[1:-1])
        ]
    ]


def _word_shapes(words: pa.StringArray) -> pa.StringArray:
    """Map each word to its shape, e.g. ``Hello,`` to ``Aa,`` and ``3rd`` to ``0a``."""
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
        (r"[\p{Lu}\p{Lt}]+", "A"),
        (r"\pN+", "0"),
    ):
        words = pc.replace_substring_regex(words, pattern, replacement)
    return words
