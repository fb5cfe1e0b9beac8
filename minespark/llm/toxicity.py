"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot product of their
vectors. This lets the model learn that an insult and a group name are toxic together even if neither is alone.

Features are a binary bag of words, so a few words carry the same weight in a long text as in a short one.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    try_divide,
    xxhash64,
)

from minespark.llm.batches import (
    annotate,
    to_list_array,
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
from minespark.llm.words import Words, hash_strings
from minespark.sources.scratch import materialize

MAX_EXAMPLES = 50_000
MAX_TERMS = 4096
COMMON_TERMS = 16

_STEPS = 1500
_PENALTY = 40.0
_DECAY_OF_STRONG, _DECAY_OF_COMMON = 0.1, 2.0
# G-test score that about one in two million unrelated terms reaches by chance.
_STRONG_EVIDENCE = 25.0


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine. ``terms`` are sorted hashes; ``weights`` and each ``factors`` row align with them."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(
        self, docs: DataFrame, text: str = "text", keep: list[str] | None = None
    ) -> DataFrame:
        """Return the ``keep`` columns (all by default) plus a ``score`` in [0, 1], replacing any column of that name.

        Each row is scored on its full text. The score for null or empty text depends only on the bias.
        """

        def score_batch(texts: pa.Array) -> list:
            return [
                sigmoid(
                    self.margins(_encode_known_terms(self.terms, hashed_terms(texts)))[
                        0
                    ]
                )
            ]

        return annotate(docs, sanitise_text(text), "score double", score_batch, keep)

    def margins(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and per-factor sums. Squaring the sums gives all pairwise interactions at once."""
        sums = np.array([features.times(factor) for factor in self.factors]).reshape(
            -1, len(features.offsets) - 1
        )
        adjusted_weights = self.weights - 0.5 * (self.factors**2).sum(axis=0)
        return (
            self.bias + features.times(adjusted_weights) + 0.5 * (sums**2).sum(axis=0),
            sums,
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rank: int = 8,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    seed: int = 0,
    id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents. A label above 0 means toxic.

    The vocabulary is the ``max_terms`` hashed terms most associated with the label, plus the ``COMMON_TERMS`` most
    frequent ones, which may matter only in interactions. Null labels and ids are ignored, and examples are
    deduplicated. With no examples, every score is 0.5.
    """
    sample_df = labelled_sample(docs, labels, label, max_examples, id, text)
    hashed_df = annotate(
        sample_df, col("text"), "terms array<int>", _term_lists, ["id", "label"]
    )
    deduped_df = hashed_df.groupBy("id", "label").agg(F.min("terms").alias("terms"))
    examples_df = materialize(
        deduped_df.select("terms", (col("label") > 0).alias("toxic")).distinct(),
        "examples",
    )
    terms, g_scores = _select_terms(examples_df, max_terms)
    keyed_df = examples_df.withColumn("order", xxhash64("terms", "toxic"))
    encoded = annotate(
        keyed_df, col("terms"), "terms array<int>", partial(_known_term_lists, terms)
    ).toArrow()
    encoded = encoded.sort_by("order")
    features = SparseRows.of_ones(encoded["terms"].combine_chunks())
    return train(terms, g_scores, features, encoded["toxic"].to_numpy(), rank, seed)


def hashed_terms(texts: pa.Array) -> SparseRows:
    """Count each text's terms (lowercased runs of letters, marks and digits), keyed by 31-bit hash."""
    words = Words.of(texts)
    parts = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )
    hashes = (hash_strings(parts.vocabulary) >> np.uint64(33)).astype(np.int32)[
        parts.code
    ]
    hashes_per_word = to_list_array(hashes, lengths_to_offsets(parts.count())).take(
        words.code
    )
    row_indices = np.repeat(words.row, hashes_per_word.value_lengths().to_numpy())
    return SparseRows.counting(
        row_indices, hashes_per_word.flatten().to_numpy(), len(texts)
    )


def train(
    terms: np.ndarray,
    g_scores: np.ndarray,
    features: SparseRows,
    is_toxic: np.ndarray,
    rank: int,
    seed: int,
) -> ToxicityModel:
    """Minimise logistic loss with an adaptive lasso that penalises terms with lower ``g_scores`` more heavily.

    Most weights shrink to zero, so long texts do not accumulate noise. Modelling every pair would overfit, so only
    highly significant terms and the most frequent ones get latent factors. Weights for the other terms are frozen
    for the first third of training so they do not absorb interaction effects.
    """
    rng = np.random.default_rng(seed)
    num_examples = max(1, len(is_toxic))
    doc_freq = features.transposed_times(np.ones(len(is_toxic)), len(terms))
    is_significant = g_scores >= _STRONG_EVIDENCE
    has_factors = is_significant | np.isin(
        np.arange(len(terms)), np.argsort(-doc_freq, kind="stable")[:COMMON_TERMS]
    )
    decay = (
        np.where(is_significant, _DECAY_OF_STRONG, _DECAY_OF_COMMON)
        * np.sqrt(doc_freq)
        / num_examples
    )
    init_factors = rng.normal(0, 0.05, (rank, len(terms))) * has_factors
    model = ToxicityModel(terms, np.zeros(1), np.zeros(len(terms)), init_factors)
    weight_opt = Adagrad(
        model.weights, 1.0, l1=_PENALTY / np.maximum(g_scores, 1) ** 2 / num_examples
    )
    bias_opt = Adagrad(model.bias, 1.0)
    factor_opt = Adagrad(model.factors, 0.3)
    for step, indices in enumerate(minibatches(len(is_toxic), _STEPS, rng)):
        batch = features.take(indices)
        margins, factor_sums = model.margins(batch)
        error = (sigmoid(margins) - is_toxic[indices]) / len(indices)
        weight_grad = batch.transposed_times(error, len(terms))
        factor_grad = np.array(
            [
                batch.transposed_times(error * factor_sum, len(terms))
                for factor_sum in factor_sums
            ]
        )
        factor_opt.step(
            factor_grad.reshape(init_factors.shape) * has_factors
            + (decay - weight_grad) * model.factors
        )
        weight_opt.step(
            weight_grad if step >= _STEPS // 3 else weight_grad * has_factors
        )
        bias_opt.step(error.sum())
    return model


def _select_terms(
    examples_df: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms by G-test against the label plus the most frequent terms, with their G-test scores."""
    total, toxic = map(lit, examples_df.agg(F.count("*"), count_if("toxic")).first())
    counts = examples_df.select(explode("terms").alias("term"), "toxic").groupBy("term")
    counts = counts.agg(
        F.count("*").alias("texts"), count_if("toxic").alias("hits")
    ).filter("texts > 1")

    def log_likelihood(hits: Column, texts: Column) -> Column:
        return sum(
            coalesce(count * log(try_divide(count, texts)), lit(0.0))
            for count in (hits, texts - hits)
        )

    n_docs, hits = col("texts"), col("hits")
    gain = (
        log_likelihood(hits, n_docs)
        + log_likelihood(toxic - hits, total - n_docs)
        - log_likelihood(toxic, total)
    )
    scored_df = counts.withColumn("evidence", 2 * gain)
    top_df = scored_df.orderBy(desc("evidence"), "term").limit(max_terms)
    vocab_df = top_df.union(
        scored_df.orderBy(desc("texts"), "term").limit(COMMON_TERMS)
    ).select("term", "evidence")
    return tuple(
        column.to_numpy()
        for column in vocab_df.distinct().toArrow().sort_by("term").columns
    )


def _encode_known_terms(terms: np.ndarray, rows: SparseRows) -> SparseRows:
    """Encode rows as binary features indexed by position in ``terms``, dropping out-of-vocabulary terms."""
    indices = pc.index_in(rows.column, pa.array(terms))
    offset_map = lengths_to_offsets(indices.is_valid().to_numpy(zero_copy_only=False))
    return SparseRows(
        offset_map[rows.offsets],
        indices.drop_null().to_numpy(),
        np.ones(offset_map[-1], np.float32),
    )


def _term_lists(texts: pa.Array) -> list:
    return [hashed_terms(texts).column_lists()]


def _known_term_lists(terms: np.ndarray, lists: pa.ListArray) -> list:
    return [_encode_known_terms(terms, SparseRows.of_ones(lists)).column_lists()]
