"""Quality rules whose limits are learnt rather than set by hand.

Each document is measured by the statistics that rule-based filters use. An isolation forest over them tells how
unusual a document is, and the labelled documents tell how unusual is too unusual.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, struct, when

from minespark.llm.batches import annotate, filter_rows, named, sanitise_text
from minespark.llm.isolation_forest import IsolationForest
from minespark.llm.training import sample_by_hash, deduplicate_labels
from minespark.llm.words import Words, mix64
from minespark.operators.skew import skew_join
from minespark.sources.scratch import materialize

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_plain_words",
    "n_echo_words",
]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_WINDOW = 5
_SCORE_STEPS = 10_000


def measure(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row, its id and the ``COUNTS`` of its whole text. A null text has no words, and every count is 0.

    Words lie between ASCII white space. ``word_chars`` are their code points, ``n_symbols`` the characters of
    ``#*$%&|<>``, and ``n_repeat_words`` the words in a five-word window that occurs twice or more. ``n_lines`` have a
    word, and ``n_dup_lines`` of them equal an earlier one. The rest count words in capitals, words of only letters
    within ordinary punctuation, and words that the next one repeats.
    """
    return annotate(
        docs,
        sanitise_text(text),
        ", ".join(f"{name} bigint" for name in COUNTS),
        _count,
        [id],
    )


@dataclass(frozen=True)
class QualityRules:
    """A document is kept if it passes the two fixed rules and its anomaly is at most ``threshold``."""

    forest: IsolationForest
    threshold: float

    def judge(self, measured: DataFrame) -> DataFrame:
        """Add ``base_failed`` (too few words, or too many repeated), ``kept`` and ``anomaly`` to measured rows."""
        schema = "base_failed boolean, kept boolean, anomaly double"
        return annotate(
            measured,
            struct(*COUNTS),
            schema,
            lambda rows: self._verdicts(np.array(rows.flatten())),
        )

    def select(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The kept rows, unchanged. Measuring them anew is cheaper than shuffling texts to meet their verdicts."""
        return filter_rows(
            docs,
            sanitise_text(text),
            lambda texts: self._verdicts(np.array(_count(texts)))[1],
        )

    def _verdicts(self, counts: np.ndarray) -> list[np.ndarray]:
        failed = _fails_base_rules(**dict(zip(COUNTS, counts)))
        anomaly = self.forest.anomaly(_ratio_features(*counts))
        return [failed, ~failed & (anomaly <= self.threshold), anomaly]


def fit(
    measured: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    trees: int = 200,
    points_per_tree: int = 256,
    loss_of_good: float = 2.0,
    seed: int = 0,
    id: str = "doc_id",
) -> QualityRules:
    """Grow the forest and calibrate its threshold. ``measured`` is a stored result of ``measure``.

    The forest sees ``trees * points_per_tree`` documents at most, drawn from those that pass the fixed rules and
    are labelled good (above 0). The threshold makes the fewest mistakes on all labelled rows, a lost good document
    counting ``loss_of_good`` times a kept bad one. Without good and bad examples, the forest rejects nothing.
    """
    passing = measured.filter(
        ~_fails_base_rules(**{name: col(name) for name in COUNTS})
    )
    rows = skew_join(
        passing.select(named(id).alias("id"), *COUNTS),
        deduplicate_labels(labels, id, label),
        "id",
    )
    rows = materialize(rows, "labelled")
    drawn = sample_by_hash(rows.filter("label > 0"), trees * points_per_tree)
    points = _ratio_features(
        *(column.to_numpy() for column in drawn.select(COUNTS).toArrow().columns)
    )
    forest = IsolationForest.grow(points, trees, points_per_tree, seed)
    if not len(points):
        return QualityRules(forest, 1.0)
    scored = QualityRules(forest, 1.0).judge(rows)
    gain = F.sum(when(col("label") > 0, float(loss_of_good)).otherwise(-1.0))
    gains = np.zeros(_SCORE_STEPS + 1)
    for step, of_step in (
        scored.groupBy(ceil(col("anomaly") * _SCORE_STEPS)).agg(gain).collect()
    ):
        gains[step] = of_step
    return QualityRules(forest, _best_threshold_index(np.cumsum(gains)) / _SCORE_STEPS)


def _best_threshold_index(gain_up_to: np.ndarray) -> int:
    """The middle one of the best thresholds, unless keeping everything is among them."""
    best = np.flatnonzero(gain_up_to == gain_up_to.max())
    return int(best[-1] if best[-1] == _SCORE_STEPS else best[len(best) // 2])


def _fails_base_rules(n_words, n_repeat_words, **_):
    """On arrays or on columns."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _ratio_features(
    words, chars, symbols, dup_lines, repeats, lines, upper, plain, echoes
) -> np.ndarray:
    """Shares from 0 to 1, none of which depends on length, so that a long document is not unusual as such."""
    shares = [(words, chars), (symbols, symbols + words), (dup_lines, lines)]
    shares += [(count, words) for count in (repeats, upper, plain, echoes)]
    return np.column_stack([part / np.maximum(whole, 1) for part, whole in shares])


def _count(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    lines = Words.listed(pc.split_pattern(texts, "\n"))
    has_word = np.asarray(
        pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]")
    )[lines.code]
    distinct_lines = np.bincount(
        np.unique((lines.row << 32 | lines.code)[has_word]) >> 32, minlength=len(texts)
    )
    return [
        words.count(),
        words.total(pc.utf8_length(words.vocabulary)),
        words.total(pc.count_substring_regex(words.vocabulary, r"[#*$%&|<>]")),
        lines.count(has_word) - distinct_lines,
        words.count(_in_repeated_window(words)),
        lines.count(has_word),
        words.total(pc.utf8_is_upper(words.vocabulary)),
        words.total(pc.utf8_is_alpha(pc.utf8_trim(words.vocabulary, ".,;:?\"'()"))),
        words.count(
            np.flatnonzero((np.diff(words.code) == 0) & (np.diff(words.row) == 0))
        ),
    ]


def _in_repeated_window(words: Words) -> np.ndarray:
    """Which words lie in a window that their text holds twice. Hashes find the suspects; their words decide."""
    first, hashes = words.windows(_WINDOW)
    codes = (
        pa.array(hashes + mix64(words.row[first]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    suspects = first[
        (np.bincount(codes)[codes] > 1) & (words.count()[words.row[first]] >= _WINDOW)
    ]
    kind = words.row[suspects]
    for shift in range(_WINDOW):
        kind = np.unique(
            kind << 32 | words.code[suspects + shift], return_inverse=True
        )[1]
    covered = np.zeros(len(words.code), bool)
    covered[suspects[np.bincount(kind)[kind] > 1, None] + np.arange(_WINDOW)] = True
    return covered
