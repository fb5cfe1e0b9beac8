"""Test the three trained filters on held-out accuracy. All text, including toxic and junk text, is synthetic."""

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from minespark.llm import jobs, quality_classifier, quality_rules, toxicity
from minespark.llm.isolation_forest import IsolationForest
from minespark.sources.tables import create_small_dataframe
from tests.llm import samples
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def large_sample(data_dir) -> str:
    return str(Path(data_dir).with_name("sf0.1"))


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


def confusion_counts(
    rows, data_dir: str, label_col: str, prediction_col: str
) -> Counter:
    true_labels = dict(samples.read_rows(data_dir, "labels", "doc_id", label_col))
    return Counter(
        (true_labels[row.doc_id], int(row[prediction_col]))
        for row in rows
        if row.doc_id in true_labels
    )


def expected_rule_counts(doc_id, text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        num_repeated,
        len(words) < 10 or 100 * num_repeated > 20 * len(words),
    )


def test_toxicity_has_high_recall_and_low_false_positive_rate(spark, large_sample):
    rows = jobs.toxicity_scores(spark, large_sample).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    counts = confusion_counts(
        [row for row in rows if row.held_out], large_sample, "toxic", "predicted"
    )
    assert (
        counts[1, 1] >= 0.85 * (counts[1, 1] + counts[1, 0])
        and counts[0, 1] <= 0.01 * counts[0, 0]
    )


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Each term is equally frequent in both classes, so only the pairwise interaction predicts the label.
    cases = [(n, n % 2, n // 2 % 2) for n in range(1200)]
    docs_df = samples.documents(
        spark,
        [(n, f"Insult{a}, {samples.prose(n, 30)} group{b}!") for n, a, b in cases],
    )
    labels_df = labels(spark, [(n, int(a == b)) for n, a, b in cases[:1000]])

    def compute_accuracy(rank: int) -> float:
        scores = dict(
            toxicity.fit(docs_df, labels_df, "label", rank)
            .score(docs_df, keep=["doc_id"])
            .collect()
        )
        return np.mean([(scores[n] >= 0.5) == (a == b) for n, a, b in cases[1000:]])

    assert compute_accuracy(rank=4) >= 0.95 and compute_accuracy(rank=0) <= 0.7


def test_rare_insult_is_flagged_only_with_rare_group_name(spark):
    rng = random.Random(0)
    kinds = rng.choices(["", "i", "g", "ii", "gg", "ig"], [70, 6, 6, 6, 6, 6], k=6000)
    mentions = [
        " ".join(f"{prefix}x{n}" for prefix, n in zip(kind, rng.sample(range(5), 2)))
        for kind in kinds
    ]
    docs_df = samples.documents(
        spark,
        [(n, f"{samples.prose(n, 100)} {words}") for n, words in enumerate(mentions)],
    )
    model = toxicity.fit(
        docs_df,
        labels(spark, [(n, int(kinds[n] == "ig")) for n in range(5000)]),
        "label",
    )
    flagged_ids = {
        row.doc_id
        for row in model.score(docs_df.filter("doc_id >= 5000"))
        .filter("score >= 0.5")
        .collect()
    }
    assert len(flagged_ids ^ {n for n in range(5000, 6000) if kinds[n] == "ig"}) <= 2


def test_toxicity_scores_full_text_and_ignores_held_out_labels(spark, tmp_path):
    texts = [samples.prose(n, 40) + " grumblewort" * (n % 4 == 0) for n in range(300)]
    long_text = samples.prose(0, 200_000)
    rows = samples.with_edge_case_rows(texts) + [
        (-1, long_text),
        (-2, f"{long_text} Grumblewort!"),
    ]
    results = []
    for flip_held_out in (False, True):
        input_dir = tmp_path / str(flip_held_out)
        is_flipped = [
            flip_held_out and zlib.crc32(str(n).encode()) % 5 == 0 for n in range(300)
        ]
        label_rows = [(n, None, int((n % 4 == 0) != is_flipped[n])) for n in range(300)]
        samples.write(
            input_dir,
            "labels",
            [*label_rows, label_rows[0], (2, None, None), (None, 1, 1)],
        )
        results.append(
            jobs.toxicity_scores(
                spark, samples.write(input_dir, "documents", rows)
            ).collect()
        )
    assert_same_rows(*results)
    predictions = [(row.doc_id, row.predicted) for row in results[0]]
    assert_same_rows(
        predictions,
        [(doc_id, int("rumblewort" in (text or ""))) for doc_id, text in rows],
    )


def test_quality_classifier_is_accurate_on_held_out_documents(
    spark, data_dir, tmp_path
):
    label_rows = samples.read_rows(data_dir, "labels", "doc_id", "quality")
    samples.write(
        tmp_path,
        "labels",
        [(doc_id, grade) for doc_id, grade in label_rows if doc_id % 4],
    )
    samples.write(
        tmp_path,
        "documents",
        samples.read_rows(data_dir, "documents", "doc_id", "text"),
    )
    held_out_df = jobs.quality_grades(spark, str(tmp_path)).filter("doc_id % 4 = 0")
    counts = confusion_counts(held_out_df.collect(), data_dir, "quality", "kept")
    assert counts[0, 0] > 0 and counts[0, 1] + counts[1, 0] <= 0.02 * counts.total()


def test_quality_classifier_learns_four_ordinal_grades(spark):
    rng = random.Random(0)
    noise_by_grade = {1: 0.9, 2: 0.5, 4: 0.2, 5: 0.0}
    label_rows = [(n, list(noise_by_grade)[n % 4]) for n in range(800)]
    texts = [
        " ".join(
            word + "$$$" * (rng.random() < noise_by_grade[grade])
            for word in samples.prose(n, 150).split()
        )
        for n, grade in label_rows
    ]
    docs_df = samples.documents(spark, samples.with_edge_case_rows(texts))
    docs_df = samples.with_conflicting_columns(
        docs_df, "id label passes columns values expected_grade"
    )
    model = quality_classifier.fit(
        docs_df, labels(spark, label_rows[:600]), "label", max_examples=500
    )
    assert list(model.grades) == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    scores_by_id = {
        row.doc_id: row for row in model.score(docs_df, min_grade=4).collect()
    }
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in scores_by_id.values()
    )
    assert (
        np.mean(
            [
                abs(scores_by_id[n].expected_grade - grade)
                for n, grade in label_rows[600:]
            ]
        )
        < 0.25
    )
    selected_df = model.select(
        docs_df.filter(col("doc_id").between(600, 799)), min_grade=4
    )
    assert selected_df.columns == docs_df.columns
    assert (
        len(
            {row.doc_id for row in selected_df.collect()}
            ^ {n for n, grade in label_rows[600:] if grade >= 4}
        )
        <= 4
    )


@pytest.mark.parametrize("known", [[], [(0, 1), (1, 1)]])
def test_only_fixed_rules_reject_without_negative_examples(spark, known):
    docs_df = samples.documents(
        spark,
        enumerate(
            [samples.prose(0, 50), samples.prose(1, 50), samples.junk(2, 50), None]
        ),
    )
    assert (
        quality_classifier.fit(docs_df, labels(spark, known), "label")
        .select(docs_df, 1)
        .count()
        == 4
    )
    assert (
        quality_rules.fit(quality_rules.measure(docs_df), labels(spark, known), "label")
        .select(docs_df)
        .count()
        == 3
    )


def test_rule_statistics_match_reference_counts(spark, data_dir, tmp_path):
    boundary_texts = [
        f"a b c d e {samples.prose(0, num_words)} a b c d e" for num_words in (39, 40)
    ]
    texts = [
        *boundary_texts,
        "x " * 5,
        "x " * 6,
        "x y",
        "x y",
        "<#*$%&|>",
        samples.prose(1, 100_000) * 2,
    ]
    rows = samples.with_edge_case_rows(texts) + samples.read_rows(
        data_dir, "documents", "doc_id", "text"
    )
    samples.write(
        tmp_path,
        "labels",
        [
            *samples.read_rows(data_dir, "labels", "doc_id", "quality"),
            (3, None),
            (None, 0),
        ],
    )
    actual = jobs.quality_verdicts(
        spark, samples.write(tmp_path, "documents", rows)
    ).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [expected_rule_counts(doc_id, text or "") for doc_id, text in rows],
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_isolation_forest_rejects_unlabelled_junk_and_keeps_long_prose(spark):
    texts = [
        (samples.junk if n % 7 == 0 else samples.prose)(n, 30 + n) for n in range(400)
    ]
    texts.append(samples.prose(0, 50_000))
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, enumerate(texts)), "n_words kept passes label id"
    )
    labels_df = labels(spark, [(n, int(n % 7 > 0)) for n in range(200)])
    selected_df = quality_rules.fit(
        quality_rules.measure(docs_df), labels_df, "label"
    ).select(docs_df)
    assert selected_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in selected_df.collect()) == [
        n for n in range(401) if n % 7
    ]


def test_outliers_have_high_anomaly_scores():
    points = np.random.default_rng(0).normal(0.3, 0.02, (2000, 3))
    points[:, 2] = 0
    forest = IsolationForest.grow(points, trees=100, points_per_tree=256, seed=0)
    outlier_scores = forest.anomaly(np.array([[0.9, 0.3, 0.0], [0.3, 0.3, 0.6]]))
    assert outlier_scores.min() > np.quantile(forest.anomaly(points), 0.99)
