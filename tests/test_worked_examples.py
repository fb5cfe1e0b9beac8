"""Tests on small synthetic tables with hand-computed expected results."""

import pytest

from minespark.operators.baskets import Support
from minespark.plans import baskets, ratings, survey
from tests.support import assert_same_rows, write_rows

MIN_SUPPORT = Support(at_least=2)
BASKETS = {1: "aab", 2: "abc", 3: "ac", 4: "a", 5: "d"}
RULES = [
    (["a"], "b", 2, 0.5, 1.25),
    (["b"], "a", 2, 1.0, 1.25),
    (["a"], "c", 2, 0.5, 1.25),
    (["c"], "a", 2, 1.0, 1.25),
]


@pytest.fixture
def words(tmp_path) -> str:
    rows = [(review, word) for review, items in BASKETS.items() for word in items]
    write_rows(tmp_path, "review_words", [*rows, (None, "a"), (6, ""), (7, None)])
    return str(tmp_path)


@pytest.fixture
def answers(tmp_path) -> str:
    rows = [
        ("Aland", "EUR", "10", "Monthly", "Saw;Axe;Saw"),
        ("Aland", "EUR", "2", "Weekly", "Saw"),
        ("Aland", "EUR", "100", "Yearly", None),
        ("Aland", "EUR", "9,000", "Yearly", "NA"),
        ("Aland", "USD", "110", "Yearly", "Axe"),
        ("Beland", "EUR", "lots", "Yearly", "Axe"),
        ("Beland", "EUR", "NA", "Yearly", "Axe"),
    ]
    cols = "country", "currency", "salary", "salary_type", "tools"
    write_rows(
        tmp_path,
        "survey_responses",
        [dict(zip(cols, row), respondent=str(n)) for n, row in enumerate(rows)],
    )
    return str(tmp_path)


def write_ratings(data_dir, table: str, rows) -> str:
    write_rows(
        data_dir, table, [(line_number, *row) for line_number, row in enumerate(rows)]
    )
    return str(data_dir)


def test_word_support(spark, words):
    expected = [("a", 5, 4, 0.8), ("b", 2, 2, 0.4), ("c", 2, 2, 0.4), ("d", 1, 1, 0.2)]
    assert_same_rows(baskets.word_support(spark, words), expected)


def test_word_review_lists(spark, words):
    expected = [
        ("a", 0, [1, 2, 3], 3),
        ("a", 1, [4], 1),
        ("b", 0, [1, 2], 2),
        ("c", 0, [2, 3], 2),
        ("d", 0, [5], 1),
    ]
    assert_same_rows(baskets.word_review_lists(spark, words, block_length=3), expected)


def test_frequent_word_pairs(spark, words):
    expected = [("a", "b", 2, 4, 2, 1.25), ("a", "c", 2, 4, 2, 1.25)]
    assert_same_rows(baskets.frequent_word_pairs(spark, words), expected)


def test_association_rules(spark, words):
    assert_same_rows(baskets.association_rules(spark, words, MIN_SUPPORT), RULES)


def test_business_covisit_rules(spark, tmp_path):
    visits = [
        (f"u{user}", business, 3.0)
        for user, items in BASKETS.items()
        for business in items
    ]
    data_dir = write_ratings(
        tmp_path, "ratings_train", [*visits, ("u4", "b", 9.0), ("u6", "b", None)]
    )
    assert_same_rows(
        baskets.business_covisit_rules(spark, data_dir, MIN_SUPPORT), RULES
    )


def test_rules_recommend_unrated_businesses(spark, tmp_path, either_route):
    histories = {"u": "abc", "v": "abc", "w": "abb", "x": "a"}
    visits = [
        (user, business, 3.0) for user, items in histories.items() for business in items
    ]
    result_df = baskets.business_rule_recommend(
        spark, write_ratings(tmp_path, "ratings_train", visits), MIN_SUPPORT
    )
    expected = [
        ("w", "c", 3, ["b"], 2, 2 / 3),
        ("x", "b", 1, ["a"], 3, 0.75),
        ("x", "c", 1, ["a"], 2, 0.5),
    ]
    assert_same_rows(result_df, expected)


def test_salary_rollup(spark, answers):
    expected = [
        (False, "EUR", "Aland", 4, 100, 9000, 2331.0),
        (False, "EUR", "Beland", 1, None, None, None),
        (True, "EUR", None, 5, 100, 9000, 2331.0),
        (False, "USD", "Aland", 1, 110, 110, 110.0),
        (True, "USD", None, 1, 110, 110, 110.0),
    ]
    assert_same_rows(survey.survey_salary_rollup(spark, answers), expected)


def test_robust_salary_stats(spark, answers):
    assert_same_rows(
        survey.survey_salary_robust_stats(spark, answers),
        [("Aland", 5, 104, 110, 120, 1, 108.5)],
    )


def test_tool_salaries(spark, answers):
    expected = [
        ("EUR", "Saw", 2, 104, 120, 112.0),
        ("EUR", "Axe", 2, 120, 120, 120.0),
        ("USD", "Axe", 1, 110, 110, 110.0),
    ]
    assert_same_rows(survey.survey_tool_salaries(spark, answers), expected)


def test_ratings_quality_report(spark, tmp_path):
    write_ratings(
        tmp_path, "ratings_test", [("u", "a", 1.0), ("v", "a", 0.0), ("w", "b", 2.0)]
    )
    train_rows = [
        ("u", "a", 4.0),
        ("u", "a", 5.0),
        ("v", "a", 3.0),
        (None, "a", 9.0),
        ("w", "b", None),
    ]
    report_df = ratings.ratings_quality_report(
        spark, write_ratings(tmp_path, "ratings_train", train_rows)
    )
    assert_same_rows(
        report_df, [("train", 5, 1, 1, 2, 1, 2, 1, 1), ("test", 3, 0, 1, 2, 2, 2, 0, 1)]
    )
