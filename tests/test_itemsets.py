import random
from pathlib import Path

import pytest
from pyspark.ml.fpm import FPGrowth

from minespark import limits
from minespark.operators import apriori, son
from minespark.operators.baskets import Baskets, Support
from minespark.operators.itemset_updates import compute_itemset_update
from minespark.operators.itemsets import frequent_itemsets
from minespark.plans import baskets, baskets_sql
from minespark.sources.store import TableStore
from minespark.sources.tables import read_table, create_small_dataframe
from tests.brute_force import build_baskets, frequent_sets
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_part_files,
    select,
    write_rows,
    read_output_text,
)

JOBS = [
    (baskets.itemset_report, baskets_sql.ITEMSET_SECTIONS),
    (baskets.word_support, baskets_sql.WORD_SUPPORT),
    (baskets.word_review_lists, baskets_sql.WORD_INDEX),
    (baskets.frequent_word_pairs, baskets_sql.WORD_PAIR_LIFTS),
    (baskets.itemsets_closed_maximal, baskets_sql.CLOSED_ITEMSETS),
    (baskets.association_rules, baskets_sql.ASSOCIATION_RULES),
    (baskets.itemsets_refresh, baskets_sql.ITEMSET_CHANGES),
    (baskets.review_text_itemsets, baskets_sql.TOKEN_ITEMSETS),
    (baskets.survey_tool_itemsets, baskets_sql.TOOL_ITEMSETS),
    (baskets.business_covisit_itemsets, baskets_sql.COVISITED_BUSINESSES),
    (baskets.business_covisit_rules, baskets_sql.COVISIT_RULES),
    (baskets.business_rule_recommend, baskets_sql.RULE_RECOMMENDATIONS),
]

# Words that differ only in case, whitespace or Unicode normalization, and two that UTF-16 would sort in reverse order.
WORDS = ["a", "A", "a ", "é", "é", "～", "\U0001f36a", "x, y", "", None]


def random_rows(seed: int, review_ids) -> list[tuple]:
    rng = random.Random(seed)
    weights = range(len(WORDS), 0, -1)
    rows = [
        (review_id, word)
        for review_id in review_ids
        for word in rng.choices(WORDS, weights, k=rng.randint(1, 8))
    ]
    return [*rows, (None, "a")]


def as_baskets(spark, rows) -> Baskets:
    return baskets.build_word_baskets(
        create_small_dataframe(spark, rows, "review_id long, word string")
    )


def as_rows(supports: dict[tuple, int]) -> list[tuple]:
    return [(list(items), len(items), support) for items, support in supports.items()]


@pytest.fixture(scope="module")
def reviews(data_dir) -> list[set]:
    return build_baskets(select(data_dir, "FROM review_words"))


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_relative_support_rounds_up_without_float_error():
    assert [Support(0.07).among(n) for n in (0, 100, 101)] == [1, 7, 8]
    assert Support(0.01, at_least=5).among(200) == 5


@pytest.mark.parametrize(
    ("min_support", "max_size"),
    [(1, None), (30, None), (100, 2), (40, 1), (9999, None)],
)
@pytest.mark.parametrize("method", ["auto", "apriori"])
def test_frequent_itemsets_match_brute_force(spark, method, min_support, max_size):
    rows = random_rows(min_support, range(600 if min_support > 1 else 6))
    actual_df = frequent_itemsets(
        as_baskets(spark, rows), Support(at_least=min_support), max_size, method
    )
    assert_same_rows(
        actual_df,
        as_rows(
            frequent_sets(build_baskets(rows), min_support, max_size or len(WORDS))
        ),
    )


def test_frequent_itemsets_match_spark_ml_fp_growth(spark):
    rows = random_rows(6, range(400))
    baskets_df = create_small_dataframe(
        spark,
        [[sorted(basket)] for basket in build_baskets(rows)],
        "items array<string>",
    )
    expected_df = (
        FPGrowth(minSupport=0.07)
        .fit(baskets_df)
        .freqItemsets.selectExpr("sort_array(items)", "size(items)", "freq")
    )
    assert_same_rows(
        frequent_itemsets(as_baskets(spark, rows), Support(0.07)), expected_df
    )


@pytest.mark.parametrize(
    "limit", [limits.BROADCAST_ITEMS, limits.BROADCAST_ITEMSETS, limits.CHUNK_BYTES]
)
def test_son_falls_back_to_joins_above_size_limit(spark, configure, limit):
    configure(limit, 5)
    configure(limits.SHORT_GROUP_ROWS, 3)
    rows = random_rows(1, range(300))
    assert son.mine_frequent_itemsets(as_baskets(spark, rows), 30, None) is None
    actual_df = frequent_itemsets(as_baskets(spark, rows), Support(at_least=30))
    assert_same_rows(actual_df, as_rows(frequent_sets(build_baskets(rows), 30)))


@pytest.mark.parametrize("method", ["auto", "apriori"])
def test_oversized_basket_is_not_expanded(spark, configure, method):
    configure(limits.SHORT_GROUP_ROWS, 10)
    small_basket_rows = [
        (review_id, f"w{review_id % 200}") for review_id in range(1, 5001)
    ]
    rows = small_basket_rows + [(0, f"w{n % 4000}") for n in range(8000)]
    actual_df = frequent_itemsets(
        as_baskets(spark, rows), Support(at_least=26), method=method
    )
    assert_same_rows(actual_df, [([f"w{n}"], 1, 26) for n in range(200)])


@pytest.mark.parametrize("count", [son.count, apriori.count])
def test_candidates_are_counted_without_support_threshold(spark, count):
    rows = random_rows(2, range(80))
    candidates = [
        ["a"],
        ["A", "a"],
        ["a", "x, y", "\U0001f36a"],
        ["a", "absent"],
        ["absent"],
    ]
    supports = [
        (items, sum(set(items) <= basket for basket in build_baskets(rows)))
        for items in candidates
    ]
    actual_df = count(
        as_baskets(spark, rows),
        create_small_dataframe(
            spark, [[items] for items in candidates], "items array<string>"
        ),
    )
    assert_same_rows(actual_df, [row for row in supports if row[1]])


def test_report_has_one_sorted_section_per_itemset_size(spark, tmp_path):
    (tmp_path / "lines").write_text(
        "1,b\n1,a\n2,a\n2,b\n2,c\n3,a\n3,c\n3,c\n4,b\nbroken\n"
    )
    baskets.run_frequent_itemsets(spark, f"{tmp_path}/lines", 2, f"{tmp_path}/report")
    assert read_output_text(tmp_path / "report") == "(a), (b), (c)\n\n(a, b), (a, c)"


def test_written_report_matches_returned_sections(spark, data_dir, tmp_path):
    sections = sorted(
        baskets.itemset_report(spark, data_dir, f"{tmp_path}/report").collect()
    )
    assert len(list_part_files(tmp_path / "report")) == 1
    assert read_output_text(tmp_path / "report") == "\n\n".join(
        row.section for row in sections
    )


def expected_top_itemsets(supports: dict[tuple, int], n: int) -> list[tuple]:
    sorted_itemsets = sorted(supports, key=lambda items: (-supports[items], items))
    top_by_size = (
        [items for items in sorted_itemsets if len(items) == size][:n]
        for size in range(1, 5)
    )
    return [
        (len(items), rank, list(items), supports[items])
        for itemsets in top_by_size
        for rank, items in enumerate(itemsets, 1)
    ]


def test_top_itemsets_match_brute_force(spark, data_dir, reviews):
    expected = expected_top_itemsets(frequent_sets(reviews, len(reviews) // 30, 4), 20)
    assert len(expected) == 80
    assert_same_rows(baskets.top_itemsets_per_size(spark, data_dir), expected)


def test_top_itemsets_can_have_support_of_one(spark, tmp_path):
    rows = [(review_id, "ab"[review_id % 2]) for review_id in range(40)] + [
        (0, "b"),
        (0, "c"),
    ]
    write_rows(tmp_path, "review_words", rows)
    expected = expected_top_itemsets(frequent_sets(build_baskets(rows), 1), 2)
    assert_same_rows(baskets.top_itemsets_per_size(spark, str(tmp_path), n=2), expected)


@pytest.mark.parametrize(
    "touched", [range(280, 600), range(0, 300, 2)], ids=["mostly new", "only extended"]
)
def test_incremental_update_matches_full_recompute_and_is_idempotent(
    spark, tmp_path, touched
):
    store = TableStore(spark, tmp_path)
    support = Support(0.1)
    initial_rows = random_rows(3, range(300))
    new_rows = [
        (review_id, "new" if word == "A" else word)
        for review_id, word in random_rows(4, touched)
    ]
    store.commit(
        **compute_itemset_update(
            store, as_baskets(spark, initial_rows), support
        ).changes
    )
    update = compute_itemset_update(store, as_baskets(spark, new_rows), support)
    store.commit(**update.changes)

    snapshots = build_baskets(initial_rows), build_baskets(initial_rows + new_rows)
    before, after = (
        frequent_sets(snapshot, support.among(len(snapshot))) for snapshot in snapshots
    )
    changes = dict.fromkeys(before, "left") | {
        items: "stayed" if items in before else "entered" for items in after
    }
    expected = [
        (
            list(items),
            *(
                sum(set(items) <= basket for basket in snapshot)
                for snapshot in snapshots
            ),
            change,
        )
        for items, change in changes.items()
    ]
    assert_same_rows(update.comparison, expected)
    assert_same_rows(store.read("itemsets"), as_rows(after))
    assert (
        compute_itemset_update(store, as_baskets(spark, new_rows), support).changes
        == {}
    )
    with pytest.raises(ValueError, match="another support"):
        compute_itemset_update(store, as_baskets(spark, new_rows), Support(0.05))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {"hot": 60_000, "on the line": 200, "just below": 159} | {
        f"rare{n}": 1 for n in range(139_641)
    }
    words = [word for word, count in counts.items() for _ in range(count)]
    random.Random(0).shuffle(words)
    write_rows(
        tmp_path, "review_words", [*enumerate(words), (None, "hot"), (1, ""), (1, None)]
    )
    actual = baskets.approx_heavy_words(spark, str(tmp_path)).collect()
    assert {row.word for row in actual} == {"hot", "on the line"}
    assert all(
        row.total_rows == 200_000 and abs(row.occurrences - counts[row.word]) <= 40
        for row in actual
    )


def assert_preview_within_tolerance(
    actual_df, relative_supports: dict[tuple, float]
) -> None:
    estimates = {tuple(items): support for items, _, support in actual_df.collect()}
    assert (
        {items for items, support in relative_supports.items() if support >= 0.06}
        <= set(estimates)
        <= set(relative_supports)
    )
    assert all(
        abs(support - relative_supports[items])
        <= max(0.01, 0.05 * relative_supports[items])
        for items, support in estimates.items()
    )


@pytest.mark.parametrize("chunk_bytes", [200_000, limits.CHUNK_BYTES.default])
def test_approx_itemsets_meet_error_bounds_on_many_baskets(
    spark, tmp_path, configure, chunk_bytes
):
    configure(limits.CHUNK_BYTES, chunk_bytes)
    rows = random_rows(5, range(150_000))
    write_rows(tmp_path, "review_words", rows)
    all_baskets = build_baskets(rows)
    relative_supports = {
        items: n / len(all_baskets)
        for items, n in frequent_sets(all_baskets, len(all_baskets) * 0.04).items()
    }
    assert_preview_within_tolerance(
        baskets.approx_frequent_itemsets(spark, str(tmp_path)), relative_supports
    )


def test_approx_itemsets_meet_error_bounds_on_largest_sample(spark, data_dir):
    largest_sample_dir = str(Path(data_dir).with_name("sf0.1"))
    review_baskets = baskets.build_word_baskets(
        read_table(spark, largest_sample_dir, "review_words")
    )
    exact_itemsets = frequent_itemsets(review_baskets, Support(share=0.04)).collect()
    relative_supports = {
        tuple(row.items): row.support / review_baskets.count for row in exact_itemsets
    }
    assert_preview_within_tolerance(
        baskets.approx_frequent_itemsets(spark, largest_sample_dir), relative_supports
    )


@pytest.mark.parametrize(
    "bound", [None, (limits.BROADCAST_ITEMSETS, 3), (limits.BROADCAST_ITEMS, 2)]
)
def test_closed_and_maximal_itemsets_match_known_values(
    spark, tmp_path, configure, bound
):
    if bound:
        configure(*bound)
    reviews = ["abcx", "abcx", "abx", "adx", "dx", "dex"]
    write_rows(
        tmp_path,
        "review_words",
        [
            (review_id, word)
            for review_id, words in enumerate(reviews)
            for word in words * 2
        ],
    )
    expected = [
        ("x", 6, False),
        ("ax", 4, False),
        ("abx", 3, False),
        ("abcx", 2, True),
        ("dx", 3, True),
    ]
    actual_df = baskets.itemsets_closed_maximal(
        spark, str(tmp_path), Support(at_least=2)
    )
    assert_same_rows(
        actual_df, [(list(items), len(items), *rest) for items, *rest in expected]
    )


def test_duplicate_long_reviews_yield_one_closed_itemset(spark, data_dir, tmp_path):
    words = [f"copied{i:02d}" for i in range(30)]
    write_rows(tmp_path, "review_words", select(data_dir, "FROM review_words"))
    support = Support(at_least=60)
    baseline = baskets.itemsets_closed_maximal(spark, str(tmp_path), support).collect()
    write_rows(
        tmp_path, "review_words", [(-i, word) for i in range(1, 61) for word in words]
    )
    assert_same_rows(
        baskets.itemsets_closed_maximal(spark, str(tmp_path), support),
        [*baseline, (words, 30, 60, True)],
    )
