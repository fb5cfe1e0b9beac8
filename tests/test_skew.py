"""Tests for operators that mitigate data skew by distributing hot keys and large groups across tasks."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from minespark import limits
from minespark.operators import cooccurrence
from minespark.operators.cooccurrence import Groups
from minespark.operators.ranking import running_totals, top_n, with_position
from minespark.operators.skew import skew_join, repeated_lookup
from minespark.sources.tables import create_small_dataframe
from tests.support import assert_same_rows


@pytest.fixture
def shuffled(configure):
    """Force shuffle joins with 32 partitions to simulate data too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    configure(limits.SKEW_CHECK_BYTES, 0)


@pytest.fixture(scope="module")
def memberships() -> list[tuple[int, int]]:
    """Return (group, member) rows for many small and a few large groups, with a hot member in a third of all groups."""
    rng = random.Random(5)
    sizes = [rng.choice([1, 2, 3, 3, 9]) for _ in range(60)] + [25]
    groups = [
        set(rng.sample(range(1, 30), size)) | ({0} if n % 3 == 0 else set())
        for n, size in enumerate(sizes)
    ]
    return [
        (group, member)
        for group, members in enumerate(groups)
        for member in sorted(members)
    ]


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def build_groups(spark, memberships) -> Groups:
    return Groups.of(
        create_small_dataframe(spark, memberships, "group int, member int"),
        ["group"],
        "member",
    )


def all_pairs(memberships) -> list[tuple[int, int, int]]:
    return [
        (group, a, b)
        for (group, a), (other_group, b) in combinations(memberships, 2)
        if group == other_group
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, configure, shuffled, how):
    configure(limits.HOT_KEY_ROWS, 20)
    skewed_df = spark.range(600).selectExpr(
        "nullif(if(id % 2 = 0, id % 3, id % 50), 2) AS key", "id"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(0, "a"), (0, "b"), (7, "c"), (99, "d"), (None, "e")],
        "key long, value string",
    )
    assert_same_rows(
        skew_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_repeated_lookup_is_reusable_across_tables(spark, configure, shuffled):
    configure(limits.HOT_KEY_ROWS, 20)
    skewed_df = spark.range(600).selectExpr("if(id % 3 = 0, 0, id % 50) AS key", "id")
    with repeated_lookup(skewed_df, "key") as join_lookup:
        for lookup_df in (
            spark.range(size).selectExpr("id AS key", f"{size} AS value")
            for size in (1, 40)
        ):
            assert_same_rows(join_lookup(lookup_df), skewed_df.join(lookup_df, "key"))


def test_skew_join_distributes_hot_key_across_partitions(spark, configure, shuffled):
    configure(limits.HOT_KEY_ROWS, 500)
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(60_000).toDF("key")
    assert largest_partition_share(skewed_df.join(lookup_df, "key")) > 0.33
    assert largest_partition_share(skew_join(skewed_df, lookup_df, "key")) < 0.1


def test_running_totals_are_correct_with_hot_key_split_across_partitions(
    spark, shuffled
):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id", "id % 7 AS amount"
    )
    totals_by_key, expected = Counter(), []
    for key, row_id, amount in reversed(skewed_df.collect()):
        totals_by_key[key] += amount
        expected.append((key, row_id, amount, totals_by_key[key]))
    totals_df = running_totals(skewed_df, ["key"], [desc("id")], total=col("amount"))
    assert_same_rows(totals_df, expected)
    assert largest_partition_share(totals_df.filter("total >= 0")) < 0.2


def test_positions_have_no_gaps(spark, shuffled):
    numbered_df = with_position(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], "position"
    )
    assert_same_rows(numbered_df, [(n % 2, n, n // 2) for n in range(1000)])


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_n(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert_same_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_pairs_within_groups_emits_each_pair_once(spark, memberships, either_route):
    assert_same_rows(
        cooccurrence.pairs_within_groups(build_groups(spark, memberships)),
        all_pairs(memberships),
    )


def test_large_group_pairs_are_distributed_across_partitions(
    spark, configure, shuffled
):
    configure(limits.SHORT_GROUP_ROWS, 40)
    pairs_df = cooccurrence.pairs_within_groups(
        build_groups(spark, [(0, member) for member in range(600)])
    )
    assert pairs_df.count() == 600 * 599 // 2
    assert largest_partition_share(pairs_df) < 0.1


def test_finds_shared_groups_regardless_of_which_member_is_rarer(
    spark, memberships, either_route
):
    candidate_pairs = [(0, 5), (5, 0), (3, 3), (7, 11), (2, 99)]
    membership_set = set(memberships)
    expected = [
        (group, a, b)
        for a, b in candidate_pairs
        for group, member in membership_set
        if member == a and (group, b) in membership_set
    ]
    pairs_df = create_small_dataframe(
        spark, candidate_pairs, "member_a int, member_b int"
    )
    actual_df = cooccurrence.find_shared_groups(
        pairs_df, build_groups(spark, memberships)
    )
    assert_same_rows(actual_df.select("group", "member_a", "member_b"), expected)


@pytest.mark.parametrize("min_support", [1, 3, 6])
def test_frequent_pairs_are_exact_when_large_groups_are_only_probed(
    spark, memberships, configure, min_support
):
    configure(limits.SHORT_GROUP_ROWS, 4)
    counts = Counter((a, b) for _, a, b in all_pairs(memberships))
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_support
    ]
    assert_same_rows(
        cooccurrence.frequent_pairs(build_groups(spark, memberships), min_support),
        expected,
    )
