"""Join-based Apriori for level-wise frequent itemset mining (Agrawal and Srikant, VLDB 1994).

Items, candidates and their supporting baskets are all DataFrames, so none of them has to fit in memory. Use this
method for a low absolute support threshold, where the number of frequent items grows with the data.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    collect_list,
    concat,
    count_distinct,
    element_at,
    explode,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from minespark.operators.baskets import Baskets
from minespark.operators.cooccurrence import Groups, frequent_pairs, pairs_within_groups
from minespark.operators.skew import skew_join
from minespark.sources.scratch import materialize


def mine(baskets: Baskets, min_support: int, max_size: int | None) -> DataFrame:
    """Return (items, support) for all frequent itemsets."""
    is_frequent = col("support") >= min_support
    supports = baskets.rows.groupBy("item").agg(
        count_distinct("basket").alias("support")
    )
    # Codes increase with support. Itemsets are extended from their rarest item to avoid scanning a hot item's baskets.
    sorted_items = supports.filter(is_frequent).orderBy("support", "item")
    frequent_items = materialize(
        sorted_items.withColumn("code", monotonically_increasing_id()), "frequent-items"
    )
    singletons = frequent_items.select(array("item").alias("items"), "support")
    if max_size == 1:
        return singletons

    encoded = skew_join(baskets.rows, frequent_items.select("item", "code"), "item")
    basket_items = materialize(encoded.select("basket", "code").distinct(), "members")
    pairs = frequent_pairs(Groups.of(basket_items, ["basket"], "code"), min_support)
    levels = [
        materialize(
            pairs.select(array("code_a", "code_b").alias("codes"), "support"), "level"
        )
    ]
    matches = basket_items.select("basket", array("code").alias("codes"))
    size = 2
    while (
        size != max_size
        and not (candidates := _generate_candidates(levels[-1], size)).isEmpty()
    ):
        if size == 2:
            matches = _extend_matches(
                matches,
                candidates.select(F.slice("codes", 1, 2).alias("codes")).distinct(),
                basket_items,
            )
        matches = _extend_matches(matches, candidates, basket_items)
        counts = matches.groupBy("codes").agg(F.count("*").alias("support"))
        levels.append(materialize(counts.filter(is_frequent), "level"))
        size += 1

    exploded = reduce(DataFrame.union, levels).select(
        "codes", "support", explode("codes").alias("code")
    )
    decoded = skew_join(
        exploded, frequent_items.select("code", "item"), "code"
    ).groupBy("codes", "support")
    return singletons.unionByName(
        decoded.agg(sort_array(collect_list("item")).alias("items")).drop("codes")
    )


def count(baskets: Baskets, itemsets: DataFrame) -> DataFrame:
    """Return (items, support) for the given itemsets, omitting those with zero support."""
    return (
        find_supporting_baskets(baskets, itemsets)
        .groupBy("items")
        .agg(F.count("*").alias("support"))
    )


def find_supporting_baskets(baskets: Baskets, itemsets: DataFrame) -> DataFrame:
    """Return (items, basket) for each basket containing one of the distinct itemsets, joining on its rarest item."""
    required_items = itemsets.select("items", explode("items").alias("item"))
    relevant_rows = skew_join(
        baskets.rows, required_items.select("item").distinct(), "item", "left_semi"
    )
    basket_items = materialize(relevant_rows.distinct(), "members")
    item_counts = skew_join(
        required_items, basket_items.groupBy("item").count(), "item"
    )
    rarest_items = item_counts.groupBy("items").agg(
        min_by("item", struct("count", "item")).alias("item")
    )
    probes = skew_join(basket_items, rarest_items, "item").select(
        "items", "basket", explode("items").alias("item")
    )
    match_counts = (
        probes.join(basket_items, ["basket", "item"], "left_semi")
        .groupBy("items", "basket")
        .count()
    )
    return match_counts.filter(col("count") == F.size("items")).drop("count")


def _generate_candidates(level: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of length ``size + 1`` whose subsets of length ``size`` are all in ``level``."""
    prefixes = level.select(
        F.slice("codes", 1, size - 1).alias("stem"),
        col("codes")[size - 1].alias("last"),
    )
    pairs = pairs_within_groups(Groups.of(prefixes, ["stem"], "last"))
    candidates = pairs.select(concat("stem", array("last_a", "last_b")).alias("codes"))
    frequent_subsets = level.select(col("codes").alias("subset"))
    for drop_index in range(size - 1):
        subset = array_remove("codes", col("codes")[drop_index])
        candidates = candidates.withColumn("subset", subset).join(
            frequent_subsets, "subset", "left_semi"
        )
    return materialize(candidates.select("codes"), "candidates")


def _extend_matches(
    prefix_matches: DataFrame, itemsets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return the (basket, codes) matches for ``itemsets`` by extending the matches of their prefixes by one code."""
    extensions = itemsets.select(
        F.slice("codes", 1, F.size("codes") - 1), element_at("codes", -1)
    ).toDF("codes", "code")
    matches = skew_join(prefix_matches, extensions, "codes").join(
        basket_items, ["basket", "code"], "left_semi"
    )
    return materialize(
        matches.select("basket", array_append("codes", col("code")).alias("codes")),
        "holders",
    )
