"""Frequent itemset mining and derived results such as closed itemsets and association rules.

An itemset table has the columns (items, size, support), with each ``items`` array sorted in ascending order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from minespark.operators import apriori, closed_sets, son
from minespark.operators.baskets import Baskets, Support
from minespark.operators.ranking import top_n
from minespark.operators.skew import skew_join, skew_join_all
from minespark.sources.scratch import materialize

METHODS = ("auto", "apriori")
# The top-N itemset search divides its support threshold by this factor on each iteration.
THRESHOLD_STEP = 3
# Relative slack on the support threshold. At 5% support in a full chunk, it is over eight standard deviations.
PREVIEW_SLACK = 0.2


def frequent_itemsets(
    baskets: Baskets,
    support: Support,
    max_size: int | None = None,
    method: str = "auto",
) -> DataFrame:
    """Return all frequent itemsets with their exact support, limited to ``max_size`` items if given.

    'auto' uses the two-pass ``son`` algorithm when the items and candidates are small enough to broadcast, and
    falls back to level-wise ``apriori`` otherwise. 'apriori' always uses Apriori.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    min_support = support.among(baskets.count if support.share else 0)
    itemsets = (
        son.mine_frequent_itemsets(baskets, min_support, max_size)
        if method == "auto"
        else None
    )
    if itemsets is None:
        itemsets = apriori.mine(baskets, min_support, max_size)
    return itemsets.select("items", size("items").alias("size"), "support")


def estimated_itemsets(baskets: Baskets, support: Support) -> DataFrame:
    """Estimate frequent itemsets as (items, size, share) in one mining pass, using an approximate basket count."""
    min_support = support.among(baskets.estimated_count)
    itemsets = son.estimate_frequent_itemsets(baskets, min_support, PREVIEW_SLACK)
    if itemsets is None:
        itemsets = apriori.mine(baskets, min_support, None)
    share = least(col("support") / max(1, baskets.estimated_count), lit(1.0))
    return itemsets.select("items", size("items").alias("size"), share.alias("share"))


def count_itemsets(baskets: Baskets, itemsets: DataFrame) -> DataFrame:
    """Return (items, support) for the given distinct itemsets, omitting those with zero support."""
    counts = son.count(baskets, itemsets)
    return apriori.count(baskets, itemsets) if counts is None else counts


def top_itemsets(baskets: Baskets, n: int, max_size: int) -> DataFrame:
    """Rank the top ``n`` itemsets of each size by support, lowering the threshold until enough are found."""
    top_item_counts = baskets.commonest_items["count"][:n].to_pylist()
    threshold = min([*top_item_counts, baskets.count])
    results = []
    pending = set(range(1, max_size + 1))
    while pending:
        threshold = max(1, threshold // THRESHOLD_STEP)
        mined = frequent_itemsets(
            baskets, Support(at_least=threshold), max(pending)
        ).filter(col("size").isin(pending))
        ranked = materialize(
            top_n(mined, ["size"], [desc("support"), "items"], n), "top-itemsets"
        )
        completed = (
            pending
            if threshold == 1
            else {row.size for row in ranked.filter(col("rank") == n).collect()}
        )
        results.append(ranked.filter(col("size").isin(completed)))
        pending = pending - completed
    return reduce(DataFrame.union, results)


def closed_itemsets(baskets: Baskets, support: Support) -> DataFrame:
    """Return frequent itemsets with no superset of equal support; ``is_maximal`` means no superset is frequent.

    Closed itemsets are mined directly if the frequent items can be broadcast, else filtered from all frequent itemsets.
    """
    min_support = support.among(baskets.count if support.share else 0)
    closed = closed_sets.mine(baskets, min_support)
    if closed is None:
        itemsets = frequent_itemsets(baskets, support, method="apriori")
        supersets = _leave_one_out(itemsets).groupBy(col("rest").alias("items"))
        joined = itemsets.join(
            supersets.agg(F.max("support").alias("grown")), "items", "left"
        )
        closed = joined.filter("support IS DISTINCT FROM grown").withColumn(
            "is_maximal", isnull("grown")
        )
    return closed.select("items", size("items").alias("size"), "support", "is_maximal")


def association_rules(
    itemsets: DataFrame, basket_count: int, min_confidence: float
) -> DataFrame:
    """Generate single-consequent association rules with their support, confidence and lift."""
    support_lookups = {
        "rest": itemsets.select("items", "support").toDF("rest", "rest_support"),
        "item": itemsets.filter("size = 1")
        .select(col("items")[0], "support")
        .toDF("item", "item_support"),
    }
    confidence = col("support") / col("rest_support")
    rules = skew_join_all(_leave_one_out(itemsets), support_lookups).filter(
        confidence >= min_confidence
    )
    return rules.select(
        col("rest").alias("antecedent"),
        col("item").alias("consequent"),
        "support",
        confidence.alias("confidence"),
        (confidence * basket_count / col("item_support")).alias("lift"),
    )


def apply_rules(baskets: Baskets, rules: DataFrame) -> DataFrame:
    """Return the number of matching rules and the best rule for each basket and consequent not already in it.

    ``rules`` must be materialized. They are ranked by highest confidence, then highest support, then shortest and
    lexicographically smallest antecedent.
    """
    antecedents = rules.select(col("antecedent").alias("items")).distinct()
    matches = materialize(
        apriori.find_supporting_baskets(baskets, antecedents).toDF(
            "antecedent", "basket"
        ),
        "holders",
    )
    rule = struct("antecedent", "support", "confidence").alias("rule")
    sort_key = struct(-col("confidence"), -col("support"), size("antecedent"), rule)
    grouped = skew_join(matches, rules, "antecedent").groupBy(
        "basket", col("consequent").alias("item")
    )
    best_rules = grouped.agg(count("*").alias("rules"), F.min(sort_key).alias("best"))
    recommendations = best_rules.join(baskets.rows, ["basket", "item"], "left_anti")
    return recommendations.select("basket", "item", "rules", "best.rule.*")


def pair_lifts(itemsets: DataFrame, basket_count: int) -> DataFrame:
    """Return (item_a, item_b, support, support_a, support_b, lift) for each 2-itemset."""
    first = col("items")[0]
    second = col("items")[1]
    pairs = itemsets.filter("size = 2").select(
        first.alias("item_a"), second.alias("item_b"), "support"
    )
    singletons = itemsets.filter("size = 1").select(first, "support")
    support_lookups = {
        f"item_{side}": singletons.toDF(f"item_{side}", f"support_{side}")
        for side in "ab"
    }
    lift = (
        col("support")
        * float(basket_count)
        / (col("support_a").cast("double") * col("support_b"))
    )
    return skew_join_all(pairs, support_lookups).select(
        *pairs.columns, "support_a", "support_b", lift.alias("lift")
    )


def report_sections(itemsets: DataFrame) -> DataFrame:
    """Return (size, itemsets, section) per size, with the sorted itemsets formatted as ``(a, b), (a, c)``."""
    section = array_join(
        transform(sort_array(collect_list("items")), _format_itemset), ", "
    )
    return itemsets.groupBy("size").agg(
        count("*").alias("itemsets"), section.alias("section")
    )


def _format_itemset(items: Column) -> Column:
    return concat(lit("("), array_join(items, ", "), lit(")"))


def _leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Return (rest, item, support) for each way of removing one item from an itemset of size two or more."""
    exploded = itemsets.filter("size > 1").select(
        "items", "support", explode("items").alias("item")
    )
    return exploded.select(
        array_remove("items", col("item")).alias("rest"), "item", "support"
    )
