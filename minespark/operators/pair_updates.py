"""Incremental updates of frequent pairs, counting only the pairs formed by new basket rows.

The store holds the distinct ``baskets`` rows, the support of all ``items``, the ``counts`` of all pairs of
``tracked`` items, and the frequent ``pairs``. Both items of a frequent pair are frequent, so only frequent items need
tracking. Tracking starts at half the support threshold, and a full recount of the stored baskets is only needed
when an untracked item becomes frequent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit

from minespark.operators.baskets import Support
from minespark.operators.cooccurrence import Groups, pairs_within_groups
from minespark.operators.skew import skew_join
from minespark.sources.scratch import materialize
from minespark.sources.store import Append, Replace, TableStore, Upsert

PAIRS = "item_a string, item_b string, support bigint"


def compute_pair_update(store: TableStore, batch: DataFrame, support: Support) -> dict:
    """Return the ``store.commit`` arguments for a materialized ``batch`` of (basket, item) rows.

    The batch may extend existing baskets or duplicate earlier rows.
    """
    settings = [support.share, support.at_least]
    if store.properties.get("settings", settings) != settings:
        raise ValueError(f"the pairs in {store.path} were counted for another support")
    existing = (
        store.read("baskets", matching=batch.select("basket"))
        if "baskets" in store
        else batch.limit(0)
    )
    flagged = existing.withColumn("fresh", lit(False)).unionByName(
        batch.withColumn("fresh", lit(True))
    )
    affected = materialize(
        flagged.groupBy("basket", "item").agg(every("fresh").alias("fresh")),
        "touched-baskets",
    )
    new_rows = affected.filter("fresh").drop("fresh")
    new_basket_count = (
        affected.groupBy("basket")
        .agg(every("fresh").alias("fresh"))
        .filter("fresh")
        .count()
    )
    basket_count = store.properties.get("basket_count", 0) + new_basket_count
    is_frequent = col("support") >= support.among(basket_count)

    item_counts = new_rows.select("item", lit(1).alias("support"))
    if "items" in store:
        item_counts = item_counts.union(
            store.read("items", matching=new_rows.select("item"))
        )
    items = materialize(
        item_counts.groupBy("item").agg(F.sum("support").alias("support")),
        "item-supports",
    )
    changes = {"baskets": Append(new_rows, "basket"), "items": Upsert(items, ["item"])}

    tracked = store.read_or_empty("tracked", "item string")
    if items.filter(is_frequent).join(tracked, "item", "left_anti").isEmpty():
        partials = store.read_or_empty("counts", PAIRS).union(
            _new_pairs(affected, tracked)
        )
    else:
        supports = store.read_or_empty("items", "item string, support bigint").union(
            items
        )
        items_to_track = supports.filter(
            2 * col("support") >= support.among(basket_count)
        )
        tracked = materialize(items_to_track.select("item").distinct(), "tracked-items")
        all_rows = (
            new_rows.union(store.read("baskets")) if "baskets" in store else new_rows
        )
        partials = _new_pairs(all_rows.withColumn("fresh", lit(True)), tracked)
        changes["tracked"] = Replace(tracked)
    counts = materialize(
        partials.groupBy("item_a", "item_b").agg(F.sum("support").alias("support")),
        "pair-counts",
    )
    changes |= {"counts": Replace(counts), "pairs": Replace(counts.filter(is_frequent))}
    return changes | {"basket_count": basket_count, "settings": settings}


def _new_pairs(basket_items: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return a row with support 1 per basket and pair of tracked items in it, if either item is flagged ``fresh``."""
    tracked_rows = materialize(
        skew_join(basket_items, tracked, "item", "left_semi"), "members"
    )
    pairs = pairs_within_groups(Groups.of(tracked_rows, ["basket"], "item")).filter(
        "fresh_a OR fresh_b"
    )
    return pairs.select("item_a", "item_b", lit(1).alias("support"))
