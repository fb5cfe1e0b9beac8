"""Incrementally update stored frequent itemsets as basket rows arrive (based on Cheung et al., ICDE 1996).

The store holds the deduplicated ``baskets`` rows and their frequent ``itemsets``. Its properties record the
``basket_count`` and the mining ``settings``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from minespark.operators.baskets import Baskets, Support
from minespark.operators.itemsets import count_itemsets, frequent_itemsets
from minespark.operators.son import MIN_CHUNK_SUPPORT
from minespark.session import run_concurrently
from minespark.sources.scratch import materialize
from minespark.sources.store import Append, Replace, TableStore


@dataclass(frozen=True)
class ItemsetUpdate:
    """Pending store changes for one batch. Apply them with ``store.commit(**update.changes)``."""

    changes: dict
    # (items, support_before, support_after, change) for itemsets that are frequent before or after the update.
    comparison: DataFrame


def compute_itemset_update(
    store: TableStore, batch: Baskets, support: Support, max_size: int | None = None
) -> ItemsetUpdate:
    """Compute the itemset update for ``batch``, whose rows may extend stored baskets or duplicate stored rows.

    Only baskets affected by the batch can change support counts, so those are counted before and after the update.
    The remaining baskets are scanned only for itemsets that were not previously frequent.
    """
    settings = [support.share, support.at_least, max_size]
    if "baskets" not in store:
        initial = _initial_update(batch, support, max_size)
        return ItemsetUpdate(
            initial.changes | {"settings": settings}, initial.comparison
        )
    if settings != store.properties["settings"]:
        raise ValueError(
            f"the itemsets in {store.path} were mined with another support or size limit"
        )
    stored = Baskets(store.read("baskets"), store.properties["basket_count"])
    stored_itemsets = store.read("itemsets").select("items", "support")

    affected_before = Baskets(
        store.read("baskets", matching=batch.rows.select("basket").distinct())
    ).materialized()
    new_rows = materialize(
        batch.rows.distinct().join(
            affected_before.rows, ["basket", "item"], "left_anti"
        ),
        "fresh",
    )
    if new_rows.isEmpty():
        unchanged = stored_itemsets.select("items", "support", "support", lit("stayed"))
        return ItemsetUpdate(
            {}, unchanged.toDF("items", "support_before", "support_after", "change")
        )
    affected_after = Baskets(affected_before.rows.unionByName(new_rows))
    merged = Baskets(
        stored.rows.unionByName(new_rows),
        stored.count + affected_after.count - affected_before.count,
    )
    old_threshold = support.among(stored.count)
    new_threshold = support.among(merged.count)

    # A previously infrequent itemset must gain this much support, all from affected baskets. If that is too
    # low to prune candidates, as when a batch mostly extends existing baskets, mine all baskets instead.
    min_gain = new_threshold - old_threshold + 1
    if min_gain >= max(MIN_CHUNK_SUPPORT, support.among(affected_after.count) // 2):
        mined = frequent_itemsets(affected_after, Support(at_least=min_gain), max_size)
    else:
        mined = frequent_itemsets(merged, support, max_size)
    new_candidates = materialize(
        mined.select("items").join(stored_itemsets, "items", "left_anti"), "newcomers"
    )
    candidates = stored_itemsets.select("items").union(new_candidates)

    jobs = [
        (stored, new_candidates),
        (affected_before, candidates),
        (affected_after, candidates),
    ]
    baseline_counts, before_counts, after_counts = run_concurrently(
        store.spark, lambda job: count_itemsets(*job), jobs
    )
    supports = (
        _weight_supports(stored_itemsets.union(baseline_counts), 1, 1)
        .union(_weight_supports(before_counts, 0, -1))
        .union(_weight_supports(after_counts, 0, 1))
        .groupBy("items")
        .agg(*(F.sum(name).alias(name) for name in ("support_before", "support_after")))
    )
    was_frequent = col("support_before") >= old_threshold
    is_frequent = col("support_after") >= new_threshold
    change = (
        when(was_frequent & is_frequent, "stayed")
        .when(is_frequent, "entered")
        .otherwise("left")
    )
    return _build_update(
        new_rows,
        materialize(
            supports.filter(was_frequent | is_frequent).withColumn("change", change)
        ),
        merged.count,
    )


def _initial_update(
    batch: Baskets, support: Support, max_size: int | None
) -> ItemsetUpdate:
    comparison = frequent_itemsets(batch, support, max_size).select(
        "items",
        lit(0).cast("long").alias("support_before"),
        col("support").alias("support_after"),
        lit("entered").alias("change"),
    )
    return _build_update(batch.rows.distinct(), comparison, batch.count)


def _build_update(
    new_rows: DataFrame, comparison: DataFrame, basket_count: int
) -> ItemsetUpdate:
    frequent = comparison.filter(col("change") != "left")
    itemsets = frequent.select(
        "items", size("items").alias("size"), col("support_after").alias("support")
    )
    changes = {
        "baskets": Append(new_rows, "basket"),
        "itemsets": Replace(itemsets),
        "basket_count": basket_count,
    }
    return ItemsetUpdate(changes, comparison)


def _weight_supports(counts: DataFrame, before: int, after: int) -> DataFrame:
    support = col("support")
    return counts.select(
        "items",
        (support * before).alias("support_before"),
        (support * after).alias("support_after"),
    )
