"""Report writers. Each creates a new folder and fails rather than overwrite an existing one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, col, concat, concat_ws, when

CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_report(
    summary: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str] = ("*",),
) -> None:
    """Write an aggregated result as a single sorted, headerless CSV file."""
    summary.repartition(1).sortWithinPartitions(*order_by).select(*columns).write.csv(
        path, **CSV_WRITE_OPTIONS
    )


def write_json_report(summary: DataFrame, path: str) -> None:
    """Write an aggregated result as a single JSON Lines file."""
    summary.repartition(1).write.json(path, ignoreNullFields=False)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``user, business, prediction`` lines, sorted by user and business across files in name order."""
    line = concat_ws(", ", "user_id", "business_id", col("prediction").cast("string"))
    # line_id is only a tiebreaker, which lets the sort spread a skewed pair across multiple partitions.
    predictions.orderBy("user_id", "business_id", "line_id").select(line).write.text(
        path
    )


def write_itemset_report(
    itemsets: DataFrame, path: str, one_file: bool = False
) -> None:
    """Write a line like ``(a, b), (a, c)`` per itemset size, separated by blank lines.

    Each itemset is its own row, with ``)`` as the line separator, so a full section is never held in memory. Unless
    ``one_file`` is set, a large report is sorted in parallel into files that must be read in name order.
    """
    # Small enough to broadcast: one row per itemset size.
    first_itemsets = broadcast(
        itemsets.groupBy("size").agg(F.min("items").alias("opener"))
    )
    prefix = (
        when(col("items") != col("opener"), ", (")
        .when(col("size") > 1, "\n\n(")
        .otherwise("(")
    )
    text = (
        itemsets.join(first_itemsets, "size")
        .orderBy("size", "items")
        .select(concat(prefix, array_join("items", ", ")))
    )
    (text.coalesce(1) if one_file else text).write.text(path, lineSep=")")
