"""Frequent itemset mining jobs for review words, survey tools and businesses in user rating histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, size

from minespark.functions.salary import parse_selected_options
from minespark.functions.text import tokenize
from minespark.operators import itemsets, records
from minespark.operators.baskets import (
    Baskets,
    Support,
    find_heavy_hitters,
    inverted_index,
    item_support,
)
from minespark.operators.itemset_updates import compute_itemset_update
from minespark.operators.ratings import valid_lines
from minespark.operators.survey import drop_header_rows
from minespark.sources.files import read_baskets
from minespark.sources.reports import write_itemset_report
from minespark.sources.scratch import frees_scratch, materialize, new_scratch_path
from minespark.sources.store import TableStore
from minespark.sources.tables import read_table, write_table

REPORT_SUPPORT = Support(share=0.1)
PAIR_SUPPORT = Support(share=0.001, at_least=2)
CLOSED_SUPPORT = Support(share=0.01, at_least=5)
RULE_SUPPORT = Support(share=0.02, at_least=5)
TOOL_SUPPORT = Support(share=0.05)
COVISIT_SUPPORT = Support(at_least=20)
PREVIEW_SUPPORT = Support(share=0.05)


def build_word_baskets(review_words: DataFrame) -> Baskets:
    return Baskets.of(review_words, "review_id", "word")


@frees_scratch
def run_frequent_itemsets(
    spark: SparkSession, input_path: str, support: int, output: str, **csv_options
) -> DataFrame:
    """Mine frequent word itemsets of all sizes and write a report with one sorted section per size."""
    baskets = build_word_baskets(
        read_baskets(spark, input_path, **csv_options)
    ).materialized()
    itemsets_df = itemsets.frequent_itemsets(baskets, Support(at_least=support))
    write_itemset_report(itemsets_df, output)
    return itemsets_df


def itemset_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report of word itemsets with at least 10% support and return its sections."""
    itemsets_df = itemsets.frequent_itemsets(
        _read_review_baskets(spark, data_dir), REPORT_SUPPORT
    )
    write_itemset_report(
        itemsets_df, output or new_scratch_path(spark, "itemset-report"), one_file=True
    )
    return itemsets.report_sections(itemsets_df)


def word_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's occurrence count and absolute and relative support, to help choose a threshold."""
    return item_support(_read_review_baskets(spark, data_dir)).withColumnRenamed(
        "item", "word"
    )


def word_review_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    block_length: int = 1000,
) -> DataFrame:
    """Write an inverted index from each word to its sorted review IDs, in blocks of at most ``block_length``."""
    index = inverted_index(_read_review_baskets(spark, data_dir), block_length).toDF(
        "word", "block", "review_ids"
    )
    index = index.withColumn("reviews", size("review_ids"))
    return write_table(index, output or new_scratch_path(spark, "word-index"))


def frequent_word_pairs(
    spark: SparkSession, data_dir: str, support: Support = PAIR_SUPPORT
) -> DataFrame:
    """Mine word pairs at a low support threshold and compute their lift (observed / expected co-occurrence)."""
    baskets = _read_review_baskets(spark, data_dir)
    pairs = itemsets.pair_lifts(
        itemsets.frequent_itemsets(baskets, support, max_size=2), baskets.count
    )
    return pairs.withColumnsRenamed({"item_a": "word_a", "item_b": "word_b"})


def itemsets_closed_maximal(
    spark: SparkSession, data_dir: str, support: Support = CLOSED_SUPPORT
) -> DataFrame:
    """Mine closed word itemsets, which determine every frequent itemset's support, and flag the maximal ones."""
    return itemsets.closed_itemsets(_read_review_baskets(spark, data_dir), support)


def association_rules(
    spark: SparkSession,
    data_dir: str,
    support: Support = RULE_SUPPORT,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules between words that co-occur in reviews."""
    baskets = _read_review_baskets(spark, data_dir)
    itemsets_df = itemsets.frequent_itemsets(baskets, support)
    return itemsets.association_rules(itemsets_df, baskets.count, min_confidence)


def top_itemsets_per_size(
    spark: SparkSession, data_dir: str, n: int = 20, max_size: int = 4
) -> DataFrame:
    """Return the top ``n`` word itemsets of each size by support, without requiring a support threshold."""
    top_itemsets_df = itemsets.top_itemsets(
        _read_review_baskets(spark, data_dir), n, max_size
    )
    return top_itemsets_df.select("size", "rank", "items", "support")


def itemsets_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a batch of basket lines into the stored baskets and itemsets, initialising them on the first run.

    Returns the itemsets that became, ceased to be or remained frequent, with their exact support before and after.
    """
    store = TableStore(spark, output or new_scratch_path(spark, "itemsets"))
    if "baskets" not in store:
        store.commit(
            **compute_itemset_update(
                store, _read_review_baskets(spark, data_dir), RULE_SUPPORT
            ).changes
        )
    batch_df = records.valid_records(
        records.parse_basket_lines(read_table(spark, data_dir, "basket_lines"))
    )
    update = compute_itemset_update(
        store, build_word_baskets(batch_df).materialized(), RULE_SUPPORT
    )
    if update.changes:
        store.commit(**update.changes)
    return update.comparison


def review_text_itemsets(
    spark: SparkSession, data_dir: str, support: Support = REPORT_SUPPORT
) -> DataFrame:
    """Mine frequent token itemsets from raw review text. Duplicate texts count as separate baskets."""
    token = explode(tokenize(col("text")))
    baskets = Baskets.of(
        read_table(spark, data_dir, "review_texts"), "review_id", token
    )
    return itemsets.frequent_itemsets(baskets, support)


def survey_tool_itemsets(
    spark: SparkSession, data_dir: str, support: Support = TOOL_SUPPORT
) -> DataFrame:
    """Mine sets of tools that survey respondents frequently select together."""
    responses = drop_header_rows(read_table(spark, data_dir, "survey_responses"))
    baskets = Baskets.of(
        responses, "respondent", explode(parse_selected_options(col("tools")))
    )
    itemsets_df = itemsets.frequent_itemsets(baskets, support).withColumnRenamed(
        "items", "tools"
    )
    return itemsets_df.withColumn("share", col("support") / lit(baskets.count))


def business_covisit_itemsets(
    spark: SparkSession, data_dir: str, support: Support = COVISIT_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets of two or more businesses rated by the same users.

    Uses join-based Apriori because, with an absolute support threshold, the number of frequent businesses
    grows with the data.
    """
    itemsets_df = itemsets.frequent_itemsets(
        _read_user_baskets(spark, data_dir), support, method="apriori"
    )
    return itemsets_df.filter("size > 1").withColumnRenamed("items", "businesses")


def business_covisit_rules(
    spark: SparkSession,
    data_dir: str,
    support: Support = COVISIT_SUPPORT,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules between co-rated businesses, with confidence and lift."""
    user_baskets = _read_user_baskets(spark, data_dir)
    itemsets_df = itemsets.frequent_itemsets(user_baskets, support, method="apriori")
    return itemsets.association_rules(itemsets_df, user_baskets.count, min_confidence)


def business_rule_recommend(
    spark: SparkSession,
    data_dir: str,
    support: Support = COVISIT_SUPPORT,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Recommend unrated businesses to users from association rules, each with its strongest matching rule."""
    rules = materialize(
        business_covisit_rules(spark, data_dir, support, min_confidence), "rules"
    )
    recommendations = itemsets.apply_rules(_read_user_baskets(spark, data_dir), rules)
    return recommendations.withColumnsRenamed(
        {"basket": "user_id", "item": "business_id"}
    )


def approx_heavy_words(
    spark: SparkSession, data_dir: str, min_frequency: float = 0.001
) -> DataFrame:
    """Find heavy hitters: words in at least ``min_frequency`` of rows. Memory use is independent of vocabulary size."""
    return find_heavy_hitters(
        _read_review_baskets(spark, data_dir), min_frequency, error=min_frequency / 5
    ).withColumnRenamed("item", "word")


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the word itemsets with at least 5% support. Scans all reviews but skips the exact second pass."""
    return itemsets.estimated_itemsets(
        _read_review_baskets(spark, data_dir), PREVIEW_SUPPORT
    )


def _read_review_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return build_word_baskets(read_table(spark, data_dir, "review_words"))


def _read_user_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.of(
        valid_lines(read_table(spark, data_dir, "ratings_train")),
        "user_id",
        "business_id",
    )
