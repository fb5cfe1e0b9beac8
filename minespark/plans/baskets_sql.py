"""DuckDB reference queries for the itemset jobs."""

from minespark.plans.ingest_sql import BASKET_LINE_STATUS

WORD_ROWS = "SELECT review_id AS basket, word AS item FROM review_words"


def frequent_itemsets_ctes(
    source_query: str, min_support: str, min_count: int = 1, name: str = "sets"
) -> str:
    """Build CTEs that mine the frequent itemsets of ``source_query`` into ``name`` (items, size, support)."""
    return f"""
{name}_rows AS MATERIALIZED (SELECT DISTINCT * FROM ({source_query}) WHERE basket IS NOT NULL AND item <> ''),
{name}_total AS MATERIALIZED (
    SELECT count(DISTINCT basket) AS baskets, greatest(ceil({min_support} * baskets), {min_count}) AS threshold
    FROM {name}_rows),
{name}_common AS MATERIALIZED (
    SELECT * FROM {name}_rows
    QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT threshold FROM {name}_total)),
{name}_held AS (
    SELECT basket, [item] AS items FROM {name}_common
    UNION ALL
    SELECT basket, list_append(items, item) FROM {name}_held JOIN {name}_common USING (basket)
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= (SELECT threshold FROM {name}_total)),
{name} AS MATERIALIZED (
    SELECT items, CAST(len(items) AS INT) AS size, count(*) AS support FROM {name}_held GROUP BY items)
"""


ITEMSET_SECTIONS = f"""
WITH RECURSIVE {frequent_itemsets_ctes(WORD_ROWS, "0.1")}
SELECT size, count(*) AS itemsets,
       string_agg('(' || array_to_string(items, ', ') || ')', ', ' ORDER BY items) AS section
FROM sets GROUP BY size
"""

WORD_SUPPORT = """
WITH words AS (SELECT * FROM review_words WHERE review_id IS NOT NULL AND word <> '')
SELECT word, count(*) AS occurrences, count(DISTINCT review_id) AS support,
       count(DISTINCT review_id) / (SELECT count(DISTINCT review_id) FROM words) AS share
FROM words GROUP BY word
"""

DISTINCT_WORDS = """
words AS MATERIALIZED (SELECT DISTINCT * FROM review_words WHERE review_id IS NOT NULL AND word <> ''),
total AS (SELECT count(DISTINCT review_id) AS baskets FROM words)
"""

WORD_PAIRS = """
pairs AS (
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS support
    FROM words a JOIN words b ON a.review_id = b.review_id AND a.word < b.word GROUP BY ALL)
"""

WORD_INDEX = f"""
WITH {DISTINCT_WORDS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY review_id) - 1 AS place FROM words)
SELECT word, CAST(place // 1000 AS INT) AS block, list(review_id ORDER BY review_id) AS review_ids,
       CAST(count(*) AS INT) AS reviews
FROM numbered GROUP BY ALL
"""

WORD_PAIR_LIFTS = f"""
WITH {DISTINCT_WORDS}, {WORD_PAIRS},
singles AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT word_a, word_b, support, a.n AS support_a, b.n AS support_b,
       support * (SELECT baskets FROM total) / (a.n * b.n) AS lift
FROM pairs JOIN singles a ON a.word = word_a JOIN singles b ON b.word = word_b
WHERE support >= 2 AND support * 1000 >= (SELECT baskets FROM total)
"""

CLOSED_ITEMSETS = f"""
WITH RECURSIVE {frequent_itemsets_ctes(WORD_ROWS, "0.01", 5)}
SELECT own.items, own.size, own.support, count(larger.items) = 0 AS is_maximal
FROM sets own LEFT JOIN sets larger ON larger.size = own.size + 1 AND list_has_all(larger.items, own.items)
GROUP BY own.items, own.size, own.support HAVING max(larger.support) IS DISTINCT FROM own.support
"""

_RULES = """
members AS (SELECT items, support, unnest(items) AS consequent FROM sets)
SELECT body.items AS antecedent, consequent, members.support, members.support / body.support AS confidence,
       confidence / (head.support / (SELECT baskets FROM sets_total)) AS lift
FROM members
JOIN sets body ON body.items = list_filter(members.items, lambda item: item <> consequent)
JOIN sets head ON head.items = [consequent]
WHERE members.support * 2 >= body.support
"""

ASSOCIATION_RULES = (
    f"WITH RECURSIVE {frequent_itemsets_ctes(WORD_ROWS, '0.02', 5)}, {_RULES}"
)

_DELIVERED_ROWS = (
    f"{WORD_ROWS} UNION ALL SELECT review_id, word FROM ({BASKET_LINE_STATUS})"
)

ITEMSET_CHANGES = f"""
WITH RECURSIVE {frequent_itemsets_ctes(WORD_ROWS, "0.02", 5, "earlier")}, {frequent_itemsets_ctes(_DELIVERED_ROWS, "0.02", 5, "later")},
compared AS (
    SELECT items, earlier.support AS was, later.support AS now FROM earlier FULL JOIN later USING (items)),
members AS (SELECT items, unnest(items) AS item FROM compared WHERE was IS NULL OR now IS NULL),
holders AS (
    SELECT items, count(earlier_rows.item) = len(items) AS held_before
    FROM members JOIN later_rows USING (item) LEFT JOIN earlier_rows USING (basket, item)
    GROUP BY items, basket HAVING count(*) = len(items)),
recounted AS (SELECT items, count(*) FILTER (held_before) AS was, count(*) AS now FROM holders GROUP BY items)
SELECT items, coalesce(compared.was, recounted.was) AS support_before,
       coalesce(compared.now, recounted.now) AS support_after,
       CASE WHEN compared.was IS NULL THEN 'entered' WHEN compared.now IS NULL THEN 'left'
            ELSE 'stayed' END AS change
FROM compared LEFT JOIN recounted USING (items)
"""

_TOKEN_ROWS = "SELECT review_id AS basket, unnest(string_split(text, ' ')) AS item FROM review_texts"

TOKEN_ITEMSETS = f"""
WITH RECURSIVE {frequent_itemsets_ctes(_TOKEN_ROWS, "0.1")}
SELECT * FROM sets
"""

_TOOL_ROWS = """
SELECT respondent AS basket, nullif(unnest(string_split(tools, ';')), 'NA') AS item
FROM survey_responses WHERE country IS DISTINCT FROM 'Country'
"""

TOOL_ITEMSETS = f"""
WITH RECURSIVE {frequent_itemsets_ctes(_TOOL_ROWS, "0.05")}
SELECT items AS tools, size, support, support / (SELECT baskets FROM sets_total) AS share FROM sets
"""

_HISTORY_ROWS = "SELECT user_id AS basket, business_id AS item FROM ratings_train WHERE stars BETWEEN 1 AND 5"

COVISITED_BUSINESSES = f"""
WITH RECURSIVE {frequent_itemsets_ctes(_HISTORY_ROWS, "0", 20)}
SELECT items AS businesses, size, support FROM sets WHERE size > 1
"""

COVISIT_RULES = (
    f"WITH RECURSIVE {frequent_itemsets_ctes(_HISTORY_ROWS, '0', 20)}, {_RULES}"
)

RULE_RECOMMENDATIONS = f"""
WITH rules AS ({COVISIT_RULES}),
histories AS (
    SELECT basket AS user_id, list(item) AS rated FROM ({_HISTORY_ROWS})
    WHERE basket IS NOT NULL AND item <> '' GROUP BY ALL)
SELECT user_id, consequent AS business_id, count(*) OVER suggestion AS rules, antecedent, support, confidence
FROM histories JOIN rules ON list_has_all(rated, antecedent) AND NOT list_contains(rated, consequent)
WINDOW suggestion AS (PARTITION BY user_id, consequent)
QUALIFY row_number() OVER (suggestion ORDER BY confidence DESC, support DESC, len(antecedent), antecedent) = 1
"""
