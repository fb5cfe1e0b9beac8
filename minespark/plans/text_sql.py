"""DuckDB SQL equivalents of the term weighting jobs."""

_TOKENS = "list_filter(string_split(text, ' '), lambda token: token <> '')"

DOCUMENTS = f"""
documents AS (
    SELECT min(review_id) AS review_id, {_TOKENS} AS tokens, count(*) AS copies
    FROM review_texts GROUP BY tokens HAVING len(tokens) > 0),
counts AS (
    SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest(tokens) AS term FROM documents)
    GROUP BY ALL),
vocabulary AS (
    SELECT term, count(*) AS documents, CAST(sum(tf) AS BIGINT) AS occurrences,
           ln(((SELECT count(*) FROM documents) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term)
"""

TOKENISED_DOCUMENTS = f"""
WITH {DOCUMENTS}
SELECT review_id, tokens, CAST(len(tokens) AS INT) AS token_count, copies FROM documents
"""

VOCABULARY = f"WITH {DOCUMENTS} SELECT * FROM vocabulary"

TERM_WEIGHTS = f"""
WITH {DOCUMENTS}
SELECT review_id, term, tf, tf * idf AS tfidf FROM counts JOIN vocabulary USING (term)
"""

BUSINESS_TERMS = f"""
WITH pooled AS (
    SELECT business_id, term, count(*) AS tf
    FROM (SELECT business_id, unnest({_TOKENS}) AS term FROM review_texts WHERE business_id IS NOT NULL)
    GROUP BY ALL),
scored AS (
    SELECT *, round(tf * ln(((SELECT count(DISTINCT business_id) FROM pooled) + 1)
                            / (count(*) OVER (PARTITION BY term) + 1)), 9) AS score
    FROM pooled)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, term) AS INT) AS rank,
       term, tf, score
FROM scored QUALIFY rank <= 10
"""
