"""DuckDB reference queries for the jobs in :mod:`shelftag.plans.keywords`."""

from shelftag.plans.shared_sql import TRIMMED_TERMS, cut

_WORD_COUNTS_CTE = f"""
    documents AS (
        SELECT DISTINCT id, name, category1_new AS category
        FROM stores WHERE name <> '' AND category1_new <> ''
    ),
    word_counts AS MATERIALIZED (
        SELECT category, word, count(*) AS n_docs
        FROM (
            SELECT category, unnest(list_distinct(words)) AS word
            FROM documents JOIN {cut("stores")} USING (name)
        )
        GROUP BY category, word
    ),
    vocabulary AS (
        SELECT word, sum(n_docs)::BIGINT AS n_with, (SELECT count(*) FROM documents) AS n_all
        FROM word_counts
        GROUP BY word
        HAVING n_with BETWEEN 10 AND 0.75 * (SELECT count(*) FROM documents)
    )
"""

_GAIN_RATIO_CTE = f"""
    {_WORD_COUNTS_CTE},
    cells AS (
        SELECT word, n_with, n_all, size, coalesce(n_docs, 0) AS holding, size - holding AS lacking
        FROM vocabulary
        CROSS JOIN (SELECT category, count(*) AS size FROM documents GROUP BY category)
        LEFT JOIN word_counts USING (word, category)
    ),
    gains AS (
        SELECT word, n_with AS n_docs, n_with / n_all AS rate,
               sum(
                   -size * log2(size / n_all)
                   + holding * log2(greatest(holding, 1) / n_with)
                   + lacking * log2(greatest(lacking, 1) / (n_all - n_with))
               ) / n_all AS gain
        FROM cells
        GROUP BY word, n_with, n_all
    ),
    rated AS (
        SELECT word, n_docs, gain, gain_ratio,
               row_number() OVER (ORDER BY round(gain_ratio, 9), word) > count(*) OVER () // 5 AS kept
        FROM (SELECT *, gain / (-rate * log2(rate) - (1 - rate) * log2(1 - rate)) AS gain_ratio FROM gains)
    )
"""

_POSITION_EXPR = "(row_number() OVER (PARTITION BY category ORDER BY n_docs DESC, word))::INTEGER AS position"

PRUNE_VOCABULARY = f"""
    WITH {_WORD_COUNTS_CTE} SELECT word, n_with AS n_docs, n_with / n_all AS doc_rate FROM vocabulary
"""

FILTER_GAIN_RATIO = f"WITH {_GAIN_RATIO_CTE} SELECT * FROM rated"

CATEGORY_KEYWORDS = f"""
    WITH {_WORD_COUNTS_CTE} SELECT category, {_POSITION_EXPR}, word, n_docs FROM word_counts QUALIFY position <= 180
"""

SELECT_CATEGORY_FEATURES = f"""
    WITH {_GAIN_RATIO_CTE}
    SELECT category, {_POSITION_EXPR}, word, n_docs, gain_ratio
    FROM word_counts JOIN (SELECT word, gain_ratio FROM rated WHERE kept) USING (word)
    QUALIFY position <= 180
"""

MATCH_KEYWORDS = f"""
    SELECT id, name, coalesce(keywords, []) AS keywords, coalesce(categories, []) AS categories
    FROM candidate_stores
    LEFT JOIN (
        SELECT name, list_sort(list(DISTINCT term)) AS keywords,
               list_sort(list(DISTINCT category)) AS categories
        FROM (SELECT name, unnest(words) AS term FROM {cut("candidate_stores")})
        JOIN {TRIMMED_TERMS} USING (term)
        WHERE kind = 'keyword' AND category <> ''
        GROUP BY name
    ) USING (name)
"""
