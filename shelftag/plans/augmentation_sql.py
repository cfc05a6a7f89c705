"""DuckDB reference query for the exact synonym search in :mod:`shelftag.plans.augmentation`."""

from shelftag.plans.shared_sql import segment_text_sql

NEAREST_SYNONYMS = f"""
    WITH used AS MATERIALIZED (SELECT DISTINCT unnest(words) AS word FROM {segment_text_sql("reviewed_stores")}),
    known AS (SELECT * FROM word_vectors WHERE list_max(vector) <> 0 OR list_min(vector) <> 0),
    nearest AS (
        SELECT word, synonym, similarity,
               row_number() OVER (PARTITION BY word ORDER BY round(similarity, 9) DESC, synonym) AS position
        FROM (
            SELECT one.word, other.word AS synonym,
                   list_cosine_similarity(one.vector, other.vector) AS similarity
            FROM known AS one JOIN known AS other ON one.word <> other.word
            WHERE one.word IN (SELECT word FROM used)
        )
        QUALIFY position <= 3
    )
    SELECT word, coalesce(position, 1)::INTEGER AS position, coalesce(synonym, word) AS synonym, similarity
    FROM used LEFT JOIN nearest USING (word)
"""
