"""DuckDB reference queries for the dictionary-based jobs in :mod:`shelftag.plans.names`."""

from shelftag.plans.shared_sql import clean_text_sql, cut, segment_text_sql

CLEAN_STORE_NAMES = (
    f"SELECT id, name, {clean_text_sql('name')} AS clean_name FROM candidate_stores"
)

SEGMENT_STORE_NAMES = f"""
    SELECT id, name, words FROM candidate_stores LEFT JOIN {segment_text_sql("candidate_stores")} USING (name)
"""

CUT_STORE_NAMES = f"""
    SELECT id, name, CASE WHEN name IS NOT NULL THEN coalesce(array_to_string(words, ' '), '') END AS cut_name
    FROM candidate_stores LEFT JOIN {cut("candidate_stores")} USING (name)
"""
