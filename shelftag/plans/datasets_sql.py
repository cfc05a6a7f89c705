"""DuckDB reference queries for the jobs in :mod:`shelftag.plans.datasets` that use no random sampling."""

from shelftag.plans.shared_sql import render_per_label

LOAD_TRAINING_FILES = f"""
    SELECT row_id, nullif(id, '') AS id, name, storetype,
           [{render_per_label("CASE WHEN {flag} = 1 THEN 1 ELSE 0 END")}] AS labels
    FROM reviewed_stores
    WHERE name <> '' AND storetype <> ''
"""

ASSIGN_FOLDS = "SELECT row_id, id, (ntile(5) OVER (ORDER BY row_id))::INTEGER AS fold FROM reviewed_stores"
