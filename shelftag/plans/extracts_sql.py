"""DuckDB reference queries for the jobs in :mod:`shelftag.plans.extracts`."""

from shelftag.plans.shared_sql import (
    KNOWN_LABELS,
    MULTI_SOURCE_STORES,
    render_per_label,
)

QUERY_WAREHOUSE = """
    SELECT channeltype_new AS channel, category1_new AS storetype,
           count(*) AS n_rows, count(DISTINCT id) AS n_stores
    FROM stores
    GROUP BY ALL
"""

EXTRACT_LABELLED_PRODUCTS = """
    SELECT DISTINCT id, name, appcode, channeltype_new, category1_new, state, city,
           brand_name, series_name, sku_name, sku_code, drink_label
    FROM sku_labels JOIN store_skus USING (sku_code) JOIN stores ON store_id = id
    WHERE sku_name IS NOT NULL
"""

STORE_LABEL_MATRIX = f"""
    SELECT *, [{render_per_label("{key}")}] AS labels_token
    FROM (
        SELECT *, {render_per_label("list_contains(drink_label, '{value}')::INTEGER AS {key}")}
        FROM (
            SELECT id, coalesce(name, '') AS name, coalesce(appcode, '') AS appcode,
                   category1_new AS storetype,
                   list_sort(list_distinct(list(nullif(drink_label, '')))) AS drink_label
            FROM ({EXTRACT_LABELLED_PRODUCTS})
            WHERE category1_new <> ''
            GROUP BY 1, 2, 3, 4
        )
    )
"""

EXTRACT_CANDIDATES = f"""
    SELECT id, name, appcode, category1_new, state, city, predict_category, drink_label
    FROM {MULTI_SOURCE_STORES}
    LEFT JOIN {KNOWN_LABELS} USING (id)
    LEFT JOIN store_categories ON store_id = id
"""

PREPARE_SCORING_INPUT = f"""
    SELECT id, name, appcode, storetype, drink_label
    FROM (
        SELECT DISTINCT id, coalesce(name, '') AS name, appcode, coalesce(category1_new, '') AS storetype,
               coalesce(predict_category, '') AS guess, coalesce(drink_label, '') AS drink_label
        FROM ({EXTRACT_CANDIDATES})
    )
"""

FALLBACK_STORETYPE = """
    SELECT DISTINCT id,
           coalesce(nullif(category1_new, ''), predict_category, '') AS storetype,
           CASE WHEN category1_new <> '' THEN 'own'
                WHEN predict_category <> '' THEN 'predicted'
                ELSE 'none' END AS origin
    FROM candidate_stores LEFT JOIN store_categories ON store_id = id AND predict_category <> ''
"""
