"""DuckDB reference queries for the jobs in :mod:`shelftag.plans.label_reports`."""

from shelftag.plans.extracts_sql import (
    EXTRACT_CANDIDATES,
    EXTRACT_LABELLED_PRODUCTS,
    PREPARE_SCORING_INPUT,
    STORE_LABEL_MATRIX,
)
from shelftag.plans.shared_sql import (
    KNOWN_LABELS,
    LABEL_ROWS,
    MULTI_SOURCE_STORES,
    REVIEWED_LABELS_LONG,
)

COUNT_LABEL_POSITIVES = f"""
    WITH matrix AS ({STORE_LABEL_MATRIX})
    SELECT label,
           (SELECT count(*) FROM matrix WHERE list_contains(drink_label, label_value)) AS positives,
           (SELECT count(*) FROM matrix) AS n_entries
    FROM {LABEL_ROWS}
"""

LABEL_MATRIX_STAGE_COUNTS = f"""
    WITH filled AS (
        SELECT id, coalesce(name, '') AS name, coalesce(appcode, '') AS appcode,
               coalesce(category1_new, '') AS storetype, coalesce(drink_label, '') AS drink_label
        FROM ({EXTRACT_LABELLED_PRODUCTS})
    ),
    entries AS (SELECT DISTINCT id, name, appcode, storetype FROM filled)
    SELECT 1 AS step, 'extracted' AS stage, count(*) AS n_rows FROM filled
    UNION ALL SELECT 2, 'distinct', count(*) FROM (SELECT DISTINCT * FROM filled)
    UNION ALL SELECT 3, 'grouped', count(*) FROM entries
    UNION ALL SELECT 4, 'typed', count(*) FROM entries WHERE storetype <> ''
"""

SCORING_INPUT_STAGE_COUNTS = f"""
    WITH prepared AS ({PREPARE_SCORING_INPUT}),
    scorable AS (SELECT * FROM prepared WHERE name <> '' AND storetype <> '')
    SELECT 1 AS step, 'candidates' AS stage, count(*) AS n_rows FROM candidate_stores
    UNION ALL SELECT 2, 'multi_source', count(*) FROM {MULTI_SOURCE_STORES}
    UNION ALL SELECT 3, 'extracted', count(*) FROM ({EXTRACT_CANDIDATES})
    UNION ALL SELECT 4, 'prepared', count(*) FROM prepared
    UNION ALL SELECT 5, 'scorable', count(*) FROM scorable
    UNION ALL SELECT 6, 'stores', count(DISTINCT id) FROM scorable
"""

LABEL_WEIGHTS = f"""
    SELECT label, count(truth) AS n_rows, count(*) FILTER (truth) AS positives, avg(truth::INTEGER) AS weight
    FROM {LABEL_ROWS}
    LEFT JOIN (SELECT * FROM {REVIEWED_LABELS_LONG} WHERE name <> '' AND storetype <> '') USING (label)
    GROUP BY label
"""

REVIEW_CHANGES_BY_LABEL = f"""
    WITH known_labels AS {KNOWN_LABELS},
    cells AS (
        SELECT label, truth, drink_label IS NOT NULL AS known
        FROM {REVIEWED_LABELS_LONG} AS sheet
        LEFT JOIN known_labels ON known_labels.id = sheet.id AND drink_label = label_value
        WHERE sheet.id IN (SELECT id FROM known_labels)
    )
    SELECT label,
           count(*) FILTER (known AND truth) AS n_confirmed,
           count(*) FILTER (known AND NOT truth) AS n_removed,
           count(*) FILTER (NOT known AND truth) AS n_added,
           count(*) FILTER (NOT known AND NOT truth) AS n_neither
    FROM {LABEL_ROWS} LEFT JOIN cells USING (label)
    GROUP BY label
"""

STORES_AWAITING_REVIEW = f"""
    SELECT id, name, appcode, storetype, labels_token
    FROM ({STORE_LABEL_MATRIX}) ANTI JOIN reviewed_stores USING (id)
"""

PRODUCTS_AWAITING_LABELS = f"""
    WITH named AS (SELECT * FROM sku_labels WHERE sku_name IS NOT NULL)
    SELECT sku_code,
           CASE WHEN sku_code IN (SELECT sku_code FROM named WHERE drink_label <> '') THEN 'unknown_label'
                WHEN sku_code IN (SELECT sku_code FROM named) THEN 'unlabelled'
                WHEN sku_code IN (SELECT sku_code FROM sku_labels) THEN 'unnamed'
                ELSE 'absent' END AS reason,
           n_listings, n_stores
    FROM (
        SELECT sku_code, count(*) AS n_listings, count(DISTINCT nullif(store_id, '')) AS n_stores
        FROM store_skus WHERE sku_code <> '' GROUP BY sku_code
    )
    ANTI JOIN (SELECT sku_code FROM named JOIN {LABEL_ROWS} ON drink_label = label_value) USING (sku_code)
"""

# Exact values of the counts that ``approx_label_positives`` estimates.
EXACT_LABEL_REACH = f"""
    SELECT label, count(store_id) AS n_listings,
           count(DISTINCT store_id) AS n_stores, count(DISTINCT sku_code) AS n_products
    FROM {LABEL_ROWS}
    LEFT JOIN (
        SELECT * FROM store_skus
        JOIN (SELECT DISTINCT sku_code, drink_label FROM sku_labels WHERE sku_name IS NOT NULL)
            USING (sku_code)
        WHERE store_id <> ''
    ) ON drink_label = label_value
    GROUP BY label
"""
