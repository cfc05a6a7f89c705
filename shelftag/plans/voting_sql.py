"""DuckDB reference queries for the jobs in :mod:`shelftag.plans.voting`."""

from shelftag.plans.shared_sql import (
    KNOWN_LABELS,
    LABEL_ROWS,
    MULTI_SOURCE_STORES,
    MODEL_SCORES_LONG,
    PIVOTED_SCORES,
    REVIEWED_LABELS_LONG,
    render_per_label,
)

TAG_COLUMNS = render_per_label(
    "max(tagged::INTEGER) FILTER (label = '{key}') AS pred_{key}"
)

TWO_MODEL_VOTES = f"""(
    SELECT id, label, n_voters, coalesce(proto + sim > 1, false) AS tagged
    FROM {PIVOTED_SCORES} WHERE n_voters > 0
)"""

VOTE_TWO_MODELS = f"""
    WITH texts AS (
        SELECT id, coalesce(name, '') AS name, coalesce(storetype, '') AS storetype
        FROM model_scores WHERE model IN ('proto', 'sim')
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY model, coalesce(name, ''), coalesce(storetype, '')
        ) = 1
    )
    SELECT id, name, storetype, {TAG_COLUMNS}
    FROM {TWO_MODEL_VOTES} JOIN texts USING (id)
    GROUP BY id, name, storetype
"""

VOTE_THREE_MODELS = f"""
    SELECT id, max(n_models)::INTEGER AS n_models, {TAG_COLUMNS}
    FROM (SELECT *, coalesce((proto + sim) + textcnn > 1.5, false) AS tagged FROM {PIVOTED_SCORES})
    GROUP BY id
"""

SUM_ALIGNED_SCORES = f"""
    SELECT id, max(n_voters)::INTEGER AS n_models,
           {render_per_label("max(proto + sim) FILTER (label = '{key}') AS sum_{key}")}
    FROM {PIVOTED_SCORES}
    WHERE n_voters > 0
    GROUP BY id
"""

SCORE_FILE_COVERAGE = f"""
    WITH expected AS (SELECT DISTINCT id FROM {MULTI_SOURCE_STORES} WHERE name <> '' AND category1_new <> ''),
    cells AS (
        SELECT model, id, label, count(*) AS n_rows, count(DISTINCT score) AS n_numbers,
               id IN (SELECT id FROM expected) AS is_expected
        FROM {MODEL_SCORES_LONG}
        GROUP BY model, id, label
    )
    SELECT model, (sum(n_rows) // 9)::BIGINT AS n_rows, count(DISTINCT id) AS n_ids,
           (SELECT count(*) FROM expected) - count(DISTINCT id) FILTER (is_expected) AS n_absent,
           count(DISTINCT id) FILTER (NOT is_expected) AS n_unexpected,
           count(DISTINCT id) FILTER (cells.n_rows > 1) AS n_repeated,
           count(DISTINCT id) FILTER (n_numbers > 1) AS n_conflicting,
           count(DISTINCT id) FILTER (n_numbers = 0) AS n_incomplete
    FROM cells
    GROUP BY model
"""

COMPARE_VOTE_WITH_MODELS = f"""
    WITH predictors AS (SELECT unnest(['proto', 'sim', 'textcnn', 'vote2', 'vote3']) AS predictor),
    cells AS (
        SELECT predictor, label, truth,
               coalesce(
                   CASE predictor WHEN 'proto' THEN proto > 0.5 WHEN 'sim' THEN sim > 0.5
                        WHEN 'textcnn' THEN textcnn > 0.5 WHEN 'vote2' THEN proto + sim > 1
                        ELSE (proto + sim) + textcnn > 1.5 END,
                   false
               ) AS said
        FROM {REVIEWED_LABELS_LONG} JOIN {PIVOTED_SCORES} USING (id, label), predictors
        WHERE n_models = 3
    )
    SELECT *, n_correct = max(n_correct) OVER (PARTITION BY label) AS is_best
    FROM (
        SELECT predictor, label, count(truth) AS n_rows, count(*) FILTER (said = truth) AS n_correct,
               2 * count(*) FILTER (said AND truth)
               / nullif(count(*) FILTER (said) + count(*) FILTER (truth), 0) AS f1
        FROM (SELECT * FROM predictors, {LABEL_ROWS}) LEFT JOIN cells USING (predictor, label)
        GROUP BY predictor, label
    )
"""

MODEL_DISAGREEMENT_BY_STORETYPE = f"""
    SELECT storetype, label,
           count(*) FILTER (proto > 0.5 AND sim > 0.5) AS n_both,
           count(*) FILTER (proto > 0.5 AND sim <= 0.5) AS n_proto_only,
           count(*) FILTER (proto <= 0.5 AND sim > 0.5) AS n_sim_only,
           count(*) FILTER (proto <= 0.5 AND sim <= 0.5) AS n_neither,
           (n_proto_only + n_sim_only) / count(*) AS disagreement
    FROM {PIVOTED_SCORES}
    JOIN (
        SELECT id, min(coalesce(storetype, '')) AS storetype
        FROM model_scores WHERE model = 'proto' GROUP BY id
    ) USING (id)
    WHERE proto IS NOT NULL AND sim IS NOT NULL
    GROUP BY storetype, label
"""

VOTE_RECALL_ON_KNOWN_LABELS = f"""
    SELECT label, count(drink_label) AS n_known, count(drink_label) FILTER (tagged) AS n_found,
           count(*) FILTER (tagged AND drink_label IS NULL) AS n_new, n_found / nullif(n_known, 0) AS recall
    FROM {LABEL_ROWS}
    LEFT JOIN {TWO_MODEL_VOTES} AS votes USING (label)
    LEFT JOIN {KNOWN_LABELS} AS known ON known.id = votes.id AND drink_label = label_value
    GROUP BY label
"""

TAG_RATES_BY_CITY = f"""
    SELECT state, city, label, count(*) AS n_stores, count(*) FILTER (tagged) AS n_tagged,
           n_tagged / n_stores AS tag_rate
    FROM (SELECT DISTINCT id, coalesce(state, '') AS state, coalesce(city, '') AS city FROM candidate_stores)
    JOIN {TWO_MODEL_VOTES} USING (id)
    GROUP BY state, city, label
"""
