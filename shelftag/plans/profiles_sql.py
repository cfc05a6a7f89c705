"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`shelftag.plans.profiles`."""

from shelftag.plans.shared_sql import LABEL_ROWS, MODEL_SCORES_LONG, render_per_label

_TEXT_CELLS = """(
    SELECT model, unnest(['id', 'name', 'storetype']) AS column_name,
           nullif(unnest([id, name, storetype]), '') AS value
    FROM model_scores
)"""

PROFILE_SCORE_COLUMNS = f"""
    SELECT model, label, count(*) AS n_rows, count(*) - count(score) AS n_missing,
           count(DISTINCT score) AS n_distinct, count(*) FILTER (score = 0) AS n_zero,
           min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
           stddev_samp(score) AS std_score, quantile_cont(score, 0.25) AS q1,
           quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3
    FROM {MODEL_SCORES_LONG}
    GROUP BY model, label
"""

PROFILE_SCORE_HISTOGRAMS = f"""
    WITH cells AS (
        SELECT model, label, score, least(greatest(floor(score * 50), 0), 49)::INTEGER AS bin
        FROM {MODEL_SCORES_LONG}
    )
    SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY model, label), 0) AS share
    FROM (
        SELECT model, label, bin, count(score) AS n_rows
        FROM (SELECT *, unnest(range(50))::INTEGER AS bin FROM (SELECT DISTINCT model, label FROM cells))
        LEFT JOIN cells USING (model, label, bin)
        GROUP BY model, label, bin
    )
"""

PROFILE_SCORE_CORRELATIONS = f"""
    WITH pairs AS (
        SELECT model, one.label AS label_a, other.label AS label_b,
               scores[one.label_no] AS a, scores[other.label_no] AS b, NOT isnan(a + b) AS usable
        FROM (SELECT model, [{render_per_label("score_{key}")}] AS scores FROM model_scores),
             {LABEL_ROWS} AS one JOIN {LABEL_ROWS} AS other ON one.label_no < other.label_no
    )
    SELECT model, label_a, label_b, count(*) FILTER (usable) AS n_rows,
           CASE WHEN count(DISTINCT a) FILTER (usable) > 1 AND count(DISTINCT b) FILTER (usable) > 1
                THEN corr(a, b) FILTER (usable) END AS correlation
    FROM pairs
    GROUP BY model, label_a, label_b
"""

PROFILE_TEXT_COLUMNS = f"""
    SELECT model, column_name, count(*) AS n_rows, count(*) - count(value) AS n_blank,
           count(DISTINCT value) AS n_distinct, count(value) FILTER (n_equal = 1) AS n_single,
           min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
           avg(length(value)) AS mean_length, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT *, count(*) OVER (PARTITION BY model, column_name, value) AS n_equal FROM {_TEXT_CELLS})
    GROUP BY model, column_name
"""

PROFILE_TOP_VALUES = f"""
    SELECT model, column_name,
           (row_number() OVER (PARTITION BY model, column_name ORDER BY n_rows DESC, value))::INTEGER
               AS position,
           value, n_rows, share
    FROM (
        SELECT model, column_name, value, count(*) AS n_rows,
               count(*) / sum(count(*)) OVER (PARTITION BY model, column_name) AS share
        FROM {_TEXT_CELLS}
        GROUP BY model, column_name, value
    )
    WHERE value IS NOT NULL
    QUALIFY position <= 10
"""

INSPECT_STORE_TYPE = f"""
    WITH sources AS (
        SELECT model AS source, id, name, storetype, {render_per_label("score_{key}")} FROM model_scores
        UNION ALL
        SELECT 'reviewed', id, name, storetype, {render_per_label("{flag}")} FROM reviewed_stores
    ),
    entries AS (
        SELECT source, coalesce(id, '') AS id, coalesce(name, '') AS name, storetype,
               {render_per_label("max(score_{key}) FILTER (NOT isnan(score_{key})) AS value_{key}")}
        FROM sources
        WHERE regexp_matches(storetype, '大卖场')
        GROUP BY 1, 2, 3, 4
    )
    SELECT source,
           (row_number() OVER (PARTITION BY source ORDER BY id, name, storetype))::INTEGER AS position,
           id, name, storetype, count(*) OVER (PARTITION BY source) AS n_matches, {render_per_label("value_{key}")}
    FROM entries
    QUALIFY position <= 10
"""
