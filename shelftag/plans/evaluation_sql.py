"""DuckDB reference queries for the jobs in :mod:`shelftag.plans.evaluation`."""

from shelftag.plans.shared_sql import MAX_SCORES, REVIEWED_LABELS_LONG, render_per_label

_CONFUSION_COUNTS = """
    count(*) FILTER (said AND truth) AS tp, count(*) FILTER (said AND NOT truth) AS fp,
    count(*) FILTER (NOT said AND truth) AS fn, count(*) FILTER (NOT said AND NOT truth) AS tn
"""

_MODEL_CELLS = f"""(
    SELECT model, row_id, label, truth, coalesce(score > 0.5, false) AS said
    FROM {MAX_SCORES} LEFT JOIN {REVIEWED_LABELS_LONG} USING (id, label)
)"""

_REVIEWED_CELLS = f"""(
    SELECT *, (dense_rank() OVER (PARTITION BY model ORDER BY row_id) - 1) // 16 AS batch
    FROM {_MODEL_CELLS} WHERE row_id IS NOT NULL
)"""


def multilabel_metrics_sql(relation: str, group_by: str) -> str:
    """Build a query for the row count, element-wise accuracy and support-weighted metrics per group.

    ``relation`` must have the columns ``label``, ``said`` (the prediction) and ``truth``.
    """

    def weighted_average_sql(numerator: str, denominator: str) -> str:
        metric = f"coalesce({numerator} / nullif({denominator}, 0), 0)"
        return f"coalesce(sum((tp + fn) * {metric}) / nullif(sum(tp + fn), 0), 0)"

    return f"""
        SELECT {group_by}, max(tp + fp + fn + tn) AS n_rows,
               sum(tp + tn) / sum(tp + fp + fn + tn) AS cell_accuracy,
               {weighted_average_sql("tp", "tp + fp")} AS weighted_precision,
               {weighted_average_sql("tp", "tp + fn")} AS weighted_recall,
               {weighted_average_sql("2 * tp", "2 * tp + fp + fn")} AS weighted_f1
        FROM (SELECT {group_by}, label, {_CONFUSION_COUNTS} FROM {relation} GROUP BY {group_by}, label)
        GROUP BY {group_by}
    """


THRESHOLD_SCORES = f"""
    SELECT *, {render_per_label("pred_{key}", " + ")} AS n_labels
    FROM (
        SELECT id, model, name, storetype,
               {render_per_label("if(score_{key} > 0.5 AND NOT isnan(score_{key}), 1, 0) AS pred_{key}")}
        FROM model_scores
    )
"""

BINARY_METRICS_BY_LABEL = f"""
    SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
           tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT model, label, {_CONFUSION_COUNTS} FROM {_MODEL_CELLS} GROUP BY model, label)
"""

MULTILABEL_METRICS = multilabel_metrics_sql(_REVIEWED_CELLS, "model")

BATCH_MEAN_METRICS = f"""
    SELECT model, count(*) AS n_batches, avg(cell_accuracy) AS cell_accuracy,
           avg(weighted_precision) AS weighted_precision, avg(weighted_recall) AS weighted_recall,
           avg(weighted_f1) AS weighted_f1
    FROM ({multilabel_metrics_sql(_REVIEWED_CELLS, "model, batch")})
    GROUP BY model
"""

WEIGHTED_LOG_LOSS = f"""
    WITH sheet AS (
        SELECT *, avg(truth::INTEGER) OVER (PARTITION BY label) AS weight
        FROM {REVIEWED_LABELS_LONG} WHERE name <> '' AND storetype <> ''
    ),
    cells AS (
        SELECT model, weight, least(greatest(score, 1e-12), 1 - 1e-12) AS p, -ln(if(truth, p, 1 - p)) AS loss
        FROM sheet JOIN {MAX_SCORES} USING (id, label)
        WHERE score IS NOT NULL
    )
    SELECT model, count(*) AS n_cells, avg(loss) AS log_loss, avg(weight * loss) AS weighted_loss
    FROM cells
    GROUP BY model
"""
