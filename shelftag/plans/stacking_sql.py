"""DuckDB reference SQL for the training table built by :mod:`shelftag.plans.stacking`."""

from shelftag.plans.shared_sql import PIVOTED_SCORES, REVIEWED_LABELS_LONG

STACK_FEATURES = f"""
    SELECT row_id, label, id, proto, sim, textcnn, truth::INTEGER AS truth
    FROM {REVIEWED_LABELS_LONG} JOIN {PIVOTED_SCORES} USING (id, label)
    WHERE proto IS NOT NULL AND sim IS NOT NULL AND textcnn IS NOT NULL
"""
