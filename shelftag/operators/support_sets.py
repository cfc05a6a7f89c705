"""Multi-label k-shot support sets.

Labels are processed in order, and positive rows are sampled for each until the support set has k of them.
A sampled row counts towards all of its labels, so the draws are not independent. However, a label only
needs the first k rows of its own random order: each is either sampled for it or already counts towards it.
Spark therefore reduces any table to at most 9k candidates, and only these are processed sequentially.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.draws import SEED
from shelftag.labels import KEYS, N_LABELS
from shelftag.operators.ordering import Ordering

# Keeps both the candidates processed in a single task and the broadcast sample under a million rows.
MAX_SHOTS = 100_000


def with_support_set(rows: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Sample a k-shot support set from rows with a unique ``row_id`` and a label bitmask ``truth``.

    Adds ``draw_no``, the 1-based sampling order; ``drawn_for``, the label the row was sampled for; and
    ``spare``, whether pruning in sampling order removes the row because each of its labels has k other
    rows. All three are null for rows that were not sampled.
    """
    if not 0 < k <= MAX_SHOTS:
        raise ValueError(f"k must lie between 1 and {MAX_SHOTS}, not at {k}")

    def build_support_set(candidates: pd.DataFrame) -> pd.DataFrame:
        sampled = _sample_support_set(
            candidates.sort_values(["label_no", "position"]), k
        )
        return pd.DataFrame(
            {
                "row_id": sampled["row_id"].to_numpy(),
                "draw_no": np.arange(1, len(sampled) + 1, dtype=np.int32),
                "drawn_for": np.array(KEYS)[sampled["label_no"]],
                "spare": _find_redundant_rows(_label_flags(sampled), k),
            }
        )

    positives = rows.selectExpr(
        "row_id", "truth", f"explode(sequence(0, {N_LABELS - 1})) AS label_no"
    ).where("bit_get(truth, label_no) = 1")
    candidates = Ordering.shuffled(
        positives, "row_id", seed, f"support-{k}", "label_no"
    ).first(k)
    support_set = candidates.groupBy(F.lit(k).alias("k")).applyInPandas(
        build_support_set, "row_id bigint, draw_no int, drawn_for string, spare boolean"
    )
    return rows.join(support_set, "row_id", "left")


def _label_flags(rows: pd.DataFrame) -> np.ndarray:
    return (rows["truth"].to_numpy()[:, None] >> np.arange(N_LABELS)) & 1 == 1


def _sample_support_set(candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    sampled = candidates.iloc[:0]
    for label_no, label_candidates in candidates.groupby("label_no"):
        n_needed = max(k - _label_flags(sampled)[:, label_no].sum(), 0)
        unsampled = label_candidates[
            ~label_candidates["row_id"].isin(sampled["row_id"])
        ]
        sampled = pd.concat([sampled, unsampled.head(n_needed)])
    return sampled


def _find_redundant_rows(flags: np.ndarray, k: int) -> np.ndarray:
    surplus = flags.sum(axis=0) - k
    is_redundant = np.zeros(len(flags), bool)
    for row_idx, row_flags in enumerate(flags):
        if surplus[row_flags].min() > 0:
            is_redundant[row_idx] = True
            surplus -= row_flags
    return is_redundant
