"""Operators for the manually reviewed training sheet. A row has a label if its flag is exactly 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.flags import sheet_mask, unpack_flags
from shelftag.functions.wide import array_of, alias_all, stack_labels
from shelftag.labels import KEYS, SHEET_FLAGS
from shelftag.operators.grouping import aggregate


def with_truth_mask(sheet: DataFrame) -> DataFrame:
    """Replace the nine flag columns with a bitmask column, ``truth``."""
    return sheet.selectExpr("*", f"{sheet_mask()} AS truth").drop(*SHEET_FLAGS)


def with_label_vector(sheet: DataFrame) -> DataFrame:
    """Replace the nine flag columns with ``labels``, a multi-hot array in label order."""
    vector = array_of(unpack_flags("truth"))
    return with_truth_mask(sheet).selectExpr("*", f"{vector} AS labels").drop("truth")


def count_truth_masks_by_id(sheet: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each ``id`` and ``truth`` bitmask.

    An id has at most 512 distinct masks no matter how often it is duplicated, so joins on the result
    have no hot keys.
    """
    return aggregate(with_truth_mask(sheet), ["id", "truth"], "count(*) AS n")


def compute_label_weights(
    sheet: DataFrame, denominator: int | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``positives`` and ``weight`` per label. The weight defaults to the positive rate."""
    positives = alias_all((f"count_if({flag} = 1)" for flag in SHEET_FLAGS), KEYS)
    denominator_col = F.col("n_rows") if denominator is None else F.lit(denominator)
    return (
        aggregate(sheet, [], "count(*) AS n_rows", *positives)
        .selectExpr("n_rows", stack_labels(positives=KEYS))
        .select(
            "label",
            "n_rows",
            "positives",
            F.try_divide("positives", denominator_col).alias("weight"),
        )
    )
