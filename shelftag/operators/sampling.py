"""Exact-size samples, splits, folds and batches.

Results are deterministic for a given seed, regardless of row order or partitioning. ``key`` must be
unique, or unique within each group when grouping is used.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.draws import SEED
from shelftag.operators.ordering import Ordering

SPLITS = ("train", "valid", "test")
HOLDOUT_FRACTION = 0.2
NUM_FOLDS = 5
BATCH_SIZE = 16


def with_sample_flag(
    df: DataFrame, key: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Add ``sampled``, which is true for exactly ``fraction`` of the rows, rounded half to even."""
    exact_fraction = _to_exact_fraction(fraction)
    split_df = Ordering.shuffled(df, key, seed, "sample").with_part(
        lambda n: [round(exact_fraction * n)]
    )
    return _with_part_names(split_df, "sampled", [True, False])


def split_three_ways(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``split``, assigning 80% of the rows to 'train' and dividing the rest evenly into 'valid' and 'test'."""

    def get_train_valid_sizes(n_rows: int) -> list[int]:
        n_holdout = round(_to_exact_fraction(HOLDOUT_FRACTION) * n_rows)
        return [n_rows - n_holdout, round(Fraction(n_holdout, 2))]

    split_df = Ordering.shuffled(df, key, seed, "split").with_part(
        get_train_valid_sizes
    )
    return _with_part_names(split_df, "split", list(SPLITS))


def split_holdout(
    df: DataFrame,
    key: str,
    seed: int,
    fraction: float = HOLDOUT_FRACTION,
    group: str | None = None,
) -> DataFrame:
    """Add ``split``: 'holdout' for ``fraction`` of each group, rounded up, and 'train' otherwise."""
    exact_fraction = _to_exact_fraction(fraction)
    ordering = Ordering.shuffled(df, key, seed, "holdout", group)
    split_df = ordering.with_part(lambda n: [math.ceil(exact_fraction * n)])
    return _with_part_names(split_df, "split", ["holdout", "train"])


def with_fold(df: DataFrame, key: str, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Add a 1-based ``fold`` by contiguous ranges of a numeric key. The first folds each take one remainder row."""

    def get_fold_sizes(n_rows: int) -> list[int]:
        base_size, remainder = divmod(n_rows, n_folds)
        return [base_size + (fold < remainder) for fold in range(n_folds - 1)]

    split_df = Ordering.ascending(df, key).with_part(get_fold_sizes)
    return _with_part_names(split_df, "fold", list(range(1, n_folds + 1)))


def shuffle_into_batches(
    df: DataFrame, key: str, epochs: int, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Repeat each row once per ``epoch`` and add its ``position`` and ``batch`` in that epoch's shuffled order.

    Rows in an incomplete final batch get a null ``batch``.
    """
    epoch_rows = df.withColumn("epoch", F.explode(F.lit(list(range(epochs)))))
    ordering = Ordering.shuffled(epoch_rows, key, seed, "batches", group="epoch")
    n_full_batches = ordering.group_sizes.get(0, 0) // batch_size
    batch = F.expr(f"position DIV {int(batch_size)}")
    return ordering.with_position().withColumn(
        "batch", F.when(batch < n_full_batches, batch)
    )


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert via the decimal string to avoid floating-point error, so that 0.2 of 15 rows is exactly 3."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, not at {fraction}")
    return Fraction(str(fraction))


def _with_part_names(split_df: DataFrame, column: str, names: list) -> DataFrame:
    return split_df.withColumn(column, F.lit(names)[F.col("part")]).drop("part")
