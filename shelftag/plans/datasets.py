"""Jobs that build training data from the reviewed sheet: files, splits, folds, batches and support sets."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelftag.functions.draws import SEED
from shelftag.operators import sampling
from shelftag.operators.candidates import filter_complete_text
from shelftag.operators.grouping import aggregate
from shelftag.operators.sheet import with_label_vector, with_truth_mask
from shelftag.operators.support_sets import with_support_set
from shelftag.plans.reporting import drop_blank_text
from shelftag.schemas import IDENTITY_COLUMNS, REVIEW_SHEET
from shelftag.scratch import checkpoint, new_scratch_path
from shelftag.sources.csv_files import read_csv, write_csv, write_partitioned_csv
from shelftag.sources.warehouse import read_table

SHOTS = (10, 2000)


def load_training_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the reviewed sheet to CSV and read it back as a training set with a label vector per row.

    Empty cells are read as null, and rows without a name or a store type are dropped.
    """
    output = output or new_scratch_path(spark, "sheet")
    write_csv(read_table(spark, source, "reviewed_stores"), output)
    sheet = read_csv(spark, output, REVIEW_SHEET).replace(
        "", None, list(IDENTITY_COLUMNS)
    )
    return with_label_vector(drop_blank_text(sheet, "Sheet"))


def split_train_valid_test(
    spark: SparkSession, source: str, output: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Split the reviewed sheet 80/10/10 at random, reproducibly and with exact sizes.

    The three CSV outputs are ``output/split=train``, ``output/split=valid`` and ``output/split=test``.
    """
    df = sampling.split_three_ways(
        read_table(spark, source, "reviewed_stores"), "row_id", seed
    )
    write_partitioned_csv(
        df, output or new_scratch_path(spark, "splits"), "split", sampling.SPLITS
    )
    return df.select("row_id", *IDENTITY_COLUMNS, "split")


def assign_folds(
    spark: SparkSession, source: str, *, folds: int = sampling.NUM_FOLDS
) -> DataFrame:
    """Split the sheet into contiguous cross-validation folds, ordered by ``row_id``."""
    sheet = read_table(spark, source, "reviewed_stores")
    return sampling.with_fold(sheet.select("row_id", "id"), "row_id", folds)


def assign_training_batches(
    spark: SparkSession,
    source: str,
    *,
    epochs: int = 2,
    batch_size: int = sampling.BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle the sheet rows with complete text into full batches, reshuffling for each epoch."""
    row_ids = filter_complete_text(read_table(spark, source, "reviewed_stores")).select(
        "row_id"
    )
    batches = sampling.shuffle_into_batches(row_ids, "row_id", epochs, batch_size, seed)
    return batches.select("epoch", "row_id", "position", "batch")


def sample_exact_fraction(
    spark: SparkSession, source: str, *, fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Flag each candidate id as in or out of a reproducible random sample of exact size."""
    ids = aggregate(
        read_table(spark, source, "candidate_stores"), ["id"], "count(*) AS n_rows"
    )
    return sampling.with_sample_flag(checkpoint(ids), "id", fraction, seed)


def sample_support_set(
    spark: SparkSession, source: str, *, shots: Sequence[int] = SHOTS, seed: int = SEED
) -> DataFrame:
    """For each k, sample a support set with k rows per label; the remaining rows form the query set."""
    return _sample_support_sets(spark, source, shots, seed).selectExpr(
        "k", "row_id", "nvl2(draw_no, 'support', 'query') AS role", "drawn_for"
    )


def minimal_support_set(
    spark: SparkSession, source: str, *, shots: Sequence[int] = SHOTS, seed: int = SEED
) -> DataFrame:
    """For each k, sample a support set and prune it in sampling order until no row is redundant."""
    role = "CASE WHEN spare THEN 'pruned' WHEN NOT spare THEN 'support' ELSE 'query' END AS role"
    return _sample_support_sets(spark, source, shots, seed).selectExpr(
        "k", "row_id", role, "draw_no", "drawn_for"
    )


def _sample_support_sets(
    spark: SparkSession, source: str, shots: Sequence[int], seed: int
) -> DataFrame:
    labelled_df = with_truth_mask(
        filter_complete_text(read_table(spark, source, "reviewed_stores"))
    )
    samples = [
        with_support_set(labelled_df, k, seed).selectExpr(f"{int(k)} AS k", "*")
        for k in shots
    ]
    return functools.reduce(DataFrame.union, samples)
