"""Salted equi-joins for skewed join keys.

Adaptive query execution splits a skewed partition only if both inputs come directly from a shuffle,
and never on the right side of a left join. Most joins here have an aggregate on one side, so hot keys
are detected in a sample and salted explicitly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftag.sizing import fits_broadcast, task_count

PROBE_FRACTION = 0.01
ROWS_PER_SLICE = 10_000
# Multiplied by the task count, this caps both the number of salted keys and the salt buckets per key. Any key
# beyond the cap holds less than 1 / SLICES_PER_TASK of one task's share of the rows.
SLICES_PER_TASK = 4


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample affects only the query plan, never the result."""
    return df.sample(fraction=PROBE_FRACTION, seed=0)


def skewed_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    left_probe: DataFrame | None = None,
    right_probe: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join on ``key``, salting hot keys to spread them across tasks.

    The rows of a hot key are split into salt buckets, and the other side's rows for that key are
    replicated once per bucket. ``left`` is sampled directly by default; if it is streaming or expensive to
    recompute, pass a :func:`sample_for_skew` of its source table as ``left_probe``. ``right`` is assumed to have
    few rows per key unless ``right_probe`` is given; for a left join, that sample must contain only keys
    present in ``right``. Salting is skipped if Spark can broadcast a side.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be salted, not {how!r}")
    left_is_small = not left.isStreaming and fits_broadcast(left)
    if fits_broadcast(right) or (left_is_small and how == "inner"):
        return left.join(right, key, how)
    left_hot_keys = (
        {}
        if left_is_small
        else _hot_keys(sample_for_skew(left) if left_probe is None else left_probe, key)
    )
    right_hot_keys = {} if right_probe is None else _hot_keys(right_probe, key)
    salt_cols = []
    if left_hot_keys:
        left, right = _add_salt(
            left, right, _salt_bucket_count(key, left_hot_keys), "_left_slice"
        )
        salt_cols.append("_left_slice")
    if right_hot_keys:
        right, left = _add_salt(
            right, left, _salt_bucket_count(key, right_hot_keys), "_right_slice"
        )
        salt_cols.append("_right_slice")
    joined = left.join(
        right.withColumn("_matched", F.lit(True)), [key, *salt_cols], how
    )
    if right_hot_keys and how == "left":
        # A key that is hot on the right always has a match, so drop unmatched rows caused by empty salt buckets.
        is_replicated = _salt_bucket_count(key, right_hot_keys) > 1
        joined = joined.filter(F.col("_matched").isNotNull() | ~is_replicated)
    return joined.drop("_matched", *salt_cols)


def _hot_keys(sample: DataFrame, key: str) -> dict[object, int]:
    """Return the number of salt buckets for each key that needs more than one."""
    rows_per_bucket = ROWS_PER_SLICE * PROBE_FRACTION
    counts = sample.filter(F.col(key).isNotNull()).groupBy(key).count()
    max_buckets = SLICES_PER_TASK * task_count(sample.sparkSession)
    top_keys = (
        counts.filter(F.col("count") > rows_per_bucket)
        .orderBy(F.desc("count"))
        .take(max_buckets)
    )
    return {
        value: min(math.ceil(count / rows_per_bucket), max_buckets)
        for value, count in top_keys
    }


def _salt_bucket_count(key: str, hot_keys: dict[object, int]) -> Column:
    buckets_by_key = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(
        F.col(key).isin(list(hot_keys)), buckets_by_key[F.col(key)]
    ).otherwise(1)


def _add_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, n_buckets: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    # Hashing the partition id spreads exact duplicates. Unlike rand(), it is stable across task retries.
    row_hash = F.xxhash64(*skewed_df.columns, F.spark_partition_id())
    return (
        skewed_df.withColumn(name, F.pmod(row_hash, n_buckets).cast("int")),
        replicated_df.withColumn(name, F.explode(F.sequence(F.lit(0), n_buckets - 1))),
    )
