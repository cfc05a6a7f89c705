"""Exact row positions and exact-size splits in a total order, without a single-partition sort.

Rows are assigned to range buckets. Only the bucket sizes are collected to the driver; their
cumulative sum gives each bucket's start offset, and rows are ranked within their bucket.
"""

import itertools
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftag.functions.draws import draw
from shelftag.functions.wide import number_array
from shelftag.sizing import task_count

BUCKETS_PER_TASK = 8
MAX_BUCKETS = 1 << 14
# Maximum number of bucket sizes collected to the driver, across all groups.
MAX_SLOTS = 1 << 20


def with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add ``_bucket``, a quantile bucket that is non-decreasing in a numeric column. Sizes are roughly equal."""
    n_buckets = _bucket_count(df)
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(df.approxQuantile(column, probabilities, 0.5 / n_buckets))) or [
        0.0
    ]
    splits = [-math.inf, *bounds, math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol="_bucket"
    ).transform(df)
    return bucketed.withColumn("_bucket", F.col("_bucket").cast("int"))


def _bucket_count(df: DataFrame) -> int:
    return min(
        1 << math.ceil(math.log2(BUCKETS_PER_TASK * task_count(df.sparkSession))),
        MAX_BUCKETS,
    )


class Ordering:
    """A total order over all rows, or within each value of a low-cardinality column such as the label.

    The input is read more than once, so it should be a table scan or a checkpoint.
    """

    def __init__(self, df: DataFrame, group: str | None):
        """Count the rows per bucket. ``df`` must have a ``_bucket`` and a unique ``_order``."""
        self._rows = df.withColumn("_group", F.col(group) if group else F.lit(0))
        counts = self._rows.groupBy("_group", "_bucket").count().take(MAX_SLOTS + 1)
        if len(counts) > MAX_SLOTS:
            raise ValueError(
                f"The column {group} has too many values to order each of them separately"
            )
        self._groups = sorted({value for value, _, _ in counts})
        n_buckets = 1 + max((bucket for _, bucket, _ in counts), default=0)
        self._sizes = np.zeros((len(self._groups), n_buckets), int)
        index_by_group = {value: i for i, value in enumerate(self._groups)}
        for value, bucket, count in counts:
            self._sizes[index_by_group[value], bucket] = count
        self._starts = self._sizes.cumsum(axis=1) - self._sizes

        # From here on, _group holds the group index and _slot the flattened (group, bucket) index.
        group_index = F.array_position(F.lit(self._groups), F.col("_group")) - 1
        slot = F.col("_group") * self._sizes.shape[1] + F.col("_bucket")
        self._rows = self._rows.withColumn(
            "_group", group_index.cast("int")
        ).withColumn("_slot", slot)

    @classmethod
    def shuffled(
        cls, df: DataFrame, key: str, seed: int, purpose: str, group: str | None = None
    ) -> "Ordering":
        """Create a random ordering of rows with a unique ``key``, independent for each group."""
        random_key = draw(seed, purpose, *([group] if group else []), key)
        bucket_bits = _bucket_count(df).bit_length() - 1
        bucket = f"CAST(shiftright({random_key}, {64 - bucket_bits}) + {1 << (bucket_bits - 1)} AS int)"
        sort_key = f"named_struct('value', {random_key}, 'tie', {key})"
        return cls(
            df.selectExpr("*", f"{bucket} AS _bucket", f"{sort_key} AS _order"), group
        )

    @classmethod
    def ascending(
        cls, df: DataFrame, column: str, tie: str = "0", group: str | None = None
    ) -> "Ordering":
        """Create an ascending ordering on a numeric column, with ``tie`` as the tiebreaker."""
        sort_key = F.expr(f"named_struct('value', {column}, 'tie', {tie})")
        return cls(with_range_bucket(df, column).withColumn("_order", sort_key), group)

    @property
    def group_sizes(self) -> dict[object, int]:
        """The row count of each non-empty group."""
        return dict(zip(self._groups, self._sizes.sum(axis=1).tolist()))

    def with_position(self) -> DataFrame:
        """Return all rows with their 0-based ``position`` within their group."""
        return self._tidy(self._ranked(self._rows))

    def first(self, count: int) -> DataFrame:
        """Return the first ``count`` rows of each group. Only the leading buckets are shuffled."""
        leading_rows = self._rows.filter(self._bucket_start() < count)
        return self._tidy(self._ranked(leading_rows).filter(F.col("position") < count))

    def with_part(self, part_sizes: Callable[[int], Sequence[int]]) -> DataFrame:
        """Split each group into consecutive parts and add each row's 0-based ``part`` index.

        ``part_sizes`` maps a group's row count to the sizes of all parts but the last. Only the
        buckets that contain a part boundary are ranked. The returned DataFrame compares each row's
        sort key with the boundary keys and requires no shuffle.
        """
        split_points = [
            list(itertools.accumulate(part_sizes(n))) for n in self.group_sizes.values()
        ]
        keys_by_position = self._orders_at(split_points)
        order_type = self._rows.schema["_order"].dataType
        part = F.lit(0)
        for positions in zip(*split_points):
            boundaries = [
                keys_by_position.get(group_position)
                for group_position in enumerate(positions)
            ]
            literals = [
                F.struct(*map(F.lit, boundary)) if boundary else F.lit(None)
                for boundary in boundaries
            ]
            boundary = F.array(*[literal.cast(order_type) for literal in literals])[
                F.col("_group")
            ]
            part += F.when(F.col("_order") >= boundary, 1).otherwise(0)
        return self._tidy(self._rows.withColumn("part", part))

    def _orders_at(
        self, positions: Sequence[Sequence[int]]
    ) -> dict[tuple[int, int], tuple]:
        """Return the ``_order`` at the given positions of each group, keyed by (group index, position)."""
        slots = {
            group * len(starts)
            + int(np.searchsorted(starts, position, side="right"))
            - 1
            for group, starts in enumerate(self._starts)
            for position in positions[group]
        }
        ranked = self._ranked(self._rows.filter(F.col("_slot").isin(slots)))
        boundary_df = ranked.filter(
            F.col("position").isin(set(itertools.chain(*positions)))
        )
        boundary_rows = boundary_df.select("_group", "position", "_order").collect()
        return {
            (group, position): sort_key for group, position, sort_key in boundary_rows
        }

    def _bucket_start(self) -> Column:
        return F.expr(f"{number_array(self._starts.ravel(), 'bigint')}[_slot]")

    def _ranked(self, df: DataFrame) -> DataFrame:
        rank_in_bucket = F.row_number().over(
            Window.partitionBy("_slot").orderBy("_order.value", "_order.tie")
        )
        return df.withColumn("position", self._bucket_start() + rank_in_bucket - 1)

    @staticmethod
    def _tidy(df: DataFrame) -> DataFrame:
        return df.drop("_group", "_bucket", "_slot", "_order")
