"""Grouped aggregates and top-k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftag.functions.wide import array_of, stack_labels


def aggregate(df: DataFrame, group_cols: Sequence[str], *expressions: str) -> DataFrame:
    """Group by columns and compute SQL aggregates. An empty ``group_cols`` always yields one row."""
    return df.groupBy(*group_cols).agg(
        *[F.expr(expression) for expression in expressions]
    )


def all_labels(spark: SparkSession) -> DataFrame:
    """Return nine rows, one per ``label``. Add them before grouping so unseen labels also get a row."""
    return spark.range(1, numPartitions=1).selectExpr(stack_labels())


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Each task keeps only its local top rows before the shuffle, so no task receives a whole group.
    Spark applies this optimization for small limits; for larger ones it is done explicitly here.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(df, *group_cols, F.spark_partition_id())
    return keep_top_n(df, *group_cols)


def stage_counts(df: DataFrame, **stages: str) -> DataFrame:
    """Return one (``step``, ``stage``, ``n_rows``) row per keyword argument, in order, summing its expression."""
    totals = array_of(
        f"coalesce(sum({count_expr}), 0)" for count_expr in stages.values()
    )
    stack_args = ", ".join(
        f"{i + 1}, '{stage}', totals[{i}]" for i, stage in enumerate(stages)
    )
    return aggregate(df, [], f"{totals} AS totals").selectExpr(
        f"stack({len(stages)}, {stack_args}) AS (step, stage, n_rows)"
    )
