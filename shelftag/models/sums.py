"""Tree aggregation of a training pass's task results, so that neither the driver nor one task receives them all."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each tree level sums groups of at most 32 task results, until at most 8 are left to collect to the driver.
FAN_IN = 32
MAX_COLLECTED_RESULTS = 8

TASK_RESULT_SCHEMA = "task int, tallies binary, numbers binary"


def build_task_result(
    task_id: int, metric_sums: np.ndarray, gradients: np.ndarray
) -> pa.Table:
    """Serialise two arrays of doubles into a single row of :data:`TASK_RESULT_SCHEMA`."""
    task_ids = pa.array([task_id], pa.int32())
    return pa.table(
        {
            "task": task_ids,
            "tallies": [metric_sums.tobytes()],
            "numbers": [gradients.tobytes()],
        }
    )


def accumulate_results(
    results: DataFrame, n_tasks: int, metric_sums: np.ndarray, gradients: np.ndarray
) -> None:
    """Add the task results to the two arrays in place. Task ids are expected to be below ``n_tasks``."""
    while n_tasks > MAX_COLLECTED_RESULTS:
        grouped = results.withColumn("bundle", F.expr(f"task DIV {FAN_IN}")).groupBy(
            "bundle"
        )
        results = grouped.applyInArrow(_sum_result_group, TASK_RESULT_SCHEMA)
        n_tasks = math.ceil(n_tasks / FAN_IN)
    for total, increment in zip(
        (metric_sums, gradients), _sum_results(results.toArrow())
    ):
        total.reshape(-1)[:] += increment


def _sum_result_group(results: pa.Table) -> pa.Table:
    return build_task_result(results["bundle"][0].as_py(), *_sum_results(results))


def _sum_results(results: pa.Table) -> list[np.ndarray]:
    """Sum the results in task id order, so that floating-point rounding does not depend on completion order."""
    sorted_results = results.sort_by("task")
    return [
        sum(np.frombuffer(value.as_buffer()) for value in sorted_results[name])
        for name in ("tallies", "numbers")
    ]
