"""Fine-tune a classifier with one Adam update per mini-batch, using local SGD (Stich, 2019).

Running a Spark job per 16-row batch would be far too slow, so each epoch distributes its batches across logical
workers (the ``lane`` column) with a bounded number of rows each. All workers start from the same model and optimiser
state and train on their own batches sequentially, and their states are then averaged. Each epoch is a single job that
sends every row to Python once and also evaluates the previous epoch's model. The number of workers depends only on
the row count, so the trained model is independent of the cluster.
"""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.arrow import lists_to_matrix
from shelftag.functions.draws import SEED
from shelftag.models import network
from shelftag.models.classifier import Classifier
from shelftag.models.network import Tensors
from shelftag.models.sums import (
    TASK_RESULT_SCHEMA,
    accumulate_results,
    build_task_result,
)
from shelftag.models.tally import MetricAccumulator
from shelftag.models.training import EPOCHS, Epoch, Run, count_by_part, with_truth_array
from shelftag.operators.ordering import Ordering
from shelftag.scratch import checkpoint
from shelftag.sizing import task_count

BATCH_SIZE = 16
LEARNING_RATE = 0.0002
# Maximum training rows per worker. Larger values give more sequential updates but less parallelism.
ROWS_PER_WORKER = 8_192
TRAIN, VALID = 0, 1
# Default Adam hyperparameters: beta1, beta2 and epsilon (Kingma and Ba, 2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for mini-batch training."""

    epochs: int = EPOCHS
    batch_size: int = BATCH_SIZE
    learning_rate: float = LEARNING_RATE
    lane_rows: int = ROWS_PER_WORKER
    seed: int = SEED

    def __post_init__(self):
        if (
            self.epochs < 1
            or self.learning_rate < 0
            or not 1 <= self.batch_size <= self.lane_rows
        ):
            raise ValueError(
                "Training takes an epoch, a rate of 0 or more, and batches of 1 to lane_rows rows"
            )


class MiniBatchTrainer:
    """Fine-tunes a classifier from its current weights, keeping its encoder frozen.

    ``examples_df`` has the same schema as for :func:`~shelftag.models.training.train_epochs`, split by ``part`` into
    :data:`TRAIN` and :data:`VALID`. The loss is the mean cross-entropy, with each label weighted by its positive rate
    in the training split.
    """

    def __init__(
        self, examples_df: DataFrame, start: Classifier, schedule: TrainingSchedule
    ):
        examples_df = with_truth_array(examples_df)
        split_counts = count_by_part(examples_df, len(start.labels))
        self._n_rows, positive_counts = split_counts.get(
            TRAIN, (0, np.zeros(len(start.labels)))
        )
        self._start = Run(start, VALID, positive_counts / max(self._n_rows, 1))
        self._schedule = schedule
        self._n_batches = self._n_rows // schedule.batch_size
        self._n_lanes = math.ceil(
            max((n_rows for n_rows, _ in split_counts.values()), default=1)
            / schedule.lane_rows
        )
        shuffled_df = Ordering.shuffled(
            examples_df, "key", schedule.seed, "batches", "part"
        ).with_position()
        features = start.encoder.compact_features(shuffled_df).alias("features")
        self._examples = checkpoint(
            shuffled_df.select("position", "part", "truth", features)
        )

    @property
    def n_updates(self) -> int:
        """The total number of optimiser updates across all epochs, one per batch."""
        return self._schedule.epochs * self._n_batches

    def batches(self, epoch: int) -> DataFrame:
        """Assign each example its position in the epoch (``turn``), its worker (``lane``) and its ``batch``.

        ``batch`` is null for validation rows and for training rows that do not fill a batch. The rows are already in
        random order, so each epoch permutes them with a different stride, which avoids a sort.
        """
        rng = random.Random(f"{self._schedule.seed}:{epoch}")
        n_rows = max(self._n_rows, 1)
        strides = iter(lambda: rng.randint(1, min(n_rows, (1 << 62) // n_rows)), None)
        stride = next(stride for stride in strides if math.gcd(stride, n_rows) == 1)
        order_expr = f"if(part = {TRAIN}, (position * {stride}L + {rng.randrange(n_rows)}L) % {n_rows}L, position)"
        batch_expr = f"(turn DIV {self._schedule.batch_size})"
        return self._examples.withColumn("turn", F.expr(order_expr)).selectExpr(
            "*",
            f"CAST({batch_expr} % {self._n_lanes} AS int) AS lane",
            f"if(part = {TRAIN} AND {batch_expr} < {self._n_batches}, {batch_expr}, NULL) AS batch",
        )

    def epochs(self) -> Iterator[Epoch]:
        """Train and yield the result of each epoch. The classifier is unchanged if there is no full batch."""
        run = self._start
        adam = _Adam.at(
            _trainable_tensors(self._start.classifier.tensors),
            self._schedule.learning_rate,
        )
        n_tasks = min(self._n_lanes, task_count(self._examples.sparkSession))
        for epoch_index in range(self._schedule.epochs + 1):
            worker = _EpochWorker(
                run,
                adam,
                self._schedule.batch_size,
                learns=epoch_index < self._schedule.epochs,
            )
            metric_sums = np.zeros((2, MetricAccumulator.SUMS, len(run.label_weights)))
            deltas = np.zeros_like(adam.state)
            accumulate_results(
                worker.over(self.batches(epoch_index), n_tasks),
                self._n_lanes,
                metric_sums,
                deltas,
            )
            if epoch_index:
                epoch = run.measured(
                    epoch_index - 1, *map(MetricAccumulator, metric_sums)
                )
                yield (
                    epoch
                    if self._n_batches
                    else replace(epoch, classifier=run.classifier)
                )
            adam.state += deltas / max(self._n_batches, 1)
            adam.updates += self._n_batches / self._n_lanes
            run = run.with_tensors(adam.copy().tensors(run.classifier.tensors))


def _trainable_tensors(tensors: Tensors) -> Tensors:
    return {
        name: tensors[name] for name in network.TRAINABLE_TENSORS if name in tensors
    }


def _flatten_tensors(tensors: Tensors, out: np.ndarray | None = None) -> np.ndarray:
    return np.concatenate([tensor.ravel() for tensor in tensors.values()], out=out)


@dataclass(eq=False)
class _Adam:
    """Adam optimiser. The rows of ``state`` are the parameters and the decayed sums of gradients and their squares."""

    state: np.ndarray
    rate: float
    updates: float = 0

    @classmethod
    def at(cls, tensors: Tensors, learning_rate: float) -> "_Adam":
        return cls(np.outer([1, 0, 0], _flatten_tensors(tensors)), learning_rate)

    def copy(self) -> "_Adam":
        return replace(self, state=self.state.copy())

    def tensors(self, base_tensors: Tensors) -> Tensors:
        """Return ``base_tensors`` with the trainable tensors replaced by views of this optimiser's parameters."""
        return base_tensors | network.unflatten_like(
            _trainable_tensors(base_tensors), self.state[0]
        )

    def update(self, gradient: np.ndarray) -> None:
        """Apply one step in place, overwriting ``gradient`` as the only scratch buffer. Scalar factors are fused."""
        params, grad_sum, sq_grad_sum = self.state
        self.updates += 1
        mean_scale = (1 - MEAN_DECAY) / (1 - MEAN_DECAY**self.updates)
        rms_scale = math.sqrt((1 - SQUARE_DECAY) / (1 - SQUARE_DECAY**self.updates))
        grad_sum *= MEAN_DECAY
        grad_sum += gradient
        sq_grad_sum *= SQUARE_DECAY
        sq_grad_sum += np.square(gradient, out=gradient)
        step = np.sqrt(sq_grad_sum, out=gradient)
        step += EPSILON / rms_scale
        np.divide(grad_sum, step, out=step)
        step *= self.rate * mean_scale / rms_scale
        params -= step


@dataclass(frozen=True)
class _EpochWorker:
    """Runs one epoch of training and evaluation on each worker's rows."""

    run: Run
    adam: _Adam
    batch_size: int
    learns: bool

    def over(self, batches_df: DataFrame, n_tasks: int) -> DataFrame:
        """Group the rows by ``lane`` and return each worker's result."""
        grouped = (
            batches_df.drop("position").repartitionById(n_tasks, "lane").groupBy("lane")
        )
        return grouped.applyInArrow(lambda rows: self._work(rows), TASK_RESULT_SCHEMA)

    def _work(self, rows: pa.Table) -> pa.Table:
        """Return one worker's metric sums and its optimiser state delta, with the delta weighted by its batch count."""
        (rows,) = (
            rows.sort_by([("part", "ascending"), ("turn", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        train_rows = rows.filter(rows["batch"].is_valid()) if self.learns else rows[:0]
        deltas = (self._learn(train_rows).state - self.adam.state) * (
            len(train_rows) // self.batch_size
        )
        metric_sums = sum(
            self.run.tally(chunk, self.run.encode(chunk))
            for chunk in self.run.slices(rows)
        )
        return build_task_result(rows["lane"][0].as_py(), metric_sums, deltas)

    def _learn(self, rows: pa.RecordBatch) -> _Adam:
        adam = self.adam.copy()
        classifier = self.run.classifier
        if not rows.num_rows:
            return adam
        tensors = adam.tensors(classifier.tensors)
        targets = lists_to_matrix(rows["truth"])
        encodings = classifier.encoder.encode(tensors, rows["features"])
        weights = self.run.label_weights / (self.batch_size * len(classifier.labels))
        grad_buffer = np.empty_like(adam.state[0])
        for start in range(0, len(rows), self.batch_size):
            batch = slice(start, start + self.batch_size)
            gradients = network.parameter_gradients(
                tensors, encodings[batch], targets[batch], weights
            )
            adam.update(_flatten_tensors(_trainable_tensors(gradients), grad_buffer))
        return adam
