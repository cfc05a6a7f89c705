"""Distributed training of the prototype classifier by synchronous mini-batch gradient descent.

Each epoch reassigns the examples to a fixed number of global mini-batches by hashing the seed and their keys.
A step filters to its mini-batch in the JVM, and tasks sum the gradient over those rows. Only the first step of an
epoch scans all rows, because it also evaluates the model from the previous epoch. An epoch therefore sends each row
to Python at most twice, regardless of the number of steps. Epochs with many steps also cache their rows sorted by
mini-batch, so that each step prunes the cached blocks of the others. Epochs with one or two steps meet that bound
without filtering. Their rows are cached in *bundles*, binary values that each pack many examples. The JVM passes
these through unchanged, and the tasks select the mini-batch.

Executors return only aggregates. Partitioning and Arrow batch boundaries determine the summation order, so they
affect the model only through floating-point rounding.
"""

import logging
import pickle
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.arrow import from_cell, unpack_lists, to_cell, lists_to_matrix, pack_lists
from shelftag.functions.draws import SEED, draw, rehash, rehash_batch
from shelftag.functions.flags import unpack_flags
from shelftag.functions.tokens import token_count
from shelftag.functions.wide import array_of, elements
from shelftag.labels import KEYS
from shelftag.models import network
from shelftag.models.classifier import Classifier
from shelftag.models.encoders import TrainableEncoder
from shelftag.models.network import Tensors
from shelftag.models.sums import (
    TASK_RESULT_SCHEMA,
    accumulate_results,
    build_task_result,
)
from shelftag.models.tally import EvaluationMetrics, MetricAccumulator
from shelftag.operators.grouping import aggregate
from shelftag.scratch import checkpoint
from shelftag.sizing import task_count

log = logging.getLogger(__name__)

EPOCHS = 20
# Mini-batches per epoch. Each one costs a Spark job, but with more of them training converges in fewer epochs.
STEPS_PER_EPOCH = 2
NETWORK_LEARNING_RATE = 0.005
MOMENTUM = 0.5
# Initial value of Adagrad's squared-gradient accumulator, which prevents oversized updates for rare n-grams.
INITIAL_ACCUMULATOR_VALUE = 25.0

ROWS_PER_TASK = 4_000
# Every task receives a model and returns a gradient in every step. To limit that overhead once all cores are busy,
# partitions grow by up to this factor before more are added.
TASK_GROWTH = 64
# Tasks process rows in chunks whose encodings total about this many elements.
MAX_CHUNK_ELEMENTS = 1 << 17
# With at least this many steps, sorting an epoch's rows by mini-batch is cheaper than a full scan in each step.
MIN_STEPS_TO_SORT = 5
BUNDLED_UP_TO_STEPS = 2
BUNDLE_BYTES = 1 << 20

PartCounts = dict[int, tuple[int, np.ndarray]]


@dataclass(frozen=True)
class Epoch:
    """A snapshot of a classifier after an epoch, with its metrics on all training and all held-out rows."""

    number: int
    classifier: Classifier
    train: EvaluationMetrics
    valid: EvaluationMetrics


def train_epochs(
    examples: DataFrame,
    encoder: TrainableEncoder,
    held_out_parts: Sequence[int],
    epochs: int = EPOCHS,
    seed: int = SEED,
    steps: int = STEPS_PER_EPOCH,
    labels: Sequence[str] = KEYS,
) -> Iterator[list[Epoch]]:
    """Train one classifier per entry of ``held_out_parts`` in shared passes, and yield them after each epoch.

    ``examples`` must have a unique ``key``, a ``name``, a ``storetype``, a fold number in ``part`` and a
    ``truth`` column: either a multi-hot label array or the bitmask of the nine drink labels. Each classifier trains
    on all folds except its held-out one, in ``steps`` mini-batches per epoch. It minimises the cross-entropy, with
    each label weighted by its positive rate in the training folds.
    """
    if min(epochs, steps, len(labels)) < 1:
        raise ValueError("Training takes at least one epoch, one step and one label")
    examples = with_truth_array(examples)
    part_counts = count_by_part(examples, len(labels))
    runs = [
        _init_run(encoder, tuple(labels), part, part_counts, seed)
        for part in held_out_parts
    ]
    n_tasks = _choose_task_count(
        examples.sparkSession, sum(n for n, _ in part_counts.values())
    )
    encoded_df = _with_packed_truth(
        _encode_and_assign_steps(examples, encoder, seed, epochs, steps, n_tasks)
    )
    if steps <= BUNDLED_UP_TO_STEPS:
        encoded_df = _pack_examples(encoded_df, seed, epochs, steps)
    # Checkpoint to truncate the lineage: steps skip replanning, and lost cache blocks are reread, not recomputed.
    with _cached(checkpoint(encoded_df)) as encoded_df:
        runs = [
            run.standardised(train_acc)
            for run, (train_acc, _) in zip(
                runs, _TrainingPass(runs).over(encoded_df, n_tasks)[0]
            )
        ]
        optimisers = [_Adagrad(run.classifier, steps) for run in runs]
        for epoch in range(epochs):
            with _with_epoch_step(encoded_df, epoch, steps) as epoch_df:
                for step in range(steps):
                    accumulators, gradients = _TrainingPass(
                        runs, step, measures=epoch > 0 and step == 0
                    ).over(epoch_df, n_tasks)
                    if epoch > 0 and step == 0:
                        yield [
                            run.measured(epoch - 1, *pair)
                            for run, pair in zip(runs, accumulators)
                        ]
                    updated_tensors = map(
                        _Adagrad.step,
                        optimisers,
                        (run.classifier.tensors for run in runs),
                        gradients,
                    )
                    runs = list(map(Run.with_tensors, runs, updated_tensors))
        yield [
            run.measured(epochs - 1, *pair)
            for run, pair in zip(runs, _TrainingPass(runs).over(encoded_df, n_tasks)[0])
        ]


def with_truth_array(examples: DataFrame) -> DataFrame:
    """Convert ``truth`` to a multi-hot array if it is a bitmask of the nine drink labels."""
    is_mask = dict(examples.dtypes)["truth"] == "int"
    return (
        examples.withColumn("truth", F.expr(array_of(unpack_flags("truth"))))
        if is_mask
        else examples
    )


def count_by_part(examples: DataFrame, n_labels: int) -> PartCounts:
    """Return the row count and the per-label positive counts for each ``part``."""
    positives = array_of(f"sum({flag})" for flag in elements("truth", n_labels))
    counts = aggregate(
        examples, ["part"], "count(*)", f"{positives} AS positives"
    ).collect()
    return {part: (n_rows, np.array(positives)) for part, n_rows, positives in counts}


def _choose_task_count(spark: SparkSession, n_rows: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    waves = n_rows // (cores * ROWS_PER_TASK * TASK_GROWTH) + 1
    return min(n_rows // ROWS_PER_TASK + 1, cores * waves, task_count(spark))


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()


def _encode_and_assign_steps(
    examples: DataFrame,
    encoder: TrainableEncoder,
    seed: int,
    epochs: int,
    steps: int,
    tasks: int,
) -> DataFrame:
    """Encode the examples and add one column per epoch with the step each example is assigned to."""
    hashed_df = examples.withColumn("lot", F.expr(draw(seed, "batches", "key")))
    # Sort by token count, because encoding is fastest when names of equal length are adjacent.
    hashed_df = hashed_df.repartition(tasks, "lot").sortWithinPartitions(
        F.expr(token_count("name")), "lot"
    )
    step_columns = [
        F.expr(f"int({rehash('lot', seed, epoch)} % {steps}) AS step_{epoch}")
        for epoch in range(epochs)
    ]
    return hashed_df.select(
        "lot",
        "part",
        "truth",
        encoder.compact_features(hashed_df).alias("features"),
        *step_columns,
    )


def _with_packed_truth(examples: DataFrame) -> DataFrame:
    def pack(truth: pa.Array) -> pa.Array:
        return pack_lists(truth, np.int8)

    return examples.withColumn("truth", F.arrow_udf(pack, "binary")("truth"))


def _pack_examples(
    encoded_df: DataFrame, seed: int, epochs: int, steps: int
) -> DataFrame:
    """Pack many examples into each binary value, keeping the column names, to avoid per-example conversion in each pass.

    Steps are assigned inside the task, because that many long expressions generate a method too large for the JVM
    to compile.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bundle_size = len(batch) * BUNDLE_BYTES // batch.nbytes + 1
            for rows in (
                batch.slice(offset, bundle_size)
                for offset in range(0, len(batch), bundle_size)
            ):
                steps_by_epoch = (
                    rehash_batch(rows["lot"].to_numpy(), seed, epoch) % steps
                    for epoch in range(epochs)
                )
                columns = [
                    *rows.columns,
                    *(
                        pa.array(step_ids.astype(np.int8))
                        for step_ids in steps_by_epoch
                    ),
                ]
                yield pa.record_batch(list(map(to_cell, columns)), column_names)

    column_names = encoded_df.columns
    examples = encoded_df.select("lot", "part", "truth", "features")
    return examples.mapInArrow(
        pack_batches, ", ".join(f"{name} binary" for name in column_names)
    )


def _unpack_truth(rows: pa.RecordBatch) -> np.ndarray:
    return lists_to_matrix(unpack_lists(rows["truth"], np.int8))


def _with_epoch_step(
    encoded_df: DataFrame, epoch: int, steps: int
) -> AbstractContextManager[DataFrame]:
    """Provide the examples with their ``step`` for this epoch. Partitioning is preserved, so there is no shuffle."""
    epoch_df = encoded_df.selectExpr(
        "lot", "part", "truth", "features", f"step_{epoch} AS step"
    )
    return (
        _cached(epoch_df.sortWithinPartitions("step", "lot"))
        if steps >= MIN_STEPS_TO_SORT
        else nullcontext(epoch_df)
    )


@dataclass(frozen=True, eq=False)
class Run:
    """The training state of one classifier."""

    classifier: Classifier
    held_out: int
    label_weights: np.ndarray

    def with_tensors(self, tensors: Tensors) -> "Run":
        """Return a copy of the run with the given tensors."""
        return replace(self, classifier=replace(self.classifier, tensors=tensors))

    def standardised(self, train_acc: MetricAccumulator) -> "Run":
        """Return a copy with the initial distances centred, so that predictions start at each label's prior."""
        mean, variance = train_acc.distance_moments()
        return self.with_tensors(
            {
                **self.classifier.tensors,
                "norm_mean": mean[None],
                "norm_var": 1 + variance[None],
            }
        )

    def is_held_out(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return a boolean mask of the rows that this run must not train on."""
        return rows["part"].to_numpy() == self.held_out

    def slices(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split the rows into chunks whose encodings fit in the CPU cache."""
        chunk_size = MAX_CHUNK_ELEMENTS // self.classifier.encoder.width + 1
        return (
            rows.slice(offset, chunk_size) for offset in range(0, len(rows), chunk_size)
        )

    def encode(self, rows: pa.RecordBatch) -> np.ndarray:
        """Encode the rows with the run's current tensors."""
        return self.classifier.encoder.encode(self.classifier.tensors, rows["features"])

    def tally(self, rows: pa.RecordBatch, encodings: np.ndarray) -> np.ndarray:
        """Compute the metric sums separately for the training rows and the held-out rows."""
        distances, logits = network.fast_forward(self.classifier.tensors, encodings)
        truth = _unpack_truth(rows) == 1
        held_out = self.is_held_out(rows)
        return np.array(
            [
                MetricAccumulator.count(distances, logits, truth, mask)
                for mask in (~held_out, held_out)
            ]
        )

    def add_gradient(
        self, gradient_sums: Tensors, rows: pa.RecordBatch, encodings: np.ndarray
    ) -> None:
        """Add the gradient of the given training rows to ``gradient_sums`` in place."""
        encoder = self.classifier.encoder
        tensors = self.classifier.tensors
        weights = self.label_weights / (self.label_weights.mean() or 1)
        tensor_grads, encoding_grads = network.gradients(
            tensors, encodings, _unpack_truth(rows), weights
        )
        for name, gradient in tensor_grads.items():
            gradient_sums[name] += gradient
        for name, (indices, gradient) in encoder.gradients(
            rows["features"], encodings, encoding_grads
        ).items():
            gradient_sums[name][indices] += gradient

    def measured(
        self,
        epoch_number: int,
        train_acc: MetricAccumulator,
        valid_acc: MetricAccumulator,
    ) -> Epoch:
        """Log the epoch's metrics and return its snapshot, with normalisation updated from the training distances."""
        tensors = network.update_norm_statistics(
            self.classifier.tensors, *train_acc.distance_moments()
        )
        metrics = [
            accumulator.measures(self.label_weights)
            for accumulator in (train_acc, valid_acc)
        ]
        log.info(
            "Epoch %d, part %d held out: train %s; valid %s",
            epoch_number,
            self.held_out,
            *metrics,
        )
        return Epoch(epoch_number, replace(self.classifier, tensors=tensors), *metrics)


def _init_run(
    encoder: TrainableEncoder,
    labels: tuple[str, ...],
    held_out: int,
    part_counts: PartCounts,
    seed: int,
) -> Run:
    train_counts = [counts for part, counts in part_counts.items() if part != held_out]
    n_rows, positives = map(sum, zip((0, np.zeros(len(labels))), *train_counts))
    priors = (positives + 1) / (n_rows + 2)
    tensors = network.initial_tensors(
        encoder.width, encoder.needs_projection, priors, np.random.default_rng(seed)
    )
    classifier = Classifier(encoder, {**encoder.initial_tensors(), **tensors}, labels)
    return Run(classifier, held_out, positives / max(n_rows, 1))


class _Adagrad:
    """Row-wise Adagrad with momentum. Its state persists across epochs and stays on the driver."""

    def __init__(self, classifier: Classifier, steps: int):
        self._encoder = classifier.encoder
        self._steps = steps
        self._squares = {
            name: np.full((len(tensor), 1), INITIAL_ACCUMULATOR_VALUE)
            for name, tensor in classifier.tensors.items()
        }
        self._velocities = dict.fromkeys(classifier.tensors, 0.0)

    def step(self, tensors: Tensors, gradients: np.ndarray) -> Tensors:
        """Apply one update from a mini-batch's summed gradient and return the new tensors."""
        updated = {}
        for name, gradient in network.unflatten_like(tensors, gradients).items():
            learning_rate = NETWORK_LEARNING_RATE
            if name in self._encoder.tensor_shapes():
                learning_rate = self._encoder.learning_rate
                gradient = (
                    gradient + self._encoder.weight_decay / self._steps * tensors[name]
                )
            self._squares[name] += (gradient**2).sum(axis=1, keepdims=True)
            self._velocities[name] = MOMENTUM * self._velocities[
                name
            ] + gradient / np.sqrt(self._squares[name])
            updated[name] = tensors[name] - learning_rate * self._velocities[name]
        return updated


@dataclass(frozen=True)
class _TrainingPass:
    """One pass over the examples, which evaluates the runs, sums the gradient of a ``step``, or both."""

    runs: Sequence[Run]
    step: int | None = None
    measures: bool = True

    def rows_of(self, examples: DataFrame) -> DataFrame:
        """Select the rows and columns that this pass needs."""
        if dict(examples.dtypes)["part"] == "binary":
            return examples.select(
                "part", "truth", "features", *([] if self.step is None else ["step"])
            )
        in_batch = "false" if self.step is None else f"step = {self.step}"
        selected_df = examples if self.measures else examples.filter(in_batch)
        return selected_df.selectExpr(
            "part", "truth", "features", f"{in_batch} AS in_batch"
        )

    def over(
        self, examples: DataFrame, n_tasks: int
    ) -> tuple[list[list[MetricAccumulator]], np.ndarray]:
        """Execute the pass and return each run's training and held-out metric accumulators, and its gradient."""
        metric_sums, gradients = self._zeros()
        # The models have a fixed size. Broadcasting keeps them out of the query plan and gets them to the JVM faster.
        broadcast_fn = examples.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(self._work)
        )
        results = self.rows_of(examples).mapInArrow(
            lambda batches: pickle.loads(broadcast_fn.value)(batches),
            TASK_RESULT_SCHEMA,
        )
        accumulate_results(results, n_tasks, metric_sums, gradients)
        broadcast_fn.destroy()
        return [
            [MetricAccumulator(sums) for sums in pair] for pair in metric_sums
        ], gradients

    def _zeros(self) -> tuple[np.ndarray, np.ndarray]:
        classifier = self.runs[0].classifier
        n_params = sum(tensor.size for tensor in classifier.tensors.values())
        return np.zeros(
            (len(self.runs), 2, MetricAccumulator.SUMS, len(classifier.labels))
        ), np.zeros((len(self.runs), n_params))

    def _work(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self._visit(rows for batch in batches for rows in self._unbundled(batch))

    def _unbundled(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if "in_batch" in batch.schema.names:
            yield batch
            return
        for packed_values in zip(*batch.columns):
            columns = dict(zip(batch.schema.names, map(from_cell, packed_values)))
            step_ids = (
                columns.pop("step").to_numpy()
                if "step" in columns
                else np.full(len(columns["part"]), -1)
            )
            yield pa.record_batch({**columns, "in_batch": step_ids == (self.step or 0)})

    def _visit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metric_sums, gradients = self._zeros()
        gradient_views = [
            network.unflatten_like(run.classifier.tensors, flat_gradient)
            for run, flat_gradient in zip(self.runs, gradients)
        ]
        for rows in (
            chunk for batch in batches for chunk in self.runs[0].slices(batch)
        ):
            for run, run_metric_sums, run_gradients in zip(
                self.runs, metric_sums, gradient_views
            ):
                train_mask = rows["in_batch"].to_numpy(
                    zero_copy_only=False
                ) & ~run.is_held_out(rows)
                if self.measures:
                    encodings = run.encode(rows)
                    run_metric_sums += run.tally(rows, encodings)
                if train_mask.any():
                    train_rows = rows.filter(train_mask)
                    train_encodings = (
                        encodings.compress(train_mask, axis=0)
                        if self.measures
                        else run.encode(train_rows)
                    )
                    run.add_gradient(run_gradients, train_rows, train_encodings)
        yield from build_task_result(
            TaskContext.get().partitionId(), metric_sums, gradients
        ).to_batches()
