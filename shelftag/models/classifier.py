"""Prototype classifier inference on DataFrames.

The tensors have a fixed size and are serialized with the tasks. Every step is a map over Arrow batches, so
scoring needs no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftag.arrow import matrix_to_lists
from shelftag.functions.wide import array_of, elements, alias_all, stack_labels
from shelftag.labels import KEYS, N_LABELS, SCORES
from shelftag.models import network
from shelftag.models.encoders import Encoder
from shelftag.operators.grouping import aggregate, all_labels
from shelftag.scratch import checkpoint

# Matrix multiplications run on fixed-size blocks of rows. Constant matrix shapes keep a text's scores
# bitwise identical regardless of which other rows are in its batch.
BLOCK_ROWS = 384


@dataclass(frozen=True, eq=False)
class Classifier:
    """An encoder and its network tensors. Raises ``ValueError`` if a tensor is missing or has the wrong shape."""

    encoder: Encoder
    tensors: network.Tensors
    labels: tuple[str, ...] = KEYS

    def __post_init__(self):
        shapes = network.tensor_shapes(
            self.encoder.width, self.encoder.needs_projection, len(self.labels)
        )
        for name, shape in {**self.encoder.tensor_shapes(), **shapes}.items():
            if name not in self.tensors:
                raise ValueError(f"The model lacks the tensor {name}")
            if self.tensors[name].shape != shape:
                raise ValueError(
                    f"The tensor {name} is {self.tensors[name].shape}, not {shape}"
                )

    def points(self, features: pa.Array) -> np.ndarray:
        """Compute the embeddings for a batch."""
        return network.points(self.tensors, self.encoder.encode(self.tensors, features))

    def distances(self, features: pa.Array) -> np.ndarray:
        """Compute the distances to the prototypes for a batch."""
        return network.distances(self.tensors, self.points(features))

    def scores(self, features: pa.Array) -> np.ndarray:
        """Compute the label probabilities for a batch."""
        return network.sigmoid(network.logits(self.tensors, self.distances(features)))

    def with_embedding(self, df: DataFrame) -> DataFrame:
        """Add an ``embedding`` column computed from each row's name and type."""
        return df.withColumn("embedding", self._column(df, self.points))

    def with_distances(self, df: DataFrame) -> DataFrame:
        """Add a ``distances`` array column in label order."""
        return df.withColumn("distances", self._column(df, self.distances))

    def with_score_list(self, df: DataFrame) -> DataFrame:
        """Add a ``scores`` array column in the order of ``self.labels``."""
        return df.withColumn("scores", self._column(df, self.scores))

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add the nine score columns."""
        if self.labels != KEYS:
            raise ValueError(
                f"This classifier has its own labels {self.labels}; use with_score_list"
            )
        return _expand_score_columns(df, self._column(df, self.scores))

    def _column(
        self, df: DataFrame, batch_fn: Callable[[pa.Array], np.ndarray]
    ) -> Column:
        def classify(features: pa.Array) -> pa.Array:
            return matrix_to_lists(apply_in_blocks(batch_fn, features))

        return F.arrow_udf(classify, "array<double>")(self.encoder.features(df))


def apply_in_blocks(
    batch_fn: Callable[[pa.Array], np.ndarray], features: pa.Array
) -> np.ndarray:
    """Apply ``batch_fn`` to a non-empty batch in fixed-size blocks, padding with copies of the last row."""
    n_rows = len(features)
    block_indices = (
        np.arange(n_rows + -n_rows % BLOCK_ROWS)
        .clip(max=n_rows - 1)
        .reshape(-1, BLOCK_ROWS)
    )
    return np.concatenate(
        [batch_fn(features.take(indices)) for indices in block_indices]
    )[:n_rows]


def masks_to_label_matrix(masks: pa.Array) -> np.ndarray:
    """Unpack label bitmasks into a boolean matrix with one column for each of the nine labels."""
    return (masks.to_numpy()[:, None] >> np.arange(N_LABELS)) & 1 == 1


def with_scores_by_part(
    df: DataFrame, part_col: str, classifiers: Mapping[int, Classifier]
) -> DataFrame:
    """Score each row with the classifier selected by ``part_col``, in one pass. All must share one encoder."""

    def classify(part_ids: pa.Array, features: pa.Array) -> pa.Array:
        scores = np.zeros((len(part_ids), N_LABELS))
        for part_id in np.unique(part_ids):
            row_indices = np.flatnonzero(part_ids.to_numpy() == part_id)
            scores[row_indices] = apply_in_blocks(
                classifiers[part_id].scores, features.take(row_indices)
            )
        return matrix_to_lists(scores)

    features = next(iter(classifiers.values())).encoder.features(df)
    return _expand_score_columns(
        df, F.arrow_udf(classify, "array<double>")(part_col, features)
    )


def normalise_distances(distances: DataFrame, key_col: str) -> DataFrame:
    """Return each row's ``distance`` per label, standardised by that label's mean and variance over all rows."""
    distances = checkpoint(distances.select(key_col, "distances"))
    distance_exprs = elements("distances")
    moments = aggregate(
        distances,
        [],
        array_of(
            f"struct(avg({expr}) AS mean, var_pop({expr}) AS var)"
            for expr in distance_exprs
        ),
    )
    unpivot_expr = stack_labels(
        distance=distance_exprs,
        mean_distance=[f"{moment}.mean" for moment in elements("moments")],
        var_distance=[f"{moment}.var" for moment in elements("moments")],
    )
    z_score_expr = (
        f"(distance - mean_distance) / sqrt(var_distance + {network.NORM_EPSILON}D)"
    )
    return (
        distances.withColumn("moments", moments.scalar())
        .selectExpr(key_col, unpivot_expr)
        .withColumn("normalized", F.expr(z_score_expr))
    )


def compute_prototypes(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute each label's ``n_positive`` and ``prototype``, the mean embedding of its positive rows.

    Each batch is pre-aggregated to nine per-label sums, so individual embeddings are never shuffled.
    """

    def sum_per_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_label = masks_to_label_matrix(batch["truth"]).T
            sums = has_label @ apply_in_blocks(classifier.points, batch["features"])
            yield pa.record_batch(
                {
                    "label": KEYS,
                    "n": has_label.sum(axis=1),
                    "sums": matrix_to_lists(sums),
                }
            )

    partial_sums = df.select(
        "truth", classifier.encoder.features(df).alias("features")
    ).mapInArrow(sum_per_label, "label string, n bigint, sums array<double>")
    partial_sums = partial_sums.unionByName(
        all_labels(df.sparkSession), allowMissingColumns=True
    )
    means_by_axis = aggregate(
        partial_sums.selectExpr(
            "label", "n", "posexplode_outer(sums) AS (axis, total)"
        ),
        ["label", "axis"],
        "sum(n) AS n",
        "try_divide(sum(total), sum(n)) AS mean",
    )
    mean_vector_expr = "sort_array(collect_list(struct(axis, mean)) FILTER (WHERE axis IS NOT NULL)).mean"
    return aggregate(
        means_by_axis,
        ["label"],
        "coalesce(max(n), 0) AS n_positive",
        f"if(max(n) > 0, {mean_vector_expr}, NULL) AS prototype",
    )


def _expand_score_columns(df: DataFrame, scores: Column) -> DataFrame:
    columns = alias_all(elements("scores"), SCORES)
    return df.withColumn("scores", scores).selectExpr("*", *columns).drop("scores")
