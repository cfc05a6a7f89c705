"""Pretrained text encoders with frozen layers that run once per text and a last layer that can be fine-tuned.

These encoders take a name and a store type as a text pair, truncated or padded to a fixed token window. The last
layer's output is used directly as the classifier's representation, so training starts from exactly the pretrained
model.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.arrow import matrix_to_lists, is_packed, lists_to_matrix
from shelftag.functions.text import digest
from shelftag.functions.tokens import WINDOW_SIZE, token_window
from shelftag.functions.wide import elements, alias_all
from shelftag.labels import SCORES
from shelftag.models.classifier import Classifier, apply_in_blocks
from shelftag.models.encoders import RowGradients, TokenWindow
from shelftag.models.network import Tensors
from shelftag.models.transformer import TEXT_PAIR_EXPR, Transformer, read_encoder_file
from shelftag.operators.joins import skewed_join
from shelftag.scratch import new_scratch_path
from shelftag.sizing import repartition_if_small
from shelftag.sources.files import export_parquet

ACTIVATIONS = ("none", "tanh")
# A text with more rows than this is treated as a store chain: it has too many ids to store in an array with its vector.
MAX_LISTED_STORES = 1_000


class FrozenLayers(Protocol):
    """The non-trainable layers of a pretrained encoder. Implement this protocol to support another runtime."""

    def prepare(self) -> str:
        """Return the SQL expression over ``name`` and ``storetype`` that feeds the function from :meth:`open`."""

    def open(self) -> Callable[[pa.Array], np.ndarray]:
        """Load the layers, once per task, and return a function that maps a batch to its vectors."""


@dataclass(frozen=True, eq=False)
class TokenEmbeddings:
    """Frozen layers backed by the token embeddings of a saved classifier."""

    window: TokenWindow

    def prepare(self) -> str:
        """Return the SQL expression for the token window of the text pair."""
        return token_window("name", "storetype")

    def open(self) -> Callable[[pa.Array], np.ndarray]:
        """Return the embedding lookup. Nothing is loaded, because the vocabulary is serialised with the task."""
        return lambda windows: self.window.encode({}, windows)


@dataclass(frozen=True, eq=False)
class OnnxLayers:
    """Frozen layers backed by an ONNX transformer.

    The hidden states are concatenated if their total size equals ``inputs``, the last layer's input dimension.
    Otherwise they are mean-pooled over the non-padding tokens.
    """

    transformer: Transformer
    inputs: int

    def prepare(self) -> str:
        """Return the SQL expression for the raw text pair, since the model has its own tokenizer."""
        return TEXT_PAIR_EXPR

    def open(self) -> Callable[[pa.Array], np.ndarray]:
        """Start the transformer's inference session and return the encoding function."""
        run_inference = self.transformer.open()

        def encode(texts: pa.Array) -> np.ndarray:
            hidden_states, mask = run_inference(texts)
            if hidden_states[0].size == self.inputs:
                return hidden_states.reshape(len(hidden_states), -1).astype(float)
            return (hidden_states * mask[:, :, None]).sum(axis=1) / mask.sum(
                axis=1, keepdims=True
            ).clip(min=1)

        return encode


@dataclass(frozen=True, eq=False)
class PretrainedEncoder:
    """Frozen layers followed by a dense layer initialised from ``weight`` and ``bias``."""

    frozen: FrozenLayers
    weight: np.ndarray
    bias: np.ndarray
    activation: str = "none"
    learning_rate: float = 0.15
    weight_decay: ClassVar[float] = 0.0
    needs_projection: ClassVar[bool] = False

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"The last layer's activation must be one of {ACTIVATIONS}"
            )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "PretrainedEncoder":
        """Load ``model.onnx``, ``tokenizer.json`` and ``last_layer.npz``.

        The latter has ``weight`` and ``bias``, and may have an ``activation`` and ``n_tokens``, by default 14.
        """
        with np.load(
            io.BytesIO(read_encoder_file(spark, f"{folder}/last_layer.npz"))
        ) as layer:
            weight = layer["weight"]
            n_tokens = int(layer.get("n_tokens", WINDOW_SIZE))
            frozen = OnnxLayers(
                Transformer.from_folder(spark, folder, n_tokens), weight.shape[1]
            )
            return cls(
                frozen, weight, layer["bias"], str(layer.get("activation", "none"))
            )

    @property
    def width(self) -> int:
        """The output dimension of the last layer."""
        return len(self.weight)

    def tensor_shapes(self) -> dict[str, tuple[int, int]]:
        """Return the shapes of the last layer, the only one stored with the classifier."""
        return {"encoder_weight": self.weight.shape, "encoder_bias": (1, self.width)}

    def initial_tensors(self) -> Tensors:
        """Return the pretrained weight and bias of the last layer."""
        weight = self.weight.astype(float)
        bias = self.bias.astype(float).reshape(1, -1)
        return {"encoder_weight": weight, "encoder_bias": bias}

    def features(self, df: DataFrame) -> Column:
        """Return the frozen layers' output, reusing the ``vector`` column if it is present."""
        if "vector" in df.columns:
            return F.col("vector")
        frozen = self.frozen

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = frozen.open()
            for texts in batches:
                yield matrix_to_lists(apply_in_blocks(encode, texts))

        return F.arrow_udf(encode_texts, "array<double>")(F.expr(frozen.prepare()))

    def compact_features(self, df: DataFrame) -> Column:
        """Return the features, with token embeddings as indices: they are cheaper to look up than to transfer."""
        if "vector" not in df.columns and isinstance(self.frozen, TokenEmbeddings):
            return self.frozen.window.compact_features(df)
        return self.features(df)

    def encode(self, tensors: Tensors, features: pa.Array) -> np.ndarray:
        """Apply the last layer to the frozen layers' output."""
        output = (
            self._inputs(features) @ tensors["encoder_weight"].T
            + tensors["encoder_bias"]
        )
        return np.tanh(output) if self.activation == "tanh" else output

    def gradients(
        self, features: pa.Array, encodings: np.ndarray, grad_encodings: np.ndarray
    ) -> RowGradients:
        """Compute the last layer's gradients, without backpropagating into the frozen layers."""
        grad_preactivation = (
            grad_encodings * (1 - encodings**2)
            if self.activation == "tanh"
            else grad_encodings
        )
        return {
            "encoder_weight": (
                slice(None),
                grad_preactivation.T @ self._inputs(features),
            ),
            "encoder_bias": (
                slice(None),
                grad_preactivation.sum(axis=0, keepdims=True),
            ),
        }

    def _inputs(self, features: pa.Array) -> np.ndarray:
        return (
            self.frozen.open()(features)
            if is_packed(features)
            else lists_to_matrix(features)
        )


def text_vectors(
    df: DataFrame, encoder: PretrainedEncoder, *, compact: bool = False
) -> DataFrame:
    """Encode each distinct ``name`` and ``storetype`` pair, so that a store chain is encoded only once.

    ``vector`` is the frozen layers' output, used as input for fine-tuning and scoring. ``embedding`` is the output of
    the full encoder with its pretrained weights. A ``compact`` vector can only be read by the same ``encoder`` instance.
    """
    return _with_embeddings(df.select("name", "storetype").distinct(), encoder, compact)


def embed_stores(
    stores_df: DataFrame, encoder: PretrainedEncoder, output_path: str
) -> DataFrame:
    """Write :func:`text_vectors` to ``output_path`` and return each distinct store with its ``embedding``.

    Vectors are much larger than their texts, so store ``ids`` are aggregated per text before encoding and written
    alongside the vector. Only the few vectors of store chains are shuffled, to join them back to their stores.
    """
    text_cols = ["name", "storetype"]
    join_key = _text_digest()
    chains_df = (
        stores_df.groupBy(text_cols)
        .count()
        .filter(F.col("count") > MAX_LISTED_STORES)
        .select(join_key, "count")
    )
    chains_df = export_parquet(
        chains_df, new_scratch_path(stores_df.sparkSession, "chains")
    )
    flagged_df = skewed_join(
        stores_df.select("id", *text_cols, join_key), chains_df, "_digest", "left"
    )
    flagged_df = flagged_df.selectExpr(
        "id", *text_cols, "count IS NOT NULL AS is_chain"
    )
    # Wrap the id in a struct so that collect_set keeps null ids.
    ids_agg = F.expr(
        "sort_array(collect_set(struct(id)) FILTER (WHERE NOT is_chain)).id AS ids"
    )
    texts_df = flagged_df.groupBy(*text_cols, "is_chain").agg(ids_agg)
    vectors_df = _with_embeddings(texts_df, encoder).select(
        *text_cols, "vector", "embedding", "ids", "is_chain"
    )
    vectors_df = export_parquet(vectors_df, output_path, compression="zstd")
    non_chain_df = vectors_df.select(
        F.explode("ids").alias("id"), *text_cols, "embedding"
    )
    if chains_df.isEmpty():
        return non_chain_df
    chain_stores_df = flagged_df.filter("is_chain").select("id", *text_cols).distinct()
    return non_chain_df.unionByName(
        with_stored_vectors(chain_stores_df, vectors_df.filter("is_chain"), "embedding")
    )


def with_stored_vectors(
    df: DataFrame, vectors_df: DataFrame, column: str = "vector"
) -> DataFrame:
    """Join ``column`` from the output of :func:`text_vectors` to each row. The query fails if a text has no match."""
    join_key = _text_digest()
    joined_df = skewed_join(
        df.select("*", join_key), vectors_df.select(join_key, column), "_digest", "left"
    )
    missing_error = F.raise_error(
        F.concat_ws(" ", F.lit("No stored vector for"), "name", "storetype")
    )
    return joined_df.withColumn(column, F.coalesce(column, missing_error)).drop(
        "_digest"
    )


def with_scores_by_distinct_text(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Add the nine scores to a batch DataFrame. Texts are deduplicated first for costly pretrained encoders."""
    if not isinstance(classifier.encoder, PretrainedEncoder) or "vector" in df.columns:
        return classifier.with_scores(df)
    texts_df = classifier.with_scores(
        text_vectors(df, classifier.encoder, compact=True)
    )
    scores_df = texts_df.select("name", "storetype", F.array(*SCORES).alias("scores"))
    joined_df = with_stored_vectors(
        df,
        export_parquet(scores_df, new_scratch_path(df.sparkSession, "text-scores")),
        "scores",
    )
    return joined_df.selectExpr("*", *alias_all(elements("scores"), SCORES)).drop(
        "scores"
    )


def _text_digest() -> Column:
    return F.expr(digest("name", "storetype")).alias("_digest")


def _with_embeddings(
    texts_df: DataFrame, encoder: PretrainedEncoder, compact: bool = False
) -> DataFrame:
    tensors = encoder.initial_tensors()

    def apply_last_layer(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(
            apply_in_blocks(lambda block: encoder.encode(tensors, block), vectors)
        )

    texts_df = repartition_if_small(texts_df)
    vectors_df = texts_df.withColumn(
        "vector",
        encoder.compact_features(texts_df) if compact else encoder.features(texts_df),
    )
    return vectors_df.withColumn(
        "embedding", F.arrow_udf(apply_last_layer, "array<double>")("vector")
    )
