"""Encoders that convert a store's name and type into the classifier's numeric input.

Encoding has two stages. ``features`` preprocesses the text as a Spark expression. ``encode`` converts a batch
of those features to a matrix inside a task.
"""

from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftag.arrow import (
    scatter_add_rows,
    matrix_to_lists,
    unpack_lists,
    is_packed,
    list_sizes,
    sum_rows_by_index,
    lists_to_matrix,
    pack_lists,
)
from shelftag.functions.tokens import (
    SPECIAL_TOKENS,
    UNK,
    WINDOW_SIZE,
    hashed_ngrams,
    remove_spaces,
    token_window,
)
from shelftag.models.network import Tensors
from shelftag.models.ngrams import ngram_buckets
from shelftag.sizing import collect_if_small

# Every non-special token is a single code point, which bounds the vocabulary size.
MAX_TOKENS = 0x110000 + len(SPECIAL_TOKENS)

NGRAM_BUCKETS, NGRAM_WIDTH = 8_192, 12
_TEXT_COLUMNS = ["name", "storetype"]

# Sparse gradients: maps each tensor name to the row indices used by a batch and the gradient of those rows.
RowGradients = dict[str, tuple[np.ndarray | slice, np.ndarray]]


class Encoder(Protocol):
    """The encoder interface that the classifier requires for scoring."""

    # Whether the classifier applies a projection layer to the encoding or uses it directly as its representation.
    needs_projection: ClassVar[bool]

    @property
    def width(self) -> int:
        """The dimension of an encoding."""

    def tensor_shapes(self) -> dict[str, tuple[int, int]]:
        """Return the shapes of the encoder tensors stored with the classifier."""

    def features(self, df: DataFrame) -> Column:
        """Build the input column for :meth:`encode` from ``name`` and ``storetype``."""

    def compact_features(self, df: DataFrame) -> Column:
        """Build the same features in the format cheapest to store and reread, as training does every epoch."""

    def encode(self, tensors: Tensors, features: pa.Array) -> np.ndarray:
        """Return one encoding per row."""


class TrainableEncoder(Encoder, Protocol):
    """An encoder whose tensors are trained jointly with the classifier."""

    learning_rate: float
    weight_decay: float

    def initial_tensors(self) -> Tensors:
        """Return the initial tensor values for training."""

    def gradients(
        self, features: pa.Array, encodings: np.ndarray, grad_encodings: np.ndarray
    ) -> RowGradients:
        """Backpropagate the gradient with respect to the encodings to the encoder's tensors."""


@dataclass(frozen=True, eq=False)
class TokenWindow:
    """Encodes text as the concatenated embeddings of a window of 14 character tokens."""

    vocabulary: pa.Table
    needs_projection: ClassVar[bool] = True

    @classmethod
    def from_vocabulary(cls, vocab_df: DataFrame) -> "TokenWindow":
        """Load ``token``, ``token_id`` and ``embedding``. Raise ``ValueError`` if the vocabulary is invalid."""
        table = collect_if_small(vocab_df, MAX_TOKENS)
        if table is None:
            raise ValueError(
                "The vocabulary has more tokens than there are code points"
            )
        missing = set(SPECIAL_TOKENS) - set(table["token"].to_pylist())
        if missing:
            raise ValueError(f"The vocabulary lacks the tokens {sorted(missing)}")
        if len(np.unique(list_sizes(table["embedding"]))) != 1:
            raise ValueError("The token embeddings differ in length")
        return cls(table.combine_chunks())

    @property
    def width(self) -> int:
        """The combined dimension of the 14 token embeddings."""
        return WINDOW_SIZE * len(self.vocabulary["embedding"][0])

    def tensor_shapes(self) -> dict[str, tuple[int, int]]:
        """Return no shapes, because the embeddings are stored with the vocabulary."""
        return {}

    def features(self, df: DataFrame) -> Column:
        """Build the 14-token window for each row."""
        return F.expr(token_window("name", "storetype"))

    def compact_features(self, df: DataFrame) -> Column:
        """Pack each token's row index in this copy of the vocabulary into a binary column."""

        def pack_token_indices(windows: pa.Array) -> pa.Array:
            return pack_lists(matrix_to_lists(self._rows_of(windows)), self._row_type)

        return F.arrow_udf(pack_token_indices, "binary")(self.features(df))

    def encode(self, tensors: Tensors, features: pa.Array) -> np.ndarray:
        """Look up and concatenate the token embeddings, mapping unknown tokens to [UNK]."""
        embeddings = lists_to_matrix(self.vocabulary["embedding"])
        return embeddings.take(self._rows_of(features), axis=0).reshape(
            len(features), self.width
        )

    def input_ids(self, features: Column) -> Column:
        """Map each token in a window to its ``token_id`` in the vocabulary."""

        def lookup_token_ids(windows: pa.Array) -> pa.Array:
            return matrix_to_lists(
                self.vocabulary["token_id"].to_numpy()[self._rows_of(windows)]
            )

        return F.arrow_udf(lookup_token_ids, "array<bigint>")(features)

    @property
    def _row_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.vocabulary) - 1)

    def _rows_of(self, windows: pa.Array) -> np.ndarray:
        if is_packed(windows):
            return lists_to_matrix(unpack_lists(windows, self._row_type))
        tokens = self.vocabulary["token"]
        indices = pc.index_in(windows.flatten(), tokens).fill_null(
            pc.index(tokens, UNK).as_py()
        )
        return indices.to_numpy().reshape(-1, WINDOW_SIZE)


@dataclass(frozen=True)
class NgramBag:
    """Encodes text as the summed embeddings of its character unigrams and bigrams (Joulin et al., 2017).

    Neither text is truncated. N-grams are hashed into ``buckets``, so no vocabulary is needed and the model size
    does not grow with the data. Increase ``buckets`` if the corpus has many more distinct n-grams than buckets.
    ``width`` should be at least the number of labels.
    """

    buckets: int = NGRAM_BUCKETS
    width: int = NGRAM_WIDTH
    learning_rate: float = 1.0
    weight_decay: float = 0.5
    needs_projection: ClassVar[bool] = True

    def tensor_shapes(self) -> dict[str, tuple[int, int]]:
        """Return the shape of the embedding table, which has one row per hash bucket."""
        return {"ngram_embedding": (self.buckets, self.width)}

    def initial_tensors(self) -> Tensors:
        """Initialise the embeddings to zero, so that n-grams unseen in training contribute nothing."""
        return {"ngram_embedding": np.zeros((self.buckets, self.width))}

    def features(self, df: DataFrame) -> Column:
        """Build the n-gram hash buckets for each row's name and store type."""
        return F.expr(hashed_ngrams("name", "storetype", self.buckets))

    def compact_features(self, df: DataFrame) -> Column:
        """Pack the name and store type n-gram bags into a struct of two binary fields."""

        def pack_ngram_bags(names: pa.Array, types: pa.Array) -> pa.Array:
            bags = (
                ngram_buckets(texts, salt, self.buckets)
                for salt, texts in enumerate([names, types])
            )
            return pa.StructArray.from_arrays(
                [pack_lists(bag, self._bucket_type) for bag in bags], _TEXT_COLUMNS
            )

        text_cols = (
            F.expr(f"make_valid_utf8({remove_spaces(col_name)})")
            for col_name in _TEXT_COLUMNS
        )
        return F.arrow_udf(pack_ngram_bags, "struct<name: binary, storetype: binary>")(
            *text_cols
        )

    def encode(self, tensors: Tensors, features: pa.Array) -> np.ndarray:
        """Sum both bags, dividing each by the square root of its size so that a long name does not dominate."""
        *bags, type_indices = self._unpack(features)
        names, types = (
            sum_rows_by_index(tensors["ngram_embedding"], bag) / _sqrt_bag_sizes(bag)
            for bag in bags
        )
        return names + types.take(type_indices, axis=0)

    def gradients(
        self, features: pa.Array, encodings: np.ndarray, grad_encodings: np.ndarray
    ) -> RowGradients:
        """Compute the embedding gradient for the buckets used by the batch."""
        names, types, type_indices = self._unpack(features)
        grad_types = np.zeros((len(types), self.width))
        scatter_add_rows(grad_types, type_indices, grad_encodings)
        bags = pa.concat_arrays([names, types])
        ngrams = bags.flatten().to_numpy()
        grad_bags = np.vstack([grad_encodings, grad_types]) / _sqrt_bag_sizes(bags)
        active_buckets = slice(None)
        n_active = self.buckets
        if len(ngrams) < self.buckets:
            active_buckets, ngrams = np.unique(ngrams, return_inverse=True)
            n_active = len(active_buckets)
        gradient = np.zeros((n_active, self.width))
        scatter_add_rows(gradient, ngrams, grad_bags, list_sizes(bags))
        return {"ngram_embedding": (active_buckets, gradient)}

    @property
    def _bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1)

    def _packed(self, features: pa.Array) -> list[pa.Array]:
        if pa.types.is_struct(features.type):
            return features.flatten()
        bags = pack_lists(features.flatten(), self._bucket_type)
        return [bags.take(np.arange(offset, len(bags), 2)) for offset in (0, 1)]

    def _unpack(self, features: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return the name bags, the distinct store type bags, and each row's index into the latter."""
        names, types = self._packed(features)
        types = types.dictionary_encode()
        return (
            *(
                unpack_lists(bag, self._bucket_type)
                for bag in (names, types.dictionary)
            ),
            types.indices.to_numpy(),
        )


def _sqrt_bag_sizes(bags: pa.Array) -> np.ndarray:
    return np.sqrt(list_sizes(bags))[:, None]
