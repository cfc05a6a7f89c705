"""Language identification with a string kernel.

Uses the blended-spectrum presence kernel: the number of distinct n-grams of one to four UTF-8 bytes
shared by two lowercased texts, divided by the geometric mean of their distinct n-gram counts. N-grams are
hashed into a fixed-size feature space. Each text is compared with only a few hundred *landmark* texts (the
Nystrom method) and classified by one-vs-rest kernel ridge regression.

Scores are ``presence @ landmarks.T @ coefficients``. The product of the last two factors is precomputed after
training, so scoring a batch of texts is a single matrix product. The model takes 1 MB per language.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftag.llm.arrays import (
    count_values,
    sizes_to_offsets,
    segment_ids,
    release_memory,
    starts_window,
    chunk_slices,
    disable_huge_pages,
)
from shelftag.llm.blocks import map_batches, share
from shelftag.llm.tables import stage
from shelftag.llm.texts import Texts

UNDETERMINED = "und"
# Maximum number of labelled rows used for training, divided equally among the languages.
SAMPLE_ROWS = 4096
LANDMARKS = 256
RIDGE = 0.01
MAX_LANGUAGES = 256
# Regression outputs sum to about 1 for text similar to the training data, and to about 0 for an unseen script.
FULL_SUPPORT = 0.5

# An odd multiplier for each n-gram length: the first four primes of the xxHash32 function.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_BATCH_BYTES = 1 << 17
_BATCH_ROWS = 128
_COLUMNS_AT_ONCE = 1 << 13
_SAMPLE_ROWS_PER_TASK = 512
# Texts longer than this have their n-grams hashed in chunks.
_POSITIONS_PER_BATCH = 1 << 20
LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained model: the languages in ascending order, and a weight per hashed n-gram and language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each text."""
        raw_scores = np.concatenate(
            [
                batch.times(self.weights.__getitem__)
                for batch in _presence_batches(texts)
            ]
        )
        clipped_scores = np.column_stack(
            [np.maximum(raw_scores, 0), np.zeros(len(raw_scores))]
        )
        has_letter = (
            pc.match_substring_regex(texts, LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_idx = np.where(
            has_letter,
            raw_scores.argmax(axis=1) if self.languages else 0,
            len(self.languages),
        )
        score = clipped_scores[np.arange(len(best_idx)), best_idx] / np.maximum(
            clipped_scores.sum(axis=1), FULL_SUPPORT
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])


def identify_languages(
    classifier: LanguageClassifier, documents: DataFrame
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full ``text``. Requires no shuffle.

    The score is the top regression output divided by the sum of all positive outputs. That sum is floored at
    :data:`FULL_SUPPORT`, so a text that resembles no trained language scores low. Ties go to the first
    language. Texts that are null or contain no letters get ``und`` with score 0, as does every text if the
    model has no languages. Existing ``lang_pred`` and ``score`` columns are overwritten. All rows and other
    columns are preserved, so empty input gives empty output.
    """
    get_classifier = share(documents.sparkSession, classifier)

    def predict(texts: pa.Array) -> pa.Array:
        disable_huge_pages()
        predictions = get_classifier().predict(texts)
        release_memory()
        return predictions

    # Marked nondeterministic so that Spark does not inline the UDF into a later filter and score each text twice.
    predict_udf = F.arrow_udf(
        predict, "lang_pred string, score double"
    ).asNondeterministic()
    predicted = documents.withColumn(
        "lang_pred", predict_udf(F.col("text").cast("string"))
    )
    return predicted.withColumns(
        {"lang_pred": F.col("lang_pred.lang_pred"), "score": F.col("lang_pred.score")}
    )


def train_language_classifier(
    labelled: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageClassifier:
    """Learn from the whole ``text`` and the ``lang`` of at most ``sample_rows`` distinct rows.

    Rows are drawn by the hash of their text, so the model does not depend on ids, order or partitioning.
    Rows without a language or without a letter teach nothing. Each language has at least one landmark.
    """
    valid_rows = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    valid_rows = valid_rows.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER)
    )
    lang_counts = dict(
        valid_rows.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"The column lang has more than {min(MAX_LANGUAGES, sample_rows)} values"
        )
    if not lang_counts:
        return LanguageClassifier((), np.zeros((_N_FEATURES, 0), np.float32))
    languages = tuple(sorted(lang_counts))
    sample = stage(
        _sample_per_language(valid_rows, lang_counts, sample_rows // len(lang_counts)),
        "language-sample",
    )
    basis = _Landmarks.of(
        sample.filter(F.col("rank") <= max(landmarks // len(lang_counts), 1))
    )
    coefficients = _fit_coefficients(
        sample, basis, languages, ridge, -(-sample_rows // _SAMPLE_ROWS_PER_TASK)
    )
    weights = [
        basis.columns(col_slice) @ coefficients
        for col_slice in _column_groups(_N_FEATURES)
    ]
    return LanguageClassifier(languages, np.concatenate(weights))


@dataclass(frozen=True)
class _Presence:
    """An L2-normalized presence matrix with one row per text and one column per hashed n-gram in the batch."""

    features: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Presence":
        max_ngram = len(_MULTIPLIERS)
        padded = texts.framed(b" ", b" " * (max_ngram - 1))
        quads = padded.octets().astype(np.uint32)[
            starts_window(padded.offsets, max_ngram)
        ]
        row_keys = segment_ids(texts.sizes + 1).view(np.uint32) << _FEATURE_BITS
        split_points = range(_POSITIONS_PER_BATCH, len(quads), _POSITIONS_PER_BATCH)
        keys = functools.reduce(
            np.union1d,
            map(
                _row_feature_keys,
                np.split(quads, split_points),
                np.split(row_keys, split_points),
            ),
        )
        row_ids = keys >> _FEATURE_BITS
        feature_ids = keys & _N_FEATURES - 1
        features, _ = count_values(feature_ids)
        feature_to_column = np.empty(_N_FEATURES, np.int32)
        feature_to_column[features] = np.arange(len(features))
        matrix = np.zeros((len(texts), len(features)), np.float32)
        matrix[row_ids, feature_to_column[feature_ids]] = (
            np.bincount(row_ids) ** -0.5
        )[row_ids]
        return cls(features, matrix)

    def times(self, get_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Multiply by a matrix with one row per n-gram, fetching only the required rows through ``get_rows``."""
        col_slices = _column_groups(len(self.features))
        return sum(
            self.matrix[:, col_slice] @ get_rows(self.features[col_slice])
            for col_slice in col_slices
        )


def _row_feature_keys(quads: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return distinct keys packing the row index (high bits) and n-gram hash (low bits).

    ``quads`` holds the four bytes starting at each position.
    """
    ngrams = (
        quads
        & (np.uint32(0xFFFFFFFF) >> np.arange(24, -1, -8, dtype=np.uint32))[:, None]
    )
    ngrams *= _MULTIPLIERS[:, None]
    return count_values((ngrams >> 32 - _FEATURE_BITS | rows).ravel())[0]


def _column_groups(n_columns: int) -> list[slice]:
    return [
        slice(start, start + _COLUMNS_AT_ONCE)
        for start in range(0, n_columns or 1, _COLUMNS_AT_ONCE)
    ]


def _presence_batches(texts: pa.Array) -> Iterator[_Presence]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in chunk_slices(
        sizes_to_offsets(np.maximum(sizes, _BATCH_BYTES // _BATCH_ROWS)), _BATCH_BYTES
    ):
        yield _Presence.of(Texts.of(pc.utf8_lower(texts[row_slice])))


@dataclass(frozen=True)
class _Landmarks:
    """Landmark texts, stored as one presence bit per n-gram and landmark, with their L2 normalization factors."""

    bits: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, landmark_rows: DataFrame) -> "_Landmarks":
        def to_bitmaps(rows: pa.RecordBatch) -> pa.Table:
            packed = []
            for batch in _presence_batches(rows["text"]):
                is_present = np.zeros((len(batch.matrix), _N_FEATURES), bool)
                is_present[:, batch.features] = batch.matrix > 0
                packed.extend(map(bytes, np.packbits(is_present, axis=1)))
            return pa.table({"bits": pa.array(packed, pa.binary())})

        bitmaps = sorted(
            bytes(row.bits)
            for row in map_batches(landmark_rows, to_bitmaps, "bits binary").collect()
        )
        by_landmark = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(
            len(bitmaps), -1
        )
        chunks = np.hsplit(by_landmark, _N_FEATURES // _COLUMNS_AT_ONCE)
        bits = np.concatenate(
            [np.packbits(np.unpackbits(chunk, axis=1).T, axis=1) for chunk in chunks]
        )
        return cls(
            bits, np.bitwise_count(by_landmark).sum(axis=1, dtype=np.float32) ** -0.5
        )

    def columns(self, features: np.ndarray | slice) -> np.ndarray:
        """Return the entries of the normalized landmark vectors for the given n-grams."""
        return (
            np.unpackbits(self.bits[features], axis=1, count=len(self.scales))
            * self.scales
        )

    def kernel(self) -> np.ndarray:
        """Return the pairwise kernel matrix of the landmarks."""
        active_features = np.flatnonzero(self.bits.any(axis=1))
        chunks = (
            self.columns(active_features[col_slice]).astype(np.float64)
            for col_slice in _column_groups(len(active_features))
        )
        return sum(chunk.T @ chunk for chunk in chunks)


def _sample_per_language(
    labelled: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per language, with a ``rank``. Only about twice that many are shuffled."""
    sample_key = F.pmod(F.xxhash64("text"), 1 << 52) / (1 << 52)
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    candidates = labelled.filter(sample_key * lang_count < 2 * quota + 32).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= quota)


def _fit_coefficients(
    sample: DataFrame,
    basis: _Landmarks,
    languages: tuple[str, ...],
    ridge: float,
    n_partitions: int,
) -> np.ndarray:
    """Fit one ridge coefficient per landmark and language, summing the normal equations across partitions."""
    get_basis = share(sample.sparkSession, basis)

    def compute_partial_sums(rows: pa.RecordBatch) -> pa.Table:
        kernel = np.concatenate(
            [
                batch.times(get_basis().columns)
                for batch in _presence_batches(rows["text"])
            ]
        )
        targets = np.eye(len(languages))[
            pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
        ]
        return pa.table({"sums": [(kernel.T @ np.hstack([kernel, targets])).ravel()]})

    partial_sums = map_batches(
        sample.repartition(n_partitions), compute_partial_sums, "sums array<double>"
    ).select(F.posexplode("sums"))
    sums = (
        partial_sums.groupBy("pos")
        .sum("col")
        .toArrow()
        .sort_by("pos")[1]
        .to_numpy()
        .reshape(len(basis.scales), -1)
    )
    gram_matrix, target_products = np.hsplit(sums, [len(basis.scales)])

    # The Nystrom features are the kernel values, whitened by the landmark kernel matrix.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel())
    is_significant = eigenvalues > 1e-4
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    normal_matrix = whitening.T @ gram_matrix @ whitening + ridge * np.eye(
        is_significant.sum()
    )
    return (
        whitening @ np.linalg.solve(normal_matrix, whitening.T @ target_products)
    ).astype(np.float32)
