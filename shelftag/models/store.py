"""Saving and loading classifiers.

A classifier is stored as the table ``model_weights``, one matrix row per table row, plus ``token_vocab`` if it
uses token windows and ``model_labels`` if it has a custom label list. Each save adds a numbered version to
the model folder and loading uses the latest complete one, so a job that fails while saving leaves the
previous version loadable.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from shelftag.arrow import matrix_to_lists, list_sizes, lists_to_matrix
from shelftag.labels import KEYS
from shelftag.models.classifier import Classifier
from shelftag.models.encoders import NgramBag, TokenWindow
from shelftag.models.network import Tensors
from shelftag.models.pretrained import PretrainedEncoder, TokenEmbeddings
from shelftag.sizing import collect_if_small
from shelftag.sources import files
from shelftag.sources.warehouse import CATALOG_PREFIX, read_table

MAX_TENSOR_ROWS = 1 << 21

_VERSION_PATTERN = re.compile(r"version-(\d+)")


def save_classifier(spark: SparkSession, classifier: Classifier, folder: str) -> None:
    """Save a new version to a model folder. The weights are written last and act as the commit marker."""
    version_path = _version_path(
        folder, max(_list_versions(spark, folder), default=0) + 1
    )
    if isinstance(classifier.encoder, TokenWindow):
        _publish_table(
            spark, classifier.encoder.vocabulary, f"{version_path}/token_vocab.parquet"
        )
    if classifier.labels != KEYS:
        _publish_table(
            spark,
            pa.table({"labels": [classifier.labels]}),
            f"{version_path}/model_labels.parquet",
        )
    tensor_tables = [
        pa.table(
            {
                "tensor": pa.repeat(name, len(tensor)),
                "row_no": np.arange(len(tensor), dtype=np.int32),
                "vals": matrix_to_lists(tensor),
            }
        )
        for name, tensor in classifier.tensors.items()
    ]
    _publish_table(
        spark, pa.concat_tables(tensor_tables), f"{version_path}/model_weights.parquet"
    )


def load_classifier(
    spark: SparkSession,
    location: str,
    pretrained: PretrainedEncoder | str | None = None,
) -> Classifier:
    """Load a classifier from a model folder or from a warehouse that contains the model's tables.

    For a classifier fine-tuned on a pretrained encoder, pass that encoder or its location as ``pretrained``.
    """
    source = _latest_version_path(spark, location)
    tensors = _read_tensors(spark, source)
    labels = _read_labels(spark, source)
    if "ngram_embedding" in tensors:
        return Classifier(NgramBag(*tensors["ngram_embedding"].shape), tensors, labels)
    if "encoder_weight" not in tensors:
        return Classifier(
            TokenWindow.from_vocabulary(read_table(spark, source, "token_vocab")),
            tensors,
            labels,
        )
    if pretrained is None:
        raise ValueError(
            f"The model at {location} needs the encoder that it was tuned on"
        )
    if isinstance(pretrained, str):
        pretrained = load_pretrained_encoder(spark, pretrained)
    return Classifier(pretrained, tensors, labels)


def load_pretrained_encoder(spark: SparkSession, location: str) -> PretrainedEncoder:
    """Load an ONNX encoder folder, falling back to the text encoder of a saved token-window classifier.

    For a saved classifier, the token embeddings become the frozen layers and the projection becomes the final layer.
    """
    if not location.startswith(CATALOG_PREFIX) and files.exists(
        spark, f"{location}/model.onnx"
    ):
        return PretrainedEncoder.from_folder(spark, location)
    classifier = load_classifier(spark, location)
    if not isinstance(classifier.encoder, TokenWindow):
        raise ValueError(f"{location} holds neither an ONNX model nor token embeddings")
    tensors = classifier.tensors
    return PretrainedEncoder(
        TokenEmbeddings(classifier.encoder),
        tensors["projection"],
        tensors["projection_bias"],
    )


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/version-{version:06d}"


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, files.list_names(spark, folder))
    return sorted(int(match[1]) for match in matches if match)


def _latest_version_path(spark: SparkSession, location: str) -> str:
    versions = (
        [] if location.startswith(CATALOG_PREFIX) else _list_versions(spark, location)
    )
    paths = (_version_path(location, version) for version in reversed(versions))
    committed_paths = (
        path for path in paths if files.exists(spark, f"{path}/model_weights.parquet")
    )
    return next(committed_paths, location)


def _publish_table(spark: SparkSession, table: pa.Table, path: str) -> None:
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=["tensor"])
    files.write_bytes_atomically(spark, path, buffer.getvalue().to_pybytes())


def _read_labels(spark: SparkSession, source: str) -> tuple[str, ...]:
    path = f"{source}/model_labels.parquet"
    if source.startswith(CATALOG_PREFIX) or not files.exists(spark, path):
        return KEYS
    return tuple(spark.read.parquet(path).first().labels)


def _read_tensors(spark: SparkSession, source: str) -> Tensors:
    table = collect_if_small(
        read_table(spark, source, "model_weights"), MAX_TENSOR_ROWS
    )
    if table is None:
        raise ValueError(
            f"The model at {source} has more than {MAX_TENSOR_ROWS} tensor rows"
        )
    tensors = {}
    for name in table["tensor"].unique().to_pylist():
        rows = table.filter(pc.equal(table["tensor"], name)).sort_by("row_no")
        is_complete = np.array_equal(rows["row_no"].to_numpy(), np.arange(len(rows)))
        if not is_complete or len(np.unique(list_sizes(rows["vals"]))) != 1:
            raise ValueError(
                f"The tensor {name} has missing rows or rows of different lengths"
            )
        tensors[name] = lists_to_matrix(rows["vals"])
    return tensors
