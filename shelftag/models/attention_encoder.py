"""A small single-layer attention encoder, saved in the same file layout as a pretrained transformer.

It is built from a saved classifier, so jobs that use token hidden states and the cluster runtime can be tested
before a real model is available. A token's input is its token embedding plus its position embedding. Its hidden
state is that input plus the attention-weighted mean of the value vectors of all non-padding tokens.
"""

import numpy as np
from pyspark.sql import SparkSession

from shelftag.arrow import lists_to_matrix
from shelftag.functions.tokens import CLS, SEP, UNK, WINDOW_SIZE
from shelftag.models.classifier import Classifier
from shelftag.models.encoders import TokenWindow
from shelftag.models.transformer import MODEL_FILE, TOKENIZER_FILE
from shelftag.sources import files

# Projection weights are small, so without scaling the attention would be almost uniform.
GAIN = 4

# ONNX element type codes, IR version and opset version.
_ONNX_ELEMENT_TYPES = {"int64": 7, "float64": 11}
_FORMAT_VERSION, _OPERATOR_SET = 8, 13


def save_attention_encoder(
    spark: SparkSession, classifier: Classifier, output_dir: str
) -> None:
    """Write the encoder's tokenizer and model files to a new directory.

    For embedding dimension ``d``, the query, key and value matrices come from the first ``d`` columns of the
    first ``3 * d`` rows of the classifier's projection. The next row supplies the 14 position embeddings.
    """
    if not isinstance(classifier.encoder, TokenWindow):
        raise ValueError(
            "An attention encoder needs a classifier with token embeddings"
        )
    vocabulary = classifier.encoder.vocabulary
    projection = classifier.tensors["projection"]
    embeddings = lists_to_matrix(vocabulary["embedding"])
    dim = embeddings.shape[1]
    query, key, value = np.split(GAIN * projection[: 3 * dim, :dim], 3)
    model = build_attention_model(
        embeddings, projection[3 * dim].reshape(WINDOW_SIZE, dim), query, key, value
    )
    files.write_bytes_atomically(
        spark,
        f"{output_dir}/{TOKENIZER_FILE}",
        build_character_tokenizer(vocabulary["token"].to_pylist()),
    )
    files.write_bytes_atomically(spark, f"{output_dir}/{MODEL_FILE}", model)


def build_character_tokenizer(tokens: list[str]) -> bytes:
    """Serialize a tokenizer with one token per code point, excluding spaces. Ids are indices into ``tokens``."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers, processors

    token_to_id = {token: index for index, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordLevel(token_to_id, UNK))
    splits = [
        pre_tokenizers.Split(" ", "removed"),
        pre_tokenizers.Split(Regex(r"[\s\S]"), "isolated"),
    ]
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splits)
    single_template = f"{CLS} $A {SEP}"
    special_tokens = [(token, token_to_id[token]) for token in (CLS, SEP)]
    tokenizer.post_processor = processors.TemplateProcessing(
        single_template, f"{single_template} $B:1 {SEP}:1", special_tokens
    )
    return tokenizer.to_str().encode()


def build_attention_model(
    embeddings: np.ndarray,
    position_embeddings: np.ndarray,
    query: np.ndarray,
    key: np.ndarray,
    value: np.ndarray,
) -> bytes:
    """Serialize the attention layer as a float64 ONNX model. Position ids skip padding on either side."""
    initializers = {
        "embeddings": embeddings,
        "places": np.vstack(
            [np.zeros(position_embeddings.shape[1]), position_embeddings]
        ),
        "affinity": query.T @ key / np.sqrt(len(key)),
        "to_value": value.T,
        "token_axis": np.int64([1]),
    }
    nodes = [
        _encode_node("Gather", ["embeddings", "input_ids"], "tokens"),
        _encode_node("CumSum", ["attention_mask", "token_axis"], "place_numbers"),
        _encode_node("Gather", ["places", "place_numbers"], "positions"),
        _encode_node("Add", ["tokens", "positions"], "inputs"),
        _encode_node("MatMul", ["inputs", "affinity"], "queries"),
        _encode_node(
            "Einsum",
            ["queries", "inputs"],
            "logits",
            _encode_attribute("equation", "btw,bsw->bts"),
        ),
        _encode_node(
            "Cast",
            ["attention_mask"],
            "mask",
            _encode_attribute("to", _ONNX_ELEMENT_TYPES["float64"]),
        ),
        _encode_node("Log", ["mask"], "log_mask"),
        _encode_node("Unsqueeze", ["log_mask", "token_axis"], "penalty"),
        _encode_node("Add", ["logits", "penalty"], "masked"),
        _encode_node("Softmax", ["masked"], "weights"),
        _encode_node("MatMul", ["inputs", "to_value"], "values"),
        _encode_node("MatMul", ["weights", "values"], "context"),
        _encode_node("Add", ["inputs", "context"], "states"),
    ]
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "attention"),
        *((5, _encode_tensor(name, tensor)) for name, tensor in initializers.items()),
        *(
            (11, _encode_value_info(name, "int64"))
            for name in ("input_ids", "attention_mask")
        ),
        (12, _encode_value_info("states", "float64")),
    )
    return _encode_message(
        (1, _FORMAT_VERSION), (7, graph), (8, _encode_message((2, _OPERATOR_SET)))
    )


def _encode_node(
    op_type: str, inputs: list[str], output: str, *attributes: bytes
) -> bytes:
    return _encode_message(
        *((1, name) for name in inputs),
        (2, output),
        (4, op_type),
        *((5, attr) for attr in attributes),
    )


def _encode_attribute(name: str, value: int | str) -> bytes:
    field_number, attribute_type = (3, 2) if isinstance(value, int) else (4, 3)
    return _encode_message((1, name), (field_number, value), (20, attribute_type))


def _encode_tensor(name: str, tensor: np.ndarray) -> bytes:
    dims = ((1, dim) for dim in tensor.shape)
    return _encode_message(
        *dims,
        (2, _ONNX_ELEMENT_TYPES[tensor.dtype.name]),
        (8, name),
        (9, tensor.tobytes()),
    )


def _encode_value_info(name: str, element_type: str) -> bytes:
    return _encode_message(
        (1, name),
        (
            2,
            _encode_message(
                (1, _encode_message((1, _ONNX_ELEMENT_TYPES[element_type])))
            ),
        ),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a protobuf message from ``(field_number, value)`` pairs, numbered as in the ONNX schema."""

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return _encode_varint(field_number << 3) + _encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(payload))
            + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
