"""Build a minimal encoder directory for tests: a single embedding lookup in ONNX's protobuf wire format."""

from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, pre_tokenizers, processors

_FLOAT, _INT64 = 1, 7


def write_encoder(
    model_dir: Path, characters: str, width: int = 48
) -> dict[str, np.ndarray]:
    """Write the tokenizer, ONNX model and last-layer weights, and return each token's embedding."""
    tokens = ["[PAD]", "[UNK]", "[SEP]", *sorted(set(characters))]
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(len(tokens), width)).astype(np.float32) * 2

    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(tokens)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"[\s\S]"), "isolated")
    tokenizer.post_processor = processors.TemplateProcessing(
        "$A", "$A [SEP] $B:1", [("[SEP]", 2)]
    )
    model_dir.mkdir()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(_build_lookup_model(embeddings))
    np.savez(
        model_dir / "last_layer.npz",
        weight=rng.normal(size=(16, width)) / width,
        bias=np.zeros(16),
    )
    return dict(zip(tokens, embeddings))


def _build_lookup_model(embeddings: np.ndarray) -> bytes:
    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    dims = [(1, size) for size in embeddings.shape]
    initializer = _encode_message(
        *dims, (2, _FLOAT), (8, b"table"), (9, embeddings.tobytes())
    )
    node = _encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", _INT64)), (
        12,
        encode_value_info(b"states", _FLOAT),
    )
    graph = _encode_message((1, node), (2, b"lookup"), (5, initializer), *io_fields)
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
