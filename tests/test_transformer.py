"""Tests for attention encoder hidden states against a NumPy reference, under different padding settings."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelftag.models.attention_encoder import (
    build_attention_model,
    build_character_tokenizer,
)
from shelftag.plans.scoring import (
    embed_with_pretrained_encoder,
    encode_tokens_in_context,
)
from tests.comparison import assert_same_rows
from tests.warehouses import write_warehouse

VOCAB_TOKENS = ["茶", "[UNK]", "[CLS]", "[SEP]", "[PAD]", "店", "😀", "\n"]
RNG = np.random.default_rng(0)
EMBEDDINGS, PLACES, (QUERY, KEY, VALUE) = (
    RNG.normal(size=size) for size in ((8, 6), (20, 6), (3, 6, 6))
)
SHORT_PAIRS = {
    ("茶", "店"): ("茶", "店"),
    (" 茶 😀\n?", " "): ("茶😀\n?", ""),
    ("[PAD]", "[SEP]"): ("?????", "?????"),
}
LONG_PAIRS = {
    ("茶" * 7, "店" * 9): ("茶" * 6, "店" * 5),
    ("😀 " * 6, "店" * 6): ("😀" * 6, "店" * 5),
    ("茶", "店😀" * 50_000): ("茶", "店😀" * 5),
    ("茶" * 50_000, "店" * 50_000): ("茶" * 6, "店" * 5),
}


def reference_hidden_states(name, storetype):
    tokens = ["[CLS]", *name, "[SEP]", *storetype, "[SEP]"]
    inputs = (
        EMBEDDINGS[
            [VOCAB_TOKENS.index(token.replace("?", "[UNK]")) for token in tokens]
        ]
        + PLACES[: len(tokens)]
    )
    weights = np.exp((inputs @ QUERY.T) @ (inputs @ KEY.T).T / np.sqrt(6))
    return inputs + weights @ (inputs @ VALUE.T) / weights.sum(axis=1, keepdims=True)


def write_encoder(output_dir, padding_scale=1, side=None):
    tokenizer = Tokenizer.from_buffer(build_character_tokenizer(VOCAB_TOKENS))
    embeddings = EMBEDDINGS.copy()
    embeddings[VOCAB_TOKENS.index("[PAD]")] *= padding_scale
    if side:
        tokenizer.enable_padding(direction=side, pad_id=VOCAB_TOKENS.index("[PAD]"))
    output_dir.mkdir()
    tokenizer.save(str(output_dir / "tokenizer.json"))
    (output_dir / "model.onnx").write_bytes(
        build_attention_model(embeddings, PLACES, QUERY, KEY, VALUE)
    )
    return str(output_dir)


def stores(output_dir, pairs):
    rows = [
        ("1", name, None, storetype, None, None)
        for name, storetype in [*pairs, *pairs, ("", "店"), ("茶", None)]
    ]
    return write_warehouse(output_dir, {"candidate_stores": rows})


@pytest.mark.parametrize(
    "pairs, window, padding",
    [
        (SHORT_PAIRS | LONG_PAIRS, 14, {}),
        (SHORT_PAIRS, 20, {"padding_scale": 1_000}),
        (SHORT_PAIRS, 17, {"side": "left"}),
    ],
    ids=["cut", "more and louder padding", "padding on the left"],
)
def test_hidden_states_match_reference_regardless_of_padding(
    spark, tmp_path, pairs, window, padding
):
    source = stores(tmp_path / "source", pairs)
    encoder = write_encoder(tmp_path / "encoder", **padding)
    encode_tokens_in_context(
        spark, source, f"{tmp_path}/states", encoder=encoder, window=window
    )
    states_by_pair = {
        pair: reference_hidden_states(*tokenized) for pair, tokenized in pairs.items()
    }
    expected = [
        (*pair, len(hidden_states), hidden_states.ravel().tolist())
        for pair, hidden_states in states_by_pair.items()
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/states").collect(), expected)


def test_attention_encoder_works_as_frozen_backbone(spark, tmp_path):
    encoder = write_encoder(tmp_path / "encoder", padding_scale=1_000)
    np.savez(f"{encoder}/last_layer.npz", weight=np.eye(6), bias=np.zeros(6))
    rows = embed_with_pretrained_encoder(
        spark, stores(tmp_path / "source", SHORT_PAIRS), encoder=encoder
    ).collect()
    expected = [
        ("1", *pair, reference_hidden_states(*tokenized).mean(axis=0).tolist())
        for pair, tokenized in SHORT_PAIRS.items()
    ]
    assert_same_rows(rows, expected)
