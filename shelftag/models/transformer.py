"""Inference with a pretrained transformer from ONNX and tokenizer files, giving per-token hidden states for text pairs."""

import functools
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftag.functions.tokens import PAD, WINDOW_SIZE
from shelftag.models.classifier import apply_in_blocks

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
# Maximum size of a file that is broadcast to the executors.
MAX_ENCODER_BYTES = 1 << 30
# The transformer's input. The texts are left raw because it has its own tokenizer.
TEXT_PAIR_EXPR = "array(coalesce(name, ''), coalesce(storetype, ''))"

# Maps each supported model input to the tokenizer encoding field that supplies it.
_INPUT_TO_ENCODING_FIELD = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


@dataclass(frozen=True, eq=False)
class Transformer:
    """An ONNX model whose first output has a hidden state for each of ``n_tokens`` tokens, and its tokenizer.

    Pairs that are too long are truncated from the end of the longer text, or of the store type on a tie.
    """

    model: Broadcast
    tokenizer_json: Broadcast
    n_tokens: int

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, n_tokens: int = WINDOW_SIZE
    ) -> "Transformer":
        """Load :data:`MODEL_FILE` and :data:`TOKENIZER_FILE`, and broadcast them to the executors."""
        contents = (
            read_encoder_file(spark, f"{folder}/{name}")
            for name in (MODEL_FILE, TOKENIZER_FILE)
        )
        return cls(*map(spark.sparkContext.broadcast, contents), n_tokens)

    def open(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Start a single-threaded session and return a function that maps text pairs to hidden states and attention masks."""
        import onnxruntime

        tokenise = self._open_tokenizer()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.model.value, options)

        def run_inference(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            encodings = list(
                itertools.starmap(functools.cache(tokenise), texts.to_pylist())
            )
            inputs = {
                name: np.int64([getattr(encoding, field) for encoding in encodings])
                for name, field in _INPUT_TO_ENCODING_FIELD.items()
            }
            states = session.run(
                None, {node.name: inputs[node.name] for node in session.get_inputs()}
            )[0]
            return states, inputs["attention_mask"]

        return run_inference

    def _open_tokenizer(self) -> Callable:
        from tokenizers import Tokenizer

        raw_tokenizer, padded_tokenizer = (
            Tokenizer.from_str(self.tokenizer_json.value.decode()) for _ in range(2)
        )
        raw_tokenizer.no_truncation()
        raw_tokenizer.no_padding()
        padding = padded_tokenizer.padding or {
            "pad_id": padded_tokenizer.token_to_id(PAD) or 0
        }
        padded_tokenizer.enable_padding(
            **padding | {"length": self.n_tokens, "pad_to_multiple_of": None}
        )
        padded_tokenizer.enable_truncation(self.n_tokens)
        token_budget = self.n_tokens - padded_tokenizer.num_special_tokens_to_add(True)

        def tokenise(*texts: str):
            # Truncate manually: with an odd budget, the tokenizer would give the extra token to the originally longer text.
            name_offsets, storetype_offsets = pair_offsets = [
                raw_tokenizer.encode(text, add_special_tokens=False).offsets
                for text in texts
            ]
            max_lengths = max(
                token_budget - token_budget // 2, token_budget - len(storetype_offsets)
            ), max(token_budget // 2, token_budget - len(name_offsets))
            ends = (
                offsets[n - 1][1] if 0 < n < len(offsets) else None
                for offsets, n in zip(pair_offsets, max_lengths)
            )
            return padded_tokenizer.encode(
                *(text[:end] for text, end in zip(texts, ends))
            )

        return tokenise


def with_token_states(df: DataFrame, transformer: Transformer) -> DataFrame:
    """Add ``n_tokens``, the number of non-padding tokens in each text pair, and ``states``, their flattened hidden states."""

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run_inference = transformer.open()
        for texts in batches:
            states_with_mask = apply_in_blocks(
                lambda block: np.dstack(run_inference(block)), texts
            )
            states = states_with_mask[:, :, :-1]
            attention_mask = states_with_mask[:, :, -1] == 1
            n_tokens = attention_mask.sum(axis=1, dtype=np.int32)
            state_lists = pa.ListArray.from_arrays(
                np.r_[0, n_tokens.cumsum()] * states.shape[2],
                states[attention_mask].ravel(),
            )
            yield pa.StructArray.from_arrays(
                [n_tokens, state_lists], ["n_tokens", "states"]
            )

    encode_udf = F.arrow_udf(encode_texts, "n_tokens int, states array<double>")
    encoded_df = df.withColumn("_encoded", encode_udf(F.expr(TEXT_PAIR_EXPR)))
    return encoded_df.select(*df.columns, "_encoded.*")


def read_encoder_file(spark: SparkSession, path: str) -> bytes:
    """Read a binary file, raising ``ValueError`` if it is empty or larger than :data:`MAX_ENCODER_BYTES`."""
    file_df = spark.read.format("binaryFile").load(path)
    row = file_df.filter(F.col("length") <= MAX_ENCODER_BYTES).select("content").first()
    if row is None:
        raise ValueError(f"{path} is empty or larger than {MAX_ENCODER_BYTES} bytes")
    return bytes(row.content)
