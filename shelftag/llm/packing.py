"""Pack documents into training sequences with their lexical neighbours.

1. Each document is tokenized once. Each full window of a long document becomes its own sequence. The remaining tokens
   of every document are *unused* until they are assigned to a window.
2. The documents are partitioned into equal-sized shards by ascending length. Each shard stores a BM25
   inverted index, with document frequencies computed over the whole corpus.
3. In each round, about one shard's worth of the shortest unused documents become seeds: they leave the most space to
   fill and make the cheapest queries. All shards are searched for their top-ranked unused neighbours.
4. The seeds are processed in order. Each starts a window and greedily fills it with its best neighbours that are still
   unused. The last neighbour is split and its remainder stays unused, so only the final window has padding. A seed that
   runs out of candidates is deferred to the next round. If many are, that round uses fewer seeds with more candidates.

Indexes, candidate lists and remaining token counts stay in Spark, and every round is materialized to a table. Only a
round's queries are collected to the driver. The search is exact, so its cost is quadratic in the corpus size.
"""

import functools
import logging
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.wide import number_array
from shelftag.llm.arrays import (
    encode,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    release_memory,
    disable_huge_pages,
)
from shelftag.llm.blocks import (
    KEY_VALUE_SCHEMA,
    Blocks,
    GlobalHashCounts,
    add_partition_hash,
    map_groups,
    share,
)
from shelftag.llm.bm25 import Index, Postings
from shelftag.llm.neighbours import LEFT_TYPE, Neighbours, Seeds, ShardedIndex
from shelftag.llm.parcels import pack, message_schema, unpack_column
from shelftag.llm.tables import (
    select_id_and_text,
    setting,
    repartition_small_table,
    stage,
)
from shelftag.llm.texts import Texts
from shelftag.llm.tokenizing import Encoder, Speller, id_type, read_vocabulary

log = logging.getLogger(__name__)

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
SHARD_TOKENS = 1 << 22
# Shorter documents count as this many tokens for shard sizing, which bounds how many are ranked at a time.
MIN_TOKENS = 512

# Chunks are deduplicated before encoding within slices of about this many bytes of text.
_ENCODED_BYTES = 1 << 22
# Total neighbours fetched per round, across all seeds.
_NEIGHBOURS_PER_BATCH = 1 << 19
_MAX_SEED_SHARDS = 4_096
# Documents are ordered into log-scale length buckets, with this many buckets per doubling.
_LENGTH_STEPS = 8
# Each shard is a single row, so Parquet row groups and Arrow batches must be able to end after any row.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": 1}
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_INDEX_BATCH_BYTES = 1 << 20
# Up to this size, remaining token counts are broadcast for the join with the indexes. Above it, both are shuffled.
_MAX_BROADCAST_BYTES = 32 << 20

# A claim assigns a document piece to a window. ``left`` is the document's remaining token count before the claim.
_CLAIM_DTYPE = np.dtype("i8, i8, i4, i4, i4, f4")
_CLAIM_DTYPE.names = "key", "sequence_id", "offset", "length", "left", "relevance"
_CLAIMS_SCHEMA = message_schema("claims")
# Per shard: each document's total and remaining token counts, and the shard capacity taken up by unused documents.
_SHARD_STATE_SCHEMA = "shard bigint, sizes binary, left binary, unused_room bigint"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "relevance double, ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack every row's token IDs, followed by ``end_id``, into sequences of ``sequence_tokens``; the last may be short.

    ``tokenizer_file`` is the path to a byte-level BPE tokenizer in JSON format on the driver.
    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (increasing, with gaps, in the order windows were filled), ``offset`` (contiguous from 0),
    ``relevance`` (BM25 score against the seed; 0 for the seed itself) and ``ids`` (little-endian unsigned 32-bit
    integers). The result does not depend on the order or partitioning of the input.

    A null text is treated as empty and yields only ``end_id``. A very long text is tokenized and indexed in full by one
    task. Ties between neighbours are broken deterministically using row hashes. Every row is packed, even if its
    ID is null or duplicated. Empty input gives an empty result, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    vocabulary = read_vocabulary(tokenizer_json)
    if sequence_tokens < 1 or not 0 <= end_id < len(vocabulary):
        raise ValueError(
            "A sequence has at least one token, and the end id must be in the vocabulary"
        )
    get_decoder = share(documents.sparkSession, Speller.of(vocabulary))
    dtype = np.dtype(id_type(len(vocabulary)))
    with setting(documents.sparkSession, _BATCH_BYTES, _ENCODED_BYTES):
        tokenized = stage(
            _tokenize_documents(
                repartition_small_table(select_id_and_text(documents)),
                tokenizer_json,
                vocabulary,
                end_id,
            ),
            "token-ids",
        )
    n_documents, n_tokens = tokenized.agg(F.count("*"), F.sum("n_tokens")).first()
    if not n_documents:
        return documents.sparkSession.createDataFrame([], _PIECES_SCHEMA)
    shards = _shard_by_length(tokenized, shard_tokens)
    doc_freqs = GlobalHashCounts(shards.route)

    def emit_doc_freqs(shard_id: int, rows: pa.Table) -> pa.Table:
        postings = Postings.of(get_decoder().words(Texts.of(rows["ids"])))
        return doc_freqs.report(shard_id, postings.hashes, np.diff(postings.offsets))

    def build_index(shard_id: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        ids = Texts.of(_sort_rows(rows)["ids"])
        sizes = ids.sizes // dtype.itemsize
        postings = Postings.of(get_decoder().words(ids))
        index = Index.of(
            postings,
            doc_freqs.read(responses, postings.hashes),
            n_documents,
            sizes / (n_tokens / n_documents),
        )
        return pa.table(
            {
                **_build_shard_state(shard_id, sizes, sizes % sequence_tokens),
                "index": [index.to_bytes()],
            }
        )

    indexes = shards.receive(
        doc_freqs.total(shards.apply(emit_doc_freqs, KEY_VALUE_SCHEMA)),
        build_index,
        f"{_SHARD_STATE_SCHEMA}, index binary",
    )
    indexes = stage(indexes, "indexes", **_LARGE_ROW_WRITE_OPTIONS)
    sharded_index = ShardedIndex(
        shards.count, indexes.selectExpr("max(length(sizes)) DIV 8").first()[0]
    )

    def split_documents(shard_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        return _build_pieces(
            shard_id,
            _sort_rows(rows),
            unpack_column(messages, "claims", _CLAIM_DTYPE),
            sharded_index,
            dtype,
            sequence_tokens,
        )

    with setting(documents.sparkSession, _BATCH_BYTES, _INDEX_BATCH_BYTES):
        claims_by_round = list(
            _run_packing_rounds(indexes, sharded_index, sequence_tokens, shard_tokens)
        )
    empty_claims = indexes.selectExpr("shard AS target", "X'' AS claims")
    return shards.receive(
        functools.reduce(DataFrame.union, claims_by_round, empty_claims),
        split_documents,
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with the concatenated ``ids`` of its pieces and their start ``offsets``."""
    ordered = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return ordered.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _tokenize_documents(
    documents: DataFrame, tokenizer_json: str, vocabulary: list[bytes], end_id: int
) -> DataFrame:
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, vocabulary)
    )
    eos_token = id_type(len(vocabulary))(end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disable_huge_pages()
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(*tokenizer.value)
            row_offset = 0
            for texts in Texts.of(batch["text"]).slices(_ENCODED_BYTES):
                ids = encoder.encode(texts).framed(b"", eos_token.tobytes())
                columns = [
                    batch["doc_id"].slice(row_offset, len(ids)),
                    ids.to_arrow(),
                    ids.sizes // eos_token.itemsize,
                ]
                yield pa.record_batch(columns, ["doc_id", "ids", "n_tokens"])
                row_offset += len(ids)
            release_memory()

    return documents.mapInArrow(tokenize, "doc_id bigint, ids binary, n_tokens bigint")


def _sort_rows(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("ids", "ascending")])


def _shard_by_length(tokenized: DataFrame, shard_tokens: int) -> Blocks:
    """Range-partition documents into shards by ascending length. Only each length bucket's total size is collected.

    Buckets are contiguous, and a document's hash (``lot``) positions it in its bucket, so a length may span many shards.
    """
    weight = F.greatest("n_tokens", F.lit(MIN_TOKENS))
    length_bucket = F.floor(F.log2("n_tokens") * _LENGTH_STEPS)
    hashed, total_weight = add_partition_hash(tokenized, weight, shard_tokens)
    n_shards = -(-total_weight // shard_tokens)
    widths = (
        np.bincount(
            *tokenized.groupBy(length_bucket).agg(F.sum(weight)).toArrow().columns
        )
        * n_shards
        / total_weight
    )
    start, width = (
        F.expr(number_array(values))[length_bucket]
        for values in (widths.cumsum() - widths, widths)
    )
    shard_id = F.least(
        F.floor(start + width * F.pmod("lot", F.lit(1 << 40)) / (1 << 40)),
        F.lit(n_shards - 1),
    )
    return Blocks(hashed.select("doc_id", "ids", shard_id.alias("block")), n_shards)


def _build_shard_state(
    shard_id: int, sizes: np.ndarray, remaining: np.ndarray
) -> dict[str, list]:
    unused_weight = int(sizes[remaining > 0].clip(min=MIN_TOKENS).sum())
    return {
        "shard": [shard_id],
        "sizes": [sizes.tobytes()],
        "left": [LEFT_TYPE(remaining).tobytes()],
        "unused_room": [unused_weight],
    }


def _run_packing_rounds(
    indexes: DataFrame, sharded_index: ShardedIndex, capacity: int, seed_budget: int
) -> Iterator[DataFrame]:
    """Fill windows until no document is unused, and yield each round's ``claims`` by ``target`` shard."""
    state = indexes.drop("index").filter("unused_room > 0")
    round_no = 0
    prev_seed_keys = np.zeros(0, np.int64)
    max_seeds = _NEIGHBOURS_PER_BATCH
    can_broadcast = (
        sharded_index.n_shards * sharded_index.stride * np.dtype(LEFT_TYPE).itemsize
        <= _MAX_BROADCAST_BYTES
    )
    while (
        candidate_shards := state.select("shard", "unused_room")
        .orderBy("shard")
        .take(_MAX_SEED_SHARDS)
    ):
        shard_ids, unused_weights = zip(*candidate_shards)
        last_seed_shard = shard_ids[
            np.searchsorted(np.cumsum(unused_weights)[:-1], 0.75 * seed_budget)
        ]
        remaining = state.select("shard", "left").hint(
            "broadcast" if can_broadcast else "shuffle_hash"
        )
        shards = (
            indexes.select("shard", "index")
            .filter(f"shard >= {shard_ids[0]}")
            .join(remaining, "shard")
        )
        seeds = sharded_index.unused(shards.filter(f"shard <= {last_seed_shard}"))
        n_deferred = np.isin(prev_seed_keys, seeds.keys).sum()
        max_seeds = (
            max(len(prev_seed_keys) // 4, 1)
            if 2 * n_deferred > len(prev_seed_keys)
            else 2 * max_seeds
        )
        seeds = seeds.first(max_seeds)
        log.info(
            "Round %d has %d seeds; %d of the last one's had to wait",
            round_no,
            len(seeds.keys),
            n_deferred,
        )
        updated_state = _run_packing_round(
            shards,
            state,
            sharded_index,
            seeds,
            capacity,
            (sharded_index.n_shards + round_no) << 32,
        )
        yield updated_state.selectExpr("shard AS target", "claims")
        state = updated_state.drop("claims").filter("unused_room > 0")
        round_no = round_no + 1
        prev_seed_keys = seeds.keys


def _run_packing_round(
    shards: DataFrame,
    state: DataFrame,
    sharded_index: ShardedIndex,
    seeds: Seeds,
    capacity: int,
    first_sequence_id: int,
) -> DataFrame:
    """Return each shard's updated state and new ``claims``, materialized so they no longer depend on the seeds."""
    seed_keys, seed_remaining = seeds.keys, seeds.left
    # A single seed gets enough candidates that it cannot run out, which guarantees termination.
    top_k = max(max(_NEIGHBOURS_PER_BATCH, capacity) // len(seed_keys), 2)

    def assign_windows(_: int, candidate_lists: pa.Table) -> pa.Table:
        neighbours = sharded_index.neighbours(candidate_lists, seed_keys)
        claims = np.array(
            list(_fill_windows(seed_keys, seed_remaining, neighbours, capacity)),
            _CLAIM_DTYPE,
        )
        claims["sequence_id"] += first_sequence_id
        return pack(0, claims["key"] // sharded_index.stride, claims=claims)

    def apply_claims(shard_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        claims = unpack_column(messages, "claims", _CLAIM_DTYPE)
        remaining = unpack_column(rows, "left", LEFT_TYPE).copy()
        np.subtract.at(
            remaining, claims["key"] % sharded_index.stride, claims["length"]
        )
        return pa.table(
            {
                **_build_shard_state(
                    shard_id, unpack_column(rows, "sizes", np.int64), remaining
                ),
                "claims": [claims.tobytes()],
            }
        )

    with ExitStack() as stack:
        candidate_lists = sharded_index.search(
            shards,
            seeds,
            min(top_k, sharded_index.n_shards * sharded_index.stride + 1),
            stack,
        )
        claims = map_groups(candidate_lists, "task", assign_windows, _CLAIMS_SCHEMA)
        state_by_shard = Blocks(
            state.withColumnRenamed("shard", "block"), sharded_index.n_shards
        )
        return stage(
            state_by_shard.receive(
                claims, apply_claims, f"{_SHARD_STATE_SCHEMA}, claims binary"
            ),
            "round",
        )


def _fill_windows(
    seed_keys: np.ndarray,
    seed_remaining: np.ndarray,
    neighbours: Neighbours,
    capacity: int,
) -> Iterator[tuple]:
    """Greedily fill one window per seed, in order, and yield the claims. A window's ID is its seed's index."""
    codes, keys = encode(np.concatenate([seed_keys, neighbours.keys.ravel()]))
    initial_remaining = np.zeros(len(keys), np.int64)
    initial_remaining[codes] = np.concatenate([seed_remaining, neighbours.left.ravel()])
    remaining = initial_remaining.tolist()
    keys = keys.to_numpy()
    for seed, candidates in enumerate(
        codes[len(seed_keys) :].reshape(neighbours.keys.shape)
    ):
        if not remaining[seed]:
            continue
        window = [(seed, 0, remaining[seed], 0.0)]
        filled = remaining[seed]
        for candidate, score in zip(candidates, neighbours.scores[seed]):
            if remaining[candidate] and candidate != seed:
                window.append(
                    (
                        candidate,
                        filled,
                        min(remaining[candidate], capacity - filled),
                        score,
                    )
                )
                filled += remaining[candidate]
            if filled >= capacity:
                break
        is_exhaustive = neighbours.keys[seed, -1] < 0
        if filled >= capacity or is_exhaustive:
            for document, offset, length, score in window:
                yield keys[document], seed, offset, length, remaining[document], score
                remaining[document] -= length


def _build_pieces(
    shard_id: int,
    documents: pa.Table,
    claims: np.ndarray,
    sharded_index: ShardedIndex,
    dtype: np.dtype,
    capacity: int,
) -> pa.Table:
    """Split a shard's documents into pieces: the full windows first, followed by the claimed pieces."""
    texts = Texts.of(documents["ids"])
    ids = texts.data.view(dtype)
    sizes = texts.sizes // dtype.itemsize
    full_window_rows = segment_ids(sizes // capacity)
    claimed_rows = claims["key"] % sharded_index.stride
    rows = np.append(full_window_rows, claimed_rows)
    zeros = np.zeros(len(full_window_rows), np.int64)
    starts = np.append(
        capacity * concat_ranges(np.zeros_like(sizes), sizes // capacity),
        sizes[claimed_rows] - claims["left"],
    )
    lengths = np.append(zeros + capacity, claims["length"])
    buffer_starts = sizes_to_offsets(sizes)[rows] + starts
    packed = np.concatenate(
        [ids[start:end] for start, end in zip(buffer_starts, buffer_starts + lengths)],
        dtype="<u4",
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": sizes[rows],
            "sequence_id": np.append(
                (shard_id << 32) + np.arange(len(full_window_rows)),
                claims["sequence_id"],
            ),
            "offset": np.append(zeros, claims["offset"]),
            "relevance": np.append(zeros, claims["relevance"]),
            "ids": Texts(
                packed.view(np.uint8), 4 * sizes_to_offsets(lengths)
            ).to_arrow(),
        }
    )
