"""Partition documents into blocks of a few megabytes and compute corpus-wide aggregates for each block's keys.

Several operators need a corpus-wide statistic for every word or window of every text. One Spark row per
occurrence would make shuffles many times larger than the corpus. Instead, each block pre-aggregates its keys
and sends them as *messages*: one row per target, with each column packed into a binary value. Spark groups
the messages by target. As with a partial aggregation, even a hot key arrives only once per block.
With very many blocks, messages are shuffled in two stages; see :class:`Route`.

Block assignment depends only on the table's content, so a retried task sends the same messages.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelftag.llm.arrays import (
    count_values,
    lookup_values,
    reduce_by_key,
    release_memory,
    run_offsets,
    disable_huge_pages,
)
from shelftag.llm.parcels import (
    bundle_messages,
    pack,
    message_schema,
    messages_per_bundle,
    record_sources,
    unbundle_messages,
    unpack_column,
)
from shelftag.llm.settings import MAX_DIRECT_PARTITIONS_SETTING
from shelftag.llm.tables import select_id_and_text, stage
from shelftag.llm.texts import Texts
from shelftag.sizing import task_count

BLOCK_BYTES = 6 << 20
# Blocks are made smaller to use all cores, but not below this size.
MIN_BLOCK_BYTES = 1 << 19
# Duplicates of a row are salted only if they would exceed this fraction of a block.
MAX_DUPLICATE_SHARE = 0.25
# Up to this many targets, a block's messages are large enough to shuffle as individual rows.
MAX_DIRECT_PARTITIONS = 1 << 15
# Sentinel for a null id on executors. No id is greater.
NULL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``block`` id in ``[0, count)``. All passes within a query reuse the same shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition ``doc_id`` and ``text`` into evenly sized blocks, regardless of source or duplicates."""
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
        hashed_df, total_bytes = add_partition_hash(
            select_id_and_text(documents_df), row_bytes, block_bytes
        )
        parallelism = min(
            task_count(hashed_df.sparkSession), math.ceil(total_bytes / MIN_BLOCK_BYTES)
        )
        num_blocks = max(math.ceil(total_bytes / block_bytes), parallelism, 1)
        return cls(
            hashed_df.select(
                "doc_id", "text", F.pmod("lot", F.lit(num_blocks)).alias("block")
            ),
            num_blocks,
        )

    @property
    def route(self) -> "Route":
        """A route with as many target buckets as there are blocks."""
        return Route.to(self.rows.sparkSession, self.count)

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(block_id, rows)`` for each block."""
        return map_groups(self.rows, "block", func, schema)

    def receive(
        self,
        messages_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the messages that target it and call ``func(block_id, rows, messages)``."""
        return _map_cogroups(
            _group_by_key(self.rows, "block"),
            _group_by_key(messages_df, "target"),
            func,
            schema,
        )


def add_partition_hash(
    df: DataFrame, weight: Column, block_weight: int
) -> tuple[DataFrame, int]:
    """Add an evenly distributed partition hash column, ``lot``, and return the DataFrame and its total ``weight``.

    Identical rows get the same hash, unless some row's duplicates would skew a block. In that case all rows are
    salted first.
    """
    counts_df = df.groupBy("doc_id", weight.alias("weight")).count()
    total_weight, max_duplicate_weight = counts_df.selectExpr(
        "sum(count * weight)", "max((count - 1) * weight)"
    ).first()
    hash_input_df = (
        _salt_duplicates(df)
        if (max_duplicate_weight or 0) > MAX_DUPLICATE_SHARE * block_weight
        else df
    )
    return (
        hash_input_df.select(
            *df.columns, F.xxhash64(*hash_input_df.columns).alias("lot")
        ),
        total_weight or 0,
    )


def _salt_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``repeat`` salt column that makes duplicate rows distinct.

    A window function would send all duplicates of a row through one task. Instead, they are counted and then
    regenerated in about ``sqrt(count)`` chunks of ``sqrt(count)`` rows each.
    """
    counts_df = stage(df.groupBy(df.columns).count(), "counted-rows")
    max_salt = F.col("count") - 1
    chunk_size = F.ceil(F.sqrt("count"))
    chunks_df = counts_df.filter("count > 1").withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_salt, chunk_size))
    )
    chunks_df = chunks_df.repartition(task_count(df.sparkSession), *chunks_df.columns)
    salts = F.sequence("first", F.least(F.col("first") + chunk_size - 1, max_salt))
    duplicates_df = chunks_df.select(*df.columns, F.explode(salts).alias("repeat"))
    return duplicates_df.union(counts_df.select(*df.columns, F.lit(0)))


def share[T](
    spark: SparkSession, model: T, exit_stack: ExitStack | None = None
) -> Callable[[], T]:
    """Broadcast a dataclass instance of bounded size and return a function that rebuilds it on executors.

    Only the fields are broadcast. The class is pickled with the job, so executors do not need this package.
    The broadcast uses disk on every node until ``exit_stack``, if given, closes. No job may use it after that.
    """
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    if exit_stack is not None:
        exit_stack.callback(broadcast_fields.destroy)
    return lambda: model_cls(**broadcast_fields.value)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        disable_huge_pages()
        for batch in batches:
            yield from func(batch).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``key`` and call ``func(key_value, rows)`` for each group. The caller must bound the group size."""

    def process_group(key_values: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        disable_huge_pages()
        return func(key_values[0].as_py(), group)

    return _group_by_key(df, key).applyInArrow(process_group, schema)


def _map_cogroups(
    left: GroupedData, right: GroupedData, func: Callable, schema: str
) -> DataFrame:
    def process_cogroup(
        key_values: tuple[pa.Scalar, ...], left_rows: pa.Table, right_rows: pa.Table
    ) -> pa.Table:
        disable_huge_pages()
        return func(key_values[0].as_py(), left_rows, right_rows)

    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def _group_by_key(df: DataFrame, key: str) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when one side of a cogroup is derived from the other.
    return df.select([F.col(name).alias(name) for name in df.columns]).groupBy(
        F.col(key)
    )


def get_doc_ids(table: pa.Table) -> np.ndarray:
    """Return the ``doc_id`` column with nulls replaced by :data:`NULL_ID`."""
    return table["doc_id"].fill_null(NULL_ID).to_numpy()


@dataclass(frozen=True)
class Route:
    """Shuffle strategy for sending messages to ``places`` target partitions and back.

    A direct shuffle between n partitions produces up to n ** 2 rows, which degrade to one record each as n grows.
    For large n, messages are therefore bundled and sent through intermediate *relay* partitions. Sources are split
    into groups of ``width``, about sqrt(n), and each group has that many relays. Each relay serves every
    ``width``-th target, so it handles about as much data as one source sends. This produces 2 * n ** 1.5 rows at
    the cost of a second shuffle. With either strategy, a target receives the same records from the same sources.
    """

    places: int
    # Number of relays per source group; 0 for a direct shuffle.
    width: int = 0

    @classmethod
    def to(cls, spark: SparkSession, num_partitions: int) -> "Route":
        """Return a direct route, or a two-stage route above the :data:`MAX_DIRECT_PARTITIONS_SETTING` limit."""
        is_direct = num_partitions <= int(
            spark.conf.get(MAX_DIRECT_PARTITIONS_SETTING, str(MAX_DIRECT_PARTITIONS))
        )
        return cls(
            num_partitions, 0 if is_direct else math.ceil(math.sqrt(num_partitions))
        )

    def pack(
        self, source: int, targets: np.ndarray, **columns: np.ndarray | Texts
    ) -> pa.Table:
        """Pack a source's records into rows for :meth:`deliver`."""
        messages = pack(source, targets, **columns)
        if not self.width:
            return messages
        relay_ids = (
            source - source % self.width + messages["target"].to_numpy() % self.width
        )
        return bundle_messages(source, relay_ids, messages, "target")

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Return the packed rows keyed by their final ``target``, forwarding them through relays if needed."""

        def forward(relay_id: int, bundles: pa.Table) -> pa.Table:
            messages = unbundle_messages(bundles, "target")
            sources = np.repeat(
                bundles["source"].to_numpy(), messages_per_bundle(bundles)
            )
            return bundle_messages(
                relay_id,
                messages["target"].to_numpy(),
                messages.append_column("source", [sources]),
                "source",
            )

        return (
            map_groups(packed_df, "target", forward, packed_df.schema.simpleString())
            if self.width
            else packed_df
        )


KEY_VALUE_SCHEMA = message_schema("keys", "numbers")


@dataclass(frozen=True)
class GlobalHashCounts:
    """Counts the occurrences of each hash across the corpus.

    A hash is identified by its bucket and its low 32 bits. With one bucket per block, fewer than one in a
    thousand hashes collide at any corpus size. Counts are never underestimated and all blocks see the same
    count, which is sufficient for a filter with no false negatives.
    """

    route: Route

    def report(
        self, block_id: int, hashes: np.ndarray, weights: np.ndarray | None = None
    ) -> pa.Table:
        """Return a block's partial counts as :data:`KEY_VALUE_SCHEMA` messages. ``weights`` defaults to 1 per hash."""
        keys = self._keys(hashes)
        keys, counts = (
            count_values(keys)
            if weights is None
            else reduce_by_key(keys, weights, np.add)
        )
        return self.route.pack(
            block_id, keys >> 32, keys=keys.astype(np.uint32), numbers=counts
        )

    def total(self, partials_df: DataFrame) -> DataFrame:
        """Sum the partial counts and reply to each block with the totals for its hashes that occur more than once."""
        return _reduce_and_reply(
            self.route, partials_df, np.uint32, np.add, lambda total: total > 1
        )

    def read(self, responses: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide counts of hashes that the block reported."""
        buckets = record_sources(responses, "keys", np.uint32).astype(np.uint64)
        duplicate_keys = buckets << 32 | unpack_column(responses, "keys", np.uint32)
        return lookup_values(
            self._keys(hashes),
            duplicate_keys,
            unpack_column(responses, "numbers", np.int64),
            1,
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hash_to_bucket(hashes, self.route.places) << 32 | hashes & 0xFFFFFFFF


@dataclass(frozen=True)
class MinDocIds:
    """Finds the minimum ``doc_id`` for each 64-bit hash across the corpus."""

    route: Route

    def report(
        self, block_id: int, hashes: np.ndarray, doc_ids: np.ndarray
    ) -> pa.Table:
        """Return a block's minimum id per hash as :data:`KEY_VALUE_SCHEMA` messages."""
        keys, min_ids = reduce_by_key(hashes, doc_ids, np.minimum)
        return self.route.pack(
            block_id,
            hash_to_bucket(keys, self.route.places),
            keys=keys,
            numbers=min_ids,
        )

    def total(self, partials_df: DataFrame) -> DataFrame:
        """Merge the per-block minimums and reply to each block with the global minimum id for each of its hashes."""
        return _reduce_and_reply(
            self.route,
            partials_df,
            np.uint64,
            np.minimum,
            lambda min_id: min_id < NULL_ID,
        )

    @staticmethod
    def read(responses: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Look up the minimum id for each hash, or :data:`NULL_ID` if the block did not report it."""
        return lookup_values(
            hashes,
            unpack_column(responses, "keys", np.uint64),
            unpack_column(responses, "numbers", np.int64),
            NULL_ID,
        )


@dataclass(frozen=True)
class DistributedLookup:
    """Looks up each block's 64-bit hashes in a key-value table of any size."""

    route: Route

    REQUESTS = message_schema("keys")

    def request(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Return a block's distinct hashes as :attr:`REQUESTS` messages."""
        keys, _ = count_values(hashes)
        return self.route.pack(
            block_id, hash_to_bucket(keys, self.route.places), keys=keys
        )

    def answer(self, requests_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Return messages with the ``value`` in ``lookup_df`` for each requested ``key``, or 0 if it is missing."""

        def lookup_bucket(bucket: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
            keys = unpack_column(messages, "keys", np.int64)
            values = lookup_values(
                keys, rows["key"].to_numpy(), rows["value"].to_numpy(), 0.0
            )
            return self.route.pack(
                bucket,
                record_sources(messages, "keys", np.int64),
                keys=keys,
                numbers=values,
            )

        bucket = F.shiftright(F.shiftrightunsigned("key", 32) * self.route.places, 32)
        bucketed_df = lookup_df.select(
            "key", F.col("value").cast("double"), bucket.alias("bucket")
        )
        grouped_requests = _group_by_key(self.route.deliver(requests_df), "target")
        return self.route.deliver(
            _map_cogroups(
                _group_by_key(bucketed_df, "bucket"),
                grouped_requests,
                lookup_bucket,
                KEY_VALUE_SCHEMA,
            )
        )

    @staticmethod
    def read(responses: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Look up the values of hashes that the block requested."""
        return lookup_values(
            hashes,
            unpack_column(responses, "keys", np.uint64),
            unpack_column(responses, "numbers", np.float64),
            0.0,
        )


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each uniformly distributed hash to a bucket using its upper 32 bits."""
    return (hashes >> 32) * np.uint64(num_buckets) >> 32


def _reduce_and_reply(
    route: Route,
    partials_df: DataFrame,
    key_type: type,
    reducer: np.ufunc,
    should_reply: Callable,
) -> DataFrame:
    def reduce_bucket(bucket: int, messages: pa.Table) -> pa.Table:
        keys = unpack_column(messages, "keys", key_type)
        values = unpack_column(messages, "numbers", np.int64)
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        aggregates = np.empty_like(values)
        aggregates[order] = np.repeat(
            reducer.reduceat(values[order], offsets[:-1]), np.diff(offsets)
        )
        reply_mask = should_reply(aggregates)
        return route.pack(
            bucket,
            record_sources(messages, "keys", key_type)[reply_mask],
            keys=keys[reply_mask],
            numbers=aggregates[reply_mask],
        )

    return route.deliver(
        map_groups(
            route.deliver(partials_df), "target", reduce_bucket, KEY_VALUE_SCHEMA
        )
    )
