"""Streaming versions of the scoring, labelling, voting and loading jobs, built on the batch operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelftag.functions.flags import unpack_flags
from shelftag.functions.text import all_non_empty
from shelftag.functions.wide import alias_all
from shelftag.labels import KEYS
from shelftag.models.store import load_classifier
from shelftag.operators.candidates import multi_source_stores, filter_complete_text
from shelftag.operators.grouping import aggregate
from shelftag.operators.joins import sample_for_skew, skewed_join
from shelftag.operators.products import build_product_masks
from shelftag.operators.voting import VOTING_MODELS, vote
from shelftag.schemas import DELIVERED_TAGS, SCORE_FILE, TABLES, TAGS
from shelftag.scratch import checkpoint
from shelftag.sources import csv_records, files, tag_files
from shelftag.sources.warehouse import read_table
from shelftag.streaming.runner import (
    FILES_PER_BATCH,
    create_inbox_reader,
    upsert_aggregates,
    run_stream,
)


def stream_score_stores(
    spark: SparkSession,
    inbox: str,
    output: str,
    *,
    model: str,
    encoder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score multi-source candidates with a saved classifier as their Parquet files arrive.

    A model fine-tuned from a pretrained encoder also needs the location of that ``encoder``.
    """
    stream_df = (
        create_inbox_reader(spark, files_per_batch)
        .schema(TABLES["candidate_stores"])
        .parquet(inbox)
    )
    scored = load_classifier(spark, model, encoder).with_scores(
        filter_complete_text(multi_source_stores(stream_df))
    )
    run_stream(
        scored.writeStream.format("parquet").option("path", f"{output}/table"),
        output,
        every,
    )
    return spark.read.schema(SCORE_FILE).parquet(f"{output}/table")


def stream_store_labels(
    spark: SparkSession,
    inbox: str,
    output: str,
    *,
    source: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each store's label flags as Parquet files of its listings arrive.

    The label table is read from ``source`` at startup. If it is too large to broadcast, only the products
    that are hot keys in the inbox at that time are salted. Late listings are always accepted, so there is no
    watermark; the state is a count and a bitmask per store.
    """
    stream_df = (
        create_inbox_reader(spark, files_per_batch)
        .schema(TABLES["store_skus"])
        .parquet(inbox)
    )
    masks = checkpoint(build_product_masks(read_table(spark, source, "sku_labels")))
    snapshot_df = (
        spark.read.option("recursiveFileLookup", True)
        .schema(TABLES["store_skus"])
        .parquet(inbox)
    )
    listings = skewed_join(
        stream_df.filter(all_non_empty("store_id")),
        masks,
        "sku_code",
        left_probe=sample_for_skew(snapshot_df),
    )
    flags = alias_all(unpack_flags("bit_or(known)"), KEYS)
    stores = aggregate(listings, ["store_id"], "count(*) AS n_listings", *flags)
    return upsert_aggregates(stores, "store_id", output, every)


def stream_vote(
    spark: SparkSession,
    inbox: str,
    output: str,
    *,
    models: Sequence[str] = VOTING_MODELS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the ensemble vote as each model's Parquet score files arrive.

    The state holds each model's best scores per id, so the other model's scores can arrive arbitrarily late.
    """
    stream_df = (
        create_inbox_reader(spark, files_per_batch)
        .schema(TABLES["model_scores"])
        .parquet(inbox)
    )
    return upsert_aggregates(vote(stream_df, models), "id", output, every)


def stream_load_tag_files(
    spark: SparkSession,
    inbox: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append each new CSV tag file in the inbox to a data lake table, exactly once.

    Each micro-batch overwrites its own partition of the table, so replaying a batch is idempotent.
    """
    table_path = files.ensure_dir(spark, f"{output}/table")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_path = f"{table_path}/batch_no={batch_id}"
        files.overwrite_writer(
            tag_files.parse_scanned_lines(batch_df), partition_path
        ).parquet(partition_path)

    stream_df = (
        create_inbox_reader(spark, files_per_batch)
        .options(**csv_records.LINE_SCAN_OPTIONS)
        .text(inbox)
    )
    run_stream(
        csv_records.with_file_metadata(stream_df).writeStream.foreachBatch(write_batch),
        output,
        every,
    )
    return (
        spark.read.schema(DELIVERED_TAGS)
        .parquet(table_path)
        .select("file_name", *TAGS.names)
    )
