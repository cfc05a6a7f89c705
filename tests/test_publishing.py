"""Tests for publishing delivered tags to the data lake, keyed table, shards and serving database."""

import gzip
import itertools
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from shelftag.plans.voting import vote_two_models
from shelftag.schemas import TAGS
from shelftag.sources.keyed_table import KeyedTable
from shelftag.sources.serving import ServingDatabase, in_process_database
from shelftag.streaming.jobs import stream_load_tag_files
from tests.warehouses import deliver, create_df

ZERO_FLAGS_CSV = ",0" * 9


@pytest.fixture
def database(spark):
    with in_process_database(spark) as url:
        yield url


@pytest.mark.parametrize(
    "threshold", ["10MB", "-1"], ids=["few changes", "many changes"]
)
def test_keyed_table_compacts_and_ignores_uncommitted_writes(
    spark, tmp_path, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)

    def make_df(*records):
        return create_df(spark, "key string, version int", records)

    table = KeyedTable(
        spark, str(tmp_path), make_df().schema, "key", ["version"], min_changes=2
    )
    assert table.read().collect() == []
    table.upsert(make_df(("a", 1), ("b", 5)))
    table.upsert(make_df(("a", 9), ("lost", 1)))
    (tmp_path / "0000000002-changes" / "_SUCCESS").unlink()
    table.upsert(make_df(("a", 2), ("b", 4)))
    assert sorted(table.read().collect()) == [("a", 2), ("b", 5)]
    table.upsert(make_df(("c", 1)))
    (snapshot_dir,) = tmp_path.glob("*-snapshot")
    assert sorted(spark.read.parquet(str(snapshot_dir)).collect()) == [
        ("a", 2),
        ("b", 5),
        ("c", 1),
    ]
    table.upsert(make_df(("c", 2), ("a", 1)))
    assert sorted(table.read().collect()) == [("a", 2), ("b", 5), ("c", 2)]


def test_load_is_retried_after_duplicate_inserts(spark, database, monkeypatch):
    tags_df = create_df(spark, TAGS, [("1", "a", "b", *[0] * 9)])
    original_insert = ServingDatabase.insert
    attempt_dfs = iter([tags_df.union(tags_df), tags_df])
    monkeypatch.setattr(
        ServingDatabase,
        "insert",
        lambda self, _, size: original_insert(self, next(attempt_dfs), size),
    )
    serving_db = ServingDatabase(spark, database)
    serving_db.replace(tags_df, 1)
    assert serving_db.read().count() == 1


def test_jdbc_properties_are_read_from_session_config(spark, database, configure):
    # Dummy user name for this test.
    configure("spark.shelftag.jdbc.user", "loader")
    serving_db = ServingDatabase(spark, database)
    assert serving_db.query(
        "SELECT CURRENT_USER AS name FROM SYSIBM.SYSDUMMY1"
    ).collect() == [("LOADER",)]


def assert_even_sorted_shards(rows, n_shards):
    shard_sizes = Counter(row.shard for row in rows)
    for shard in range(n_shards):
        assert abs(shard_sizes[shard] - len(rows) / n_shards) <= max(
            len(rows) / 100, 2 * math.sqrt(len(rows))
        )
        shard_rows = sorted(
            (row.position, row.id) for row in rows if row.shard == shard
        )
        assert shard_rows == list(
            enumerate(sorted(store_id for _, store_id in shard_rows), start=1)
        )
