"""Tests that streaming jobs match batch results when input is split, delayed or replayed."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelftag.labels import KEYS
from shelftag.operators.products import build_store_masks
from shelftag.operators.voting import VOTING_MODELS, vote
from shelftag.plans.scoring import score_candidate_stores
from shelftag.plans.scoring_sql import SCORED_CANDIDATE_ROWS
from shelftag.plans.training import finetune_text_encoder
from shelftag.sources.keyed_table import KeyedTable
from shelftag.sources.warehouse import read_table, read_tables
from shelftag.streaming import jobs
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.warehouses import deliver, copy_with_shuffled_rows, read_table_rows


@pytest.fixture
def run_with_stops(odd, tmp_path):
    """Return a runner that streams a table as three files, simulating a crash just before the first is committed."""

    def run(table, run_job):
        part_files = sorted(
            (
                tmp_path
                / copy_with_shuffled_rows(odd, tmp_path / "parts")
                / f"{table}.parquet"
            ).iterdir()
        )
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        input_dir.mkdir()
        assert run_job(str(input_dir), str(output_dir)).count() == 0
        shutil.copy(part_files[0], input_dir)
        run_job(str(input_dir), str(output_dir))
        delete_last_commit(output_dir)
        for part_file in part_files[1:]:
            shutil.copy(part_file, input_dir)
        run_job(str(input_dir), str(output_dir))
        return run_job(str(input_dir), str(output_dir))

    return run


def delete_last_commit(output_dir):
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_streaming_scores_match_reference_sql(spark, odd, run_with_stops):
    def run_job(input_dir, output_dir):
        return jobs.stream_score_stores(
            spark, input_dir, output_dir, model=odd, files_per_batch=1
        )

    assert_matches_sql(
        run_with_stops("candidate_stores", run_job), odd, SCORED_CANDIDATE_ROWS
    )


def test_streaming_scores_match_batch_with_finetuned_model(spark, odd, tmp_path):
    finetune_text_encoder(spark, odd, str(tmp_path), epochs=1)
    read_table(spark, odd, "candidate_stores").write.parquet(f"{tmp_path}/inbox")
    model_kwargs = {"model": f"{tmp_path}/model", "encoder": odd}
    streamed_df = jobs.stream_score_stores(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/output", **model_kwargs
    )
    assert_same_rows(
        streamed_df.distinct().collect(),
        score_candidate_stores(spark, odd, **model_kwargs).collect(),
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "salted"])
def test_streaming_store_labels_match_batch(
    spark, odd, run_with_stops, configure, monkeypatch, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr("shelftag.operators.joins.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("shelftag.operators.joins.ROWS_PER_SLICE", 1)

    def run_job(input_dir, output_dir):
        return jobs.stream_store_labels(
            spark, input_dir, output_dir, source=odd, files_per_batch=1
        )

    named_skus = {
        code
        for _, _, name, code, _ in read_table_rows(odd, "sku_labels")
        if None not in (name, code)
    }
    listing_store_ids = [
        store_id
        for store_id, code in read_table_rows(odd, "store_skus")
        if code in named_skus
    ]
    expected = [
        (
            store_id,
            listing_store_ids.count(store_id),
            *[mask >> bit & 1 for bit in range(len(KEYS))],
        )
        for store_id, mask in build_store_masks(
            *read_tables(spark, odd, "store_skus", "sku_labels")
        ).collect()
        if store_id
    ]
    assert_same_rows(run_with_stops("store_skus", run_job).collect(), expected)


def test_streaming_vote_matches_batch(spark, odd, run_with_stops):
    tags_df = run_with_stops(
        "model_scores", lambda *dirs: jobs.stream_vote(spark, *dirs, files_per_batch=1)
    )
    assert_same_rows(
        tags_df.collect(),
        vote(read_table(spark, odd, "model_scores"), VOTING_MODELS).collect(),
    )


def test_upsert_failure_fails_job_and_recovers_on_restart(
    spark, odd, tmp_path, monkeypatch
):
    input_dir = (
        f"{copy_with_shuffled_rows(odd, tmp_path / 'parts')}/model_scores.parquet"
    )

    def fail_upsert(self, df):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        jobs.stream_vote(spark, input_dir, str(tmp_path / "output"))
    tags_df = jobs.stream_vote(spark, input_dir, str(tmp_path / "output"))
    assert_same_rows(
        tags_df.collect(),
        vote(read_table(spark, odd, "model_scores"), VOTING_MODELS).collect(),
    )


def test_processing_time_trigger_loads_files_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_load_tag_files,
            spark,
            str(input_dir),
            f"{tmp_path}/output",
            every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            os.link(deliver(tmp_path, "1.csv", "a,x,y,1"), input_dir / "1.csv")
            # Wait twice: the first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert [row.id for row in future.result().collect()] == ["a"]


def test_tag_files_are_loaded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def load_tags():
        tags_df = jobs.stream_load_tag_files(
            spark, str(input_dir), str(output_dir), files_per_batch=1
        )
        return sorted(tags_df.select("file_name", "id", "pred_plant").collect())

    assert load_tags() == []
    deliver(input_dir, "2.csv", "a,x,y,1", "a,x,y,1")
    assert load_tags() == [("2.csv", "a", 1)] * 2
    delete_last_commit(output_dir)
    os.utime(deliver(input_dir, "1.csv", ",x,y,nan"), (86_400, 86_400))
    assert (
        load_tags()
        == load_tags()
        == [("1.csv", "", None), ("2.csv", "a", 1), ("2.csv", "a", 1)]
    )
