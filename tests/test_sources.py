"""Tests for CSV round trips, warehouse access and the shared scratch directory."""

import csv
import math
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from shelftag.labels import LABELS
from shelftag.plans import extracts, profiles, stacking, voting
from shelftag.schemas import TABLES
from shelftag.scratch import new_scratch_path, get_checkpoint_dir
from shelftag.sources.csv_files import (
    export_csv,
    read_csv,
    read_export,
    write_partitioned_csv,
)
from shelftag.sources.warehouse import read_table
from tests.comparison import assert_same_rows
from tests.warehouses import EDGE_CASE_TEXTS, copy_with_transforms, create_df


@pytest.fixture
def id_and_flag(spark):
    return StructType.fromDDL("id string, flag int")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic fuzz input; the text is garbled on purpose.
    rng, alphabet = random.Random(0), '",\\\n\r \t#a茶😀\0\N{BOM}\N{LINE SEPARATOR}'
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3_000)
    ]
    rows = [(text, rng.random() / 3, [text, ""], rng.choice(texts)) for text in texts]
    rows += [(None, None, None, None), ("a", math.inf, [], "d")]
    df = create_df(spark, "a string, b double, c array<string>, d string", rows)
    assert_same_rows(export_csv(df, str(tmp_path)).collect(), rows)
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema).collect(), rows)


def test_columns_are_resolved_by_name_per_path(spark, tmp_path, id_and_flag):
    (tmp_path / "a.csv").write_bytes(b",flag,id\n0,1.0,007\n1,yes,NA\n")
    (tmp_path / "b.csv").write_bytes("\N{BOM}id,flag\r\n 8 ,11\r\n".encode())
    df = read_csv(
        spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], id_and_flag
    )
    assert df.collect() == [("007", 1), ("NA", None), (" 8 ", 11)]


def test_missing_csv_column_raises(spark, tmp_path, id_and_flag):
    (tmp_path / "a.csv").write_text("id,other\n1,2\n")
    with pytest.raises(ValueError, match="flag"):
        read_csv(spark, str(tmp_path), id_and_flag)


def test_mismatched_shard_headers_raise(spark, tmp_path, id_and_flag):
    (tmp_path / "a.csv").write_text("id,flag\n1,0\n")
    (tmp_path / "b.csv").write_text("flag,id\n0,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_csv(spark, str(tmp_path), id_and_flag).collect()


def test_reading_incomplete_export_raises(spark, tmp_path, id_and_flag):
    (tmp_path / "part-0.csv").write_text("id,flag\n1,0\n")
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path), id_and_flag)


def test_shards_respect_row_limit_and_rerun_removes_stale_files(spark, small, tmp_path):
    def get_shard_sizes():
        sizes = []
        for shard in tmp_path.glob("*.csv"):
            with shard.open(newline="", encoding="utf-8") as csv_file:
                sizes.append(len(list(csv.DictReader(csv_file))))
        return sizes

    n_rows = extracts.extract_candidates(
        spark, small, str(tmp_path), rows_per_file=50
    ).count()
    assert max(get_shard_sizes()) == 50 and sum(get_shard_sizes()) == n_rows
    extracts.extract_candidates(spark, small, str(tmp_path))
    assert sum(get_shard_sizes()) == n_rows


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            export_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"

    failed_export_dir = tmp_path / "stopped"
    with pytest.raises(Exception, match="stopped halfway"):
        export_csv(
            spark.range(1).selectExpr("int(raise_error('stopped halfway')) AS id"),
            str(failed_export_dir),
        )
    (failed_export_dir / "_temporary").mkdir(parents=True, exist_ok=True)
    (failed_export_dir / "part-00000.csv").write_text("id\n7\n")
    assert export_csv(spark.range(1), str(failed_export_dir)).collect() == [(0,)]
    (failed_export_dir / "remarks.txt").write_text("keep me too")
    with pytest.raises(FileExistsError, match="remarks.txt"):
        export_csv(spark.range(1), str(failed_export_dir))


def test_export_does_not_overwrite_directories_resembling_exports(spark, tmp_path):
    (tmp_path / "papers" / "year=2024").mkdir(parents=True)
    for file_name in ("_notes.txt", "part-list.xlsx"):
        (tmp_path / "papers" / file_name).touch()
    spark.range(3).write.parquet(str(tmp_path / "input"))
    for dir_name in ("papers", "input"):
        with pytest.raises(FileExistsError, match="did not write"):
            export_csv(spark.range(1), str(tmp_path / dir_name))
    assert spark.read.parquet(str(tmp_path / "input")).count() == 3


def test_score_files_use_per_model_column_mappings(spark, tmp_path):
    labels = [label.value for label in LABELS]
    (tmp_path / "a.csv").write_text(
        f'"",id,name,storetype,{",".join(labels)}\n0,007," a\nb","",0.1,NaN{"," * 7}\n'
    )
    (tmp_path / "b.csv").write_text(
        f"storeType,{','.join(labels[::-1])},name,key\nNA,1{',0' * 8},null,8\n"
    )
    files = {"proto": str(tmp_path / "a.csv"), "sim": str(tmp_path / "b.csv")}
    columns_by_model = {"proto": labels, "sim": ["key", "name", "storeType", *labels]}
    assert voting.load_score_files(
        spark, files, score_columns=columns_by_model
    ).collect() == [
        ("007", "proto", " a\nb", None, 0.1, *[None] * 8),
        ("8", "sim", "null", "NA", *[0.0] * 8, 1.0),
    ]
    with pytest.raises(ValueError, match="score_plant"):
        voting.load_score_files(spark, files)


@pytest.mark.parametrize(
    "job", [profiles.profile_score_histograms, stacking.predict_with_stacker]
)
def test_score_files_can_replace_model_scores_table(spark, small, tmp_path, job):
    write_partitioned_csv(
        read_table(spark, small, "model_scores"), f"{tmp_path}/scores", "model"
    )
    files = {
        model: f"{tmp_path}/scores/model={model}"
        for model in ("proto", "sim", "textcnn")
    }
    source_without_scores = copy_with_transforms(
        small, tmp_path / "source", model_scores=lambda rows: []
    )
    assert_same_rows(
        job(spark, source_without_scores, score_files=files).collect(),
        job(spark, small).collect(),
    )


def test_scoring_input_is_independent_of_shard_count(spark, odd):
    sharded_df = extracts.prepare_scoring_input(spark, odd, rows_per_file=40)
    assert_same_rows(
        sharded_df.collect(), extracts.prepare_scoring_input(spark, odd).collect()
    )


def test_reads_from_catalog_database(spark, odd):
    spark.sql("CREATE DATABASE retail")
    for name in ("stores", "store_skus", "sku_labels"):
        read_table(spark, odd, name).selectExpr("1 AS further", "*").write.saveAsTable(
            f"retail.{name}"
        )
    catalog_df = extracts.extract_labelled_products(spark, "catalog:retail")
    assert_same_rows(
        catalog_df.collect(), extracts.extract_labelled_products(spark, odd).collect()
    )
    sql = "SELECT * FROM {stores} WHERE id IN (SELECT store_id FROM {store_skus})"
    assert (
        extracts.query_warehouse(spark, "catalog:retail", sql=sql).columns
        == TABLES["stores"].names
    )


def test_table_missing_schema_column_raises(spark, tmp_path):
    create_df(spark, "store_id string", [("1",)]).write.parquet(
        str(tmp_path / "store_skus.parquet")
    )
    with pytest.raises(ValueError, match="sku_code"):
        read_table(spark, str(tmp_path), "store_skus")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_file_uri_checkpoint_dir_warns_on_cluster():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "file:/mnt/a"},
        sparkContext=SimpleNamespace(master="yarn"),
    )
    with pytest.warns(UserWarning, match="same mount"):
        assert get_checkpoint_dir(session) == "file:/mnt/a"
