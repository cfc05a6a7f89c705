"""Tests for inference and fine-tuning with a pretrained encoder."""

from dataclasses import replace

import numpy as np
import pytest

from shelftag.labels import SCORES
from shelftag.models import network
from shelftag.models.classifier import BLOCK_ROWS, Classifier
from shelftag.models.pretrained import (
    PretrainedEncoder,
    with_scores_by_distinct_text,
    with_stored_vectors,
)
from shelftag.models.store import load_classifier, load_pretrained_encoder
from shelftag.plans.scoring import (
    embed_store_text,
    embed_with_pretrained_encoder,
    evaluate_saved_model,
    score_candidate_stores,
)
from shelftag.plans.training import finetune_text_encoder
from tests.comparison import assert_same_rows
from tests.onnx_encoder import write_encoder
from tests.test_training import bytes_sent_per_row
from tests.warehouses import (
    create_df,
    make_model_tables,
    read_reviewed_labels,
    read_table_rows,
    write_warehouse,
)


def test_untuned_warehouse_encoder_matches_saved_classifier_embeddings(spark, source):
    expected = {
        (row.name, row.storetype): row.embedding
        for row in embed_store_text(spark, source).collect()
    }
    stores = {
        (row[0], row[1], row[3])
        for row in read_table_rows(source, "candidate_stores")
        if row[1] and row[3]
    }
    result_df = embed_with_pretrained_encoder(spark, source)
    assert result_df.dtypes[3:] == [("embedding", "array<double>")]
    assert_same_rows(
        result_df.collect(), [(*store, expected[store[1:]]) for store in stores]
    )


def test_embedding_plan_has_no_shuffle_or_python_udf(spark, odd):
    plan = (
        embed_with_pretrained_encoder(spark, odd)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_deduplicates_stored_vectors_and_returns_all_stores(
    spark, tmp_path, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr("shelftag.models.pretrained.MAX_LISTED_STORES", 4)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    ids_by_name = {
        "茶": [None, "0", *map(str, range(20))],
        "好运": [None, "1", "1", "2"],
        "茶 ": ["1"],
    }
    stores = [
        (id_, name, None, "店", None, None)
        for name, ids in ids_by_name.items()
        for id_ in ids
    ]
    source = write_warehouse(
        tmp_path / "source", make_model_tables() | {"candidate_stores": stores}
    )
    expected = {
        row.name: row.embedding for row in embed_store_text(spark, source).collect()
    }
    rows = embed_with_pretrained_encoder(spark, source, f"{tmp_path}/vectors").collect()
    assert_same_rows(
        rows,
        [
            (id_, name, "店", expected[name])
            for name, ids in ids_by_name.items()
            for id_ in set(ids)
        ],
    )
    stored_rows = (
        spark.read.parquet(f"{tmp_path}/vectors").select("name", "ids").collect()
    )
    assert sorted(stored_rows) == [
        ("好运", [None, "1", "2"]),
        ("茶", []),
        ("茶 ", ["1"]),
    ]


@pytest.mark.parametrize(
    "pooled", [True, False], ids=["averaged with tanh", "end to end"]
)
def test_onnx_encoder_pads_or_truncates_to_fourteen_tokens(spark, tmp_path, pooled):
    embeddings = write_encoder(tmp_path / "encoder", "茶店")
    weight = np.random.default_rng(0).normal(size=(5, 48 if pooled else 48 * 14)) / 48
    activation = {"activation": "tanh"} if pooled else {}
    np.savez(
        tmp_path / "encoder" / "last_layer.npz",
        weight=weight,
        bias=np.ones(5),
        **activation,
    )
    tokens_by_name = {
        "茶?": ["茶", "[UNK]", "[SEP]", "店"],
        "茶" * 50: ["茶"] * 12 + ["[SEP]", "店"],
    }
    stores = [("1", name, None, "店", None, None) for name in tokens_by_name]
    source = write_warehouse(tmp_path / "source", {"candidate_stores": stores})
    rows = embed_with_pretrained_encoder(
        spark, source, encoder=str(tmp_path / "encoder")
    ).collect()
    assert len(rows) == 2
    for row in rows:
        hidden_states = [embeddings[token] for token in tokens_by_name[row.name]]
        padded = np.concatenate(
            hidden_states + [embeddings["[PAD]"]] * (14 - len(hidden_states))
        )
        expected = (
            np.tanh(weight @ np.mean(hidden_states, axis=0) + 1)
            if pooled
            else weight @ padded + 1
        )
        assert np.allclose(row.embedding, expected, atol=1e-5)


def test_finetuning_on_stored_vectors_updates_last_layer_and_beats_baseline(
    spark, medium, tmp_path
):
    encoder_dir, vectors_dir, output_dir = (
        str(tmp_path / name) for name in ("encoder", "vectors", "tuned")
    )
    write_encoder(
        tmp_path / "encoder",
        "".join(row[3] or "" for row in read_table_rows(medium, "reviewed_stores")),
    )
    embed_with_pretrained_encoder(
        spark, medium, vectors_dir, encoder=encoder_dir, table="reviewed_stores"
    )
    scored_df = finetune_text_encoder(
        spark, medium, output_dir, encoder=encoder_dir, vectors=vectors_dir, epochs=8
    )

    test_rows = scored_df.filter("split = 'test'").collect()
    labels = read_reviewed_labels(medium)
    y_true = np.array([labels[row.row_id] for row in test_rows])
    y_pred = np.array([[row[name] > 0.5 for name in SCORES] for row in test_rows])
    assert (y_pred == y_true).mean() > (
        (y_true.mean(axis=0) > 0.5) == y_true
    ).mean() + 0.03

    pretrained = load_pretrained_encoder(spark, encoder_dir)
    finetuned = load_classifier(spark, f"{output_dir}/model", pretrained)
    assert not np.allclose(finetuned.tensors["encoder_weight"], pretrained.weight)
    assert_same_rows(
        finetuned.with_scores(scored_df.drop(*SCORES)).collect(), scored_df.collect()
    )
    with pytest.raises(ValueError, match="needs the encoder"):
        load_classifier(spark, f"{output_dir}/model")


def test_finetuned_model_gives_same_scores_from_stored_vectors(spark, odd, tmp_path):
    finetune_text_encoder(spark, odd, str(tmp_path), epochs=1)
    embed_with_pretrained_encoder(spark, odd, f"{tmp_path}/vectors")
    model_kwargs = {"model": f"{tmp_path}/model", "encoder": odd}
    from_vectors_df = score_candidate_stores(
        spark, odd, **model_kwargs, vectors=f"{tmp_path}/vectors"
    )
    assert_same_rows(
        from_vectors_df.collect(),
        score_candidate_stores(spark, odd, **model_kwargs).collect(),
    )
    assert evaluate_saved_model(spark, odd, **model_kwargs).first().n_rows == len(
        read_reviewed_labels(odd)
    )


def test_finetuning_uses_token_ids_and_matches_stored_vector_results(
    spark, odd, tmp_path, monkeypatch
):
    embed_with_pretrained_encoder(
        spark, odd, f"{tmp_path}/vectors", table="reviewed_stores"
    )
    expected = finetune_text_encoder(
        spark, odd, vectors=f"{tmp_path}/vectors", epochs=1
    ).collect()

    def finetune_and_compare():
        assert_same_rows(
            finetune_text_encoder(spark, odd, epochs=1).collect(), expected
        )

    assert bytes_sent_per_row(spark, monkeypatch, finetune_and_compare) < 64


def test_missing_stored_vector_raises(spark):
    texts_df = create_df(spark, "name string, storetype string", [("茶", "")])
    vectors_df = create_df(
        spark,
        "name string, storetype string, vector array<float>",
        [("茶", None, [1.0])],
    )
    with pytest.raises(Exception, match="No stored vector for 茶"):
        with_stored_vectors(texts_df, vectors_df).collect()


def test_frozen_layers_encode_duplicate_texts_once(spark, odd):
    encoder = load_pretrained_encoder(spark, odd)
    n_encoded = spark.sparkContext.accumulator(0)

    class FrozenLayersSpy:
        prepare = encoder.frozen.prepare

        def open(self):
            return lambda texts: n_encoded.add(len(texts)) or encoder.frozen.open()(
                texts
            )

    head = network.initial_tensors(
        encoder.width, False, np.full(9, 0.5), np.random.default_rng(0)
    )
    classifier = Classifier(
        replace(encoder, frozen=FrozenLayersSpy()), encoder.initial_tensors() | head
    )
    stores_df = spark.range(5_000).selectExpr(
        "id", "if(id % 2 = 0, '茶', '好运') AS name", "'店' AS storetype"
    )
    scored_rows = with_scores_by_distinct_text(classifier, stores_df).collect()
    assert n_encoded.value <= 2 * BLOCK_ROWS
    assert_same_rows(scored_rows, classifier.with_scores(stores_df).collect())


def test_scoring_passes_token_ids_to_last_layer(spark, odd, monkeypatch):
    encoder = load_pretrained_encoder(spark, odd)
    original_encode = PretrainedEncoder.encode
    n_rows = spark.sparkContext.accumulator(0)
    n_bytes = spark.sparkContext.accumulator(0)

    def encode_spy(self, tensors, features):
        n_rows.add(len(features))
        n_bytes.add(features.nbytes)
        return original_encode(self, tensors, features)

    monkeypatch.setattr(PretrainedEncoder, "encode", encode_spy)
    head = network.initial_tensors(
        encoder.width, False, np.full(9, 0.5), np.random.default_rng(0)
    )
    stores_df = spark.range(100).selectExpr(
        "concat('茶', id) AS name", "'店' AS storetype"
    )
    assert (
        with_scores_by_distinct_text(
            Classifier(encoder, encoder.initial_tensors() | head), stores_df
        ).count()
        == 100
    )
    assert 0 < n_bytes.value < 40 * n_rows.value
