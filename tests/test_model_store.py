"""Test that saved classifiers round-trip exactly and corrupt ones are rejected."""

import numpy as np
import pytest

from shelftag.models.classifier import Classifier
from shelftag.models.store import load_classifier, save_classifier
from shelftag.plans.scoring import encode_name_type_pairs, score_candidate_stores
from tests.comparison import assert_same_rows
from tests.warehouses import make_model_tables, write_warehouse


def test_reloaded_classifier_produces_same_scores(spark, odd, tmp_path):
    save_classifier(spark, load_classifier(spark, odd), str(tmp_path))
    scores_df = score_candidate_stores(spark, odd, model=str(tmp_path))
    assert_same_rows(scores_df.collect(), score_candidate_stores(spark, odd).collect())


def test_loads_latest_complete_version(spark, odd, tmp_path):
    first = load_classifier(spark, odd)
    second = Classifier(first.encoder, {**first.tensors, "head": np.eye(9)})
    save_classifier(spark, first, str(tmp_path))
    save_classifier(spark, second, str(tmp_path))
    # Simulate an interrupted save.
    (tmp_path / "version-000003").mkdir()
    (tmp_path / "version-000003" / "model_weights.parquet.0.draft").write_bytes(b"PAR")
    assert (load_classifier(spark, str(tmp_path)).tensors["head"] == np.eye(9)).all()


# Simulate corrupt model tables.
@pytest.mark.parametrize(
    "table, damage, message",
    [
        (
            "model_weights",
            lambda rows: [row for row in rows if row[0] != "head"],
            "lacks the tensor head",
        ),
        (
            "model_weights",
            lambda rows: [row for row in rows if row[:2] != ("head", 8)],
            r"head is \(8, 9\)",
        ),
        (
            "model_weights",
            lambda rows: [row for row in rows if row[:2] != ("head", 3)],
            "missing rows",
        ),
        (
            "model_weights",
            lambda rows: [*rows[:-1], (*rows[-1][:2], [1.0])],
            "different lengths",
        ),
        (
            "token_vocab",
            lambda rows: [row for row in rows if row[0] != "[UNK]"],
            "lacks the tokens",
        ),
        (
            "token_vocab",
            lambda rows: [(*row[:2], row[2][:2]) for row in rows],
            "projection is",
        ),
    ],
)
def test_load_rejects_missing_or_malformed_model_data(
    spark, tmp_path, table, damage, message
):
    tables = make_model_tables()
    source = write_warehouse(tmp_path, {**tables, table: damage(tables[table])})
    with pytest.raises(ValueError, match=message):
        load_classifier(spark, source)


def test_longer_text_is_truncated_first(spark, tmp_path):
    expected_lengths = {
        (10, 10): (6, 5),
        (3, 20): (3, 8),
        (20, 3): (8, 3),
        (2, 2): (2, 2),
        (5, 7): (5, 6),
        (0, 12): (0, 11),
    }
    stores = [
        ("1", "茶" * a + " ", None, "店" * b, None, None) for a, b in expected_lengths
    ]
    tables = {**make_model_tables(), "candidate_stores": stores}
    ids = {token: token_id for token, token_id, _ in tables["token_vocab"]}
    rows = encode_name_type_pairs(spark, write_warehouse(tmp_path, tables)).collect()
    assert expected_lengths == {
        (row.name.count("茶"), len(row.storetype)): tuple(
            row.input_ids.count(ids[token]) for token in "茶店"
        )
        for row in rows
    }
