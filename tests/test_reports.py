"""Tests for approximate aggregate error bounds and job parameters."""

import logging
import math

import numpy as np
import pytest

from shelftag.labels import KEYS, LABELS
from shelftag.operators.voting import vote
from shelftag.plans import extracts, label_reports, profiles, voting
from shelftag.plans.label_reports_sql import EXACT_LABEL_REACH
from shelftag.schemas import SCORE_FILE, TABLES
from shelftag.sources.csv_files import read_csv
from tests.comparison import query_duckdb
from tests.warehouses import create_df, read_table_rows


def assert_estimate_close(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


@pytest.mark.parametrize("warehouse", ["odd", "empty", "large"])
def test_approx_label_counts_are_within_tolerance(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    estimates = sorted(label_reports.approx_label_positives(spark, source).collect())
    for estimate, exact in zip(
        estimates, sorted(query_duckdb(source, EXACT_LABEL_REACH)[1]), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert_estimate_close(estimate.approx_stores, exact[2])
        assert_estimate_close(estimate.approx_products, exact[3])


@pytest.mark.parametrize("warehouse", ["odd", "empty", "large"])
def test_approx_score_profile_is_within_tolerance(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    scores = read_table_rows(source, "model_scores")
    profile = profiles.approx_profile_scores(spark, source).collect()
    assert sorted(row[:2] for row in profile) == sorted(
        {(row[1], key) for row in scores for key in KEYS}
    )
    for row in profile:
        store_scores = [
            (record[0], record[4 + KEYS.index(row.label)])
            for record in scores
            if record[1] == row[0]
        ]
        store_scores = [
            (store, score)
            for store, score in store_scores
            if score is not None and not math.isnan(score)
        ]
        values = np.array([score for _, score in store_scores])
        assert row.n_values == len(values)
        assert_estimate_close(
            row.approx_stores, len({store for store, _ in store_scores})
        )
        assert_estimate_close(row.approx_distinct, len(set(values)))
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            if not store_scores:
                assert estimate is None
                continue
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_vote_uses_exclusive_cutoff_and_requires_all_scores(spark):
    cases = {
        "both": (1, 1),
        "one": (1, 0),
        "tie": (0.5, 0.5),
        "carried": (0.9, 0.2),
        "nan": (math.nan, 1),
    }
    rows = [
        (store, model, "", "", *[score] * 9)
        for store in cases
        for model, score in zip("ab", cases[store])
    ]
    scores_df = create_df(
        spark, TABLES["model_scores"], [*rows, ("alone", "a", "", "", *[1.0] * 9)]
    )

    def get_tagged_ids(cutoff):
        return {
            row.id
            for row in vote(scores_df, ["a", "b"], cutoff).collect()
            if row.pred_tea
        }

    assert get_tagged_ids(None) == {"both", "carried"}
    assert get_tagged_ids(0.9) == {"both", "one", "tie", "carried"}


def test_score_files_are_mapped_by_column_name(spark, empty, tmp_path):
    label_columns = [label.value for label in LABELS]
    header = ",".join(["storetype", *reversed(label_columns), "note", "name", "id"])
    (tmp_path / "a.csv").write_text(
        f"{header}\n超市,0,0,0,0,0,0,0,nan,0.9,,茶,007\n", "utf-8"
    )
    (tmp_path / "b.csv").write_text(
        f"{','.join(SCORE_FILE.names)}\n007,x,y{',0.3' * 9}\n", "utf-8"
    )
    files = {model: str(tmp_path / f"{model}.csv") for model in "ab"}
    output_dir = str(tmp_path / "out")
    tags_df = voting.vote_two_models(
        spark,
        empty,
        output_dir,
        models=["a", "b"],
        score_files=files,
        score_columns={"a": label_columns},
    )
    assert tags_df.collect() == [("007", "茶", "超市", 1, *[0] * 8)]
    conformed_df = read_csv(spark, f"{output_dir}/conformed/model=a", SCORE_FILE)
    assert conformed_df.collect() == [
        ("007", "茶", "超市", 0.9, pytest.approx(math.nan, nan_ok=True), *[0.0] * 7)
    ]


def test_label_weights_use_custom_denominator(spark, odd):
    rows = label_reports.label_weights(spark, odd, denominator=10).collect()
    assert [row.weight for row in rows] == [row.positives / 10 for row in rows]


def test_inspect_store_type_applies_column_pattern_and_limit(spark, odd):
    rows = profiles.inspect_store_type(
        spark, odd, column="name", pattern="^KFC|茶$", limit=2
    ).collect()
    assert sorted(row.position for row in rows) == [1] * 4 + [2] * 4
    assert all(row.name.startswith("KFC") or row.name.endswith("茶") for row in rows)


def test_label_matrix_logged_counts_match_report_jobs(spark, odd, caplog):
    caplog.set_level(logging.INFO, "shelftag")
    extracts.store_label_matrix(spark, odd)
    counts = {
        row.stage: row.n_rows
        for row in label_reports.label_matrix_stage_counts(spark, odd).collect()
    }
    positives = {
        row.label: row.positives
        for row in label_reports.count_label_positives(spark, odd).collect()
    }
    assert (
        f"Wrote {counts['extracted']} rows" in caplog.text
        and f"Wrote {counts['typed']} rows" in caplog.text
    )
    assert (
        str({"without_repeats": counts["distinct"], "grouped": counts["grouped"]})
        in caplog.text
    )
    assert str(positives) in caplog.text
