"""Tests for the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re

import pytest

from shelftag.cli import discover_jobs


@pytest.fixture
def plan_at_scale(spark, small, configure, monkeypatch):
    """Return a function that captures a job's physical plan with small-table optimizations disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1_000)
    monkeypatch.setattr("shelftag.sizing.BYTES_PER_CORE", 0)

    def explain(job_name: str) -> str:
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            discover_jobs()[job_name](spark, small).explain()
        return stdout.getvalue()

    return explain


@pytest.mark.parametrize(
    "name, shuffles, python_steps",
    [
        ("clean_store_names", 0, 0),
        ("segment_store_names", 0, 0),
        ("swap_words", 0, 0),
        ("split_train_valid_test", 0, 0),
        ("assign_folds", 0, 0),
        ("match_keywords", 0, 1),
        ("replace_synonyms", 0, 1),
        ("vote_three_models", 1, 0),
        ("assign_training_batches", 1, 0),
        ("approx_profile_scores", 1, 0),
        ("prototype_distances", 1, 1),
    ],
)
def test_shuffle_and_python_udf_counts(plan_at_scale, name, shuffles, python_steps):
    plan = plan_at_scale(name)
    assert (plan.count("Exchange"), plan.count("EvalPython")) == (
        shuffles,
        python_steps,
    )
    assert "SinglePartition" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name", ["count_label_positives", "stack_features", "nearest_synonyms"]
)
def test_large_tables_avoid_broadcast_and_cartesian_joins(plan_at_scale, name):
    assert not re.search("Broadcast|Cartesian", plan_at_scale(name))


@pytest.mark.parametrize(
    "name", ["category_keywords", "profile_top_values", "inspect_store_type"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_at_scale, name):
    assert re.search("WindowGroupLimit.*Partial", plan_at_scale(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_at_scale):
    plan = plan_at_scale("score_file_coverage")
    assert re.search(r"PushedFilters: .*StringContains\(appcode,高德\)", plan)
    assert (
        "ReadSchema: struct<id:string,name:string,appcode:string,category1_new:string>"
        in plan
    )
