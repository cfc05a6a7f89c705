"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import importlib
import importlib.util

import pytest

from shelftag.cli import discover_jobs
from tests.comparison import assert_matches_sql


def _collect_statements() -> dict[str, str]:
    sql_by_job = {}
    for name, job in discover_jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name):
            sql_by_job[name] = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
    return {name: sql for name, sql in sql_by_job.items() if sql}


STATEMENTS = _collect_statements()

JOBS_WITH_JOINS = [
    "extract_labelled_products",
    "extract_candidates",
    "fallback_storetype",
    "label_matrix_stage_counts",
    "stores_awaiting_review",
    "tag_rates_by_city",
    "stack_features",
    "batch_mean_metrics",
    "filter_gain_ratio",
    "scoring_input_stage_counts",
]


def test_discovers_reference_sql_statements():
    assert len(STATEMENTS) >= 53


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, source, name):
    assert_matches_sql(discover_jobs()[name](spark, source), source, STATEMENTS[name])


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_salting_all_duplicate_join_keys_preserves_results(
    spark, odd, name, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("shelftag.operators.joins.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("shelftag.operators.joins.ROWS_PER_SLICE", 1)
    assert_matches_sql(discover_jobs()[name](spark, odd), odd, STATEMENTS[name])


@pytest.mark.parametrize(
    "name", ["segment_store_names", "cut_store_names", "match_keywords"]
)
@pytest.mark.parametrize("shipped_words", [0, 100_000], ids=["joined", "shipped"])
def test_large_word_list_fallbacks_preserve_results(
    spark, source, name, shipped_words, monkeypatch
):
    monkeypatch.setattr("shelftag.operators.segmentation.MAX_COMPILED_TERMS", 0)
    monkeypatch.setattr("shelftag.operators.lookups.MAX_SHIPPED_WORDS", shipped_words)
    assert_matches_sql(discover_jobs()[name](spark, source), source, STATEMENTS[name])
