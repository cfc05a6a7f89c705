"""Test distributed ranking, range splits, top-k and quantiles against a full sort."""

import random

import numpy as np
import pytest

from shelftag.operators.grouping import top_n_per_group
from shelftag.operators.ordering import Ordering
from shelftag.operators.profiling import QUARTILES, exact_quantiles
from tests.warehouses import create_df


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    values = [rng.choice([5, 5, rng.randint(-999, 999)]) for _ in range(700)]
    values += [-(2**63), 2**63 - 1, 2**63 - 2]
    return [(rng.choice("aab"), value, i) for i, value in enumerate(values)] + [
        ("c", 1, -1)
    ]


@pytest.fixture
def rows(spark, records):
    return create_df(spark, "team string, value bigint, tie int", records).repartition(
        5
    )


def sorted_tiebreakers(records, team):
    return [
        tie for _, _, tie in sorted(record for record in records if record[0] == team)
    ]


def test_positions_match_sort_order(rows, records):
    ordering = Ordering.ascending(rows, "value", "tie", "team")
    assert ordering.group_sizes == {
        team: len(sorted_tiebreakers(records, team)) for team in "abc"
    }
    ranked = ordering.with_position().collect()
    assert len(ranked) == len(records)
    assert all(
        sorted_tiebreakers(records, row.team)[row.position] == row.tie for row in ranked
    )


def test_first_n_matches_position_filter(rows):
    ordering = Ordering.shuffled(rows, "tie", 1, "test", "team")
    assert sorted(ordering.first(40).collect()) == sorted(
        ordering.with_position().filter("position < 40").collect()
    )


def test_parts_are_contiguous_and_may_be_empty(rows, records):
    parts_df = Ordering.ascending(rows, "value", "tie", "team").with_part(
        lambda n: [0, n // 3, 0, n - n // 3]
    )
    for row in parts_df.collect():
        tiebreakers = sorted_tiebreakers(records, row.team)
        assert row.part == (
            1 if tiebreakers.index(row.tie) < len(tiebreakers) // 3 else 3
        )


@pytest.mark.parametrize("threshold", [1000, 2], ids=["arranged by spark", "spelt out"])
def test_top_n_per_group(rows, records, configure, threshold):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    top_df = top_n_per_group(rows, ["team"], ["value", "tie"], 7).select(
        "team", "position", "tie"
    )
    expected = [
        (team, i + 1, tie)
        for team in "abc"
        for i, tie in enumerate(sorted_tiebreakers(records, team)[:7])
    ]
    assert sorted(top_df.collect()) == expected


def test_exact_quantiles_interpolate(spark):
    rng = np.random.default_rng(0)
    groups = {
        size: rng.random(size).round(2) ** 8 for size in (1, 2, 3, 4, 5, 1000, 1001)
    }
    df = create_df(
        spark,
        "size int, x double",
        [(size, x) for size, xs in groups.items() for x in [*xs, None]],
    )
    actual = exact_quantiles(
        df.withColumnRenamed("size", "team"), ["team"], "x", QUARTILES
    ).collect()
    assert len(actual) == len(groups)
    for team, n_distinct, *quartiles in actual:
        assert n_distinct == len(set(groups[team]))
        assert quartiles == pytest.approx(
            np.quantile(groups[team], list(QUARTILES.values())), rel=1e-12
        )
