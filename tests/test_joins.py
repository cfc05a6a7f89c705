"""Test that salted joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from shelftag.operators import joins
from shelftag.operators.joins import sample_for_skew, skewed_join
from shelftag.operators.products import labelled_products
from shelftag.sources.warehouse import read_tables
from tests.comparison import assert_same_rows
from tests.warehouses import create_df


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)


def largest_partition_fraction(df) -> float:
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, shuffled_joins, monkeypatch, how):
    monkeypatch.setattr("shelftag.operators.joins.PROBE_FRACTION", 1.0)
    monkeypatch.setattr("shelftag.operators.joins.ROWS_PER_SLICE", 2)
    left_keys = (
        ["both"] * 9
        + ["left"] * 9
        + ["lonely"] * 5
        + ["right", "cold", None, None, None]
    )
    right_keys = (
        ["both"] * 7 + ["right"] * 9 + ["unwanted"] * 5 + ["left", "cold", None]
    )
    left_df = create_df(
        spark, "key string, a int", [(key, i // 2) for i, key in enumerate(left_keys)]
    )
    right_df = create_df(
        spark,
        "key string, b int",
        [(key, i // 4 or None) for i, key in enumerate(right_keys)],
    )
    salted_df = skewed_join(
        left_df, right_df, "key", how, right_probe=sample_for_skew(right_df)
    )
    assert salted_df.columns == ["key", "a", "b"]
    assert_same_rows(salted_df.collect(), left_df.join(right_df, "key", how).collect())


@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_hot_key_is_spread_across_partitions(spark, shuffled_joins, payload):
    skewed_df = spark.range(600_000, numPartitions=64).selectExpr(
        "if(id & 1 = 0, 0, id) AS key", f"{payload} AS a"
    )
    unique_df = spark.range(600_000).toDF("key")
    assert largest_partition_fraction(skewed_df.join(unique_df, "key")) > 0.5
    assert largest_partition_fraction(skewed_join(skewed_df, unique_df, "key")) < 0.25
    assert (
        largest_partition_fraction(
            skewed_join(
                unique_df,
                skewed_df,
                "key",
                "left",
                right_probe=sample_for_skew(skewed_df),
            )
        )
        < 0.25
    )


def test_hot_key_and_salt_counts_scale_with_shuffle_partitions(spark, configure):
    sample_df = spark.range(400_000).selectExpr("if(id & 1 = 0, 0, id % 2000) AS key")
    for n_partitions in (100, 200):
        configure("spark.sql.shuffle.partitions", n_partitions)
        salt_counts = joins._hot_keys(sample_df, "key")
        assert (len(salt_counts), salt_counts[0], min(salt_counts.values())) == (
            4 * n_partitions,
            4 * n_partitions,
            2,
        )


def test_labelled_products_samples_store_skus_once(
    spark, small, shuffled_joins, monkeypatch
):
    samples, original_hot_keys = [], joins._hot_keys
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda df, key: samples.append(df) or original_hot_keys(df, key),
    )
    labelled_products(*read_tables(spark, small, "stores", "store_skus", "sku_labels"))
    assert len(samples) == 4 and not any(
        "store_skus" in file for df in samples for file in df.inputFiles()
    )


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        skewed_join(spark.range(1), spark.range(1), "id", "full")
