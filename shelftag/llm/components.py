"""Distributed connected components on Spark DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftag.llm.tables import stage
from shelftag.operators.joins import skewed_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id``, the minimum id in its component, for every id except that minimum.

    ``pairs_df`` has two id columns. Each edge points from the larger id (the child) to the smaller (the parent).
    In each iteration, a child's edge to its minimum parent is redirected to that parent's minimum parent (pointer
    jumping), and its other edges are reattached to its minimum parent. The edge count never grows, and the
    algorithm converges when every component is a star.
    """
    edges_df = stage(
        _build_edges(pairs_df, *map(F.col, pairs_df.columns), F.lit(True)), "edges"
    )
    while not edges_df.filter("moved").isEmpty():
        min_parents_df = edges_df.groupBy("child").agg(F.min("parent").alias("least"))
        grandparents_df = min_parents_df.select(
            F.col("child").alias("parent"), F.col("least").alias("above")
        )
        joined_df = skewed_join(
            skewed_join(edges_df, min_parents_df, "child"),
            grandparents_df,
            "parent",
            "left",
        )
        is_min_parent = F.col("parent") == F.col("least")
        src = F.when(is_min_parent, F.col("child")).otherwise(F.col("least"))
        dst = F.coalesce("above", "parent")
        edges_df = stage(
            _build_edges(
                joined_df, src, dst, ~is_min_parent | F.col("above").isNotNull()
            ),
            "edges",
        )
    return edges_df.select(
        F.col("child").alias("doc_id"), F.col("parent").alias("component_id")
    )


def _build_edges(df: DataFrame, src: Column, dst: Column, changed: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    edges_df = df.filter(src != dst).select(*endpoints, changed.alias("moved"))
    return edges_df.groupBy("child", "parent").agg(F.max("moved").alias("moved"))
