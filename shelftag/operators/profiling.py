"""Column profiles of the base models' score files. Duplicate rows are counted, and NaN is treated as missing."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftag.functions.scores import number_or_null
from shelftag.functions.sketches import approx_distinct, approx_quantiles
from shelftag.functions.wide import array_of, elements, alias_all, stack_labels
from shelftag.labels import KEYS, SCORES, SHEET_FLAGS, label_columns
from shelftag.operators.grouping import aggregate, top_n_per_group
from shelftag.operators.ordering import with_range_bucket
from shelftag.schemas import IDENTITY_COLUMNS
from shelftag.scratch import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_SCORE_GROUP_KEYS = ["model", "label"]
_TEXT_GROUP_KEYS = ["model", "column_name"]


def score_profile(model_scores: DataFrame) -> DataFrame:
    """Compute counts, range, mean, sample standard deviation and exact quartiles per model and label."""
    scores = _unpivot_scores(model_scores)
    stats = aggregate(
        scores,
        _SCORE_GROUP_KEYS,
        "count(*) AS n_rows",
        "count_if(score IS NULL) AS n_missing",
        "count_if(score = 0) AS n_zero",
        "min(score) AS min_score",
        "max(score) AS max_score",
        "avg(score) AS mean_score",
        "stddev_samp(score) AS std_score",
    )
    quartiles = exact_quantiles(scores, _SCORE_GROUP_KEYS, "score", QUARTILES)
    return stats.join(quartiles, _SCORE_GROUP_KEYS, "left").selectExpr(
        *_SCORE_GROUP_KEYS,
        "n_rows",
        "n_missing",
        "coalesce(n_distinct, 0) AS n_distinct",
        "n_zero",
        "min_score",
        "max_score",
        "mean_score",
        "std_score",
        *QUARTILES,
    )


def exact_quantiles(
    df: DataFrame, group_keys: list[str], column: str, probabilities: dict[str, float]
) -> DataFrame:
    """Compute ``n_distinct`` and linearly interpolated quantiles of a column for each group with non-null values.

    Spark's ``percentile`` collects all distinct values of a group in a single task. This function counts
    values per range bucket instead, and sorts only the few buckets that contain a target rank.
    """
    counts = aggregate(
        df.filter(f"{column} IS NOT NULL"), [*group_keys, column], "count(*) AS n"
    )
    counts = with_range_bucket(checkpoint(counts), column)
    window = Window.partitionBy(*group_keys)
    buckets = aggregate(
        counts, [*group_keys, "_bucket"], "sum(n) AS size", "count(*) AS n_values"
    )
    buckets = buckets.withColumns(
        {
            "start": F.sum("size").over(window.orderBy("_bucket")) - F.col("size"),
            "total": F.sum("size").over(window),
            "n_distinct": F.sum("n_values").over(window),
        }
    )
    ranks = [
        f"({probability}D * (total - 1))" for probability in probabilities.values()
    ]
    target_buckets = buckets.filter(
        " OR ".join(f"({r} > start - 1 AND {r} < start + size)" for r in ranks)
    )
    offset = F.sum("n").over(
        Window.partitionBy(*group_keys, "_bucket").orderBy(column)
    ) - F.col("n")
    values = counts.join(target_buckets, [*group_keys, "_bucket"]).withColumn(
        "start", F.col("start") + offset
    )

    def interpolate(rank: str) -> str:
        lower, upper = (
            f"max(if({round_fn}({rank}) BETWEEN start AND start + n - 1, {column}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    quantiles = alias_all(map(interpolate, ranks), probabilities)
    return aggregate(values, group_keys, "max(n_distinct) AS n_distinct", *quantiles)


def sketched_score_profile(model_scores: DataFrame) -> DataFrame:
    """Compute approximate distinct counts and quartiles per model and label in a single pass."""
    sketches = aggregate(
        _unpivot_scores(model_scores, "id"),
        _SCORE_GROUP_KEYS,
        "count(score) AS n_values",
        f"{approx_distinct('nvl2(score, id, NULL)')} AS approx_stores",
        f"{approx_distinct('score')} AS approx_distinct",
        f"{approx_quantiles('score', QUARTILES.values())} AS quartiles",
    )
    quartiles = alias_all(elements("quartiles", len(QUARTILES)), QUARTILES)
    return sketches.selectExpr("*", *quartiles).drop("quartiles")


def score_histograms(model_scores: DataFrame, bins: int) -> DataFrame:
    """Count scores per model and label in ``bins`` equal-width bins from 0 to 1, including empty bins."""
    last_bin = int(bins) - 1
    bin_expr = f"nvl2(score, CAST(least(greatest(floor(score * {last_bin + 1}), 0), {last_bin}) AS int), -1)"
    counts = aggregate(
        _unpivot_scores(model_scores).selectExpr("*", f"{bin_expr} AS bin"),
        [*_SCORE_GROUP_KEYS, "bin"],
        "count(score) AS n",
    )
    histograms = aggregate(
        counts,
        _SCORE_GROUP_KEYS,
        "map_from_entries(collect_list(struct(bin, n))) AS filled",
        "sum(n) AS total",
    )
    return histograms.selectExpr(
        "*", f"explode(sequence(0, {last_bin})) AS bin"
    ).selectExpr(
        *_SCORE_GROUP_KEYS,
        "bin",
        "coalesce(filled[bin], 0) AS n_rows",
        "try_divide(coalesce(filled[bin], 0), total) AS share",
    )


def score_correlations(model_scores: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per model and label pair, using rows where both scores are present."""
    label_pairs = list(itertools.combinations(KEYS, 2))
    stack_args = ", ".join(
        f"{index}, {a}, {b}" for index, (a, b) in enumerate(label_pairs)
    )
    score_pairs = (
        model_scores.selectExpr("model", *alias_all(map(number_or_null, SCORES), KEYS))
        .selectExpr("model", f"stack({len(label_pairs)}, {stack_args}) AS (pair, a, b)")
        .selectExpr("model", "pair", "nvl2(b, a, NULL) AS a", "nvl2(a, b, NULL) AS b")
    )
    # Detect constant columns by min and max, because their computed standard deviation may not be exactly 0.
    stats = aggregate(
        score_pairs,
        ["model", "pair"],
        "count(a) AS n_rows",
        "min(a) < max(a) AND min(b) < max(b) AS both_vary",
        "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS ratio",
    )
    labels_a, labels_b = (
        array_of(f"'{key}'" for key in keys) for keys in zip(*label_pairs)
    )
    return stats.selectExpr(
        "model",
        f"{labels_a}[pair] AS label_a",
        f"{labels_b}[pair] AS label_b",
        "n_rows",
        "if(both_vary, if(abs(ratio) > 1, signum(ratio), ratio), NULL) AS correlation",
    )


def text_profile(
    model_scores: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Compute blank, distinct and singleton counts, length statistics and value range per model and text column."""
    return aggregate(
        _value_counts(model_scores, columns),
        _TEXT_GROUP_KEYS,
        "sum(n_rows) AS n_rows",
        "sum(nvl2(value, 0, n_rows)) AS n_blank",
        "count(value) AS n_distinct",
        "count_if(value IS NOT NULL AND n_rows = 1) AS n_single",
        "min(length(value)) AS min_length",
        "max(length(value)) AS max_length",
        "try_divide(sum(length(value) * n_rows), sum(nvl2(value, n_rows, 0))) AS mean_length",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )


def top_values(
    model_scores: DataFrame, limit: int, columns: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Return the most frequent non-blank values per model and text column, with their share of the model's rows."""
    counts = _value_counts(model_scores, columns).filter("value IS NOT NULL")
    top_counts = top_n_per_group(
        counts, _TEXT_GROUP_KEYS, [F.desc("n_rows"), "value"], limit
    )
    totals = aggregate(model_scores, ["model"], "count(*) AS total")
    return top_counts.join(totals, "model").selectExpr(
        *_TEXT_GROUP_KEYS, "position", "value", "n_rows", "n_rows / total AS share"
    )


def find_matching_entries(
    model_scores: DataFrame, sheet: DataFrame, column: str, pattern: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` stores whose ``column`` matches a regex, for each model and the reviewed sheet."""
    flags = alias_all((f"CAST({flag} AS double)" for flag in SHEET_FLAGS), SCORES)
    sources = model_scores.withColumnRenamed("model", "source").unionByName(
        sheet.selectExpr("'reviewed' AS source", *IDENTITY_COLUMNS, *flags)
    )
    value_cols = label_columns("value")
    matches = aggregate(
        sources.fillna("", list(IDENTITY_COLUMNS)).filter(F.col(column).rlike(pattern)),
        ["source", *IDENTITY_COLUMNS],
        *alias_all((f"max({number_or_null(score)})" for score in SCORES), value_cols),
    )
    totals = aggregate(matches, ["source"], "count(*) AS n_matches")
    top_matches = top_n_per_group(matches, ["source"], IDENTITY_COLUMNS, limit)
    return top_matches.join(totals, "source").select(
        "source", "position", *IDENTITY_COLUMNS, "n_matches", *value_cols
    )


def _unpivot_scores(model_scores: DataFrame, *extra_cols: str) -> DataFrame:
    scores = [number_or_null(score) for score in SCORES]
    return model_scores.selectExpr("model", *extra_cols, stack_labels(score=scores))


def _value_counts(model_scores: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per model, column and value. Empty strings are counted as null."""
    values = model_scores.unpivot("model", list(columns), "column_name", "value")
    values = values.withColumn("value", F.expr("nullif(value, '')"))
    return aggregate(values, [*_TEXT_GROUP_KEYS, "value"], "count(*) AS n_rows")
