"""Quality checks on the score files before voting and on the resulting tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftag.functions.flags import pack_flags, unpack_flags
from shelftag.functions.scores import exceeds_threshold, number_or_null, to_mask
from shelftag.functions.wide import array_of, alias_all, stack_labels
from shelftag.labels import KEYS, PREDS, SCORES
from shelftag.operators.grouping import aggregate
from shelftag.operators.joins import sample_for_skew, skewed_join
from shelftag.operators.metrics import with_binary_metrics, confusion_by_label
from shelftag.operators.sheet import count_truth_masks_by_id
from shelftag.operators.voting import align_scores, scores_of, score_sum_exprs


def score_coverage(model_scores: DataFrame, expected: DataFrame) -> DataFrame:
    """Count the missing, unexpected, duplicated, conflicting and incomplete ids per model."""
    score_exprs = [number_or_null(score) for score in SCORES]
    per_id = aggregate(
        model_scores,
        ["model", "id"],
        "count(*) AS n_rows",
        " OR ".join(f"min({expr}) < max({expr})" for expr in score_exprs)
        + " AS conflicting",
        " OR ".join(f"max({expr}) IS NULL" for expr in score_exprs) + " AS incomplete",
    )
    expected_ids = expected.select("id").distinct()
    per_model = aggregate(
        per_id.join(expected_ids.withColumn("expected", F.lit(True)), "id", "left"),
        ["model"],
        "sum(n_rows) AS n_rows",
        "count(*) AS n_ids",
        "count(expected) AS n_present",
        "count_if(n_rows > 1) AS n_repeated",
        "count_if(conflicting) AS n_conflicting",
        "count_if(incomplete) AS n_incomplete",
    )
    return per_model.withColumn(
        "n_expected", expected_ids.agg(F.count("*")).scalar()
    ).selectExpr(
        "model",
        "n_rows",
        "n_ids",
        "n_expected - n_present AS n_absent",
        "n_ids - n_present AS n_unexpected",
        "n_repeated",
        "n_conflicting",
        "n_incomplete",
    )


def compare_predictors(
    model_scores: DataFrame, sheet: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Evaluate each model and each ensemble of the first n >= 2 models on the rows scored by all models."""
    ensemble_sizes = range(2, len(models) + 1)
    predictor_names = F.lit([*models, *[f"vote{size}" for size in ensemble_sizes]])
    masks = [to_mask(scores_of(model_no)) for model_no in range(len(models))]
    masks += [to_mask(score_sum_exprs(size), size / 2) for size in ensemble_sizes]
    outcomes = (
        align_scores(model_scores, models)
        .filter(F.col("n_models") == len(models))
        .selectExpr("id", f"{array_of(masks)} AS masks")
        .join(count_truth_masks_by_id(sheet), "id")
        .selectExpr("posexplode_outer(masks) AS (number, predicted)", "truth", "n")
    )
    placeholder_rows = sheet.sparkSession.range(len(masks), numPartitions=1).toDF(
        "number"
    )
    outcomes = outcomes.unionByName(placeholder_rows, allowMissingColumns=True)
    n_correct = F.col("tp") + F.col("tn")
    return with_binary_metrics(confusion_by_label(outcomes, ["number"])).select(
        predictor_names[F.col("number")].alias("predictor"),
        "label",
        F.expr("tp + fp + fn + tn AS n_rows"),
        n_correct.alias("n_correct"),
        "f1",
        (n_correct == F.max(n_correct).over(Window.partitionBy("label"))).alias(
            "is_best"
        ),
    )


def disagreement_by_store_type(
    model_scores: DataFrame, model_a: str, model_b: str
) -> DataFrame:
    """Count, per store type and label, the ids predicted positive by both, one or neither of two models.

    An id's store type is the minimum ``storetype`` among its rows from ``model_a``.
    """
    storetype_expr = "min(if(model_no = 0, coalesce(storetype, ''), NULL)) AS storetype"
    predictions = (
        align_scores(model_scores, [model_a, model_b], storetype_expr)
        .selectExpr("storetype", stack_labels(a=scores_of(0), b=scores_of(1)))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .selectExpr(
            "storetype",
            "label",
            f"{exceeds_threshold('a')} AS a",
            f"{exceeds_threshold('b')} AS b",
        )
    )
    counts = aggregate(
        predictions,
        ["storetype", "label"],
        "count_if(a AND b) AS n_both",
        "count_if(a AND NOT b) AS a_only",
        "count_if(b AND NOT a) AS b_only",
        "count_if(NOT a AND NOT b) AS n_neither",
        "count_if(a <> b) / count(*) AS disagreement",
    )
    return counts.withColumnsRenamed(
        {"a_only": f"n_{model_a}_only", "b_only": f"n_{model_b}_only"}
    )


def recall_on_known_labels(votes: DataFrame, store_masks: DataFrame) -> DataFrame:
    """Compute, per label, the vote's recall on stores known to sell it and the number of other stores tagged."""
    outcomes = _votes_to_masks(votes).join(store_masks, "id", "left")
    outcomes = outcomes.selectExpr(
        "predicted", "coalesce(known, 0) AS truth", "1L AS n"
    )
    return with_binary_metrics(confusion_by_label(outcomes)).selectExpr(
        "label", "tp + fn AS n_known", "tp AS n_found", "fp AS n_new", "recall"
    )


def tag_rates_by_location(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute, per province, city and label, the number of stores with a vote and the fraction tagged."""
    locations = candidates.select("id", "state", "city").fillna("")
    stores = skewed_join(
        locations.distinct(),
        _votes_to_masks(votes),
        "id",
        left_probe=sample_for_skew(locations).distinct(),
    )
    tag_count_exprs = alias_all(
        (f"sum({flag})" for flag in unpack_flags("predicted")), KEYS
    )
    return (
        aggregate(stores, ["state", "city"], "count(*) AS n_stores", *tag_count_exprs)
        .selectExpr("state", "city", "n_stores", stack_labels(n_tagged=KEYS))
        .selectExpr("state", "city", "label", "n_stores", "n_tagged")
        .withColumn("tag_rate", F.expr("n_tagged / n_stores"))
    )


def _votes_to_masks(votes: DataFrame) -> DataFrame:
    return votes.selectExpr(
        "id", f"{pack_flags(f'{flag} = 1' for flag in PREDS)} AS predicted"
    )
