"""Select candidate stores for tagging and prepare them for scoring."""

from pyspark.sql import DataFrame

from shelftag.functions.text import is_multi_source, all_non_empty
from shelftag.operators.grouping import aggregate, stage_counts
from shelftag.operators.joins import sample_for_skew, skewed_join
from shelftag.operators.label_matrix import ENTRY_COLUMNS, select_entries
from shelftag.schemas import CANDIDATE_EXTRACT


def multi_source_stores(candidates: DataFrame) -> DataFrame:
    """Return ``id``, ``name`` and ``storetype`` for candidates that appear in multiple sources."""
    return candidates.filter(is_multi_source()).selectExpr(
        "id", "name", "category1_new AS storetype"
    )


def filter_complete_text(stores: DataFrame) -> DataFrame:
    """Keep rows that have both a name and a store type, as required by the classifiers."""
    return stores.filter(all_non_empty("name", "storetype"))


def distinct_texts(candidates: DataFrame) -> DataFrame:
    """Return the distinct (``name``, ``storetype``) pairs in which both values are non-empty."""
    return filter_complete_text(
        candidates.selectExpr("name", "category1_new AS storetype")
    ).distinct()


def deduplicate_stores(stores: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the minimum ``name`` and breaking ties by minimum ``storetype``."""
    return aggregate(stores, ["id"], "min(struct(name, storetype)) AS text").select(
        "id", "text.*"
    )


def build_candidate_extract(
    candidates: DataFrame, store_categories: DataFrame, label_values: DataFrame
) -> DataFrame:
    """Left join multi-source candidates to their known labels and predicted categories on ``id``.

    Each candidate row appears once per category and label. A missing category or label is null.
    """
    stores = candidates.filter(is_multi_source())
    predictions = _predicted_categories(store_categories)
    labelled = skewed_join(stores, label_values, "id", "left")
    joined = skewed_join(
        labelled,
        predictions,
        "id",
        "left",
        left_probe=sample_for_skew(stores),
        right_probe=sample_for_skew(predictions),
    )
    return joined.select(CANDIDATE_EXTRACT.names)


def scoring_input(extract: DataFrame) -> DataFrame:
    """Drop the location columns from the candidate extract, fill nulls with '' and deduplicate.

    The predicted category is dropped only after deduplication, so a store with two different
    predictions keeps two identical rows.
    """
    entries = select_entries(extract, "predict_category", "drink_label").fillna("")
    return entries.distinct().drop("predict_category")


def fill_store_types(candidates: DataFrame, store_categories: DataFrame) -> DataFrame:
    """Return distinct (``id``, ``storetype``, ``origin``), filling blank types with predicted categories."""
    store_types = candidates.selectExpr(
        "id", "coalesce(category1_new, '') AS storetype"
    )
    typed = (
        store_types.filter(all_non_empty("storetype"))
        .distinct()
        .selectExpr("*", "'own' AS origin")
    )
    untyped = store_types.filter("storetype = ''").select("id")
    predictions = _predicted_categories(store_categories).filter(
        all_non_empty("predict_category")
    )
    # The left side has one row per id, so only the predictions can have a hot key.
    filled = skewed_join(
        untyped.distinct(),
        predictions.distinct(),
        "id",
        "left",
        left_probe=untyped.limit(0),
        right_probe=sample_for_skew(predictions).distinct(),
    )
    return typed.union(
        filled.selectExpr(
            "id",
            "coalesce(predict_category, '')",
            "nvl2(predict_category, 'predicted', 'none')",
        )
    )


def count_scoring_stages(
    candidates: DataFrame, store_categories: DataFrame, label_values: DataFrame
) -> DataFrame:
    """Count the rows at each stage from the candidate table to the scorer, using per-id aggregates."""
    multi_source = is_multi_source()
    store_counts = aggregate(
        aggregate(select_entries(candidates), ENTRY_COLUMNS, "count(*) AS n"),
        ["id"],
        "sum(n) AS n_all",
        f"sum(if({multi_source}, n, 0)) AS n_multi_source",
        f"count_if({multi_source}) AS n_entries",
        f"count_if({multi_source} AND {all_non_empty('name', 'storetype')}) AS n_scorable",
    )
    prediction_counts = _count_values_per_id(
        _predicted_categories(store_categories), "predict_category", "guesses"
    )
    label_counts = _count_values_per_id(label_values, "drink_label", "labels")
    return stage_counts(
        store_counts.join(prediction_counts, "id", "left")
        .join(label_counts, "id", "left")
        .fillna(1),
        candidates="n_all",
        multi_source="n_multi_source",
        extracted="n_multi_source * all_guesses * all_labels",
        prepared="n_entries * distinct_guesses * distinct_labels",
        scorable="n_scorable * distinct_guesses * distinct_labels",
        stores="least(n_scorable, 1)",
    )


def _predicted_categories(store_categories: DataFrame) -> DataFrame:
    return store_categories.selectExpr("store_id AS id", "predict_category")


def _count_values_per_id(df: DataFrame, column: str, suffix: str) -> DataFrame:
    return aggregate(
        df,
        ["id"],
        f"count(*) AS all_{suffix}",
        f"count(DISTINCT coalesce({column}, '')) AS distinct_{suffix}",
    )
