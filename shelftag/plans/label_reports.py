"""Reports on label frequencies, row counts per pipeline stage and the manual review backlog."""

from pyspark.sql import DataFrame, SparkSession

from shelftag.operators import candidates, label_matrix, products
from shelftag.operators.metrics import confusion_by_label
from shelftag.operators.sheet import compute_label_weights, count_truth_masks_by_id
from shelftag.sources.warehouse import read_table, read_tables


def count_label_positives(spark: SparkSession, source: str) -> DataFrame:
    """Count the positive rows per label in the training matrix."""
    label_masks = products.build_store_masks(*_read_listings_and_labels(spark, source))
    return label_matrix.count_positives(
        read_table(spark, source, "stores"), label_masks
    )


def approx_label_positives(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct store and product counts per label in a single pass, using only the listings."""
    return products.estimate_label_reach(*_read_listings_and_labels(spark, source))


def label_matrix_stage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows remaining after each stage from the product extract to the training matrix."""
    store_products = products.store_products(*_read_listings_and_labels(spark, source))
    return label_matrix.count_matrix_stages(
        read_table(spark, source, "stores"), store_products
    )


def scoring_input_stage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count candidate rows at each stage before scoring, to show where they are dropped or fan out."""
    return candidates.count_scoring_stages(
        *read_tables(spark, source, "candidate_stores", "store_categories"),
        products.store_label_values(*_read_listings_and_labels(spark, source)),
    )


def label_weights(
    spark: SparkSession, source: str, *, denominator: int | None = None
) -> DataFrame:
    """Compute each label's loss weight: its positive rate among reviewed rows with a name and store type."""
    return compute_label_weights(
        candidates.filter_complete_text(read_table(spark, source, "reviewed_stores")),
        denominator,
    )


def review_changes_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Count how often manual review confirmed, removed or added each label relative to the product data."""
    label_masks = products.build_store_masks(*_read_listings_and_labels(spark, source))
    outcomes = count_truth_masks_by_id(
        read_table(spark, source, "reviewed_stores")
    ).join(label_masks, "id")
    confusion_counts = confusion_by_label(
        outcomes.withColumnRenamed("known", "predicted")
    )
    return confusion_counts.toDF(
        "label", "n_confirmed", "n_removed", "n_added", "n_neither"
    )


def stores_awaiting_review(spark: SparkSession, source: str) -> DataFrame:
    """Return the training matrix rows missing from the review sheet, with their suggested labels."""
    stores, reviewed_stores = read_tables(spark, source, "stores", "reviewed_stores")
    label_masks = products.build_store_masks(*_read_listings_and_labels(spark, source))
    return label_matrix.unreviewed_entries(stores, label_masks, reviewed_stores)


def products_awaiting_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the listed products that have no usable label, with the reason for each."""
    return products.find_unusable_products(*_read_listings_and_labels(spark, source))


def _read_listings_and_labels(spark: SparkSession, source: str) -> list[DataFrame]:
    return read_tables(spark, source, "store_skus", "sku_labels")
