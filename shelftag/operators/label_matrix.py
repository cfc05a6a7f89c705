"""Build the training matrix of drink labels derived from each store's products.

An *entry* of the matrix is a distinct (id, name, appcode, storetype), with nulls coalesced to ''.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.flags import label_mask, unpack_flags
from shelftag.functions.text import all_non_empty
from shelftag.functions.wide import array_of, alias_all, stack_labels
from shelftag.labels import KEYS
from shelftag.operators.grouping import aggregate, stage_counts
from shelftag.operators.joins import sample_for_skew, skewed_join

ENTRY_COLUMNS = ("id", "name", "appcode", "storetype")


def select_entries(stores: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the entry columns of each store row, followed by ``extra_exprs``."""
    coalesced = (
        f"coalesce({column}, '')"
        for column in ("id", "name", "appcode", "category1_new")
    )
    return stores.selectExpr(*alias_all(coalesced, ENTRY_COLUMNS), *extra_exprs)


def collect_labels(labelled_products: DataFrame) -> DataFrame:
    """Return one row per entry with its distinct label ``spellings`` (null as '') and their bitmask."""
    return aggregate(
        select_entries(labelled_products, "coalesce(drink_label, '') AS spelling"),
        ENTRY_COLUMNS,
        "collect_set(spelling) AS spellings",
        f"bit_or({label_mask('spelling')}) AS known",
    )


def build_label_matrix(entry_labels: DataFrame) -> DataFrame:
    """Return the entries that have a store type, with their labels as a set, nine flags and a vector.

    Blank labels are not dropped until this step, so a store with no other labels is kept with nine zeros.
    """
    flags = unpack_flags("known")
    return entry_labels.filter(all_non_empty("storetype")).selectExpr(
        *ENTRY_COLUMNS,
        "sort_array(array_remove(spellings, '')) AS drink_label",
        *alias_all(flags, KEYS),
        f"{array_of(flags)} AS labels_token",
    )


def entries_with_truth(
    stores: DataFrame, store_labels: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return matrix entries with ``truth``, a multi-hot vector over ``labels`` built from ``store_labels`` by id."""
    flags = [
        F.max(F.col("drink_label").eqNullSafe(label).cast("int")) for label in labels
    ]
    truth = store_labels.groupBy("id").agg(F.array(*flags).alias("truth"))
    return skewed_join(
        _entries_with_store_type(stores),
        truth,
        "id",
        left_probe=_entries_with_store_type(sample_for_skew(stores)),
    )


def count_positives(stores: DataFrame, store_masks: DataFrame) -> DataFrame:
    """Count the positive matrix entries per label, along with the total number of entries."""
    entry_counts = aggregate(_entries_with_store_type(stores), ["id"], "count(*) AS n")
    sum_exprs = [f"coalesce(sum(n * {flag}), 0)" for flag in unpack_flags("known")]
    totals = aggregate(
        entry_counts.join(store_masks, "id"),
        [],
        *alias_all(sum_exprs, KEYS),
        "coalesce(sum(n), 0) AS n_entries",
    )
    return totals.selectExpr(stack_labels(positives=KEYS), "n_entries")


def unreviewed_entries(
    stores: DataFrame, store_masks: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Return the entries whose id is not in the review sheet, with their suggested labels."""
    unreviewed_masks = store_masks.join(
        sheet.select("id").distinct(), "id", "left_anti"
    )
    entries = skewed_join(
        _entries_with_store_type(stores),
        unreviewed_masks,
        "id",
        left_probe=_entries_with_store_type(sample_for_skew(stores)),
    )
    return entries.selectExpr(
        *ENTRY_COLUMNS, f"{array_of(unpack_flags('known'))} AS labels_token"
    )


def count_matrix_stages(stores: DataFrame, store_products: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage from the product extract to the matrix.

    Each stage's count is derived by multiplying per-id store and product counts, so the extract
    itself is never materialized.
    """
    entries = aggregate(
        select_entries(stores.distinct()), ENTRY_COLUMNS, "count(*) AS n_variants"
    )
    store_counts = aggregate(
        entries,
        ["id"],
        "sum(n_variants) AS n_variants",
        "count(*) AS n_entries",
        f"count_if({all_non_empty('storetype')}) AS n_typed",
    )
    product_counts = aggregate(
        store_products,
        ["id"],
        "count(*) AS n_products",
        "count(DISTINCT coalesce(drink_label, '')) AS n_spellings",
    )
    return stage_counts(
        store_counts.join(product_counts, "id"),
        extracted="n_variants * n_products",
        distinct="n_entries * n_spellings",
        grouped="n_entries",
        typed="n_typed",
    )


def _entries_with_store_type(stores: DataFrame) -> DataFrame:
    return select_entries(stores.filter(all_non_empty("category1_new"))).distinct()
