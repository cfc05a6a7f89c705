"""Store product labels derived from product listings and the manually maintained label table.

Join keys are compared as exact strings, and null keys never match. Only products with a name are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.flags import label_mask, unpack_flags
from shelftag.functions.sketches import approx_distinct
from shelftag.functions.text import all_non_empty
from shelftag.functions.wide import stack_labels
from shelftag.operators.grouping import aggregate, all_labels
from shelftag.operators.joins import sample_for_skew, skewed_join
from shelftag.schemas import LABELLED_PRODUCTS
from shelftag.scratch import checkpoint
from shelftag.sizing import fits_broadcast


def filter_named_products(sku_labels: DataFrame) -> DataFrame:
    """Return the label table rows with a non-null product name. Empty names are kept."""
    return sku_labels.filter("sku_name IS NOT NULL")


def build_product_masks(sku_labels: DataFrame) -> DataFrame:
    """Return one row per named ``sku_code``, with its label bitmask in ``known``."""
    mask_expr = f"bit_or({label_mask('drink_label')}) AS known"
    return aggregate(filter_named_products(sku_labels), ["sku_code"], mask_expr)


def build_store_masks(store_skus: DataFrame, sku_labels: DataFrame) -> DataFrame:
    """Return one row per store ``id`` that lists a named product, with its label bitmask in ``known``."""
    listings = skewed_join(store_skus, build_product_masks(sku_labels), "sku_code")
    return aggregate(_key_by_store_id(listings), ["id"], "bit_or(known) AS known")


def store_label_values(store_skus: DataFrame, sku_labels: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``drink_label``) pairs of all stores, including blank and unknown labels."""
    label_values = (
        filter_named_products(sku_labels).select("sku_code", "drink_label").distinct()
    )
    return (
        _key_by_store_id(skewed_join(store_skus, label_values, "sku_code"))
        .select("id", "drink_label")
        .distinct()
    )


def store_products(
    store_skus: DataFrame, sku_labels: DataFrame, skew_sample: DataFrame | None = None
) -> DataFrame:
    """Return the distinct combinations of store ``id`` and listed named product.

    ``skew_sample`` is an optional precomputed, deduplicated sample of ``store_skus`` for skew detection.
    """
    products = filter_named_products(sku_labels)
    if fits_broadcast(products.select("sku_code")):
        # About half of the listings have no matching product, so filter them out before the first shuffle.
        store_skus = store_skus.join(
            products.select("sku_code"), "sku_code", "left_semi"
        )
    listed_products = skewed_join(
        store_skus.distinct(),
        products.distinct(),
        "sku_code",
        left_probe=(
            sample_for_skew(store_skus).distinct()
            if skew_sample is None
            else skew_sample
        ),
        right_probe=sample_for_skew(products).distinct(),
    )
    return _key_by_store_id(listed_products)


def labelled_products(
    stores: DataFrame, store_skus: DataFrame, sku_labels: DataFrame
) -> DataFrame:
    """Join each distinct store row to the distinct named products that it lists.

    The three narrow inputs are deduplicated before joining, which avoids shuffling the wide result.
    """
    skew_sample = sample_for_skew(store_skus).distinct()
    if not (fits_broadcast(stores) or fits_broadcast(sku_labels)):
        # Checkpoint the sample: both joins use it to detect hot keys, and sampling scans the whole table.
        skew_sample = checkpoint(skew_sample)
    joined = skewed_join(
        store_products(store_skus, sku_labels, skew_sample),
        stores.distinct(),
        "id",
        left_probe=_key_by_store_id(skew_sample),
        right_probe=sample_for_skew(stores).distinct(),
    )
    return joined.select(LABELLED_PRODUCTS.names)


def find_unusable_products(store_skus: DataFrame, sku_labels: DataFrame) -> DataFrame:
    """Return listed products that map to none of the nine labels, with the reason and listing and store counts."""
    is_named = "sku_name IS NOT NULL"
    reasons = aggregate(
        sku_labels,
        ["sku_code"],
        f"""CASE WHEN any({is_named} AND {label_mask("drink_label")} > 0) THEN 'usable'
                 WHEN any({is_named} AND {all_non_empty("drink_label")}) THEN 'unknown_label'
                 WHEN any({is_named}) THEN 'unlabelled'
                 ELSE 'unnamed' END AS reason""",
    )
    listing_counts = aggregate(
        store_skus.filter(all_non_empty("sku_code")),
        ["sku_code"],
        "count(*) AS n_listings",
        "count(DISTINCT nullif(store_id, '')) AS n_stores",
    )
    return (
        listing_counts.join(reasons, "sku_code", "left")
        .selectExpr(
            "sku_code", "coalesce(reason, 'absent') AS reason", "n_listings", "n_stores"
        )
        .filter("reason <> 'usable'")
    )


def estimate_label_reach(store_skus: DataFrame, sku_labels: DataFrame) -> DataFrame:
    """Return the listing count and approximate distinct store and product counts for each label."""
    product_labels = (
        build_product_masks(sku_labels)
        .selectExpr("sku_code", stack_labels(carried=unpack_flags("known")))
        .filter("carried = 1")
    )
    listings = skewed_join(
        store_skus.filter(all_non_empty("store_id")), product_labels, "sku_code"
    )
    return aggregate(
        listings.unionByName(
            all_labels(listings.sparkSession), allowMissingColumns=True
        ),
        ["label"],
        "count(store_id) AS n_listings",
        f"{approx_distinct('store_id')} AS approx_stores",
        f"{approx_distinct('sku_code')} AS approx_products",
    )


def _key_by_store_id(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("store_id").isNotNull()).withColumnRenamed(
        "store_id", "id"
    )
