"""Jobs that extract warehouse data into input files for manual review and the base models."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelftag.labels import KEYS
from shelftag.operators import candidates, label_matrix, products
from shelftag.schemas import CANDIDATE_EXTRACT, LABELLED_PRODUCTS
from shelftag.scratch import new_scratch_path
from shelftag.sources.csv_files import (
    ROWS_PER_FILE,
    count_rows_per_shard,
    export_csv,
    read_csv,
)
from shelftag.sources.warehouse import read_tables, run_sql

log = logging.getLogger(__name__)

STORES_PER_CHANNEL = """
    SELECT channeltype_new AS channel, category1_new AS storetype,
           count(*) AS n_rows, count(DISTINCT id) AS n_stores
    FROM {stores}
    GROUP BY channeltype_new, category1_new
"""


def query_warehouse(
    spark: SparkSession, source: str, *, sql: str = STORES_PER_CHANNEL
) -> DataFrame:
    """Run SQL over warehouse tables referenced as ``{table}``; by default, count stores per channel and type."""
    return run_sql(spark, source, sql)


def extract_labelled_products(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each store with the labelled products it sells, as input for manual review."""
    tables = read_tables(spark, source, "stores", "store_skus", "sku_labels")
    output = output or new_scratch_path(spark, "labelled-products")
    return export_csv(products.labelled_products(*tables), output)


def store_label_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the training matrix of stores and the drink labels of the products they sell.

    The product extract is staged under ``output/extract`` and the matrix is written to ``output/matrix``.
    Row counts for each cleaning step are collected as observed metrics during the write.
    """
    output = output or new_scratch_path(spark, "label-matrix")
    extract_labelled_products(spark, source, f"{output}/extract")
    extract = read_csv(spark, f"{output}/extract", LABELLED_PRODUCTS)

    row_counts = Observation()
    positive_counts = Observation()
    store_labels = label_matrix.collect_labels(extract).observe(
        row_counts,
        F.expr("sum(size(spellings)) AS without_repeats"),
        F.expr("count(*) AS grouped"),
    )
    matrix = label_matrix.build_label_matrix(store_labels)
    matrix = matrix.observe(
        positive_counts, *[F.expr(f"count_if({key} = 1) AS {key}") for key in KEYS]
    )
    exported = export_csv(matrix, f"{output}/matrix")
    log.info("Rows before dropping stores without a type: %s", row_counts.get)
    log.info("Positives per label: %s", positive_counts.get)
    return exported


def extract_candidates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export multi-source stores with their predicted category and known labels, in size-limited shards."""
    extract = candidates.build_candidate_extract(
        *read_tables(spark, source, "candidate_stores", "store_categories"),
        products.store_label_values(
            *read_tables(spark, source, "store_skus", "sku_labels")
        ),
    )
    return export_csv(
        extract, output or new_scratch_path(spark, "candidates"), rows_per_file
    )


def prepare_scoring_input(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Build the base models' scoring input from the candidate shards.

    The shards are exported to ``output/shards`` and the result is written to ``output/scoring_input``.
    """
    output = output or new_scratch_path(spark, "scoring-input")
    shards_path = f"{output}/shards"
    extract_candidates(spark, source, shards_path, rows_per_file=rows_per_file)
    for shard, n_rows in count_rows_per_shard(spark, shards_path).toLocalIterator():
        log.info("Shard %s has %d rows", shard, n_rows)
    scoring_input = candidates.scoring_input(
        read_csv(spark, shards_path, CANDIDATE_EXTRACT)
    )
    return export_csv(scoring_input, f"{output}/scoring_input")


def fallback_storetype(spark: SparkSession, source: str) -> DataFrame:
    """Fill blank store types with the predicted category so that more stores can be scored."""
    return candidates.fill_store_types(
        *read_tables(spark, source, "candidate_stores", "store_categories")
    )
