"""Jobs that clean store names and segment them into words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelftag.functions.text import clean_name
from shelftag.operators.grouping import aggregate
from shelftag.operators.segmentation import Segmenter, trim_terms
from shelftag.operators.word_discovery import MIN_COUNT, StatisticalSegmenter
from shelftag.scratch import new_scratch_path
from shelftag.sizing import repartition_if_small
from shelftag.sources.csv_files import export_csv
from shelftag.sources.warehouse import read_table, read_tables
from shelftag.sources.word_lists import read_word_lists


def load_word_lists(
    spark: SparkSession, keep: Sequence[str], stop: Sequence[str]
) -> DataFrame:
    """Load the do-not-split dictionary and the stop word list from text files with one term per line."""
    terms = trim_terms(read_word_lists(spark, {"keep": keep, "stop": stop}))
    return aggregate(terms, ["kind", "term"], "count(*) AS n_lines")


def clean_store_names(spark: SparkSession, source: str) -> DataFrame:
    """Blank out branch suffixes, symbols and co-branding separators in candidate store names."""
    stores = read_table(spark, source, "candidate_stores")
    return stores.selectExpr("id", "name", f"{clean_name('name')} AS clean_name")


def segment_store_names(spark: SparkSession, source: str) -> DataFrame:
    """Segment raw candidate store names into words without splitting dictionary terms."""
    stores, terms = read_tables(spark, source, "candidate_stores", "terms")
    return Segmenter(terms).segment(repartition_if_small(stores.select("id", "name")))


def cut_store_names(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keep: Sequence[str] = (),
    stop: Sequence[str] = (),
) -> DataFrame:
    """Clean and segment candidate store names and remove stop words, for use in keyword analysis.

    Each word list is read from the warehouse unless ``keep`` or ``stop`` overrides it with text file paths.
    """
    terms = read_table(spark, source, "terms").select("term", "kind")
    for kind, paths in {"keep": keep, "stop": stop}.items():
        if paths:
            terms = terms.filter(f"kind <> '{kind}'").union(
                read_word_lists(spark, {kind: paths})
            )
    stores = repartition_if_small(
        read_table(spark, source, "candidate_stores").select("id", "name")
    )
    segmented = (
        Segmenter(terms)
        .cut(stores)
        .selectExpr("id", "name", "array_join(words, ' ') AS cut_name")
    )
    return export_csv(segmented, output or new_scratch_path(spark, "cut-names"))


def segment_names_statistically(
    spark: SparkSession, source: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Segment candidate store names by dictionary terms, then by words learnt from the names.

    A word is learnt only if it occurs at least ``min_count`` times across the distinct names.
    """
    return _fit_segmenter_on_candidates(spark, source, min_count).segmented_corpus()


def words_missing_from_dictionary(
    spark: SparkSession, source: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the words in candidate store names that are missing from the do-not-split dictionary.

    A word is included only if it occurs at least ``min_count`` times across the distinct names.
    """
    return _fit_segmenter_on_candidates(spark, source, min_count).new_words()


def _fit_segmenter_on_candidates(
    spark: SparkSession, source: str, min_count: int
) -> StatisticalSegmenter:
    stores, terms = read_tables(spark, source, "candidate_stores", "terms")
    return StatisticalSegmenter(
        Segmenter(terms), stores.select("id", "name"), min_count=min_count
    )
