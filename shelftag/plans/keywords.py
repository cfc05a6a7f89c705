"""Jobs that select store name words predictive of store type and match manually curated keywords."""

from pyspark.sql import DataFrame, SparkSession

from shelftag.operators.keywords import (
    LOW_GAIN_FRACTION,
    MAX_DOC_RATE,
    MIN_DOCS,
    WORDS_PER_CATEGORY,
    Vocabulary,
    count_words,
    top_words,
    with_keyword_matches,
)
from shelftag.operators.segmentation import Segmenter
from shelftag.sizing import repartition_if_small
from shelftag.sources.warehouse import read_tables


def prune_vocabulary(
    spark: SparkSession,
    source: str,
    *,
    min_docs: int = MIN_DOCS,
    max_doc_rate: float = MAX_DOC_RATE,
) -> DataFrame:
    """Filter the store name vocabulary by document frequency, dropping very rare and very common words."""
    return Vocabulary(_load_word_counts(spark, source), min_docs, max_doc_rate).pruned()


def filter_gain_ratio(
    spark: SparkSession, source: str, *, low_gain_share: float = LOW_GAIN_FRACTION
) -> DataFrame:
    """Score the pruned vocabulary by information gain ratio for store type and flag the lowest-scoring words."""
    return Vocabulary(_load_word_counts(spark, source)).rated(low_gain_share)


def category_keywords(
    spark: SparkSession, source: str, *, limit: int = WORDS_PER_CATEGORY
) -> DataFrame:
    """Return the most frequent store name words for each store type."""
    return top_words(_load_word_counts(spark, source), limit).select(
        "category", "position", "word", "n_docs"
    )


def select_category_features(
    spark: SparkSession,
    source: str,
    *,
    min_docs: int = MIN_DOCS,
    max_doc_rate: float = MAX_DOC_RATE,
    low_gain_share: float = LOW_GAIN_FRACTION,
    limit: int = WORDS_PER_CATEGORY,
) -> DataFrame:
    """Select the most frequent words per store type after filtering by document frequency and gain ratio."""
    vocabulary = Vocabulary(_load_word_counts(spark, source), min_docs, max_doc_rate)
    features = vocabulary.features(low_gain_share, limit)
    return features.select("category", "position", "word", "n_docs", "gain_ratio")


def match_keywords(spark: SparkSession, source: str) -> DataFrame:
    """Assign store types to candidate stores using the manually curated keyword table."""
    stores, terms = read_tables(spark, source, "candidate_stores", "terms")
    segmented = Segmenter(terms).cut(repartition_if_small(stores.select("id", "name")))
    return with_keyword_matches(segmented, terms).drop("words")


def _load_word_counts(spark: SparkSession, source: str) -> DataFrame:
    stores, terms = read_tables(spark, source, "stores", "terms")
    return count_words(stores, Segmenter(terms))
