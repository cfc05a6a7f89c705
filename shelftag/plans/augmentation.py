"""Jobs for word similarity and for synonym-based augmentation of training names."""

from pyspark.sql import DataFrame, SparkSession

from shelftag.functions.draws import SEED
from shelftag.functions.text import has_words
from shelftag.operators import augmentation, synonyms, word_vectors
from shelftag.operators.augmentation import EDIT_RATE, NUM_AUG
from shelftag.operators.segmentation import Segmenter
from shelftag.scratch import checkpoint, new_scratch_path
from shelftag.sizing import repartition_if_small
from shelftag.sources.csv_files import export_csv
from shelftag.sources.files import export_parquet
from shelftag.sources.warehouse import read_table, read_tables


def train_word_vectors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = word_vectors.VECTOR_SIZE,
    window: int = word_vectors.WINDOW,
    min_contexts: int = word_vectors.MIN_CONTEXTS,
    seed: int = SEED,
) -> DataFrame:
    """Train word vectors on the distinct candidate store names and write them as Parquet.

    The output has the same schema as the warehouse's ``word_vectors`` table and can replace it. A word gets a
    vector only if it has at least ``min_contexts`` co-occurrences.
    """
    output = output or new_scratch_path(spark, "word-vectors")
    stores, terms = read_tables(spark, source, "candidate_stores", "terms")
    names = Segmenter(terms).segment(
        repartition_if_small(stores.select("name").distinct())
    )
    return export_parquet(
        word_vectors.learn_word_vectors(names, size, window, min_contexts, seed), output
    )


def nearest_synonyms(
    spark: SparkSession, source: str, *, k: int = synonyms.SYNONYMS_PER_WORD
) -> DataFrame:
    """Find the most similar words for every word in the training names. Unknown words map to themselves."""
    sheet, terms, vectors = read_tables(
        spark, source, "reviewed_stores", "terms", "word_vectors"
    )
    names = Segmenter(terms).segment(repartition_if_small(sheet.select("name")))
    words = _distinct_words(names)
    return synonyms.with_self_synonym_fallback(
        synonyms.nearest_words(vectors, words, k), words
    )


def approx_nearest_synonyms(
    spark: SparkSession,
    source: str,
    *,
    k: int = synonyms.SYNONYMS_PER_WORD,
    recall: float = synonyms.TARGET_RECALL,
) -> DataFrame:
    """Build the synonym table by approximate search, for vocabularies too large for pairwise comparison."""
    return synonyms.approximate_nearest_words(
        read_table(spark, source, "word_vectors"), k, recall
    )


def replace_synonyms(
    spark: SparkSession, source: str, *, rate: float = EDIT_RATE, seed: int = SEED
) -> DataFrame:
    """Generate a variant of each training name by replacing words with synonyms."""
    df = with_words_and_synonyms(_read_named_rows(spark, source), source)
    return augmentation.replace_words(df, rate, seed).select(
        "row_id", "words", "n_edits", "augmented"
    )


def insert_synonym(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Generate a variant of each training name by inserting a synonym of one of its words."""
    df = augmentation.insert_word(
        with_words_and_synonyms(_read_named_rows(spark, source), source), seed
    )
    return df.select(
        "row_id", "words", "source_word", "inserted", "position", "augmented"
    )


def swap_words(
    spark: SparkSession, source: str, *, rate: float = EDIT_RATE, seed: int = SEED
) -> DataFrame:
    """Generate a variant of each training name by swapping words."""
    df = Segmenter(read_table(spark, source, "terms")).segment(
        _read_named_rows(spark, source)
    )
    return augmentation.swap_positions(df, rate, seed).select(
        "row_id", "words", "n_edits", "augmented"
    )


def augment_store_names(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    num_aug: float = NUM_AUG,
    replace_rate: float = EDIT_RATE,
    swap_rate: float = EDIT_RATE,
    vectors: str | None = None,
    synonym_table: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Augment the training sheet with variants of each name, using synonym replacement and word swaps.

    ``vectors`` is the path to an output of :func:`train_word_vectors` and overrides the warehouse's vectors.
    ``synonym_table`` is the path to a saved result of either synonym search; if given, the search is skipped.
    """
    df = with_words_and_synonyms(
        _read_named_rows(spark, source), source, vectors, synonym_table
    )
    variants = augmentation.generate_variants(
        df, num_aug, replace_rate, swap_rate, seed
    ).selectExpr(
        "row_id",
        "technique",
        "variant",
        "storetype",
        "array_join(words, ' ') AS source",
        "array_join(augmented, ' ') AS augmented",
    )
    return export_csv(variants, output or new_scratch_path(spark, "augmented-names"))


def with_words_and_synonyms(
    df: DataFrame,
    source: str,
    vectors: str | None = None,
    synonym_table: str | None = None,
) -> DataFrame:
    """Add each name's ``words`` and their ``synonyms``, using the warehouse's dictionary and vectors.

    The synonym search covers only the words that occur in the names.
    """
    spark = df.sparkSession
    segmented = Segmenter(read_table(spark, source, "terms")).segment(df)
    if synonym_table:
        return augmentation.with_synonyms(segmented, spark.read.parquet(synonym_table))
    vectors_df = (
        spark.read.parquet(vectors)
        if vectors
        else read_table(spark, source, "word_vectors")
    )
    segmented = checkpoint(segmented)
    return augmentation.with_synonyms(
        segmented, synonyms.nearest_words(vectors_df, _distinct_words(segmented))
    )


def _distinct_words(segmented: DataFrame) -> DataFrame:
    return checkpoint(
        segmented.selectExpr("explode(array_distinct(words)) AS word").distinct()
    )


def _read_named_rows(spark: SparkSession, source: str) -> DataFrame:
    sheet = read_table(spark, source, "reviewed_stores")
    return repartition_if_small(
        sheet.filter(has_words("name")).select("row_id", "name", "storetype")
    )
