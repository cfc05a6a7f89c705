"""Select keywords from store names that discriminate between store types.

A *document* is a distinct (id, name, type) with a non-empty name and type; its words come from segmenting the name.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.scores import binary_entropy
from shelftag.functions.text import all_non_empty
from shelftag.operators.grouping import aggregate, top_n_per_group
from shelftag.operators.joins import skewed_join
from shelftag.operators.lookups import with_known_words
from shelftag.operators.ordering import Ordering
from shelftag.operators.segmentation import Segmenter, trim_terms
from shelftag.scratch import checkpoint
from shelftag.sizing import repartition_if_small

# Keep words that occur in at least 10 documents and at most 75% of them, excluding the bottom
# 20% by gain ratio. Each store type keeps its top 180 words.
MIN_DOCS = 10
MAX_DOC_RATE = 0.75
LOW_GAIN_FRACTION = 0.2
WORDS_PER_CATEGORY = 180


def count_words(stores: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Count documents (``n_docs``) per ``category`` and ``word``. The null-word row holds the category total."""
    documents = stores.filter(all_non_empty("name", "category1_new"))
    documents = documents.selectExpr(
        "id", "name", "category1_new AS category"
    ).distinct()
    document_words = segmenter.cut(
        repartition_if_small(documents.drop("id"))
    ).selectExpr(
        "category", "explode(concat(array_distinct(words), array(NULL))) AS word"
    )
    return aggregate(document_words, ["category", "word"], "count(*) AS n_docs")


def top_words(word_counts: DataFrame, limit: int = WORDS_PER_CATEGORY) -> DataFrame:
    """Return each category's most frequent words with their ``position``, breaking ties by code point."""
    words = word_counts.filter("word IS NOT NULL")
    return top_n_per_group(words, ["category"], [F.desc("n_docs"), "word"], limit)


class Vocabulary:
    """Feature selection on the result of :func:`count_words`, which is computed only once."""

    def __init__(
        self,
        word_counts: DataFrame,
        min_docs: int = MIN_DOCS,
        max_doc_rate: float = MAX_DOC_RATE,
    ):
        self._counts = checkpoint(word_counts)
        self._n_documents = (
            self._counts.filter("word IS NULL").agg(F.sum("n_docs")).first()[0] or 1
        )
        self._doc_range = min_docs, max_doc_rate * self._n_documents

    def pruned(self) -> DataFrame:
        """Return ``word``, ``n_docs`` and ``doc_rate`` for words within the document frequency bounds."""
        return self._per_word(self._counts)

    def rated(self, low_gain_fraction: float = LOW_GAIN_FRACTION) -> DataFrame:
        """Return the pruned words with their information ``gain``, ``gain_ratio`` and a ``kept`` flag.

        Mutual information is symmetric, so the gain is computed as H(word) - H(word | category). That
        sum needs only the categories in which the word occurs.
        """
        category_sizes = self._counts.filter("word IS NULL").selectExpr(
            "category", "n_docs AS size"
        )
        conditional_entropy = (
            f"sum(size * {binary_entropy('n_docs / size')}) / {self._n_documents}"
        )
        words = self._per_word(
            skewed_join(self._counts, category_sizes, "category"),
            f"{conditional_entropy} AS within",
        )
        entropy = binary_entropy("doc_rate")
        gains = words.selectExpr(
            "word",
            "n_docs",
            f"greatest({entropy} - within, 0) AS gain",
            f"coalesce(try_divide(gain, {entropy}), 0) AS gain_ratio",
            "round(gain_ratio, 9) AS rounded",
        )
        ordering = Ordering.ascending(checkpoint(gains), "rounded", tie="word")
        split_df = ordering.with_part(
            lambda n_words: [int(Fraction(str(low_gain_fraction)) * n_words)]
        )
        return split_df.selectExpr(
            "word", "n_docs", "gain", "gain_ratio", "part = 1 AS kept"
        )

    def features(
        self,
        low_gain_fraction: float = LOW_GAIN_FRACTION,
        limit: int = WORDS_PER_CATEGORY,
    ) -> DataFrame:
        """Return each category's most frequent words among those that pass feature selection."""
        selected_words = (
            self.rated(low_gain_fraction).filter("kept").select("word", "gain_ratio")
        )
        return top_words(self._counts.join(selected_words, "word"), limit)

    def _per_word(self, counts: DataFrame, *extra_aggs: str) -> DataFrame:
        words = aggregate(
            counts.filter("word IS NOT NULL"),
            ["word"],
            "sum(n_docs) AS n_docs",
            *extra_aggs,
        )
        in_range = F.col("n_docs").between(*self._doc_range)
        return words.filter(in_range).withColumn(
            "doc_rate", F.col("n_docs") / self._n_documents
        )


def with_keyword_matches(stores: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the sorted ``keywords`` found in each store's ``words`` and the ``categories`` they map to."""
    keywords = trim_terms(
        terms.filter(f"kind = 'keyword' AND {all_non_empty('category')}")
    )
    lookup_df = aggregate(keywords, ["term"], "collect_set(category)").toDF(
        "word", "value"
    )
    return with_known_words(stores, "words", "words", lookup_df).selectExpr(
        *stores.columns,
        "sort_array(map_keys(known)) AS keywords",
        "sort_array(array_distinct(flatten(map_values(known)))) AS categories",
    )
