"""Word vectors learnt from co-occurrence counts.

Skip-gram implicitly factorises a matrix of pointwise mutual information (Levy and Goldberg, 2014).
Here that matrix is computed exactly and factorised by a randomised range finder (Halko, Martinsson
and Tropp, 2011). The corpus is read once, every step is a join or an aggregation, and the vocabulary
is never collected to a single node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.arrow import matrix_to_lists, lists_to_matrix
from shelftag.functions.draws import SEED, random_uniform
from shelftag.functions.wide import array_of, elements
from shelftag.operators.grouping import aggregate
from shelftag.operators.joins import sample_for_skew, skewed_join
from shelftag.scratch import checkpoint
from shelftag.sizing import task_count

VECTOR_SIZE = 32
WINDOW = 2
MIN_CONTEXTS = 5
POWER_ITERATIONS = 2


def learn_word_vectors(
    texts: DataFrame,
    size: int = VECTOR_SIZE,
    window: int = WINDOW,
    min_contexts: int = MIN_CONTEXTS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``word`` and ``vector`` for the ``words`` of the texts with at least ``min_contexts`` co-occurrences.

    Words that share contexts within ``window`` positions get similar vectors.
    """
    matrix = _positive_pmi(_count_cooccurrences(texts, window), min_contexts)
    matrix = checkpoint(
        matrix.repartition(task_count(texts.sparkSession), "word", "context")
    )
    random_projection = [
        f"({random_uniform(seed, 'start', 'context', str(axis))} - 0.5)"
        for axis in range(size)
    ]
    vectors = _weighted_sums(matrix, "word", random_projection)
    for _ in range(POWER_ITERATIONS):
        basis = _rescale_principal_axes(checkpoint(vectors), size, exponent=0).toDF(
            "context", "vector"
        )
        products = skewed_join(matrix, basis, "context")
        vectors = _weighted_sums(products, "word", elements("vector", size))
    return _rescale_principal_axes(checkpoint(vectors), size, exponent=0.5)


def _count_cooccurrences(texts: DataFrame, window: int) -> DataFrame:
    """Count the co-occurrences of each ``word`` and ``context`` within a symmetric window."""

    def pairs_expr(distance: int) -> str:
        length = f"greatest(size(words) - {distance}, 0)"
        left_words, right_words = (
            f"slice(words, {start}, {length})" for start in (1, 1 + distance)
        )
        return f"CAST(arrays_zip({left_words}, {right_words}) AS array<struct<a: string, b: string>>)"

    pairs = ", ".join(pairs_expr(distance) for distance in range(1, window + 1))
    symmetric_pairs = texts.selectExpr(f"inline(concat({pairs}))").selectExpr(
        "stack(2, a, b, b, a) AS (word, context)"
    )
    return checkpoint(aggregate(symmetric_pairs, ["word", "context"], "count(*) AS n"))


def _positive_pmi(counts: DataFrame, min_contexts: int) -> DataFrame:
    """Return the positive entries of the symmetric PMI matrix as ``word``, ``context`` and ``weight``."""
    totals = aggregate(counts, ["word"], "sum(n) AS n_word").filter(
        F.col("n_word") >= min_contexts
    )
    entries = skewed_join(counts, totals, "word")
    entries = skewed_join(
        entries,
        totals.toDF("context", "n_context"),
        "context",
        left_probe=sample_for_skew(counts),
    )
    return (
        entries.withColumn("n_all", counts.agg(F.sum("n")).scalar())
        .selectExpr("word", "context", "ln(n / n_word * n_all / n_context) AS weight")
        .filter("weight > 0")
    )


def _weighted_sums(df: DataFrame, key: str, value_exprs: list[str]) -> DataFrame:
    sums = array_of(f"sum(weight * {expr})" for expr in value_exprs)
    return aggregate(df, [key], f"{sums} AS vector")


def _rescale_principal_axes(
    vectors: DataFrame, size: int, exponent: float
) -> DataFrame:
    """Rotate the vectors onto their principal axes and raise their singular values to ``exponent``.

    Only the ``size`` x ``size`` Gram matrix is collected to the driver.
    """
    entries = vectors.selectExpr("vector", "posexplode(vector) AS (axis, weight)")
    gram = np.zeros((size, size))
    for axis, row in _weighted_sums(
        entries, "axis", elements("vector", size)
    ).collect():
        gram[axis] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-12
    scales = np.where(is_nonzero, eigenvalues, 1) ** ((exponent - 1) / 2) * is_nonzero
    signs = np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(size)])
    projection = (eigenvectors * signs * scales)[:, ::-1]

    def project(column: pa.Array) -> pa.Array:
        return matrix_to_lists(lists_to_matrix(column) @ projection)

    return vectors.withColumn("vector", F.arrow_udf(project, "array<double>")("vector"))
