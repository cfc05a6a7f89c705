"""Rank documents by quality from pairwise preferences (Bradley and Terry, 1952) and keep the top fraction.

A text's *strength* is a weighted sum of its features. The probability that one text is preferred to another is the
logistic function of their difference in strength.

1. Preference pairs are supplied or sampled from 0/1 labels, pairing each document with a few of the opposite class.
2. The weights minimise the logistic loss on the feature differences of a bounded sample of the pairs.
3. Each text is scored within its partition. Texts are never shuffled.
4. The threshold is a quantile of all document strengths, computed from their histogram.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftag.functions.draws import SEED, draw
from shelftag.llm.arrays import sizes_to_offsets, release_memory, disable_huge_pages
from shelftag.llm.blocks import map_batches
from shelftag.llm.tables import select_id_and_text, repartition_small_table, stage
from shelftag.llm.text_features import N_FEATURES, text_features
from shelftag.llm.texts import Texts
from shelftag.models.network import sigmoid
from shelftag.operators.grouping import aggregate
from shelftag.operators.ordering import Ordering

PAIRS_PER_DOCUMENT = 4
MAX_PAIRS = 16_384
RIDGE = 1e-4
# Strengths are clipped to this magnitude and binned at this width, which bounds the size of their histogram.
MAX_STRENGTH = 50
BIN_WIDTH = 1e-3

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """Feature weights, and an offset that centres 0 between the winners and losers of the training pairs."""

    weights: np.ndarray
    offset: float

    def strengths(self, texts: Texts) -> np.ndarray:
        """Compute each text's strength. Unlike a matrix product, a row-wise sum is bit-identical for equal texts."""
        features, n_words = text_features(texts)
        strengths = (features * self.weights).sum(axis=1) + self.offset
        return np.where(
            n_words > 0, strengths.clip(-MAX_STRENGTH, MAX_STRENGTH), -MAX_STRENGTH
        )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    keep_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and classify each row of ``documents`` by its text alone.

    Returns ``doc_id``, ``strength``, ``score`` and ``predicted``; see :func:`with_prediction`. The top ``keep_share``
    of all rows are predicted positive; the default comes from :func:`estimate_positive_rate`. The ranker is fitted
    on at most ``max_pairs`` pairs, while the positive rate and the threshold use all labels and all rows.

    Null texts and texts without words get the lowest strength, and very long texts are processed in full. Identical
    texts get the same score and prediction. Every row is classified, even if its id is null or duplicated. Labels that
    are null, neither 0 nor 1, or conflicting are ignored. If the labels have only one class, all rows are assigned to
    it, and without labels all rows are kept. Empty input gives an empty result, and other columns are ignored.
    """
    docs_df = select_id_and_text(documents)
    valid_labels_df = stage(
        _unambiguous_labels(labels).join(
            docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
        ),
        "labels",
    )
    ranker = train_ranker(
        docs_df, preferences_from_labels(valid_labels_df), max_pairs=max_pairs
    )
    ranked_df = stage(
        with_strength(ranker, repartition_small_table(docs_df)).drop("text"),
        "strengths",
    )
    positive_rate = (
        estimate_positive_rate(ranked_df, valid_labels_df)
        if keep_share is None
        else keep_share
    )
    return with_prediction(ranked_df, strength_quantile(ranked_df, 1 - positive_rate))


def preferences_from_labels(
    labels: DataFrame, *, rivals: int = PAIRS_PER_DOCUMENT, seed: int = SEED
) -> DataFrame:
    """Return distinct (``better_id``, ``worse_id``) rows, pairing each id with ``rivals`` ids of the opposite class.

    Opponents are assigned round-robin from a random order, so they are used evenly and the number of pairs grows
    linearly with the number of labels.
    """
    order = Ordering.shuffled(
        _unambiguous_labels(labels), "doc_id", seed, "rivals", "quality"
    )
    is_positive = F.col("quality") == 1
    indexed_df = order.with_position()
    n_opponents = F.when(is_positive, order.group_sizes.get(0, 1)).otherwise(
        order.group_sizes.get(1, 1)
    )
    exploded_df = indexed_df.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(rivals - 1)))
    )
    opponent_position = (F.col("position") * rivals + F.col("turn")) % n_opponents
    opponent_keys_df = exploded_df.select(
        F.col("doc_id"), 1 - F.col("quality"), opponent_position
    ).toDF("own_id", "quality", "position")
    pairs_df = opponent_keys_df.join(indexed_df, ["quality", "position"])
    better_expr = "if(quality = 1, doc_id, own_id) AS better_id"
    worse_expr = "if(quality = 1, own_id, doc_id) AS worse_id"
    return pairs_df.selectExpr(better_expr, worse_expr).distinct()


def train_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = MAX_PAIRS,
    ridge: float = RIDGE,
    seed: int = SEED,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` rows of ``preferences`` (``better_id``, ``worse_id``), sampled by hash.

    Pairs may be duplicated or conflicting. Pairs with a null or unknown id are ignored, and documents that share an id
    are deduplicated deterministically. Without pairs, all texts with at least one word get the same strength.
    """
    pairs_df = preferences.select(
        F.col("better_id").cast("bigint"), F.col("worse_id").cast("bigint")
    ).dropna()
    pairs_df = stage(
        pairs_df.orderBy(F.expr(draw(seed, "pairs", *pairs_df.columns))).limit(
            max_pairs
        ),
        "preferences",
    )
    # Safe to broadcast: there are at most two ids per pair.
    pair_ids_df = F.broadcast(
        pairs_df.select(
            F.explode(F.array(*pairs_df.columns)).alias("doc_id")
        ).distinct()
    )
    sample_df = repartition_small_table(select_id_and_text(documents)).join(
        pair_ids_df, "doc_id", "left_semi"
    )
    doc_features = map_batches(
        sample_df, _packed_features, "doc_id bigint, features binary"
    )
    doc_features = (
        doc_features.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )

    ids = doc_features["doc_id"].to_numpy()
    features = Texts.of(doc_features["features"]).data.view(np.float32)
    pair_ids = np.array(
        [
            column.to_numpy()
            for column in pairs_df.orderBy(pairs_df.columns).toArrow().columns
        ]
    )
    winners, losers = features.reshape(-1, N_FEATURES)[
        np.searchsorted(ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)])
    ]
    if not len(winners):
        return Ranker(np.zeros(N_FEATURES), 0.0)
    weights = fit_bradley_terry(np.subtract(winners, losers, dtype=float), ridge)
    return Ranker(
        weights, -float((winners.mean(axis=0) + losers.mean(axis=0)) @ weights) / 2
    )


def fit_bradley_terry(differences: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Fit weights by Newton's method, minimising the L2-regularised mean logistic loss on winner-minus-loser rows."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).mean()
            + ridge / 2 * weights @ weights
        )

    n_pairs, weights = len(differences), np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = sigmoid(-(differences @ weights))
        gradient = ridge * weights - error_prob @ differences / n_pairs
        weighted = (
            differences * np.sqrt(error_prob * (1 - error_prob) / n_pairs)[:, None]
        )
        step = np.linalg.solve(
            weighted.T @ weighted + ridge * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def with_strength(ranker: Ranker, documents: DataFrame) -> DataFrame:
    """Add or replace the ``strength`` column, computed from each row's full ``text`` without a shuffle."""

    def rank(texts: pa.Array) -> pa.Array:
        disable_huge_pages()
        strengths = np.concatenate(
            [ranker.strengths(chunk) for chunk in Texts.of(texts).slices()]
        )
        release_memory()
        return pa.array(strengths)

    # Marked nondeterministic so that Spark does not inline the UDF into a later filter and score each text twice.
    strength_udf = F.arrow_udf(rank, "double").asNondeterministic()
    return documents.withColumn("strength", strength_udf(F.col("text").cast("string")))


def estimate_positive_rate(ranked_df: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of rows in ``ranked_df`` that would be labelled 1 (Bella et al., 2010).

    Labelled rows are rarely representative of the corpus, so the rate is interpolated from where the overall mean win
    probability lies between the means of the negative and positive labelled rows. Falls back to the positive rate of
    the labels if the ranker does not separate the two classes, and to 1 if there are no labels.
    """
    per_doc_df = aggregate(
        ranked_df,
        ["doc_id"],
        "sum(1 / (1 + exp(-strength))) AS chance",
        "count(*) AS n_rows",
    )
    mean_exprs = (
        f"round(sum(chance) FILTER (WHERE {condition}) / sum(n_rows) FILTER (WHERE {condition}), 9)"
        for condition in ("true", "quality = 0", "quality = 1")
    )
    labelled_df = per_doc_df.join(_unambiguous_labels(labels), "doc_id", "left")
    overall_mean, negative_mean, positive_mean, labelled_rate = aggregate(
        labelled_df, [], *mean_exprs, "avg(quality)"
    ).first()
    if negative_mean is None or positive_mean is None or positive_mean <= negative_mean:
        return 1.0 if labelled_rate is None else labelled_rate
    return float(
        np.clip((overall_mean - negative_mean) / (positive_mean - negative_mean), 0, 1)
    )


def strength_quantile(ranked_df: DataFrame, quantile: float) -> float:
    """Return the strength threshold closest to ``quantile`` that ties allow, preferring the lower of two equally close.

    The threshold lies midway between two non-empty bins, so rows of equal strength always fall on the same side.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("A share lies between 0 and 1")
    histogram = (
        ranked_df.groupBy(F.round(F.col("strength") / BIN_WIDTH).alias("bin"))
        .count()
        .toArrow()
        .sort_by("bin")
    )
    if not histogram.num_rows:
        return 0.0
    centres = histogram["bin"].to_numpy() * BIN_WIDTH
    cumulative_counts = sizes_to_offsets(histogram["count"].to_numpy())
    thresholds = np.r_[
        centres[0] - 1, (centres[1:] + centres[:-1]) / 2, centres[-1] + 1
    ]
    return float(
        thresholds[
            np.abs(cumulative_counts - quantile * cumulative_counts[-1]).argmin()
        ]
    )


def with_prediction(ranked_df: DataFrame, threshold: float) -> DataFrame:
    """Add ``score`` (the win probability against a text at the threshold) and ``predicted`` (1 if score >= 0.5)."""
    scored_df = ranked_df.withColumn(
        "score", 1 / (1 + F.exp(threshold - F.col("strength")))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _unambiguous_labels(labels: DataFrame) -> DataFrame:
    """Return one row for each id that is labelled 0 or 1, dropping ids with conflicting labels."""
    valid_df = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    valid_df = valid_df.select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("int")
    )
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min("quality").alias("lowest"), F.max("quality").alias("quality")
    )
    return min_max_df.filter("lowest = quality").drop("lowest")


def _packed_features(rows: pa.RecordBatch) -> pa.Table:
    features = np.concatenate(
        [text_features(chunk)[0] for chunk in Texts.of(rows["text"]).slices()],
        dtype=np.float32,
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "features": pa.array([row.tobytes() for row in features], pa.binary()),
        }
    )
