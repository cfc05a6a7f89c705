"""Rule-based URL classification, falling back to the likelihood ratio of two character language models.

Two variable-order Markov models are trained, one on allowed and one on blocked URLs. Each interpolates
all context lengths up to ``order`` with Witten-Bell smoothing, which weights a context by the amount of
evidence for it. A URL's score is the difference of its per-character log-likelihoods, calibrated to a
probability on a held-out split of the labelled URLs. Only Spark SQL functions are used.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftag.llm.tables import stage
from shelftag.operators.joins import skewed_join

ALLOW, BLOCK = "allow", "block"
CONTEXT_CHARACTERS = 3
# Labelled URLs are split into this many folds, and one is held out for calibration.
CALIBRATION_FOLDS = 5

# Uniform prior probability of a character.
_UNIFORM_PROBABILITY = 1 / 256
# The STX and ETX control characters mark the start and end of a URL.
_START, _END = "\x02", "\x03"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_DIGEST_BYTES = 16


class Rule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    order: int = CONTEXT_CHARACTERS,
    min_chance: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url`` by the longest matching rule, falling back to the language models.

    The models are trained on all distinct URLs that match a rule. Returns, for each input row, ``page_id``,
    ``url``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``log_ratio`` and
    ``allow_chance``. The models allow a URL whose ``allow_chance`` is at least ``min_chance``.

    Null URLs are treated as empty, and long URLs are not truncated. Without ``://``, host and path are empty.
    Block rules win ties on length. Ids are passed through unchanged, so they may be null or duplicated.
    Empty input produces an empty result, and other columns are ignored.
    """
    urls = pages.select(
        "page_id",
        "url",
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("text"),
    )
    labelled = apply_rules(urls.select(F.col("text").alias("url")).distinct(), rules)
    scores = score_urls(labelled.select("url", F.col("verdict").alias("label")), order)
    scored_pages = apply_rules(
        skewed_join(urls, scores.withColumnRenamed("url", "text"), "text"), rules
    )
    model_verdict = F.when(F.col("allow_chance") >= min_chance, ALLOW).otherwise(BLOCK)
    verdict = F.coalesce("verdict", model_verdict).alias("verdict")
    return scored_pages.select(
        "page_id", "url", "host", "path", "rule", verdict, "log_ratio", "allow_chance"
    )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host`` and ``path``, plus the ``rule`` and ``verdict`` of the longest matching rule (null if none)."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}")
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    url_parts = {"host": F.translate(host, _UPPER, _LOWER), "path": path}
    return urls.withColumns(url_parts).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def score_urls(urls: DataFrame, order: int = CONTEXT_CHARACTERS) -> DataFrame:
    """Train on the distinct URLs whose ``label`` is allow or block, then score every URL.

    Returns ``url``, ``log_ratio`` (nats per character in favour of allow) and ``allow_chance``. If either
    label has no training URLs, the models cannot be compared and the probability is 0.5.
    """
    is_held_out = F.crc32(F.col("url").cast("binary")) % CALIBRATION_FOLDS == 0
    # Key n-grams by a URL digest. Carrying the full URL on each n-gram would be quadratic in URL length.
    digest = F.substring(F.unhex(F.sha2("url", 256)), 1, _DIGEST_BYTES)
    urls = stage(
        urls.select(
            "url", "label", is_held_out.alias("held_out"), digest.alias("digest")
        ),
        "urls",
    )
    padded_url = F.concat(
        F.lit(_START * order), F.translate("url", _UPPER, _LOWER), F.lit(_END)
    )
    ngrams = urls.withColumn(
        "gram",
        F.explode(
            F.regexp_extract_all(padded_url, F.lit(f"(?s)(?=(.{{{order + 1}}}))"))
        ),
    )
    label_counts = [
        F.count_if((F.col("label") == label) & ~F.col("held_out")).alias(label)
        for label in (ALLOW, BLOCK)
    ]
    ratios = stage(
        _ngram_log_ratios(
            stage(ngrams.groupBy("gram").agg(*label_counts), "url-grams"), order
        ),
        "url-model",
    )
    by_url = skewed_join(
        ngrams.select("digest", "gram"), ratios, "gram", "left"
    ).groupBy("digest")
    scores = stage(
        urls.join(by_url.agg(F.avg("log_ratio").alias("log_ratio")), "digest").drop(
            "digest"
        ),
        "url-scores",
    )
    return scores.select(
        "url",
        "log_ratio",
        (1 / (1 + F.exp(-_calibrated_log_odds(scores)))).alias("allow_chance"),
    )


def _ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """For each ``gram``, compute the log ratio of its last character's probability under the two models.

    Each order is interpolated with the next lower one. The number of rows per join key or window partition
    is bounded by the alphabet size.
    """
    context_window = Window.partitionBy(F.left(F.col("gram"), F.length("gram") - 1))
    lower_order = None
    for length in range(1, order + 2):
        suffix = F.right(F.col("gram"), F.lit(length)).alias("gram")
        level = counts.groupBy(suffix).agg(
            *(F.sum(label).alias(label) for label in (ALLOW, BLOCK))
        )
        if lower_order is None:
            level = level.withColumns(
                {
                    f"{label}_chance": F.lit(_UNIFORM_PROBABILITY)
                    for label in (ALLOW, BLOCK)
                }
            )
        else:
            backoff_gram = F.right(F.col("gram"), F.lit(length - 1))
            level = level.withColumn("tail", backoff_gram).join(
                lower_order.withColumnRenamed("gram", "tail"), "tail"
            )
        lower_order = level.select(
            "gram",
            *(
                _witten_bell_probability(label, context_window)
                for label in (ALLOW, BLOCK)
            ),
        )
    return lower_order.select(
        "gram",
        F.log(F.col(f"{ALLOW}_chance") / F.col(f"{BLOCK}_chance")).alias("log_ratio"),
    )


def _witten_bell_probability(label: str, context_window: Window) -> Column:
    """Interpolate with the lower-order probability, whose weight grows with the context's distinct successors."""
    count = F.col(label)
    backoff_prob = F.col(f"{label}_chance")
    n_successors = F.count_if(count > 0).over(context_window)
    interpolated = F.try_divide(
        count + n_successors * backoff_prob,
        F.sum(count).over(context_window) + n_successors,
    )
    return F.coalesce(interpolated, backoff_prob).alias(f"{label}_chance")


def _calibrated_log_odds(scores: DataFrame) -> Column:
    """Return the log odds of allow, assuming each label's held-out scores are Gaussian with a shared variance.

    Falls back to the uncalibrated log ratio if there are too few held-out URLs to separate the labels.
    """
    grouped = scores.filter(F.col("label").isin(ALLOW, BLOCK)).groupBy(
        "label", "held_out"
    )
    rows = grouped.agg(
        F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio")
    ).collect()
    moments = {(label, held_out): stats for label, held_out, *stats in rows}
    if (ALLOW, False) not in moments or (BLOCK, False) not in moments:
        return F.lit(0.0)
    n_allowed, allowed_mean, allowed_variance = moments.get(
        (ALLOW, True), (0, 0.0, 0.0)
    )
    n_blocked, blocked_mean, blocked_variance = moments.get(
        (BLOCK, True), (0, 0.0, 0.0)
    )
    sum_of_squares = n_allowed * allowed_variance + n_blocked * blocked_variance
    if (
        min(n_allowed, n_blocked) < 2
        or allowed_mean <= blocked_mean
        or sum_of_squares == 0
    ):
        return F.col("log_ratio")
    slope = (allowed_mean - blocked_mean) * (n_allowed + n_blocked - 2) / sum_of_squares
    return slope * (F.col("log_ratio") - (allowed_mean + blocked_mean) / 2) + math.log(
        n_allowed / n_blocked
    )
