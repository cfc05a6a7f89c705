"""SQL expressions for probability scores.

Spark orders NaN above every number, so pass raw scores through :func:`number_or_null` before
comparing or aggregating them.
"""

from collections.abc import Iterable

from shelftag.functions.flags import pack_flags

THRESHOLD = 0.5
# Probabilities are clipped this far from 0 and 1 to keep their logarithms finite.
PROBABILITY_MARGIN = 1e-12


def number_or_null(score: str) -> str:
    """Replace a NaN score with null."""
    return f"nanvl({score}, NULL)"


def exceeds_threshold(score: str, threshold: float = THRESHOLD) -> str:
    """Check whether the score is strictly above the threshold. Null and NaN scores yield false, not null."""
    return f"coalesce({number_or_null(score)} > {float(threshold)}D, false)"


def to_flags(scores: Iterable[str], threshold: float = THRESHOLD) -> list[str]:
    """Binarize each score into a 0/1 flag."""
    return [f"CAST({exceeds_threshold(score, threshold)} AS int)" for score in scores]


def to_mask(scores: Iterable[str], threshold: float = THRESHOLD) -> str:
    """Return the bitmask of the labels whose score exceeds the threshold."""
    return pack_flags(exceeds_threshold(score, threshold) for score in scores)


def sigmoid(logit: str) -> str:
    """Apply the logistic function."""
    return f"(1 / (1 + exp(-({logit}))))"


def clip_probability(score: str) -> str:
    """Clip the score to just inside the open interval (0, 1), preserving nulls."""
    low = f"{PROBABILITY_MARGIN}D"
    high = f"{1 - PROBABILITY_MARGIN}D"
    return f"CASE WHEN {score} < {low} THEN {low} WHEN {score} > {high} THEN {high} ELSE {score} END"


def binary_entropy(probability: str) -> str:
    """Return the entropy, in bits, of a Bernoulli variable with the given probability."""
    p = f"({probability})"
    q = f"(1 - ({probability}))"
    return f"if({p} > 0 AND {q} > 0, -{p} * log2({p}) - {q} * log2({q}), 0D)"
