"""Forward and backward passes of the prototype classifier on one batch of encoded texts.

Each encoding is projected to a 128-dimensional point, unless the encoder already ends in such a layer. The
Euclidean distances from the point to one prototype per label are normalised, and a linear head maps them to
independent probabilities.
"""

from collections.abc import Callable

import numpy as np

PROJECTION_DIM = 128
NORM_EPSILON = 1e-5
# Tensors updated by gradient descent. The mean and variance of the distances are computed from the data instead.
TRAINABLE_TENSORS = (
    "projection",
    "projection_bias",
    "prototypes",
    "norm_scale",
    "norm_shift",
    "head",
    "head_bias",
)

Tensors = dict[str, np.ndarray]


def tensor_shapes(
    width: int, use_projection: bool, n_labels: int
) -> dict[str, tuple[int, int]]:
    """Return the shape of each tensor for encodings of dimension ``width``."""
    per_label_names = ("norm_mean", "norm_var", "norm_scale", "norm_shift", "head_bias")
    return {
        **(
            {
                "projection": (PROJECTION_DIM, width),
                "projection_bias": (1, PROJECTION_DIM),
            }
            if use_projection
            else {}
        ),
        "prototypes": (n_labels, PROJECTION_DIM if use_projection else width),
        "head": (n_labels, n_labels),
        **dict.fromkeys(per_label_names, (1, n_labels)),
    }


def initial_tensors(
    width: int, use_projection: bool, label_priors: np.ndarray, rng: np.random.Generator
) -> Tensors:
    """Initialise the tensors so that moving towards a prototype raises its label's score above the label's prior.

    With a projection, each leading dimension of the encoding moves the point towards one prototype, which lets the
    encoder learn from the first step.
    """
    n_labels = len(label_priors)
    tensors = {
        name: np.zeros(shape)
        for name, shape in tensor_shapes(width, use_projection, n_labels).items()
    }
    prototypes = rng.normal(size=tensors["prototypes"].shape)
    tensors["prototypes"] += prototypes
    if use_projection:
        tensors["projection"] += (
            rng.normal(size=(PROJECTION_DIM, width)) * 0.08 / np.sqrt(width)
        )
        tensors["projection"] += (
            prototypes.T / np.linalg.norm(prototypes, axis=1)
        ) @ np.eye(n_labels, width)
    tensors["norm_var"] += 1
    tensors["norm_scale"] += 1
    tensors["head"] -= np.eye(n_labels)
    tensors["head_bias"] += np.log(label_priors / (1 - label_priors))
    return tensors


def unflatten_like(tensors: Tensors, flat_values: np.ndarray) -> Tensors:
    """Split a flat array into views with the same names and shapes as ``tensors``."""
    chunks = np.split(
        flat_values, np.cumsum([tensor.size for tensor in tensors.values()])
    )
    return {
        name: chunk.reshape(tensor.shape)
        for (name, tensor), chunk in zip(tensors.items(), chunks)
    }


def points(tensors: Tensors, encodings: np.ndarray) -> np.ndarray:
    """Map each encoding to a point in prototype space, applying the projection if there is one."""
    if "projection" not in tensors:
        return encodings
    return encodings @ tensors["projection"].T + tensors["projection_bias"]


def distances(tensors: Tensors, batch: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each point in a batch to each prototype."""
    diffs = (batch - prototype for prototype in tensors["prototypes"])
    return np.sqrt(
        np.stack([np.einsum("ij,ij->i", diff, diff) for diff in diffs], axis=1)
    )


def logits(tensors: Tensors, dists: np.ndarray) -> np.ndarray:
    """Compute the logits for each row of prototype distances."""
    return _apply_batch_norm(tensors, dists) @ tensors["head"].T + tensors["head_bias"]


def fast_forward(
    tensors: Tensors, encodings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute distances and logits with matrix products, for training. Loses precision very close to a prototype."""
    dists = _build_prototype_distances(tensors, encodings).lengths
    return (
        dists,
        _matmul_column_major(_apply_batch_norm(tensors, dists), tensors["head"].T)
        + tensors["head_bias"],
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function, clipping the input to avoid overflow."""
    return 1 / (1 + np.exp(-values.clip(min=-700)))


def cross_entropy(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the binary cross-entropy of each logit against its 0/1 target, in nats."""
    return np.log1p(np.exp(-np.abs(values))) + np.maximum(values, 0) - targets * values


def gradients(
    tensors: Tensors,
    encodings: np.ndarray,
    targets: np.ndarray,
    label_weights: np.ndarray,
) -> tuple[Tensors, np.ndarray]:
    """Compute gradients of the summed, weighted cross-entropy for the trainable tensors and the encodings."""
    distance_layer = _build_prototype_distances(tensors, encodings)
    head_grads, grad_half_sq_dists = _head_gradients(
        tensors, distance_layer.lengths, targets, label_weights
    )
    layer_grads, grad_encodings_fn = distance_layer.gradients(grad_half_sq_dists)
    return head_grads | layer_grads, grad_encodings_fn()


def parameter_gradients(
    tensors: Tensors,
    encodings: np.ndarray,
    targets: np.ndarray,
    label_weights: np.ndarray,
) -> Tensors:
    """Compute gradients for the trainable tensors only, which is sufficient when the encoder is frozen."""
    distance_layer = _build_prototype_distances(tensors, encodings)
    head_grads, grad_half_sq_dists = _head_gradients(
        tensors, distance_layer.lengths, targets, label_weights
    )
    return head_grads | distance_layer.gradients(grad_half_sq_dists)[0]


def update_norm_statistics(
    tensors: Tensors, mean: np.ndarray, variance: np.ndarray
) -> Tensors:
    """Replace the distance mean and variance, adjusting scale and shift so that predictions are unchanged."""
    updated = {**tensors, "norm_mean": mean[None, :], "norm_var": variance[None, :]}
    updated["norm_scale"] = (
        tensors["norm_scale"] * _norm_std(updated) / _norm_std(tensors)
    )
    updated["norm_shift"] = _apply_batch_norm(tensors, updated["norm_mean"])
    return updated


class _PrototypeDistances:
    """Computes the distances from a batch of points to the prototypes and stores them in ``lengths``."""

    def __init__(self, tensors: Tensors, encodings: np.ndarray):
        self._tensors = tensors
        self._encodings = encodings
        self._points = points(tensors, encodings)
        sq_norms = np.einsum("ij,ij->i", self._points, self._points)
        prototypes = tensors["prototypes"]
        self.lengths = _euclidean_distances(
            sq_norms, _matmul_column_major(self._points, prototypes.T), prototypes
        )

    def gradients(
        self, grad_output: np.ndarray
    ) -> tuple[Tensors, Callable[[], np.ndarray]]:
        """Return the tensor gradients and a function that lazily computes the gradient for the encodings.

        ``grad_output`` is the gradient with respect to half of each squared distance; see :func:`_head_gradients`.
        """
        tensors = self._tensors
        prototypes = self._tensors["prototypes"]
        grad_points = (
            grad_output.sum(axis=1, keepdims=True) * self._points
            - grad_output @ prototypes
        )
        grads = {
            "prototypes": grad_output.sum(axis=0)[:, None] * prototypes
            - grad_output.T @ self._points
        }
        if "projection" not in tensors:
            return grads, lambda: grad_points
        grads |= {
            "projection": grad_points.T @ self._encodings,
            "projection_bias": grad_points.sum(axis=0)[None],
        }
        return grads, lambda: grad_points @ tensors["projection"]


class _LowRankPrototypeDistances:
    """The same for encodings much shorter than a point. The projection is multiplied out, so no point is formed."""

    def __init__(self, tensors: Tensors, encodings: np.ndarray):
        self._projection = tensors["projection"]
        self._encodings = np.asfortranarray(encodings)
        self._prototypes = tensors["prototypes"] - tensors["projection_bias"]
        self._towards = self._prototypes @ self._projection
        self._stretched = _matmul_column_major(
            self._encodings, self._projection.T @ self._projection
        )
        sq_norms = (self._stretched * self._encodings).sum(axis=1)
        self.lengths = _euclidean_distances(
            sq_norms,
            _matmul_column_major(self._encodings, self._towards.T),
            self._prototypes,
        )

    def gradients(
        self, grad_output: np.ndarray
    ) -> tuple[Tensors, Callable[[], np.ndarray]]:
        """See :meth:`_PrototypeDistances.gradients`."""
        row_sums = grad_output.sum(axis=1, keepdims=True)
        weighted_encodings = grad_output.T @ self._encodings
        grad_prototypes = (
            grad_output.sum(axis=0)[:, None] * self._prototypes
            - weighted_encodings @ self._projection.T
        )
        second_moments = (row_sums * self._encodings).T @ self._encodings
        grads = {
            "prototypes": grad_prototypes,
            "projection": self._projection @ second_moments
            - self._prototypes.T @ weighted_encodings,
            "projection_bias": -grad_prototypes.sum(axis=0, keepdims=True),
        }
        return grads, lambda: row_sums * self._stretched - _matmul_column_major(
            grad_output, self._towards
        )


def _build_prototype_distances(
    tensors: Tensors, encodings: np.ndarray
) -> _PrototypeDistances | _LowRankPrototypeDistances:
    is_low_rank = "projection" in tensors and 2 * encodings.shape[1] <= PROJECTION_DIM
    return (_LowRankPrototypeDistances if is_low_rank else _PrototypeDistances)(
        tensors, encodings
    )


def _euclidean_distances(
    sq_norms: np.ndarray, dot_products: np.ndarray, prototypes: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            -2 * dot_products + sq_norms[:, None] + (prototypes**2).sum(axis=1), 1e-12
        )
    )


def _head_gradients(
    tensors: Tensors, dists: np.ndarray, targets: np.ndarray, label_weights: np.ndarray
) -> tuple[Tensors, np.ndarray]:
    """Compute gradients with respect to the head and normalisation tensors, and to half of each squared distance."""
    standardised = (dists - tensors["norm_mean"]) / _norm_std(tensors)
    normalised = standardised * tensors["norm_scale"] + tensors["norm_shift"]
    scores = sigmoid(
        _matmul_column_major(normalised, tensors["head"].T) + tensors["head_bias"]
    )
    grad_logits = (scores - np.asfortranarray(targets)) * label_weights
    grad_normalised = _matmul_column_major(grad_logits, tensors["head"])
    grads = {
        "head": grad_logits.T @ normalised,
        "head_bias": grad_logits.sum(axis=0, keepdims=True),
        "norm_scale": (grad_normalised * standardised).sum(axis=0, keepdims=True),
        "norm_shift": grad_normalised.sum(axis=0, keepdims=True),
    }
    return grads, grad_normalised * (tensors["norm_scale"] / _norm_std(tensors)) / dists


def _matmul_column_major(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the product in column-major order. NumPy is several times faster on a few long columns than short rows."""
    return (right.T @ left.T).T


def _norm_std(tensors: Tensors) -> np.ndarray:
    return np.sqrt(tensors["norm_var"] + NORM_EPSILON)


def _apply_batch_norm(tensors: Tensors, dists: np.ndarray) -> np.ndarray:
    centred = dists - tensors["norm_mean"]
    return tensors["norm_scale"] * centred / _norm_std(tensors) + tensors["norm_shift"]
