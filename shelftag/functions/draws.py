"""Deterministic, hash-based random numbers.

Each value is a hash of a seed, a salt naming its purpose, and the row key. Unlike ``rand``, it is stable
across repartitioning and task retries. Values with different salts are independent.
"""

import numpy as np

SEED = 2023


def draw(seed: int, salt: str, *keys: str) -> str:
    """Return a pseudo-random value distributed uniformly over the full bigint range."""
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(keys)})"


def random_int(limit: str | int, seed: int, salt: str, *keys: str) -> str:
    """Return a uniformly distributed bigint in ``[0, limit)``."""
    return f"pmod({draw(seed, salt, *keys)}, {limit})"


def random_uniform(seed: int, salt: str, *keys: str) -> str:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return f"({random_int(1 << 53, seed, salt, *keys)} / {1 << 53})"


def rehash(base_hash: str, seed: int, iteration: int) -> str:
    """Derive a new unsigned 32-bit hash from ``base_hash`` for each iteration, using multiply-shift hashing.

    The result is the upper 32 bits of ``base_hash`` times an odd multiplier, modulo 2 ** 64. It is computed from
    partial products because Spark raises an error on integer overflow.
    """
    multiplier = _hash_multiplier(seed, iteration)
    mask = 0xFFFFFFFF
    high = f"shiftright({base_hash}, 32)"
    low = f"({base_hash} & {mask}L)"
    carry = f"shiftright({low} * {multiplier >> 16 & 0xFFFF} + shiftright({low} * {multiplier & 0xFFFF}, 16), 16)"
    return f"((({high} * {multiplier & mask}L & {mask}L) + ({low} * {multiplier >> 32}L & {mask}L) + {carry}) & {mask}L)"


def rehash_batch(base_hashes: np.ndarray, seed: int, iteration: int) -> np.ndarray:
    """Compute the same values as :func:`rehash` with NumPy, for use on executors."""
    return (
        base_hashes.view(np.uint64) * np.uint64(_hash_multiplier(seed, iteration)) >> 32
    )


def _hash_multiplier(seed: int, iteration: int) -> int:
    return (
        int(np.random.default_rng([seed, iteration]).integers(1 << 63, dtype=np.uint64))
        | 1
    )
