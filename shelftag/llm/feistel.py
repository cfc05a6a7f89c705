"""A keyed permutation of mixed-radix digit sequences, implemented as a Spark expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FEISTEL_PASSES = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(
    digits: Column, bases: Column, secret_key: Column, *, backwards: bool = False
) -> Column:
    """Map an array of digits to another array in which digit ``i`` is still less than ``bases[i]``.

    This is an alternating Feistel network whose halves are the even and the odd positions. Each round adds
    to one half a SHA-256 function of the secret key and the other half. Subtracting the same value undoes the
    round, so the mapping is a bijection, and ``backwards=True`` computes its inverse.
    """
    sign, rounds = (
        (-1, range(FEISTEL_PASSES)[::-1]) if backwards else (1, range(FEISTEL_PASSES))
    )

    def apply_round(state: Column, round_index: Column, radices: Column) -> Column:
        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            offset = F.conv(
                F.substring(F.sha2(F.concat_ws("|", position, seed), 256), 1, 15),
                16,
                10,
            )
            shifted = F.pmod(digit + sign * offset.cast("bigint"), radices[position])
            return F.when((position + round_index) % 2 == 0, shifted).otherwise(digit)

        unchanged_half = F.filter(
            state, lambda _, position: (position + round_index) % 2 == 1
        ).cast("array<string>")
        return let(
            F.sha2(
                F.concat_ws(
                    "|", secret_key, round_index, F.size(state), unchanged_half
                ),
                256,
            ),
            lambda seed: F.transform(
                state, lambda digit, position: shift_digit(seed, digit, position)
            ),
        )

    def apply_all_rounds(radices: Column) -> Column:
        initial_state = digits.cast("array<bigint>")
        return F.aggregate(
            F.lit(list(rounds)),
            initial_state,
            lambda state, i: apply_round(state, i, radices),
        )

    return let(bases, apply_all_rounds)
