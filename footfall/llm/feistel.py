"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of digits. Each input and output digit is less than its radix.

    Uses an FFX-style alternating Feistel network (Bellare, Rogaway and Spies, 2010). Each round hashes the key and
    one half of the digits with SHA-384 to derive an offset to add to each digit of the other half. The inverse
    subtracts the same offsets in reverse order.
    """

    def apply_network(bases: Column) -> Column:
        half = F.floor(F.size(bases) / 2).cast("int")

        def apply_round(state: Column, round_number: Column) -> Column:
            updates_left = round_number % 2 == 0
            fixed_half = F.when(
                updates_left, F.slice(state, half + 1, F.size(state))
            ).otherwise(F.slice(state, 1, half))
            message = F.concat_ws(
                "|",
                key,
                round_number,
                F.array_join(bases, ","),
                F.array_join(fixed_half, ","),
            )

            def shift_digit(digest: Column, digit: Column, position: Column) -> Column:
                offset = F.pmod(F.xxhash64(digest, position), bases[position])
                shifted = F.pmod(
                    digit - offset if inverse else digit + offset, bases[position]
                )
                return F.when((position < half) == updates_left, shifted).otherwise(
                    digit
                )

            return let(
                F.sha2(message, 384),
                lambda digest: F.transform(
                    state, lambda d, i: shift_digit(digest, d, i)
                ),
            )

        rounds = F.sequence(F.lit(1), F.lit(_ROUNDS))
        return F.aggregate(
            F.reverse(rounds) if inverse else rounds,
            digits.cast("array<bigint>"),
            apply_round,
        )

    return let(radices, apply_network)
