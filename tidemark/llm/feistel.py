"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

from tidemark.llm.frames import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelNetwork:
    """An alternating Feistel network whose halves are the digits at even and odd positions.

    Each round adds an offset to every digit of one half, modulo the digit's radix. Offsets are derived
    from the key and the other half with SHA-256. Set ``inverse`` to apply the inverse permutation.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Map an array of digits to another with the same radices. Each tweak selects its own permutation."""
        key_hash = lit(hashlib.sha256(self.key.encode()).hexdigest())
        rounds = (
            sequence(lit(ROUNDS - 1), lit(0))
            if self.inverse
            else sequence(lit(0), lit(ROUNDS - 1))
        )
        sign = -1 if self.inverse else 1

        def apply_rounds(bases: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, pos: (pos + round_idx) % 2 == 1
                ).cast("string")
                seed = sha2(
                    concat_ws(
                        "|",
                        key_hash,
                        round_idx,
                        bases.cast("string"),
                        fixed_half,
                        tweak,
                    ),
                    256,
                )
                return let(
                    seed,
                    lambda s: transform(
                        state, lambda digit, pos: shift_digit(digit, pos, round_idx, s)
                    ),
                )

            def shift_digit(
                digit: Column, pos: Column, round_idx: Column, seed: Column
            ) -> Column:
                offset = conv(
                    substring(sha2(concat_ws("|", seed, pos), 256), 1, 15), 16, 10
                ).cast("long")
                return when(
                    (pos + round_idx) % 2 == 0, pmod(digit + sign * offset, bases[pos])
                ).otherwise(digit)

            return aggregate(rounds, digits.cast("array<long>"), apply_round)

        return let(radices, apply_rounds)
