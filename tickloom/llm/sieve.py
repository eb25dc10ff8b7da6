"""A fixed-size broadcast Bloom filter for pre-filtering a table without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tickloom.scratch import materialize

BLOOM_FILTER_WORDS = 2**21


class BloomFilter:
    """A Bloom filter over the `keys` of `members`. Nulls are treated as ordinary key values.

    Keys are hashed into a bitmap of at most `words` 64-bit words, which bounds the broadcast size
    regardless of the member count. At the default size, the false positive rate is under 1% for a
    million distinct members and about 50% for a hundred million. Callers apply exact logic to the
    candidate rows, so a saturated filter affects performance but not correctness.
    """

    def __init__(
        self, members: DataFrame, keys: Sequence[str], words: int = BLOOM_FILTER_WORDS
    ):
        position = pmod(xxhash64(*keys), lit(64 * words))
        self._word = shiftright(position, 6)
        self._bit = call_function(
            "shiftleft", lit(1).cast("long"), (position % 64).cast("int")
        )
        self._bitmap = materialize(
            members.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bit).alias("_bits")
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible members and definite non-members."""
        probed = df.join(broadcast(self._bitmap), self._word == col("_word"), "left")
        is_candidate = zeroifnull("_bits").bitwiseAND(self._bit) != 0
        return probed.filter(is_candidate).select(df.columns), probed.filter(
            ~is_candidate
        ).select(df.columns)
