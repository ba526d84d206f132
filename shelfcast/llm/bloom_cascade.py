"""Bloom filter cascade (Larisch et al., 2017) for exact membership tests without a join, in pure Spark SQL expressions.

The first level encodes the member keys. The second encodes the first level's false positives, the third encodes the
member keys that pass the second, and so on until a level has no false positives. A key is a member if it passes an odd
number of levels before being rejected. Results are exact only for keys in the *universe* used to build the cascade.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.rows import array_literal
from shelfcast.sources.storage import materialize

LATER_LEVEL_HASHES = 4
"""Gives later levels a false positive rate of 1 in 2**4. Fewer hashes would save bits, but each level costs a job."""

MAX_HASHES = 32

MAX_LISTED_KEYS = 4_000_000
"""Limits the cascade to about 30 MB, because it is sent with every task."""


@dataclass(frozen=True)
class BloomFilterLevel:
    """A Bloom filter stored as 64-bit words. ``number`` seeds the hashes so each level's errors are independent."""

    number: int
    n_hashes: int
    words: list[int]

    def passes(self, key: Column) -> Column:
        """Return whether the filter might contain the key, i.e. all of the key's bits are set."""
        words = array_literal(self.words, "bigint")

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(
                    words[F.shiftright(bit, 6).cast("int")], (bit % 64).cast("int")
                )
                == 1
            )

        return F.forall(self._seeds(), lambda seed: is_set(self._bit(key, seed)))

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, level_index: int, n_hashes: int
    ) -> BloomFilterLevel:
        """Build a Bloom filter from ``keys``, sized so that about half of its bits are set."""
        level = cls(
            level_index, n_hashes, [0] * math.ceil(n_keys * n_hashes / math.log(2) / 64)
        )
        bit_positions = F.transform(
            level._seeds(), lambda seed: level._bit(F.col("key"), seed)
        )
        bits = keys.select(F.explode(bit_positions).alias("bit"))
        words = bits.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        for word_index, word in words.collect():
            level.words[word_index] = word
        return level

    def _seeds(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.n_hashes))

    def _bit(self, key: Column, seed: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.number), seed, key), 64 * len(self.words))


@dataclass(frozen=True)
class BloomCascade:
    """An ordered list of Bloom filter levels. A cascade with no levels contains no keys."""

    levels: list[BloomFilterLevel]

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member. Null keys return false."""
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.number % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    member_keys: DataFrame, universe: DataFrame, universe_size: int
) -> BloomCascade:
    """Build a cascade that distinguishes ``member_keys`` from the rest of ``universe``.

    Both need a ``key`` column, which may contain duplicates and nulls. The universe is scanned once and never shuffled.
    ``universe_size`` can be an estimate: it tunes the first level to produce about as many false positives as there are
    member keys.
    """
    included = materialize(member_keys.select("key").dropna().distinct(), "listed-keys")
    n_keys = included.count()
    if n_keys > MAX_LISTED_KEYS:
        raise ValueError(
            f"a cascade holds at most {MAX_LISTED_KEYS} keys, not {n_keys}"
        )
    n_hashes = min(max(universe_size // max(n_keys, 1), 1).bit_length(), MAX_HASHES)
    levels = []
    excluded = universe.select("key").dropna()
    while n_keys:
        level = BloomFilterLevel.of(included, n_keys, len(levels), n_hashes)
        levels.append(level)
        false_positives = excluded.filter(level.passes(F.col("key"))).distinct()
        if level.number == 0:
            false_positives = materialize(false_positives, "passed-keys").subtract(
                included
            )
        included, excluded = materialize(false_positives, "false-positives"), included
        n_keys = included.count()
        n_hashes = LATER_LEVEL_HASHES
    return BloomCascade(levels)
