"""Bloom filtering to avoid shuffling rows of a large table that cannot match a smaller one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillworks.sources.scratch import materialize

WORDS = 1 << 18


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in at most ``WORDS`` rows, regardless of the number of keys.

    It has no false negatives but may have false positives, so an exact check must follow.
    """

    words: DataFrame
    key_hash: Column

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        # Equal numbers of different widths hash differently, so cast keys to the build-side types.
        key_hash = xxhash64(
            *[col(name).try_cast(rows.schema[name].dataType) for name in keys]
        )
        by_word = rows.groupBy(_word_index(key_hash).alias("sieve_word"))
        words = by_word.agg(bit_or(_bit_mask(key_hash)).alias("sieve_bits"))
        return cls(materialize(words, "sieve"), key_hash)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sifted(rows, True)

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(rows, False)

    def _sifted(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        join_condition = _word_index(self.key_hash) == col("sieve_word")
        mask = _bit_mask(self.key_hash)
        might_contain = col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = rows.join(broadcast(self.words), join_condition, "left")
        return joined.where(might_contain if keep_matches else ~might_contain).select(
            *rows.columns
        )


def _word_index(key_hash: Column) -> Column:
    return pmod(key_hash, lit(WORDS))


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 50)
    )
    first, second = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
    )
    return first.bitwiseOR(second)


def bloom_anti_join(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join with ``excluded``, shuffling only possible matches. Both tables are read twice."""
    bloom_filter = BloomFilter.of(excluded, keys)
    false_positives = bloom_filter.passed(rows).join(excluded, list(keys), "left_anti")
    return bloom_filter.stopped(rows).unionByName(false_positives)
