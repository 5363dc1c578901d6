"""Filter a large table by a set of keys without shuffling the non-matching rows.

Small key sets are broadcast directly. Larger ones are encoded in a size-bounded Bloom filter, where each key sets four
bits of one 64-bit word. The filter is broadcast instead, and only rows that pass it go through the exact join.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.skew import BROADCAST_ROW_LIMIT, lookup_join
from cardpulse.sources.scratch import materialize

# Maximum filter size in words, about 85 MB when broadcast.
FILTER_WORDS = 2_000_000
# Target load, which gives a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
# At this load the false positive rate is about 1 in 6. Beyond it, the filter is not worth broadcasting.
_MAX_KEYS_PER_WORD = 16


class KeySet:
    """A set of keys, matched null-safely on all columns of ``keys``. Duplicate keys count once.

    ``keys`` is read several times, so pass a materialized DataFrame, along with its ``count`` if known.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        count = keys.count() if count is None else count
        # limit(0) tells the optimizer that this side is empty, so it can eliminate the join.
        keys = keys if count else keys.limit(0)
        self._keys = F.broadcast(keys) if count <= BROADCAST_ROW_LIMIT else keys
        use_bloom_filter = (
            BROADCAST_ROW_LIMIT < count <= FILTER_WORDS * _MAX_KEYS_PER_WORD
        )
        self._filter = _BloomFilter(keys, count) if use_bloom_filter else None

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = (
            rows if self._filter is None else self._filter.join(rows, "left_semi")
        )
        return self._against_keys(candidates, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. May read ``rows`` twice to avoid shuffling them."""
        if self._filter is None:
            return self._against_keys(rows, "left_anti")
        false_positives = self._against_keys(
            self._filter.join(rows, "left_semi"), "left_anti"
        )
        return self._filter.join(rows, "left_anti").union(false_positives)

    def _against_keys(self, rows: DataFrame, how: str) -> DataFrame:
        return lookup_join(rows, self._keys, self._keys.columns, how)


def with_suspect_flag(rows: DataFrame, suspects: Sequence[DataFrame]) -> DataFrame:
    """Add ``is_suspect``, which is true for every row with a suspect key and for a few false positives.

    Each DataFrame in ``suspects`` has a subset of the columns of ``rows``, with the same types. ``rows`` is not shuffled.
    """
    key_hashes = [
        F.xxhash64(F.lit(index), *keys.columns).alias("key_code")
        for index, keys in enumerate(suspects)
    ]
    hashed = materialize(
        reduce(
            DataFrame.union,
            [keys.select(key_hash) for keys, key_hash in zip(suspects, key_hashes)],
        )
    )
    bloom_filter = _BloomFilter(hashed, hashed.count())
    flagged = rows.withColumn("is_suspect", F.lit(False))
    for key_hash in key_hashes:
        probed = bloom_filter.join(flagged.select("*", key_hash), "left")
        flagged = probed.select(
            *rows.columns, F.expr("is_suspect OR filter_word IS NOT NULL AS is_suspect")
        )
    return flagged


class _BloomFilter:
    """A Bloom filter sized for ``count`` keys. It has no false negatives."""

    def __init__(self, keys: DataFrame, count: int):
        self._keys = keys
        self._n_words = min(math.ceil(count / _KEYS_PER_WORD), FILTER_WORDS) or 1
        word_index, bitmask = self._place()
        words = keys.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(bitmask).alias("filter_bits")
        )
        self._words = F.broadcast(materialize(words))

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Join rows to the filter's words. A row matches only if it passes the filter."""
        word_index, bitmask = self._place()
        might_contain = (F.col("filter_word") == word_index) & (
            F.col("filter_bits").bitwiseAND(bitmask) == bitmask
        )
        return rows.join(self._words, might_contain, how)

    def _place(self) -> tuple[Column, Column]:
        """Return a row's word index and bitmask. Columns are cast to the key types because hashes depend on type."""
        key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtype})' for name, dtype in self._keys.dtypes)})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
        return F.expr(f"pmod(shiftright({key_hash}, 24), {self._n_words})"), F.expr(
            bitmask
        )
