"""Scan-time filtering of a large table by a key set of any size.

Small key sets become a pushed-down predicate, which skips files, row groups and pages. Larger sets
are broadcast if they pass the size check. Otherwise, a bounded-size Bloom filter approximates them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.sql import aggregate, is_in, quoted
from cytotally.operators.skew import fits_broadcast, skew_aware_join
from cytotally.sources.scratch import as_table

# Maximum size of a Bloom filter's bit array, in bytes.
BLOOM_SETTING = "spark.cytotally.bloomBytes"
_DEFAULT_BLOOM_BYTES = 64 << 20

_MOST_LITERALS = 1_000

# A key sets one bit in each 64-bit word of its block. 12 bits per key gives 1% false positives.
_WORDS, _BITS_PER_KEY = 4, 12

# Below this many bits per key, most non-matching keys would be false positives.
_MIN_BITS_PER_KEY = 2


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in pure Spark SQL, stored as a table of at most ``n_blocks`` rows.

    See Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: str, n_blocks: int) -> BloomFilter:
        """Build a filter from the ``key`` column. Bit masks are combined map-side."""
        block, bits = _bloom_positions(key, n_blocks)
        masks = {word: f"bit_or(shiftleft(1L, {bit}))" for word, bit in bits.items()}
        with_block = df.selectExpr(quoted(key), f"{block} AS bloom_block")
        return cls(aggregate(with_block, ["bloom_block"], **masks), n_blocks)

    def sift(self, df: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
        """Keep rows whose ``key`` may be in the filter, without a shuffle.

        ``key`` must have the type the filter was built with. Pass ``how="left_anti"`` to get the
        remaining rows instead.
        """
        block, bits = _bloom_positions(key, self.n_blocks)
        conditions = [
            f"bloom_block = {block}",
            *(f"getbit({w}, {bit}) = 1" for w, bit in bits.items()),
        ]
        return df.join(F.broadcast(self.blocks), F.expr(" AND ".join(conditions)), how)


def prefilter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep rows whose string or integer ``key`` is in ``wanted``, allowing false positives.

    ``df`` is not shuffled. An exact join must follow, and ``wanted`` should be cheap to re-read.
    Filtering is skipped only if the keys would saturate the largest allowed Bloom filter.
    """
    keys = wanted.select(F.col(quoted(key)).cast(df.schema[key].dataType)).dropna()
    if len(key_rows := keys.take(_MOST_LITERALS + 1)) <= _MOST_LITERALS:
        return df.where(is_in(quoted(key), sorted({value for (value,) in key_rows})))
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), key, "left_semi")
    n_blocks = _bloom_block_count(keys)
    return BloomFilter.of(keys, key, n_blocks).sift(df, key) if n_blocks else df


def sparse_left_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, n_parts: int = 0
) -> DataFrame:
    """Run an exact left join on ``key`` to a stored ``right`` table that matches few rows.

    Only rows that pass a Bloom filter are shuffled; the rest stay in their partitions. If
    ``n_parts`` is set, the candidate rows are joined in at least that many partitions and then
    repartitioned by ``spread_by`` into exactly that many.
    """
    if fits_broadcast(right) or right.count() <= _MOST_LITERALS:
        return left.join(F.broadcast(right), key, "left")
    candidates, unmatched = left, left.where("false")
    keys = right.select(F.col(quoted(key)).cast(left.schema[key].dataType))
    if n_blocks := _bloom_block_count(keys):
        bloom = BloomFilter(
            as_table(BloomFilter.of(keys, key, n_blocks).blocks), n_blocks
        )
        candidates = as_table(bloom.sift(left, key))
        unmatched = bloom.sift(left, key, "left_anti")
    joined = as_table(
        skew_aware_join(candidates, right, [key], spread_by, "left", n_parts=n_parts)
    )
    joined = joined.repartition(n_parts, spread_by) if n_parts else joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _bloom_block_count(keys: DataFrame) -> int:
    """Return the block count for ``keys``, or 0 if they would saturate the largest filter."""
    max_bits = 8 * int(
        keys.sparkSession.conf.get(BLOOM_SETTING, str(_DEFAULT_BLOOM_BYTES))
    )
    n_keys = keys.count()
    if max_bits < _MIN_BITS_PER_KEY * n_keys:
        return 0
    return math.ceil(min(max_bits, _BITS_PER_KEY * n_keys) / (64 * _WORDS))


def _bloom_positions(key: str, n_blocks: int) -> tuple[str, dict[str, str]]:
    """Return SQL expressions for a key's block index and its bit position in each word.

    Each bit position uses six bits of the hash, and the remaining bits select the block.
    """
    key_hash = f"xxhash64({quoted(key)})"
    bits = {
        f"bloom_word_{n}": f"int(shiftright({key_hash}, {6 * n}) & 63)"
        for n in range(_WORDS)
    }
    return f"pmod(shiftright({key_hash}, {6 * _WORDS}), {n_blocks})", bits
