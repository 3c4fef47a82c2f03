"""For each word of a page, count the distinct same-host pages sharing a long substring around it.

Pages are partitioned regardless of host. Within a partition, the token streams are concatenated and
a suffix array groups suffixes by their leading tokens. Partial counts are then bucketed by prefix
hash and summed across partitions, so neither a large host nor a common passage causes task skew.

Nearly all prefixes are unique, and shuffling their hashes would move more bytes than the text
itself. Partitions therefore first exchange short fingerprints (under two bytes each), then count
only the prefixes with a duplicate fingerprint. This filter has no false negatives: counts are exact
except for 64-bit hash collisions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cytotally.functions.sql import aggregate
from cytotally.llm.bundles import bundle_rows, explode_bundles
from cytotally.llm.corpus import mix_bits, iter_utf8_texts, hash_words
from cytotally.operators.skew import join_aggregate
from cytotally.session import shuffle_partitions
from cytotally.sources.scratch import materialize_compact

# Size of the fingerprint space per byte of text, chosen for a collision rate of about 3%.
_VALUES_PER_BYTE = 5

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

_FINGERPRINTS_SCHEMA = "part long, prints binary"
_COUNTS_SCHEMA = "prefix array<long>, n_pages array<long>"


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the start offset and interval ID of each suffix, in sorted order. An interval is a run
    of suffixes with the same prefix. Limiting the depth misses no repeats, because a longer repeat
    consists of overlapping repeats of length ``depth``.
    """
    keys, prefix_len = tokens, 1
    while True:
        starts = np.argsort(keys)
        sorted_keys = keys[starts]
        interval_ids = np.cumsum(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])
        if prefix_len == depth:
            return starts, interval_ids
        ranks = np.empty_like(interval_ids)
        ranks[starts] = interval_ids
        step = min(prefix_len, depth - prefix_len)
        keys, prefix_len = ranks << 32, prefix_len + step
        keys[:-step] |= ranks[step:]


def count_intervals(
    tokens: np.ndarray, page_indices: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the distinct page count for each suffix array interval.

    Negative page indices are not counted.
    """
    starts, interval_ids = build_suffix_array(tokens, depth)
    suffix_pages = page_indices[starts]
    interval_page_pairs = _distinct(
        (interval_ids << 32 | suffix_pages)[suffix_pages >= 0]
    )
    n_pages = np.bincount(interval_page_pairs >> 32, minlength=interval_ids[-1] + 1)[1:]
    return starts[np.diff(interval_ids, prepend=0) != 0], n_pages


def max_covering_counts(counts: np.ndarray, depth: int) -> np.ndarray:
    """Return the maximum count among the prefixes that cover each token."""
    max_counts = counts.copy()
    for _ in range(depth - 1):
        max_counts[1:] = np.maximum(max_counts[1:], max_counts[:-1])
    return max_counts


def word_codes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each space-terminated word, or 0 for an empty word.

    Words of up to 16 bytes are read as two integers and hashed with vectorized operations, so only
    the rare longer words need an individual hash call.
    """
    data = np.frombuffer(text + bytes(16), np.uint8)
    stops = np.flatnonzero(data == ord(" "))
    sizes = np.diff(stops, prepend=-1) - 1
    starts = stops - sizes
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    head, tail = (
        u64_view[starts + i] & _LOW_BYTE_MASKS[(sizes - i).clip(0, 8)] for i in (0, 8)
    )
    hashes = mix_bits(mix_bits(head) + tail) + sizes.view(np.uint64)
    is_long = sizes > 16
    hashes[is_long] = hash_words(
        [text[span] for span in map(slice, starts[is_long], stops[is_long])]
    )
    return hashes


class _TokenStream:
    """Concatenated page tokens, with a separator before each block and a sentinel after each page.

    The sentinel is the page's content hash. Other ``tokens`` are salted with the host hash so that
    they do not match across hosts.
    """

    def __init__(self, pages: pa.Table):
        hosts, content_hashes = (
            pages[name].to_numpy().view(np.uint64) for name in ("host", "content")
        )
        # Each word ends with one space, so block separators and page ends become empty words.
        texts = [
            b" %b  " % text.replace(b"\n", b"  ")
            for text in iter_utf8_texts(pages["text"])
        ]
        hashes = word_codes(b"".join(texts))
        self.sizes = np.array([t.count(b" ") for t in texts])
        self.is_word = hashes != 0
        self.tokens = hashes ^ np.repeat(hosts, self.sizes)
        self.tokens[np.cumsum(self.sizes) - 1] = content_hashes

    def prefixes(self, depth: int) -> np.ndarray:
        """Return a 64-bit hash of each suffix's first ``depth`` tokens, using prefix doubling."""
        hashes, prefix_len = self.tokens, 1
        while step := min(prefix_len, depth - prefix_len):
            next_hashes = mix_bits(hashes + prefix_len)
            next_hashes[:-step] += hashes[step:]
            hashes = next_hashes
            prefix_len = prefix_len + step
        return mix_bits(hashes).view(np.int64)

    def owners(self, page_mask: np.ndarray, depth: int) -> np.ndarray:
        """Return the page index of each suffix.

        The index is -1 if ``page_mask`` excludes the page or the page ends within ``depth`` tokens.
        """
        page_indices = np.repeat(
            np.where(page_mask, np.arange(len(page_mask)), -1), self.sizes
        )
        page_ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        return np.where(
            np.arange(len(page_indices)) + depth < page_ends, page_indices, -1
        )


@dataclass(frozen=True)
class _Exchange:
    """Builds a partition's shuffle output. Each bucket covers a range of ``width`` fingerprints."""

    depth: int
    n_buckets: int
    width: int

    def announce(self, partition: pa.Table) -> pa.Table:
        """Return the partition's distinct fingerprints, packed into one row per bucket."""
        fingerprints = _distinct(
            self._fingerprints(_TokenStream(partition).prefixes(self.depth))
        )
        runs = np.split(
            fingerprints, np.flatnonzero(np.diff(fingerprints // self.width)) + 1
        )
        return pa.table(
            {
                "bucket": [run[0] // self.width for run in runs],
                "part": pa.repeat(partition["part"][0], len(runs)),
                "prints": list(map(pack_sorted, runs)),
            }
        )

    def count(self, partition: pa.Table, filters: pa.Table) -> pa.Table:
        """Return the partition's page count for each candidate prefix, bundled by bucket.

        A candidate is on several pages of this partition or shares its fingerprint with another
        partition. ``filters`` holds the shared fingerprints and the duplicate pages to exclude.
        """
        stream = _TokenStream(partition)
        page_mask = ~np.isin(
            partition["page"].to_numpy(), filters["surplus"].drop_null().to_numpy()
        )
        page_indices = stream.owners(page_mask, self.depth)
        starts, n_pages = count_intervals(stream.tokens, page_indices, self.depth)
        prefixes = stream.prefixes(self.depth)[starts]
        fingerprints = self._fingerprints(prefixes)
        shared = np.concatenate(
            [*map(unpack_sorted, filters["prints"].drop_null().to_pylist())]
        )
        rows = pa.table(
            {
                "bucket": fingerprints // self.width,
                "prefix": prefixes,
                "n_pages": n_pages,
            }
        )
        is_candidate = pc.or_(pc.is_in(fingerprints, pa.array(shared)), n_pages > 1)
        return bundle_rows(
            rows.filter(is_candidate), "bucket", part=partition["part"][0].as_py()
        )

    def _fingerprints(self, prefixes: np.ndarray) -> np.ndarray:
        return prefixes % (self.n_buckets * self.width)


def find_repeated_prefixes(
    pages_df: DataFrame, depth: int, bucket_bytes: int
) -> DataFrame:
    """Return each ``prefix`` found on multiple pages and its ``n_pages``, bundled by ``part``.

    ``pages_df`` holds each page's ID, partition, host, text and ``content``, a hash of the host and
    text. Pages are deduplicated by ``content``, so only the first copy is counted. Each bucket
    handles about ``bucket_bytes`` of text.
    """
    n_bytes = aggregate(pages_df, [], n="coalesce(sum(n_bytes), 0)").first().n
    n_buckets = max(
        2 * shuffle_partitions(pages_df.sparkSession), n_bytes // bucket_bytes
    )
    exchange = _Exchange(depth, n_buckets, 1 + _VALUES_PER_BYTE * n_bytes // n_buckets)
    partitions = pages_df.select("part", "page", "host", "content", "text").groupBy(
        "part"
    )

    fingerprints_df = partitions.applyInArrow(
        lambda partition: exchange.announce(partition),
        f"bucket long, {_FINGERPRINTS_SCHEMA}",
    )
    shared_df = fingerprints_df.groupBy("bucket").applyInArrow(
        _find_shared_fingerprints, _FINGERPRINTS_SCHEMA
    )
    duplicate_groups_df = aggregate(
        pages_df, ["content"], first="min(page)", n="count(*)"
    ).where("n > 1")
    group_members_df = join_aggregate(
        pages_df.select("part", "page", "content"),
        duplicate_groups_df,
        ["content"],
        "page",
    )
    duplicates_df = group_members_df.where("page != first").selectExpr(
        "part", "page AS surplus"
    )
    filters_df = materialize_compact(
        shared_df.unionByName(duplicates_df, allowMissingColumns=True)
    )

    counts_df = partitions.cogroup(filters_df.groupBy("part")).applyInArrow(
        lambda partition, filters: exchange.count(partition, filters),
        f"bucket long, {_COUNTS_SCHEMA}, part long",
    )
    return counts_df.groupBy("bucket").applyInArrow(
        _sum_prefix_counts, f"part long, {_COUNTS_SCHEMA}"
    )


def _find_shared_fingerprints(bucket: pa.Table) -> pa.Table:
    """Return each partition's fingerprints that also occur in another partition."""
    runs = [unpack_sorted(packed) for packed in bucket["prints"].to_pylist()]
    merged = np.sort(np.concatenate(runs))
    duplicates = np.append(merged[1:][merged[1:] == merged[:-1]], merged[-1] + 1)
    shared = [
        pack_sorted(run[duplicates[duplicates.searchsorted(run)] == run])
        for run in runs
    ]
    return pa.table({"part": bucket["part"], "prints": shared})


def _sum_prefix_counts(bucket: pa.Table) -> pa.Table:
    """Sum page counts by prefix and return totals above 1 for each partition with that prefix."""
    rows = explode_bundles(bucket)
    prefix_ids = rows["prefix"].combine_chunks().dictionary_encode().indices.to_numpy()
    totals = np.bincount(prefix_ids, rows["n_pages"].to_numpy()).astype(np.int64)[
        prefix_ids
    ]
    prefix_counts = rows.select(["part", "prefix"]).append_column("n_pages", [totals])
    return bundle_rows(prefix_counts.filter(totals > 1), "part")


def count_pages_per_word(
    partition: pa.Table, prefix_counts: pa.Table, depth: int
) -> np.ndarray:
    """Return each word's page count, given the partition's ``find_repeated_prefixes`` output."""
    stream = _TokenStream(partition)
    totals = explode_bundles(prefix_counts)
    indices = pc.index_in(
        stream.prefixes(depth), totals["prefix"].combine_chunks()
    ).fill_null(-1)
    counts = np.append(totals["n_pages"].to_numpy(), 1)[indices.to_numpy()]
    return max_covering_counts(counts, depth)[stream.is_word]


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode sorted integers, split them into byte planes and compress them with zstd."""
    planes = np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(4) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode integers encoded by ``pack_sorted``."""
    planes = pa.decompress(
        packed[4:], 8 * int.from_bytes(packed[:4]), "zstd", asbytes=True
    )
    deltas = np.frombuffer(planes, np.uint8).reshape(8, -1).T.tobytes()
    return np.frombuffer(deltas, "<i8").cumsum()


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]
