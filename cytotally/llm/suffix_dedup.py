"""Find and remove long duplicate passages in a corpus using a sparse suffix array.

A window is a sequence of ``min_words`` words. Its minimiser is the position whose next few words,
the ``head``, have the lowest hash. This depends only on content, so identical windows select the
same offset. Only suffixes that start at a minimiser are kept, about one in sixteen. They are sorted
across the cluster, and adjacent suffixes are compared both forwards and backwards.

Words are compared by 32-bit hash, so a collision extends a match by one word with a probability of
about one in four billion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.sql import aggregate, extend
from cytotally.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    TEXT,
    key_documents,
    merge_spans,
    split_batches,
    mix_bits,
    split_words_with_whitespace,
    iter_utf8_texts,
    unpack_with_text,
    hash_words,
    split_words,
)
from cytotally.operators.skew import skew_aware_join
from cytotally.sources.scratch import as_table

_WINDOW_BATCH_SIZE = 32_768

_HEADS_SCHEMA = f"doc_key {DOC_KEY_TYPE}, head long, n int"
_SUFFIXES_SCHEMA = (
    f"head long, after binary, before binary, doc_key {DOC_KEY_TYPE}, position int"
)
_MATCHES_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, start int, stop int, is_copy boolean, window long"
)


@dataclass(frozen=True)
class _WindowConfig:
    """Window length and head length, in words."""

    length: int
    head: int

    @property
    def n_choices(self) -> int:
        return self.length - self.head + 1

    def hash_rows(self, ngrams: np.ndarray) -> np.ndarray:
        return (
            ngrams @ mix_bits(np.arange(1, ngrams.shape[1] + 1, dtype=np.uint64))
        ).view(np.int64)

    def minimisers(
        self, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokens, minimiser positions, head hashes and window bounds of a text.

        Minimiser ``i`` is selected by the windows that start from ``bounds[i]`` (inclusive) to
        ``bounds[i + 1]`` (exclusive).
        """
        tokens = hash_words(text.split()).astype(np.uint32)
        if len(tokens) < self.length:
            return tokens, *[np.zeros(0, np.int64)] * 3
        heads = self.hash_rows(sliding_window_view(tokens.astype(np.uint64), self.head))
        candidates = sliding_window_view(heads, self.n_choices)
        batch_starts = range(0, len(candidates), _WINDOW_BATCH_SIZE)
        min_offsets = [
            candidates[i : i + _WINDOW_BATCH_SIZE].argmin(axis=1) for i in batch_starts
        ]
        min_positions = np.concatenate(min_offsets) + np.arange(len(candidates))
        bounds = np.flatnonzero(np.diff(min_positions, prepend=-1, append=-1))
        positions = min_positions[bounds[:-1]]
        return tokens, positions, heads[positions], bounds


def find_repeats(
    docs: DataFrame, min_words: int = 50, head_words: int = 20
) -> DataFrame:
    """Return each document's spans covered by duplicate passages of at least ``min_words`` words.

    ``repeated`` lists all such spans as word positions from ``start`` to ``stop`` (exclusive).
    ``copied`` excludes each passage's first occurrence, ordered by id (nulls last) and position.
    Duplicates within a single document count too. Matching is case-sensitive, ignores differences
    in whitespace and has no false negatives. Rows with the same id and text are treated as one
    document and get the same result.
    """
    word_counts = docs.selectExpr(
        f"{DOC_KEY} AS doc_key", f"bigint(size({split_words(TEXT)})) AS n_words"
    )
    return word_counts.join(
        _repeats(docs, min_words, head_words), "doc_key", "left"
    ).selectExpr(
        "doc_key.doc_id",
        "n_words",
        "coalesce(repeated, array()) AS repeated",
        "coalesce(copied, array()) AS copied",
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 50, head_words: int = 20
) -> DataFrame:
    """Remove the ``copied`` spans from every document. Fully duplicated texts become empty."""
    joined = key_documents(docs).join(
        _repeats(docs, min_words, head_words), "doc_key", "left"
    )
    retained_slices = """zip_with(array(0) || copied.stop, copied.start || array(size(words)),
        (start, stop) -> slice(words, start + 1, stop - start))"""
    words = split_words_with_whitespace("row.text")
    deduped_text = f"transform(array({words}), words -> array_join(flatten({retained_slices}), ''))[0]"
    return unpack_with_text(
        extend(joined, text=f"if(size(copied) > 0, {deduped_text}, row.text)")
    )


def _repeats(docs: DataFrame, min_words: int, head_words: int) -> DataFrame:
    if not 1 <= head_words <= min_words:
        raise ValueError(
            "A head needs at least one word, and at most those of a passage."
        )
    windows = _WindowConfig(min_words, head_words)
    suffixes = _find_shared_suffixes(
        docs.selectExpr(f"{DOC_KEY} AS doc_key", "text"), windows
    )
    # Keep the range partition keys short, since Spark samples them. Including the document and
    # position spreads even identical suffixes across partitions.
    partitioned = suffixes.repartitionByRange(
        "head", F.hash("after", "before"), F.hash("doc_key", "position")
    )
    sorted_suffixes = partitioned.sortWithinPartitions(*suffixes.columns)
    match_batches = partial(map, partial(_match_adjacent_suffixes, windows))
    matches = as_table(sorted_suffixes.mapInArrow(match_batches, _MATCHES_SCHEMA))

    unresolved = extend(
        matches.where("window IS NOT NULL"),
        place="struct(doc_key.doc_id IS NULL, doc_key, start)",
    )
    bounds = aggregate(unresolved, ["window"], first="min(place)", last="max(place)")
    duplicates = skew_aware_join(
        unresolved, bounds.where("first != last").drop("last"), ["window"], "place"
    )
    columns = ["doc_key", "start", "stop"]
    spans = matches.where("window IS NULL").select(*columns, "is_copy")
    spans = spans.union(duplicates.selectExpr(*columns, "place != first")).repartition(
        "doc_key"
    )
    exploded_spans = extend(
        spans, is_copy="explode(array_distinct(array(false, is_copy)))"
    )
    return aggregate(
        merge_spans(exploded_spans, ["doc_key", "is_copy"]),
        ["doc_key"],
        repeated="sort_array(collect_list(if(is_copy, NULL, struct(start, stop))))",
        copied="sort_array(collect_list(if(is_copy, struct(start, stop), NULL)))",
    )


def _find_shared_suffixes(texts: DataFrame, windows: _WindowConfig) -> DataFrame:
    """Return suffixes with a repeated head, each with the words of the windows that selected it.

    Heads are counted first, since a suffix with a unique head cannot match any other.
    ``before`` holds the words preceding the minimiser, in reverse order.
    """

    def count_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in split_batches(batches):
            heads = (
                windows.minimisers(text)[2] for text in iter_utf8_texts(docs["text"])
            )
            heads, counts = zip(
                *(np.unique_counts(doc_heads) for doc_heads in heads), strict=True
            )
            doc_indices = np.repeat(
                range(len(docs)), [len(doc_heads) for doc_heads in heads]
            )
            yield pa.record_batch(
                {
                    "doc_key": docs["doc_key"].take(doc_indices),
                    "head": np.concatenate(heads),
                    "n": np.concatenate(counts).astype(np.int32),
                }
            )

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in split_batches(batches):
            rows = []
            for row, text in enumerate(iter_utf8_texts(docs["text"])):
                tokens, positions, heads, bounds = windows.minimisers(text)
                shared_heads = set(docs["heads"][row].values.to_numpy().tolist())
                spans = np.stack(
                    [heads, positions, bounds[:-1], bounds[1:] + windows.length - 1]
                )
                rows += (
                    (
                        head,
                        tokens[pos:stop].tobytes(),
                        tokens[start:pos][::-1].tobytes(),
                        row,
                        pos,
                    )
                    for head, pos, start, stop in spans.T.tolist()
                    if head in shared_heads
                )
            head, after, before, row, pos = map(pa.array, zip(*rows, strict=True))
            yield pa.record_batch(
                [head, after, before, docs["doc_key"].take(row), pos.cast(pa.int32())],
                ["head", "after", "before", "doc_key", "position"],
            )

    heads = as_table(texts.mapInArrow(count_heads, _HEADS_SCHEMA))
    shared_heads = (
        aggregate(heads, ["head"], total="sum(n)").where("total > 1").select("head")
    )
    heads_by_doc = aggregate(
        skew_aware_join(
            heads, shared_heads, ["head"], spread_by="doc_key", how="left_semi"
        ),
        ["doc_key"],
        heads="collect_list(head)",
    )
    return texts.join(heads_by_doc, "doc_key").mapInArrow(
        extract_suffixes, _SUFFIXES_SCHEMA
    )


def _pad_and_compute_lcp(
    column: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded tokens, row lengths and each row's common prefix length with the one before."""
    lengths = pc.binary_length(column).to_numpy() // 4
    mask = np.arange(width + 1) < lengths[:, None]
    tokens = np.zeros(mask.shape, np.uint32)
    tokens[mask] = np.frombuffer(b"".join(column.to_pylist()), np.uint32)
    equal = (tokens[1:] == tokens[:-1]) & mask[1:] & mask[:-1]
    return tokens, lengths, np.r_[-1, equal.argmin(axis=1)]


def _rank_by_position(suffixes: pa.RecordBatch) -> np.ndarray:
    """Return the dense rank of each suffix, ordered by document and position."""
    doc_id, text_hash = suffixes["doc_key"].flatten()
    keys = np.stack(
        [suffixes["position"], text_hash, doc_id.fill_null(0), doc_id.is_null()]
    )
    order = np.lexsort(keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.r_[False, np.diff(keys[:, order]).any(axis=0)])
    return ranks


def _match_adjacent_suffixes(
    windows: _WindowConfig, suffixes: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the spans shared by adjacent suffixes in a sorted batch, plus unresolved windows.

    Adjacent suffixes share a window if their match, extended in both directions, covers it. The
    earliest occurrence in each run of matches may have further duplicates, either in another batch
    or separated by a suffix with a different left context. In those cases its hash is emitted as
    ``window``, to be grouped downstream.
    """
    after, n_after, right_lcp = _pad_and_compute_lcp(suffixes["after"], windows.length)
    before, n_before, left_lcp = _pad_and_compute_lcp(
        suffixes["before"], windows.n_choices
    )
    heads = suffixes["head"].to_numpy()
    positions = suffixes["position"].to_numpy()
    position_ranks = _rank_by_position(suffixes)
    original_mask, copy_mask = np.zeros((2, len(suffixes), windows.n_choices), bool)
    candidates = []
    for n_left in range(windows.n_choices):
        n_right = windows.length - n_left
        rows = np.flatnonzero((n_before >= n_left) & (n_after >= n_right))
        is_start = (left_lcp[rows] < n_left) | (right_lcp[rows] < n_right)
        run_ids = np.cumsum(is_start) - 1
        starts = np.flatnonzero(is_start)
        ranks = position_ranks[rows]
        is_first = ranks == np.minimum.reduceat(ranks, starts)[run_ids]
        copy_mask[rows, n_left] = ~is_first
        original_mask[rows, n_left] = is_first & (
            ranks < np.maximum.reduceat(ranks, starts)[run_ids]
        )
        first_rows = rows[is_first]
        words = np.hstack(
            [before[first_rows, :n_left][:, ::-1], after[first_rows, :n_right]]
        )
        candidates.append(
            [first_rows, positions[first_rows] - n_left, windows.hash_rows(words)]
        )

    def build_matches(
        rows: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        is_copy: bool,
        hashes=None,
    ):
        return pa.record_batch(
            {
                "doc_key": suffixes["doc_key"].take(rows),
                "start": first.astype(np.int32),
                "stop": (last + windows.length).astype(np.int32),
                "is_copy": np.full(len(rows), is_copy),
                "window": pa.nulls(len(rows), pa.int64()) if hashes is None else hashes,
            }
        )

    rows, starts, hashes = np.hstack(candidates)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    unresolved = (
        (counts[inverse] > 1) | (heads[rows] == heads[0]) | (heads[rows] == heads[-1])
    )
    batches = [
        build_matches(
            rows[unresolved],
            starts[unresolved],
            starts[unresolved],
            False,
            hashes[unresolved],
        )
    ]
    for is_copy, mask in ((False, original_mask), (True, copy_mask)):
        rows = np.flatnonzero(mask.any(axis=1))
        max_left = windows.n_choices - 1 - mask[rows, ::-1].argmax(axis=1)
        min_left = mask[rows].argmax(axis=1)
        batches.append(
            build_matches(
                rows, positions[rows] - max_left, positions[rows] - min_left, is_copy
            )
        )
    return pa.concat_batches(batches)
