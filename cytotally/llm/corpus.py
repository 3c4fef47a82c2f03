"""Shared helpers for corpus operators: tokenization, document keys, offsets and spans."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cytotally.functions.sql import (
    aggregate,
    extend,
    column_list,
    literal,
    over,
    quoted,
    running_window,
)
from cytotally.operators.skew import salt_bucket_count
from cytotally.sources.scratch import as_table

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

TEXT = "coalesce(text, '')"

# Document join key. Works with duplicate or null ids, since structs with null fields compare equal.
DOC_KEY = "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)"
DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def split_words(text: str, pattern: str = WORD) -> str:
    """Return SQL that extracts all matches of ``pattern`` as an array."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def split_words_with_whitespace(text: str) -> str:
    """Return SQL that extracts words with trailing whitespace, so joining them restores the text."""
    return split_words(text, f"(?:^[{SPACE}]++)?{WORD}[{SPACE}]*")


def doc_key_with_labels(*labels: str) -> str:
    """Return a ``DOC_KEY`` for results that also depend on ``labels``, such as the document source."""
    content_hash = f"xxhash64(text, to_json(struct({column_list(labels)})))"
    return f"struct(bigint(doc_id) AS doc_id, {content_hash} AS text_hash)"


def key_documents(docs: DataFrame, key: str = DOC_KEY) -> DataFrame:
    """Return each document as a ``doc_key`` and a ``row`` struct to avoid column name collisions."""
    # Cast to the stored key type so that joins on stored keys preserve the partitioning.
    return docs.selectExpr(
        f"cast({key} AS {DOC_KEY_TYPE}) AS doc_key", "struct(*) AS row"
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one ``row`` per ``doc_key``, chosen by a hash of its non-text columns, not by row order."""
    columns = df.schema["row"].dataType.names
    non_text_columns = ", ".join(
        f"row.{quoted(name)}" for name in columns if name != "text"
    )
    return aggregate(
        df,
        ["doc_key"],
        row=f"min_by(row, xxhash64(to_json(struct({non_text_columns}))))",
    )


def unpack_with_text(df: DataFrame) -> DataFrame:
    """Unpack ``row`` using the top-level ``text``, updating any ``n_chars`` if the text changed."""
    columns = df.schema["row"].dataType.names
    exprs = {name: f"row.{quoted(name)}" for name in columns}
    exprs |= {
        "text": "text",
        "n_chars": "if(text <=> row.text, row.n_chars, length(text))",
    }
    return df.selectExpr(*(f"{exprs[name]} AS {quoted(name)}" for name in columns))


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, key: str = DOC_KEY
) -> DataFrame:
    """Return the documents whose ``doc_key`` is not in ``excluded``, preserving all columns.

    The keys are materialized first so the planner knows their size and broadcasts only small sets.
    """
    keys = as_table(excluded.select("doc_key"))
    return key_documents(docs, key).join(keys, "doc_key", "left_anti").select("row.*")


def with_offset(
    df: DataFrame, group_col: str, order_by: Sequence[str], amount: str, output_col: str
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows with the same ``group_col``.

    The first column of ``order_by`` must be a 64-bit hash. Its leading bits split each group into
    buckets that are summed separately, so no single task processes an entire large group.
    """
    bucket_bits = salt_bucket_count(df.sparkSession).bit_length()
    bucket_keys = [group_col, "stretch"]
    bucketed = extend(df, stretch=f"shiftright({order_by[0]}, {64 - bucket_bits})")
    bucket_offsets = aggregate(
        bucketed, bucket_keys, total=f"sum({amount})"
    ).selectExpr(
        *bucket_keys,
        f"sum(total) {running_window([group_col], 'stretch')} - total AS earlier",
    )
    offset = f"earlier + sum({amount}) {running_window(bucket_keys, column_list(order_by))} - {amount}"
    return extend(
        bucketed.join(bucket_offsets, bucket_keys), **{output_col: offset}
    ).select(*df.columns, output_col)


def merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` spans within each document."""
    preceding = over(
        group_cols, "start, stop", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged = extend(spans, opens=f"coalesce(start > max(stop) {preceding}, true)")
    runs = extend(flagged, run=f"count_if(opens) {over(group_cols, 'start, stop')}")
    return aggregate(
        runs, [*group_cols, "run"], start="min(start)", stop="max(stop)"
    ).drop("run")


def most_frequent_words(counts: DataFrame, n_words: int) -> list[Row]:
    """Return the top ``n_words`` rows of ``counts`` (word, n) by count, breaking ties by word.

    A log-scale histogram gives a minimum count to filter on, so not every task sends a top-N list.
    """
    binned = extend(counts, level="int(64 * ln(n))")
    histogram = sorted(
        aggregate(binned, ["level"], size="count(*)", least="min(n)").collect()
    )[::-1]
    cumulative = zip(
        histogram, accumulate(bucket.size for bucket in histogram), strict=True
    )
    min_count = next(
        (bucket.least for bucket, total in cumulative if total >= n_words), 0
    )
    return counts.where(f"n >= {min_count}").orderBy(F.desc("n"), "word").take(n_words)


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 500
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into smaller ones, for work that needs many times a text's size in memory."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], text_col: str, max_rows: int, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split like ``split_batches``, also limiting ``text_col`` to about ``target_bytes`` per batch."""
    for batch in split_batches(batches, max_rows):
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // target_bytes, return_index=True
        )[1]
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield batch[start:stop]


def iter_utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """Iterate over an Arrow column's texts as bytes. ``bytes.split`` tokenizes them like ``WORD``."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in column)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
