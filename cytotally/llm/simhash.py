"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from cytotally.functions.sql import aggregate, extend
from cytotally.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    key_documents,
    deduplicate_by_key,
    iter_utf8_texts,
)
from cytotally.llm.gray_index import BLOCK_SIZE, link_fingerprints
from cytotally.operators.linkage import connected_components
from cytotally.operators.skew import skew_aware_join
from cytotally.sources.scratch import as_table

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting bits that over half of the XXH64 shingle hashes set.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as
    a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_key`` and ``fingerprint`` of each document."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in iter_utf8_texts(batch["text"])
            ]
            yield pa.record_batch(
                {"doc_key": batch["doc_key"], "fingerprint": fingerprints}
            )

    texts = docs.selectExpr(f"{DOC_KEY} AS doc_key", "text")
    return texts.mapInArrow(
        fingerprint_batches, f"doc_key {DOC_KEY_TYPE}, fingerprint long"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Label each document with ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, with no false
    negatives. They are deduplicated before indexing. Null and empty texts have fingerprint 0, which
    is linked like any other. Null ids sort last. ``is_first`` marks the representative document
    that supplies the component's id; if several texts share that id, the tie is broken by hash.
    """
    sort_key = "struct(doc_key.doc_id IS NULL AS unnamed, doc_key)"
    fingerprints = as_table(fingerprint_documents(docs, shingle_words))
    distinct = as_table(
        aggregate(fingerprints, ["fingerprint"], first=f"min({sort_key})", n="count(*)")
    )
    components = connected_components(
        link_fingerprints(distinct, max_distance, block_size)
    )
    with_roots = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = as_table(
        extend(
            with_roots.where("n > 1 OR root IS NOT NULL"),
            root="coalesce(root, fingerprint)",
        )
    )
    representatives = aggregate(duplicates, ["root"], leader="min(first).doc_key")
    labels = skew_aware_join(
        duplicates, representatives, ["root"], spread_by="fingerprint"
    )
    labelled = skew_aware_join(
        fingerprints,
        labels.select("fingerprint", "leader"),
        ["fingerprint"],
        "doc_key",
        how="left",
    )
    return extend(labelled, leader="coalesce(leader, doc_key)").selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader = doc_key AS is_first",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the representative document of each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated deterministically.
    """
    representative_keys = (
        group_near_duplicates(docs, **options).where("is_first").select("doc_key")
    )
    return (
        deduplicate_by_key(key_documents(docs))
        .join(representative_keys, "doc_key", "left_semi")
        .select("row.*")
    )
