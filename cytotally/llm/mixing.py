"""Mix sources by target weight into shards of fixed-length word blocks.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
blocks to take from each source. A source's draws are numbered, a pseudorandom permutation maps each
number to a block index, and the blocks are joined on that index. Only word counts are shuffled
until the text is requested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytotally.functions.sql import (
    aggregate,
    array_literal,
    extend,
    extend_with_barrier,
    literal,
)
from cytotally.llm.corpus import (
    TEXT,
    doc_key_with_labels,
    key_documents,
    merge_spans,
    deduplicate_by_key,
    mix_bits,
    split_words_with_whitespace,
    unpack_with_text,
    with_offset,
    split_words,
)
from cytotally.operators.ordering import with_row_number
from cytotally.operators.skew import skew_aware_join
from cytotally.session import shuffle_partitions
from cytotally.sources.scratch import as_table

Weights = Mapping[str | None, float] | Sequence[float]

# Consecutive shards per batch (the ``lot`` column). Each batch is filled in one task from a fixed
# share of every source's blocks.
_SHARDS_PER_BATCH = 16

_KEY = doc_key_with_labels("source")
_SLOTS_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, length long"
)


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a mixture of sources.

    ``documents`` holds each input row's ``size`` and its ``offset`` within its source. ``pieces``
    maps each ``slot`` of each ``shard`` to document spans: the words from ``start`` up to ``stop``,
    in a given ``epoch`` of the source.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source's size and target, and its sampled words ``taken``."""
        join_keys = ["source_no", "offset", "doc_key"]
        sampled_counts = aggregate(self.pieces, join_keys, taken="sum(stop - start)")
        doc_usage = extend(
            self.documents.join(sampled_counts, join_keys, "left"),
            taken="coalesce(taken, 0)",
        )
        return skew_aware_join(
            doc_usage,
            self.sources,
            ["source_no"],
            spread_by="offset",
            keys_from=self.documents,
        ).select(
            "doc_key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def excerpts(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as rows of ``docs``, one per contiguous span sampled in an epoch.

        A fully sampled document is unchanged. Otherwise ``text`` is the span and ``n_chars``, if
        present, is its length. Rows with the same id, text and source all take their remaining
        columns from one of those rows.
        """
        spans = merge_spans(self.pieces, ["doc_key", "source_no", "offset", "epoch"])
        return unpack_with_text(_with_span_text(spans, docs))

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return one training row per shard and slot, with one entry in ``texts`` per document."""
        return aggregate(
            _with_span_text(self.pieces, docs).select("span.*", "row.source", "text"),
            ["shard", "slot", "source"],
            n_words="sum(stop - start)",
            texts="sort_array(collect_list(struct(offset, text))).text",
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``volume`` times the words in ``docs``, in shards of about ``shard_blocks``.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned cyclically to the sources in code point order, nulls last. No word is sampled
    more than ``max_epochs`` times. A source's shortfall is redistributed to the others by weight.

    Each source meets its target to the nearest word, so the last block of each epoch may be
    partial. Documents without words are never sampled, and duplicate rows count as separate
    documents. The plan depends on the rows and the seed, but not on the input partitioning.
    """
    values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        not values
        or min(*values, volume) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "Weights and volume must not be negative, and sizes must be positive."
        )
    doc_sizes = as_table(
        docs.selectExpr(
            f"{_KEY} AS doc_key",
            "struct(source) AS origin",
            f"bigint(size({split_words(TEXT)})) AS size",
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, volume, max_epochs)
    joined = skew_aware_join(
        doc_sizes, sources.select("origin", "source_no"), ["origin"], "doc_key"
    )
    shuffled = extend(joined.drop("origin"), shuffled=f"xxhash64({seed}L, doc_key)")
    packed = with_offset(
        shuffled, "source_no", ["shuffled", "doc_key"], "size", "offset"
    )
    documents = as_table(packed.drop("shuffled"))

    block_range = (
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    doc_blocks = extend(documents.where("size > 0"), block=f"explode({block_range})")
    # Force a sort-merge join: the planner estimates the size of slots from the small sources
    # table and would otherwise broadcast it.
    slots = _sample_slots(sources, block_words, shard_blocks, seed).hint("merge")
    spans = extend(
        doc_blocks.join(slots, ["source_no", "block"]),
        start=f"int(greatest(0, block * {block_words} - offset))",
        stop=f"int(least(size, block * {block_words} + length - offset))",
    )
    return Mixture(sources, documents, spans.where("start < stop").drop("length"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until sources with spare capacity make up the volume.
    """
    totals = aggregate(doc_sizes, ["origin"], source_size="sum(size)")
    totals = extend(totals, unnamed="origin.source IS NULL")
    if isinstance(weights, Mapping):
        literal_pairs = (map(literal, pair) for pair in weights.items())
        cases = (
            f"WHEN origin.source <=> {source} THEN {weight}"
            for source, weight in literal_pairs
        )
        weight = f"CASE {' '.join(cases)} ELSE 0 END"
    else:
        weight = f"{array_literal(weights)}[int(source_no % {len(weights)})]"
    sources = extend(
        with_row_number(totals, ["unnamed", "origin"], "source_no", after=-1),
        weight=f"double({weight})",
        supply=f"double({max_epochs} * source_size)",
    )
    scale, next_scale = -1.0, 0.0
    while next_scale is not None and next_scale > scale:
        scale = next_scale
        is_exhausted = f"supply <= weight * {literal(scale)}"
        remaining = (
            f"{literal(volume)} * sum(source_size) - sum(if({is_exhausted}, supply, 0))"
        )
        next_scale = sources.selectExpr(
            f"try_divide({remaining}, sum(if({is_exhausted}, 0, weight)))"
        ).first()[0]
    targets = extend(sources, target=f"least(supply, weight * {literal(scale)})")
    return as_table(
        targets.select("origin", "source_no", "source_size", "weight", "target")
    )


def _sample_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per shard and slot, with the assigned block and its length."""
    active_sources = extend(sources, words="bigint(rint(target))").where("words > 0")
    blocks_per_epoch = f"(source_size + {block_words - 1}) div {block_words}"
    remainder_blocks = f"(words % source_size + {block_words - 1}) div {block_words}"
    quotas = extend(
        active_sources,
        quota=f"words div source_size * ({blocks_per_epoch}) + {remainder_blocks}",
    )
    n_blocks = quotas.selectExpr("coalesce(sum(quota), 1)").first()[0]
    n_shards = -(-n_blocks // shard_blocks)

    def build_draw_offset(shard: str) -> str:
        phase = f"pmod(xxhash64({seed}L, source_no), {n_shards})"
        return f"(cast(quota AS decimal(19)) * {shard} + {phase}) div {n_shards}"

    first_shards = f"explode(sequence(0L, {n_shards - 1}, {_SHARDS_PER_BATCH}))"
    batches = extend(quotas, lot=first_shards).selectExpr(
        "lot",
        "source_no",
        "source_size",
        "words",
        f"{build_draw_offset('lot')} AS first_draw",
        f"{build_draw_offset(f'least(lot + {_SHARDS_PER_BATCH}, {n_shards})')} AS stop_draw",
    )

    def fill_batch(batch: pa.Table) -> pa.Table:
        return _fill_shard_batch(
            batch.sort_by("source_no"), n_shards, block_words, seed
        )

    # Set the partition count explicitly, because a batch's few rows expand into thousands of slots.
    n_partitions = min(
        n_shards // _SHARDS_PER_BATCH + 1, shuffle_partitions(sources.sparkSession)
    )
    repartitioned = batches.where("first_draw < stop_draw").repartition(
        n_partitions, "lot"
    )
    return repartitioned.groupBy("lot").applyInArrow(fill_batch, _SLOTS_SCHEMA)


def _fill_shard_batch(
    batch: pa.Table, n_shards: int, block_words: int, seed: int
) -> pa.Table:
    first_shard = batch["lot"][0].as_py()
    shards = range(first_shard, min(first_shard + _SHARDS_PER_BATCH, n_shards))
    next_draw = batch["first_draw"].to_numpy()
    stop_draw = batch["stop_draw"].to_numpy()
    shard_tables = []
    for shard in shards:
        rng = np.random.default_rng([seed, shard])
        remaining = stop_draw - next_draw
        counts = sample_counts(rng, remaining.sum() // (shards.stop - shard), remaining)
        source_idx = np.repeat(np.arange(len(counts)), counts)
        draws = (
            np.arange(len(source_idx))
            + (next_draw + counts - counts.cumsum())[source_idx]
        )
        slot_cols = {
            "shard": np.full(len(source_idx), shard),
            "slot": rng.permutation(len(source_idx)),
        }
        shard_tables.append(
            pa.table(
                slot_cols
                | _assign_blocks(batch.take(source_idx), draws, block_words, seed)
            )
        )
        next_draw = next_draw + counts
    return pa.concat_tables(shard_tables)


def sample_counts(
    rng: np.random.Generator, n_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to each source's ``remaining`` blocks.

    Oversampling in one shard is offset in later shards, so the totals are exact. Slots assigned
    beyond a source's capacity are resampled.
    """
    counts = np.zeros_like(remaining)
    while n_unfilled := n_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, capacity / capacity.sum()), capacity
        )
    return counts


def _assign_blocks(
    sources: pa.Table, draws: np.ndarray, block_words: int, seed: int
) -> dict[str, np.ndarray]:
    """Map draws to blocks. Full blocks are permuted per epoch, and the partial block comes last."""
    source_no, size, words = (
        sources[c].to_numpy() for c in ("source_no", "source_size", "words")
    )
    epoch, position = np.divmod(draws, -(-size // block_words))
    keys = np.full(len(draws), seed, np.uint64)
    for component in (source_no, epoch):
        keys = mix_bits(keys + 1) + component.astype(np.uint64)
    block = position.copy()
    n_full = size // block_words
    is_full = position < n_full
    block[is_full] = permute(position[is_full], n_full[is_full], keys[is_full])
    length = np.minimum(
        block_words, np.minimum(size, words - epoch * size) - position * block_words
    )
    return {"source_no": source_no, "epoch": epoch, "block": block, "length": length}


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    The permutation is never materialized.
    """
    values = indexes.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        high = values[pending] >> bits
        low = values[pending] & mask
        for _ in range(4):
            key = mix_bits(key + 1)
            high, low = low, high ^ (mix_bits(low ^ key) & mask)
        values[pending] = (high << bits) | low
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)


def _with_span_text(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``spans`` to ``docs``, returning each ``span``, its ``text`` and its document ``row``."""
    spans_by_doc = aggregate(spans, ["doc_key"], spans="collect_list(struct(*))")
    joined = deduplicate_by_key(key_documents(docs, _KEY)).join(spans_by_doc, "doc_key")
    span_texts = """transform(spans, span -> struct(span,
        array_join(slice(words, span.start + 1, span.stop - span.start), '') AS text))"""
    return extend_with_barrier(
        joined, words=split_words_with_whitespace("row.text")
    ).selectExpr("row", f"inline({span_texts})")
