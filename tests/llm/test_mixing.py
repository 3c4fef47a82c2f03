"""Tests for source mixing: word targets, sampling, permutations and output text."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cytotally.llm.mixing import sample_counts, mix_sources, permute
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows

OPTIONS = {"volume": 1.5, "max_epochs": 2, "block_words": 16, "shard_blocks": 8}
SOURCE_SIZES = {"B": 300, "a": 2000, "é": 1001, None: 700}


@pytest.fixture(scope="module")
def rows():
    """Return document rows with globally unique words, so each word is traceable to its origin."""
    rng = random.Random(0)
    rows = [(None, None, None, "a"), (-1, " ", None, "\U0001f9ea")]
    for source, remaining in SOURCE_SIZES.items():
        while size := min(remaining, rng.choice([1, 7, 16, 40, 250])):
            words = (
                f"{len(rows)}.{n}" + rng.choice([" ", "\n", "\t "]) for n in range(size)
            )
            rows.append((len(rows), " " + "".join(words), None, source))
            remaining -= size
    return rows


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mix_sources(documents(spark, rows), (3, 1, 2), **OPTIONS)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_index_permutation_is_bijective(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_counts_are_multinomial_until_source_is_exhausted():
    rng = np.random.default_rng(0)
    samples = np.array(
        [sample_counts(rng, 100, np.array([7000, 3000])) for _ in range(3000)]
    )
    assert (samples[:, 0].mean(), samples[:, 0].var()) == pytest.approx(
        (70, 21), rel=0.08
    )
    assert sample_counts(rng, 6, np.array([1, 0, 5])).tolist() == [1, 0, 5]


def test_redistributes_source_shortfall_by_weight(mixture, rows):
    # Source weights are 3, 1, 2, 3 (the empty source) and 1; the total target is 6001.5 words.
    targets = {"B": 600, "a": 1999.5, "é": 2002, "\U0001f9ea": 0, None: 1400}
    usage = mixture.usage().collect()
    counts_by_source = Counter()
    assert len(usage) == len(rows)
    for row in usage:
        assert row.source_size == SOURCE_SIZES.get(row.source, 0)
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        counts_by_source[row.source] += row.taken
    assert counts_by_source == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_and_excerpts_contain_exactly_the_sampled_words(spark, mixture, rows):
    docs = documents(spark, rows)
    blocks = mixture.blocks(docs).collect()
    excerpts = mixture.excerpts(docs).collect()
    word_counts = Counter(
        word for block in blocks for text in block.texts for word in text.split()
    )
    assert word_counts == Counter(word for row in excerpts for word in row.text.split())
    assert max(word_counts.values()) == 2
    counts_by_doc = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert counts_by_doc == {
        row.doc_id: row.taken for row in mixture.usage().collect() if row.taken
    }

    assert sum(block.n_words != 16 for block in blocks) <= 2 * len(SOURCE_SIZES)
    shard_sizes = Counter(block.shard for block in blocks)
    assert sorted(shard_sizes) == list(range(len(shard_sizes))) and set(
        shard_sizes.values()
    ) <= {7, 8, 9}
    slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((block.shard, block.slot) for block in blocks) == slots
    for row in excerpts:
        assert row.text in rows[row.doc_id][1] and row.n_chars == len(row.text)
        assert row.__fields__ == docs.columns and row.offset == "extra"


def test_mixture_is_independent_of_row_order_and_partitioning(
    spark, mixture, rows, as_if_large
):
    repartitioned = mix_sources(
        documents(spark, rows[::-1]).repartition(3), (3, 1, 2), **OPTIONS
    )
    assert collect_sorted_rows(repartitioned.pieces) == collect_sorted_rows(
        mixture.pieces
    )


def test_handles_named_weights_and_duplicate_rows(spark):
    docs = documents(
        spark, [(1, "a b", None, None)] * 2 + [(2, "c " * 50_000, None, "unnamed")]
    )
    mixture = mix_sources(docs, {None: 1, "absent": 5}, **OPTIONS)
    usage = collect_sorted_rows(mixture.usage(), "doc_id", "target", "taken")
    assert usage == [(1, 8, 4), (1, 8, 4), (2, 0, 0)]
    assert collect_sorted_rows(mixture.excerpts(docs), "text") == [("a b",)] * 4


def test_document_in_multiple_sources_is_sampled_per_source(spark):
    docs = documents(
        spark, [(1, "a b", None, source) for source in ("unnamed", "web", None)]
    )
    mixture = mix_sources(docs, {"web": 2, None: 1}, max_epochs=2)
    expected = [(None, "a b"), ("web", "a b"), ("web", "a b")]
    assert collect_sorted_rows(mixture.excerpts(docs), "source", "text") == expected
    assert (
        collect_sorted_rows(mixture.blocks(docs).selectExpr("source", "texts[0]"))
        == expected
    )


def test_blocks_and_usage_match_slices_of_each_packed_source(spark, mixture, rows):
    texts = {doc_id: text or "" for doc_id, text, *_ in rows}
    streams = defaultdict(list)
    for source_no, _, doc_id in collect_sorted_rows(
        mixture.documents, "source_no", "offset", "doc_key.doc_id"
    ):
        streams[source_no] += texts[doc_id].split()
    slots = sorted(
        set(
            collect_sorted_rows(
                mixture.pieces, "shard", "slot", "source_no", "epoch", "block"
            )
        )
    )
    blocks = collect_sorted_rows(
        mixture.blocks(documents(spark, rows)), "shard", "slot", "texts"
    )
    assert len({slot[2:] for slot in slots}) == len(slots)

    counts_by_doc = Counter()
    for (_, _, source_no, _, block), (*_, block_texts) in zip(
        slots, blocks, strict=True
    ):
        words = " ".join(block_texts).split()
        assert words == streams[source_no][16 * block :][: min(16, len(words))]
        counts_by_doc.update(int(word.split(".")[0]) for word in words)
    assert (
        Counter(dict(collect_sorted_rows(mixture.usage(), "doc_id", "taken")))
        == counts_by_doc
    )
