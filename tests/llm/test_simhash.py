"""Test SimHash fingerprints against Spark's XXH64 and clusters against an all-pairs reference."""

import random

import numpy as np
import pytest

from cytotally.llm.gray_index import find_close_pairs, link_fingerprints
from cytotally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from cytotally.sources.tables import small_table
from tests.llm.corpora import documents, sort_rows, make_random_text
from tests.support import collect_sorted_rows


def find_connected_components(n_nodes, src, dst):
    labels, previous_labels = np.arange(n_nodes), None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels


def cluster_codes_reference(codes, max_distance):
    codes = np.array(codes, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    return find_connected_components(len(codes), *np.nonzero(adjacency))


def make_near_duplicate_codes(rng, n_codes):
    """Generate distinct fingerprints, most within Hamming distance 6 of another one."""
    codes = [0, 2**64 - 1, 2**63]
    while len(codes) < n_codes:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        codes.append(
            rng.getrandbits(64) if rng.random() < 0.2 else rng.choice(codes) ^ flip_mask
        )
    return np.unique(np.array(codes, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        ("", []),
        ("\tÉ One\xa0x ", ["É one\xa0x"]),
        ("a\x0bB  c d", ["a b c", "b c d"]),
        ("a a a a b", ["a a a", "a a a", "a a b"]),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, text, shingles):
    shingles_df = small_table(spark, zip(shingles), "shingle string")
    hashes = [code for (code,) in shingles_df.selectExpr("xxhash64(shingle)").collect()]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    assert fingerprint(text.encode(), 3) % 2**64 == sum(1 << bit for bit in bits)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"a " * 200_000, 3) == fingerprint(b"a a a", 3)


@pytest.mark.parametrize(("max_distance", "block_size"), [(3, 48), (4, 5000)])
def test_index_components_match_all_pairs_reference(spark, max_distance, block_size):
    codes = make_near_duplicate_codes(random.Random(max_distance), 1200)
    fingerprints_df = small_table(spark, zip(codes.tolist()), "fingerprint bigint")
    edges = np.array(
        link_fingerprints(fingerprints_df, max_distance, block_size).collect()
    )
    actual = find_connected_components(len(codes), *np.searchsorted(codes, edges.T))
    assert actual.tolist() == cluster_codes_reference(codes, max_distance).tolist()


def test_dense_cluster_emits_star_edges_instead_of_all_pairs(spark):
    codes = sorted({(1 << i) | (1 << j) for i in range(40) for j in range(40)})
    unsigned = np.array(codes, np.uint64)
    assert sum(
        len(src) for src, _ in find_close_pairs(unsigned, unsigned, 3)
    ) > 40 * len(codes)
    edges_df = link_fingerprints(
        small_table(spark, zip(codes), "fingerprint bigint"), 3
    )
    assert edges_df.count() < 2 * len(codes)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [make_random_text(rng, 600) for _ in range(12)]
    for _ in range(60):
        words = rng.choice(texts).split()
        words[rng.randrange(600)] = "edited"
        texts.append(" ".join(words))
    texts += [None, "", " ", *[texts[5]] * 40]
    return sorted(zip(rng.sample(range(-50, 200), len(texts)), texts, strict=True))


def test_component_id_is_min_connected_doc_id(spark, as_if_large, rows):
    input_rows = [*rows, rows[3], (None, rows[7][1]), (None, "alone without an id")]
    codes = [fingerprint((text or "").encode(), 3) for _, text in input_rows]
    labels = cluster_codes_reference(codes, 3)
    assert 12 < len(set(labels)) < len(set(codes))
    expected = [
        (row[0], codes[n], input_rows[labels[n]][0]) for n, row in enumerate(input_rows)
    ]
    result_df = group_near_duplicates(documents(spark, input_rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    labels = cluster_codes_reference(
        [fingerprint((text or "").encode(), 3) for _, text in rows], 3
    )
    docs = documents(spark, rows * 2)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[n] for n in np.unique(labels)
    ]


def test_tie_breaking_is_independent_of_row_order(spark):
    tied_rows = [
        (1, "one text", lang, source)
        for lang in ("en", None)
        for source in ("a", "b", None)
    ]
    result, reversed_result = (
        collect_sorted_rows(
            drop_near_duplicates(documents(spark, rows)),
            "doc_id",
            "text",
            "lang",
            "source",
        )
        for rows in (tied_rows, tied_rows[::-1])
    )
    assert result == reversed_result and len(result) == 1 and result[0] in tied_rows
