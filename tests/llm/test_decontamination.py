"""Tests for phrase and proximity matching, using a brute-force scan as the reference."""

import random
import re

import pytest

from cytotally.llm.decontamination import build_index, find_contamination, find_phrases
from cytotally.sources.tables import small_table
from tests.llm.corpora import (
    positions_to_spans,
    documents,
    sort_rows,
    uses_python_worker,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_overlap_reference(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        length = min(window, len(tokenize(item)))
        for start in range(len(tokenize(item)) - length + 1 if length else 0):
            phrase = tokenize(item)[start : start + length]
            for pos in (
                pos for pos in range(len(words)) if words[pos : pos + length] == phrase
            ):
                hit_positions.update(range(pos, pos + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions),
        positions_to_spans(hit_positions),
        sorted(matched_ids - {None}),
    )


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        small_table(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("large", [False, True])
def test_contamination_matches_brute_force_reference(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choices(["a ", "a ", "A,", "b_", "b\n", "é ", "É-", "7 "], k=n_words)
        )

    items = [(n, make_text(rng.randrange(3, 14))) for n in range(14)]
    items += [(20, None), (21, "?!"), (22, "solo"), (23, "x y")]
    items += [(None, "z"), (3, make_text(9)), items[0]]
    rows = [(n, make_text(rng.randrange(90))) for n in range(60)]
    rows += [
        (70, None),
        (71, ""),
        (72, "Solo x, Y z"),
        (None, items[1][1]),
        rows[4],
        (4, make_text(50)),
    ]
    rows += [(73, "a " * 3000)]
    result = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), window=5
    )
    columns = ["doc_id", "n_words", "n_hit", "contaminated", "spans", "items"]
    expected = [
        (doc_id, *find_overlap_reference(text, items, 5)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result, *columns) == sort_rows(expected)
    assert not uses_python_worker(result)


def test_full_index_distinguishes_exact_and_proximity_matches(spark):
    texts = [
        "so rare one two three",
        "rare one and two three",
        "rare two one three",
        "rare one two and and and three",
        "one two three one two three",
    ]
    index = build_index(documents(spark, enumerate(texts)))
    phrases = small_table(
        spark, [("rare one two three",), ("rare unseen",)], "phrase string"
    )
    matches = find_phrases(index, phrases, slop=2).join(index.documents, "doc_no")
    assert collect_sorted_rows(matches, "doc_key.doc_id", "start", "stop", "exact") == [
        (0, 1, 5, True),
        (1, 0, 4, False),
        (2, 0, 4, False),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    result = find_contamination(
        documents(spark, [(1, "some words")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result, "n_words", "n_hit", "items", "near_items") == [
        (2, 0, [], [])
    ]
