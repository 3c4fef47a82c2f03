"""Test repeated span detection against a brute-force sliding-window reference."""

import random
from collections import defaultdict

import pytest

from cytotally.llm.suffix_dedup import find_repeats, remove_repeats
from tests.llm.corpora import positions_to_spans, documents, sort_rows, make_random_text
from tests.support import collect_sorted_rows, settings


def find_repeated_spans_reference(rows, min_words):
    doc_words = [(text or "").split() for _, text in rows]
    ngram_index = defaultdict(list)
    for row_index, words in enumerate(doc_words):
        for start in range(len(words) - min_words + 1):
            ngram_index[tuple(words[start : start + min_words])].append(
                (row_index, start)
            )
    repeated = defaultdict(set)
    copied = defaultdict(set)
    for matches in (matches for matches in ngram_index.values() if len(matches) > 1):
        for positions, occurrences in ((repeated, matches), (copied, matches[1:])):
            for row_index, start in occurrences:
                positions[row_index].update(range(start, start + min_words))
    return [
        (
            doc_id,
            len(doc_words[i]),
            positions_to_spans(repeated[i]),
            positions_to_spans(copied[i]),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("min_words", "head_words", "batch"), [(12, 3, 10_000), (11, 5, 23)]
)
def test_finds_repeats_when_matching_suffixes_are_not_adjacent(
    spark, as_if_large, min_words, head_words, batch
):
    rng = random.Random(min_words)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(40)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}):
        actual = collect_sorted_rows(
            find_repeats(documents(spark, rows), min_words, head_words)
        )
    assert actual == find_repeated_spans_reference(rows, min_words)


def test_default_min_repeat_length_is_fifty_words(spark):
    rng = random.Random(0)
    long_text = make_random_text(rng, 50)
    short_text = make_random_text(rng, 49)
    texts = [
        f"{make_random_text(rng, n)} <{n} {shared} {n}>"
        for n, shared in enumerate([long_text, short_text] * 20)
    ]
    texts += [
        None,
        "",
        long_text,
        "again " * 400,
        f"{make_random_text(rng, 80_000)}\n{long_text}",
        texts[1],
    ]
    rows = [*enumerate(texts), (None, texts[3])]
    expected = find_repeated_spans_reference(rows, 50)
    assert expected[2][2:] == ([(3, 53)], [(3, 53)]) and expected[5][2:] == ([], [])
    result_df = find_repeats(documents(spark, [*rows, rows[0], rows[5]]))
    assert collect_sorted_rows(result_df) == sort_rows(
        [*expected, expected[0], expected[5]]
    )


def test_remove_repeats_preserves_first_occurrence_and_other_text(spark):
    rows = [
        (2, " x\ty  a b c d\n\nz "),
        (1, "a b\nc d"),
        (3, "a b c d"),
        (4, None),
        (5, " a b c "),
    ]
    docs = documents(spark, rows)
    deduplicated_df = remove_repeats(docs, min_words=4, head_words=2)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (1, "a b\nc d", 7),
        (2, " x\ty  z ", 8),
        (3, "", 0),
        (4, None, None),
        (5, " a b c ", 7),
    ]
