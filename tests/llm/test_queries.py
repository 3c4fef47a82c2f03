"""Tests for the built-in queries and corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import html
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_hexdigest

import corpus_pipeline
from cytotally.llm import queries
from cytotally.sources.scratch import as_table
from cytotally.sources.tables import small_table, table_path
from tests.llm.corpora import documents, make_random_text
from tests.support import iter_plan_nodes, collect_sorted_rows

QUERIES = [
    queries.page_texts,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.shard_placement,
    queries.source_mix,
    queries.language_model_scores,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.secret_spans,
    queries.importance_sample,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def read_table_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_page_texts_extracts_article_blocks(spark, data_dir):
    expected = []
    for page_id, url, page in read_table_rows(data_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_texts(spark, data_dir)
    assert collect_sorted_rows(
        result_df, "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_benchmark_overlap_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    items_df = small_table(
        spark, [(9, "one two"), (10, "two")], "item_id bigint, text string"
    )
    items_df.write.parquet(table_path(str(tmp_path), "benchmark"))
    docs = documents(spark, [(1, "One, two, three"), (2, None)])
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    assert collect_sorted_rows(queries.benchmark_overlap(spark, str(tmp_path))) == [
        (1, 3, 2, 2, sha256("10,9"), True, 0),
        (2, 0, 0, 0, sha256(""), False, 0),
    ]


def test_shard_placement_covers_every_document(spark, data_dir):
    result_df = queries.shard_placement(spark, data_dir)
    texts = [
        (doc_id, text.encode())
        for doc_id, text, *_ in read_table_rows(data_dir, "documents")
    ]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    assert collect_sorted_rows(result_df, "doc_id", "size", "text_crc32") == sorted(
        expected
    )
    assert result_df.where(
        "shard NOT BETWEEN 0 AND 23 OR grown_shard NOT IN (shard, 24)"
    ).isEmpty()


def test_near_duplicates_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    texts = [f"word {n}" for n in range(40)]
    docs = documents(spark, [*enumerate(texts), (40, "WORD 7"), (41, None)])
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    expected = [
        (n, xxh64_hexdigest(text.encode(), 42), n) for n, text in enumerate(texts)
    ]
    expected += [(40, *expected[7][1:]), (41, "0" * 16, 41)]
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, str(tmp_path))) == expected
    )


def test_source_mix_and_quality_verdicts_match_hand_computed_values(spark, tmp_path):
    rng = random.Random(1)
    sizes = {"a": 100, "b": 800, None: 300}
    rows = [
        (n, make_random_text(rng, sizes[source]), "en", source)
        for n, source in enumerate(sizes)
    ]
    docs = documents(spark, [*rows, (3, None, "en", "b")])
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    # The target is 1,800 words: "a" and the null source are capped at two epochs, "b" fills the rest.
    assert [
        row[:5] for row in collect_sorted_rows(queries.source_mix(spark, str(tmp_path)))
    ] == [
        (0, 100, 100, 200, 200),
        (1, 800, 800, 1000, 1000),
        (2, 300, 300, 600, 600),
        (3, 0, 800, 1000, 0),
    ]
    quality_df = queries.quality_verdicts(spark, str(tmp_path))
    assert collect_sorted_rows(
        quality_df, "doc_id", "n_words", "base_failed", "kept"
    ) == [
        *((n, size, False, True) for n, size in enumerate(sizes.values())),
        (3, 0, True, False),
    ]


def test_chat_digests_match_source_conversations(spark, data_dir):
    turns_df = queries.read(spark, data_dir, "conversations")
    rows = sorted(read_table_rows(data_dir, "conversations"))
    expected = []
    for conv_id, n_turns in Counter(row[0] for row in rows).items():
        turns = [row[2:] for row in rows if row[0] == conv_id]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, n_turns, sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert [
        row[:5] for row in collect_sorted_rows(queries.chat_digests(turns_df))
    ] == expected
    assert queries.chat_digests(turns_df.where("false")).isEmpty()


def test_archived_pages_reports_full_payload_for_revisit_records(spark, tmp_path):
    rows = [(1, "a", "x" * 1000), (2, "b", "x" * 1000), (3, None, None)]
    pages_df = small_table(spark, rows, "page_id bigint, url string, html string")
    pages_df.write.parquet(table_path(str(tmp_path), "pages"))
    digest = hashlib.sha1(b"x" * 1000).hexdigest()
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == [
        (1, 1000, digest, "revisit", 2),
        (2, 1000, digest, "response", None),
        (3, 0, hashlib.sha1(b"").hexdigest(), "response", None),
    ]


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rng = random.Random(0)
    clean = [
        (n, make_random_text(rng, 400), None, ["a", "b", None][n % 3])
        for n in range(45)
    ]
    low_quality = [
        (50, None),
        (51, "too short"),
        (52, make_random_text(rng, 400).replace(" ", "$$$ "), None, "a"),
    ]
    duplicates = [clean[0], (60, *clean[1][1:]), (None, clean[2][1].lower(), None, "b")]
    contaminated = (
        70,
        f"{make_random_text(rng, 400)} {read_table_rows(data_dir, 'benchmark')[0][1]}",
        None,
        "a",
    )
    docs, ids_by_stage = (
        documents(spark, [*clean, *low_quality, *duplicates, contaminated]),
        [],
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = as_table(stage(spark, docs, data_dir))
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert ids_by_stage[0] == Counter(
        row[0] for row in [*clean, *duplicates, contaminated]
    )
    assert ids_by_stage[1:3] == [Counter([*range(45), 70]), Counter(range(45))]
    assert ids_by_stage[4] == ids_by_stage[3]

    words_per_source = Counter(
        row.source for row in docs.collect() for _ in row.text.split()
    )
    assert words_per_source == {"a": 12_000, "b": 5_000, None: 10_000}
    assert docs.select("shard", "slot").distinct().count() == ids_by_stage[4].total()


@pytest.mark.parametrize("stage", [corpus_pipeline.deduplicate, corpus_pipeline.mix])
def test_stage_shuffles_text_column_once(spark, data_dir, as_if_large, stage):
    result_df = stage(spark, queries.read(spark, data_dir, "documents"), data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().initialPlan()
    shuffles = (node for node in iter_plan_nodes(plan) if node.nodeName() == "Exchange")
    assert sum("text:string" in node.schema().catalogString() for node in shuffles) == 1


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, data_dir, tmp_path, query):
    for table_name in ("documents", "pages", "benchmark"):
        empty_table = pq.read_schema(table_path(data_dir, table_name)).empty_table()
        pq.write_table(empty_table, table_path(str(tmp_path), table_name))
    assert query(spark, str(tmp_path)).count() == 0
