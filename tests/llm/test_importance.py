"""Tests that importance resampling matches a reference and favours the target distribution."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cytotally.llm import queries
from cytotally.llm.importance import (
    HashedNgramFeatures,
    compute_sampling_bounds,
    rank_documents,
    resample,
    normalise_text,
)
from cytotally.sources.tables import table_path
from tests.llm.corpora import documents, sort_rows, make_random_text
from tests.support import collect_sorted_rows


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def extract_ngrams(text, max_n):
    words = tokenize(text)
    spans = (
        (n, start) for n in range(1, max_n + 1) for start in range(len(words) - n + 1)
    )
    return [" ".join(words[start : start + n]).encode() for n, start in spans]


def rank_by_importance_reference(rows, targets, max_n, n_buckets, percent, seed):
    def hash_ngrams(text):
        return [zlib.crc32(ngram) % n_buckets for ngram in extract_ngrams(text, max_n)]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_source = source_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in source_counts
    }
    scored, eligible = [], []
    for doc_id, text in rows:
        hash_key = f"{seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        weight = sum(map(log_ratios.get, hash_ngrams(text)))
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(hash_ngrams(text)), weight, weight + gumbel_noise, None]
        )
        eligible += scored[-1:] * (len(tokenize(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], start=1):
        row[4] = rank
    return sort_rows(scored)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    texts = [make_random_text(rng, rng.randrange(15, 40)) for _ in range(90)]
    texts += [None, "", "?! _", "É é\xa0x_Y 😀\x7f9", make_random_text(rng, 50_000)]
    return [*enumerate(texts), (None, texts[1]), *[(100, "ba " * 20)] * 12]


@given(st.text("aB9é😀 _\n\x00\x85`{"))
def test_overlapping_matches_yield_all_word_ngrams(text):
    assert list(
        HashedNgramFeatures(1, 3).ngrams(normalise_text(text.encode()))
    ) == extract_ngrams(text, 3)


def test_importance_sample_matches_reference(spark, tmp_path, odd_rows):
    targets = ["ba ke li " * 9, None, make_random_text(random.Random(1), 300)]
    documents(spark, odd_rows).write.parquet(table_path(str(tmp_path), "documents"))
    documents(spark, enumerate(targets)).write.parquet(
        table_path(str(tmp_path), "benchmark")
    )
    result_df = queries.importance_sample(spark, str(tmp_path))
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert collect_sorted_rows(result_df) == rank_by_importance_reference(
        odd_rows, targets, 1, 10_000, 10, 2024
    )


def test_trigram_ranking_with_empty_target_across_partitions(
    spark, as_if_large, odd_rows
):
    docs = documents(spark, odd_rows).repartition(5)
    result_df = rank_documents(
        docs, docs.where("false"), 29, HashedNgramFeatures(1, 3, n_buckets=97), seed=7
    )
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    assert collect_sorted_rows(result_df, *columns) == rank_by_importance_reference(
        odd_rows, [], 3, 97, 29, 7
    )


@pytest.mark.parametrize("percent", [0, 0.5, 10, 75, 100])
def test_score_threshold_keeps_all_sampled_rows_and_few_extras(spark, percent):
    scores_df = spark.range(-10_000, 10_000).selectExpr("id * id * id AS score")
    sample_size, min_score = compute_sampling_bounds(scores_df, percent)
    assert sample_size == 200 * percent
    assert (
        sample_size
        <= scores_df.where(f"score >= {min_score}").count()
        <= sample_size + 5
    )


def test_resample_selects_documents_similar_to_target(spark):
    rng = random.Random(2)
    rows = [
        (n, make_random_text(rng, 60, (1, 2) if n % 5 == 0 else (2, 3)))
        for n in range(200)
    ]
    docs = documents(spark, rows)
    target_docs = documents(spark, [(0, make_random_text(rng, 9_000, (1, 2)))])
    assert collect_sorted_rows(
        resample(docs, target_docs, percent=20)
    ) == collect_sorted_rows(documents(spark, rows[::5]))
