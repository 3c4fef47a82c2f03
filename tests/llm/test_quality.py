"""Tests for text statistics and robust covariance estimates against Python and NumPy references."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cytotally.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_precision,
)
from cytotally.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from cytotally.sources.tables import small_table
from tests.llm.corpora import documents, sort_rows, make_random_text, uses_python_worker
from tests.support import collect_sorted_rows


def compute_quality_counts_reference(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "a ",
        "\n",
        "\t\r\n",
        "<é😀>\x0b",
        "\xa0\x85",
        "#",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        make_random_text(rng, 100_000) + " x y" * 9,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    stats_df = compute_text_statistics(documents(spark, rows))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    expected = [
        (doc_id, *compute_quality_counts_reference(text or "")) for doc_id, text in rows
    ]
    assert collect_sorted_rows(stats_df, "doc_id", *columns) == sort_rows(expected)
    assert not uses_python_worker(stats_df)


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 3) == pytest.approx(2.366, abs=1e-3)


def test_robust_covariance_ignores_outliers_and_matches_mcd_reference(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([5, -3], [[90, 60], [60, 70]], 800)
    points = np.rint(np.vstack([inliers, rng.normal([60, -50], 3, (200, 2))]) * 16) / 16
    rows = [("many", n, list(x)) for n, x in enumerate(points)] + [
        ("few", 0, [1.0, 2.0])
    ]
    points_df = small_table(
        spark, rows, "scope string, point_id bigint, x array<double>"
    )
    small_fit, large_fit = sorted(
        with_precision(
            fit_robust_covariance(points_df, size=2, support=0.75), 2
        ).collect()
    )
    assert (small_fit.n_points, small_fit.centre, large_fit.n_points) == (
        1,
        [1, 2],
        1000,
    )

    subset = points[:750]
    for _ in range(50):
        centre = subset.mean(axis=0)
        covariance = np.cov(subset.T, bias=True)
        deltas = points - centre
        sq_distances = (deltas @ np.linalg.inv(covariance + np.eye(2)) * deltas).sum(
            axis=1
        )
        subset = points[np.argsort(sq_distances)[:750]]
    consistency_factor = 0.75 / (0.75 - 0.25 * np.log(4))
    np.testing.assert_allclose(large_fit.centre, centre, atol=0.1)
    np.testing.assert_allclose(
        np.linalg.inv(np.reshape(large_fit.precision, (2, 2))),
        consistency_factor * covariance + np.eye(2),
        rtol=0.02,
    )


def test_evaluates_quality_per_language_and_source(spark, as_if_large):
    rng = random.Random(2)
    short_words, long_words = (1, 2), (4, 5, 6)
    rows = [
        (n, make_random_text(rng, 200, short_words), "en", "web") for n in range(60)
    ]
    rows += [
        (n, make_random_text(rng, 200, long_words), None, None) for n in range(60, 120)
    ]
    rows += [rows[0]] * 30
    expected_kept = {
        (make_random_text(rng, 200, long_words), "en", "web"): False,
        (make_random_text(rng, 200, short_words), None, None): False,
        (make_random_text(rng, 200, short_words).upper(), "en", "web"): False,
        (
            make_random_text(rng, 200, short_words).replace(" ", "### "),
            "en",
            "tiny source",
        ): False,
        (make_random_text(rng, 200, short_words), "en", "tiny source"): True,
        (make_random_text(rng, 200, short_words).upper(), "tiny language", "web"): True,
        (
            make_random_text(rng, 200, short_words).replace(" ", "### "),
            "other tiny language",
            "web",
        ): False,
        (make_random_text(rng, 20_000, short_words), "en", "web"): True,
        (make_random_text(rng, 20, short_words), "en", "web"): True,
        (make_random_text(rng, 19, short_words), "en", "web"): False,
        ("again and " * 50, "en", "web"): False,
        (None, "en", "web"): False,
    }
    edge_case_rows = [(1000 + n, *row) for n, row in enumerate(expected_kept)]
    quality_df = evaluate_quality(documents(spark, rows + edge_case_rows))
    assert [kept for _, kept in collect_sorted_rows(quality_df, "doc_id", "kept")] == [
        *[True] * len(rows),
        *expected_kept.values(),
    ]
    assert not uses_python_worker(quality_df)


def test_drops_shared_document_only_from_source_where_it_is_an_outlier(spark):
    rng = random.Random(3)
    rows = [(n, make_random_text(rng, 200, (1, 2)), "en", "chat") for n in range(40)]
    rows += [
        (n, make_random_text(rng, 200, (4, 5, 6)), "en", "law") for n in range(40, 80)
    ]
    filtered_df = drop_low_quality(documents(spark, [*rows, (*rows[0][:3], "law")]))
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "lang", "source") == rows


def test_rejects_only_low_quality_text_regardless_of_language_size(spark):
    rng, rows = random.Random(4), []
    for size, syllables in {
        200: (1, 2),
        30: (2, 3),
        29: (2, 3),
        5: (5, 6),
        2: (4, 5),
    }.items():
        texts = [make_random_text(rng, 200, syllables) for _ in range(size)]
        texts[0] = texts[0].replace(" ", "### ") if size > 2 else texts[0]
        rows += [
            (len(rows) + n, text, f"language of {size}") for n, text in enumerate(texts)
        ]
    actual = collect_sorted_rows(
        evaluate_quality(documents(spark, rows)), "doc_id", "kept", "distance"
    )
    assert [kept for _, kept, _ in actual] == ["###" not in text for _, text, _ in rows]
    assert None not in {distance for *_, distance in actual}


def estimate_mcd_reference(points):
    """Estimate the MCD centre and covariance by full-sort concentration steps from the median."""
    centre = np.median(points, axis=0)
    covariance = np.zeros((6, 6))
    for _ in range(20):
        deltas = points - centre
        sq_distances = (deltas @ np.linalg.inv(covariance + np.eye(6)) * deltas).sum(
            axis=1
        )
        subset = points[np.argsort(sq_distances)[: -(-3 * len(points) // 4)]]
        centre = subset.mean(axis=0)
        covariance = np.cov(subset.T, bias=True)
    # Consistency factor for a six-dimensional normal distribution with 75% support.
    return centre, 1.3616 * covariance


def test_distances_and_kept_flags_match_reference(spark):
    rng = random.Random(5)
    texts = [
        make_random_text(rng, 300).replace(" ", "# ", n % 7 // 6 * n)
        for n in range(140)
    ]
    points = []
    for text in texts:
        n_words, n_chars, n_symbols, *_ = compute_quality_counts_reference(text)
        counts = [
            n_symbols,
            sum(map(str.isupper, text)),
            n_symbols + text.count("."),
            0,
            0,
        ]
        points.append(
            [np.log(n_chars / n_words), *np.arcsin(np.sqrt(np.divide(counts, n_chars)))]
        )
    points = np.rint(np.divide(points, [0.05, 0.03, 0.05, 0.05, 0.15, 0.15]) * 16) / 16
    centre, covariance = estimate_mcd_reference(points)
    deltas = points - centre
    sq_distances = (
        (deltas @ np.linalg.inv(covariance + np.eye(6)) * deltas).sum(axis=1)
        * 300
        / 350
    )

    actual = (
        evaluate_quality(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .toPandas()
    )
    np.testing.assert_allclose(actual["distance"], np.sqrt(sq_distances), atol=0.05)
    assert (
        actual["kept"].tolist() == (sq_distances <= 38.258).tolist()
        and 0 < sum(~actual["kept"]) < 20
    )
