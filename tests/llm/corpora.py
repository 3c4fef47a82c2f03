"""Data builders and helpers for the corpus tests. All words, texts and pages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.sql import extend
from cytotally.sources.tables import small_table

SYLLABLES = "ba ke li mo nu ra se ti vo wu an er is on".split()

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row doc_key words x start stop size offset position term fingerprint kept place host digest"
).split()


def make_random_text(
    rng: random.Random, n_words: int, syllable_counts: Sequence[int] = (1, 2, 3, 4)
) -> str:
    """Generate random words, about 10% of them capitalized and followed by a period."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice(syllable_counts)))
        for _ in range(n_words)
    ]
    return " ".join(
        f"{word.title()}." if rng.random() < 0.1 else word for word in words
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return extend(df, **dict.fromkeys(CLASHING_NAMES, "'extra'"))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows.

    The result also includes ``n_chars`` and the ``CLASHING_NAMES`` columns.
    """
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    df = small_table(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return with_clashing_columns(extend(df, n_chars="bigint(length(text))"))


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (page_id, url, html) rows, adding the ``CLASHING_NAMES`` columns."""
    df = small_table(spark, rows, "page_id bigint, url string, html string")
    return with_clashing_columns(df)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open (start, stop) spans."""
    unique = set(positions)
    starts = sorted(pos for pos in unique if pos - 1 not in unique)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in unique if pos + 1 not in unique),
            strict=True,
        )
    )


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan requires a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
