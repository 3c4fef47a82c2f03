"""Sample documents so that their word distribution matches that of a target corpus.

Word n-grams are hashed into a fixed number of buckets. A document's weight is the log-ratio of its
n-gram probabilities under the target and corpus bucket counts. Taking the top weights after adding
Gumbel noise gives a sample without replacement (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). Logarithms are stored as integer thousandths, so sums are exact.

Each text is scanned once and never shuffled: later steps read only its bucket counts. A score
histogram identifies the candidate rows for the sample, and only those are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from string import ascii_letters, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytotally.functions.sql import aggregate, extend, literal
from cytotally.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    key_documents,
    deduplicate_by_key,
    split_batches,
    iter_utf8_texts,
)
from cytotally.operators.ordering import with_row_number
from cytotally.sources.scratch import as_table

# Capped because per-bucket counts are collected to the driver and the log-ratios are broadcast.
MAX_BUCKETS = 1 << 22

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALISATION_TABLE = bytes(
    code if code > 0x7F or chr(code) in ascii_letters + digits else 0x20
    for code in range(256)
).lower()

_HISTOGRAM_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, n_words long, buckets array<int>, counts array<int>"
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length ``shortest`` to ``longest``, hashed by CRC-32 modulo ``n_buckets``."""

    shortest: int = 1
    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Runs need at least one word, and 1 to {MAX_BUCKETS} buckets."
            )

    def ngrams(self, text: bytes) -> Iterator[bytes]:
        """Yield the overlapping n-grams of a text whose words are separated by single spaces."""
        for n in range(self.shortest, self.longest + 1):
            pattern = rb"(?<![^ ])%b(?![^ ])" % b" ".join([rb"[^ ]++"] * n)
            yield from map(
                regex.Match.group, regex.finditer(pattern, text, overlapped=True)
            )

    def histograms(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_key``, ``n_words`` and sparse histogram (``buckets``, ``counts``)."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                n_words, *hist_cols = zip(
                    *map(self._count, iter_utf8_texts(batch["text"])), strict=True
                )
                list_arrays = [
                    pa.array(arrays, pa.list_(pa.int32())) for arrays in hist_cols
                ]
                columns = [batch["doc_key"], pa.array(n_words), *list_arrays]
                yield pa.record_batch(
                    columns, ["doc_key", "n_words", "buckets", "counts"]
                )

        return docs.selectExpr(f"{DOC_KEY} AS doc_key", "text").mapInArrow(
            count_ngrams, _HISTOGRAM_SCHEMA
        )

    def _count(self, text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        normalised = normalise_text(text)
        hashes = np.fromiter(map(crc32, self.ngrams(normalised)), np.uint32)
        buckets, counts = np.unique(hashes % self.n_buckets, return_counts=True)
        return (
            normalised.count(b" ") + bool(normalised),
            buckets.astype(np.int32),
            counts.astype(np.int32),
        )


UNIGRAMS_AND_BIGRAMS = HashedNgramFeatures()


def normalise_text(text: bytes) -> bytes:
    """Lowercase A-Z, split on separators and join the words with single spaces."""
    return b" ".join(text.translate(_NORMALISATION_TABLE).split())


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 10,
    features: HashedNgramFeatures = UNIGRAMS_AND_BIGRAMS,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``n_features``, ``weight``, ``score`` and, if sampled, 1-based ``rank``.

    ``target`` must have a ``text`` column. The sample is ``percent`` of the rows with at least
    ``min_words`` words, rounded down. The noise depends only on ``seed`` and the document id. Ties
    are broken by ascending id, nulls first, so duplicate rows get consecutive ranks. A text without
    words has weight 0, and an empty target is treated as uniform over the buckets.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percentage must lie between 0 and 100.")
    histograms = as_table(features.histograms(docs))
    target_histograms = features.histograms(target.selectExpr("0 AS doc_id", "text"))
    log_ratios = bucket_log_ratios(
        *(_totals(df, features.n_buckets) for df in (histograms, target_histograms))
    )

    digest = f"sha2({literal(f'{seed}:')} || coalesce(string(doc_id), ''), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}"
    score = f"weight + floor(-1000 * ln(-ln({uniform})))"
    scored = as_table(extend(_with_weights(histograms, log_ratios), score=score))

    sample_size, min_score = compute_sampling_bounds(
        scored.where(f"n_words >= {min_words}"), percent
    )
    is_candidate = f"(n_words >= {min_words} AND score >= {min_score})"
    candidates = extend(scored.where(is_candidate), shortfall="-score")
    ranked = with_row_number(candidates, ["shortfall", "doc_key"], "rank").drop(
        "shortfall"
    )
    unranked = extend(scored.where(f"NOT {is_candidate}"), rank="bigint(NULL)")
    return extend(ranked, rank=f"if(rank <= {sample_size}, rank, NULL)").unionByName(
        unranked
    )


def compute_sampling_bounds(scored: DataFrame, percent: float) -> tuple[int, int]:
    """Return the sample size for ``percent`` and a ``score`` cutoff that at least that many rows meet.

    Scores are counted in logarithmic bins about 0.1% wide, so the full range of longs needs fewer
    than 90,000 bins.
    """
    binned = extend(
        scored, step="int(1000 * signum(score) * log1p(abs(double(score))))"
    )
    histogram = aggregate(binned, ["step"], size="count(*)", least="min(score)")
    bins = sorted(histogram.collect(), reverse=True)
    sample_size = sum(row.size for row in bins) * Fraction(str(percent)) // 100
    cumulative = zip(bins, accumulate(row.size for row in bins), strict=True)
    return sample_size, next(
        (row.least for row, total in cumulative if total >= sample_size), 0
    )


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the documents sampled by ``rank_documents``, deduplicated and with all columns."""
    sampled_keys = (
        rank_documents(docs, target, **options)
        .where("rank IS NOT NULL")
        .select("doc_key")
    )
    return deduplicate_by_key(
        key_documents(docs).join(as_table(sampled_keys), "doc_key", "left_semi")
    ).select("row.*")


def bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-corpus log-ratio in thousandths, with add-one smoothing."""
    corpus, target = corpus + 1, target + 1
    ratios = target * float(corpus.sum()) / (corpus * float(target.sum()))
    return np.floor(1000 * np.log(ratios)).astype(np.int64)


def _totals(histograms: DataFrame, n_buckets: int) -> np.ndarray:
    exploded = histograms.selectExpr(
        "inline(arrays_zip(buckets, counts)) AS (bucket, n)"
    )
    bucket_counts = aggregate(exploded, ["bucket"], n="sum(n)").toArrow()
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _with_weights(histograms: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    broadcast_ratios = histograms.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(counts.value_lengths().to_numpy()))
        flat_counts = counts.flatten().to_numpy().astype(np.int64)
        terms = (
            flat_counts,
            flat_counts * broadcast_ratios.value[buckets.flatten().to_numpy()],
        )
        sums = [np.diff(np.append(0, np.cumsum(values))[offsets]) for values in terms]
        return pa.StructArray.from_arrays(sums, ["n_features", "weight"])

    weights_udf = F.arrow_udf(compute_weights, "n_features long, weight long")
    weighted = histograms.withColumn("sums", weights_udf("buckets", "counts"))
    return weighted.select("doc_key.doc_id", "doc_key", "n_words", "sums.*")
