"""Find benchmark passages in training documents with a positional inverted index, in Spark SQL.

The index is a materialized table of (term, document, position) postings. A phrase is looked up by
intersecting its terms' posting lists, each shifted by the term's offset in the phrase. The rarest
term is processed first, so the long lists of common terms are probed for only a few candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from cytotally.functions.sql import aggregate, extend, extend_with_barrier
from cytotally.llm.corpus import (
    DOC_KEY,
    TEXT,
    merge_spans,
    exclude_documents,
    split_words,
)
from cytotally.operators.skew import skew_aware_join, prefilter_for_join
from cytotally.sources.scratch import as_table

# A term is a run of ASCII digits, lowercased ASCII letters and non-ASCII characters.
_TERMS = split_words(
    f"translate({TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')",
    r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
)

# Join postings in buckets of 32 positions to limit fan-out when a text repeats a single word.
_POSITION_BUCKET_BITS = 5

_MATCH_KEYS = ["doc_no", "phrase_no", "start"]


@dataclass(frozen=True)
class PositionalIndex:
    """Index of ``postings`` (term, doc_no, position) and ``documents`` (doc_no, doc_key, n_words)."""

    postings: DataFrame
    documents: DataFrame


def build_index(docs: DataFrame, for_texts: DataFrame | None = None) -> PositionalIndex:
    """Materialize the postings of all documents, limited to the terms in ``for_texts`` if given.

    Each input row gets a unique ``doc_no``. An empty sentinel term is appended to every document;
    its posting holds the document's key and length, so the texts are scanned only once.
    """
    numbered = extend_with_barrier(
        docs.selectExpr("doc_id", "text", "monotonically_increasing_id() AS doc_no"),
        doc_key=DOC_KEY,
    )
    with_sentinel = f"concat({_TERMS}, array(''))"
    postings = numbered.selectExpr(
        "doc_no", "doc_key", f"posexplode({with_sentinel}) AS (position, term)"
    )
    if for_texts is not None:
        sentinel = docs.sparkSession.sql("SELECT '' AS term")
        terms = for_texts.selectExpr(f"explode({_TERMS}) AS term").union(sentinel)
        postings = skew_aware_join(
            postings,
            _write_compacted(terms.distinct()),
            ["term"],
            "doc_no",
            "left_semi",
        )
    materialized = as_table(extend(postings, doc_key="if(term = '', doc_key, NULL)"))
    return PositionalIndex(
        materialized.where("term != ''").drop("doc_key"),
        materialized.where("term = ''").selectExpr(
            "doc_no", "doc_key", "bigint(position) AS n_words"
        ),
    )


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one ``phrase`` per item and distinct ``window``-term n-gram; shorter items stay whole."""
    items = extend_with_barrier(
        benchmark.select("item_id", "text"), terms=_TERMS
    ).where("size(terms) > 0")
    phrases = f"""transform(sequence(1, greatest(1, size(terms) - {window - 1})),
        first -> array_join(slice(terms, first, {window}), ' '))"""
    return items.selectExpr("item_id", f"explode({phrases}) AS phrase").distinct()


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find every occurrence of each ``phrase``, a string of terms separated by single spaces.

    A phrase matches at ``start`` if its rarest term is at its expected position and every other
    term is within ``slop`` of its own. The match is ``exact`` if no term is displaced, and a
    proximity match otherwise. Positions are zero-based and ``stop`` is exclusive.
    """
    plans = _plan_lookups(index, phrases)
    rarest_terms = plans.selectExpr(
        "phrase_no", "slots[0].term AS term", "slots[0].offset AS offset"
    )
    candidates = skew_aware_join(
        index.postings, rarest_terms, ["term"], spread_by="doc_no"
    ).selectExpr("doc_no", "phrase_no", "position - offset AS start", "true AS exact")
    # A phrase with no remaining terms is checked against its last term again.
    second_slot = "slice(slots, least(2, size(slots)), 1)"
    remaining_slots = "slice(slots, least(3, size(slots)), size(slots))"
    candidates = as_table(
        _intersect_postings(candidates, index.postings, plans, second_slot, slop)
    )
    postings = prefilter_for_join(
        index.postings,
        _write_compacted(candidates.select("doc_no").distinct()),
        ["doc_no"],
    )
    candidates = as_table(
        _intersect_postings(candidates, postings, plans, remaining_slots, slop)
    )
    phrase_lookup = plans.selectExpr("phrase_no", "phrase", "size(slots) AS length")
    return skew_aware_join(
        candidates, phrase_lookup, ["phrase_no"], spread_by="doc_no"
    ).selectExpr("doc_no", "phrase", "start", "start + length AS stop", "exact")


def _write_compacted(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in few files, so its size is a reliable basis for broadcast decisions."""
    return as_table(df.hint("rebalance"))


def _plan_lookups(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """List the terms of each phrase as ``slots``, rarest first; skip phrases with unindexed terms."""
    frequencies = _write_compacted(
        aggregate(index.postings, ["term"], frequency="count(*)")
    )
    terms = phrases.select("phrase").distinct()
    terms = terms.selectExpr(
        "phrase", "posexplode(split(phrase, ' ')) AS (offset, term)"
    )
    plans = aggregate(
        skew_aware_join(terms, frequencies, ["term"], spread_by="phrase", how="left"),
        ["phrase"],
        slots="sort_array(collect_list(struct(frequency, offset, term)))",
    ).where("slots[0].frequency IS NOT NULL")
    slots = "transform(slots, slot -> struct(slot.term AS term, slot.offset AS offset))"
    # Assign ids in the write tasks, so that a task retry cannot produce duplicates.
    numbered = extend(
        plans.hint("rebalance"), phrase_no="monotonically_increasing_id()"
    )
    return as_table(extend(numbered, slots=slots))


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, plans: DataFrame, slots: str, slop: int
) -> DataFrame:
    """Keep the candidates that have a posting within ``slop`` for each of the given ``slots``."""
    required_terms = plans.selectExpr(
        "phrase_no", f"size({slots}) AS n_slots", f"inline({slots})"
    )
    first_bucket, last_bucket = (
        f"shiftright(start + offset + {delta}, {_POSITION_BUCKET_BITS})"
        for delta in (-slop, slop)
    )
    probes = extend(
        skew_aware_join(candidates, required_terms, ["phrase_no"], spread_by="doc_no"),
        stretch=f"explode(sequence({first_bucket}, {last_bucket}))",
    )
    bucketed_postings = extend(
        prefilter_for_join(postings, required_terms, ["term"]),
        stretch=f"shiftright(position, {_POSITION_BUCKET_BITS})",
    )
    joined = probes.join(bucketed_postings, ["doc_no", "stretch", "term"])
    match_counts = aggregate(
        joined.where(f"abs(position - start - offset) <= {slop}"),
        [*_MATCH_KEYS, "exact", "n_slots"],
        n_near="count(DISTINCT offset)",
        n_exact="count_if(position = start + offset)",
    )
    return match_counts.where("n_near = n_slots").selectExpr(
        *_MATCH_KEYS, "exact AND n_exact = n_slots AS exact"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report each document's overlap with ``benchmark`` (item_id, text), one row per input row.

    ``spans`` are the word ranges covered by exact matches of an item's n-grams, ``n_hit`` counts
    those words and ``items`` lists those items. ``near_items`` lists the items with only proximity
    matches, which do not mark a document as ``contaminated``. Documents and items without words
    never match. An item with a null id counts towards hits but is omitted from both lists.
    """
    index = build_index(docs, for_texts=benchmark)
    windows = _write_compacted(benchmark_windows(benchmark, window))
    matches = find_phrases(index, windows, slop)
    hits = aggregate(
        merge_spans(matches.where("exact"), ["doc_no"]),
        ["doc_no"],
        spans="sort_array(collect_list(struct(start, stop)))",
        n_hit="sum(stop - start)",
    )
    matched_items = aggregate(
        skew_aware_join(matches, windows, ["phrase"], spread_by="doc_no"),
        ["doc_no"],
        items="sort_array(collect_set(if(exact, item_id, NULL)))",
        all_items="sort_array(collect_set(item_id))",
    )
    report = index.documents.join(hits, "doc_no", "left").join(
        matched_items, "doc_no", "left"
    )
    return report.selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "n_hit IS NOT NULL AS contaminated",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
        "coalesce(array_except(all_items, items), array()) AS near_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents that contain a benchmark n-gram, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window, slop=0).where("contaminated")
    )
