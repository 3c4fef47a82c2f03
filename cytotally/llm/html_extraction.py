"""Extract the main text of web pages by removing each host's template boilerplate.

The token streams of pages are concatenated, and suffix arrays find long substrings repeated across
distinct pages of a host. Blocks covered by these repeats are boilerplate; unique text is kept.
Repetition cannot detect reader comments, one-off adverts or the template of a single-page host,
so blocks that the markup identifies as boilerplate are removed as well.

Pages are parsed once into a table bucketed by ``part`` (a size-bounded batch of pages). Counts and
removal flags are cogrouped with that table, so the text is never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cytotally.functions.sql import aggregate, extend, literal, over
from cytotally.llm.corpus import split_batches_by_size, iter_utf8_texts
from cytotally.llm.host_repeats import count_pages_per_word, find_repeated_prefixes
from cytotally.llm.html_blocks import (
    ARTICLE,
    CORE,
    FURNITURE,
    HEADLINE,
    UNMARKED,
    parse_blocks,
)
from cytotally.operators.skew import join_aggregate
from cytotally.sources.scratch import materialize_compact, materialize_bucketed

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"

# Weight of a word shared by 1, 2, ... pages. Used when the markup does not identify the main content.
_WEIGHTS = (4, 4, 3, 2, 1)

# Fixed-point scale for a page's vote on its host's template, which is divided among its versions.
_VOTE = 1 << 12

_BLOCKS_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "paths": pa.list_(pa.int64()),
        "kinds": pa.list_(pa.int8()),
        "rings": pa.list_(pa.int32()),
    }
)
_PARSED_SCHEMA = (
    "page long, page_id long, url string, host long, part long, "
    "text string, paths array<long>, kinds array<byte>, rings array<int>"
)
_BLOCK_STATS_SCHEMA = (
    "part long, page long, host long, block_no long, path long, kind byte, ring int, n_bytes int, "
    "n_words long, n_pages long, n_versions long, is_main boolean, enough long, n_covered long"
)
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_template_blocks long, n_other_blocks long"
)
_PATH_KEYS = ["host", "path"]


class Block(NamedTuple):
    """A text block of ``n_words`` words, most of them shared by ``n_pages`` distinct pages of its host."""

    path: int
    kind: int
    n_words: int
    n_pages: int


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    min_quoting_pages: int = 8,
    part_pages: int = 5_000,
    part_bytes: int = 6_000_000,
) -> DataFrame:
    """Extract the main ``text`` of each row of ``pages`` (page_id, url, html), one line per block.

    A repeat spans at least ``min_tokens`` tokens (words and block boundaries), and its pages are
    counted across the whole host. Pages with the same main content are versions of one article and
    count once, regardless of their titles or number. Text is repeated if it occurs in two articles.
    Because articles quote each other, the threshold is ``min_quoting_pages`` inside an article
    element or in main content identified by the markup. The headline and main content of an article
    element are never removed.

    Suffixes are sorted in parts of up to ``part_pages`` pages or about ``part_bytes`` of HTML.
    These limits bound task memory and do not affect the result. ``n_template_blocks`` counts the
    blocks removed as repeats, and ``n_other_blocks`` those removed based on markup alone.

    Null or empty HTML yields empty text. Pages without a URL are grouped under one host. Duplicate
    pages, including duplicate rows, each keep their text.
    """
    if min(min_tokens, min_quoting_pages - 1, part_pages, part_bytes) < 1:
        raise ValueError("Sizes must be positive, and a repeat needs two pages.")
    pages_with_host = pages.selectExpr(
        "monotonically_increasing_id() AS page",
        "bigint(page_id) AS page_id",
        "url",
        f"xxhash64(lower(regexp_extract(coalesce(url, ''), {literal(_HOST_PATTERN)}))) AS host",
        "coalesce(html, '') AS html",
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = split_batches_by_size(batches, "html", part_pages, part_bytes)
        for part_id, part in enumerate(parts, TaskContext.get().partitionId() << 32):
            yield _parse_pages(
                part.append_column("part", pa.array(np.full(len(part), part_id)))
            )

    def compute_block_stats(part: pa.Table, repeats: pa.Table) -> pa.Table:
        return _measure_blocks(
            part.sort_by("page"), repeats, min_tokens, min_quoting_pages
        )

    parsed = pages_with_host.mapInArrow(parse_partition, _PARSED_SCHEMA)
    fingerprinted = extend(
        parsed, content="xxhash64(host, text)", n_bytes="octet_length(text)"
    )
    parsed = materialize_bucketed(fingerprinted, "part")
    repeats_by_part = find_repeated_prefixes(parsed, min_tokens, part_bytes).groupBy(
        "part"
    )
    cogrouped = parsed.drop("page_id", "url").groupBy("part").cogroup(repeats_by_part)
    blocks = materialize_compact(
        cogrouped.applyInArrow(compute_block_stats, _BLOCK_STATS_SCHEMA)
    )

    host_counts = aggregate(parsed, ["host"], n_distinct="count(DISTINCT content)")
    flagged = _flag_far_blocks(
        materialize_compact(_flag_template_blocks(blocks, host_counts))
    )
    removed = flagged.where(f"is_template OR kind = {FURNITURE} OR is_far")
    removed_by_part = removed.select("part", "block_no", "is_template").groupBy("part")
    texts_by_part = parsed.select("part", "page", "page_id", "url", "text").groupBy(
        "part"
    )
    return texts_by_part.cogroup(removed_by_part).applyInArrow(
        _remove_blocks, _EXTRACTED_SCHEMA
    )


def _parse_pages(pages: pa.RecordBatch) -> pa.RecordBatch:
    parsed = [
        parse_blocks(html.decode(errors="replace"))
        for html in iter_utf8_texts(pages["html"])
    ]
    blocks = pa.RecordBatch.from_pylist(parsed, _BLOCKS_SCHEMA)
    keys = pages.drop_columns("html")
    return pa.record_batch(
        keys.columns + blocks.columns, keys.schema.names + _BLOCKS_SCHEMA.names
    )


def find_main_run(
    blocks: Sequence[Block], min_tokens: int, min_quoting_pages: int
) -> tuple[int, int]:
    """Return the DOM path of a page's main content and the number of pages with a version of it.

    The main path has the highest total weight among the page's prose blocks, restricted to core
    blocks if the markup identifies any. Blocks are excluded if their page count is at least twice
    the path's weighted median and, for core blocks, at least ``min_quoting_pages``. The number of
    versions is the highest page count among the remaining blocks.
    """
    core = [block for block in blocks if block.kind >= CORE]
    candidates = core or [block for block in blocks if block.kind == UNMARKED]
    prose = [block for block in candidates if block.n_words >= min_tokens] or candidates
    if not prose:
        return 0, 1

    def get_weight(block: Block) -> int:
        return block.n_words * (
            1 if core else _WEIGHTS[min(block.n_pages, len(_WEIGHTS)) - 1]
        )

    path_weights = Counter()
    for block in prose:
        path_weights[block.path] += get_weight(block)
    path, total_weight = path_weights.most_common(1)[0]
    main_blocks = sorted(
        (block for block in prose if block.path == path),
        key=lambda block: block.n_pages,
    )
    cumulative = zip(main_blocks, accumulate(map(get_weight, main_blocks)), strict=True)
    median_pages = next(
        block.n_pages
        for block, cum_weight in cumulative
        if 2 * cum_weight > total_weight
    )
    page_cutoff = max(2 * median_pages, min_quoting_pages if core else 0)
    return path, max(
        block.n_pages for block in main_blocks if block.n_pages < page_cutoff
    )


def _split_block_texts(pages: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the text of every block in ``pages`` and the row index of each block's page."""
    lines = pc.split_pattern(pages["text"].combine_chunks(), "\n")
    is_block = pc.binary_length(lines.flatten()).to_numpy() > 0
    return (
        lines.flatten().filter(is_block),
        lines.value_parent_indices().to_numpy()[is_block],
    )


def _measure_blocks(
    part: pa.Table, repeats: pa.Table, min_tokens: int, min_quoting_pages: int
) -> pa.Table:
    """Compute one row of statistics per block.

    ``n_covered`` counts the words shared by at least ``enough`` articles, including the block's own.
    """
    texts, page_idx = _split_block_texts(part)
    n_words = pc.count_substring(texts, " ").to_numpy().astype(np.int64) + 1
    paths, kinds, rings = (
        pc.list_flatten(part[name]).to_numpy() for name in _BLOCKS_SCHEMA.names[1:]
    )

    pages_per_word = count_pages_per_word(part, repeats, min_tokens)
    block_idx = np.repeat(np.arange(len(page_idx)), n_words)
    scale = pages_per_word.max(initial=0) + 1
    n_pages = (
        np.sort(block_idx * scale + pages_per_word)[
            np.cumsum(n_words) - n_words // 2 - 1
        ]
        % scale
    )

    blocks = map(
        Block, *(column.tolist() for column in (paths, kinds, n_words, n_pages))
    )
    pages = (
        list(islice(blocks, n_blocks))
        for n_blocks in np.bincount(page_idx, minlength=len(part))
    )
    main_runs = np.array(
        [find_main_run(page, min_tokens, min_quoting_pages) for page in pages]
    )
    main_paths, n_versions = main_runs[page_idx].T
    min_articles = np.where(kinds >= ARTICLE, min_quoting_pages, 2)
    is_covered = pages_per_word >= (min_articles + n_versions - 1)[block_idx]
    return pa.table(
        {
            **{name: part[name].take(page_idx) for name in ("part", "page", "host")},
            "block_no": np.arange(len(page_idx)),
            "path": paths,
            "kind": kinds,
            "ring": rings,
            "n_bytes": pc.binary_length(texts),
            "n_words": n_words,
            "n_pages": n_pages,
            "n_versions": n_versions,
            "is_main": (paths == main_paths) & (kinds >= UNMARKED)
            | (kinds == HEADLINE),
            "enough": min_articles,
            "n_covered": np.bincount(block_idx[is_covered], minlength=len(page_idx)),
        }
    )


def _flag_template_blocks(blocks: DataFrame, host_counts: DataFrame) -> DataFrame:
    """Add ``is_template`` to distinguish boilerplate from passages that a few articles share.

    A block is template if most of the host's other pages repeat it. Two pages suffice on a template
    path, such as an advert slot, where repeats cover most of the words. The path with the most
    unique words holds the article content and is never a template path. A page's main content is
    flagged only if it is both on a template path and on most pages, e.g. when it has no article.
    """
    path_stats = aggregate(
        blocks,
        _PATH_KEYS,
        covered=f"sum({_VOTE} * n_covered div n_versions)",
        unique=f"sum({_VOTE} * (n_words - n_covered) div n_versions)",
    )
    path_stats = materialize_compact(path_stats)
    content_paths = aggregate(
        path_stats, ["host"], path="min_by(path, struct(-unique, path))"
    )
    template_paths = path_stats.where("covered > unique").join(
        content_paths, _PATH_KEYS, "left_anti"
    )
    template_paths = template_paths.selectExpr(*_PATH_KEYS, "true AS in_template")
    blocks_with_counts = join_aggregate(blocks, host_counts, ["host"], spread_by="page")
    joined = extend(
        join_aggregate(
            blocks_with_counts, template_paths, _PATH_KEYS, spread_by="page", how="left"
        ),
        n_stories="n_pages - n_versions + 1",
    )
    is_template = f"""CASE
        WHEN n_pages < enough OR is_main AND kind >= {ARTICLE} THEN false
        WHEN n_stories >= enough THEN in_template OR 2 * n_stories > n_distinct - n_versions + 1
        ELSE in_template AND (NOT is_main OR 2 * n_pages > n_distinct) END IS TRUE"""
    output_cols = ["part", "block_no", "page", *_PATH_KEYS, "kind", "ring", "n_bytes"]
    return joined.selectExpr(*output_cols, f"{is_template} AS is_template")


def _flag_far_blocks(blocks: DataFrame) -> DataFrame:
    """Add ``is_far`` to flag blocks that are far from the headline.

    A block is far if it is outside the headline's ``ring`` and, on most pages of the host, its path
    falls outside the innermost rings that contain most of the page's non-boilerplate text.
    """
    content_blocks = blocks.where(f"kind != {FURNITURE} AND NOT is_template")
    sizes = aggregate(
        content_blocks, ["page", *_PATH_KEYS, "ring"], n_bytes="sum(n_bytes)"
    )
    ring_window = over(
        ["page"], "ring", "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    is_inner = f"2 * coalesce(sum(n_bytes) {ring_window}, 0) <= sum(n_bytes) OVER (PARTITION BY page)"
    votes = aggregate(
        extend(sizes, is_inner=is_inner),
        ["page", *_PATH_KEYS],
        vote="if(bool_or(is_inner), 1, -1)",
    )
    outer_paths = aggregate(votes, _PATH_KEYS, balance="sum(vote)").where("balance < 0")
    joined = join_aggregate(
        blocks, outer_paths, _PATH_KEYS, spread_by="page", how="left"
    )
    return extend(joined, is_far="ring > 0 AND balance IS NOT NULL")


def _remove_blocks(part: pa.Table, removed: pa.Table) -> pa.Table:
    pages = part.sort_by("page")
    texts, page_idx = _split_block_texts(pages)
    removed_idx, is_template = (
        removed[name].to_numpy() for name in ("block_no", "is_template")
    )
    retained_idx = np.delete(np.arange(len(page_idx)), removed_idx)
    offsets = (
        page_idx[retained_idx].searchsorted(np.arange(len(pages) + 1)).astype(np.int32)
    )
    return pa.table(
        {
            "page_id": pages["page_id"],
            "url": pages["url"],
            "text": pc.binary_join(
                pa.ListArray.from_arrays(offsets, texts.take(retained_idx)), "\n"
            ),
            "n_template_blocks": np.bincount(
                page_idx[removed_idx[is_template]], minlength=len(pages)
            ),
            "n_other_blocks": np.bincount(
                page_idx[removed_idx[~is_template]], minlength=len(pages)
            ),
        }
    )
