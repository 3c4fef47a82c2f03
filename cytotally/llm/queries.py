"""Corpus queries with production settings. Entry points take ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.functions.sql import array_literal, extend_with_barrier, literal, is_in
from cytotally.llm import (
    chat,
    decontamination,
    html_extraction,
    importance,
    mixing,
    quality,
    scoring,
    secret_scan,
    sharding,
    simhash,
    suffix_dedup,
    warc,
    whitening,
)
from cytotally.llm.corpus import TEXT
from cytotally.sources.scratch import as_table, new_folder
from cytotally.sources.tables import table_path

SHARD_TREE = sharding.build_balanced_tree(regions=2, racks=3, shards=4)
MIX_OPTIONS = {"weights": (3, 1, 2), "volume": 1.5, "max_epochs": 2}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, table))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    return html_extraction.extract_main_text(read(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_blocks",
        "n_other_blocks",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's repeated spans of at least 50 words, and which of them to remove."""

    def word_count_expr(spans: str) -> str:
        return (
            f"aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start)"
        )

    return suffix_dedup.find_repeats(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        f"{word_count_expr('repeated')} AS n_repeated_words",
        f"{word_count_expr('copied')} AS n_removed_words",
        "size(repeated) > 0 AS has_repeat",
        "repeated AS repeated_spans",
        "copied AS removed_spans",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards, and report its shard after adding a 25th."""
    doc_stats = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"octet_length({TEXT}) + 8L AS size",
        f"crc32(binary({TEXT})) AS text_crc32",
    )
    assigned = sharding.assign_shards(doc_stats, SHARD_TREE)
    return sharding.locate(
        assigned, sharding.with_extra_shard(SHARD_TREE), "grown"
    ).selectExpr(
        *doc_stats.columns,
        "'key' AS law",
        "shard",
        "slot",
        "grown.shard AS grown_shard",
        "region",
        "rack",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return mixing.mix_sources(read(spark, data_dir, "documents"), **MIX_OPTIONS).usage()


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the parsed turns and loss text."""
    turns_expr = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return chat.parse_conversations(chat.format_conversations(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({turns_expr}, ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "n_escaped",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on all documents."""
    return scoring.score_corpus(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to indexed WARC files, read them back, and return per-record metadata."""
    stream_dir = new_folder(spark, "warc-streams")
    archive_dir = new_folder(spark, "warc")
    warc.write_archives(read(spark, data_dir, "pages"), stream_dir)
    if (
        failure := warc.normalise_archives(spark, stream_dir, archive_dir)
        .dropna(subset="error")
        .first()
    ):
        raise warc.CorruptArchiveError(f"{failure.source}: {failure.error}")
    records = warc.read_page_records(spark, archive_dir).selectExpr(
        "* EXCEPT (url, payload)",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    inherited_cols = ["page_id", "payload_bytes", "payload_digest"]
    return warc.resolve_revisits(as_table(records), inherited_cols).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return quality.evaluate_quality(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.group_near_duplicates(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret offsets and counts by kind, without the secret values."""

    def format_spans_expr(spans: str) -> str:
        span_strings = f"transform({spans}, span -> concat_ws(':', span.kind, span.start, span.stop))"
        return f"array_join({span_strings}, ',')"

    def count_expr(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    pattern_spans = (
        f"filter(spans, span -> {is_in('span.kind', secret_scan.PATTERN_KINDS)})"
    )
    findings = secret_scan.find_secrets(
        read(spark, data_dir, "documents"), whole_matches=True
    )
    return findings.selectExpr(
        "doc_id",
        *map(count_expr, secret_scan.PATTERN_KINDS),
        f"sha2({format_spans_expr(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
        count_expr("credential"),
        "array_max(spans.bits) AS most_guess_bits",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise finite embeddings in steps of 1/64 and return their top 16 whitened components.

    Quantised vectors are deduplicated before fitting so duplicates do not bias the components.
    ``deviation`` is the exact squared distance from the mean of the distinct vectors, multiplied
    by ``n`` squared, or null if that overflows a long.
    """
    finite = read(spark, data_dir, "embeddings").where(whitening.is_finite("embedding"))
    quantised = finite.selectExpr(
        "vec_id", "transform(embedding, c -> floor(64D * c) + 1e6D) AS x"
    )
    distinct_vectors = as_table(quantised.select("x").distinct())
    whitener = whitening.fit_whitener(distinct_vectors, "x", n_components=16)

    n = whitener.moments.n
    sums = f"cast({array_literal(whitener.moments.sums)} AS array<double>)"
    diffs = f"""zip_with(x, {sums}, (entry, total) ->
        try_subtract(try_multiply({n}L, try_cast(entry AS long)), try_cast(total AS long)))"""
    deviation = f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    explained = f"cast({array_literal(whitener.explained)} AS array<double>)"
    whitened = whitener.apply(extend_with_barrier(quantised, deviation=deviation), "x")
    return whitened.selectExpr(
        "*", f"posexplode({explained}) AS (place, explained)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{n}L AS n",
        "deviation",
        "whitened[place] AS whitened",
        "explained",
        f"{literal(whitener.identity_error(distinct_vectors, 'x'))} AS identity_error",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by unigram similarity to the benchmark and rank those in the 10% sample."""
    docs, target = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    unigrams = importance.HashedNgramFeatures(shortest=1, longest=1, n_buckets=10_000)
    ranked = importance.rank_documents(
        docs, target, percent=10, features=unigrams, seed=2024
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
