"""Quality filtering: reject documents whose text statistics are outliers within their group.

Typical values vary by language and source, so each (language, source) group gets its own robust
estimate, which resists bias from the group's low-quality documents. Implemented entirely in
Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cytotally.functions.sql import extend, extend_with_barrier, literal
from cytotally.llm import covariance
from cytotally.llm.corpus import (
    TEXT,
    WORD,
    doc_key_with_labels,
    exclude_documents,
    split_words,
)
from cytotally.operators.skew import skew_aware_join
from cytotally.sources.scratch import as_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_REPEAT_WINDOW = 8

_KEY = doc_key_with_labels("lang", "source")

_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[\p{N}\p{P}\p{S}]",
}

# Feature expressions mapped to their tolerance, the difference considered negligible. The arcsine
# square root transform stabilizes the variance of proportions.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}
_GRID_RESOLUTION = 16

# Features that inherently vary by language: word length, capitals and non-letter characters.
_LANGUAGE_FEATURE_INDEXES = (0, 2, 3)

# Word count at which sampling noise affects the statistics as much as real differences do.
_NOISY_WORDS = 50


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Count the words, characters, lines and repeats of every document, without a shuffle.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by 8-grams that occur more than once in the
    text, compared by 64-bit hash.
    """
    texts = docs.selectExpr(
        "doc_id", f"{_KEY} AS doc_key", "lang", "source", f"{TEXT} AS text"
    )
    tokenized = extend_with_barrier(
        texts,
        words=split_words("text"),
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {literal(WORD)})",
    )
    stats = extend_with_barrier(
        tokenized,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        **{
            name: f"bigint(regexp_count(text, {literal(pattern)}))"
            for name, pattern in _CHARACTER_CLASSES.items()
        },
        n_lines="bigint(size(lines))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        twos=_hash_pairs("words", 1),
    ).drop("text", "words", "lines")
    ngram_hashes = f"slice({_hash_pairs('fours', 4)}, 1, greatest(0, size(fours) - {_REPEAT_WINDOW - 1}))"
    hashed = extend_with_barrier(
        extend_with_barrier(stats, fours=_hash_pairs("twos", 2)), windows=ngram_hashes
    )
    return _with_repeat_words(hashed.drop("twos", "fours"))


def _hash_pairs(array_col: str, offset: int) -> str:
    """Hash each element with the one ``offset`` positions later, doubling the n-gram length."""
    shifted = f"slice({array_col}, {offset + 1}, size({array_col}))"
    return (
        f"zip_with({array_col}, {shifted}, (first, second) -> xxhash64(first, second))"
    )


def _with_repeat_words(hashed: DataFrame) -> DataFrame:
    """Count the words covered by repeated n-grams, sorting ``windows`` only if it has duplicates."""
    sorted_hashes = """if(size(array_distinct(windows)) = size(windows), array(),
        sort_array(transform(windows, (code, at) -> struct(code, at))))"""
    repeat_starts = """sort_array(filter(ordered, (this, i) ->
        this.code IN (get(ordered, i - 1).code, get(ordered, i + 1).code)).at)"""
    n_covered = f"""aggregate(
        transform(starts, (at, i) -> least({_REPEAT_WINDOW}, at - get(starts, i - 1))),
        0L, (total, gained) -> total + gained)"""
    repeats = extend_with_barrier(
        extend_with_barrier(hashed, ordered=sorted_hashes), starts=repeat_starts
    )
    return extend(repeats, n_repeat_words=n_covered).drop(
        "windows", "ordered", "starts"
    )


def evaluate_quality(
    docs: DataFrame,
    support: float = 0.75,
    tail: float = 1e-6,
    prior_strength: float = 5,
) -> DataFrame:
    """Return each document's statistics with ``base_failed``, ``distance`` and ``kept`` columns.

    A document fails the base rules if it is too short (including empty and null texts) or too
    repetitive. The rest are scored by Mahalanobis distance from the minimum covariance determinant
    estimate for their language and source, fitted on a ``support`` fraction of the group. Short
    texts are allowed more noise. The rejection threshold is the distance that normally distributed
    data exceed with probability ``tail``.

    To keep small groups from setting their own baseline, each source's estimate is shrunk towards
    its language's, and each language's towards the corpus's. Shrinkage is 50% at ``prior_strength``
    documents. Null languages and sources form their own groups, and duplicate rows are each counted.
    """
    n_features = len(_FEATURES)
    scaled_features = ", ".join(
        f"rint({feature} / {literal(tolerance)} * {_GRID_RESOLUTION}) / {_GRID_RESOLUTION}"
        for feature, tolerance in _FEATURES.items()
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    stats = extend(compute_text_statistics(docs), base_failed=base_failed)
    features = as_table(
        extend(
            stats,
            x=f"if(base_failed, NULL, array({scaled_features}))",
            labels="array(string(lang), string(source))",
        )
    )
    points = features.where("NOT base_failed").selectExpr(
        "doc_id AS point_id",
        "x",
        "explode(array(to_json(labels), to_json(slice(labels, 1, 1)), '[]')) AS scope",
    )
    estimates = _shrink_source_estimates(
        covariance.fit_robust_covariance(points, n_features, support), prior_strength
    )

    scoped = extend(features, scope="to_json(labels)")
    length_factor = f"n_words / (n_words + {_NOISY_WORDS})"
    scored = extend(
        skew_aware_join(scoped, estimates, ["scope"], spread_by="doc_id", how="left"),
        distance=f"sqrt(abs({covariance.squared_mahalanobis(n_features)}) * {length_factor})",
    )
    max_distance = literal(covariance.chi_square_quantile(1 - tail, n_features) ** 0.5)
    is_kept = f"NOT base_failed AND distance <= {max_distance} AS kept"
    return scored.selectExpr(*stats.columns, "distance", is_kept)


def _shrink_source_estimates(estimates: DataFrame, prior_strength: float) -> DataFrame:
    """Apply hierarchical shrinkage: languages towards the corpus, then sources towards languages.

    Corpus, language and source scopes are JSON arrays of zero, one and two labels respectively.
    """
    n_features = len(_FEATURES)
    labels = "from_json(scope, 'array<string>')"
    hierarchy = extend(
        estimates, parent=f"to_json(slice({labels}, 1, int(size({labels}) > 1)))"
    )
    corpus, languages, sources = (
        hierarchy.where(f"size({labels}) = {depth}") for depth in range(3)
    )
    languages = as_table(
        covariance.shrink_estimates(
            languages, corpus, n_features, prior_strength, _LANGUAGE_FEATURE_INDEXES
        )
    )
    sources = covariance.shrink_estimates(
        sources, languages, n_features, prior_strength
    )
    return as_table(
        covariance.with_precision(sources, n_features).select(
            "scope", "centre", "precision"
        )
    )


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns.

    A document listed under several languages or sources is filtered independently in each.
    """
    return exclude_documents(
        docs, evaluate_quality(docs, **options).where("NOT kept"), _KEY
    )
