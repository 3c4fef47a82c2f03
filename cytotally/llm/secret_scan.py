"""Find and redact credentials in documents.

Three patterns always count as secrets: a long value assigned to a name such as ``password``, an
access key id and a long hex string. Any other value in a credential context is scored by its
minimum-cost segmentation and flagged only if it is hard to guess, which filters out placeholders
and ordinary prose. The guess estimator's dictionary is ranked by word frequency in the corpus
itself, so it covers the corpus's languages. Only word counts are shuffled, never document text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from string import ascii_letters

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cytotally.functions.sql import aggregate, extend
from cytotally.llm.corpus import (
    most_frequent_words,
    split_batches_by_size,
    unpack_with_text,
)
from cytotally.llm.guess_cost import LONGEST, SHORTEST, GuessEstimator
from cytotally.sources.scratch import as_table

# Maps each kind to (regex, minimum secret length). The capture group is the secret.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]{32,})", 32),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
SECRET_KINDS = (*PATTERN_KINDS, "credential")

# Credential keywords in English, German, Spanish and French.
_CREDENTIAL_NAME = (
    "(?i:pass(?:word|wd|phrase|code)|[_-]pass|pwd|secret|token|credentials?"
    "|(?:api|secret|access|private|auth|[_-])key|passwort|kennwort|contraseña|mot de passe)"
)

# A value may be quoted, wrapped in escaped quotes (inside another string), or unquoted.
_QUOTED_VALUE = r"""(?:"((?:[^"\\\n]|\\.)+)"|'([^'\n]+)'|\\"([^"\\\n]+)\\")"""
_CREDENTIAL_VALUE = rf"""(?:{_QUOTED_VALUE}|([^\s"',;]*[^\s"',;.:)]))"""

# Contexts where credentials appear: code, markup, SQL, prose, commands, headers and URLs.
_CREDENTIAL_CONTEXT = "|".join(
    [
        rf"""{_CREDENTIAL_NAME}(?:\\?["']\]?)?[ \t]*(?:=>|: *(?i:str|string)? *=|[:=])[ \t]*{_CREDENTIAL_VALUE}""",
        rf"""{_CREDENTIAL_NAME}["'], *{_QUOTED_VALUE} *\)""",
        rf"{_CREDENTIAL_NAME}>([^<>\s]+)</",
        r"(?i:identified by|with password) +'([^'\n]+)'",
        rf"(?i:pass(?:word|phrase|code) (?:is|was)):? +{_CREDENTIAL_VALUE}",
        rf"--(?i:password|token|secret|api-key) +{_CREDENTIAL_VALUE}",
        rf""" (?:-u|--user) +["']?[\w.@-]+:{_CREDENTIAL_VALUE}""",
        r"""(?i:authorization["']?: *["']?(?:bearer|basic|token)) +([A-Za-z0-9+/_.=~-]+)""",
        r"://[^\s:/@]*:([^\s/@]+)@",
    ]
)

# Variables, template placeholders, calls and lookups reference a secret without containing it.
_VARIABLE_REFERENCE = re.compile(
    r"\$[{(]|\{\{|<.*>$|[$%][A-Z_]+%?$|[A-Za-z_.]+[(\[][A-Za-z_.]*[)\]]?$"
)

# Identifiers and public keys do not grant access, so they are not secrets.
_NON_SECRET_KEY_PREFIXES = (
    "primary foreign unique sort partition cache row object idempotency public".split()
)
_NON_SECRET_KEY = re.compile(
    "|".join(f"(?<={prefix})[_-]key" for prefix in _NON_SECRET_KEY_PREFIXES),
    re.IGNORECASE,
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "stop": pa.int64(),
            "bits": pa.float64(),
        }
    )
)
_NORMALISATION_TABLE = bytes(
    code if code > 0x7F or chr(code) in ascii_letters else 0x20 for code in range(256)
).lower()
_COUNTED_ROWS, _COUNTED_BYTES = 10_000, 16_000_000


def find_secrets(
    docs: DataFrame,
    min_guesses: float = 1e8,
    words: Sequence[str] | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by start, then in ``SECRET_KINDS`` order.

    Each span has a ``kind``, the secret's ``start`` and ``stop`` (exclusive) code point offsets,
    and its guess cost in ``bits``. Spans of different kinds may overlap. A ``credential`` is
    reported only if it takes at least ``min_guesses`` guesses and is not fully covered by
    fixed-pattern matches. Null and empty texts have no spans.

    ``words`` is the guess estimator's dictionary and defaults to ``find_common_words(docs)``.
    With ``whole_matches``, an ``assign`` span starts at the name the secret is assigned to.
    """
    return docs.select(
        "doc_id",
        _secret_spans_column(docs, min_guesses, words, whole_matches).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    min_guesses: float = 1e8,
    words: Sequence[str] | None = None,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans and keeping all rows and columns."""
    rows = docs.select(
        F.struct("*").alias("row"),
        _secret_spans_column(docs, min_guesses, words).alias("spans"),
    )
    # With starts and stops sorted, a gap is secret-free when as many spans have ended as started.
    gaps = """arrays_zip(array(0L) || sort_array(spans.stop),
        spans.start || array(bigint(length(row.text))))"""
    clean_segments = f"""transform(filter({gaps}, gap -> gap.`0` <= gap.`1`),
        gap -> substring(row.text, int(gap.`0`) + 1, int(gap.`1` - gap.`0`)))"""
    masked = rows.withColumn("text", F.array_join(F.expr(clean_segments), mask))
    return unpack_with_text(extend(masked, text="if(size(spans) > 0, text, row.text)"))


def find_common_words(
    docs: DataFrame, n_words: int = 30_000, min_count: int = 3
) -> list[str]:
    """Return the ``n_words`` most frequent words, lowercased, breaking ties lexicographically.

    Values in credential contexts are excluded so widely copied passwords stay out of the list.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            batches, "text", _COUNTED_ROWS, _COUNTED_BYTES
        ):
            scrubbed = pc.replace_substring_regex(
                batch["text"].drop_null(), _CREDENTIAL_CONTEXT, " "
            )
            normalised = [
                text.as_buffer().to_pybytes().translate(_NORMALISATION_TABLE)
                for text in scrubbed
            ]
            words = pc.ascii_split_whitespace(
                pa.array(normalised, pa.string())
            ).flatten()
            counts = pa.record_batch(words.value_counts().flatten(), ["word", "n"])
            lengths = pc.utf8_length(counts["word"]).to_numpy()
            yield counts.filter((lengths >= SHORTEST) & (lengths <= LONGEST))

    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(count_words, "word string, n long")
    totals = aggregate(partial_counts, ["word"], n="sum(n)").where(f"n >= {min_count}")
    return [row.word for row in most_frequent_words(as_table(totals), n_words)]


def _secret_spans_column(
    docs: DataFrame,
    min_guesses: float,
    words: Sequence[str] | None,
    whole_matches: bool = False,
) -> Column:
    """Build a column of the secret spans in ``text``, using one vectorised regex as a prefilter."""
    dictionary = find_common_words(docs) if words is None else words
    broadcast_words = docs.sparkSession.sparkContext.broadcast(list(dictionary))
    prefilter = "|".join(
        [_CREDENTIAL_CONTEXT, *(pattern for pattern, _ in _SECRET_PATTERNS.values())]
    )
    min_bits = math.log2(min_guesses)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        estimator = GuessEstimator(broadcast_words.value)
        for texts in batches:
            candidate_mask = pc.match_substring_regex(texts, prefilter).to_pylist()
            spans = [
                (
                    scan_text(text.as_py(), estimator, min_bits, whole_matches)
                    if is_candidate
                    else []
                )
                for text, is_candidate in zip(texts, candidate_mask, strict=True)
            ]
            yield pa.array(spans, _SPANS_TYPE)

    return F.arrow_udf(scan_batches, from_arrow_type(_SPANS_TYPE))(
        F.make_valid_utf8("text")
    )


def scan_text(
    text: str, estimator: GuessEstimator, min_bits: float, whole_matches: bool = False
) -> list[tuple[str, int, int, float]]:
    """Return ``(kind, start, stop, bits)`` for each secret in ``text``."""
    spans, covered = [], bytearray(len(text))
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(value := match[1]) >= min_length:
                spans.append(
                    (
                        kind,
                        *match.span(0 if whole_matches else 1),
                        estimator.bits(value),
                    )
                )
                covered[match.start(1) : match.end(1)] = b"\1" * len(value)
    for match in re.finditer(_CREDENTIAL_CONTEXT, text, re.ASCII):
        value, (start, stop) = match[match.lastindex], match.span(match.lastindex)
        if _VARIABLE_REFERENCE.match(value) or _NON_SECRET_KEY.match(
            text, match.start()
        ):
            continue
        if 0 in covered[start:stop] and (bits := estimator.bits(value)) >= min_bits:
            spans.append(("credential", start, stop, bits))
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
