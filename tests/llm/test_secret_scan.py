"""Test guess costs against exhaustive segmentation and secret spans against reference regexes.

All credentials in this module are synthetic.
"""

import hashlib
import math
import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytotally.llm import queries
from cytotally.llm.guess_cost import (
    COMMON_WORDS,
    MATCH_PENALTY_BITS,
    GuessEstimator,
    character_bits,
)
from cytotally.llm.secret_scan import (
    find_common_words,
    find_secrets,
    redact_secrets,
    scan_text,
)
from cytotally.sources.tables import table_path
from tests.llm.corpora import documents, sort_rows, make_random_text
from tests.support import collect_sorted_rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP42" * 2


@pytest.mark.parametrize(
    ("password", "pieces"),
    [
        ("", []),
        ("P@ssw0rd1987", [("P@ssw0rd", "word"), ("1987", "date")]),
        ("nogard24.12.2003", [("nogard", "word"), ("24.12.2003", "date")]),
        ("zxcvbnhorsehorsehorse", [("zxcvbn", "walk"), ("horsehorsehorse", "repeat")]),
        ("1qazXSW@k8#Pd", [("1qazXSW@", "walk"), ("k8#Pd", "brute_force")]),
        (
            "he11o1/2/1990adm1n",
            [("he11o", "word"), ("1/2/1990", "date"), ("adm1n", "word")],
        ),
        ("abcdefghZYXWV", [("abcdefgh", "walk"), ("ZYXWV", "walk")]),
    ],
)
def test_segments_password_by_pattern(password, pieces):
    segments = GuessEstimator(["horse"]).segment(password)
    assert [
        (password[segment.start : segment.stop], segment.kind) for segment in segments
    ] == pieces


def compute_piece_bits(segment):
    """Return the minimum cost in bits of matching the whole segment with one pattern.

    Assumes the test alphabet, in which only k and l are adjacent and can form a walk.
    """
    costs = [sum(map(character_bits, segment))]
    for is_reversed, word in enumerate((segment, segment[::-1])):
        if word in COMMON_WORDS:
            costs.append(math.log2(COMMON_WORDS.index(word) + 1) + is_reversed)
    for period in range(1, len(segment) // 2 + 1):
        count, remainder = divmod(len(segment), period)
        if not remainder and segment[:period] * count == segment:
            costs.append(
                compute_password_bits_reference(segment[:period])
                - MATCH_PENALTY_BITS
                + math.log2(count)
            )
    if len(segment) >= 3 and all({a, b} == {"k", "l"} for a, b in pairwise(segment)):
        costs.append(math.log2(47 * 6 ** (len(segment) - 1) * len(segment)))
    return min(costs)


def compute_password_bits_reference(password):
    split_points = range(1, len(password))
    return min(
        sum(
            compute_piece_bits(password[a:b]) + MATCH_PENALTY_BITS
            for a, b in pairwise([0, *splits, len(password)])
        )
        for n_splits in range(len(password))
        for splits in combinations(split_points, n_splits)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from(["key", "yek", "k", "l", "e", "ll", "é"]),
        min_size=1,
        max_size=4,
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(parts):
    password = "".join(parts)
    assert GuessEstimator().bits(password) == pytest.approx(
        compute_password_bits_reference(password)
    )


def test_segments_long_value_without_truncation():
    suffix = "k8#Pd2vQ"
    segments = GuessEstimator().segment("ab" * 10_000 + suffix)
    assert [segment[1:3] for segment in segments] == [
        (20_000, "repeat"),
        (20_008, "brute_force"),
    ]


def test_each_repeat_unit_is_segmented_once(monkeypatch):
    inputs, segment = [], GuessEstimator.segment
    monkeypatch.setattr(
        GuessEstimator,
        "segment",
        lambda *args: inputs.append(args[1]) or segment(*args),
    )
    GuessEstimator().bits("abaabaabbabaabaabbaabab" * 100)
    assert len(inputs) == len(set(inputs)) > 1


@pytest.mark.parametrize(
    "place",
    [
        "<db.password>{}</db.password>",
        r'log("\"password\": \"{}\"")',
        "define('DB_PASSWORD', '{}');",
        "config['SECRET_KEY'] = '{}'",
        'password: str = "{}"',
        'secretKey = "{}"',
        "CREATE USER app IDENTIFIED BY '{}';",
        "curl -u app:{} localhost",
        '"Authorization": "Token {}"',
        "Kennwort: {}",
        "Contraseña: {}",
        "mot de passe : {}",
    ],
)
def test_guess_cost_threshold_applies_in_every_context(place):
    for value, expected in [("Zq7~wk2Lm", ["Zq7~wk2Lm"]), ("he11o~1990", [])]:
        text = place.format(value)
        spans = scan_text(text, GuessEstimator(), math.log2(1e8))
        assert [text[start:stop] for _, start, stop, _ in spans] == expected


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        ("pwd: 'r8 #Kq!z2'", ["r8 #Kq!z2"]),
        ("The password is Zq7$wk2Lm.", ["Zq7$wk2Lm"]),
        (
            "postgres://app:v9Xr2kQz@db.example/x --token h4Tz9qLw2",
            ["v9Xr2kQz", "h4Tz9qLw2"],
        ),
        ("Authorization: Bearer mF9.B5f-4.1JqM", ["mF9.B5f-4.1JqM"]),
        ("pwd=changeme DB_PASS=qwertyuiop passcode: 24121999 pwd: ************", []),
        ("The password is required. pwd: your_password_here", []),
        (
            "pwd=${DB_PWD_2X9} pwd: <fill zq7 in> pwd = getpass(prompt) pwd=os.environ['X']",
            [],
        ),
        (r'pwd: "r8\"Kq!z2" and more', [r"r8\"Kq!z2"]),
        ("PRIMARY_KEY=zq7_wk2_id sort-key: xKq93jdL SHOP_KEY=h4Tz9qLw2", ["h4Tz9qLw2"]),
        ("Zq7$wk2Lm stands in no such place", []),
    ],
)
def test_flags_only_hard_to_guess_credentials(text, secrets):
    spans = scan_text(text, GuessEstimator(), math.log2(1e8))
    assert [(kind, text[start:stop]) for kind, start, stop, _ in spans] == [
        ("credential", secret) for secret in secrets
    ]


def find_secret_spans_reference(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = [
        m for m in re.finditer(assignment_pattern, text, re.I | re.A) if len(m[2]) >= 8
    ]
    matches = [(m.start(), 0, m.end(), 8) for m in assignments]
    matches += [(m.start(), 1, m.end(), 16) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    matches += [(m.start(), 2, m.end(), 32) for m in re.finditer("[0-9a-f]+", text)]
    kinds = ["assign", "access", "hex"]
    return [
        f"{kinds[k]}:{a}:{b}"
        for a, k, b, min_length in sorted(matches)
        if b - a >= min_length
    ]


def test_fixed_patterns_match_reference_regexes_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        "Token",
        "API_KEY",
        "to\u212aen",
        "=",
        " = '",
        ":",
        " ",
        "😀",
        "ab12",
        HEX,
        ACCESS,
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(300)]
    texts += [
        None,
        "",
        HEX[1:],
        ACCESS[:15],
        f"{make_random_text(rng, 100_000)} secret={HEX}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, ACCESS)]
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))

    expected = []
    for doc_id, text in rows:
        spans = find_secret_spans_reference(text or "")
        counts = [
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, spans))
    actual = [
        (
            *row[:5],
            [span for span in row[5].split(",") if span and "credential" not in span],
        )
        for row in collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    ]
    assert actual == sort_rows(expected)
    assert all(any(row[count_index] for row in actual) for count_index in (1, 2, 3))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    docs = documents(spark, [(1, f"😀 api_key = '{HEX}' password=short")])
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    actual = queries.secret_spans(spark, str(tmp_path)).first()
    spans = "assign:2:45,hex:13:45"
    assert actual[1:6] == (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_corpus_vocabulary_excludes_passwords(spark):
    rows = [(n, "Das ist Unbekanntes, pwd: zqxwkvjmbh") for n in range(5)]
    docs = documents(spark, [*rows, (9, "pwd: unbekanntes"), (10, None)])
    assert find_common_words(docs) == ["das", "ist", "unbekanntes"]
    span_counts_df = find_secrets(docs).selectExpr("doc_id", "size(spans)")
    assert collect_sorted_rows(span_counts_df) == [
        *((n, 1) for n in range(5)),
        (9, 0),
        (10, 0),
    ]
    assert find_secrets(docs, words=[]).where("doc_id = 9").first().spans


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The text is deliberately corrupted.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", f"string(x'FF') || ' {HEX}' AS text"
    )
    assert [span[:3] for span in find_secrets(docs).first().spans] == [("hex", 2, 34)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f"é token='x{HEX}y' and {ACCESS}": "é token='[SECRET]' and [SECRET]",
        "password=Zq7kw2Lm$$k9 end": "password=[SECRET] end",
        "nothing": "nothing",
        None: None,
    }
    docs = documents(spark, enumerate(cases))
    expected_df = documents(spark, enumerate(cases.values()))
    assert collect_sorted_rows(redact_secrets(docs, words=[])) == collect_sorted_rows(
        expected_df
    )
    assert redact_secrets(docs.where("false")).isEmpty()
