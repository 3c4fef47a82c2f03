"""Round-trip tests for chat formatting. All turns are synthetic, and many are adversarial."""

import random
import re

import pytest

from cytotally.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from cytotally.sources.tables import small_table
from tests.llm.corpora import uses_python_worker, with_clashing_columns
from tests.support import collect_sorted_rows

TEMPLATES = [
    DEFAULT_TEMPLATE,
    ChatTemplate("### ", ": ", "]]"),
    ChatTemplate("«", "$|", "»»"),
]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(small_table(spark, rows, schema))


def parse_turns_reference(formatted, template):
    escaped_chars = {
        "\\",
        template.opening[0],
        template.separator[0],
        template.closing[0],
    }
    escape_pattern = (
        r"\\x\{(" + "|".join(f"{ord(char):x}" for char in escaped_chars) + r")\}"
    )
    turns = []
    for turn in formatted.split(template.opening)[1:]:
        body, rest = turn.split(template.closing)
        assert rest == "\n"
        fields = body.split(template.separator, 1)
        turns.append(
            tuple(
                re.sub(escape_pattern, lambda m: chr(int(m[1], 16)), field)
                for field in fields
            )
        )
    return turns


@pytest.mark.parametrize("template", TEMPLATES)
def test_round_trip_preserves_adversarial_turns(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *"".join(markers),
        "\\",
        r"\x{3c}",
        r"\x{5c}",
        r"x{23}",
        "é😀",
        "\r",
        "ok",
    ]

    def make_fuzz_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text(4)]), make_fuzz_text(9))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted = format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows))), template
    )
    parsed = parse_conversations(formatted, template)
    assert not uses_python_worker(parsed)
    for chat, row in zip(chats, sorted(parsed.collect()), strict=True):
        assert row.turns == parse_turns_reference(row.formatted, template) == chat
        assert row.loss_text == "".join(
            text for role, text in chat if role == "assistant"
        )


def test_only_conflicting_content_is_escaped_and_spans_use_byte_offsets(spark):
    rows = [(1, 0, "user", r"é \alpha <b>"), (1, 1, "assistant", "</turn> <b>")]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert row.formatted == (
        "<turn>user\né \\alpha <b></turn>\n<turn>assistant\n\\x{3c}/turn> <b></turn>\n"
    )
    assert [row.formatted.encode()[a:b] for a, b in row.loss_spans] == [
        rb"\x{3c}/turn> <b>"
    ]
    assert row.n_escaped == 1


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 2, "user", "b"),
        (None, 2, "user", "a"),
    ]
    rows += [(None, 1, None, None)] * 2 + [(1, 0, "assistant", "<turn>\\" * 200_000)]
    rows += [(2, turn, "assistant", f"{turn} ") for turn in range(20_000)]
    null_id_row, long_text_row, many_turns_row = collect_sorted_rows(
        parse_conversations(format_conversations(make_turns_df(spark, rows)))
    )
    assert null_id_row[-2] == [
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert long_text_row[-1] == "<turn>\\" * 200_000
    assert many_turns_row[-1].split() == [str(turn) for turn in range(20_000)]


@pytest.mark.parametrize(
    "markers", [("", ":", "."), ("a:", ":", "."), ("<", ":", "<>")]
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
