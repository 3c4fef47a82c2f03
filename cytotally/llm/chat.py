"""Render conversations as training texts that are verified to parse back into the same turns.

Each turn is first rendered unescaped and parsed. If that round trip fails, progressively stricter
escaping is applied until it succeeds. Ordinary text, including backslashes, is therefore left
unchanged, and message content cannot inject a turn. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cytotally.functions.sql import (
    aggregate,
    extend,
    extend_with_barrier,
    literal,
    is_in,
    running_window,
)

_ESCAPE_CHARACTERS = "\\x{}0123456789abcdef"


def _escape_character(character: str) -> str:
    return f"\\x{{{ord(character):x}}}"


def _replace_all(text: str, replacements: Iterable[tuple[str, str]]) -> str:
    for old, new in replacements:
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


@dataclass(frozen=True)
class ChatTemplate:
    r"""SQL expression builder for the grammar ``(opening role separator text closing "\n")*``.

    A marker inside a role or text is escaped by replacing its first character with a hex escape
    sequence, so the marker no longer appears as a substring: ``</turn>`` becomes ``\x{3c}/turn>``.
    """

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing)
        if any(marker[:1] in _ESCAPE_CHARACTERS for marker in markers):
            raise ValueError(
                f"Markers must not be empty or begin with one of {_ESCAPE_CHARACTERS}"
            )
        if (
            self.opening in f"{self.separator}{self.closing}\n"
            or self.closing in self.separator
        ):
            raise ValueError("Markers must not contain each other.")

    def render(self, role: str, text: str) -> str:
        """Return SQL that renders one turn from an already escaped role and text."""
        opening = literal(self.opening)
        separator = literal(self.separator)
        return f"concat({opening}, {role}, {separator}, {text}, {literal(self.closing)}, '\\n')"

    def parse(self, formatted: str) -> str:
        """Return SQL that parses a text into (role, text) structs, with null where it is malformed."""
        opening, separator, closing = (
            literal(re.escape(marker))
            for marker in (self.opening, self.separator, self.closing)
        )
        turns = (
            f"filter(split({formatted}, {opening}), (turn, i) -> i > 0 OR turn != '')"
        )
        turn_parts = f"transform({turns}, turn -> split(turn, {closing}))"
        fields = f"""transform({turn_parts}, parts ->
            if(size(parts) = 2 AND parts[1] = '\\n', split(parts[0], {separator}, 2), array()))"""
        role = self.unescape("fields[0]")
        text = self.unescape("fields[1]")
        to_struct = f"fields -> if(size(fields) = 2, struct({role} AS role, {text} AS text), NULL)"
        has_valid_start = (
            f"{formatted} = '' OR startswith({formatted}, {literal(self.opening)})"
        )
        return f"if({has_valid_start}, transform({fields}, {to_struct}), NULL)"

    def unescape(self, text: str) -> str:
        """Return SQL that decodes the escape sequences in a role or text."""
        return _replace_all(
            text, [(_escape_character(c), c) for c in reversed(self._coded)]
        )

    def escapes(self, field: str, is_role: bool) -> list[str]:
        """Return SQL for three increasingly strict escapings of a field; the last is always safe.

        The first leaves the field unchanged. The second escapes markers and literal text that looks
        like an escape sequence. The third escapes every character that could start either, to
        handle markers that form across field boundaries.
        """
        markers = [self.opening, self.closing, *([self.separator] if is_role else [])]
        conflicts = [*map(_escape_character, self._coded), *markers]
        first_chars = dict.fromkeys(conflict[0] for conflict in conflicts)
        return [
            _replace_all(
                field,
                [
                    (target, _escape_character(target[0]) + target[1:])
                    for target in targets
                ],
            )
            for targets in ([], conflicts, first_chars)
        ]

    @property
    def _coded(self) -> list[str]:
        return list(
            dict.fromkeys(["\\", self.opening[0], self.separator[0], self.closing[0]])
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as one ``formatted`` text per ``conv_id``.

    ``loss_spans`` holds the UTF-8 byte ranges ``[start, stop)`` of the texts of ``loss_roles``.
    ``n_escaped`` counts the turns that needed escaping. The full text is parsed again for
    validation, and the job fails if it does not round-trip.

    Null roles and texts are treated as empty, and invalid UTF-8 is replaced. Rows are ordered by
    ``turn`` (nulls last), then role and text; duplicates are kept. Turns are escaped map-side before
    the shuffle, but each conversation ends up as a single value and must fit in executor memory.
    """
    cleaned = turns.selectExpr(
        "conv_id",
        "turn",
        *(
            f"make_valid_utf8(coalesce({name}, '')) AS {name}"
            for name in ("role", "text")
        ),
    )
    escape_levels = zip(
        template.escapes("role", True), template.escapes("text", False), strict=True
    )
    when_clauses = [
        f"""WHEN {template.parse(template.render(role, text))} <=> array(struct(role, text))
            THEN struct({role} AS role, {text} AS text)"""
        for role, text in escape_levels
    ]
    escaped = extend_with_barrier(
        cleaned, safe=f"CASE {' '.join(when_clauses)} END"
    ).selectExpr(
        "conv_id",
        "turn",
        "safe.*",
        "xxhash64(role, text) AS digest",
        "safe != struct(role, text) AS was_escaped",
        f"{is_in('role', loss_roles)} AS in_loss",
    )

    turn_window = running_window(["conv_id"], "turn NULLS LAST, role, text")
    rendered_turns = extend(escaped, rendered=template.render("role", "text"))
    rendered_turns = extend(
        rendered_turns,
        stop=f"sum(octet_length(rendered)) {turn_window} - {len(template.closing.encode()) + 1}",
    )
    span = "struct(stop - octet_length(text) AS start, stop)"
    conversations = aggregate(
        rendered_turns,
        ["conv_id"],
        parts="sort_array(collect_list(struct(stop, rendered, digest)))",
        loss_spans=f"sort_array(collect_list(if(in_loss, {span}, NULL)))",
        n_escaped="count_if(was_escaped)",
    )
    parsed_digests = (
        f"transform({template.parse('joined')}, turn -> xxhash64(turn.role, turn.text))"
    )
    error_expr = "raise_error(concat_ws(' ', 'The template cannot express conversation', conv_id))"
    return extend_with_barrier(
        conversations, joined="array_join(parts.rendered, '')"
    ).selectExpr(
        "conv_id",
        f"if({parsed_digests} <=> parts.digest, joined, {error_expr}) AS formatted",
        "loss_spans",
        "n_escaped",
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add each text's parsed ``turns`` and the unescaped ``loss_text`` covered by its loss spans."""
    span_text = (
        "string(substring(bytes, int(span.start) + 1, int(span.stop - span.start)))"
    )
    return extend_with_barrier(
        extend_with_barrier(
            formatted.drop("bytes", "turns", "loss_text"), bytes="binary(formatted)"
        ),
        turns=template.parse("formatted"),
        loss_text=f"array_join(transform(loss_spans, span -> {template.unescape(span_text)}), '')",
    ).drop("bytes")
