"""Estimate the number of guesses needed to crack a password from its minimum-cost segmentation.

A password is modeled as a sequence of pattern matches: ranked dictionary words, dates, repeats,
keyboard walks and brute-force spans. The cost of a match is the number of bits needed to guess it,
and dynamic programming finds the sequence with the lowest total cost (Wheeler, "zxcvbn: Low-Budget
Password Strength Estimation", 2016). Runtime is linear in the password length.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Fixed cost added for each match in a segmentation.
MATCH_PENALTY_BITS = 1.0

# Minimum and maximum length of word and walk matches. Longer walks are split into several matches.
SHORTEST, LONGEST = 3, 24

# Common passwords and placeholders, ranked ahead of all other dictionary words.
COMMON_WORDS = (
    """password changeme secret admin example test letmein welcome your here token key
    api pass user root login default dummy sample placeholder redacted hidden none null true false
    required insert enter replace change todo guest master hello iloveyou monkey dragon football
    sunshine princess summer winter spring autumn""".split()
)

# Leetspeak substitutions. There are two tables because "1" can mean either "i" or "l".
_LEET_TRANSLATIONS = [
    str.maketrans("4@3!10$57", letters) for letters in ("aaeiiosst", "aaeilosst")
]
_LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# US keyboard rows as (indent in half keys, unshifted characters, shifted characters).
_KEYBOARD = (
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (3, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (4, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (5, "zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    character: (indent + 2 * column, row, shifted)
    for row, (indent, *levels) in enumerate(_KEYBOARD)
    for shifted, characters in enumerate(levels)
    for column, character in enumerate(characters)
}
_DIRECTIONS = {(-2, 0), (2, 0), (-1, -1), (1, -1), (-1, 1), (1, 1)}

# Ascending and descending letter and digit sequences, with their suffixes indexed by prefix.
_SEQUENCES = [
    seq[::step]
    for seq in (ascii_lowercase, ascii_uppercase, digits)
    for step in (1, -1)
]
_SEQUENCES_BY_PREFIX = {
    seq[i : i + SHORTEST]: seq[i:]
    for seq in _SEQUENCES
    for i in range(len(seq) - SHORTEST + 1)
}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19[0-9]|20[0-4])[0-9]"
_ANY_YEAR = f"(?:{_YEAR}|[0-9][0-9])"
_DATE = re.compile(
    rf"{_YEAR}|{_DAY}([-./]?){_MONTH}\1{_ANY_YEAR}|{_MONTH}([-./]?){_DAY}\2{_ANY_YEAR}"
    rf"|{_ANY_YEAR}([-./]?){_MONTH}\3{_DAY}"
)
_LONE_DIGIT = re.compile(r"\b(?=[0-9]\b)")
_DATE_CHARACTERS = re.compile(r"[0-9][-./0-9]{3,9}")
_N_YEARS = 150

# Cache size for repeat unit costs. A long repeat looks up the same few units many times.
_UNIT_CACHE_SIZE = 4096


class PatternMatch(NamedTuple):
    """A match of pattern type ``kind`` over the span ``[start, stop)``, with its cost in bits."""

    start: int
    stop: int
    kind: str
    bits: float


def character_bits(character: str) -> float:
    """Return the brute-force cost of a character in bits, based on its character class size."""
    if character in " _-.":
        return 2.0
    if not character.isascii():
        return math.log2(100)
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 29)


class GuessEstimator:
    """Estimates guesses for an attacker who tries common passwords, then ``words`` in order."""

    def __init__(self, words: Iterable[str] = ()):
        self._word_bits = {}
        self._word_sizes = defaultdict(set)
        self._unit_bits = lru_cache(_UNIT_CACHE_SIZE)(self.bits)
        for rank, word in enumerate(dict.fromkeys(chain(COMMON_WORDS, words)), start=1):
            for is_reversed, variant in enumerate((word, word[::-1])):
                best_bits = self._word_bits.get(variant, math.inf)
                self._word_bits[variant] = min(best_bits, math.log2(rank) + is_reversed)
                self._word_sizes[variant[:SHORTEST]].add(len(variant))

    def bits(self, password: str) -> float:
        """Return log2 of the estimated number of guesses, or 0 for an empty password."""
        return sum(match.bits + MATCH_PENALTY_BITS for match in self.segment(password))

    def segment(self, password: str) -> list[PatternMatch]:
        """Return the minimum-cost sequence of matches that covers ``password``."""
        costs = [0.0] + [math.inf] * len(password)
        best_by_stop = {}
        repeat_ends = [0] * (LONGEST + 1)
        # The cheapest brute-force span ending at a position extends the previous span or restarts.
        brute_force = PatternMatch(0, 0, "brute_force", 0.0)
        for pos, character in enumerate(password):
            if costs[pos] < costs[brute_force.start] + brute_force.bits:
                brute_force = PatternMatch(pos, pos, brute_force.kind, 0.0)
            bits = brute_force.bits + character_bits(character)
            brute_force = PatternMatch(
                brute_force.start, pos + 1, brute_force.kind, bits
            )
            candidates = chain(
                self._words(password, pos),
                _match_dates(password, pos),
                self._repeats(password, pos, repeat_ends),
                _match_keyboard_walks(password, pos),
                _match_sequences(password, pos),
            )
            for match in (*candidates, brute_force):
                if (
                    cost := costs[match.start] + match.bits + MATCH_PENALTY_BITS
                ) < costs[match.stop]:
                    costs[match.stop], best_by_stop[match.stop] = cost, match

        matches, pos = [], len(password)
        while pos:
            matches.append(best_by_stop[pos])
            pos = best_by_stop[pos].start
        return matches[::-1]

    def _words(self, password: str, start: int) -> Iterator[PatternMatch]:
        """Yield dictionary matches, scored by rank plus case, leetspeak and reversal penalties."""
        window = password[start : start + LONGEST]
        lower = window.translate(_LOWER_CASE)
        word_lengths = {
            decoded[:length]: length
            for decoded in map(lower.translate, _LEET_TRANSLATIONS)
            for length in self._word_sizes.get(decoded[:SHORTEST], ())
            if SHORTEST <= length <= len(decoded)
            and decoded[:length] in self._word_bits
        }
        for word, length in word_lengths.items():
            n_upper = sum(map(str.__ne__, window[:length], lower))
            penalty = min(n_upper, 1 + length - n_upper) + sum(
                map(str.__ne__, lower, word)
            )
            yield PatternMatch(
                start, start + length, "word", self._word_bits[word] + penalty
            )

    def _repeats(
        self, password: str, start: int, repeat_ends: list[int]
    ) -> Iterator[PatternMatch]:
        """Yield repeat matches, scored by the cost of the unit and the repeat count.

        ``repeat_ends`` caches the end offset of the run for each period and is updated in place.
        """
        window = password[start : start + LONGEST + 1]
        period = 0
        while (period := window.find(window[0], period + 1)) > 0:
            end = max(repeat_ends[period], start + period)
            while end < len(password) and password[end] == password[end - period]:
                end += 1
            repeat_ends[period], max_count = end, (end - start) // period
            unit = password[start : start + period]
            if max_count > 1 and (unit * 2).index(unit, 1) == period:
                unit_bits = self._unit_bits(unit) - MATCH_PENALTY_BITS
                for count in (*range(2, min(max_count, LONGEST)), max_count):
                    stop = start + count * period
                    yield PatternMatch(
                        start, stop, "repeat", unit_bits + math.log2(count)
                    )


def _match_dates(password: str, start: int) -> Iterator[PatternMatch]:
    """Yield date matches, scored by the number of possible years, days and separators.

    Leading zeros are optional in dates with separators.
    """
    if not (candidate := _DATE_CHARACTERS.match(password, start)):
        return
    for stop in range(start + 4, candidate.end() + 1):
        if date := _DATE.fullmatch(_LONE_DIGIT.sub("0", password[start:stop])):
            n_days = 1 if stop - start == 4 else 365
            n_separators = 1 if date[0].isdigit() else 3
            yield PatternMatch(
                start, stop, "date", math.log2(_N_YEARS * n_days * n_separators)
            )


def _match_sequences(password: str, start: int) -> Iterator[PatternMatch]:
    """Yield runs of consecutive letters or digits, scored by possible prefixes and length."""
    sequence = _SEQUENCES_BY_PREFIX.get(password[start : start + SHORTEST], "")
    for length in range(SHORTEST, len(sequence) + 1):
        if not password.startswith(sequence[:length], start):
            return
        yield PatternMatch(
            start, start + length, "walk", math.log2(len(_SEQUENCES_BY_PREFIX) * length)
        )


def _match_keyboard_walks(password: str, start: int) -> Iterator[PatternMatch]:
    """Yield runs of adjacent keys, scored by starting key, length, turns and Shift changes."""
    if password[start] not in _KEY_POSITIONS:
        return
    x, y, shifted = _KEY_POSITIONS[password[start]]
    bits = math.log2(len(_KEY_POSITIONS) / 2) + shifted
    direction = None
    for length, character in enumerate(password[start + 1 : start + LONGEST], start=2):
        key = _KEY_POSITIONS.get(character)
        if key is None or (step := (key[0] - x, key[1] - y)) not in _DIRECTIONS:
            return
        bits += (step != direction) * math.log2(len(_DIRECTIONS)) + (key[2] != shifted)
        (x, y, shifted), direction = key, step
        if length >= SHORTEST:
            yield PatternMatch(start, start + length, "walk", bits + math.log2(length))
