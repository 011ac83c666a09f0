"""Password strength estimation by minimum-cost segmentation (after Wheeler, USENIX Security 2016).

An attacker tries words, dates, repeats, keyboard walks and sequences before resorting to brute force. Each pattern
matched in a value has a cost in bits, the logarithm of its guess count. Dynamic programming finds the cheapest
sequence of matches and brute-force spans that covers the value, in time linear in its length.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping
from itertools import chain, groupby, pairwise
from math import inf, log2
from typing import NamedTuple

MIN_WORD, MAX_WORD = 3, 20

# The attacker also has to guess where each segment ends and which kind comes next.
SEGMENT_OVERHEAD_BITS = 2.0

# The rows of a US keyboard, plain and shifted. Each row below the first starts under the second key of the first.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps leetspeak characters to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("@431!0$57", "aaeiiosst")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9][0-9]"
_DAY_AND_MONTH = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"

# Date patterns and the approximate number of dates each one matches.
_DATE_FORMS = {
    _YEAR: 200,
    f"{_DAY_AND_MONTH}[-./]?[0-9][0-9]": 366 * 100,
    f"{_DAY_AND_MONTH}[-./]?{_YEAR}": 366 * 200,
    f"{_YEAR}[-./]?{_MONTH}[-./]?{_DAY}": 366 * 200,
}
_DATE_PATTERN_BITS = {
    re.compile(f"(?=({pattern}))"): log2(num_dates)
    for pattern, num_dates in _DATE_FORMS.items()
}
_REPEAT_PATTERNS = (
    re.compile(r"(.{1,32}?)\1++", re.DOTALL),
    re.compile(r"(.{2,32})\1++", re.DOTALL),
)


class Segment(NamedTuple):
    """A span of a value, with the `kind` of attack that matches it and its cost in `bits`."""

    start: int
    end: int
    kind: str
    bits: float


def find_min_cost_segmentation(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return a value's minimum cost in bits and its segmentation. `ranks` maps dictionary words to 1-based ranks."""
    segments_by_end = defaultdict(list)
    for segment in find_patterns(value, ranks):
        segments_by_end[segment.end].append(segment)

    costs, backpointers = [0.0], [None]
    brute_force = Segment(0, 0, "brute", inf)
    for i, character in enumerate(value):
        if costs[i] < costs[brute_force.start] + brute_force.bits:
            brute_force = Segment(i, i, "brute", 0.0)
        brute_force = Segment(
            brute_force.start,
            i + 1,
            "brute",
            brute_force.bits + character_bits(character),
        )
        backpointers.append(
            min(
                [*segments_by_end[i + 1], brute_force],
                key=lambda segment: costs[segment.start] + segment.bits,
            )
        )
        costs.append(
            costs[backpointers[-1].start]
            + backpointers[-1].bits
            + SEGMENT_OVERHEAD_BITS
        )

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return costs[-1], segments[::-1]


def find_patterns(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find all words, dates, repeats, keyboard walks and sequences in a value. Matches may overlap."""
    dates = (
        Segment(*match.span(1), "date", bits)
        for pattern, bits in _DATE_PATTERN_BITS.items()
        for match in pattern.finditer(value)
    )
    walks = _find_walks(
        value, "keyboard", _get_keyboard_step, len(_ADJACENT_KEY_OFFSETS)
    )
    return chain(
        _words(value, ranks),
        dates,
        _find_repeats(value, ranks),
        walks,
        _find_walks(value, "sequence", _get_sequence_step, 2),
    )


def character_bits(character: str) -> float:
    """Return the brute-force cost in bits of the character's class: digits, letters of one case, or symbols."""
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield dictionary matches, including reversed and leetspeak variants.

    A variant costs one extra bit, as does each capital letter. An all-uppercase match counts as one capital.
    """
    for start in range(len(value)):
        for end in range(start + MIN_WORD, min(start + MAX_WORD, len(value)) + 1):
            substring = value[start:end]
            lowered = substring.lower()
            for word, variant_bits in (
                (lowered, 0),
                (lowered[::-1], 1),
                (lowered.translate(_LEET_SUBSTITUTIONS), 1),
            ):
                if word in ranks:
                    uppercase_bits = (
                        1 if substring.isupper() else sum(map(str.isupper, substring))
                    )
                    yield Segment(
                        start,
                        end,
                        "word",
                        log2(ranks[word]) + variant_bits + uppercase_bits,
                    )


def _find_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in chain.from_iterable(
        pattern.finditer(value) for pattern in _REPEAT_PATTERNS
    ):
        unit_bits = (
            find_min_cost_segmentation(match[1], ranks)[0] - SEGMENT_OVERHEAD_BITS
        )
        yield Segment(
            *match.span(), "repeat", unit_bits + log2(len(match[0]) / len(match[1]))
        )


def _find_walks(
    value: str, kind: str, get_step: Callable[[str, str], Hashable], num_directions: int
) -> Iterator[Segment]:
    """Yield maximal runs of two or more steps.

    The cost covers the first character and the direction and length of each straight section.
    """
    start = 0
    for is_walk, run in groupby(
        (get_step(*pair) for pair in pairwise(value)), key=bool
    ):
        steps = list(run)
        if is_walk and len(steps) >= 2:
            path_bits = sum(
                log2(num_directions * len(list(section)))
                for _, section in groupby(steps)
            )
            yield Segment(
                start,
                start + len(steps) + 1,
                kind,
                character_bits(value[start]) + path_bits,
            )
        start += len(steps)


def _get_keyboard_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[second][0] - _KEY_POSITIONS[first][0],
        _KEY_POSITIONS[second][1] - _KEY_POSITIONS[first][1],
    )
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _get_sequence_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 else None
