r"""Pre-tokenize text for byte-level BPE without using a regular expression.

The pre-tokens are identical to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, refined with two code points of lookahead. Each class
maps to a transition function of a small finite automaton. Function composition is associative, so a
vectorized prefix scan of table lookups gives the state before every code point, which determines
the pre-token boundaries.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.arrays import to_binary_array

# Character classes. LAST_* is whitespace directly before non-whitespace. QUOTE_n is an apostrophe
# before an n-letter contraction suffix. FIRST is added to the class of a text's first code point.
OTHER, LETTER, NUMBER, WHITE, LAST_WHITE, LAST_SPACE, QUOTE_1, QUOTE_2, FIRST = range(9)
# Automaton states: the current pre-token's type, or the number of letters left in a contraction.
OTHERS, LETTERS, NUMBERS, WHITES, CLOSED, ONE_SPACE, LACKS_1, LACKS_2 = STATES = range(
    8
)

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether ``symbol`` starts a new pre-token."""
    if symbol >= FIRST:
        return _transition(CLOSED, symbol - FIRST)
    if state in (LACKS_1, LACKS_2) and symbol == LETTER:
        return (CLOSED if state == LACKS_1 else LACKS_1), False
    if symbol in (QUOTE_1, QUOTE_2):
        if state in (OTHERS, ONE_SPACE):
            return OTHERS, False
        return (LACKS_1 if symbol == QUOTE_1 else LACKS_2), True
    if symbol in (LAST_WHITE, LAST_SPACE):
        return (ONE_SPACE if symbol == LAST_SPACE else CLOSED), True
    next_state = {OTHER: OTHERS, LETTER: LETTERS, NUMBER: NUMBERS, WHITE: WHITES}[
        symbol
    ]
    return next_state, state not in (next_state, ONE_SPACE)


def _character_bounds(data: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def code_point_classes() -> np.ndarray:
    """Return the base character class of every code point, using Arrow's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, _character_bounds(data)).cast(pa.string())
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[_WHITE_SPACE] = WHITE
    return classes


class PreTokenizer:
    """Splits a batch of texts into pre-tokens."""

    def __init__(self, classes: np.ndarray):
        self._classes = classes
        transitions = [
            [_transition(state, symbol) for state in STATES]
            for symbol in range(2 * FIRST)
        ]
        base_functions = [tuple(state for state, _ in row) for row in transitions]
        # Compute the closure under composition. It is small enough that a function id fits in one
        # byte and a pair of ids in two.
        functions = list(base_functions)
        for first in functions:
            composed = {
                tuple(second[state] for state in first) for second in base_functions
            }
            functions += sorted(composed.difference(functions))
        function_ids = {
            function: function_id for function_id, function in enumerate(functions)
        }
        self._composed = np.zeros((256, 256), np.uint8)
        self._opens = np.zeros((256, 256), bool)
        for function_id, first in enumerate(functions):
            composed_ids = [
                function_ids[tuple(second[state] for state in first)]
                for second in functions
            ]
            self._composed[function_id, : len(composed_ids)] = composed_ids
            self._opens[function_id, : len(transitions)] = [
                row[first[CLOSED]][1] for row in transitions
            ]

    def split(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pre-token boundaries. Texts must be valid UTF-8."""
        offsets = _character_bounds(data)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        symbols = self._symbols(code_points, np.searchsorted(offsets, bounds))
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = _look_up(self._opens, self._scan(symbols)[:-1], symbols[1:])
        return offsets[np.flatnonzero(is_boundary)]

    def _symbols(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        symbols = self._classes.take(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[bounds] = True

        is_whitespace = symbols == WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        symbols[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_WHITE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            symbols[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2

        symbols[is_text_start[:-1]] += FIRST
        return symbols

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan in linear work by composing adjacent pairs."""
        if len(function_ids) < 2:
            return function_ids
        prefixes = function_ids.copy()
        prefixes[1::2] = self._scan(
            _look_up(self._composed, function_ids[:-1:2], function_ids[1::2])
        )
        prefixes[2::2] = _look_up(self._composed, prefixes[1:-1:2], function_ids[2::2])
        return prefixes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)
