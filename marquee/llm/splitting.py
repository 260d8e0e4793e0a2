r"""Pre-tokenisation without a regular expression.

Byte-level tokenisers split a text into the matches of ::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

and apply merges within each of these *slices*. This module finds the same boundaries with a nine-state
transducer over character classes, using one character of lookahead. Each character defines a state
transition function. Function composition is associative, so a vectorised prefix scan computes the
state at every position in a block of texts.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from marquee.llm.arrays import from_ragged, prefix_scan, concat_ranges, to_ragged
from marquee.llm.codepoints import (
    APOSTROPHE,
    CHAR_CLASSES,
    LETTER,
    NUMBER,
    OTHER,
    OTHER_SPACE,
    R_V,
    S_T_M_D,
    SPACE,
    E,
    L,
    class_table,
    classify,
)

_STATES = range(9)
(
    _START,
    _IN_WORD,
    _IN_NUMBER,
    _IN_SIGNS,
    _AT_SPACE,
    _AT_OTHER_SPACE,
    _AT_APOSTROPHE,
    _AT_R_V,
    _AT_L,
) = _STATES
_END_OF_TEXT = len(CHAR_CLASSES)
_WHITESPACE_CLASSES = (SPACE, OTHER_SPACE)
_CONTRACTION_TRANSITIONS = {
    (_AT_APOSTROPHE, S_T_M_D): _START,
    (_AT_APOSTROPHE, R_V): _AT_R_V,
    (_AT_APOSTROPHE, L): _AT_L,
    (_AT_R_V, E): _START,
    (_AT_L, L): _START,
}


def _next_state(state: int, char_class: int) -> int:
    if (state, char_class) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, char_class]
    if char_class == APOSTROPHE:
        # Only an apostrophe that begins a slice can begin a contraction.
        return (
            _IN_SIGNS
            if state in (_IN_SIGNS, _AT_APOSTROPHE, _AT_SPACE)
            else _AT_APOSTROPHE
        )
    state_by_class = {
        OTHER: _IN_SIGNS,
        SPACE: _AT_SPACE,
        OTHER_SPACE: _AT_OTHER_SPACE,
        NUMBER: _IN_NUMBER,
    }
    return state_by_class.get(char_class, _IN_WORD)


def _is_slice_start(state: int, char_class: int, lookahead: int) -> bool:
    if char_class in _WHITESPACE_CLASSES:
        # The last character of a whitespace run starts a new slice, unless the run ends the text.
        return state not in (_AT_SPACE, _AT_OTHER_SPACE) or lookahead not in (
            *_WHITESPACE_CLASSES,
            _END_OF_TEXT,
        )
    if state == _AT_SPACE:
        return False
    if char_class == NUMBER:
        return state != _IN_NUMBER
    if char_class < LETTER:
        return state not in (_IN_SIGNS, _AT_APOSTROPHE)
    if state == _AT_APOSTROPHE:
        return char_class != S_T_M_D and (char_class, lookahead) not in (
            (R_V, E),
            (L, L),
        )
    return state not in (_IN_WORD, _AT_R_V, _AT_L)


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build every transition function that a substring can produce, and their composition table.

    The per-class functions come first, followed by their start-of-text variants, which ignore
    the previous state.
    """
    functions = [
        tuple(_next_state(state, char_class) for state in _STATES)
        for char_class in CHAR_CLASSES
    ]
    functions += [(function[_START],) * len(_STATES) for function in functions]
    while True:
        composed = [
            [tuple(second[state] for state in first) for second in functions]
            for first in functions
        ]
        unseen = {function for row in composed for function in row} - set(functions)
        if not unseen:
            composition_table = [
                [functions.index(function) for function in row] for row in composed
            ]
            return np.array(functions, np.uint8), np.array(composition_table, np.uint8)
        functions += sorted(unseen)


class PreTokeniser:
    """Splits texts into slices. Each ``special`` token becomes its own slice wherever it occurs."""

    def __init__(self, special: Iterable[bytes] = ()) -> None:
        self._special = list(special)
        self._classes = class_table()
        self._functions, self._composed = _build_transition_tables()
        lookaheads = [*CHAR_CLASSES, _END_OF_TEXT]
        self._begins = np.array(
            [
                [
                    [
                        _is_slice_start(state, char_class, lookahead)
                        for lookahead in lookaheads
                    ]
                    for char_class in CHAR_CLASSES
                ]
                for state in _STATES
            ]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the slices of all ``texts`` in order, and each text's bounds within that array."""
        data, text_bounds = to_ragged(texts)
        classes, offsets = classify(data, self._classes)
        special_spans = np.searchsorted(offsets, self._special_spans(data, text_bounds))
        reset_positions = np.append(
            np.searchsorted(offsets, text_bounds), special_spans
        )
        is_start = self._slice_starts(
            classes, reset_positions[reset_positions < len(classes)]
        )
        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        slice_bounds = np.append(offsets[np.flatnonzero(is_start)], len(data))
        return from_ragged(data, slice_bounds), np.searchsorted(
            slice_bounds, text_bounds
        )

    def _slice_starts(
        self, classes: np.ndarray, reset_positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a slice. Each of ``reset_positions`` starts a new text."""
        function_ids = classes.copy()
        function_ids[reset_positions] = classes[reset_positions] + len(CHAR_CLASSES)
        states = np.roll(
            self._functions[:, _START].take(prefix_scan(function_ids, self._compose)), 1
        )
        states[reset_positions] = _START
        lookahead = np.roll(classes, -1)
        lookahead[reset_positions - 1] = _END_OF_TEXT
        _, n_classes, n_lookaheads = self._begins.shape
        return self._begins.take(
            (states * np.uint16(n_classes) + classes) * n_lookaheads + lookahead
        )

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * np.uint16(len(self._composed)) + second)

    def _special_spans(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the (start, end) byte spans of special tokens, resolving overlaps by leftmost-longest match."""
        content, matches = data.tobytes(), []
        for token in self._special:
            start = content.find(token)
            while start >= 0:
                if (
                    start + len(token)
                    <= text_bounds[np.searchsorted(text_bounds, start, "right")]
                ):
                    matches.append((start, start + len(token)))
                start = content.find(token, start + 1)
        spans = []
        for start, end in sorted(matches, key=lambda span: (span[0], -span[1])):
            if not spans or start >= spans[-1][1]:
                spans.append((start, end))
        return np.array(spans, np.int64).reshape(-1, 2)
