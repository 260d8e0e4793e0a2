"""Vectorised character classification for blocks of UTF-8 text."""

from functools import cache

import numpy as np

# The last four classes are the letters used in the contractions 's 't 'm 'd 're 've 'll.
CHAR_CLASSES = (
    OTHER,
    APOSTROPHE,
    SPACE,
    OTHER_SPACE,
    NUMBER,
    LETTER,
    S_T_M_D,
    R_V,
    E,
    L,
) = range(10)

_PLANE_SIZE = 0x10000
# Higher planes contain only tags, variation selectors and private-use characters.
_PLANES_WITH_SCRIPTS = 4


@cache
def class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Unicode properties come from the ``tokenizers`` library because Python's own tables can be
    a Unicode version behind, which would split newly added scripts differently.
    """
    from tokenizers import Regex, normalizers

    table = np.full(17 * _PLANE_SIZE, OTHER, np.uint8)
    for start in range(0, _PLANES_WITH_SCRIPTS * _PLANE_SIZE, _PLANE_SIZE):
        plane = "".join(
            chr(cp)
            for cp in range(start, start + _PLANE_SIZE)
            if not 0xD800 <= cp <= 0xDFFF
        )
        for char_class, negated_pattern in {
            LETTER: r"\P{L}+",
            NUMBER: r"\P{N}+",
            OTHER_SPACE: r"\S+",
        }.items():
            chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(plane)
            table[np.frombuffer(chars.encode("utf-32-le"), "<u4")] = char_class
    for char_class, chars in {
        APOSTROPHE: b"'",
        SPACE: b" ",
        S_T_M_D: b"stmd",
        R_V: b"rv",
        E: b"e",
        L: b"l",
    }.items():
        table[list(chars)] = char_class
    return table


def classify(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class and starting byte offset of each character in ``data``, which must be valid UTF-8."""
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    lead_bytes = data[starts]
    classes = table.take(lead_bytes)

    multibyte_idx = np.flatnonzero(lead_bytes >= 0xC0)
    multibyte_leads = lead_bytes[multibyte_idx].astype(np.int32)
    n_continuation_bytes = 1 + (multibyte_leads >= 0xE0) + (multibyte_leads >= 0xF0)
    code_points = multibyte_leads & (0x3F >> n_continuation_bytes)
    for offset in (1, 2, 3):
        pending_idx = np.flatnonzero(n_continuation_bytes >= offset)
        code_points[pending_idx] = (
            code_points[pending_idx] << 6
            | data[starts[multibyte_idx[pending_idx]] + offset] & 0x3F
        )
    classes[multibyte_idx] = table[code_points]
    return classes, starts
