"""Translate Perl-style regular expressions for Java's regex engine, which backs Spark's ``rlike``.

Most tokens (see :mod:`~marquee.functions.perl_tokens`) mean the same in both dialects; the rest are rewritten.
Java does not support recursion, conditionals, branch reset, backtracking control verbs or most Unicode property
names, so patterns that use them are translated for Python's ``regex`` package instead. Case-insensitive matching
uses Unicode simple case folding. Embedded code, ``\\b{...}``, conditionals on recursion or on a missing group,
and verbs other than ``(*FAIL)``, ``(*PRUNE)`` and ``(*SKIP)`` are rejected.
"""

import re
import sys
from typing import NamedTuple

from pyspark import cloudpickle

from marquee.functions.perl_tokens import Token, group_names, escape_literal, tokenise

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in Perl, line feed is the only line terminator, and case folding is one-to-one and covers all of Unicode.
_JAVA_FLAGS, _PYTHON_FLAGS = "(?du)", "(?V1-f)"

_JAVA_UNSUPPORTED_KINDS = {"call", "condition", "reset", "verb"}
_JAVA_UNSUPPORTED_PROPERTY = re.compile(r"\\[pP]\{(?![CLMNPSZ][a-z]?\})")
_WORD_CHAR = "[0-9A-Z_a-z]"
# Escapes that an engine lacks or interprets differently. Java's built-in word boundary varies by JDK version.
_SYMBOL_TRANSLATIONS = {
    r"\b": f"(?-i:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))",
    r"\B": f"(?-i:(?<={_WORD_CHAR})(?={_WORD_CHAR})|(?<!{_WORD_CHAR})(?!{_WORD_CHAR}))",
    # Resetting the reported match start does not affect whether the pattern matches.
    r"\K": "(?:)",
    r"\Z": r"(?=\n?\z)",
}
# Both engines treat these Turkish letters as case variants of i, but Unicode case folding does not.
_TURKISH_I_CHARS = "İı"


class Translation(NamedTuple):
    """A translated pattern and whether it targets the Java or the Python engine."""

    pattern: str
    for_java: bool


def translate(pattern: str, ignore_case: bool = False) -> Translation:
    """Translate the Perl regex ``pattern`` into an equivalent Java or Python one.

    Raises ``ValueError`` for errors that the target engine would accept; some others are left for it to report.
    """
    tokens = tokenise(pattern)
    for_java = not any(
        kind in _JAVA_UNSUPPORTED_KINDS or _JAVA_UNSUPPORTED_PROPERTY.search(text)
        for kind, text in tokens
    )
    may_ignore_case = ignore_case or any(
        kind in ("flags", "plain") and "i" in text for kind, text in tokens
    )
    parts = []
    for index, (kind, text) in enumerate(tokens):
        if kind == "character":
            text = _translate_character(text, may_ignore_case)
        elif kind == "bracket":
            text = _translate_char_class(text, may_ignore_case)
        elif kind == "class" and may_ignore_case:
            text = f"(?-i:{text})"
        elif kind == "named":
            text = "(" if for_java else f"(?P<{text}>"
        elif kind == "reference":
            text = _translate_backreference(tokens, index, for_java)
        elif kind == "condition":
            text = re.sub("[<>']", "", text)
        elif kind == "sign":
            text = _SYMBOL_TRANSLATIONS.get(text, text)
        parts.append(text)
    flags = (_JAVA_FLAGS if for_java else _PYTHON_FLAGS) + (
        "(?i)" if ignore_case else ""
    )
    return Translation(flags + "".join(parts), for_java)


def _translate_backreference(tokens: list[Token], index: int, for_java: bool) -> str:
    names = group_names(tokens)
    target = re.sub(r"^(?:\(\?P=|\\[kg]?)|[<>{}')]", "", tokens[index].text)
    if re.fullmatch(r"-?\d+", target):
        group_numbers = [
            int(target)
            + (len(group_names(tokens[:index])) + 1 if target.startswith("-") else 0)
        ]
    elif for_java:
        group_numbers = [
            number for number, name in enumerate(names, 1) if name == target
        ]
    else:
        return f"(?P={target})"
    if not group_numbers or not 1 <= group_numbers[0] <= len(names):
        raise ValueError(f"{tokens[index].text} refers to no group")
    return "(?:{})".format("|".join(f"\\{number}" for number in group_numbers))


def _translate_character(text: str, may_ignore_case: bool) -> str:
    if may_ignore_case and text in "iI" + _TURKISH_I_CHARS:
        return _translate_char_class(f"[{text}]", may_ignore_case)
    # Java only matches the uppercase form of sharp s (U+00DF) when it is written as a range.
    return "[ß-ß]" if may_ignore_case and text == "ß" else escape_literal(text)


def _translate_char_class(char_class: str, may_ignore_case: bool) -> str:
    if not may_ignore_case:
        return char_class
    # U+FFFF is a noncharacter, so it can replace class members without matching any real text.
    masked_class = re.sub(rf"(?<!-)[{_TURKISH_I_CHARS}](?!-)", "\uffff", char_class)
    # Java repeats atomic groups iteratively but other groups recursively, which overflows the stack on long input.
    return f"(?>(?-i:(?=[{_TURKISH_I_CHARS}]){char_class})|(?-i:(?![{_TURKISH_I_CHARS}])){masked_class})"
