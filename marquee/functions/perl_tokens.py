"""Tokenise Perl-style regular expressions, normalizing equivalent syntax to a canonical form.

Comments and ``(?x)`` whitespace are dropped, escaped characters are decoded, and character classes are
expanded to a syntax shared by Java and Python's ``regex`` package. As with Perl's ``/a`` modifier, the
shorthands ``\\w``, ``\\d`` and ``\\s`` and the POSIX classes are ASCII-only, regardless of the pattern's flags.
"""

import re
import sys
import unicodedata
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ESCAPE = r"\\Q.*?(?:\\E|\Z)|\\[pPxo]\{[^}]*\}|\\N\{(?![\d\ ,]*\})[^}]*\}|\\[pP]\w|\\x[0-9A-Fa-f]{0,2}|\\[0-7]{1,3}|\\c.|\\."
_POSIX_CLASS = r"\[:\^?\w+:\]|\[=\w+=\]|\[\.\w+\.\]"
_TOKEN = re.compile(
    rf"""(?P<comment>\(\?\#[^)]*\))
       | (?P<bracket>\[\^?+\]?+(?:{_POSIX_CLASS}|{_ESCAPE}|[^\]])*+\])
       | \(\?(?:P?<|')(?P<named>[A-Za-z_]\w*)[>'] | (?P<group>\((?![?*]))
       | (?P<reference>\(\?P=\w+\)|\\k[<{{']\w+[>}}']|\\g\{{-?\w+\}}|\\g-?\d+|\\[1-9]\d*)
       | (?P<count>[*+?]|\{{\ *(?:\d+\ *(?:,\ *\d*)?|,\ *\d+)\ *\}})
       | (?P<call>\(\?(?:R|[+-]?\d+|(?:&|P>)\w+)\)) | (?P<condition>\(\?(?:\([\w<>'&]+\)|(?=\([?*])))
       | (?P<reset>\(\?\|) | (?P<verb>\(\*[A-Z]+\)) | (?P<look>\(\?<?[=!]) | (?P<plain>\(\?>)
       | (?P<flags>\(\?(?:\^[alupimnsx]*|[adlupimnsx]*(?:-[pimnsx]*)?)[:)]) | \(\*(?P<worded>[a-z_]+):
       | (?P<close>\)) | (?P<bar>\|) | (?P<sign>[.^$]|\\[AGKRXZz]|\\[bB](?!\{{))
       | (?P<escape>{_ESCAPE}) | (?P<character>[^(\[\\])
    """,
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_OCTAL = re.compile(r"(?P<escape>\\[0-7]{1,3})")
_EXTENDED_MODE_IGNORED = re.compile(
    r"(?P<comment>[\t-\r \x85\u200e\u200f\u2028\u2029]|#.*)"
)
_CHAR_CLASS_MEMBER = re.compile(rf"{_POSIX_CLASS}|{_ESCAPE}|.", re.DOTALL | re.ASCII)
# Token kinds that open a group, which a ``close`` token ends.
GROUP_OPENING_KINDS = ("named", "group", "plain", "look", "condition", "reset")

# Character ranges for each POSIX class.
_POSIX_CLASSES = {
    "alnum": "0-9A-Za-z",
    "alpha": "A-Za-z",
    "ascii": r"\x00-\x7f",
    "blank": r"\t\x20",
    "cntrl": r"\x00-\x1f\x7f",
    "digit": "0-9",
    "graph": "!-~",
    "lower": "a-z",
    "print": r"\x20-~",
    "punct": r"!-/:-@\[-`{-~",
    "space": r"\t-\r\x20",
    "upper": "A-Z",
    "word": "0-9A-Z_a-z",
    "xdigit": "0-9A-Fa-f",
}
# Character ranges for each shorthand class escape. The uppercase letter negates the class.
_SHORTHAND_CLASSES = {
    "d": _POSIX_CLASSES["digit"],
    "h": r"\t\p{Zs}",
    "s": _POSIX_CLASSES["space"],
    "v": r"\n-\r\x85\u2028\u2029",
    "w": _POSIX_CLASSES["word"],
}
_CONTROL_ESCAPES = {
    "a": "\a",
    "b": "\b",
    "e": "\x1b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
}
# Perl's alphabetic assertions, such as ``(*pla:``, mapped to their symbolic equivalents.
_ALPHABETIC_ASSERTIONS = {
    "atomic": "(?>",
    **dict.fromkeys(("pla", "positive_lookahead"), "(?="),
    **dict.fromkeys(("nla", "negative_lookahead"), "(?!"),
    **dict.fromkeys(("plb", "positive_lookbehind"), "(?<="),
    **dict.fromkeys(("nlb", "negative_lookbehind"), "(?<!"),
}
# Perl's maximum quantifier bounds, in general and inside a lookbehind.
_MOST_REPEATS, _MOST_BEHIND = 65_534, 255


class Token(NamedTuple):
    """A regex token. ``text`` is the unescaped value for a ``character`` and the group name for ``named``."""

    kind: str
    text: str


def tokenise(pattern: str) -> list[Token]:
    """Split ``pattern`` into tokens. Raises ``ValueError`` if it is malformed or has unbalanced groups."""
    tokens, scopes, pos = [], [frozenset()], 0
    while pos < len(pattern):
        modes = scopes[-1]
        token_match = (
            "x" in modes
            and _EXTENDED_MODE_IGNORED.match(pattern, pos)
            or _TOKEN.match(pattern, pos)
        )
        if (
            not token_match
            or token_match[0] == ")"
            and len(scopes) == 1
            or pattern.startswith((r"\b{", r"\B{"), pos)
        ):
            raise ValueError(f"{pattern!r} is malformed at offset {pos}")
        if re.match(r"\\[1-7]\d", token_match[0]) and int(token_match[0][1:]) > len(
            group_names(tokens)
        ):
            token_match = _OCTAL.match(pattern, pos)
        pos = token_match.end()
        new_tokens = _match_to_tokens(
            token_match, tokens[-1].kind if tokens else "bar", modes
        )
        if token_match.lastgroup == "flags":
            modes = _apply_flags(modes, token_match[0][2:-1])
        if new_tokens and new_tokens[0].kind == "look":
            scopes.append(
                modes | {"behind"} if "<" in new_tokens[0].text else modes - {"behind"}
            )
        elif new_tokens and new_tokens[0].kind in GROUP_OPENING_KINDS:
            scopes.append(modes)
        elif token_match.lastgroup == "close":
            scopes.pop()
        else:
            scopes[-1] = modes
        tokens += new_tokens
    if len(scopes) > 1:
        raise ValueError(f"{pattern!r} leaves a group open")
    return tokens


def group_names(tokens: list[Token]) -> list[str | None]:
    """Return the name of each capturing group, or ``None`` for unnamed groups."""
    return [
        text if kind == "named" else None
        for kind, text in tokens
        if kind in ("named", "group")
    ]


def escape_literal(character: str) -> str:
    """Escape ``character`` so that both engines match it literally, inside or outside a character class."""
    return (
        rf"\x{ord(character):02x}"
        if character.isascii() and not character.isalnum()
        else character
    )


def _match_to_tokens(
    token_match: re.Match, prev_kind: str, modes: frozenset[str]
) -> list[Token]:
    kind = token_match.lastgroup
    text = token_match[token_match.lastgroup]
    match kind:
        case "comment":
            return []
        case "escape":
            return [Token("class", r"[^\n]")] if text == r"\N" else _parse_escape(text)
        case "bracket":
            return [Token(kind, _parse_char_class(text, spaced="xx" in modes))]
        case "count":
            return _parse_quantifier(text, prev_kind, "behind" in modes)
        case "flags":
            return [_build_flags_token(text)]
        case "group" if "n" in modes:
            return [Token("plain", "(?:")]
        case "worded":
            if text not in _ALPHABETIC_ASSERTIONS:
                raise ValueError(f"no group opens with (*{text}:")
            return _match_to_tokens(
                _TOKEN.match(_ALPHABETIC_ASSERTIONS[text]), prev_kind, modes
            )
    return [Token(kind, text)]


def _parse_flags(flags: str) -> tuple[set[str], set[str]]:
    """Parse inline flags into the sets of enabled and disabled flags."""
    enabled, _, disabled = map(set, flags.partition("-"))
    return enabled - disabled, set("imnsx") - enabled if "^" in enabled else disabled


def _apply_flags(modes: frozenset[str], flags: str) -> frozenset[str]:
    enabled, disabled = _parse_flags(flags)
    if "x" in enabled | disabled:
        modes = (
            modes | {"xx"}
            if "x" in enabled and flags.count("x") > 1
            else modes - {"xx"}
        )
    return modes - disabled | enabled


def _build_flags_token(text: str) -> Token:
    """Build an inline flags token, keeping only the flags that affect matching (``i``, ``m`` and ``s``)."""
    enabled, disabled = (
        "".join(sorted(flags & set("ims"))) for flags in _parse_flags(text[2:-1])
    )
    prefix = f"(?{enabled}-{disabled}".rstrip("-")
    return (
        Token("plain", f"{prefix}:")
        if text.endswith(":")
        else Token("flags", f"{prefix})" if enabled or disabled else "")
    )


def _parse_quantifier(text: str, prev_kind: str, in_lookbehind: bool) -> list[Token]:
    """Parse a quantifier into a ``{min,max}`` ``count`` token, or a lazy or possessive modifier into ``manner``.

    Braces with nothing to repeat are treated as literal text.
    """
    if prev_kind == "count" and text in "+?":
        return [Token("manner", text)]
    at_branch_start = prev_kind in (*GROUP_OPENING_KINDS, "bar", "flags")
    if at_branch_start and text.startswith("{"):
        return [Token("character", character) for character in text]
    if at_branch_start or prev_kind in ("count", "manner", "never"):
        raise ValueError(f"{text} has nothing to repeat")
    bounds = (
        {"*": ",", "+": "1,", "?": ",1"}
        .get(text, text[1:-1])
        .replace(" ", "")
        .split(",")
    )
    lower, upper = int(bounds[0] or 0), bounds[-1]
    if (
        in_lookbehind
        and not upper
        or max(lower, int(upper or 0))
        > (_MOST_BEHIND if in_lookbehind else _MOST_REPEATS)
    ):
        raise ValueError(f"{text} allows too many repetitions")
    if upper and lower > int(upper):
        return [Token("never", "(?!)")]
    return [Token("count", f"{{{lower},{upper}}}")]


def _parse_escape(escape: str) -> list[Token]:
    letter, rest = escape[1], escape[2:].strip("{} ")
    if letter in "QE":
        return [
            Token("character", character)
            for character in escape[2:].removesuffix(r"\E")
        ]
    if letter.isascii() and letter.lower() in _SHORTHAND_CLASSES:
        return [
            Token(
                "class",
                f"[{'^' * letter.isupper()}{_SHORTHAND_CLASSES[letter.lower()]}]",
            )
        ]
    if letter in "pP" and rest:
        return [
            _build_property_token(
                rest.lstrip("^ "), (letter == "P") != rest.startswith("^")
            )
        ]
    if letter in "01234567":
        codepoint = int(escape[1:], 8)
    elif letter == "x" or letter == "o" and rest:
        codepoint = int(rest or "0", 16 if letter == "x" else 8)
    elif letter == "N" and rest:
        codepoint = (
            int(rest[2:], 16) if rest.startswith("U+") else _lookup_codepoint(rest)
        )
    elif re.fullmatch(r"\\c[ -z|}~]", escape):
        codepoint = ord(escape[2].upper()) ^ 64
    elif letter in "CNPcop":
        raise ValueError(f"{escape} is no whole escape")
    else:
        codepoint = ord(_CONTROL_ESCAPES.get(letter, letter))
    if codepoint > sys.maxunicode or 0xD800 <= codepoint <= 0xDFFF:
        raise ValueError(f"{escape} is no character")
    return [Token("character", chr(codepoint))]


def _lookup_codepoint(name: str) -> int:
    try:
        (character,) = unicodedata.lookup(name)
    except KeyError:
        raise ValueError(f"no character is named {name}") from None
    return ord(character)


def _build_property_token(name: str, is_negated: bool) -> Token:
    if not re.fullmatch(r"[A-Za-z][\w &=:./-]*", name):
        raise ValueError(f"{name} is no name of a property")
    if name.startswith("Posix"):
        return _build_posix_class_token(name.removeprefix("Posix").lower(), is_negated)
    return Token(
        "property",
        rf"\{'P' if is_negated else 'p'}{{{'LC' if name == 'L&' else name}}}",
    )


def _build_posix_class_token(name: str, is_negated: bool) -> Token:
    if name not in _POSIX_CLASSES:
        raise ValueError(f"{name} is no POSIX class")
    return Token("class", f"[{'^' * is_negated}{_POSIX_CLASSES[name]}]")


def _parse_char_class(text: str, spaced: bool) -> str:
    prefix, tokens = "[^" if text.startswith("[^") else "[", []
    for item in _CHAR_CLASS_MEMBER.findall(text[len(prefix) : -1]):
        if item.startswith("\\"):
            tokens += _parse_escape(item)
        elif len(item) > 1:
            tokens.append(_build_posix_class_token(item.strip("[:^]"), "^" in item))
        elif not (spaced and item in " \t"):
            tokens.append(Token("dash" if item == "-" else "character", item))
    members, pos = [], 0
    while pos < len(tokens):
        kinds = [kind for kind, _ in tokens[pos : pos + 3]]
        is_range = (
            len(kinds) == 3
            and kinds[1] == "dash"
            and set(kinds) <= {"character", "dash"}
        )
        bounds = tokens[pos : pos + 3 : 2] if is_range else [tokens[pos]]
        members.append(
            "-".join(
                escape_literal(bound.text) if len(bound.text) == 1 else bound.text
                for bound in bounds
            )
        )
        pos += 3 if is_range else 1
    return f"{prefix}{''.join(members)}]"
