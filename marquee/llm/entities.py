"""PII and secret detection in text using built-in Spark functions.

A *mention* is a single occurrence in a text, and its *value* is the normalised form:
``+1 (202) 555-0147`` and ``202.555.0147`` are two mentions of the same value.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.names import (
    FEMALE_NAMES,
    FEMALE_TITLES,
    NAME_CONTEXT_PHRASES,
    MALE_NAMES,
    MALE_TITLES,
    OTHER_TITLES,
    PARTICLES,
    STREET_TYPES,
)
from marquee.plans.keyed import lookup_join


@dataclass(frozen=True)
class IdentifierFormat:
    """Regex patterns for one kind of identifier."""

    pattern: str
    label: str = ""
    """Prefix that only indicates the mention's kind or country and is excluded from the value."""
    telltale: str = ""
    """Prefilter for formats that can start like any word. Matches part of every mention, from a rarer character."""


_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_KEY_PREFIX = r"(?:A[KS]IA|gh[opsru]_|[ps]k_(?:live|test)_|xox[abp]-)"
_SECRET_LABEL = r"""(?i:pass(?:word|wd)|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
# One- and two-digit E.164 country codes are listed explicitly; all others have three digits.
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_NORTH_AMERICAN_NUMBER = (
    r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
)
_INTERNATIONAL_NUMBER = (
    _COUNTRY_CODE + r"[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
)
_PAIRED_DIGITS_NUMBER = r"0[1-9](?:[ .]\d\d){4}"
_NATIONAL_NUMBER = r"0[1-9]\d{1,3}[ -]\d{3,4}[ -]\d{4}"

# Order matters: the first matching format takes precedence.
IDENTIFIER_FORMATS = {
    "secret": IdentifierFormat(
        _SECRET_LABEL + r"(?=[^\s\d]{0,64}\d)[\w+/!@#$%^&*=.~-]{7,}[\w=!]",
        label=_SECRET_LABEL,
        telltale=r"[=:] {0,3}[^\s\d]{0,65}+\d",
    ),
    "email": IdentifierFormat(
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,8}}\p{{L}}{{2,24}}",
        telltale=r"@[\p{L}\p{N}-]++\.",
    ),
    "access_key": IdentifierFormat(
        _KEY_PREFIX + "[A-Za-z0-9][A-Za-z0-9-]{14,}[A-Za-z0-9]",
        label=_KEY_PREFIX,
        telltale="(?:A[KS]IA|[_-])[A-Za-z0-9][A-Za-z0-9-]{15}",
    ),
    "iban": IdentifierFormat(
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d[A-Z0-9]{0,2})?"
    ),
    "card": IdentifierFormat(
        r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"
    ),
    "ssn": IdentifierFormat(r"\d{3}-\d\d-\d{4}"),
    "phone": IdentifierFormat(
        f"{_NORTH_AMERICAN_NUMBER}|{_INTERNATIONAL_NUMBER}|{_PAIRED_DIGITS_NUMBER}|{_NATIONAL_NUMBER}",
        label=f"{_COUNTRY_CODE}|1(?=[ .-])|0",
    ),
    "street": IdentifierFormat(
        rf"\d{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{'|'.join(STREET_TYPES)})"
    ),
    "ipv4": IdentifierFormat(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6": IdentifierFormat(
        rf"(?=[23Ff][0-9A-Fa-f]{{3}}:)(?:(?:{_HEXTET}:){{7}}|(?:{_HEXTET}:){{1,6}}:(?:{_HEXTET}:){{0,5}}){_HEXTET}",
        telltale=":[0-9A-Fa-f]{0,4}:",
    ),
}
NAME_KINDS = FEMALE_NAME, MALE_NAME, SURNAME = "female_name", "male_name", "surname"
# Kinds normalised by stripping separators, and kinds normalised by lowercasing.
KINDS_WITH_SEPARATORS = ("iban", "card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", *NAME_KINDS)
SEPARATOR = "[^A-Z0-9]"


def _any_of(patterns) -> str:
    return f"(?:{'|'.join(patterns)})"


_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_CAPITALISED_WORD = rf"(?<!\p{{L}})(?:{_NAME_WORD}|\p{{Lu}}{{2,}}+)(?!\p{{L}})"
# Optional initials, then particles, between a given name and the next name word.
_NAME_CONNECTOR = rf" (?:\p{{Lu}}\. ){{0,2}}(?:{_any_of(PARTICLES)} ){{0,2}}"
_CAPITALISED_PAIR = _CAPITALISED_WORD + _NAME_CONNECTOR + _CAPITALISED_WORD
_GIVEN_NAMES = FEMALE_NAMES + MALE_NAMES
_TITLE = _any_of(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES) + r"\.? "
_TITLED_NAME = (
    rf"(?<!\p{{L}})(?:{_TITLE}){{1,3}}{_NAME_WORD}(?:{_NAME_CONNECTOR}{_NAME_WORD})?"
)
_FULL_NAMES = [
    rf"(?:{_any_of(map(str.capitalize, _GIVEN_NAMES))}{_NAME_CONNECTOR}){{1,3}}{_NAME_WORD}",
    rf"{_any_of(map(str.upper, _GIVEN_NAMES))}{_NAME_CONNECTOR}\p{{Lu}}{{2,}}+",
    rf"(?<=(?iu:{_any_of(NAME_CONTEXT_PHRASES)})\s){_NAME_WORD}{_NAME_CONNECTOR}{_NAME_WORD}",
]
_PERSON = f"{_TITLED_NAME}|(?={_CAPITALISED_PAIR}){_any_of(_FULL_NAMES)}"
_IDENTIFIER = (
    _any_of(fmt.pattern for fmt in IDENTIFIER_FORMATS.values()) + "(?![A-Za-z0-9])"
)
_WORD_START = "(?<![A-Za-z0-9])"
# Possible first characters of a prefilter pattern, person name or other format. Rejects most positions cheaply.
_FIRST_CHAR_LOOKAHEAD = rf"(?=[^a-z ])(?=[-0-9+(=:@_\p{{Lu}}{''.join(title[0] for title in FEMALE_TITLES + MALE_TITLES)}])"


def may_contain_entities(text: Column) -> Column:
    """Return a cheap prefilter that is true for any text with a mention or two consecutive capitalised words."""
    prefilter_patterns = [
        fmt.telltale for fmt in IDENTIFIER_FORMATS.values() if fmt.telltale
    ]
    full_patterns = [
        fmt.pattern for fmt in IDENTIFIER_FORMATS.values() if not fmt.telltale
    ]
    pattern = _FIRST_CHAR_LOOKAHEAD + _any_of(
        [
            *prefilter_patterns,
            _WORD_START + _any_of([*full_patterns, _TITLED_NAME, _CAPITALISED_PAIR]),
        ]
    )
    return F.coalesce(text.rlike(pattern), F.lit(False))


def with_candidates(df: DataFrame, text: Column) -> DataFrame:
    """Add the ``candidates`` in ``text``, as structs of ``mention`` and ``kind``, and the ``gaps`` around them.

    ``kind`` is null for numbers that fail their checksum and for capitalised words. :func:`extract_name_words`
    determines which words are names from two more added columns: ``people`` (person names detected in the text)
    and ``pairs`` (consecutive capitalised words). Person names are detected by a title, a common given name
    or a preceding context phrase.
    """
    person_names = F.regexp_extract_all(
        text, F.lit(f"{_FIRST_CHAR_LOOKAHEAD}(?:{_PERSON})"), 0
    )
    annotated_df = df.withColumns(
        {
            "people": F.concat_ws("\n", F.array_distinct(person_names)),
            "pairs": _pairs(text),
        }
    )
    pattern = F.when(
        (F.col("people") == "") & (F.size("pairs") == 0), _WORD_START + _IDENTIFIER
    ).otherwise(f"{_WORD_START}(?:{_IDENTIFIER}|{_CAPITALISED_WORD})")
    candidates = F.transform(
        F.regexp_extract_all(text, pattern, 0),
        lambda mention: F.struct(
            mention.alias("mention"), _classify_mention(mention).alias("kind")
        ),
    )
    return annotated_df.withColumns(
        {"candidates": candidates, "gaps": F.split(text, pattern)}
    )


def extract_name_words(texts: DataFrame, key: str) -> DataFrame:
    """Return each lowercase name ``word`` and its ``kind`` per text, given the output of :func:`with_candidates`.

    A returned word counts as a name throughout its text, and a full name detected in any text is recognised
    in all texts. Each word has one ``kind`` across the corpus, taken from the given-name lists or, failing
    that, a majority vote of the titles that precede it.
    """

    def extract_words(person_names: Column, pattern: str) -> DataFrame:
        matches = texts.select(
            key,
            F.explode(F.regexp_extract_all(person_names, F.lit(pattern), 1)).alias(
                "word"
            ),
        )
        return matches.withColumn("word", F.lower("word"))

    def get_title_votes(titles: list[str], vote: int) -> DataFrame:
        given_names = extract_words(
            F.col("people"), rf"{_any_of(titles)}\.? (?:{_TITLE})*+({_NAME_WORD}) "
        )
        return given_names.select("word", F.lit(vote).alias("vote"))

    names_without_titles = F.regexp_replace("people", f"(?m)^(?:{_TITLE})+", "")
    known_pairs = texts.select(
        F.explode(_pairs(names_without_titles)).alias("pair")
    ).distinct()
    matched_pairs = lookup_join(
        texts.select(key, F.explode("pairs").alias("pair")),
        known_pairs,
        ["pair"],
        "left_semi",
    )
    names = extract_words(names_without_titles, f"({_CAPITALISED_WORD})").union(
        matched_pairs.select(key, F.explode(F.split("pair", " ")))
    )
    vote_totals = (
        get_title_votes(FEMALE_TITLES, 1)
        .union(get_title_votes(MALE_TITLES, -1))
        .groupBy("word")
        .agg(F.sum("vote").alias("lead"))
    )
    kind = (
        F.when(F.col("word").isin(FEMALE_NAMES), FEMALE_NAME)
        .when(F.col("word").isin(MALE_NAMES) | (F.col("lead") < 0), MALE_NAME)
        .when(F.col("lead") > 0, FEMALE_NAME)
        .otherwise(SURNAME)
    )
    return lookup_join(names.distinct(), vote_totals, ["word"], "left").select(
        key, "word", kind.alias("kind")
    )


def with_values(mentions: DataFrame) -> DataFrame:
    """Split each ``mention`` into ``label`` and ``body`` by ``kind``, and add the normalised body as ``value``."""
    kind = F.col("kind")
    labels = [
        F.when(kind == name, F.regexp_extract("mention", f"^(?:{fmt.label})", 0))
        for name, fmt in IDENTIFIER_FORMATS.items()
        if fmt.label
    ]
    value = (
        F.when(
            kind.isin(*KINDS_WITH_SEPARATORS), F.regexp_replace("body", SEPARATOR, "")
        )
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), F.lower("body"))
        .otherwise(F.col("body"))
    )
    return (
        mentions.withColumn("label", F.coalesce(*labels, F.lit("")))
        .withColumn("body", F.substr("mention", F.length("label") + 1))
        .withColumn("value", value)
    )


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted_digits = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        F.aggregate(
            weighted_digits,
            F.lit(0),
            lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Return the mod-97 checksum of an IBAN without separators, which is 1 if its check digits are valid."""
    rearranged = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    numbers = F.transform(
        F.split(rearranged, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _pairs(text: Column) -> Column:
    """Extract distinct pairs of consecutive capitalised words, lowercased and without initials or particles."""
    matches = F.regexp_extract_all(
        text, F.lit(rf"(?=\p{{Lu}})(?=({_CAPITALISED_PAIR}))"), 1
    )
    return F.array_distinct(
        F.transform(matches, lambda pair: F.lower(F.regexp_replace(pair, " .* ", " ")))
    )


def _classify_mention(mention: Column) -> Column:
    stripped = F.regexp_replace(mention, SEPARATOR, "")
    checksum_checks = {
        "card": luhn_remainder(stripped) == 0,
        "iban": iban_remainder(stripped) == 1,
    }
    kind_exprs = [
        F.when(
            mention.rlike(f"^(?:{fmt.pattern})$"),
            F.when(checksum_checks.get(name, F.lit(True)), name),
        )
        for name, fmt in IDENTIFIER_FORMATS.items()
    ]
    return F.when(~mention.rlike(f"^{_NAME_WORD}$"), F.coalesce(*kind_exprs))
