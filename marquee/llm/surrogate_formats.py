"""Column expressions that derive surrogate values from a secret and format them to match the original."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.entities import (
    CASE_INSENSITIVE_KINDS,
    FEMALE_NAME,
    MALE_NAME,
    KINDS_WITH_SEPARATORS,
    SEPARATOR,
    SURNAME,
    iban_remainder,
    luhn_remainder,
)
from marquee.llm.names import FEMALE_SURNAME_SUFFIX, SCRIPTS, Script

# A format can run out of values (there are only 26 one-letter mailboxes), so it is widened after this many attempts.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6


def with_candidate_surrogate(values: DataFrame, secret: str, attempt: int) -> DataFrame:
    """Return ``kind``, ``value`` and a ``surrogate`` determined only by those columns, ``secret`` and ``attempt``."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    pad_length = max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
    randomised = _randomise_characters(F.concat(value, F.lit("0" * pad_length)), seed)
    suffix = F.substr(randomised, F.lit(2))
    n_parts = 1 + attempt // 2
    exprs_by_kind = {
        FEMALE_NAME: _dispatch_by_script(
            value, lambda script: _generate_given_name(script.female, seed, n_parts)
        ),
        MALE_NAME: _dispatch_by_script(
            value, lambda script: _generate_given_name(script.male, seed, n_parts)
        ),
        SURNAME: _dispatch_by_script(
            value, lambda script: _generate_surname(script, value, seed, 1 + n_parts)
        ),
        "email": _generate_email(
            F.concat(F.lit("a" * pad_length), value), seed, secret
        ),
        "phone": F.concat(_seeded_choice("23456789", seed, "first"), suffix),
        "street": _generate_street_address(value, seed, 1 + n_parts),
        "ssn": F.concat(_seeded_choice("12345", seed, "first"), suffix),
        "card": _with_luhn_check_digit(F.concat(F.left(value, F.lit(1)), suffix)),
        "iban": _build_iban(F.left(value, F.lit(2)), F.substr(randomised, F.lit(5))),
        "ipv4": _generate_ipv4(value, seed, keep_widths=not pad_length),
        "ipv6": F.concat(
            F.left(value, F.lit(1)),
            F.substr(_randomise_characters(value, seed), F.lit(2)),
        ),
    }
    surrogate = F.coalesce(
        *(F.when(kind == name, expr) for name, expr in exprs_by_kind.items()),
        randomised,
    )
    seeded = values.select(
        "kind",
        "value",
        _keyed_hash(secret, kind, F.lit(str(attempt)), value).alias("seed"),
    )
    return seeded.select("kind", "value", surrogate.alias("surrogate"))


def match_mention_format(surrogate: Column, body: Column, kind: Column) -> Column:
    """Format ``surrogate`` to match the separators or letter case of the mention's ``body``."""

    def count_non_separators(prefix_length: Column) -> Column:
        return F.length(F.regexp_replace(F.left(body, prefix_length), SEPARATOR, ""))

    def replace_non_separator(character: Column, position: Column) -> Column:
        replacement = F.substr(surrogate, count_non_separators(position + 1), F.lit(1))
        return F.when(character.rlike(SEPARATOR), character).otherwise(replacement)

    with_separators = F.concat_ws(
        "",
        F.transform(F.split(body, ""), replace_non_separator),
        F.substr(surrogate, count_non_separators(F.length(body)) + 1),
    )
    capitalised = F.concat_ws(
        "-", F.transform(F.split(surrogate, "-"), lambda part: F.initcap(part))
    )
    return (
        F.when(kind.isin(*KINDS_WITH_SEPARATORS), with_separators)
        .when(~kind.isin(*CASE_INSENSITIVE_KINDS), surrogate)
        .when(~body.rlike(r"\p{Ll}"), F.upper(surrogate))
        .when(body.rlike(r"^\p{Lu}"), capitalised)
        .otherwise(surrogate)
    )


def _keyed_hash(secret: str, *parts: Column) -> Column:
    """Compute a nested, keyed SHA-256 hash, so a dictionary attack on the original value requires the secret."""
    inner = F.sha2(F.concat_ws("\0", F.lit(secret), *parts), 256)
    return F.sha2(F.concat(F.lit(secret), inner), 256)


def _seeded_index(
    seed: Column, salt: Column | str | int, n_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(n_choices)).cast("int")


def _seeded_choice(choices: Sequence[str], seed: Column, salt: str | int) -> Column:
    return F.split(F.lit(" ".join(choices)), " ")[
        _seeded_index(seed, salt, len(choices))
    ]


def _randomise_characters(value: Column, seed: Column) -> Column:
    """Randomise digits and letters, preserving character class, case and script. Hex values remain valid hex."""

    def randomise(n_letters: int) -> Column:
        def replace_character(character: Column, position: Column) -> Column:
            alphabet = (
                F.when(character.rlike(r"\p{N}"), digits)
                .when(character.rlike(r"\p{Lu}"), ascii_uppercase[:n_letters])
                .when(character.rlike(r"\p{L}"), ascii_lowercase[:n_letters])
                .otherwise(character)
            )
            for script in SCRIPTS[1:]:
                in_script = character.rlike(rf"[\p{{Ll}}&&\p{{Is{script.name}}}]")
                alphabet = F.when(
                    in_script, script.consonants + script.vowels
                ).otherwise(alphabet)
            return F.substr(
                alphabet,
                _seeded_index(seed, position, F.length(alphabet)) + 1,
                F.lit(1),
            )

        return F.concat_ws("", F.transform(F.split(value, ""), replace_character))

    return F.when(value.rlike("^[0-9A-Fa-f:-]+$"), randomise(6)).otherwise(
        randomise(26)
    )


def _dispatch_by_script(value: Column, generate: Callable[[Script], Column]) -> Column:
    """Apply ``generate`` to the Unicode script of ``value``, falling back to the first script if it is unknown."""
    default_script, *other_scripts = SCRIPTS
    branches = (
        F.when(value.rlike(rf"^\p{{Is{script.name}}}"), generate(script))
        for script in other_scripts
    )
    return F.coalesce(*branches, generate(default_script))


def _generate_given_name(names: list[str], seed: Column, n_parts: int) -> Column:
    return F.concat_ws(
        "-", *(_seeded_choice(names, seed, part) for part in range(n_parts))
    )


def _generate_surname(
    script: Script, value: Column, seed: Column, n_syllables: int
) -> Column:
    alphabets = [script.consonants, script.vowels] * n_syllables
    letters = (
        _seeded_choice(alphabet, seed, position)
        for position, alphabet in enumerate(alphabets)
    )
    suffix = F.when(
        value.rlike(FEMALE_SURNAME_SUFFIX), script.female_surname_ending
    ).otherwise(script.surname_ending)
    return F.concat(*letters, suffix)


def _generate_street_address(address: Column, seed: Column, n_syllables: int) -> Column:
    trailing_digits = _randomise_characters(
        F.substr(F.substring_index(address, " ", 1), F.lit(2)), seed
    )
    house_number = F.concat(_seeded_choice(digits[1:], seed, "first"), trailing_digits)
    street_name = F.initcap(_generate_surname(SCRIPTS[0], address, seed, n_syllables))
    return F.concat_ws(
        " ", house_number, street_name, F.substring_index(address, " ", -1)
    )


def _generate_email(address: Column, seed: Column, secret: str) -> Column:
    """Generate a surrogate email address, mapping each domain consistently and preserving the top-level domain."""
    mailbox, host, tld = (
        F.regexp_extract(address, r"^(.*@)(.*)(\..*)$", group) for group in (1, 2, 3)
    )
    return F.concat(
        _randomise_characters(mailbox, seed),
        _randomise_characters(host, _keyed_hash(secret, host)),
        tld,
    )


def _with_luhn_check_digit(number: Column) -> Column:
    payload = F.left(number, F.length(number) - 1)
    return F.concat(
        payload,
        F.pmod(-luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10)).cast(
            "string"
        ),
    )


def _build_iban(country: Column, account: Column) -> Column:
    return F.format_string(
        "%s%02d%s",
        country,
        98 - iban_remainder(F.concat(country, F.lit("00"), account)),
        account,
    )


def _generate_ipv4(address: Column, seed: Column, keep_widths: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        if not keep_widths:
            return _seeded_index(seed, position, 256).cast("string")
        low, high = (
            F.element_at(F.lit(bounds), F.length(octet))
            for bounds in ([1, 10, 100], [10, 100, 255])
        )
        return (low + _seeded_index(seed, position, high - low)).cast("string")

    return F.concat_ws(".", F.transform(F.split(address, r"\."), replace_octet))
