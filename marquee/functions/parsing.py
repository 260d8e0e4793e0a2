"""Parse raw crawler output. Every parser returns null for malformed input."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed exchange rate used to store euro amounts as dollars.
DOLLARS_PER_EURO = 1.13
# The charts' placeholder for a missing value, and the display name used when a name is unknown.
NO_VALUE = "-"
UNKNOWN = "Inconnu"
# Fallback image for a person without a portrait.
DEFAULT_PORTRAIT_URL = "https://img.example/none.png"

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_DURATION_PATTERN = r"\A(?=.)(?:([0-9]{1,4})hr)?(?:([0-9]{1,4})min)?\z"
_DATE_PATTERN = r"\A([A-Za-z]{3}) ([0-9]{1,2}), (?!0000)([0-9]{4})\z"
_COUNT_FILE_PATTERN = r"\A[ \t\r\n]*([0-9]{1,18})[ \t\r\n]*\z"


def _remove_substrings(text: Column, *substrings: str) -> Column:
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def has_no_value(text: Column) -> Column:
    """Return whether an optional chart cell is null or the missing-value placeholder."""
    return text.isNull() | (text == NO_VALUE)


def parse_whole(text: Column, kind: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as type ``kind``; null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, using the :func:`parse_whole` format plus an optional fractional part."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_count(text: Column) -> Column:
    """Parse an integer with optional thousands separators, e.g. ``'1,024'`` as 1024."""
    return parse_whole(_remove_substrings(text, ","))


def parse_rank(text: Column) -> Column:
    """Parse a chart rank. The missing-value placeholder means unranked and maps to 0."""
    return F.when(text == NO_VALUE, 0).otherwise(parse_whole(text))


def parse_percent(text: Column) -> Column:
    """Parse a percentage change, e.g. ``'+1,234.5%'`` as 1234.5."""
    return parse_decimal(F.rtrim(_remove_substrings(text, ","), F.lit("%")))


def parse_money(text: Column) -> Column:
    """Whole dollars from ``'$1,234'`` or ``'€100 (estimated)'``.

    Euros are converted in double arithmetic and truncated, so €100 gives 112. That is how
    the amounts already in the store were converted, and new ones must compare equal to them.
    """
    amount = parse_whole(
        _remove_substrings(F.substring_index(text, " ", 1), "$", "€", ","), "bigint"
    )
    converted = (amount * DOLLARS_PER_EURO).try_cast("bigint")
    return F.when(text.startswith("€"), converted).otherwise(amount)


def parse_rating(text: Column) -> Column:
    """Parse a film's rating. A missing rating maps to NaN, because null in the store means not enriched."""
    return F.when(text.isNull(), float("nan")).otherwise(parse_decimal(text))


def parse_running_time(text: Column) -> Column:
    """Parse ``'1 hr 45 min'``, ``'2 hr'`` or ``'45 min'`` into minutes."""
    stripped = _remove_substrings(text, " ")
    hours, minutes = (
        F.concat(F.lit("0"), F.regexp_extract(stripped, _DURATION_PATTERN, group)).cast(
            "int"
        )
        for group in (1, 2)
    )
    return F.when(stripped.rlike(_DURATION_PATTERN), hours * 60 + minutes)


def parse_release_date(text: Column) -> Column:
    """Parse a date such as ``'Jan 5, 2021'``, regardless of the session's date parser settings."""
    month_name, day, year = (
        F.regexp_extract(text, _DATE_PATTERN, group) for group in (1, 2, 3)
    )
    # Month names are ASCII, so avoid lower(), which costs every executor seconds to build Unicode case tables.
    month = F.find_in_set(
        F.translate(month_name, ascii_uppercase, ascii_lowercase),
        F.lit(",".join(MONTHS)),
    )
    return F.when(
        month > 0, F.concat_ws("-", year, month.cast("string"), day).try_cast("date")
    )


def parse_count_file(text: Column) -> Column:
    """Parse the document count from a backup's count file."""
    return F.regexp_extract(text, _COUNT_FILE_PATTERN, 1).try_cast("bigint")


def split_genres(text: Column) -> Column:
    """Split newline-separated genres. All spaces are removed, so ``'Film Noir'`` becomes ``'FilmNoir'``."""
    return F.array_remove(F.split(_remove_substrings(text, " "), "\n"), "")


def clean_name(text: Column) -> Column:
    """Trim the leading spaces and trailing newlines that the credits layout adds to a name."""
    return F.rtrim(F.ltrim(text), F.lit("\n"))


def clean_distributor(text: Column) -> Column:
    """Return the distributor name, replacing the missing-value placeholder with :data:`UNKNOWN`."""
    return F.when(text == NO_VALUE, UNKNOWN).otherwise(text)


def coalesce_unknown(col_name: str) -> Column:
    """Return the column ``col_name`` with nulls replaced by :data:`UNKNOWN`."""
    return F.coalesce(col_name, F.lit(UNKNOWN)).alias(col_name)


def image_url(link: Column) -> Column:
    """Convert a thumbnail link to the full-size image URL by dropping the sizing options after ``V1``."""
    return F.concat(F.substring_index(link, "V1", 1), F.lit("V1.png"))


def portrait_url(link: Column) -> Column:
    """Return :func:`image_url`, falling back to the default image for people without a portrait."""
    return F.coalesce(image_url(link), F.lit(DEFAULT_PORTRAIT_URL))
