"""Format amounts, durations and percentages for display on the pages. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_money(amount: Column) -> Column:
    """Format an amount as dollars, e.g. 1234 as ``'$1,234.00'``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_duration(minutes: Column) -> Column:
    """Format a duration, e.g. 105 as ``'1 h 45 mins'``. Negative durations return null."""
    return F.when(
        minutes >= 0,
        F.format_string("%d h %d mins", F.floor(minutes / 60), minutes % 60),
    )


def share_pct(part: Column, total: Column) -> Column:
    """Return ``part`` as an integer percentage of ``total``, or null if ``total`` is 0.

    The result is computed in double precision and truncated to match the published pages: 29 of 100 gives 28.
    """
    return (F.try_divide(part.cast("double"), total.cast("double")) * 100).try_cast(
        "bigint"
    )


def format_genres(genres: Column) -> Column:
    """Join an array of genres into a comma-separated string."""
    return F.array_join(genres, ", ")


def format_week(week: Column, year: Column) -> Column:
    """Build a chart week's axis label, e.g. ``'41 - 2022'``, from week and year strings."""
    return F.concat(week, F.lit(" - "), year)


def format_rating(rating: Column) -> Column:
    """Return a stored rating for display, replacing the NaN sentinel for unrated films with null."""
    return F.when(~F.isnan(rating), rating)
