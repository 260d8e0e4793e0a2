"""Date and time helpers for ISO chart weeks and reporting periods.

A period is either a single year from :data:`FIRST_YEAR` onwards, or :data:`ALL_TIME`.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_whole

ALL_TIME = 0
# Chart data starts in 2007; from 2009 onwards, rankings subtract the previous year's revenue.
FIRST_YEAR = 2007
FIRST_CORRECTED_YEAR = 2009

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS_PER_SECOND = 1_000_000


def normalize_period(period: int | str) -> int:
    """Validate and normalize a period parameter. Years before :data:`FIRST_YEAR` map to :data:`ALL_TIME`."""
    if (
        not re.fullmatch(r" *[+-]?[0-9]+ *", str(period))
        or not -(2**31) <= int(period) < 2**31
    ):
        raise ValueError(f"a period is a year, or 0 for all time, not {period!r}")
    return int(period) if int(period) >= FIRST_YEAR else ALL_TIME


def parse_period(text: Column) -> Column:
    """Parse user input like :func:`normalize_period`. Null means all time; malformed input returns null."""
    year = parse_whole(text)
    return F.when(text.isNull() | (year < FIRST_YEAR), ALL_TIME).otherwise(year)


def in_period(period: int) -> Column:
    """Return whether a row's ``year`` is in the period. Enables partition pruning on ``year``."""
    return F.col("year") > 0 if period == ALL_TIME else F.col("year") == period


def periods_for_year(year: Column) -> Column:
    """Return the array of periods that include ``year``, or null if there are none."""
    return F.when(year >= FIRST_YEAR, F.array(F.lit(ALL_TIME), year)).when(
        year > 0, F.array(F.lit(ALL_TIME))
    )


def chart_week() -> Column:
    """Return a ``(year, week)`` struct that sorts by year, then week."""
    return F.struct("year", "week")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing a date or ``TIMESTAMP_NTZ``."""
    return F.trunc(timestamp.cast("date"), "week")


def iso_year(date: Column) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def iso_week_start(year: Column, week: Column) -> Column:
    """Return the Monday of an ISO week, or null if the year has no such week."""
    monday = F.date_add(
        week_start(F.make_date(year, F.lit(1), F.lit(4))), (week - 1) * 7
    )
    in_range = year.between(1, 9999) & week.between(1, 53)
    return F.when(in_range, F.when(iso_year(monday) == year, monday))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch, regardless of the session time zone."""
    return (
        (timestamp - F.expr(_EPOCH)).cast("decimal(19, 6)") * _MICROS_PER_SECOND
    ).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``; the inverse of :func:`epoch_micros`."""
    return F.expr(_EPOCH) + F.make_dt_interval(
        secs=micros.cast("decimal(19, 0)") / _MICROS_PER_SECOND
    )


def to_event_time(timestamp: Column) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as UTC and convert it to the ``TIMESTAMP`` type that watermarks require."""
    return F.timestamp_micros(epoch_micros(timestamp))
