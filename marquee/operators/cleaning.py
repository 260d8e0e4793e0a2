"""Parse raw items from both crawlers into typed columns, rejecting those with unparseable fields."""

import operator
from collections.abc import Callable
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import parsing
from marquee.functions.formatting import format_week
from marquee.plans.keyed import with_pushdown_barrier


class CleaningResult(NamedTuple):
    """The input split into valid and rejected rows. Each row appears in exactly one of the two."""

    valid: DataFrame
    rejected: DataFrame


def clean_chart_items(items: DataFrame) -> CleaningResult:
    """Parse and validate raw chart items. Non-chart columns, such as ids, pass through.

    Rejected items keep their raw values and gain a ``problems`` array with the ``field``,
    ``raw_value`` and ``reason`` of each parse failure.
    """
    return _get_chart_cleaner().apply(items)


def clean_release_items(items: DataFrame) -> CleaningResult:
    """Parse raw release items as in :func:`clean_chart_items`, and normalize their director and casts."""
    return _get_release_cleaner().apply(items)


def clean_people(items: DataFrame) -> DataFrame:
    """Normalize only the director and cast columns of raw release items. No rows are rejected.

    Full cast entries with a null name are header rows of the credits table and are dropped.
    """
    return items.withColumns(_build_cleaned_people_columns())


class _FieldSpec(NamedTuple):
    """A field's parser, and an optional predicate for raw values that are allowed to parse to null."""

    parse: Callable[[Column], Column]
    is_left_out: Callable[[Column], Column] | None = None


class _FeedCleaner:
    """Cleaning expressions for one feed. ``fields`` are validated; ``tidied`` columns are only normalized.

    Building the expressions takes hundreds of JVM calls, so a stream reuses them across micro-batches.
    """

    def __init__(self, fields: dict[str, _FieldSpec], tidied: dict[str, Column]):
        parsed_columns = []
        failure_conditions = []
        problems = []
        self._columns = dict(tidied)
        for name, spec in fields.items():
            raw, typed = F.col(name), F.col(f"_typed.{name}")
            is_invalid = (
                typed.isNull() & ~spec.is_left_out(raw)
                if spec.is_left_out
                else typed.isNull()
            )
            reason = F.when(raw.isNull(), "missing").otherwise("unreadable")
            problem = F.struct(
                F.lit(name).alias("field"),
                raw.alias("raw_value"),
                reason.alias("reason"),
            )
            parsed_columns.append(spec.parse(raw).alias(name))
            failure_conditions.append(is_invalid)
            problems.append(F.when(is_invalid, problem))
            self._columns[name] = typed
        self._parsed = F.struct(*parsed_columns)
        self._invalid = reduce(operator.or_, failure_conditions)
        self._problems = F.array_compact(F.array(*problems))

    def apply(self, items: DataFrame) -> CleaningResult:
        parsed_items = with_pushdown_barrier(items, "_typed", self._parsed)
        return CleaningResult(
            valid=parsed_items.filter(~self._invalid)
            .withColumns(self._columns)
            .drop("_typed"),
            rejected=parsed_items.filter(self._invalid)
            .withColumn("problems", self._problems)
            .drop("_typed"),
        )


@cache
def _get_chart_cleaner() -> _FeedCleaner:
    return _FeedCleaner(
        fields={
            "year": _FieldSpec(parsing.parse_whole),
            "week": _FieldSpec(parsing.parse_whole),
            "n_weeks": _FieldSpec(parsing.parse_whole),
            "rank": _FieldSpec(parsing.parse_rank),
            "rank_last_week": _FieldSpec(parsing.parse_count, parsing.has_no_value),
            "screens": _FieldSpec(parsing.parse_count, parsing.has_no_value),
            "screens_diff": _FieldSpec(parsing.parse_count, parsing.has_no_value),
            "takings_diff_pct": _FieldSpec(parsing.parse_percent, parsing.has_no_value),
            "takings": _FieldSpec(parsing.parse_money),
            "takings_cumul": _FieldSpec(parsing.parse_money),
        },
        tidied={
            "week_year": format_week(F.col("week"), F.col("year")),
            "distributor": parsing.clean_distributor(F.col("distributor")),
        },
    )


@cache
def _get_release_cleaner() -> _FeedCleaner:
    return _FeedCleaner(
        fields={
            "total_domestic": _FieldSpec(parsing.parse_money),
            "total_world": _FieldSpec(parsing.parse_money),
            "rating": _FieldSpec(parsing.parse_rating),
            "running_time": _FieldSpec(parsing.parse_running_time, F.isnull),
        },
        tidied={
            "genres": parsing.split_genres(F.col("genres")),
            "poster": parsing.image_url(F.col("poster")),
            **_build_cleaned_people_columns(),
        },
    )


def _build_cleaned_people_columns() -> dict[str, Column]:
    def normalize_name(person: Column) -> Column:
        return person.withField("name", parsing.clean_name(person["name"]))

    def normalize_portrait_url(person: Column) -> Column:
        return person.withField("img_link", parsing.portrait_url(person["img_link"]))

    named_cast = F.filter("full_cast", lambda person: person["name"].isNotNull())
    return {
        "director": normalize_name(F.col("director")),
        "full_cast": F.transform(
            named_cast, lambda person: normalize_portrait_url(normalize_name(person))
        ),
        "main_cast": F.transform("main_cast", normalize_portrait_url),
    }
