"""Takings per release and calendar year.

The charts only publish a running total, so a run that crosses a year boundary has to be split.
The rankings and the person pages use different rules for this; both are implemented, and
:func:`audit_year_end` reports where they disagree. Window partitions hold one row per year of
a release, so their size is bounded by the number of years.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marquee.functions.periods import FIRST_CORRECTED_YEAR, FIRST_YEAR


def year_totals(docs: DataFrame) -> DataFrame:
    """Return the maximum running total per release and year as ``year_cumul``."""
    return docs.groupBy("release_id", "year").agg(
        F.max("takings_cumul").alias("year_cumul")
    )


def compute_ranking_values(totals: DataFrame) -> DataFrame:
    """Apply the ranking rule to :func:`year_totals`: subtract the amount ``carried`` over from the previous year."""
    return (
        totals.filter(F.col("year") >= FIRST_YEAR)
        .withColumn("carried", _carryover_amount())
        .withColumn("takings", F.col("year_cumul") - F.col("carried"))
    )


def compute_evolution_values(docs: DataFrame) -> DataFrame:
    """Apply the person page rule: split only runs with one title in exactly two consecutive years.

    For any other release, the full running total is counted for each year and title.
    """
    return _aggregate_title_totals(docs).select(
        "release_id", "year", _evolution_value().alias("takings")
    )


def audit_year_end(docs: DataFrame) -> DataFrame:
    """Compare both rules with the actual yearly gain and summed weekly takings for multi-year releases."""
    running_total = F.col("year_cumul")
    gain = F.col("gain")
    return (
        _aggregate_title_totals(docs)
        .select(
            "release_id",
            "year",
            F.count("*").over(Window.partitionBy("release_id")).alias("n_years"),
            (
                running_total - F.lag(running_total, 1, 0).over(_release_year_window())
            ).alias("gain"),
            (running_total - _carryover_amount()).alias("ranking_value"),
            _evolution_value().alias("evolution_value"),
            "week_sum",
        )
        .filter(F.col("n_years") >= 2)
        .withColumn(
            "agree",
            (gain == F.col("ranking_value")) & (gain == F.col("evolution_value")),
        )
    )


def _release_year_window() -> WindowSpec:
    return Window.partitionBy("release_id").orderBy("year")


def _previous_year_total(condition: Column) -> Column:
    """Return the previous calendar year's total if it exists and ``condition`` is true, otherwise 0."""
    is_consecutive = F.lag("year").over(_release_year_window()) + 1 == F.col("year")
    return F.when(
        condition & is_consecutive, F.lag("year_cumul").over(_release_year_window())
    ).otherwise(0)


def _carryover_amount() -> Column:
    return _previous_year_total(F.col("year") >= FIRST_CORRECTED_YEAR)


def _evolution_value() -> Column:
    has_two_totals = F.sum("n_titles").over(Window.partitionBy("release_id")) == 2
    return F.col("title_sum") - _previous_year_total(has_two_totals)


def _aggregate_title_totals(docs: DataFrame) -> DataFrame:
    return (
        docs.groupBy("release_id", "year", "title")
        .agg(F.max("takings_cumul").alias("cumul"), F.sum("takings").alias("week_sum"))
        .groupBy("release_id", "year")
        .agg(
            F.max("cumul").alias("year_cumul"),
            F.sum("cumul").alias("title_sum"),
            F.count("*").alias("n_titles"),
            F.sum("week_sum").alias("week_sum"),
        )
    )
