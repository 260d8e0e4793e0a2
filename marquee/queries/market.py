"""Breakdowns of takings by genre, rating, week, distributor and country."""

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.publish import publish
from marquee.operators import breakdowns, charts, market
from marquee.plans.workspace import new_scratch_path
from marquee.queries._inputs import read_docs
from marquee.sources.tables import read_table


def publish_breakdown_page(
    spark: SparkSession, data_dir: str, period: int = 2022, output: str = ""
) -> DataFrame:
    """Write one period's four charts in a single job, so that all reflect the same snapshot of the documents."""
    breakdown_df = breakdowns.build_breakdown_page(read_docs(spark, data_dir), period)
    return publish(
        breakdown_df, output or new_scratch_path(spark), sort_by=["chart", "position"]
    )


def takings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate takings by genre, per year and over all time (period 0)."""
    return breakdowns.takings_by_genre(read_docs(spark, data_dir))


def takings_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean release takings by rating, per year and over all time (period 0)."""
    return breakdowns.takings_by_rating(read_docs(spark, data_dir))


def takings_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate takings by week number, per year and over all time (period 0)."""
    return breakdowns.takings_by_week(read_docs(spark, data_dir))


def takings_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 distributors by takings, per year and over all time (period 0)."""
    return breakdowns.takings_by_distributor(read_docs(spark, data_dir))


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly charts from the cinemas' raw reports."""
    return charts.compute_weekly_metrics(read_table(spark, data_dir, "takings_reports"))


def distributor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's weekly and year-to-date market share, and its top release."""
    return market.compute_distributor_market_share(read_docs(spark, data_dir))


def budget_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return on film budgets by country."""
    return market.compute_budget_return(read_docs(spark, data_dir))


def approx_distinct_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct actor count by genre, per year and over all time."""
    return market.estimate_distinct_cast_by_genre(read_docs(spark, data_dir))


def approx_takings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of weekly takings for each distributor."""
    return market.estimate_takings_quantiles(read_docs(spark, data_dir))
