"""Market-level aggregations by distributor, country and genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import coalesce_unknown, parse_money
from marquee.functions.periods import periods_for_year
from marquee.operators.quality import get_latest_week_records
from marquee.operators.releases import latest_details
from marquee.plans.keyed import lookup_join, winner
from marquee.plans.ordering import add_row_number
from marquee.plans.workspace import materialize


def compute_distributor_market_share(docs: DataFrame) -> DataFrame:
    """Compute each distributor's weekly and year-to-date market share, and its top release per week."""
    weekly_totals = (
        get_latest_week_records(docs, "distributor", "takings")
        .groupBy(coalesce_unknown("distributor"), "year", "week")
        .agg(
            F.sum("takings").alias("takings"),
            F.count("*").alias("n_releases"),
            winner("release_id", "takings").alias("top_release_id"),
        )
    )
    weekly_totals = materialize(weekly_totals)
    market_totals = (
        weekly_totals.groupBy("year", "week")
        .agg(F.sum("takings").alias("market"))
        .withColumn(
            "ytd_market",
            F.sum("market").over(Window.partitionBy("year").orderBy("week")),
        )
    )
    ytd_takings = F.sum("takings").over(
        Window.partitionBy("distributor", "year").orderBy("week")
    )
    return lookup_join(weekly_totals, market_totals, ["year", "week"]).select(
        "distributor",
        "year",
        "week",
        "takings",
        "n_releases",
        F.try_divide("takings", "market").alias("share"),
        ytd_takings.alias("ytd_takings"),
        F.try_divide(ytd_takings, "ytd_market").alias("ytd_share"),
        "top_release_id",
    )


def compute_budget_return(docs: DataFrame) -> DataFrame:
    """Compare worldwide takings with budgets per country of origin, including the exact median return.

    A release counts toward ``n_priced`` if its budget is a positive dollar or euro amount and its
    worldwide total is not null. The median is computed from row numbers because ``percentile``
    would buffer all of a country's values in a single task's memory.
    """
    budget = parse_money(F.col("budget"))
    world_total = F.col("total_world")
    has_financials = (budget > 0) & world_total.isNotNull()
    releases = materialize(
        latest_details(docs, "country_origin", "budget", "total_world").select(
            coalesce_unknown("country_origin"),
            "release_id",
            F.when(has_financials, budget).alias("cost"),
            F.when(has_financials, world_total).alias("world"),
            F.when(has_financials, F.try_divide(world_total, budget)).alias("multiple"),
        )
    )
    country_totals = releases.groupBy("country_origin").agg(
        F.count("*").alias("n_releases"),
        F.count("multiple").alias("n_priced"),
        F.count_if(F.col("multiple") >= 1).alias("n_recouped"),
        F.coalesce(F.sum("cost"), F.lit(0)).alias("budget_sum"),
        F.coalesce(F.sum("world"), F.lit(0)).alias("world_sum"),
    )
    ranked_returns = add_row_number(
        releases.filter(F.col("multiple").isNotNull()),
        ["multiple", "release_id"],
        ["country_origin"],
    )
    medians = (
        lookup_join(
            ranked_returns,
            country_totals.select("country_origin", "n_priced"),
            ["country_origin"],
        )
        .filter((F.col("position") * 2 - F.col("n_priced")).between(0, 2))
        .groupBy("country_origin")
        .agg(F.avg("multiple").alias("median_return"))
    )
    return country_totals.join(medians, "country_origin", "left")


def estimate_takings_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 weekly takings per distributor, with relative rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx("takings", [0.5, 0.9, 0.99], accuracy)
    return docs.groupBy(coalesce_unknown("distributor")).agg(
        F.count("*").alias("n_rows"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )


def estimate_distinct_cast_by_genre(docs: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct actors per period and genre.

    One HyperLogLog sketch is built per year and genre, and these are merged for the all-time estimate.
    Each uses ``2 ** precision`` registers; the default gives a standard error below one percent.
    """
    yearly_sketches = (
        docs.filter(F.col("year") > 0)
        .select("year", "genres", F.col("full_cast.actor_id").alias("actor_ids"))
        .withColumn("actor_id", F.explode("actor_ids"))
        .filter(F.col("actor_id").isNotNull())
        .select(
            "year",
            F.xxhash64("actor_id").alias("actor"),
            F.explode("genres").alias("genre"),
        )
        .groupBy("year", "genre")
        .agg(F.hll_sketch_agg("actor", precision).alias("sketch"))
    )
    return (
        yearly_sketches.withColumn("period", F.explode(periods_for_year(F.col("year"))))
        .groupBy("period", "genre")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_actors"))
    )
