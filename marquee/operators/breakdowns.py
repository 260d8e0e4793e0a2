"""Weekly takings broken down by genre, rating, week and distributor.

Each breakdown covers the given ``period``. If it is ``None``, per-year and all-time results are computed
in one pass. Window functions only run over the aggregated rows of a chart.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.formatting import format_rating
from marquee.functions.periods import normalize_period, in_period, periods_for_year
from marquee.plans.ordering import ranking_order, position_in, top
from marquee.plans.workspace import materialize

Period = int | str | None


def takings_by_genre(docs: DataFrame, period: Period = None) -> DataFrame:
    """Rank genres by total takings, highest first. A film's full takings count towards each of its genres."""
    genres = _sum_takings_by_period(
        docs.withColumn("genre", F.explode("genres")), "genre", period
    )
    return genres.withColumn(
        "position", position_in(["period"], ranking_order("takings", "genre"))
    )


def takings_by_rating(docs: DataFrame, period: Period = None) -> DataFrame:
    """Compute the mean takings per release for each rating.

    Releases that are not enriched (``unknown``) come first, then those without a score
    (``unscored``), then the ratings in ascending order.
    """
    rating = F.col("rating")
    status = (
        F.when(rating.isNull(), "unknown")
        .when(F.isnan(rating), "unscored")
        .otherwise("scored")
    )
    sort_keys = [rating.isNotNull(), ~F.isnan(rating), rating]
    return (
        _explode_periods(docs, period)
        .groupBy("period", "rating")
        .agg(
            F.count_distinct("release_id").alias("n_releases"),
            F.sum("takings").alias("takings"),
        )
        .select(
            "period",
            position_in(["period"], sort_keys).alias("position"),
            status.alias("status"),
            format_rating(rating).alias("rating"),
            "n_releases",
            (F.col("takings") / F.col("n_releases")).alias("mean_takings"),
        )
    )


def takings_by_week(docs: DataFrame, period: Period = None) -> DataFrame:
    """Sum takings by week number. The all-time period combines the same week across years."""
    return _sum_takings_by_period(docs, "week", period)


def takings_by_distributor(
    docs: DataFrame, period: Period = None, size: int = 50, hidden: str = "N/A"
) -> DataFrame:
    """Return the top ``size`` distributors by takings.

    The ``hidden`` placeholder is filtered out after ranking, which leaves a gap at its position.
    """
    return (
        top(
            _sum_takings_by_period(docs, "distributor", period),
            ranking_order("takings", "distributor"),
            ["period"],
            size,
        )
        .filter(~F.col("distributor").eqNullSafe(hidden))
        .select("period", "position", "distributor", "takings")
    )


# Maps each chart to its breakdown function and the columns it needs besides year and takings.
_CHARTS = {
    "genre": (takings_by_genre, ["genres"]),
    "rating": (takings_by_rating, ["rating", "release_id"]),
    "week": (takings_by_week, ["week"]),
    "distributor": (takings_by_distributor, ["distributor"]),
}


def compute_all_breakdowns(
    docs: DataFrame, period: Period = None
) -> dict[str, DataFrame]:
    """Compute all four breakdowns, keyed by chart name, in a single scan of the documents.

    The documents are pre-aggregated with one grouping set per chart, and each breakdown runs on those sums.
    Genres are grouped by the whole array, which avoids exploding each document into one row per genre.
    """
    filtered = (
        docs if period is None else docs.filter(in_period(normalize_period(period)))
    )
    sets = [["year", *columns] for _, columns in _CHARTS.values()]
    keys = dict.fromkeys(column for columns in sets for column in columns)
    chart = F.coalesce(
        *(
            F.when(F.grouping(columns[0]) == 0, name)
            for name, (_, columns) in _CHARTS.items()
        )
    )
    sums = materialize(
        filtered.groupingSets(sets, *keys).agg(
            chart.alias("chart"), F.sum("takings").alias("takings")
        )
    )
    return {
        name: breakdown(sums.filter(F.col("chart") == name), period)
        for name, (breakdown, _) in _CHARTS.items()
    }


def build_breakdown_page(docs: DataFrame, period: int | str) -> DataFrame:
    """Union the bars of all four charts for one period into a common schema."""
    charts = compute_all_breakdowns(docs, normalize_period(period))
    null_label = F.lit(None).cast("string")
    null_x = F.lit(None)
    weeks = charts["week"].withColumn("position", position_in(["period"], ["week"]))
    ratings = charts["rating"].withColumnRenamed("mean_takings", "takings")
    bars = [
        _to_chart_bars("genre", charts["genre"], F.col("genre"), null_x),
        _to_chart_bars("rating", ratings, F.col("status"), F.col("rating")),
        _to_chart_bars("week", weeks, null_label, F.col("week")),
        _to_chart_bars(
            "distributor", charts["distributor"], F.col("distributor"), null_x
        ),
    ]
    return reduce(DataFrame.unionByName, bars)


def _to_chart_bars(chart: str, rows: DataFrame, label: Column, x: Column) -> DataFrame:
    return rows.select(
        F.lit(chart).alias("chart"),
        "position",
        label.alias("label"),
        x.cast("double").alias("x"),
        F.col("takings").cast("double").alias("amount"),
    )


def _sum_takings_by_period(docs: DataFrame, key: str, period: Period) -> DataFrame:
    """Sum takings by period and ``key``. Pre-aggregates by year so only the totals are exploded into two periods."""
    yearly_totals = docs.groupBy("year", key).agg(F.sum("takings").alias("takings"))
    return (
        _explode_periods(yearly_totals, period)
        .groupBy("period", key)
        .agg(F.sum("takings").alias("takings"))
    )


def _explode_periods(docs: DataFrame, period: Period) -> DataFrame:
    """Explode each row into one row per requested period that it belongs to."""
    exploded = docs.withColumn("period", F.explode(periods_for_year(F.col("year"))))
    if period is None:
        return exploded
    period = normalize_period(period)
    return exploded.filter(in_period(period) & (F.col("period") == period))
