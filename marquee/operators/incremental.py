"""Plan incremental loads by identifying the data missing from the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_whole
from marquee.functions.periods import FIRST_YEAR, chart_week, iso_week_start, iso_year
from marquee.functions.urls import index_url, release_url
from marquee.operators.roles import is_enriched

# Stored weeks after this year are treated as bad data and excluded from gap detection.
MAX_PLAUSIBLE_YEAR = 2100


def get_high_water_mark(docs: DataFrame) -> DataFrame:
    """Return one row with the latest stored ``(year, week)``, or ``(0, 0)`` if the store is empty."""
    weeks = docs.select("year", "week").distinct()
    return weeks.agg(F.max(chart_week()).alias("mark")).select("mark.*").fillna(0)


def is_later_than(year: int, week: int) -> Column:
    """Return a predicate matching rows after the given year and week."""
    return (F.col("year") > year) | ((F.col("year") == year) & (F.col("week") > week))


def find_new_weeks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find the weeks in raw chart items that are after the store's high-water mark.

    ``legacy_rule`` indicates whether comparing year and week independently would also select the
    week. That rule misses the early weeks of every later year.
    """
    year, week = get_high_water_mark(docs).first()
    return (
        items.withColumns({name: parse_whole(F.col(name)) for name in ("year", "week")})
        .filter(F.col("week").isNotNull() & is_later_than(year, week))
        .groupBy("year", "week")
        .agg(
            F.count("*").alias("n_items"),
            F.count_distinct("release_id").alias("n_releases"),
        )
        .withColumn("legacy_rule", F.col("week") > week)
    )


def waiting_releases(docs: DataFrame) -> DataFrame:
    """Return the ``release_id`` of each release with at least one unenriched document."""
    return docs.filter(~is_enriched()).select("release_id").distinct()


def find_missing_enrichment(docs: DataFrame) -> DataFrame:
    """Classify each pending release as ``never`` enriched or ``stale`` (weeks loaded after enrichment)."""
    is_unenriched = ~is_enriched()
    return (
        docs.groupBy("release_id")
        .agg(
            F.when(F.bool_and(is_unenriched), "never")
            .otherwise("stale")
            .alias("reason"),
            F.count_if(is_unenriched).alias("missing_rows"),
            F.max(F.when(is_unenriched, chart_week())).alias("last"),
        )
        .filter(F.col("missing_rows") > 0)
        .withColumns({"last_year": F.col("last.year"), "last_week": F.col("last.week")})
        .drop("last")
    )


def build_refresh_plan(docs: DataFrame, current_year: int) -> DataFrame:
    """List the URLs to fetch next: indexes from the latest stored year onward, and pending releases."""
    start_year = F.col("since")
    years = F.when(
        start_year <= current_year, F.sequence(start_year, F.lit(current_year))
    )
    index_urls = (
        docs.agg(F.coalesce(F.max("year"), F.lit(FIRST_YEAR)).alias("since"))
        .select(F.explode(years).alias("year"))
        .select(
            index_url(F.col("year")).alias("url"), F.lit("index").alias("kind"), "year"
        )
    )
    release_urls = waiting_releases(docs).select(
        release_url(F.col("release_id")).alias("url"),
        F.lit("release").alias("kind"),
        "release_id",
    )
    return index_urls.unionByName(release_urls, allowMissingColumns=True)


def find_missing_weeks(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Find the ISO weeks with no chart between the first and last stored weeks.

    ``offered`` indicates whether the week appears in the index ``links`` and can be backfilled.
    """
    monday = iso_week_start(F.col("year"), F.col("week"))
    # Collecting into a single array is safe: the plausible year range has fewer than 5,000 Mondays.
    calendar = (
        docs.filter(F.col("year").between(FIRST_YEAR, MAX_PLAUSIBLE_YEAR))
        .select("year", "week")
        .distinct()
        .agg(F.sort_array(F.collect_set(monday)).alias("mondays"))
    )

    def compute_gap(chart_monday: Column, index: Column) -> Column:
        weeks_to_next = F.datediff(F.get("mondays", index + 1), chart_monday) / 7
        return F.struct(
            chart_monday.alias("charted"),
            (F.floor(weeks_to_next) - 1).alias("gap_weeks"),
        )

    week_start = F.date_add("charted", (F.col("step") * 7).cast("int"))
    available_weeks = links.select(
        "year", "week", F.lit(True).alias("offered")
    ).distinct()
    return (
        calendar.select(F.inline(F.transform("mondays", compute_gap)))
        .filter(F.col("gap_weeks") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(1), "gap_weeks")))
        .select(
            iso_year(week_start).alias("year"),
            F.weekofyear(week_start).alias("week"),
            week_start.alias("week_start"),
            "gap_weeks",
        )
        .join(available_weeks, ["year", "week"], "left")
        .fillna(False, ["offered"])
    )
