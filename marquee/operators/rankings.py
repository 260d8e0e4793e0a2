"""Rankings of releases, main actors and directors by domestic takings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.periods import (
    ALL_TIME,
    FIRST_YEAR,
    normalize_period,
    in_period,
    parse_period,
)
from marquee.operators.cleaning import CleaningResult
from marquee.operators.roles import Role, explode_billed_people
from marquee.operators.year_end import compute_ranking_values, year_totals
from marquee.plans.keyed import lookup_join
from marquee.plans.ordering import add_row_number, ranking_order, top
from marquee.plans.workspace import materialize


def release_ranking(docs: DataFrame, period: int | str = ALL_TIME) -> DataFrame:
    """Rank all releases in a period, returning their ``title``, ``release_date``, ``takings`` and ``position``.

    Ranking a single year reads only that year and the previous one.
    """
    period = normalize_period(period)
    if period == ALL_TIME:
        releases = _aggregate_all_time_takings(docs, _latest_release_label())
    else:
        totals = (
            docs.filter(F.col("year").between(period - 1, period))
            .groupBy("release_id", "year")
            .agg(F.max("takings_cumul").alias("year_cumul"), _latest_release_label())
        )
        releases = compute_ranking_values(totals).filter(in_period(period))
    return add_row_number(
        releases.select("release_id", "label.*", "takings"), _takings_sort_order()
    )


def rank_releases_by_year(docs: DataFrame) -> DataFrame:
    """Rank releases within each year, including the amounts used in each carryover adjustment."""
    yearly_takings = materialize(compute_ranking_values(year_totals(docs)))
    return add_row_number(yearly_takings, _takings_sort_order(), ["year"])


def get_top_releases_by_year(totals: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` releases per year from :func:`~marquee.operators.year_end.year_totals`."""
    yearly_takings = compute_ranking_values(totals).select(
        "year", "release_id", "takings"
    )
    return top(yearly_takings, _takings_sort_order(), ["year"], limit)


def person_ranking(
    docs: DataFrame, role: Role, period: int | str = ALL_TIME
) -> DataFrame:
    """Rank all main actors or directors in a period, returning their ``takings`` and ``position``.

    The all-time ranking deduplicates each person's films by title and domestic total, so a
    re-release that reports the same total as the original is not counted twice.
    """
    period = normalize_period(period)
    if period == ALL_TIME:
        films = explode_billed_people(
            docs.filter(in_period(period)), role, "title", "total_domestic"
        ).distinct()
        takings = F.coalesce(F.sum("total_domestic"), F.lit(0))
        people = films.groupBy(*role.person).agg(takings.alias("takings"))
    else:
        two_year_docs = docs.filter(F.col("year").between(period - 1, period))
        people = (
            _sum_person_takings_by_year(two_year_docs, role)
            .filter(in_period(period))
            .drop("year")
        )
    return add_row_number(people, ranking_order("takings", *role.person))


def rank_people_by_year(docs: DataFrame, role: Role) -> DataFrame:
    """Rank main actors or directors within each year by their films' takings in that year."""
    people = materialize(_sum_person_takings_by_year(docs, role))
    return add_row_number(people, ranking_order("takings", *role.person), ["year"])


def clean_ranking_requests(requests: DataFrame) -> CleaningResult:
    """Parse the ``period`` of each logged ranking request, rejecting those with a non-numeric year."""
    ranking_requests = requests.filter(F.col("route") == "release_ranking")
    period = parse_period(F.col("argument"))
    return CleaningResult(
        valid=ranking_requests.withColumn("period", period).filter(
            F.col("period").isNotNull()
        ),
        rejected=ranking_requests.filter(period.isNull()),
    )


def get_requested_rankings(
    docs: DataFrame, requests: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` releases for each period in the valid ranking ``requests``."""
    request_counts = requests.groupBy("period").agg(F.count("*").alias("requests"))
    totals = year_totals(docs.filter(in_period(ALL_TIME)))
    all_time_takings = totals.groupBy("release_id").agg(
        F.max("year_cumul").alias("takings")
    )
    period_takings = (
        compute_ranking_values(totals)
        .select(F.col("year").alias("period"), "release_id", "takings")
        .unionByName(all_time_takings.withColumn("period", F.lit(ALL_TIME)))
    )
    return top(period_takings, _takings_sort_order(), ["period"], limit).join(
        request_counts, "period"
    )


def preview_ranking_after_load(docs: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return how the all-time release ranking would change if the cleaned ``new_rows`` were loaded."""
    columns = ["release_id", "year", "takings_cumul"]
    stored = docs.select(*columns, F.col("takings_cumul").alias("stored_cumul"))
    combined = stored.unionByName(new_rows.select(*columns), allowMissingColumns=True)
    releases = _aggregate_all_time_takings(
        combined, F.max("stored_cumul").alias("takings_before")
    )

    # New releases have a null takings_before, so they sort last and do not shift existing positions.
    ranked_before = add_row_number(
        releases, ranking_order("takings_before", "release_id"), name="place"
    )
    ranked_after = add_row_number(
        ranked_before, _takings_sort_order(), name="position_after"
    )
    position_before = F.when(F.col("takings_before").isNotNull(), F.col("place"))
    return ranked_after.select(
        "release_id",
        "takings_before",
        position_before.alias("position_before"),
        F.col("takings").alias("takings_after"),
        "position_after",
        (position_before - F.col("position_after")).alias("climbed"),
    )


def _takings_sort_order() -> list[Column]:
    return ranking_order("takings", "release_id")


def _latest_release_label() -> Column:
    """Select the title and date from a release's latest row, preferring rows with a non-null date."""
    sort_key = F.struct(F.col("release_date").isNotNull(), "doc_id")
    return F.max_by(F.struct("title", "release_date"), sort_key).alias("label")


def _aggregate_all_time_takings(docs: DataFrame, *extra_aggs: Column) -> DataFrame:
    by_release = docs.filter(in_period(ALL_TIME)).groupBy("release_id")
    return by_release.agg(F.max("takings_cumul").alias("takings"), *extra_aggs)


def _sum_person_takings_by_year(docs: DataFrame, role: Role) -> DataFrame:
    eligible_docs = docs.filter(F.col("year") >= FIRST_YEAR)
    films = explode_billed_people(
        eligible_docs, role, "year", "release_id", "title"
    ).distinct()
    yearly_takings = compute_ranking_values(year_totals(eligible_docs)).select(
        "release_id", "year", "takings"
    )
    return (
        lookup_join(films, yearly_takings, ["release_id", "year"])
        .groupBy("year", *role.person)
        .agg(F.sum("takings").alias("takings"))
    )
