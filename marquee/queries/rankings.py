"""Box office rankings of releases, actors and directors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.formatting import format_money
from marquee.jobs.publish import publish
from marquee.operators import cleaning, rankings, year_end
from marquee.operators.roles import Role
from marquee.plans.workspace import new_scratch_path
from marquee.queries._inputs import read_docs
from marquee.sources.tables import read_table


def release_ranking_year(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Rank a year's releases by takings, excluding takings carried over from earlier years."""
    ranking = rankings.release_ranking(read_docs(spark, data_dir), year)
    takings_text = format_money(F.col("takings")).alias("takings_text")
    return ranking.select(
        "release_id", "title", "release_date", "takings", takings_text, "position"
    )


def release_ranking_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all releases by their maximum cumulative takings."""
    return rankings.release_ranking(read_docs(spark, data_dir))


def release_ranking_every_year(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Publish the release ranking for every year, partitioned by year."""
    ranked = rankings.rank_releases_by_year(read_docs(spark, data_dir))
    return publish(
        ranked.select(
            "year", "release_id", "year_cumul", "carried", "takings", "position"
        ),
        output or new_scratch_path(spark),
        sort_by=["position"],
        partition_by=["year"],
    )


def cast_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main actors of each year by their films' takings in that year."""
    ranked = rankings.rank_people_by_year(read_docs(spark, data_dir), Role.ACTOR)
    return ranked.select("year", "position", "actor_id", "name", "takings")


def cast_ranking_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank main actors by their films' total domestic takings."""
    ranked = rankings.person_ranking(read_docs(spark, data_dir), Role.ACTOR)
    return ranked.select("position", "actor_id", "name", "takings")


def director_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the directors of each year by their films' takings in that year."""
    ranked = rankings.rank_people_by_year(read_docs(spark, data_dir), Role.DIRECTOR)
    return ranked.select("year", "position", "director_id", "name", "takings")


def director_ranking_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank directors by their films' total domestic takings."""
    ranked = rankings.person_ranking(read_docs(spark, data_dir), Role.DIRECTOR)
    return ranked.select("position", "director_id", "name", "takings")


def requested_rankings(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return the top ten for each requested period and write malformed requests to the output."""
    valid, rejected = rankings.clean_ranking_requests(
        read_table(spark, data_dir, "page_requests")
    )
    publish(rejected, f"{output or new_scratch_path(spark)}/rejected_requests")
    ranked = rankings.get_requested_rankings(read_docs(spark, data_dir), valid)
    return ranked.select("period", "position", "release_id", "takings", "requests")


def ranking_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the new entries and rank changes that loading the incoming chart items would cause."""
    cleaned_items = cleaning.clean_chart_items(
        read_table(spark, data_dir, "chart_items")
    )
    return rankings.preview_ranking_after_load(
        read_docs(spark, data_dir), cleaned_items.valid
    )


def year_end_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the rankings, the person pages and actual yearly takings."""
    return year_end.audit_year_end(read_docs(spark, data_dir))
