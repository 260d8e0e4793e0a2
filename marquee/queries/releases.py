"""Queries for film pages, chart runs and related releases."""

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs import publish
from marquee.operators import charts, releases, versions
from marquee.plans.workspace import new_scratch_path
from marquee.queries._inputs import read_docs
from marquee.sources.tables import read_table


def publish_release_pages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write every film page's header, time series and cast, and return the headers."""
    pages = publish.publish_release_pages(
        read_docs(spark, data_dir), output or new_scratch_path(spark)
    )
    return pages.headers.select(
        "release_id",
        "title",
        "distributor",
        "director_name",
        "rating",
        "budget",
        "release_date",
        "country_origin",
        "duration",
        "domestic_text",
        "world_text",
        "share_pct",
        "genres_text",
    )


def release_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly history of each release whose page was requested."""
    requests = read_table(spark, data_dir, "page_requests")
    docs = releases.requested_releases(read_docs(spark, data_dir), requests)
    value_columns = ("title", "rank", "takings", "takings_cumul", "screens")
    history = releases.release_history(docs, *value_columns)
    return history.select(
        "doc_id", "release_id", "position", "year", "week", *value_columns
    )


def release_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's time series of cumulative takings, weekly takings, rank and screens."""
    return releases.release_series(read_docs(spark, data_dir))


def release_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's cast in credit order."""
    return releases.release_cast(read_docs(spark, data_dir))


def release_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's first chart run and later re-entries, with length, takings and peak."""
    return charts.compute_release_runs(read_docs(spark, data_dir))


def film_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each release to its film, with total takings across all versions of that film."""
    return versions.group_film_versions(read_docs(spark, data_dir))


def similar_casts(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of releases that share most of their cast, such as sequels and re-releases."""
    return versions.similar_casts(read_docs(spark, data_dir), threshold)
