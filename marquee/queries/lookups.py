"""On-demand lookups of a single site page, read from published pages or computed from the documents."""

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.search_index import SearchIndex
from marquee.jobs.site import Kind, Site
from marquee.operators import people, rankings, releases
from marquee.operators.roles import Role
from marquee.queries._inputs import read_docs, read_release


def published_page(
    spark: SparkSession,
    data_dir: str,
    kind: Kind,
    page_key: str,
    name: str = "",
    section: str = "headers",
) -> DataFrame:
    """Read one section of a published page. This is cheaper than computing it from the documents."""
    page = Site(spark, data_dir).page(kind, page_key, name)
    if page is None:
        return spark.createDataFrame(
            [(page_key, False)], "page_key string, found boolean"
        )
    return _get_section(page._asdict(), section)


def published_search(
    spark: SparkSession,
    data_dir: str,
    route: str,
    pattern: str,
    ignore_case: bool = True,
) -> DataFrame:
    """Run a title_search, cast_search or director_search against the search index in ``data_dir``."""
    hits, malformed = SearchIndex(spark, data_dir).search(route, pattern, ignore_case)
    return hits if malformed.isEmpty() else malformed.selectExpr("*", "false AS valid")


def release_page(
    spark: SparkSession, data_dir: str, release_id: str, section: str = "headers"
) -> DataFrame:
    """Return the headers, series or cast section of a film's page."""
    return _get_section(releases.SECTIONS, section)(
        read_release(spark, data_dir, release_id)
    )


def person_page(
    spark: SparkSession,
    data_dir: str,
    role: Role,
    person_id: str,
    name: str,
    section: str = "headers",
) -> DataFrame:
    """Return the headers, films, genres or years section of an actor's or director's page."""
    page = people.person_page(read_docs(spark, data_dir), role, person_id, name)
    return _get_section(page._asdict(), section)


def person_ranking(
    spark: SparkSession, data_dir: str, role: Role, period: int
) -> DataFrame:
    """Rank actors or directors for one year, or over all time (period 0)."""
    return rankings.person_ranking(read_docs(spark, data_dir), role, period)


def _get_section[T](sections: dict[str, T], section: str) -> T:
    if section not in sections:
        raise ValueError(f"the sections are {', '.join(sections)}, not {section!r}")
    return sections[section]
