"""Crawl diagnostics: URLs that need refetching and releases whose enrichment is blocked."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleaning import clean_release_items
from marquee.operators.incremental import waiting_releases
from marquee.plans.keyed import lookup_join
from marquee.plans.workspace import materialize
from marquee.sources import pages

# Maps each table of fetched pages to its extractor.
EXTRACTORS = {
    "index_pages": pages.week_links,
    "chart_pages": pages.chart_rows,
    "release_pages": pages.release_facts,
    "title_pages": pages.title_facts,
    "credit_pages": lambda df: pages.extract_film_credits(df).filter(
        F.col("director.name").isNotNull() | (F.size("full_cast") > 0)
    ),
}


def find_unusable_fetches(page_tables: dict[str, DataFrame]) -> DataFrame:
    """Find URLs whose latest fetch ``failed`` or was ``empty`` (e.g. an error page).

    ``page_tables`` is keyed by table name. ``last_usable_page_id`` identifies the most recent
    fetch with extractable content, and is null if the URL has never returned any.
    """

    def get_fetch_status(kind: str) -> DataFrame:
        usable_ids = EXTRACTORS[kind](page_tables[kind]).select(
            "page_id", F.col("page_id").alias("usable_id")
        )
        problem = F.when(F.col("html").isNull(), "failed").otherwise("empty")
        return (
            page_tables[kind]
            .select(
                F.lit(kind).alias("kind"), "url", "page_id", problem.alias("problem")
            )
            .join(usable_ids.distinct(), "page_id", "left")
        )

    return (
        reduce(DataFrame.unionByName, map(get_fetch_status, page_tables))
        .groupBy("kind", "url")
        .agg(
            F.max("page_id").alias("page_id"),
            F.max_by("problem", "page_id").alias("problem"),
            F.count("*").alias("n_fetches"),
            F.max("usable_id").alias("last_usable_page_id"),
        )
        .filter(~F.col("last_usable_page_id").eqNullSafe(F.col("page_id")))
    )


def find_enrichment_blockers(
    docs: DataFrame,
    release_pages: DataFrame,
    title_pages: DataFrame,
    credit_pages: DataFrame,
) -> DataFrame:
    """Return the first blocker for each release pending enrichment.

    ``blocker`` is ``no_release_page``, ``no_title_page``, ``no_credits_page``, ``invalid_item``
    (see ``unreadable_fields``), or null if the next enrichment will succeed.
    """
    pending = materialize(waiting_releases(docs))
    releases = materialize(
        pages.get_latest_release_facts(
            pages.filter_pages_by_ids(release_pages, pending)
        )
    )
    title_ids = releases.select("title_id")
    titles = pages.get_latest_title_facts(
        pages.filter_pages_by_ids(title_pages, title_ids)
    )
    credits = pages.get_latest_film_credits(
        pages.filter_pages_by_ids(credit_pages, title_ids)
    )
    release_details = lookup_join(
        releases, titles.join(credits, "title_id", "left"), ["title_id"], "left"
    )
    valid, rejected = clean_release_items(
        materialize(pending.join(release_details, "release_id", "left"))
    )

    diagnostic_columns = ["release_id", "title_id", "main_cast", "director"]
    invalid_fields = F.col("problems.field")
    missing_page = (
        F.when(F.col("title_id").isNull(), "no_release_page")
        .when(F.col("main_cast").isNull(), "no_title_page")
        .when(F.col("director").isNull(), "no_credits_page")
    )
    return (
        valid.select(*diagnostic_columns)
        .unionByName(
            rejected.select(*diagnostic_columns, "problems"), allowMissingColumns=True
        )
        .select(
            "release_id",
            "title_id",
            missing_page.when(invalid_fields.isNotNull(), "invalid_item").alias(
                "blocker"
            ),
            F.when(missing_page.isNull(), invalid_fields).alias("unreadable_fields"),
        )
    )
