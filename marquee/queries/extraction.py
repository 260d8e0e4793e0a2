"""Queries that extract raw items from fetched pages and clean them into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.quarantine import quarantine, read_quarantine
from marquee.operators import cleaning
from marquee.plans.workspace import new_scratch_path, run_concurrently
from marquee.queries._columns import CHART_COLUMNS, shown
from marquee.sources import pages
from marquee.sources.page_sql import register_page_functions
from marquee.sources.tables import read_table


def extract_week_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract weekly chart links from the yearly index pages."""
    return pages.week_links(read_table(spark, data_dir, "index_pages"))


def extract_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of the chart pages as raw items."""
    return pages.chart_rows(read_table(spark, data_dir, "chart_pages")).drop("url")


def chart_page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count table rows and parsed items per chart page, to detect changes in the site's layout."""
    register_page_functions(spark)
    return spark.sql(
        """SELECT page_id, heading, count(cells) AS n_rows, count(chart_item(url, heading, cells)) AS n_items
           FROM (FROM {chart_pages}, LATERAL chart_page(html)) LATERAL VIEW OUTER explode(rows) AS cells
           GROUP BY page_id, heading""",
        chart_pages=read_table(spark, data_dir, "chart_pages"),
    )


def extract_release_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the film id, genres, date, running time and totals from the release pages."""
    return pages.release_facts(read_table(spark, data_dir, "release_pages"))


def extract_title_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, rating, summary, poster, country and budget from the film pages."""
    return pages.title_facts(read_table(spark, data_dir, "title_pages")).drop(
        "main_cast"
    )


def extract_main_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main actors, with their ids and image links, from the film pages."""
    return (
        pages.extract_main_casts(read_table(spark, data_dir, "title_pages"))
        .select("page_id", "title_id", F.posexplode("main_cast").alias("place", "lead"))
        .select("page_id", (F.col("place") + 1).alias("position"), "title_id", "lead.*")
    )


def extract_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the director (position 0) and the cast with their roles from the credits pages."""
    all_credits = F.concat(_director_as_cast(), "full_cast")
    return (
        pages.extract_film_credits(read_table(spark, data_dir, "credit_pages"))
        .select(
            "page_id", F.posexplode(all_credits).alias("position", "person"), "title_id"
        )
        .select("page_id", "position", "title_id", "person.*")
        .withColumnRenamed("actor_id", "person_id")
    )


def assemble_release_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one raw item per release by joining its release, title and credits pages."""
    items = pages.release_items(
        pages.get_latest_release_facts(read_table(spark, data_dir, "release_pages")),
        read_table(spark, data_dir, "title_pages"),
        read_table(spark, data_dir, "credit_pages"),
    )
    return shown(
        items,
        "release_id",
        "title_id",
        "title",
        "rating",
        "genres",
        "release_date",
        "running_time",
        "total_domestic",
        "total_world",
        "summary",
        "poster",
        "country_origin",
        "budget",
        "director_name",
        "director_id",
        "n_cast",
        "n_main",
    )


def clean_chart_items(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return valid chart items as typed rows, and quarantine invalid items under ``output``."""
    valid_df, rejected_df = cleaning.clean_chart_items(
        read_table(spark, data_dir, "chart_items")
    )
    quarantine(rejected_df, output or new_scratch_path(spark), "chart_items")
    return valid_df.select("item_id", *CHART_COLUMNS)


def clean_release_items(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return valid release items as typed rows, and quarantine invalid items under ``output``."""
    valid_df, rejected_df = cleaning.clean_release_items(
        read_table(spark, data_dir, "release_items")
    )
    quarantine(rejected_df, output or new_scratch_path(spark), "release_items")
    return shown(
        valid_df,
        "item_id",
        "release_id",
        "title",
        "rating",
        "release_date",
        "running_time",
        "genres",
        "total_domestic",
        "total_world",
        "budget",
        "country_origin",
        "summary",
        "poster",
    )


def clean_release_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each release item's director, full cast and main cast, and explode them to one row per entry."""
    sections = {
        "director": _director_as_cast(),
        "full_cast": F.col("full_cast"),
        "main_cast": F.transform(
            "main_cast",
            lambda actor: _to_cast_entry(
                actor["name"], actor["actor_id"], actor["img_link"]
            ),
        ),
    }
    return (
        cleaning.clean_people(read_table(spark, data_dir, "release_items"))
        .withColumns(sections)
        .unpivot("item_id", list(sections), "section", "people")
        .select("item_id", "section", F.posexplode("people").alias("place", "person"))
        .select(
            "item_id", "section", (F.col("place") + 1).alias("position"), "person.*"
        )
        .withColumnRenamed("actor_id", "person_id")
    )


def rejected_items(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Quarantine invalid chart and release items, and return one row per invalid field."""
    output_dir = output or new_scratch_path(spark)

    def quarantine_feed(feed: str, clean_fn) -> DataFrame:
        table = f"{feed}_items"
        quarantine(
            clean_fn(read_table(spark, data_dir, table)).rejected, output_dir, table
        )
        quarantined_df = read_quarantine(spark, output_dir, table)
        return quarantined_df.select(
            F.lit(feed).alias("feed"), "item_id", "release_id", F.inline("problems")
        )

    chart_errors, release_errors = run_concurrently(
        spark,
        lambda: quarantine_feed("chart", cleaning.clean_chart_items),
        lambda: quarantine_feed("release", cleaning.clean_release_items),
    )
    return chart_errors.unionByName(release_errors).select(
        "feed", "item_id", "field", "release_id", "raw_value", "reason"
    )


def _to_cast_entry(name: Column, person_id: Column, img_link: Column) -> Column:
    """Build a person struct that matches the ``full_cast`` element schema."""
    fields = {
        "name": name,
        "actor_id": person_id,
        "role": F.lit(None),
        "img_link": img_link,
    }
    return F.struct(
        *(value.cast("string").alias(field) for field, value in fields.items())
    )


def _director_as_cast() -> Column:
    return F.array(
        _to_cast_entry(
            F.col("director.name"), F.col("director.director_id"), F.lit(None)
        )
    )
