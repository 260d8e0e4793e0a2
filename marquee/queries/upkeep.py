"""Store maintenance: backups, incremental crawl planning and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.publish import publish
from marquee.jobs.quarantine import quarantine
from marquee.operators import charts, cleaning, crawl_health, incremental, quality
from marquee.operators.roles import is_enriched
from marquee.plans.workspace import materialize, new_scratch_path
from marquee.queries._columns import shown
from marquee.queries._inputs import read_docs
from marquee.schemas import WEEK_KEY
from marquee.sources import backups, pages
from marquee.sources.tables import read_table, read_tables


def dump_store(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write a backup of all documents with its count file, then read it back and return it."""
    folder = output or new_scratch_path(spark)
    backups.write_backup(read_docs(spark, data_dir), folder)
    return shown(
        backups.read_backup(spark, folder).withColumn("unscored", F.isnan("rating")),
        "doc_id",
        *WEEK_KEY,
        "title",
        "takings",
        "genres",
        is_enriched().alias("enriched"),
        "unscored",
        "n_cast",
        F.get("full_cast.name", 0).alias("first_actor"),
        F.lit(backups.announced_count(spark, folder)).cast("bigint").alias("announced"),
    )


def read_backups(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Return every backup line with its parsed document; corrupt lines are also quarantined in the output."""
    parsed = backups.parse_lines(read_table(spark, data_dir, "backup_lines"))
    is_valid = F.col("valid")
    lines = materialize(
        shown(
            parsed.select(
                "*", "document.*", F.col("document").isNotNull().alias("valid")
            ),
            "line_id",
            "backup_id",
            "valid",
            "doc_id",
            *WEEK_KEY,
            "title",
            "takings",
            "genres",
            F.when(is_valid, is_enriched()).alias("enriched"),
            "n_cast",
            F.when(~is_valid, F.col("line")).alias("line"),
        )
    )
    corrupt_lines = lines.filter(~is_valid).select("line_id", "backup_id", "line")
    quarantine(
        corrupt_lines,
        output or new_scratch_path(spark),
        "backup_lines",
        ["backup_id", "line_id"],
    )
    return lines.drop("line")


def backup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each published backup needs a load, a reload or no action."""
    return backups.get_backup_status(read_table(spark, data_dir, "backup_files"))


def completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the store contains the expected number of documents from each backup."""
    backup_tables = read_tables(spark, data_dir, "backup_files", "backup_lines")
    return backups.check_completeness(read_docs(spark, data_dir), *backup_tables)


def backup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backup lines that differ from the stored document. A restore skips these lines."""
    return backups.detect_drift(
        *read_tables(spark, data_dir, "week_docs", "backup_lines")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored week, after which the next incremental load starts."""
    return incremental.get_high_water_mark(read_docs(spark, data_dir))


def new_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming weeks missing from the store, and flag whether a naive comparison would detect them."""
    return incremental.find_new_weeks(
        *read_tables(spark, data_dir, "week_docs", "chart_items")
    )


def missing_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases whose details need to be fetched or refreshed."""
    return incremental.find_missing_enrichment(read_docs(spark, data_dir))


def refresh_plan(
    spark: SparkSession, data_dir: str, current_year: int = 2023, output: str = ""
) -> DataFrame:
    """Write the URLs to fetch in the next crawl."""
    plan = incremental.build_refresh_plan(read_docs(spark, data_dir), current_year)
    return publish(plan, output or new_scratch_path(spark))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar weeks with no stored chart, and flag whether an index page links to them."""
    links = pages.week_links(read_table(spark, data_dir, "index_pages"))
    return incremental.find_missing_weeks(read_docs(spark, data_dir), links)


def unusable_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs to retry because their latest fetch failed or returned no data."""
    page_tables = {
        name: read_table(spark, data_dir, name) for name in crawl_health.EXTRACTORS
    }
    return crawl_health.find_unusable_fetches(page_tables)


def enrichment_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing page or unparseable field that blocks enrichment of each pending release."""
    tables = read_tables(
        spark, data_dir, "week_docs", "release_pages", "title_pages", "credit_pages"
    )
    return crawl_health.find_enrichment_blockers(*tables)


def dedup_weeks(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the documents deduplicated by release and week, and report the excess takings from duplicates."""
    deduplicated = publish(
        quality.dedup_weeks(read_docs(spark, data_dir)),
        output or new_scratch_path(spark),
    )
    return deduplicated.select(
        *WEEK_KEY,
        "doc_id",
        "title",
        "takings",
        "takings_cumul",
        "copies",
        "excess_takings",
        "revised",
    )


def store_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored documents that would distort a ranking or break a film page, with the reason."""
    return quality.find_quality_issues(read_docs(spark, data_dir))


def chart_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published week-on-week figures that are inconsistent with the stored previous week."""
    return charts.find_chart_inconsistencies(read_docs(spark, data_dir))


def enrichment_history(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write the change history of each release's title, rating and totals, which is otherwise lost on overwrite."""
    items = cleaning.clean_release_items(read_table(spark, data_dir, "release_items"))
    history = quality.build_enrichment_history(items.valid)
    return publish(
        history, output or new_scratch_path(spark), sort_by=["release_id", "version"]
    )
