"""Jobs that write to a store.

The store is located in the ``output`` directory. A new store is seeded from ``week_docs``. Each
query reads its result back from the store after writing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.periods import chart_week
from marquee.jobs import enrich, load, refresh, repair, restore
from marquee.jobs.split import SplitStore
from marquee.jobs.store import Store
from marquee.plans.workspace import new_scratch_path
from marquee.queries._columns import CHART_COLUMNS, select_merge_outcome, shown
from marquee.queries._inputs import open_store, read_docs
from marquee.schemas import WEEK_KEY
from marquee.sources.tables import read_table, read_tables


def refresh_store(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Restore, validate, load and enrich the store, and return a summary per release."""
    store_dir = output or new_scratch_path(spark)
    is_complete = refresh.refresh_store(spark, data_dir, store_dir)
    docs_by_release = Store(spark, store_dir).read().groupBy("release_id")
    return docs_by_release.agg(
        F.count("*").alias("n_rows"),
        F.sum("takings").alias("takings"),
        F.max(chart_week())["year"].alias("last_year"),
        F.max(chart_week())["week"].alias("last_week"),
        F.count("director").alias("enriched_rows"),
        F.max("total_domestic").alias("total_domestic"),
        F.lit(is_complete).alias("complete"),
    )


def restore_backups(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Insert missing documents from backups that are new or have grown."""
    store = open_store(spark, data_dir, output)
    restore.restore_backups(
        store, *read_tables(spark, data_dir, "backup_files", "backup_lines")
    )
    return shown(
        store.read(),
        "doc_id",
        *WEEK_KEY,
        "title",
        "takings",
        "takings_cumul",
        "n_cast",
        "backup_id",
    )


def load_new_charts(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Incrementally load fetched charts newer than the latest stored week, and return their rows."""
    store = open_store(spark, data_dir, output)
    load.load_new_charts(
        store, *read_tables(spark, data_dir, "index_pages", "chart_pages")
    )
    return (
        store.read().filter(F.col("chart_page_id").isNotNull()).select(*CHART_COLUMNS)
    )


def backfill_missing_weeks(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Backfill missing historical weeks from the archived charts, and return their rows."""
    store = open_store(spark, data_dir, output)
    archive_tables = read_tables(
        spark, data_dir, "archive_index_pages", "archive_chart_pages"
    )
    load.backfill_missing_weeks(store, *archive_tables)
    return (
        store.read().filter(F.col("archive_page_id").isNotNull()).select(*CHART_COLUMNS)
    )


def enrich_from_pages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Enrich releases that are missing details with data from their fetched pages."""
    store = open_store(spark, data_dir, output)
    page_tables = read_tables(
        spark, data_dir, "release_pages", "title_pages", "credit_pages"
    )
    enrich.enrich_from_pages(store, *page_tables)
    return shown(
        store.read().withColumn("updated", F.col("release_page_id").isNotNull()),
        "doc_id",
        "release_id",
        "updated",
        "title",
        "rating",
        "running_time",
        "genres",
        "total_domestic",
        "director_name",
        "n_cast",
        "n_main",
    )


def append_chart_items(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Append the valid chart items, and return a summary of the store per week."""
    store = open_store(spark, data_dir, output)
    load.append_chart_items(store, read_table(spark, data_dir, "chart_items"))
    docs_by_week = store.read().groupBy("year", "week")
    return docs_by_week.agg(
        F.count("*").alias("n_rows"),
        F.count("chart_item_id").alias("appended"),
        F.count_distinct("release_id").alias("n_releases"),
        F.sum("takings").alias("takings"),
        F.max("takings_cumul").alias("max_cumul"),
    )


def apply_enrichment(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Update all stored weeks of each release from its latest valid release item."""
    store = open_store(spark, data_dir, output)
    enrich.apply_release_items(store, read_table(spark, data_dir, "release_items"))
    return shown(
        store.read().withColumnRenamed("release_item_id", "item_id"),
        "doc_id",
        "release_id",
        "item_id",
        "title",
        "rating",
        "budget",
        "genres",
        "total_domestic",
        "director_name",
        "n_cast",
        "n_main",
    )


def merge_chart_items(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert the chart items, and deduplicate the whole store by release and week."""
    store = open_store(spark, data_dir, output)
    load.merge_chart_items(store, read_table(spark, data_dir, "chart_items"))
    load.remove_repeats(store)
    return select_merge_outcome(store.read())


def split_store(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Normalize the documents into a weekly table and a release table, and return the joined view."""
    store = SplitStore.holding(
        read_docs(spark, data_dir), output or new_scratch_path(spark)
    )
    return shown(
        store.documents(),
        "doc_id",
        *WEEK_KEY,
        "takings",
        "title",
        "total_domestic",
        "director_name",
        "asof_year",
        "asof_week",
    )


def upsert_release_table(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert the release items into the release table, and return each row with its merge action."""
    store = SplitStore.holding(
        read_docs(spark, data_dir), output or new_scratch_path(spark)
    )
    store.upsert(read_table(spark, data_dir, "release_items"))
    action = (
        F.when(F.col("item_id").isNull(), "kept")
        .when(F.col("inserted"), "inserted")
        .otherwise("updated")
    )
    return shown(
        store.releases().withColumn("action", action),
        "release_id",
        "action",
        "item_id",
        "title",
        "rating",
        "total_domestic",
        "total_world",
        "director_name",
        "asof_year",
        "asof_week",
    )


def load_split_store(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Load both item feeds into a split store, and return every week with its release's latest details."""
    store = SplitStore.holding(
        read_docs(spark, data_dir), output or new_scratch_path(spark)
    )
    store.append(read_table(spark, data_dir, "chart_items"))
    store.upsert(read_table(spark, data_dir, "release_items"))
    return shown(
        store.documents(),
        "doc_id",
        *WEEK_KEY,
        "takings",
        "item_id",
        "title",
        "total_domestic",
        "director_name",
    )


def merge_split_store(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert chart items into a split store without shuffling its weekly table, and return the merge actions."""
    store = SplitStore.holding(
        read_docs(spark, data_dir), output or new_scratch_path(spark)
    )
    store.merge(read_table(spark, data_dir, "chart_items"))
    return select_merge_outcome(store.documents())


def repair_store(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write a new store with deduplicated weeks, consistent details and canonical person and distributor names."""
    store = repair.repair_store(
        read_docs(spark, data_dir), output or new_scratch_path(spark)
    )
    return shown(
        store.read()
        .join(repair.read_repair_log(store, "documents"), "doc_id", "left")
        .fillna(0, ["n_renamed"]),
        "doc_id",
        *WEEK_KEY,
        "takings",
        "title",
        "distributor",
        "total_domestic",
        "director_name",
        F.col("main_cast.name").alias("main_names"),
        "n_renamed",
    )
