"""Streaming jobs that process all currently available input files.

Each job returns its table once the input is consumed. Rerunning with the same ``output`` folder
resumes the job and processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.split import SplitStore
from marquee.plans.workspace import new_scratch_path
from marquee.queries._columns import CHART_COLUMNS, select_merge_outcome, shown
from marquee.queries._inputs import open_store, read_docs
from marquee.schemas import WEEK_KEY
from marquee.sources.tables import stream_table
from marquee.streaming import charts, enrichment, pending, reports
from marquee.streaming.admission import stream_ingested_reports, start_ingesting_reports
from marquee.streaming.closing import WeekLedger
from marquee.streaming.running import await_queries


def stream_append_weeks(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Clean incoming chart items and append each to the weekly table exactly once."""
    folder = output or new_scratch_path(spark)
    await_queries(
        *charts.start_appending_weeks(
            stream_table(spark, data_dir, "chart_items"), folder
        )
    )
    return charts.read_appended_weeks(spark, folder).select("item_id", *CHART_COLUMNS)


def stream_dedup_weeks(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Deduplicate incoming chart items by release and week, and ingest those not already stored."""
    folder = output or new_scratch_path(spark)
    items = stream_table(spark, data_dir, "chart_items")
    await_queries(
        charts.start_ingesting_weeks(items, read_docs(spark, data_dir), folder)
    )
    ingested = charts.read_ingested_weeks(spark, folder)
    return ingested.select(*WEEK_KEY, "item_id", "takings", "takings_cumul")


def stream_merge_weeks(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert new and refetched chart items into a split store, keeping each week's latest figures."""
    store = SplitStore.holding(
        read_docs(spark, data_dir), output or new_scratch_path(spark)
    )
    await_queries(
        charts.start_merging_weeks(stream_table(spark, data_dir, "chart_items"), store)
    )
    return select_merge_outcome(store.documents())


def stream_chart_pages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Keep the rows of each chart page's latest fetch."""
    folder = output or new_scratch_path(spark)
    await_queries(
        charts.start_replacing_charts(
            stream_table(spark, data_dir, "chart_pages"), folder
        )
    )
    return charts.read_current_charts(spark, folder).select(
        "url",
        "row_no",
        "page_id",
        *WEEK_KEY,
        "rank",
        "title",
        "takings",
        "takings_cumul",
        "distributor",
    )


def stream_release_ranking(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain each year's top 100 releases from the chart item stream."""
    folder = output or new_scratch_path(spark)
    items = stream_table(spark, data_dir, "chart_items")
    await_queries(
        charts.start_ranking_releases(items, read_docs(spark, data_dir), folder)
    )
    return charts.read_ranking(spark, folder).select(
        "year", "position", "release_id", "takings"
    )


def stream_enrich(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Apply incoming release items to a store initialized from ``week_docs``."""
    store = open_store(spark, data_dir, output)
    await_queries(
        enrichment.start_enriching(
            stream_table(spark, data_dir, "release_items"), store
        )
    )
    return shown(
        store.read().withColumnRenamed("release_item_id", "item_id"),
        "doc_id",
        "release_id",
        "item_id",
        "title",
        "rating",
        "total_domestic",
        "total_world",
        "director_name",
        "n_cast",
    )


def stream_upsert_releases(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert release items into a split store's release table without rewriting any weekly rows."""
    store = SplitStore.holding(
        read_docs(spark, data_dir), output or new_scratch_path(spark)
    )
    await_queries(
        enrichment.start_upserting_releases(
            stream_table(spark, data_dir, "release_items"), store
        )
    )
    return shown(
        store.releases(),
        "release_id",
        "item_id",
        "title",
        "rating",
        "total_domestic",
        "total_world",
        "director_name",
        "asof_year",
        "asof_week",
    )


def stream_pending_enrichment(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain the queue of releases whose details are missing or older than their latest chart item."""
    folder = output or new_scratch_path(spark)
    input_streams = (
        stream_table(spark, data_dir, name) for name in ("chart_items", "release_items")
    )
    await_queries(pending.start_queueing_releases(*input_streams, folder))
    return pending.read_queue(spark, folder)


def stream_weekly_takings(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain takings per ISO week from cinema reports, handling late and duplicate reports."""
    folder = output or new_scratch_path(spark)
    await_queries(
        start_ingesting_reports(
            stream_table(spark, data_dir, "takings_reports"), folder
        )
    )
    await_queries(
        reports.start_weekly_totals(stream_ingested_reports(spark, folder), folder)
    )
    return reports.read_totals(spark, folder)


def stream_genre_takings(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Maintain takings per month and genre from cinema reports and the stored release details."""
    folder = output or new_scratch_path(spark)
    await_queries(
        start_ingesting_reports(
            stream_table(spark, data_dir, "takings_reports"), folder
        )
    )
    await_queries(
        reports.start_genre_totals(
            stream_ingested_reports(spark, folder), read_docs(spark, data_dir), folder
        )
    )
    return reports.read_totals(spark, folder)


def stream_closed_weeks(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Emit each ISO week's final takings once, four weeks after it ends; later reports are stored separately."""
    ledger = WeekLedger(spark, output or new_scratch_path(spark))
    ledger.advance(stream_table(spark, data_dir, "takings_reports"))
    return ledger.closed_weeks()
