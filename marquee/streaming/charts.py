"""Incrementally update weekly chart rows and rankings from streams of chart items and pages."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.jobs.quarantine import quarantine
from marquee.jobs.split import SplitStore
from marquee.operators.cleaning import clean_chart_items
from marquee.operators.rankings import get_top_releases_by_year
from marquee.operators.year_end import year_totals
from marquee.plans.keyed import get_first_per_key, lookup_join, intersect_keys
from marquee.plans.workspace import cached
from marquee.schemas import CHART, CHART_ITEMS, WEEK_KEY
from marquee.sources import pages
from marquee.sources.revised import RevisedTable
from marquee.sources.versioned import COMPACT_EVERY, VersionedTable
from marquee.streaming.running import start, start_foreach_batch

WEEKLY_ITEMS_SCHEMA = StructType([CHART_ITEMS["item_id"], *CHART])


def start_appending_weeks(
    items: DataFrame, folder: str, interval: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append valid chart items to ``weekly`` and invalid ones to ``quarantine``, each exactly once.

    Both are Spark file sinks, which commit a batch's files atomically with its batch ID.
    """
    valid, rejected = clean_chart_items(items)

    def start_parquet_sink(
        df: DataFrame, name: str, *partition_by: str
    ) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("path", f"{folder}/{name}")
        return start(writer.partitionBy(*partition_by), folder, name, interval)

    return start_parquet_sink(
        valid.select(*WEEKLY_ITEMS_SCHEMA.names), "weekly", "year"
    ), start_parquet_sink(rejected, "quarantine")


def read_appended_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weekly table written by :func:`start_appending_weeks`."""
    return (
        spark.read.schema(WEEKLY_ITEMS_SCHEMA)
        .parquet(f"{folder}/weekly")
        .select(*WEEKLY_ITEMS_SCHEMA.names)
    )


def start_ingesting_weeks(
    items: DataFrame, docs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append one valid item per release and week, skipping keys already in ``docs`` or the target table.

    Deduplication runs against the target table, so no state accumulates on the executors and duplicates
    are detected however late they arrive. Each batch is compared only with the years it contains.
    """
    target_table = VersionedTable(
        items.sparkSession, f"{folder}/admitted", partition_by="year"
    )

    def ingest_batch(batch: DataFrame) -> None:
        with cached(get_first_per_key(batch, WEEK_KEY, "item_id")) as incoming:
            years = target_table.partitions_of(incoming)
            existing_keys = intersect_keys(
                docs.filter(F.col("year").isin(years)), incoming, WEEK_KEY
            )
            target_table.append_missing(
                incoming.join(existing_keys, list(WEEK_KEY), "left_anti"),
                WEEK_KEY,
                years,
            )

    valid = clean_chart_items(items).valid.select(*WEEKLY_ITEMS_SCHEMA.names)
    return start_foreach_batch(valid, ingest_batch, folder, "admitted", interval)


def read_ingested_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`start_ingesting_weeks`."""
    return VersionedTable(spark, f"{folder}/admitted").read()


def start_merging_weeks(
    items: DataFrame, store: SplitStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert raw chart items into a split store. Stale or duplicate items have no effect."""
    return start_foreach_batch(items, store.merge, store.folder, "merge", interval)


def start_replacing_charts(
    chart_pages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Keep only the valid rows from each URL's latest successful fetch. Each batch writes only its own rows.

    Each page also writes a marker row with a null ``row_no``, so that an empty page still
    supersedes an earlier fetch that arrives out of order.
    """
    charts = RevisedTable(chart_pages.sparkSession, f"{folder}/charts", ["url"])

    def replace_charts(batch: DataFrame) -> None:
        markers = batch.filter(F.col("html").isNotNull()).select("url", "page_id")
        with cached(markers), cached(pages.chart_rows(batch)) as parsed_rows:
            valid, rejected = clean_chart_items(parsed_rows)
            quarantine(rejected, folder, "chart_rows", ["page_id", "row_no"])
            latest_pages = (
                charts.stacked_on(markers)
                .groupBy("url")
                .agg(F.max("page_id").alias("page_id"))
            )
            incoming = valid.unionByName(markers, allowMissingColumns=True)
            charts.revise(
                lookup_join(incoming, latest_pages, ["url", "page_id"], "left_semi")
            )

    return start_foreach_batch(chart_pages, replace_charts, folder, "charts", interval)


def read_current_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chart rows written by :func:`start_replacing_charts`, excluding marker rows."""
    return (
        RevisedTable(spark, f"{folder}/charts", ["url"])
        .read()
        .filter(F.col("row_no").isNotNull())
    )


def start_ranking_releases(
    items: DataFrame,
    docs: DataFrame,
    folder: str,
    interval: str | None = None,
    top_n: int = 100,
) -> StreamingQuery:
    """Maintain each year's ``top_n`` releases across ``docs`` and the incoming items.

    The state table holds the maximum cumulative total per release and year; a batch appends only new or higher
    totals. The batch's years are then re-ranked, as are the following years, which subtract those totals.
    A year's ranking is rewritten only if it has changed.
    """
    totals, ranking = (
        VersionedTable(docs.sparkSession, f"{folder}/{name}", "year")
        for name in ("year_totals", "ranking")
    )
    totals.create(year_totals(docs))
    ranking.create(get_top_releases_by_year(totals.read(), top_n))

    def read_max_totals(years: Collection[int]) -> DataFrame:
        return (
            totals.read(years)
            .groupBy("release_id", "year")
            .agg(F.max("year_cumul").alias("year_cumul"))
        )

    def update_max_totals(batch_totals: DataFrame, years: list[int]) -> None:
        join_keys = ["release_id", "year"]
        incoming = batch_totals.withColumnRenamed("year_cumul", "offered")
        up_to_date = lookup_join(
            totals.read(years),
            incoming,
            join_keys,
            "left_semi",
            F.col("year_cumul") >= F.col("offered"),
        )
        totals.append(batch_totals.join(up_to_date, join_keys, "left_anti"))
        if totals.version % COMPACT_EVERY == 0:
            totals.replace(read_max_totals(years), years)

    def update_ranking(batch: DataFrame) -> None:
        with cached(year_totals(batch)) as batch_totals:
            years = totals.partitions_of(batch_totals)
            update_max_totals(batch_totals, years)
        affected_years = {year + offset for year in years for offset in (0, 1)}
        max_totals = read_max_totals(affected_years | {year - 1 for year in years})
        with cached(
            get_top_releases_by_year(max_totals, top_n).filter(
                F.col("year").isin(*affected_years)
            )
        ) as new_ranking:
            if changed_years := ranking.partitions_of(
                new_ranking.subtract(ranking.read(affected_years))
            ):
                ranking.replace(
                    new_ranking.filter(F.col("year").isin(changed_years)), changed_years
                )

    valid = clean_chart_items(items).valid.select("release_id", "year", "takings_cumul")
    return start_foreach_batch(valid, update_ranking, folder, "ranking", interval)


def read_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ranking written by :func:`start_ranking_releases`."""
    return VersionedTable(spark, f"{folder}/ranking").read()
