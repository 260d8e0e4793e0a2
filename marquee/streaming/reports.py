"""Running totals over cinema reports, with support for late-arriving data.

These streams do not deduplicate their input. Read it from
:func:`~marquee.streaming.admission.stream_ingested_reports`, which emits each valid report once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.parsing import coalesce_unknown
from marquee.functions.periods import (
    to_event_time,
    from_epoch_micros,
    iso_year,
    week_start,
)
from marquee.operators.releases import latest_details
from marquee.plans.keyed import lookup_join, union_by_name
from marquee.plans.workspace import cached
from marquee.sources.versioned import VersionedTable
from marquee.streaming.running import start, state_on_disk

# A report is late if it was received more than this long after its showing.
LATENESS_THRESHOLD = "INTERVAL 168 HOURS"

# How far ahead a cinema's point-of-sale clock is allowed to run.
_CLOCK_SKEW_TOLERANCE = "INTERVAL 1 DAY"
# Windows are aligned to the Unix epoch (a Thursday), so shift them to start on Monday.
_MONDAY_WINDOW_OFFSET = "4 days"
_WEEKLY_SUM_COLUMNS = ("n_reports", "takings", "n_late")


def start_weekly_totals(
    reports: DataFrame,
    folder: str,
    interval: str | None = None,
    watermark_delay: str = "28 days",
) -> StreamingQuery:
    """Maintain report counts, takings and late counts per ISO week. A late report updates the week of its showing.

    Each week is an event-time window whose state is evicted once event time is ``watermark_delay`` past its end.
    Spark would silently drop later reports, so every report is also passed through unaggregated. If its window
    emitted no update in that batch, it is saved (see :func:`read_overdue_reports`) and added to the stored totals.
    Reports with an invalid event time take the same path, so that they cannot advance the watermark.
    """
    spark = reports.sparkSession
    totals, overdue = (
        VersionedTable(spark, f"{folder}/{name}")
        for name in ("totals", "overdue_reports")
    )
    week_start_col = week_start(F.col("shown_at")).alias("week_start")
    aggregates = [
        *report_aggregates(),
        F.count_if(F.expr(f"received_at > shown_at + {LATENESS_THRESHOLD}")).alias(
            "n_late"
        ),
    ]

    def merge_totals(batch: DataFrame) -> DataFrame:
        window_updates = batch.filter(F.col("report").isNull()).select(
            "week_start", "in_window"
        )
        raw_reports = batch.filter(F.col("report").isNotNull())
        unmatched = lookup_join(
            raw_reports,
            window_updates.select("week_start"),
            ["week_start"],
            "left_anti",
        ).select("report.*")
        overdue.append_missing(unmatched, ["report_id"])

        # Window updates are cumulative, so each replaces that window's previous contribution.
        partial_totals = [
            unmatched.groupBy(week_start_col).agg(*aggregates),
            window_updates.select("*", "in_window.*"),
        ]
        if totals.exists():
            overdue_sums = (
                F.expr(f"{name} - zeroifnull(in_window.{name}) AS {name}")
                for name in _WEEKLY_SUM_COLUMNS
            )
            partial_totals.append(
                totals.read()
                .join(window_updates, "week_start", "left_semi")
                .select("week_start", *overdue_sums)
            )
            partial_totals.append(
                totals.read().join(window_updates, "week_start", "left_anti")
            )
        by_week = union_by_name(partial_totals).groupBy(
            *week_columns(F.col("week_start"))
        )
        return by_week.agg(
            *(F.sum(name).alias(name) for name in _WEEKLY_SUM_COLUMNS),
            F.max("in_window").alias("in_window"),
        )

    windowed_totals = (
        reports.filter(has_valid_event_time())
        .withColumn("clock", to_event_time(F.col("shown_at")))
        .withWatermark("clock", watermark_delay)
        .groupBy(F.window("clock", "7 days", startTime=_MONDAY_WINDOW_OFFSET))
        .agg(F.struct(*aggregates).alias("in_window"))
        .select(
            from_epoch_micros(F.unix_micros("window.start"))
            .cast("date")
            .alias("week_start"),
            "in_window",
        )
    )
    passthrough = reports.select(
        F.when(has_valid_event_time(), week_start_col).alias("week_start"),
        F.struct("*").alias("report"),
    )
    with state_on_disk(spark):
        return _start_totals_stream(
            union_by_name([windowed_totals, passthrough]),
            totals,
            merge_totals,
            folder,
            interval,
        )


def start_genre_totals(
    reports: DataFrame, docs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain report counts and takings per month and genre, using an initial snapshot of the genres in ``docs``.

    A report counts in full towards each genre of its release, or towards the unknown genre if there are none.
    """
    totals, genres = (
        VersionedTable(docs.sparkSession, f"{folder}/{name}")
        for name in ("totals", "genres")
    )
    genres.create(latest_details(docs, "genres"))

    def merge_totals(batch: DataFrame) -> DataFrame:
        month = F.trunc(F.col("shown_at").cast("date"), "month").alias("month_start")
        # Aggregate before the join to avoid skew: a hot release becomes one row per month.
        release_totals = batch.groupBy(month, "release_id").agg(*report_aggregates())
        increments = (
            lookup_join(release_totals, genres.read(), ["release_id"], "left")
            .withColumn("genre", F.explode_outer(F.array_distinct("genres")))
            .select("month_start", coalesce_unknown("genre"), "n_reports", "takings")
        )
        aggregates = (F.sum(name).alias(name) for name in ("n_reports", "takings"))
        return (
            totals.stacked_on(increments)
            .groupBy("month_start", "genre")
            .agg(*aggregates)
        )

    return _start_totals_stream(reports, totals, merge_totals, folder, interval)


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`start_weekly_totals` or :func:`start_genre_totals`."""
    return VersionedTable(spark, f"{folder}/totals").read().drop("in_window")


def read_overdue_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports that :func:`start_weekly_totals` counted outside the windowed aggregation."""
    return VersionedTable(spark, f"{folder}/overdue_reports").read()


def week_columns(monday: Column) -> list[Column]:
    """Return the ``week_start``, ISO ``year`` and ``week`` columns for the week starting on ``monday``."""
    return [
        monday.alias("week_start"),
        iso_year(monday).alias("year"),
        F.weekofyear(monday).alias("week"),
    ]


def report_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``n_reports`` and total ``takings``."""
    return [F.count("*").alias("n_reports"), F.sum("takings").alias("takings")]


def has_valid_event_time() -> Column:
    """Check that ``shown_at`` is neither after ``received_at`` nor in the future, allowing for clock skew."""
    return F.expr(
        f"shown_at <= least(received_at, localtimestamp()) + {_CLOCK_SKEW_TOLERANCE}"
    )


def _start_totals_stream(
    df: DataFrame,
    totals: VersionedTable,
    merge_totals: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Overwrite ``totals`` (initially empty) with the result of ``merge_totals``, exactly once per batch."""
    if not totals.exists():
        totals.create(
            merge_totals(df.sparkSession.createDataFrame([], df.schema).limit(0))
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # count() forces every task in the batch to run, which the state store needs in order to commit.
            batch.count()
            # Batch n commits version n + 2, so a batch replayed after its commit is skipped.
            if totals.version < batch_id + 2:
                totals.replace(merge_totals(batch))

    return start(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        "totals",
        interval,
    )
