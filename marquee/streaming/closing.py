"""Finalised, append-only weekly totals from cinema reports.

This is the counterpart to :func:`~marquee.streaming.reports.start_weekly_totals`. Every valid report
is counted exactly once: in a closed week, in an open week, or as a late report.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.periods import week_start
from marquee.plans.keyed import intersect_keys
from marquee.plans.workspace import cached
from marquee.sources.versioned import VersionedTable
from marquee.streaming.reports import (
    has_valid_event_time,
    report_aggregates,
    week_columns,
)
from marquee.streaming.running import await_queries, start_foreach_batch

_MIN_WEEK_SENTINEL = -(2**31)


class WeekLedger:
    """Manages the report and closed-week tables stored under a folder.

    The reports table is partitioned by week. Deduplication runs against that table, so the
    stream is stateless and each batch reads only the partitions for the weeks it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._reports = VersionedTable(
            spark, f"{folder}/reports", partition_by="monday"
        )
        self._late = VersionedTable(spark, f"{folder}/late_reports")
        self._closed = VersionedTable(spark, f"{folder}/closed_weeks")

    def advance(
        self, report_stream: DataFrame, allowed_lateness_days: int = 28
    ) -> None:
        """Ingest all available reports, then close weeks that ended at least ``allowed_lateness_days`` ago.

        Weeks close only after the backlog is processed, so batch order and size do not affect the result.
        Age is measured from the latest ``shown_at``, ignoring any that is after its ``received_at`` or in the future.
        """
        valid = report_stream.dropna(subset=["shown_at", "takings"])
        valid = valid.withColumn("monday", F.unix_date(week_start(F.col("shown_at"))))
        empty_df = report_stream.sparkSession.createDataFrame([], valid.schema).limit(0)
        self._reports.create(empty_df)
        self._late.create(empty_df)
        self._closed.create(_aggregate_weekly_totals(empty_df))
        await_queries(
            start_foreach_batch(
                valid, self._take_in, self.folder, "reports", interval=None
            )
        )

        open_reports = self._reports.read().filter(self._is_open())
        max_event_day = (
            open_reports.filter(has_valid_event_time())
            .agg(F.unix_date(F.max("shown_at").cast("date")))
            .first()[0]
        )
        if max_event_day is not None:
            self._closed.append(
                _aggregate_weekly_totals(
                    open_reports.filter(
                        F.col("monday") <= max_event_day - allowed_lateness_days - 7
                    )
                )
            )

    def closed_weeks(self) -> DataFrame:
        """Return the final report count and takings for each closed ISO week."""
        return self._closed.read()

    def open_weeks(self) -> DataFrame:
        """Return the running report count and takings for each open ISO week."""
        return _aggregate_weekly_totals(self._reports.read().filter(self._is_open()))

    def late_reports(self) -> DataFrame:
        """Return the reports that first arrived after their week was closed."""
        return self._late.read().drop("monday")

    def _take_in(self, batch: DataFrame) -> None:
        with cached(batch.distinct()) as incoming:
            is_open = self._is_open()
            weeks = self._reports.partitions_of(incoming)
            late = incoming.filter(~is_open)
            existing_ids = intersect_keys(
                self._reports.read(weeks).filter(~is_open), late, ["report_id"]
            )
            self._late.append_missing(
                late.join(existing_ids, "report_id", "left_anti"), ["report_id"]
            )
            self._reports.append_missing(incoming.filter(is_open), ["report_id"], weeks)

    def _is_open(self) -> Column:
        last_closed_week = F.coalesce(
            F.unix_date(F.max("week_start")), F.lit(_MIN_WEEK_SENTINEL)
        )
        return F.col("monday") > self._closed.read().agg(last_closed_week).first()[0]


def _aggregate_weekly_totals(reports: DataFrame) -> DataFrame:
    totals = reports.groupBy("monday").agg(*report_aggregates())
    return totals.select(
        *week_columns(F.date_from_unix_date("monday")), *totals.drop("monday").columns
    )
