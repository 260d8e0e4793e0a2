"""Ingest cinema reports exactly once, with bounded deduplication state.

The state store tracks recently received report IDs and confirms nearly all new reports as new. Unconfirmed
reports are either duplicates or older than the watermark. Only those are looked up in the output table, in the
partitions for their week of receipt. Duplicates can therefore arrive any time apart, and late reports are never lost.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.periods import to_event_time, week_start
from marquee.plans.keyed import intersect_keys
from marquee.plans.workspace import cached
from marquee.schemas import TAKINGS_REPORTS
from marquee.sources.files import create_text, exists
from marquee.sources.tables import stream_reader
from marquee.streaming.running import start, state_on_disk


def start_ingesting_reports(
    reports: DataFrame,
    folder: str,
    interval: str | None = None,
    watermark_delay: str = "7 days",
) -> StreamingQuery:
    """Append every report with non-null ``shown_at`` and ``takings`` to the ``reports`` table, exactly once.

    ``watermark_delay`` is how far out of ``received_at`` order reports may arrive without needing a table lookup.
    It affects only performance, not results.
    """
    spark = reports.sparkSession
    table_path = f"{folder}/reports"
    if not exists(spark, table_path):
        create_text(spark, f"{table_path}/_created", "")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        # An earlier attempt at this batch may have written any of its rows, which the state store does not track.
        marker_path = f"{folder}/begun/{batch_id}"
        is_replay = exists(spark, marker_path)
        if not is_replay:
            create_text(spark, marker_path, "")
        is_new = (F.bool_or("is_new") & F.lit(not is_replay)).alias("is_new")
        received_in = F.unix_date(week_start(F.col("received_at"))).alias("received_in")
        with cached(
            batch.groupBy(*TAKINGS_REPORTS.names, received_in).agg(is_new)
        ) as candidates:
            new_reports = candidates.join(
                _find_existing_ids(table_path, candidates.filter("NOT is_new")),
                "report_id",
                "left_anti",
            )
            # AQE does not apply to stateful streams. Range partitioning writes few files but still splits skewed weeks.
            partitioned = new_reports.drop("is_new").repartitionByRange(
                "received_in", "report_id"
            )
            partitioned.write.mode("append").partitionBy("received_in").parquet(
                table_path
            )

    valid_reports = _pre_deduplicate(reports.dropna(subset=["shown_at", "takings"]))
    watermarked = valid_reports.withColumn(
        "clock", to_event_time(F.col("received_at"))
    ).withWatermark("clock", watermark_delay)
    deduplicated = watermarked.dropDuplicatesWithinWatermark(["report_id"]).drop(
        "clock"
    )
    flagged = deduplicated.withColumn("is_new", F.lit(True)).union(
        valid_reports.withColumn("is_new", F.lit(False))
    )
    with state_on_disk(spark):
        return start(
            flagged.writeStream.foreachBatch(ingest_batch), folder, "reports", interval
        )


def stream_ingested_reports(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the output of :func:`start_ingesting_reports`. Files are never rewritten, so there are no duplicates."""
    reader = stream_reader(spark, "takings_reports", files_per_batch)
    return reader.option("recursiveFileLookup", True).parquet(f"{folder}/reports")


def _find_existing_ids(table_path: str, candidates: DataFrame) -> DataFrame:
    """Return the IDs in ``candidates`` already in the table. The collect is bounded to one row per calendar week."""
    spark = candidates.sparkSession
    week_paths = (
        f"{table_path}/received_in={week}"
        for (week,) in candidates.select("received_in").distinct().collect()
    )
    folders = [folder for folder in week_paths if exists(spark, folder)]
    existing_reports = (
        spark.read.schema(TAKINGS_REPORTS).parquet(*folders)
        if folders
        else candidates.limit(0)
    )
    return intersect_keys(existing_reports, candidates, ["report_id"])


def _pre_deduplicate(reports: DataFrame) -> DataFrame:
    """Deduplicate ``reports`` by ``report_id`` within each Arrow batch.

    Streaming deduplication has no map-side step of its own. Without this one, a report that a faulty
    point-of-sale system keeps resending would become a hot key and overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["report_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return reports.mapInArrow(deduplicate_batches, reports.schema)
