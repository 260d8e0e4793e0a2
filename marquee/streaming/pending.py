"""Maintain the queue of releases whose details are missing or older than their latest chart item.

The queue stores when each release was last enriched, and a table of *shards* (under ``shares``) stores the fetch
times of its pending items. The enrichment time never decreases, so items fetched up to then are dropped permanently.

A stream cannot know in advance which release will be a hot key, so every release is salted: its chart items
are distributed across one shard per salt, and its release items are replicated to all of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.periods import epoch_micros, from_epoch_micros
from marquee.operators.cleaning import clean_chart_items, clean_release_items
from marquee.plans.keyed import lookup_join, union_by_name
from marquee.plans.workspace import cached
from marquee.sources.revised import RevisedTable
from marquee.streaming.running import get_or_create_stream_setting, start

_SALTED_KEY = ["release_id", "salt"]


def start_queueing_releases(
    chart_items: DataFrame,
    release_items: DataFrame,
    folder: str,
    interval: str | None = None,
    num_salts: int = 8,
) -> StreamingQuery:
    """Maintain the queue of releases with valid chart items that were fetched after their details.

    Each chart item writes two rows regardless of the backlog size: its shard and its release's
    queue entry. ``num_salts`` is fixed when the stream first starts and is ignored on restarts.
    """
    spark = chart_items.sparkSession
    num_salts = get_or_create_stream_setting(spark, folder, "salts", lambda: num_salts)
    shards = RevisedTable(spark, f"{folder}/shares", _SALTED_KEY)
    queue = _get_queue_table(spark, folder)

    def update_queue(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            items = batch
            if queue.exists():
                last_enriched = queue.read().select(
                    "release_id",
                    epoch_micros(F.col("enriched_at")).alias("enriched_at"),
                )
                items = union_by_name(
                    [
                        batch,
                        lookup_join(
                            batch.select(*_SALTED_KEY).distinct(),
                            last_enriched,
                            ["release_id"],
                        ),
                    ]
                )
            # A batch's shards are committed atomically, so a replayed batch was either fully applied or not at all.
            if (
                not shards.exists()
                or shards.table.read().filter(F.col("batch_id") == batch_id).isEmpty()
            ):
                shards.revise(
                    _update_queue_shards(shards, items).withColumn(
                        "batch_id", F.lit(batch_id).cast("bigint")
                    )
                )
            releases = lookup_join(
                shards.read(),
                batch.select("release_id").distinct(),
                ["release_id"],
                "left_semi",
            )
            releases = union_by_name(
                [releases, items.select("release_id", "enriched_at")]
            )
            queue.revise(
                releases.groupBy("release_id").agg(
                    from_epoch_micros(F.max("enriched_at")).alias("enriched_at"),
                    F.sum("pending_items").alias("pending_items"),
                    from_epoch_micros(F.min("waiting_since")).alias("waiting_since"),
                )
            )

    fetched_at = epoch_micros(F.col("fetched_at"))
    item_salt = F.pmod(F.hash("item_id"), F.lit(num_salts))
    all_salts = F.explode(F.lit(list(range(num_salts))))
    chart_events = clean_chart_items(chart_items).valid.select(
        "release_id", item_salt, fetched_at, F.lit(1)
    )
    release_events = clean_release_items(release_items).valid.select(
        "release_id", all_salts, fetched_at
    )
    events = union_by_name(
        [
            chart_events.toDF(*_SALTED_KEY, "fetched_at", "n_items"),
            release_events.toDF(*_SALTED_KEY, "enriched_at"),
        ]
    )
    return start(
        events.writeStream.foreachBatch(update_queue), folder, "queue", interval
    )


def read_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pending releases from the queue written by :func:`start_queueing_releases`."""
    return _get_queue_table(spark, folder).read().filter(F.col("pending_items") > 0)


def _get_queue_table(spark: SparkSession, folder: str) -> RevisedTable:
    return RevisedTable(spark, f"{folder}/queue", ["release_id"])


def _update_queue_shards(shards: RevisedTable, items: DataFrame) -> DataFrame:
    """Return the affected shards with a batch's ``items`` merged in. Shards without chart items are omitted.

    Timestamps are epoch microseconds. ``pending`` holds a shard's pending item count for each distinct fetch time.
    """
    if shards.exists():
        existing_shards = lookup_join(
            shards.read(),
            items.select(*_SALTED_KEY).distinct(),
            _SALTED_KEY,
            "left_semi",
        )
        items = items.unionByName(
            existing_shards.select(
                *_SALTED_KEY, "enriched_at", F.inline_outer("pending")
            )
        )
    enriched_at = F.max("enriched_at").alias("enriched_at")
    chart_entry = F.when(F.col("n_items") > 0, F.struct("fetched_at", "n_items"))
    pending = F.filter(
        "charted",
        lambda entry: F.isnull("enriched_at")
        | (entry["fetched_at"] > F.col("enriched_at")),
    )
    return (
        items.groupBy(*_SALTED_KEY, "fetched_at")
        .agg(enriched_at, F.sum("n_items").alias("n_items"))
        .groupBy(*_SALTED_KEY)
        .agg(enriched_at, F.collect_list(chart_entry).alias("charted"))
        .filter(F.size("charted") > 0)
        .select(*_SALTED_KEY, "enriched_at", pending.alias("pending"))
        .withColumn(
            "pending_items",
            F.reduce(
                "pending.n_items", F.lit(0).cast("bigint"), lambda acc, n: acc + n
            ),
        )
        .withColumn("waiting_since", F.array_min("pending.fetched_at"))
    )
