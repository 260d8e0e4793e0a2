"""Helpers for starting and awaiting streaming queries.

Every ``start_*`` function stores its tables and checkpoints under one folder, and resumes
when restarted with the same folder. With a trigger ``interval`` such as ``"5 minutes"`` it runs
indefinitely; without one it processes the available data and stops.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.sources.files import create_text, exists, read_text

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, folder: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    folder: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent."""
    return start(
        df.writeStream.foreachBatch(lambda batch, _: process_batch(batch)),
        folder,
        name,
        interval,
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def get_or_create_stream_setting(
    spark: SparkSession, folder: str, name: str, default_factory: Callable[[], int]
) -> int:
    """Return an integer setting that is fixed across restarts. It is computed once and stored with the checkpoints."""
    path = f"{folder}/checkpoints/{name}"
    if not exists(spark, path):
        create_text(spark, path, str(default_factory()))
    return int(read_text(spark, path))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context. Existing session settings take precedence."""
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
