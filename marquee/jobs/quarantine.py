"""Quarantine tables that store full rejected records and their rejection reasons for repair or refetching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.versioned import VersionedTable


def quarantine(
    rejected: DataFrame, folder: str, feed: str, keys: Sequence[str] = ("item_id",)
) -> None:
    """Append rejected rows to a feed's quarantine table under ``folder``. Reruns are idempotent."""
    _table(rejected.sparkSession, folder, feed).append_missing(rejected, keys)


def read_quarantine(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read all rejected rows for a feed."""
    return _table(spark, folder, feed).read()


def _table(spark: SparkSession, folder: str, feed: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/quarantine/{feed}")
