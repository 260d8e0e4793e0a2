"""Versioned snapshot folders for publishing multiple outputs atomically."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from marquee.sources.pointers import commit_pointer, get_latest_version, read_pointer


def list_published_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the committed snapshots under ``folder``, oldest first."""
    versions = range(1, get_latest_version(spark, folder) + 1)
    return [f"{folder}/{read_pointer(spark, folder, version)}" for version in versions]


def get_latest_snapshot(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed snapshot, or ``None`` if there is none."""
    version = get_latest_version(spark, folder)
    return f"{folder}/{read_pointer(spark, folder, version)}" if version else None


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path to write to, and commit it as the latest snapshot if the block succeeds."""
    version = get_latest_version(spark, folder) + 1
    snapshot_name = f"edition-{version}-{uuid.uuid4().hex}"
    yield f"{folder}/{snapshot_name}"
    commit_pointer(spark, folder, version, snapshot_name)
