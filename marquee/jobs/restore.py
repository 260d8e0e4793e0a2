"""Restore published backups into the store and check its completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.jobs.quarantine import quarantine
from marquee.jobs.store import Store
from marquee.plans.keyed import get_first_per_key, lookup_join, intersect_keys
from marquee.plans.workspace import cached, run_concurrently
from marquee.sources.backups import get_backup_status, parse_lines
from marquee.sources.versioned import VersionedTable


def restore_backups(
    store: Store, backup_files: DataFrame, backup_lines: DataFrame
) -> None:
    """Insert missing documents from every backup that is new or has grown.

    Existing documents are never updated. New ones are deduplicated by id, keeping the first line.
    Counts are committed last, so an interrupted restore is retried on the next run.
    """
    files = with_recorded_counts(store, backup_files)
    pending_backups = (
        get_backup_status(files)
        .filter(F.col("action") != "keep")
        .select("backup_id", "action")
    )
    with cached(
        parse_lines(
            lookup_join(backup_lines, pending_backups, ["backup_id"], "left_semi")
        )
    ) as parsed_lines:
        is_valid = F.col("document").isNotNull()
        docs = parsed_lines.filter(is_valid).select(
            "document.*", "backup_id", "line_id"
        )
        existing_ids = intersect_keys(store.documents.read(), docs, ["doc_id"])
        new_docs = get_first_per_key(docs, ["doc_id"], "line_id").join(
            existing_ids, "doc_id", "left_anti"
        )
        invalid_lines = parsed_lines.filter(~is_valid).drop("document")
        run_concurrently(
            store.spark,
            lambda: quarantine(
                invalid_lines, store.folder, "backup_lines", ["backup_id", "line_id"]
            ),
            lambda: store.insert(new_docs),
        )
    updated_count = F.when(
        F.col("action").isNotNull(), F.col("announced_count")
    ).otherwise(F.col("local_count"))
    counts = files.join(pending_backups, "backup_id", "left").select(
        "backup_id", updated_count.alias("recorded_count")
    )
    counts_table = _get_backup_counts_table(store)
    if counts_table.exists():
        counts = counts.unionByName(
            counts_table.read().join(backup_files, "backup_id", "left_anti")
        )
    counts_table.replace(counts)


def with_recorded_counts(store: Store, backup_files: DataFrame) -> DataFrame:
    """Override ``local_count`` in ``backup_files`` with the count recorded by the store's last restore, if any."""
    counts_table = _get_backup_counts_table(store)
    if not counts_table.exists():
        return backup_files
    return (
        backup_files.join(counts_table.read(), "backup_id", "left")
        .withColumn("local_count", F.coalesce("recorded_count", "local_count"))
        .drop("recorded_count")
    )


def is_complete(store: Store, backup_files: DataFrame) -> bool:
    """Return whether the store's document count is at least the largest count declared by a backup."""
    expected_count = get_backup_status(backup_files).agg(F.max("announced")).first()[0]
    return expected_count is None or store.charted().count() >= expected_count


def _get_backup_counts_table(store: Store) -> VersionedTable:
    return VersionedTable(store.spark, f"{store.folder}/backup_counts")
