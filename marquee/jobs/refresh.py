"""Startup job: restore backups, check completeness, load and enrich, in that order."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.enrich import enrich_from_pages
from marquee.jobs.load import load_new_charts
from marquee.jobs.restore import is_complete, restore_backups
from marquee.jobs.store import Store
from marquee.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def refresh_store(spark: SparkSession, input_folder: str, store_folder: str) -> bool:
    """Refresh the store from the input tables and return whether it passed the completeness check.

    Loading is skipped if the store is incomplete, because a newer week would advance the high-water
    mark past the missing ones. Each stage derives its pending work from the store, so an interrupted
    job can be resumed by rerunning it.
    """

    def read_input(name: str) -> DataFrame:
        return read_table(spark, input_folder, name)

    store = Store.adopting(spark, table_path(input_folder, "week_docs"), store_folder)
    restore_backups(store, read_input("backup_files"), read_input("backup_lines"))
    if not is_complete(store, read_input("backup_files")):
        log.warning(
            "%s has fewer documents than announced; nothing was loaded", store_folder
        )
        return False
    load_new_charts(store, read_input("index_pages"), read_input("chart_pages"))
    enrich_from_pages(
        store,
        read_input("release_pages"),
        read_input("title_pages"),
        read_input("credit_pages"),
    )
    return True
