"""Enrich the store from a stream of film details."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee.jobs.enrich import apply_release_items
from marquee.jobs.reindex import reindexing
from marquee.jobs.split import SplitStore
from marquee.jobs.store import Store
from marquee.plans.workspace import cached
from marquee.streaming.running import start_foreach_batch


def start_enriching(
    items: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Apply raw release items to the store. Stale or duplicate items have no effect."""
    return start_foreach_batch(
        items, partial(apply_release_items, store), store.folder, "enrich", interval
    )


def start_reindexing(
    items: DataFrame, store: Store, index_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Like :func:`start_enriching`, but also update the store's published search index."""

    def process_batch(batch: DataFrame) -> None:
        with cached(batch), reindexing(store, index_folder, batch):
            apply_release_items(store, batch)

    return start_foreach_batch(items, process_batch, store.folder, "reindex", interval)


def start_upserting_releases(
    items: DataFrame, store: SplitStore, interval: str | None = None
) -> StreamingQuery:
    """Like :func:`start_enriching`, but upsert into a split store, leaving its weekly rows unchanged."""
    return start_foreach_batch(items, store.upsert, store.folder, "upsert", interval)
