"""Incrementally update the search index after a change to the store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from marquee.jobs.search_index import SearchIndex
from marquee.jobs.store import Store
from marquee.operators.roles import select_cast_fields
from marquee.operators.search import build_search_entries
from marquee.plans.keyed import union_by_name
from marquee.sources.versioned import VersionedTable


@contextmanager
def reindexing(store: Store, folder: str, *deliveries: DataFrame) -> Iterator[None]:
    """Update the index in ``folder`` after a ``with`` block that modifies only the releases in ``deliveries``.

    An update may remove a title or name from a film, and the store does not retain the old values, so the affected
    entries are persisted first. An interrupted job recovers them when rerun with the same ``deliveries``.
    """
    index = SearchIndex(store.spark, folder)
    release_ids = union_by_name(batch.select("release_id") for batch in deliveries)
    previous_entries = VersionedTable(
        store.spark, f"{index.edition}/suspects/{index.n_updates}"
    )
    label_columns = (
        "title",
        "director",
        select_cast_fields("full_cast", "actor_id", "name").alias("full_cast"),
    )
    previous_entries.append(
        build_search_entries(store.films(*label_columns, wanted=release_ids))
    )
    yield
    index.updated(
        store.films(*label_columns),
        previous_entries.read(),
        build_search_entries(store.films(*label_columns, wanted=release_ids)),
    )
