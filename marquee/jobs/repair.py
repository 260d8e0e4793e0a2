"""Write a repaired copy of the documents to a separate store, with an audit log of the replacements."""

from functools import partial

from pyspark.sql import DataFrame

from marquee.jobs.store import Store
from marquee.operators.repair import repair
from marquee.plans.workspace import materialize, run_concurrently
from marquee.sources.versioned import VersionedTable


def repair_store(docs: DataFrame, folder: str) -> Store:
    """Open the store in ``folder``, creating it from a repaired copy of ``docs`` if missing. ``docs`` is not modified.

    Documents are committed last, so a readable store always has a complete log (see :func:`read_repair_log`).
    """
    store = Store(docs.sparkSession, folder)
    if not store.documents.exists():
        repaired_docs, people_log, distributors_log = repair(docs)
        repaired_docs = materialize(repaired_docs)
        documents_log = repaired_docs.filter("n_renamed > 0").select(
            "doc_id", "n_renamed"
        )
        logs = {
            "people": people_log,
            "distributors": distributors_log,
            "documents": documents_log,
        }
        run_concurrently(
            store.spark,
            *(
                partial(_get_repair_log_table(store, name).replace, df)
                for name, df in logs.items()
            ),
        )
        store.insert(repaired_docs)
    return store


def read_repair_log(store: Store, name: str) -> DataFrame:
    """Read a repair log: replaced spellings of ``people`` or ``distributors``, or ``documents`` with renamed entries."""
    return _get_repair_log_table(store, name).read()


def _get_repair_log_table(store: Store, name: str) -> VersionedTable:
    return VersionedTable(store.spark, f"{store.folder}/repairs/{name}")
