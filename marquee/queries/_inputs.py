"""Document readers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.split import SplitStore
from marquee.jobs.store import Store
from marquee.plans.workspace import new_scratch_path
from marquee.schemas import WEEK_DOCS
from marquee.sources import tables


def read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents from the store or split store in ``data_dir``, falling back to its ``week_docs`` table."""
    if (store := Store(spark, data_dir)).documents.exists():
        return store.read().select(*WEEK_DOCS.names)
    if (split_store := SplitStore(spark, data_dir)).details.exists():
        return split_store.documents().select(*WEEK_DOCS.names)
    return tables.read_docs(spark, data_dir)


def read_release(spark: SparkSession, data_dir: str, release_id: str) -> DataFrame:
    """Like :func:`read_docs`, but read one release using the cheapest lookup the storage layout supports."""
    if (store := Store(spark, data_dir)).documents.exists():
        return store.release(release_id)
    if (split_store := SplitStore(spark, data_dir)).details.exists():
        return split_store.release(release_id)
    return tables.read_docs(spark, data_dir).filter(F.col("release_id") == release_id)


def open_store(spark: SparkSession, data_dir: str, folder: str) -> Store:
    """Open the store at ``folder``, or at a scratch path if unset. A new store is seeded from ``week_docs``."""
    return Store.adopting(
        spark,
        tables.table_path(data_dir, "week_docs"),
        folder or new_scratch_path(spark),
    )
