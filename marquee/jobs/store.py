"""Storage for all weekly documents, partitioned by year, with row-level lineage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.plans.keyed import lookup_join, split_by_bloom_filter
from marquee.plans.ordering import add_row_number
from marquee.schemas import (
    BIGINT,
    CHART,
    DETAIL_COLUMNS,
    INT,
    WEEK_DOCS,
    WEEK_KEY,
    make_struct,
)
from marquee.sources.revised import RevisedTable
from marquee.sources.versioned import VersionedTable

# The table version and source record that inserted a document, and the source records that last updated it.
# Lineage is committed atomically with the data, so a restarted job can tell which inputs it has processed.
LINEAGE_SCHEMA = make_struct(
    stored_in=INT,
    backup_id=BIGINT,
    chart_item_id=BIGINT,
    chart_page_id=BIGINT,
    archive_page_id=BIGINT,
    merged_item_id=BIGINT,
    release_item_id=BIGINT,
    release_page_id=BIGINT,
)
STORED_SCHEMA = StructType([*WEEK_DOCS, *LINEAGE_SCHEMA])

# Columns updated by a correction (on one document) and by release details (on all of the release's documents).
CORRECTION_COLUMNS = (
    *(name for name in CHART.names if name not in WEEK_KEY),
    "merged_item_id",
)
STORED_DETAIL_COLUMNS = (*DETAIL_COLUMNS, "release_item_id", "release_page_id")

_MAX_PUSHDOWN_KEYS = 1000


class Store:
    """A document store rooted at a folder. Every change is a single atomic, incremental commit.

    Corrections and film details are staged in small separate tables and merged on read until
    :meth:`compact` writes them into the documents. Jobs keep their quarantine tables and
    state under the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.corrections = RevisedTable(spark, f"{folder}/corrections", ["doc_id"])
        self.details = RevisedTable(spark, f"{folder}/details", ["release_id"])
        # Sorting keeps a release's weeks adjacent, so their repeated details compress very well.
        self.documents = VersionedTable(
            spark, f"{folder}/documents", "year", sort_by=["release_id"]
        )

    @classmethod
    def holding(cls, docs: DataFrame, folder: str) -> "Store":
        """Open the store in ``folder``, initialising it with ``docs`` if it does not exist."""
        store = cls(docs.sparkSession, folder)
        if not store.documents.exists():
            store.insert(docs)
        return store

    @classmethod
    def adopting(cls, spark: SparkSession, docs_path: str, folder: str) -> "Store":
        """Like :meth:`holding`, but reference existing Parquet files in place. The files must not change.

        Appending a week to years of history then writes only that week's data.
        """
        store = cls(spark, folder)
        store.documents.adopt(docs_path, STORED_SCHEMA)
        return store

    def read(self) -> DataFrame:
        """Return the current snapshot of the documents, including the lineage columns."""
        return self._described(F.lit(True))

    def release(self, release_id: str) -> DataFrame:
        """Return the documents of one release, using Bloom filters to skip row groups."""
        return self._described(F.col("release_id") == release_id)

    def releases(
        self, wanted: DataFrame, max_pushed: int = _MAX_PUSHDOWN_KEYS
    ) -> DataFrame:
        """Return the documents of every ``release_id`` in ``wanted``.

        Up to ``max_pushed`` ids are pushed down to the scan to skip row groups, as in :meth:`release`.
        Larger sets would skip few row groups, so they use a semi join against all documents instead.
        """
        return _read_with_key_pushdown(self._described, wanted, max_pushed)

    def charted(self) -> DataFrame:
        """Like :meth:`read`, but skip the details join. Use when neither the title nor film details are needed."""
        docs = self.documents.read()
        if not self.corrections.table.has_rows():
            return docs
        joined = lookup_join(docs, _read_changes(self.corrections), ["doc_id"], "left")
        active_docs = joined.filter(~new("removed").eqNullSafe(True))
        return _overwrite_columns(
            active_docs, CORRECTION_COLUMNS, ~new("removed")
        ).select(*STORED_SCHEMA.names)

    def described(self, df: DataFrame) -> DataFrame:
        """Apply pending details to rows from :meth:`charted`, which must include ``release_id`` and ``stored_in``.

        The join carries the detail columns of every row, so filter ``df`` first where possible.
        """
        if not self.details.table.has_rows():
            return df
        return _apply_details(
            df,
            _read_changes(self.details),
            [name for name in STORED_DETAIL_COLUMNS if name in df.columns],
        )

    def films(
        self, *columns: str | Column, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Return each ``release_id`` with ``columns``, which may reference only ``STORED_DETAIL_COLUMNS``.

        Weekly rows are deduplicated before any shuffle, though a few duplicates may remain.
        If ``wanted`` is given, only those releases are read, as in :meth:`releases`.
        """
        film = F.struct(*columns).alias("film")

        def read_films(release_filter: Column) -> DataFrame:
            films = (
                self.charted()
                .filter(release_filter)
                .select("release_id", "stored_in", film)
                .distinct()
            )
            if self.details.table.has_rows():
                details = (
                    self.details.read()
                    .filter(release_filter)
                    .select("release_id", "covers", film)
                )
                films = _apply_details(
                    films, as_changes(details, self.details.keys), ["film"]
                )
            return films.select("release_id", "film.*")

        return (
            read_films(F.lit(True))
            if wanted is None
            else _read_with_key_pushdown(read_films, wanted, _MAX_PUSHDOWN_KEYS)
        )

    def insert(self, docs: DataFrame) -> None:
        """Append documents that already have a ``doc_id``. Missing columns are filled with nulls."""
        self.documents.append(
            _to_stored_schema(
                docs.withColumn("stored_in", F.lit(self.documents.version + 1))
            )
        )

    def last_id(self) -> int:
        """Return the maximum ``doc_id``, or 0 if the store is empty."""
        return self.documents.read().agg(F.max("doc_id")).first()[0] or 0

    def with_new_ids(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign each chart row a sequential ``doc_id`` above the stored maximum, ordered by ``order_by``."""
        return add_row_number(df, order_by, name="doc_id").withColumn(
            "doc_id", F.col("doc_id") + self.last_id()
        )

    def correct(self, corrections: DataFrame) -> None:
        """Update ``CORRECTION_COLUMNS`` on the documents matched by ``doc_id``, or delete those marked ``removed``."""
        self.corrections.revise(
            _add_missing_columns(corrections).select(
                "doc_id", *CORRECTION_COLUMNS, "removed"
            )
        )

    def describe(self, details: DataFrame) -> None:
        """Update ``STORED_DETAIL_COLUMNS`` on all existing documents of each ``release_id``. Nulls overwrite too."""
        self.details.revise(
            details.select(
                "release_id",
                *STORED_DETAIL_COLUMNS,
                F.lit(self.documents.version).alias("covers"),
            )
        )

    def compact(self) -> None:
        """Rewrite the year partitions that have pending changes, so that reads are plain scans again.

        Useful before a job that reads the whole store many times. Values are unchanged, even if it is interrupted.
        """
        pending = [
            changes
            for changes in (self.corrections, self.details)
            if changes.table.has_rows()
        ]
        affected_docs = (
            lookup_join(
                self.documents.read(), changes.read(), changes.keys, "left_semi"
            )
            for changes in pending
        )
        if years := {
            year
            for docs in affected_docs
            for year in self.documents.partitions_of(docs)
        }:
            docs = self.charted().filter(F.col("year").isin(*years))
            if self.details.table.has_rows():
                # Releases without new details bypass the join and its shuffle.
                candidates, unmatched = split_by_bloom_filter(
                    docs, self.details.read(), ["release_id"]
                )
                docs = (
                    self.described(candidates)
                    .hint("rebalance", "year")
                    .union(unmatched)
                )
            self.documents.replace(
                docs, years, rebalance=self.corrections.table.has_rows()
            )
        for changes in pending:
            changes.replace(changes.read().limit(0))

    def _described(self, release_filter: Column) -> DataFrame:
        docs = self.charted().filter(release_filter)
        if not self.details.table.has_rows():
            return docs
        return _apply_details(
            docs.select(*STORED_SCHEMA.names),
            _read_changes(self.details).filter(release_filter),
            STORED_DETAIL_COLUMNS,
        )


def as_changes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefix non-key columns with ``new_`` to avoid name collisions when joining to the documents on ``keys``."""
    return df.toDF(*(name if name in keys else f"new_{name}" for name in df.columns))


def new(name: str) -> Column:
    """Return the ``new_``-prefixed column of the change record joined to a document."""
    return F.col(f"new_{name}")


def _read_changes(table: RevisedTable) -> DataFrame:
    return as_changes(table.read(), table.keys)


def _read_with_key_pushdown(
    read_fn: Callable[[Column], DataFrame], wanted: DataFrame, max_pushed: int
) -> DataFrame:
    ids = wanted.select("release_id").dropna().distinct()
    if len(id_rows := ids.take(max_pushed + 1)) > max_pushed:
        return lookup_join(read_fn(F.lit(True)), ids, ["release_id"], "left_semi")
    return read_fn(F.col("release_id").isin([release_id for (release_id,) in id_rows]))


def _apply_details(
    df: DataFrame, details: DataFrame, columns: Sequence[str]
) -> DataFrame:
    # Weeks inserted after the details were written stay unenriched, so that they get fresh details later.
    is_covered = F.zeroifnull("stored_in") <= new("covers")
    return _overwrite_columns(
        lookup_join(df, details, ["release_id"], "left"), columns, is_covered
    ).select(*df.columns)


def _overwrite_columns(
    joined: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    updates = {
        name: F.when(condition, new(name)).otherwise(F.col(name)) for name in columns
    }
    return joined.withColumns(updates)


def _add_missing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f.name: F.lit(None).cast(f.dataType)
            for f in STORED_SCHEMA
            if f.name not in df.columns
        }
    )


def _to_stored_schema(docs: DataFrame) -> DataFrame:
    return _add_missing_columns(docs).select(*STORED_SCHEMA.names)
