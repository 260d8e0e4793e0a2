"""The store normalized into two tables: chart rows partitioned by year, and one row of film details per release.

Details are stored once per release, so newly charted weeks pick them up immediately. Both tables use the same
bucketing, so joining them never shuffles, even when the details are too large to broadcast.

The bucket key is the *shard*, a salted release id. Most releases have one. A release with too many weeks for one
bucket has several, each with a copy of its details, because a skewed bucket cannot be split across tasks.

A week is corrected by appending a *revision* to each shard that contains it, superseding the week's earlier rows
in that shard. Corrections are therefore also resolved within a bucket (merge-on-read).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.periods import chart_week
from marquee.jobs.quarantine import quarantine
from marquee.operators.cleaning import clean_chart_items, clean_release_items
from marquee.operators.roles import is_enriched
from marquee.plans.keyed import (
    broadcast_if_small,
    get_last_per_key,
    lookup_join,
    intersect_keys,
)
from marquee.plans.ordering import MAX_GROUP_ROWS_KEY, add_row_number
from marquee.plans.workspace import cached, materialize_with_count, run_concurrently
from marquee.schemas import CHART, DETAIL_COLUMNS, WEEK_DOCS, WEEK_KEY
from marquee.sources.bucketed import BucketedTable

_DOCS_PER_BUCKET = 4_000_000
# The minimum keeps a small machine's cores busy; the maximum is Spark's default bucket limit.
_MIN_BUCKETS, _MAX_BUCKETS = 8, 100_000
_SHARDS_PER_BUCKET = 4
_MIN_SHARD_ROWS = 10_000
# Sort key that orders details from oldest to newest. Rows with a null item_id sort first.
_RECENCY_COLUMNS = ("item_id", "asof_year", "asof_week")


class SplitStore:
    """The ``weekly`` and ``details`` tables under a folder.

    ``asof_year`` and ``asof_week`` give a release's latest chart week at the time its details were stored.
    ``item_id`` is the source release item, or null if the details came from the initial documents.
    ``inserted`` is true if the release was first added by an item. For weekly rows, ``chart_item_id``
    is the item that inserted the row and ``merged_item_id`` is the last item merged into it.

    Changes are append-only and each row is valid on its own, so an interrupted job leaves the tables
    readable and a rerun adds the missing rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.weekly = BucketedTable(
            spark, f"{folder}/weekly", "shard", partition_by="year"
        )
        self.details = BucketedTable(spark, f"{folder}/releases", "shard")

    @classmethod
    def holding(cls, docs: DataFrame, folder: str) -> "SplitStore":
        """Open the tables in ``folder``, creating any missing table from ``docs``."""
        store = cls(docs.sparkSession, folder)
        if not store.weekly.exists():
            n_buckets = min(
                max(_MIN_BUCKETS, docs.count() // _DOCS_PER_BUCKET), _MAX_BUCKETS
            )
            metadata_defaults = {
                "chart_item_id": _null_item_id(),
                "merged_item_id": _null_item_id(),
                "removed": F.lit(False),
            }
            chart_rows = docs.select("doc_id", *CHART.names).withColumns(
                metadata_defaults
            )
            store.weekly.replace(
                _assign_shards(
                    chart_rows, _compute_shard_counts(chart_rows, n_buckets)
                ),
                n_buckets,
            )
        if not store.details.exists():
            details = _with_shard_counts(
                _get_latest_details(docs), store._charted_releases()
            )
            store.details.replace(
                _replicate_across_shards(details), store.weekly.n_buckets()
            )
        return store

    def releases(self) -> DataFrame:
        """Return the latest details, one row per release. Releases without details are omitted."""
        return _get_latest_per_shard(
            self.details.read().filter(_is_first_shard())
        ).drop("shard")

    def weeks(self) -> DataFrame:
        """Return the current chart rows, without film details."""
        return _drop_superseded_rows(self.weekly.read()).filter(~F.col("removed"))

    def documents(self) -> DataFrame:
        """Return a denormalized view in the original layout, joining each week to its release's latest details."""
        return _join_weekly_with_details(self.weekly.read(), self.details.read())

    def release(self, release_id: str) -> DataFrame:
        """Return the :meth:`documents` of one release, using bucket pruning to read only its buckets."""
        first_shard = self.weekly.read().filter(
            F.col("shard") == _shard_key(F.lit(0), F.lit(release_id))
        )
        (n_shards,) = first_shard.select("n_shards").first() or (1,)
        shard_filter = F.col("shard").isin(
            *(_shard_key(F.lit(salt), F.lit(release_id)) for salt in range(n_shards))
        )
        return _join_weekly_with_details(
            self.weekly.read().filter(shard_filter),
            self.details.read().filter(shard_filter),
        )

    def waiting_releases(self) -> DataFrame:
        """Return the ``release_id`` of releases whose details are missing or predate their latest chart week."""
        details_asof = self.releases().select("release_id", "asof_year", "asof_week")
        return (
            self._charted_releases()
            .join(details_asof, details_asof.columns, "left_anti")
            .select("release_id")
        )

    def append(self, items: DataFrame) -> None:
        """Append each valid raw chart item exactly once, even if a row for its week already exists."""
        valid, rejected = clean_chart_items(items)
        incoming = valid.select(F.col("item_id").alias("chart_item_id"), *CHART.names)
        existing = self.weekly.read()

        def insert_new_rows() -> None:
            new_rows = incoming.join(
                intersect_keys(existing, incoming, ["chart_item_id"]),
                "chart_item_id",
                "left_anti",
            )
            self._insert(new_rows.withColumn("merged_item_id", _null_item_id()))

        run_concurrently(
            self.spark,
            lambda: quarantine(rejected, self.folder, "chart_items"),
            insert_new_rows,
        )

    def merge(self, items: DataFrame) -> None:
        """Upsert the latest valid raw chart item per release and week, unless a later one was already merged.

        The item updates the most recently stored document, and any duplicates are removed. Existing weeks are
        matched within their buckets, and one row is written for each shard that contains an updated week.
        """
        valid, rejected = clean_chart_items(items)
        incoming = valid.select(F.col("item_id").alias("merged_item_id"), *CHART.names)

        def upsert_weeks() -> None:
            with cached(
                get_last_per_key(incoming, WEEK_KEY, "merged_item_id")
            ) as latest_items:
                # Materialize rather than cache, because writing to the table would refresh the cache.
                matched, n_matched = materialize_with_count(self._held(latest_items))
                if n_matched:
                    self.weekly.append(_build_revisions(matched, latest_items))
                new_rows = lookup_join(
                    latest_items, matched.select(*WEEK_KEY), WEEK_KEY, "left_anti"
                )
                self._insert(
                    new_rows.withColumn("chart_item_id", F.col("merged_item_id"))
                )

        run_concurrently(
            self.spark,
            lambda: quarantine(rejected, self.folder, "chart_items"),
            upsert_weeks,
        )

    def upsert(self, items: DataFrame) -> None:
        """Upsert the details of charted releases from their latest valid raw item. Only those rows are written."""
        valid, rejected = clean_release_items(items)

        def upsert_details() -> None:
            details = valid.select("release_id", "item_id", *DETAIL_COLUMNS)
            with cached(
                get_last_per_key(details, ["release_id"], "item_id")
            ) as latest_items:
                self.details.append(
                    _replicate_across_shards(self._improvements(latest_items))
                )

        run_concurrently(
            self.spark,
            lambda: quarantine(rejected, self.folder, "release_items"),
            upsert_details,
        )

    def compact(self) -> None:
        """Rewrite both tables without superseded rows, as one file per bucket and year."""
        self.details.replace(
            _get_latest_per_shard(self.details.read()), self.details.n_buckets()
        )
        self.weekly.replace(
            _drop_superseded_rows(self.weekly.read()), self.weekly.n_buckets()
        )

    def _insert(self, new_rows: DataFrame) -> None:
        max_doc_id = self.weekly.read().agg(F.max("doc_id")).first()[0] or 0
        numbered = add_row_number(new_rows, ["chart_item_id"]).withColumn(
            "doc_id", F.col("position") + max_doc_id
        )
        required_shards = _compute_shard_counts(
            numbered, self.weekly.n_buckets()
        ).withColumnRenamed("n_shards", "needed")
        shard_counts = required_shards.join(
            self._charted_releases(required_shards), "release_id", "left"
        )
        sharded = _assign_shards(
            numbered,
            shard_counts.withColumn("n_shards", F.coalesce("n_shards", "needed")),
        )
        self.weekly.append(sharded.withColumn("removed", F.lit(False)))

    def _held(self, latest_items: DataFrame) -> DataFrame:
        """Return the ``last`` stored document per shard for each week in ``latest_items``."""
        releases = self._charted_releases(latest_items.select("release_id").distinct())
        weeks = self.weeks().join(
            _replicate_across_shards(releases).select("shard"), "shard", "left_semi"
        )
        last_doc = F.max(F.struct("doc_id", "chart_item_id", "merged_item_id")).alias(
            "last"
        )
        return lookup_join(
            weeks.groupBy("shard", "n_shards", *WEEK_KEY).agg(last_doc),
            latest_items,
            WEEK_KEY,
            "left_semi",
        )

    def _improvements(self, latest_items: DataFrame) -> DataFrame:
        recency = F.struct(*_RECENCY_COLUMNS)
        existing = _get_latest_per_shard(self.details.read()).select(
            "shard", recency.alias("stored"), "inserted"
        )
        return (
            latest_items.join(self._charted_releases(latest_items), "release_id")
            .withColumn("shard", _shard_key(F.lit(0)))
            .join(existing, "shard", "left")
            .filter(F.col("stored").isNull() | (recency > F.col("stored")))
            .fillna(True, ["inserted"])
        )

    def _charted_releases(self, release_ids: DataFrame | None = None) -> DataFrame:
        """Return each release's ``n_shards`` and latest week, pre-aggregating by shard to avoid shuffling weekly rows."""
        shards = (
            self.weekly.read()
            .groupBy("shard", "release_id", "n_shards")
            .agg(F.max(chart_week()).alias("asof"))
        )
        if release_ids is not None:
            shards = shards.join(
                release_ids.select("release_id"), "release_id", "left_semi"
            )
        latest = shards.groupBy("release_id").agg(
            F.max("n_shards"), F.max("asof")["year"], F.max("asof")["week"]
        )
        return latest.toDF("release_id", "n_shards", "asof_year", "asof_week")


def _shard_key(salt: Column, release_id: Column | str = "release_id") -> Column:
    return F.concat_ws(":", salt, release_id)


def _null_item_id() -> Column:
    return F.lit(None).cast("bigint")


def _is_first_shard() -> Column:
    return F.col("shard") == _shard_key(F.lit(0))


def _compute_shard_counts(df: DataFrame, n_buckets: int) -> DataFrame:
    """Compute ``n_shards`` for each release in ``df`` so that each shard fills only a fraction of a bucket."""
    default_shard_rows = max(
        math.ceil(df.count() / n_buckets / _SHARDS_PER_BUCKET), _MIN_SHARD_ROWS
    )
    max_shard_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, None) or default_shard_rows
    )
    return df.groupBy("release_id").agg(
        F.ceil(F.count("*") / max_shard_rows).cast("int").alias("n_shards")
    )


def _with_shard_counts(df: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Add ``n_shards``. Only multi-shard releases need a lookup, and their number is bounded by the bucket count."""
    skewed, n_skewed = materialize_with_count(
        shard_counts.filter("n_shards > 1").select("release_id", "n_shards")
    )
    return lookup_join(
        df, broadcast_if_small(skewed, n_skewed), ["release_id"], "left"
    ).fillna(1, ["n_shards"])


def _assign_shards(weeks: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Assign each week a ``shard``. A release's first row goes to shard 0, where lookups read ``n_shards``."""
    with_counts = _with_shard_counts(weeks, shard_counts)
    first_ids = (
        with_counts.filter("n_shards > 1")
        .groupBy("release_id")
        .agg(F.min("doc_id").alias("first_id"))
    )
    with_first_id = lookup_join(
        with_counts,
        broadcast_if_small(*materialize_with_count(first_ids)),
        ["release_id"],
        "left",
    )
    salt = F.when(
        F.col("doc_id") > F.col("first_id"), F.pmod(F.xxhash64("doc_id"), "n_shards")
    ).otherwise(0)
    return with_first_id.withColumn("shard", _shard_key(salt)).drop("first_id")


def _replicate_across_shards(details: DataFrame) -> DataFrame:
    exploded = details.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )
    return exploded.withColumn("shard", _shard_key(F.col("number"))).drop(
        "number", "n_shards"
    )


def _get_latest_per_shard(details: DataFrame) -> DataFrame:
    """Return the latest row per shard. The window needs no shuffle and, unlike an aggregate, allows column pruning."""
    recency_window = Window.partitionBy("shard").orderBy(*map(F.desc, _RECENCY_COLUMNS))
    return (
        details.withColumn("age", F.row_number().over(recency_window))
        .filter("age = 1")
        .drop("age")
    )


def _build_revisions(matched: DataFrame, latest_items: DataFrame) -> DataFrame:
    """Build an updated row for the shard with a week's last document, and ``removed`` tombstones for its other shards."""
    is_duplicate = F.col("last.doc_id") < F.max("last.doc_id").over(
        Window.partitionBy(*WEEK_KEY)
    )
    is_newer = F.coalesce(
        F.col("merged_item_id") > F.col("last.merged_item_id"), F.lit(True)
    )
    revisions = (
        lookup_join(matched, latest_items, WEEK_KEY)
        .withColumn("removed", is_duplicate)
        .filter(F.col("removed") | is_newer)
    )
    return revisions.select("*", "last.doc_id", "last.chart_item_id")


def _drop_superseded_rows(weekly: DataFrame) -> DataFrame:
    """Drop rows superseded by a revision. Tombstones (``removed``) are kept because shard 0 must never be empty."""
    recency_window = Window.partitionBy("shard", *WEEK_KEY).orderBy(
        *map(F.desc, ("doc_id", "removed", "merged_item_id"))
    )
    n_later_revisions = F.count("merged_item_id").over(
        recency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weekly.withColumn("n_later", n_later_revisions)
        .filter("n_later = 0")
        .drop("n_later")
    )


def _join_weekly_with_details(weekly: DataFrame, details: DataFrame) -> DataFrame:
    latest = (
        _get_latest_per_shard(details)
        .drop("release_id")
        .withColumnRenamed("title", "film_title")
    )
    title = F.when(F.col("asof_year").isNotNull(), F.col("film_title")).otherwise(
        F.col("title")
    )
    joined = (
        _drop_superseded_rows(weekly)
        .filter(~F.col("removed"))
        .join(latest, "shard", "left")
        .withColumn("title", title)
    )
    return joined.select(
        *WEEK_DOCS.names, *_RECENCY_COLUMNS, "chart_item_id", "merged_item_id"
    )


def _get_latest_details(docs: DataFrame) -> DataFrame:
    return (
        docs.filter(is_enriched())
        .groupBy("release_id")
        .agg(
            F.max_by(F.struct(*DETAIL_COLUMNS), "doc_id").alias("details"),
            F.max(chart_week()).alias("asof"),
        )
        .select(
            "release_id",
            "details.*",
            F.col("asof.year").alias("asof_year"),
            F.col("asof.week").alias("asof_week"),
            F.lit(None).cast("bigint").alias("item_id"),
            F.lit(False).alias("inserted"),
        )
    )
