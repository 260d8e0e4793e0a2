"""Publish all rankings, breakdowns and pages as one snapshot (edition) built from the same document version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.periods import ALL_TIME
from marquee.jobs.publish import publish
from marquee.jobs.refresh import refresh_store
from marquee.jobs.site import Kind, Site
from marquee.jobs.store import Store
from marquee.operators import breakdowns, rankings
from marquee.operators.roles import Role
from marquee.plans.keyed import lookup_join, union_by_name
from marquee.plans.workspace import run_concurrently
from marquee.sources.editions import new_edition

RANKING_COLUMNS = (
    "kind string, period int, position bigint, page_key string, name string, takings bigint, "
    "has_page boolean, share_pct bigint"
)


def refresh_and_publish(
    spark: SparkSession, input_dir: str, store_dir: str, output: str
) -> str | None:
    """Refresh and publish the store. Returns the new snapshot's path, or ``None`` if the store is incomplete."""
    if not refresh_store(spark, input_dir, store_dir):
        return None
    store = Store(spark, store_dir)
    store.compact()
    return publish_edition(store.read(), output)


def publish_edition(docs: DataFrame, output: str) -> str:
    """Write ``rankings``, ``breakdowns`` and ``pages`` to a new snapshot under ``output`` and return its path.

    The snapshot appears in :func:`~marquee.sources.editions.list_published_snapshots` only once fully written.
    """
    spark = docs.sparkSession

    def write_breakdowns() -> None:
        for name, breakdown in breakdowns.compute_all_breakdowns(docs).items():
            publish(breakdown, f"{snapshot_path}/breakdowns/{name}", sort_by=["period"])

    with new_edition(spark, output) as snapshot_path:
        site, _, *ranking_dfs = run_concurrently(
            spark,
            partial(Site.showing, docs, f"{snapshot_path}/pages"),
            write_breakdowns,
            *(partial(_union_period_rankings, docs, kind) for kind in Kind),
        )
        enriched = union_by_name(
            _with_page_info(ranking, kind, site)
            for kind, ranking in zip(Kind, ranking_dfs)
        )
        publish(
            enriched,
            f"{snapshot_path}/rankings",
            sort_by=["position"],
            partition_by=["kind", "period"],
        )
    return snapshot_path


def read_rankings(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read a snapshot's rankings, including each row's ``has_page`` flag and its page's ``share_pct``."""
    columns = [column.split()[0] for column in RANKING_COLUMNS.split(",")]
    return (
        spark.read.schema(RANKING_COLUMNS)
        .parquet(f"{snapshot_path}/rankings")
        .select(*columns)
    )


def _union_period_rankings(docs: DataFrame, kind: Kind) -> DataFrame:
    if kind is Kind.RELEASE:
        by_year = rankings.rank_releases_by_year(docs)
        all_time = rankings.release_ranking(docs)
    else:
        role = Role(kind.value)
        by_year = rankings.rank_people_by_year(docs, role)
        all_time = rankings.person_ranking(docs, role)
    period_rankings = [
        by_year.withColumnRenamed("year", "period"),
        all_time.withColumn("period", F.lit(ALL_TIME)),
    ]
    return union_by_name(
        ranking.select("period", "position", *kind.page, "takings")
        for ranking in period_rankings
    )


def _with_page_info(ranking: DataFrame, kind: Kind, site: Site) -> DataFrame:
    headers = site.pages(kind).headers.select(
        *kind.page, F.lit(True).alias("has_page"), "share_pct"
    )
    enriched = lookup_join(ranking, headers, kind.page, "left").fillna(
        False, ["has_page"]
    )
    return enriched.withColumnRenamed(kind.id_column, "page_key").withColumn(
        "kind", F.lit(kind.value)
    )
