"""Regular expression search over films and people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.enrich import apply_release_items
from marquee.jobs.load import append_chart_items
from marquee.jobs.quarantine import quarantine
from marquee.jobs.reindex import reindexing
from marquee.jobs.search_index import SearchIndex
from marquee.jobs.store import Store
from marquee.operators import search
from marquee.operators.trigrams import SEARCH_KEY
from marquee.plans.workspace import new_scratch_path
from marquee.queries._inputs import open_store, read_docs
from marquee.sources.editions import get_latest_snapshot
from marquee.sources.tables import read_table, read_tables, stream_table
from marquee.streaming.enrichment import start_reindexing
from marquee.streaming.running import await_queries

# Run on every route along with the logged searches. Covers non-ASCII letters in three scripts and uncommon Perl regex syntax.
_BUILTIN_SEARCH_PATTERNS = (
    "É|ЖОР|ζολ",
    r"va\Kl",
    r"(?|(a)|(o))l\1",
    "^(m)?(?(1)a|v)",
    r"\((?:[^()]|(?R))*\)",
)


def search_titles(
    spark: SparkSession, data_dir: str, pattern: str = "^[MV]a|ou[lr]"
) -> DataFrame:
    """Return films whose title matches ``pattern``, sorted by title."""
    return search.search_titles(read_docs(spark, data_dir), pattern)


def search_cast(
    spark: SparkSession, data_dir: str, pattern: str = "Va| Mo[lr]"
) -> DataFrame:
    """Return actors whose name matches ``pattern``, with their films."""
    return search.search_cast(read_docs(spark, data_dir), pattern)


def search_directors(
    spark: SparkSession, data_dir: str, pattern: str = "Va|ou[lr]"
) -> DataFrame:
    """Return directors whose name matches ``pattern``, with their films."""
    return search.search_directors(read_docs(spark, data_dir), pattern)


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged searches to identify zero-result searches and invalid patterns."""
    requests = read_table(spark, data_dir, "page_requests")
    return search.search_batch(read_docs(spark, data_dir), requests)


def search_published_index(
    spark: SparkSession, data_dir: str, output: str = "", ignore_case: bool = True
) -> DataFrame:
    """Return the index hits for all logged and built-in searches, building the index first if it is missing."""
    folder = output or new_scratch_path(spark)
    if get_latest_snapshot(spark, folder) is None:
        SearchIndex.publish(read_docs(spark, data_dir), folder)
    logged_searches = search.count_logged_searches(
        read_table(spark, data_dir, "page_requests")
    ).select(*SEARCH_KEY)
    routes = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(search.ROUTES)))
    )
    builtin_searches = routes.withColumn(
        "argument", F.explode(F.lit(list(_BUILTIN_SEARCH_PATTERNS)))
    )
    hits, malformed = SearchIndex(spark, folder).answer(
        logged_searches.union(builtin_searches).distinct(), ignore_case
    )
    quarantine(malformed, folder, "searches", SEARCH_KEY)
    return hits


def suggest_spellings(
    spark: SparkSession, data_dir: str, output: str = "", size: int = 5
) -> DataFrame:
    """Suggest titles and names within one edit of each logged plain-text search that has no results."""
    folder = output or new_scratch_path(spark)
    if get_latest_snapshot(spark, folder) is None:
        SearchIndex.publish(read_docs(spark, data_dir), folder)
    logged_searches = search.count_logged_searches(
        read_table(spark, data_dir, "page_requests")
    )
    return SearchIndex(spark, folder).suggest(logged_searches, size)


def reindex_after_load(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Load the incoming items, reindex only the changed titles and names, and run the logged searches."""
    store, folder = _open_indexed_store(spark, data_dir, output)
    chart_items, release_items = read_tables(
        spark, data_dir, "chart_items", "release_items"
    )
    with reindexing(store, folder, chart_items, release_items):
        append_chart_items(store, chart_items)
        apply_release_items(store, release_items)
    return _run_logged_searches(spark, data_dir, folder)


def stream_search_index(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Update the store and its search index from the release item stream, then run the logged searches."""
    store, folder = _open_indexed_store(spark, data_dir, output)
    await_queries(
        start_reindexing(stream_table(spark, data_dir, "release_items"), store, folder)
    )
    return _run_logged_searches(spark, data_dir, folder)


def _open_indexed_store(
    spark: SparkSession, data_dir: str, output: str
) -> tuple[Store, str]:
    output = output or new_scratch_path(spark)
    store = open_store(spark, data_dir, f"{output}/store")
    folder = f"{output}/index"
    if get_latest_snapshot(spark, folder) is None:
        SearchIndex.publish(store.read(), folder)
    return store, folder


def _run_logged_searches(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return (
        SearchIndex(spark, folder)
        .answer(
            search.count_logged_searches(read_table(spark, data_dir, "page_requests"))
        )
        .hits
    )
