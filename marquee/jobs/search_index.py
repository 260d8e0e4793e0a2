"""The published search index of titles, actors and directors, which serves queries without reading the store.

It is a :mod:`~marquee.operators.trigrams` index in three bucketed sections. A query reads only the buckets for
its n-grams from ``postings``, then for its candidates from ``blocks``, and then for its hits from ``entries``.

Incremental loads leave these base sections unchanged. A single cumulative delta, the *supplement*, holds all later
changes: the same three sections for added entries, using negative block numbers, plus tombstones in ``removed``.
A query therefore reads at most two sets of sections, regardless of the number of loads.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.matching import with_translated_patterns
from marquee.jobs.publish import Section
from marquee.operators import spelling, trigrams
from marquee.operators.search import (
    ENTRY_COLUMNS,
    ROUTES,
    find_existing_entries,
    is_runnable,
    build_search_entries,
)
from marquee.operators.trigrams import BLOCK_KEY, SEARCH_KEY
from marquee.plans.keyed import lookup_join, union_by_name
from marquee.plans.ordering import add_row_number
from marquee.plans.workspace import (
    materialize,
    materialize_with_count,
    run_concurrently,
)
from marquee.sources.editions import new_edition, get_latest_snapshot
from marquee.sources.pointers import get_latest_version

_SECTIONS = ("postings", "blocks", "entries")
_BLOCK_SIZE = 200
_MIN_BUCKETS = 32
_ENTRIES_PER_BUCKET = 200_000


class SearchResults(NamedTuple):
    """Results for a batch of queries, each identified by its ``route`` and ``argument``."""

    hits: DataFrame
    """The ``page_key`` and ``label`` of each matching entry, with its ``position`` ordered by label and then key."""
    malformed: DataFrame
    """Queries whose pattern Perl would reject. They have no hits."""


class SearchIndex:
    """The latest search index published under a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        snapshot_path = get_latest_snapshot(spark, folder)
        if snapshot_path is None:
            raise FileNotFoundError(f"no search index has been published to {folder}")
        self.spark = spark
        self.folder = folder
        self.edition = snapshot_path
        self.postings, self.blocks, self.entries = (
            Section.open(spark, f"{snapshot_path}/{name}") for name in _SECTIONS
        )
        self._supplements = f"{snapshot_path}/supplements"
        self.n_updates = get_latest_version(spark, self._supplements)
        supplement_path = get_latest_snapshot(spark, self._supplements)
        section_names = (*_SECTIONS, "removed") if supplement_path else ()
        self._supplement = {
            name: Section.open(spark, f"{supplement_path}/{name}")
            for name in section_names
        }

    @classmethod
    def publish(
        cls, docs: DataFrame, folder: str, block_size: int = _BLOCK_SIZE
    ) -> "SearchIndex":
        """Index the titles and people in ``docs``. Queries use the previous index until the write completes."""
        spark = docs.sparkSession
        entries, n_entries = materialize_with_count(build_search_entries(docs))
        entries = entries.select(
            "*", trigrams.assign_block("label", n_entries, block_size)
        )
        with new_edition(spark, folder) as snapshot_path:
            _write_sections(
                entries,
                snapshot_path,
                max(_MIN_BUCKETS, n_entries // _ENTRIES_PER_BUCKET),
            )
        return cls(spark, folder)

    def updated(
        self,
        docs: DataFrame,
        before: DataFrame,
        after: DataFrame,
        block_size: int = _BLOCK_SIZE,
    ) -> "SearchIndex":
        """Update and return the index of ``docs``, given the changed documents' entries ``before`` and ``after``.

        An entry is deleted only when no document contains it, so any removal triggers a scan of ``docs``. Each update
        writes a new supplement, unless their estimated cumulative cost exceeds a full rebuild, which then runs instead.
        """
        changes, n_changes = materialize_with_count(self._changes(docs, before, after))
        if n_changes * (self.n_updates + 1) > self.entries.read().count():
            return self.publish(docs, self.folder, block_size)
        is_removal = F.coalesce(F.col("block") >= 0, F.lit(False))
        block = -1 - trigrams.assign_block("label", n_changes, block_size)
        n_buckets = n_changes // _ENTRIES_PER_BUCKET + 1
        with new_edition(self.spark, self._supplements) as supplement_path:
            run_concurrently(
                self.spark,
                lambda: _write_sections(
                    changes.filter(~is_removal).withColumn("block", block),
                    supplement_path,
                    n_buckets,
                ),
                lambda: Section.write(
                    changes.filter(is_removal),
                    f"{supplement_path}/removed",
                    "block",
                    n_buckets,
                ),
            )
        return SearchIndex(self.spark, self.folder)

    def search(
        self, route: str, pattern: str, ignore_case: bool = True
    ) -> SearchResults:
        """Run a single query through :meth:`answer`."""
        if route not in ROUTES:
            raise ValueError(f"the routes are {', '.join(ROUTES)}, not {route!r}")
        query = self.spark.range(1, numPartitions=1).select(
            F.lit(route), F.lit(pattern)
        )
        return self.answer(query.toDF(*SEARCH_KEY), ignore_case)

    def answer(self, queries: DataFrame, ignore_case: bool = True) -> SearchResults:
        """Return all hits for distinct ``queries``. An empty pattern matches every title but no people."""
        hits, malformed = self._find(queries, ignore_case)
        ranked_hits = add_row_number(hits, ["label", "page_key"], SEARCH_KEY).select(
            *SEARCH_KEY, "position", "page_key", "label"
        )
        return SearchResults(ranked_hits, malformed)

    def suggest(
        self, queries: DataFrame, limit: int = 5, ignore_case: bool = True
    ) -> DataFrame:
        """Suggest the closest entries within one edit for distinct plain-text ``queries`` that have no hits."""
        plain_queries = materialize(
            queries.select(*SEARCH_KEY).filter(spelling.is_plain_text("argument"))
        )
        exact_hits, _ = self._find(plain_queries, ignore_case)
        unmatched = plain_queries.subtract(
            exact_hits.select(*SEARCH_KEY).distinct()
        ).withColumnRenamed("argument", "typed")
        fuzzy_queries = materialize(
            unmatched.withColumn("argument", spelling.build_one_edit_pattern("typed"))
        )
        fuzzy_hits, _ = self._find(fuzzy_queries, ignore_case)
        return spelling.select_closest_matches(
            lookup_join(fuzzy_hits, fuzzy_queries, SEARCH_KEY).withColumn(
                "argument", F.col("typed")
            ),
            limit,
        )

    def candidates(self, queries: DataFrame) -> DataFrame:
        """Return the candidate labels to match translated ``queries`` against, as ``slots`` within blocks."""
        required_ngrams, _ = materialize_with_count(
            trigrams.extract_required_ngrams(queries.filter(is_runnable()))
        )
        return trigrams.candidates(
            required_ngrams, self._read("postings", near=required_ngrams)
        )

    def _find(
        self, queries: DataFrame, ignore_case: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unordered hits and the malformed queries."""
        queries = materialize(
            with_translated_patterns(queries.select(*SEARCH_KEY), ignore_case)
        )
        candidates = materialize(self.candidates(queries))
        matches = materialize(
            trigrams.matches(candidates, self._read("blocks", near=candidates))
        )
        aborted_queries = (
            matches.filter(F.col("text").isNull()).select(*SEARCH_KEY).distinct()
        )
        labels = lookup_join(
            matches, aborted_queries, SEARCH_KEY, "left_anti"
        ).withColumnRenamed("text", "label")
        entries = self._read("entries", near=matches)
        if self._supplement:
            entries = lookup_join(
                entries,
                self._supplement["removed"].read(near=matches),
                ENTRY_COLUMNS,
                "left_anti",
            )
        hits = materialize(lookup_join(entries, labels, [*BLOCK_KEY, "label"]))
        return hits, queries.filter(~F.col("valid")).select(*SEARCH_KEY).union(
            aborted_queries
        )

    def _read(self, name: str, near: DataFrame) -> DataFrame:
        return union_by_name(
            section.read(near)
            for section in (getattr(self, name), self._supplement.get(name))
            if section
        )

    def _changes(
        self, docs: DataFrame, before: DataFrame, after: DataFrame
    ) -> DataFrame:
        """Return the symmetric difference of entries in ``docs`` and the base index. Base entries keep their ``block``."""
        after, _ = materialize_with_count(after.select(*ENTRY_COLUMNS).distinct())
        dropped, n_dropped = materialize_with_count(
            before.select(*ENTRY_COLUMNS).subtract(after)
        )
        current = (
            after.union(materialize(find_existing_entries(docs, dropped)))
            if n_dropped
            else after
        )
        affected = after.union(dropped)
        indexed = materialize(
            lookup_join(self.entries.read(), affected, ENTRY_COLUMNS, "left_semi")
        )
        diff_pairs = [(current, indexed), (indexed, current)]
        if self._supplement:
            diff_pairs += [
                (self._supplement[name].read(), affected)
                for name in ("entries", "removed")
            ]
        return union_by_name(
            lookup_join(left, right, ENTRY_COLUMNS, "left_anti")
            for left, right in diff_pairs
        )


def _write_sections(entries: DataFrame, folder: str, buckets: int) -> None:
    blocks = materialize(
        trigrams.collect_texts_by_block(
            entries.select(*BLOCK_KEY, F.col("label").alias("text")).distinct()
        )
    )
    # Checkpointing loses partitioning information, and blocks are much cheaper to reshuffle than their n-grams.
    postings = trigrams.postings(trigrams.repartition_by_block(blocks))
    write_section = partial(Section.write, buckets=buckets)
    run_concurrently(
        entries.sparkSession,
        lambda: write_section(postings, f"{folder}/postings", "gram"),
        lambda: write_section(blocks, f"{folder}/blocks", "block"),
        lambda: write_section(entries, f"{folder}/entries", "block"),
    )
