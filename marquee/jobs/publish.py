"""Publish the datasets that back the pages.

Each job writes plain Parquet to a new folder and fails if it already exists, so a snapshot that is
being served is never modified. Pages are hash-partitioned into bucket folders by the CRC32 of their
id. The bucket count scales with the store, so reading one page scans one small folder per section.
"""

import json
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators import people, releases
from marquee.operators.people import PersonPages
from marquee.operators.roles import Role
from marquee.plans.workspace import run_concurrently
from marquee.sources.files import create_text, exists, read_text

_MIN_BUCKETS = 8
_DOCS_PER_BUCKET = 1_000_000

# Persists a section, given its name and DataFrame, and returns it as input for downstream sections.
SectionWriter = Callable[[str, DataFrame], DataFrame]


class ReleasePages(NamedTuple):
    """The sections of film pages. All are keyed by ``release_id``."""

    headers: DataFrame
    series: DataFrame
    cast: DataFrame


class Sources(NamedTuple):
    """The three document views used to build pages. Separate views avoid duplicating film details for every week."""

    weeks: DataFrame
    """The id and the chart columns of every document."""
    firsts: DataFrame
    """Full documents, including at least the first document of every release."""
    films: DataFrame
    """Every version of each release's film details, possibly with duplicates."""

    @classmethod
    def of(cls, docs: "DataFrame | Sources") -> "Sources":
        """Use a DataFrame of full documents for all three views, or return an existing ``Sources`` unchanged."""
        return docs if isinstance(docs, cls) else cls(docs, docs, docs)


@dataclass(frozen=True)
class Section:
    """A bucketed Parquet dataset holding one section of many pages. ``key`` names the page id column."""

    spark: SparkSession
    folder: str
    key: str
    buckets: int
    schema: StructType

    @classmethod
    def write(cls, df: DataFrame, folder: str, key: str, buckets: int) -> "Section":
        """Write ``df`` to a new folder, bucketed by ``key``, with each page's rows sorted in display order."""
        section = cls(df.sparkSession, folder, key, buckets, df.schema)
        sort_columns = [
            name for name in (key, "position", "year") if name in df.columns
        ]
        _write(
            df.withColumn("bucket", section.bucket()), folder, sort_columns, ["bucket"]
        )
        layout = {"key": key, "buckets": buckets, "schema": df.schema.jsonValue()}
        create_text(section.spark, f"{folder}/_layout.json", json.dumps(layout))
        return section

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Section":
        """Open the section in ``folder`` from its layout metadata."""
        layout = json.loads(read_text(spark, f"{folder}/_layout.json"))
        return cls(
            spark,
            folder,
            layout["key"],
            layout["buckets"],
            StructType.fromJson(layout["schema"]),
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the buckets containing the ids in ``near``."""
        return self.read_buckets(None if near is None else self.buckets_of(near))

    def read_id(self, page_id: str) -> DataFrame:
        """Read the rows for a single page id."""
        return self.read_buckets([self.bucket_of(page_id)]).filter(
            F.col(self.key) == page_id
        )

    def read_buckets(self, buckets: Sequence[int] | None) -> DataFrame:
        """Read the given buckets, or all if ``None``. Other buckets are pruned before file listing."""
        paths = (
            [self.folder]
            if buckets is None
            else [f"{self.folder}/bucket={bucket}" for bucket in buckets]
        )
        if not (paths := [path for path in paths if exists(self.spark, path)]):
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def bucket(self) -> Column:
        """Return an expression that hashes each row's id to its bucket number."""
        return (F.crc32(F.col(self.key).cast("string")) % self.buckets).cast("int")

    def bucket_of(self, page_id: str) -> int:
        """Compute :meth:`bucket` for a single id on the driver."""
        return zlib.crc32(page_id.encode()) % self.buckets

    def buckets_of(self, ids: DataFrame) -> list[int]:
        """Collect the distinct bucket numbers for ``ids``."""
        return [bucket for (bucket,) in ids.select(self.bucket()).distinct().collect()]


def publish(
    df: DataFrame,
    folder: str,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame backed by the written files."""
    _write(df, folder, sort_by, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def publish_release_pages(docs: DataFrame, folder: str) -> ReleasePages:
    """Write the header, the weekly series and the cast of every release."""
    return build_release_pages(docs, make_section_writer(docs, folder, "release_id"))


def publish_person_pages(docs: DataFrame, role: Role, folder: str) -> PersonPages:
    """Write the films, genre mix, yearly takings and header of everyone in a role."""
    return build_person_pages(
        docs, role, make_section_writer(docs, folder, role.id_column)
    )


def read_release_page(
    spark: SparkSession, folder: str, release_id: str
) -> ReleasePages:
    """Read one release's sections from the output of :func:`publish_release_pages`."""
    sections = (
        Section.open(spark, f"{folder}/{name}") for name in ReleasePages._fields
    )
    return ReleasePages(*(section.read_id(release_id) for section in sections))


def read_person_page(
    spark: SparkSession, folder: str, role: Role, person_id: str, name: str
) -> PersonPages:
    """Read one person's sections from the output of :func:`publish_person_pages`."""
    is_person = (F.col(role.id_column) == person_id) & (F.col("name") == name)
    sections = (
        Section.open(spark, f"{folder}/{section}") for section in PersonPages._fields
    )
    return PersonPages(
        *(section.read_id(person_id).filter(is_person) for section in sections)
    )


def make_section_writer(docs: DataFrame, folder: str, key: str) -> SectionWriter:
    """Return a writer that saves sections under ``folder``, with a bucket count based on the size of ``docs``."""
    n_buckets = max(_MIN_BUCKETS, docs.count() // _DOCS_PER_BUCKET)
    return lambda name, df: Section.write(df, f"{folder}/{name}", key, n_buckets).read()


def build_release_pages(
    docs: DataFrame | Sources, write_section: SectionWriter
) -> ReleasePages:
    """Build the sections of every film page and persist them with ``write_section``."""
    sources = Sources.of(docs)

    def build_section(name: str) -> DataFrame:
        return write_section(
            name,
            releases.SECTIONS[name](
                sources.weeks if name == "series" else sources.firsts
            ),
        )

    tasks = (partial(build_section, name) for name in ReleasePages._fields)
    return ReleasePages(*run_concurrently(sources.weeks.sparkSession, *tasks))


def build_person_pages(
    docs: DataFrame | Sources,
    role: Role,
    write_section: SectionWriter,
    ids: DataFrame | None = None,
) -> PersonPages:
    """Build the page sections for everyone in a role, or only ``ids``, and persist them with ``write_section``.

    Headers are computed last, from the persisted sections, so they are consistent with the rest of the page.
    """
    sources = Sources.of(docs)
    spark = sources.weeks.sparkSession

    def build_films_and_genres() -> list[DataFrame]:
        person_films = people.get_person_films(sources.films, role, ids)
        return run_concurrently(
            spark,
            lambda: write_section(
                "films", people.build_filmography(person_films, role)
            ),
            lambda: write_section(
                "genres", people.compute_genre_mix(person_films, role)
            ),
        )

    (films, genres), years = run_concurrently(
        spark,
        build_films_and_genres,
        lambda: write_section(
            "years",
            people.compute_yearly_takings(sources.films, role, sources.weeks, ids),
        ),
    )
    headers = people.build_page_headers(
        role, films, genres, years, people.totals(sources.films, role)
    )
    return PersonPages(write_section("headers", headers), films, genres, years)


def _write(
    df: DataFrame, folder: str, sort_by: Sequence[str], partition_by: Sequence[str]
) -> None:
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
    output_df.write.partitionBy(*partition_by).parquet(folder)
