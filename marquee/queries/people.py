"""Queries for actor and director pages and collaboration graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.publish import publish_person_pages
from marquee.operators import costars, people
from marquee.operators.roles import Role
from marquee.plans.workspace import new_scratch_path
from marquee.queries._inputs import read_docs

_SUMMARY_COLUMNS = ("top_genre", "domestic", "world", "share_pct", "best_year")


def publish_cast_pages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write every actor's films, genre mix, yearly takings and header, and return the headers."""
    pages = publish_person_pages(
        read_docs(spark, data_dir), Role.ACTOR, output or new_scratch_path(spark)
    )
    return pages.headers.select(
        "actor_id",
        "name",
        "img_link",
        "n_films",
        "newest_release_id",
        *_SUMMARY_COLUMNS
    )


def publish_director_pages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write every director's films, genre mix, yearly takings and header, and return the headers."""
    docs = read_docs(spark, data_dir)
    pages = publish_person_pages(docs, Role.DIRECTOR, output or new_scratch_path(spark))
    return pages.headers.select(
        "director_id", "name", "n_films", "release_ids", *_SUMMARY_COLUMNS
    )


def cast_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's image link and films, newest first."""
    films = people.get_person_films(read_docs(spark, data_dir), Role.ACTOR)
    return people.build_filmography(films, Role.ACTOR)


def director_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's films, newest first."""
    films = people.get_person_films(read_docs(spark, data_dir), Role.DIRECTOR)
    return people.build_filmography(films, Role.DIRECTOR)


def person_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by genre for each actor and director."""
    docs = read_docs(spark, data_dir)
    actors, directors = (
        people.compute_genre_mix_from_docs(docs, role)
        .withColumnRenamed(role.id_column, "person_id")
        .select(F.lit(role.value).alias("kind"), "*")
        for role in (Role.ACTOR, Role.DIRECTOR)
    )
    return actors.unionByName(directors)


def cast_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly takings of each main actor's films."""
    return people.compute_yearly_takings(read_docs(spark, data_dir), Role.ACTOR)


def director_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly takings of each director's films."""
    return people.compute_yearly_takings(read_docs(spark, data_dir), Role.DIRECTOR)


def cast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute domestic and worldwide totals across each actor's main roles."""
    return people.totals(read_docs(spark, data_dir), Role.ACTOR)


def director_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute domestic and worldwide totals across each director's films."""
    return people.totals(read_docs(spark, data_dir), Role.DIRECTOR)


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recurring pairs of director and main actor, with their films' takings."""
    return people.rank_director_actor_pairs(read_docs(spark, data_dir))


def person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person, with the spelling variants and namesakes that make name searches ambiguous."""
    return people.build_person_directory(read_docs(spark, data_dir))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star graph."""
    return costars.costar_components(read_docs(spark, data_dir))


def costar_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main actor's PageRank centrality in the co-star graph."""
    return costars.costar_influence(read_docs(spark, data_dir))


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main actor's degrees of separation from the most prolific main actor."""
    return costars.costar_distance(read_docs(spark, data_dir))
