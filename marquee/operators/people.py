"""Page sections for actors and directors, and analyses across both roles."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.formatting import share_pct
from marquee.functions.parsing import parse_release_date
from marquee.operators.roles import Role, explode_billed_people, select_cast_fields
from marquee.operators.year_end import compute_evolution_values
from marquee.plans.keyed import lookup_join, winner
from marquee.plans.ordering import add_row_number, add_rank, ranking_order
from marquee.plans.workspace import materialize

# Film columns shown in a filmography. Each distinct combination within a release counts as a separate film.
FILM_COLUMNS = (
    "release_id",
    "title",
    "poster",
    "release_date",
    "total_domestic",
    "total_world",
    "genres",
)
_FILM_KEY = ("release_id", "release_date", "film")


class PersonPages(NamedTuple):
    """The sections of person pages, each keyed by the role's id column and ``name``."""

    headers: DataFrame
    films: DataFrame
    genres: DataFrame
    years: DataFrame


class PersonFilms(NamedTuple):
    """Credits linking people to a ``film`` and its ``released_on`` date, plus a film lookup table.

    For actors the join is deferred so that titles and posters are not sorted along with every credit.
    """

    credits: DataFrame
    films: DataFrame

    def showing(self, credits: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return ``credits`` with the given film columns, joining in any that are missing."""
        missing = [name for name in columns if name not in credits.columns]
        return (
            lookup_join(credits, self.films.select(*_FILM_KEY, *missing), _FILM_KEY)
            if missing
            else credits
        )


def get_person_films(
    docs: DataFrame, role: Role, ids: DataFrame | None = None
) -> PersonFilms:
    """Return the distinct films of each person with an id and a name, optionally filtered to ``ids``.

    An actor's page uses one portrait, the minimum ``img_link``, and only includes credits with that link.
    """
    return _build_person_films(docs, role, ids=ids)


def compute_genre_mix_from_docs(docs: DataFrame, role: Role) -> DataFrame:
    """Run :func:`compute_genre_mix` on documents, saving a scan and a join if no other section is needed."""
    return compute_genre_mix(_build_person_films(docs, role, carried=["genres"]), role)


def _build_person_films(
    docs: DataFrame,
    role: Role,
    carried: Sequence[str] = (),
    ids: DataFrame | None = None,
) -> PersonFilms:
    """Build credits and films. Actor credits include the ``carried`` film columns; director credits include all."""
    film_hash = F.xxhash64(
        *(part for name in FILM_COLUMNS for part in (F.isnull(name), F.col(name)))
    )
    keyed_docs = docs.withColumn("film", film_hash)
    has_id_and_name = F.col(role.id_column).isNotNull() & (F.col("name") != "")
    released_on = parse_release_date(F.col("release_date")).alias("released_on")
    if role is Role.DIRECTOR:
        credits = _filter_by_ids(
            explode_billed_people(docs, role, *FILM_COLUMNS)
            .filter(has_id_and_name)
            .distinct(),
            role,
            ids,
        ).select("*", released_on)
    else:
        # The cast repeats in every weekly document, so deduplicate and parse dates before exploding it.
        cast = select_cast_fields("full_cast", *role.person, "img_link").alias("cast")
        casts = (
            keyed_docs.select(*_FILM_KEY, *carried, cast)
            .distinct()
            .select("*", released_on)
        )
        entries = casts.select(
            F.inline("cast"), *_FILM_KEY, *carried, "released_on"
        ).filter(has_id_and_name)
        portraits = _filter_by_ids(
            entries.groupBy(*role.person).agg(F.min("img_link").alias("img_link")),
            role,
            ids,
        )
        credits = lookup_join(
            entries, portraits, [*role.person, "img_link"], "left_semi"
        ).distinct()
    return PersonFilms(
        materialize(credits), keyed_docs.select("film", *FILM_COLUMNS).distinct()
    )


def _filter_by_ids(df: DataFrame, role: Role, ids: DataFrame | None) -> DataFrame:
    return df if ids is None else lookup_join(df, ids, [role.id_column], "left_semi")


def build_filmography(person_films: PersonFilms, role: Role) -> DataFrame:
    """Rank the output of :func:`get_person_films` by ``released_on``: newest ``position`` first, undated last."""
    newest_first = [F.desc_nulls_last("released_on"), "release_id"]
    ranked = add_rank(
        person_films.credits, newest_first, ["released_on", "release_id"], role.person
    )
    person_columns = person_films.credits.drop(
        *FILM_COLUMNS, "film", "released_on"
    ).columns
    return person_films.showing(ranked, FILM_COLUMNS).select(
        *person_columns, *FILM_COLUMNS, "released_on", "position"
    )


def compute_genre_mix(person_films: PersonFilms, role: Role) -> DataFrame:
    """Compute each person's film count and share per genre from the output of :func:`get_person_films`."""
    return (
        person_films.showing(person_films.credits, ["genres"])
        .select(*role.person, F.explode("genres").alias("genre"))
        .groupBy(*role.person, "genre")
        .agg(F.count("*").alias("films"))
        .withColumn(
            "share",
            F.col("films") / F.sum("films").over(Window.partitionBy(*role.person)),
        )
    )


def compute_yearly_takings(
    docs: DataFrame,
    role: Role,
    weeks: DataFrame | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Sum the yearly takings of the releases each person stars in or directs, optionally filtered to ``ids``.

    If chart figures are passed as ``weeks``, ``docs`` only needs to contain the film details.
    """
    if role is Role.DIRECTOR:
        releases = explode_billed_people(docs, role, "release_id").dropna().distinct()
    else:
        releases = _match_actor_releases(docs)
    yearly_takings = (
        lookup_join(
            releases,
            compute_evolution_values(docs if weeks is None else weeks),
            ["release_id"],
        )
        .groupBy(*role.person, "year")
        .agg(F.sum("takings").alias("takings"))
    )
    return _filter_by_ids(yearly_takings, role, ids)


def totals(docs: DataFrame, role: Role) -> DataFrame:
    """Sum the lifetime takings of the films each person stars in or directs, by id across name variants."""
    return (
        explode_billed_people(
            docs, role, "release_id", "title", "total_domestic", "total_world"
        )
        .drop("name")
        .filter(F.col(role.id_column).isNotNull())
        .distinct()
        .groupBy(role.id_column)
        .agg(
            F.count("*").alias("n_films"),
            F.coalesce(F.sum("total_domestic"), F.lit(0)).alias("domestic"),
            F.coalesce(F.sum("total_world"), F.lit(0)).alias("world"),
        )
        .withColumn("share_pct", share_pct(F.col("domestic"), F.col("world")))
    )


def build_page_headers(
    role: Role,
    films: DataFrame,
    genres: DataFrame,
    years: DataFrame,
    person_totals: DataFrame,
) -> DataFrame:
    """Build one header per person, summarizing their filmography, genre mix, yearly takings and totals."""
    if role is Role.ACTOR:
        role_aggs = [
            F.min("img_link").alias("img_link"),
            F.min_by("release_id", "position").alias("newest_release_id"),
        ]
    else:
        sorted_releases = F.sort_array(
            F.collect_list(F.struct("position", "release_id"))
        )
        role_aggs = [sorted_releases["release_id"].alias("release_ids")]
    top_genres = genres.groupBy(*role.person).agg(
        winner("genre", "films").alias("top_genre")
    )
    best_years = years.groupBy(*role.person).agg(
        winner("year", "takings").alias("best_year")
    )
    people = (
        films.groupBy(*role.person)
        .agg(F.count("*").alias("n_films"), *role_aggs)
        .join(top_genres, role.person, "left")
        .join(best_years, role.person, "left")
    )
    with_totals = lookup_join(
        people, person_totals.drop("n_films"), [role.id_column], "left"
    )
    return with_totals.fillna(0, ["domestic", "world"])


def person_page(docs: DataFrame, role: Role, person_id: str, name: str) -> PersonPages:
    """Build one person's page directly from the documents, processing only the releases that credit them."""
    if role is Role.DIRECTOR:
        is_credited = F.col("director.director_id") == person_id
    else:
        in_full_cast = F.array_contains("full_cast.actor_id", person_id)
        is_credited = in_full_cast | F.array_contains("main_cast.actor_id", person_id)
    person_docs = docs.filter(is_credited)
    all_weeks = lookup_join(
        docs, person_docs.select("release_id").distinct(), ["release_id"], "left_semi"
    )

    is_person = (F.col(role.id_column) == person_id) & (F.col("name") == name)
    all_person_films = get_person_films(person_docs, role)
    person_films = all_person_films._replace(
        credits=all_person_films.credits.filter(is_person)
    )
    films = build_filmography(person_films, role)
    genres = compute_genre_mix(person_films, role)
    years = compute_yearly_takings(all_weeks, role).filter(is_person)
    return PersonPages(
        build_page_headers(role, films, genres, years, totals(person_docs, role)),
        films,
        genres,
        years,
    )


def rank_director_actor_pairs(docs: DataFrame, min_releases: int = 2) -> DataFrame:
    """Rank each director's main cast actors by shared takings, for pairs with at least ``min_releases`` releases."""
    collaborations = (
        docs.select(
            "release_id",
            "director.director_id",
            F.explode("main_cast.actor_id").alias("actor_id"),
        )
        .filter(F.col("director_id") != F.col("actor_id"))
        .distinct()
    )
    releases = docs.groupBy("release_id").agg(
        F.max("takings_cumul").alias("takings"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    pairs = (
        lookup_join(collaborations, releases, ["release_id"])
        .groupBy("director_id", "actor_id")
        .agg(
            F.count("*").alias("n_releases"),
            F.sum("takings").alias("takings"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
        .filter(F.col("n_releases") >= min_releases)
    )
    return add_row_number(
        materialize(pairs), ranking_order("takings", "actor_id"), ["director_id"]
    )


def build_person_directory(docs: DataFrame) -> DataFrame:
    """Build one row per id across both roles, with its canonical name and variant, namesake and credit counts."""
    credits = materialize(get_person_credits(docs))
    credit_counts = (
        credits.select("person_id", "credit", "release_id")
        .distinct()
        .groupBy("person_id")
        .agg(
            *(
                F.count_if(F.col("credit") == credit_type).alias(credit_type)
                for credit_type in _CREDIT_TYPES
            )
        )
    )
    canonical_names = get_canonical_names(credits)
    namesakes = canonical_names.groupBy("name").agg(
        (F.count("*") - 1).alias("n_namesakes")
    )
    return (
        lookup_join(
            credit_counts.join(canonical_names, "person_id", "left"),
            namesakes,
            ["name"],
            "left",
        )
        .fillna(0, ["n_spellings", "n_namesakes"])
        .select("person_id", "name", "n_spellings", "n_namesakes", *_CREDIT_TYPES)
    )


_CREDIT_TYPES = ("directed", "acted", "starred")


def get_canonical_names(credits: DataFrame) -> DataFrame:
    """Return each id's ``n_spellings`` in :func:`get_person_credits` and the ``name`` used in the most releases."""
    return (
        credits.filter(F.col("name").isNotNull())
        .groupBy("person_id", "name")
        .agg(F.count_distinct("release_id").alias("n_releases"))
        .groupBy("person_id")
        .agg(
            winner("name", "n_releases").alias("name"),
            F.count("*").alias("n_spellings"),
        )
    )


def get_person_credits(docs: DataFrame) -> DataFrame:
    """Return ``(release_id, credit, person_id, name)`` rows for the director, full cast and main cast."""

    def to_person_array(cast_column: str) -> Column:
        return select_cast_fields(cast_column, "actor_id", "name").cast(
            "array<struct<person_id:string,name:string>>"
        )

    director = F.array(
        F.struct(F.col("director.director_id").alias("person_id"), "director.name")
    )
    return (
        docs.select(
            "release_id",
            director,
            to_person_array("full_cast"),
            to_person_array("main_cast"),
        )
        .toDF("release_id", *_CREDIT_TYPES)
        .distinct()
        .unpivot("release_id", _CREDIT_TYPES, "credit", "people")
        .select("release_id", "credit", F.inline("people"))
        .filter(F.col("person_id").isNotNull())
    )


def _match_actor_releases(docs: DataFrame) -> DataFrame:
    """Match actors to releases whose main cast contains their id and name, not necessarily in one entry.

    Only an id with multiple name variants can match the name of another entry. Its candidates are
    limited to names in the same cast that sort between its minimum and maximum variant, which
    avoids joining every variant of a prolific actor with every cast they appear in.
    """
    person_key = Role.ACTOR.person
    cast_key = ["release_id", "cast_id"]
    casts = docs.select(
        "release_id", select_cast_fields("main_cast", *person_key).alias("cast")
    ).distinct()
    casts = casts.withColumn("cast_id", F.xxhash64("cast.name"))
    entries = casts.select(*cast_key, F.inline("cast")).filter(
        F.col("actor_id").isNotNull()
    )
    people = entries.select(*person_key).distinct()
    name_ranges = people.groupBy("actor_id").agg(
        F.min("name").alias("low"),
        F.max("name").alias("high"),
        F.count("*").alias("n_spellings"),
    )
    multi_name_entries = lookup_join(
        entries.drop("name"), name_ranges.filter("n_spellings > 1"), ["actor_id"]
    )
    cast_names = casts.select(
        *cast_key, F.array_compact("cast.name").alias("names")
    ).distinct()
    names_in_range = F.filter(
        "names", lambda name: name.between(F.col("low"), F.col("high"))
    )
    candidates = lookup_join(multi_name_entries, cast_names, cast_key).select(
        "actor_id", F.explode(names_in_range).alias("name"), "release_id"
    )
    direct_matches = entries.select(*person_key, "release_id").dropna()
    return direct_matches.union(
        lookup_join(candidates, people, person_key, "left_semi")
    ).distinct()
