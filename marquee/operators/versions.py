"""Find related releases: versions of the same film, and films with similar casts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.roles import get_cast_members
from marquee.plans.components import connected_components
from marquee.plans.keyed import lookup_join, set_fingerprint
from marquee.plans.ordering import add_row_number
from marquee.plans.workspace import materialize


def group_film_versions(docs: DataFrame) -> DataFrame:
    """Group releases into films, linking them transitively by poster, or by title and director."""
    director_id = F.col("director.director_id")
    match_keys = F.array(
        F.when(F.col("poster").isNotNull(), F.array("poster")),
        F.when(
            F.col("title").isNotNull() & director_id.isNotNull(),
            F.array("title", director_id),
        ),
    )
    release_keys = docs.select(
        "release_id", F.explode(match_keys).alias("identity")
    ).distinct()
    films = connected_components(
        release_keys, "release_id", "identity"
    ).withColumnsRenamed({"component": "film_id", "component_size": "n_versions"})
    release_takings = docs.groupBy("release_id").agg(
        F.max("takings_cumul").alias("takings")
    )
    by_film = films.join(release_takings, "release_id").groupBy("film_id")
    return lookup_join(
        films, by_film.agg(F.sum("takings").alias("film_takings")), ["film_id"]
    )


def similar_casts(
    docs: DataFrame, threshold: float = 0.5, min_size: int = 3
) -> DataFrame:
    """Return all pairs of releases whose full casts have a Jaccard similarity of at least ``threshold``.

    The result is exact. Identical casts are deduplicated, and casts are compared only if they share
    one of their rarest actors, which avoids generating every pair of a prolific actor's films
    (prefix filtering: Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
    detection", 2008).
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    members = materialize(get_cast_members(docs, "full_cast"))
    casts = (
        members.groupBy("release_id")
        .agg(
            F.count("*").alias("size"), set_fingerprint("actor_id").alias("fingerprint")
        )
        .filter(F.col("size") >= min_size)
    )
    # Identify each distinct cast by its smallest release id.
    cast_ids = casts.groupBy("size", "fingerprint").agg(
        F.min("release_id").alias("cast_id")
    )
    releases = materialize(
        lookup_join(casts, cast_ids, ["size", "fingerprint"]).drop("fingerprint")
    )
    distinct_casts = releases.filter(F.col("release_id") == F.col("cast_id"))
    cast_actors = lookup_join(members, distinct_casts, ["release_id"]).drop(
        "release_id"
    )
    frequencies = cast_actors.groupBy("actor_id").agg(F.count("*").alias("n_casts"))
    # An actor in a single cast cannot be shared, and only counts towards that cast's size.
    cast_actors = materialize(
        lookup_join(cast_actors, frequencies.filter(F.col("n_casts") > 1), ["actor_id"])
    )

    candidate_pairs = _count_shared_actors(
        _generate_candidate_pairs(cast_actors, threshold), cast_actors
    )
    self_pairs = distinct_casts.select(
        *_suffix_columns(["cast_id", "size"], "x"),
        *_suffix_columns(["cast_id", "size"], "y"),
        F.col("size").alias("n_shared"),
    )
    n_shared = F.col("n_shared")
    similar_pairs = (
        candidate_pairs.unionByName(self_pairs)
        .withColumn(
            "similarity", n_shared / (F.col("size_x") + F.col("size_y") - n_shared)
        )
        .filter(F.col("similarity") >= threshold)
    )
    return _expand_to_release_pairs(similar_pairs, releases)


def _suffix_columns(names: list[str], suffix: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_{suffix}") for name in names]


def _generate_candidate_pairs(cast_actors: DataFrame, threshold: float) -> DataFrame:
    """Return the cast pairs that could reach the threshold, with the larger cast as ``x``.

    Actors are numbered within each cast by descending frequency. If two casts' rarest shared
    actor has position p in either cast, their overlap is at most p.
    """
    lower_bound = Fraction(int(threshold * 1000), 1000)
    numerator = lower_bound.numerator
    denominator = lower_bound.denominator
    ranked_actors = add_row_number(
        cast_actors, [F.desc("n_casts"), "actor_id"], ["cast_id"]
    )
    position, size = F.col("position"), F.col("size")
    columns = ["cast_id", "size", "position"]
    prefix_x = ranked_actors.filter(position * denominator >= size * numerator).select(
        "actor_id", *_suffix_columns(columns, "x")
    )
    prefix_y = ranked_actors.filter(
        position * (denominator + numerator) >= size * 2 * numerator
    ).select("actor_id", *_suffix_columns(columns, "y"))
    max_overlap = F.least("position_x", "position_y")
    size_x, size_y = F.col("size_x"), F.col("size_y")
    return (
        lookup_join(prefix_x, prefix_y, ["actor_id"])
        .filter(
            (size_x > size_y)
            | ((size_x == size_y) & (F.col("cast_id_x") > F.col("cast_id_y")))
        )
        .filter(
            max_overlap * (denominator + numerator) >= (size_x + size_y) * numerator
        )
        .select("cast_id_x", "size_x", "cast_id_y", "size_y")
        .distinct()
    )


def _count_shared_actors(candidates: DataFrame, cast_actors: DataFrame) -> DataFrame:
    """Add ``n_shared`` by looking up each actor of the smaller cast in the larger one."""
    actors_x, actors_y = (
        cast_actors.select(*_suffix_columns(["cast_id"], side), "actor_id")
        for side in "xy"
    )
    candidate_actors = lookup_join(candidates, actors_y, ["cast_id_y"])
    shared_actors = lookup_join(
        candidate_actors, actors_x, ["cast_id_x", "actor_id"], "left_semi"
    )
    return shared_actors.groupBy(*candidates.columns).agg(
        F.count("*").alias("n_shared")
    )


def _expand_to_release_pairs(cast_pairs: DataFrame, releases: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated casts into the corresponding release pairs."""
    for side in "xy":
        cast_releases = releases.select(
            *_suffix_columns(["cast_id", "release_id"], side)
        )
        cast_pairs = lookup_join(cast_releases, cast_pairs, [f"cast_id_{side}"])
    x = F.col("release_id_x")
    y = F.col("release_id_y")
    return cast_pairs.filter(
        (F.col("cast_id_x") != F.col("cast_id_y")) | (x < y)
    ).select(
        F.least(x, y).alias("release_a"),
        F.greatest(x, y).alias("release_b"),
        "n_shared",
        "similarity",
    )
