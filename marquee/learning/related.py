"""Content-based recommendations of related films for every film page.

Two films can match on up to four facets: their director, their rarest shared main actor,
their rarest shared genre, and a theme (a pair of rare words found in both summaries). Each match is
weighted by inverse document frequency (IDF), ``ln(films / films with the value)``, and the score is the sum.

Blocking finds the exact top k without an all-pairs comparison. Every combination of a film's
features defines a block, such as "this director, a comedy". Any film in another's top k ranks
near the top of the block of all their shared features, because the films ahead of it in that block score
at least as high and win the tie-break. So only the top candidates of each block are needed.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.learning.genres import summary_words
from marquee.operators.roles import is_enriched
from marquee.plans.keyed import lookup_join, set_fingerprint, split_by_bloom_filter
from marquee.plans.ordering import add_neighbour, add_row_number, ranking_order, top
from marquee.plans.workspace import materialize

FACETS = ("director", "actor", "genre", "theme")

# A block is identified by a hash of its features (``shelf``), their total weight, and a bitmask of their facets.
_BLOCKING_COLUMNS = ("shelf", "weight", "facets")
_WEIGHT_SCALE = 1000
# A word pair is rare if its probability of co-occurring in a summary, assuming independence, is at most this.
_MAX_COOCCURRENCE_PROBABILITY = 3e-6
# Lower bound on the corpus size used for frequencies, since a smaller corpus cannot show that a pair is that rare.
_MIN_CORPUS_SIZE = 6500


def build_film_features(
    docs: DataFrame, pair_window: int | None = None, keywords: int = 4
) -> DataFrame:
    """Return each release's ``takings`` and one array of values per facet, from its latest details.

    Themes are the summary's rare word pairs, plus the pairs among its ``keywords`` rarest words regardless of
    frequency. By default the search is exhaustive, and at worst quadratic in the number of rare words per summary.
    For much longer texts, ``pair_window`` pairs each word with only that many next-rarest words, reducing recall.
    """
    lead_actor_ids = F.col("main_cast.actor_id").alias("leads")
    details = F.struct("director.director_id", lead_actor_ids, "genres", "summary")
    films = materialize(
        docs.groupBy("release_id")
        .agg(
            F.max("takings_cumul").alias("takings"),
            F.max_by(details, F.when(is_enriched(), F.col("doc_id"))).alias("details"),
        )
        .select("release_id", "takings", "details.*")
        .withColumns({"digest": F.unhex(F.md5("summary")), "words": summary_words()})
        .drop("summary")
    )
    facet_arrays = (
        F.array("director_id"),
        F.col("leads"),
        F.col("genres"),
        F.col("themes"),
    )
    features = (
        F.array_distinct(values).alias(facet)
        for facet, values in zip(FACETS, facet_arrays, strict=True)
    )
    themes = _find_rare_word_pairs(films, pair_window).union(
        _find_keyword_pairs(films, keywords)
    )
    themes = themes.groupBy("release_id").agg(
        F.flatten(F.collect_list("themes")).alias("themes")
    )
    return films.join(themes, "release_id", "left").select(
        "release_id", "takings", *features
    )


def recommend_related_releases(features: DataFrame, size: int = 5) -> DataFrame:
    """Return the top ``size`` recommendations, each with a ``reason``, per film from :func:`build_film_features`.

    Ties are broken by higher takings, so a film without details falls back to the top-grossing films.
    """
    # Use the tie-break rank as a surrogate key until the final joins, as it is far smaller than the id and takings.
    films = add_row_number(
        _with_facet_weights(materialize(features)),
        ranking_order("takings", "release_id"),
        name="film",
    )
    null_id_films = [
        film
        for (film,) in films.filter(F.isnull("release_id")).select("film").collect()
    ]
    # A full block supplies enough candidates on its own, so a film's lower-weight blocks can be pruned.
    full_block_weight = F.when(F.size("front") > size, F.col("weight")).otherwise(0)
    # Take one extra candidate, since a film may be among the top candidates of its own block.
    candidates = (
        _with_top_candidates(_build_blocking_keys(films), size + 1)
        .withColumn("enough", F.max(full_block_weight).over(Window.partitionBy("film")))
        .filter(F.col("weight") >= F.col("enough"))
        .select("film", "weight", "facets", F.explode("front").alias("other"))
        .filter(
            (F.col("film") != F.col("other"))
            & ~F.col("film").isin(null_id_films)
            & ~F.col("other").isin(null_id_films)
        )
        .groupBy("film", "other")
        .agg(
            (F.max("weight") / _WEIGHT_SCALE).alias("score"),
            F.bit_or("facets").alias("facets"),
        )
    )
    id_lookup = films.select("film", "release_id")
    top_k = top(candidates, [F.desc("score"), "other"], ["film"], size).join(
        id_lookup, "film"
    )
    top_k = lookup_join(top_k, id_lookup.toDF("other", "related_id"), ["other"])
    shared_facets = (
        F.when(F.bit_get("facets", F.lit(bit)) == 1, facet)
        for bit, facet in enumerate(FACETS)
    )
    reason = F.when(F.col("facets") == 0, "popular").otherwise(
        F.concat_ws(", ", *shared_facets)
    )
    return top_k.select(
        "release_id", "position", "related_id", "score", reason.alias("reason")
    )


def evaluate_recommendations(
    recommendations: DataFrame, features: DataFrame, views: DataFrame, size: int = 5
) -> DataFrame:
    """Compute the hit rate on the next film viewed, against a baseline of the ``size`` top-grossing films.

    A step is a transition between two known films within a visit. ``views`` is not used to build recommendations.
    """
    release_views = views.filter(
        "kind = 'release' AND visit_id IS NOT NULL"
    ).withColumnRenamed("page_key", "release_id")
    matched_views = materialize(
        lookup_join(
            release_views, features.select("release_id"), ["release_id"], "left_semi"
        )
    )
    transitions = (
        add_neighbour(
            matched_views,
            ["viewed_at", "view_id"],
            ["visit_id"],
            ["release_id"],
            step=1,
        )
        .groupBy("release_id", F.col("neighbour.release_id").alias("related_id"))
        .count()
        .filter(F.col("release_id") != F.col("related_id"))
    )
    top_grossing = (
        features.orderBy(*ranking_order("takings", "release_id"))
        .select("release_id")
        .limit(size + 1)
    )
    baseline_ids = F.lit([release_id for (release_id,) in top_grossing.collect()]).cast(
        "array<string>"
    )
    is_baseline_hit = F.array_contains(
        F.slice(F.array_remove(baseline_ids, F.col("release_id")), 1, size),
        F.col("related_id"),
    )

    def compute_hit_rate(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0)) / F.sum("count")

    return transitions.join(recommendations, ["release_id", "related_id"], "left").agg(
        F.zeroifnull(F.sum("count")).alias("n_steps"),
        compute_hit_rate(F.col("position").isNotNull()).alias("hit_rate"),
        compute_hit_rate(is_baseline_hit).alias("baseline_hit_rate"),
    )


def _find_rare_word_pairs(films: DataFrame, pair_window: int | None) -> DataFrame:
    """Find the rare word pairs that each film's summary shares with a different summary.

    Two films often share one rare word by chance, but hardly ever two. Summaries are never compared pairwise,
    and themes that occur in exactly the same set of summaries are deduplicated to one.
    """
    # Deduplicate the summaries and assign each a plot id before exploding their words.
    plots = films.filter(F.size("words") > 0).select("digest", "words").distinct()
    plots = materialize(plots.withColumn("plot", F.monotonically_increasing_id()))
    words = plots.select("plot", F.explode("words").alias("word"))
    max_count_product = (
        _MAX_COOCCURRENCE_PROBABILITY * max(plots.count(), _MIN_CORPUS_SIZE) ** 2
    )
    shared_words = (
        words.groupBy("word")
        .count()
        .filter(F.col("count").between(2, max_count_product / 2))
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "word"))).alias(
        "words"
    )

    plot_words = (
        lookup_join(words, shared_words, ["word"]).groupBy("plot").agg(rarest_first)
    )
    next_words = F.slice(
        "words",
        F.col("place") + 2,
        F.size("words") if pair_window is None else pair_window,
    )
    second_words = F.filter(
        next_words,
        lambda second: F.col("first.count") * second["count"] <= max_count_product,
    )["word"]
    plot_themes = materialize(
        plot_words.select("*", F.posexplode("words").alias("place", "first"))
        .select("plot", "first.word", F.explode(second_words).alias("second"))
        .select(
            "plot",
            F.concat_ws(" ", F.sort_array(F.array("word", "second"))).alias("theme"),
        )
    )
    shared_themes = (
        plot_themes.groupBy("theme")
        .agg(set_fingerprint("plot").alias("plots"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    deduplicated = lookup_join(
        plot_themes,
        shared_themes.groupBy("plots").agg(F.min("theme").alias("theme")),
        ["theme"],
        "left_semi",
    )
    themes = deduplicated.groupBy("plot").agg(F.collect_list("theme").alias("themes"))
    themes = themes.join(plots.select("plot", "digest"), "plot")
    return lookup_join(films.select("release_id", "digest"), themes, ["digest"]).select(
        "release_id", "themes"
    )


def _find_keyword_pairs(films: DataFrame, keywords: int) -> DataFrame:
    """Pair each summary's rarest shared words, so that identical summaries and those without rare words can match."""
    words = films.select("release_id", F.explode("words").alias("word"))
    shared_words = (
        words.groupBy("word").agg(F.count("*").alias("n_films")).filter("n_films > 1")
    )
    rarest_words = top(
        lookup_join(words, shared_words, ["word"]),
        ["n_films", "word"],
        ["release_id"],
        keywords,
    )
    pairs = (
        F.concat(F.get("keywords", i), F.lit(" "), F.get("keywords", j))
        for i, j in combinations(range(keywords), 2)
    )
    themes = F.when(F.size("keywords") == 1, F.col("keywords")).otherwise(
        F.array_compact(F.array(*pairs))
    )
    film_keywords = rarest_words.groupBy("release_id").agg(
        F.sort_array(F.collect_list("word")).alias("keywords")
    )
    return film_keywords.select("release_id", themes.alias("themes"))


def _with_facet_weights(films: DataFrame) -> DataFrame:
    """Attach an IDF ``weight`` to each facet value, dropping values that occur in only one film."""
    features = films.unpivot(
        ["release_id", "takings"], FACETS, "facet", "values"
    ).select("release_id", "takings", "facet", F.explode_outer("values").alias("value"))
    idf = F.round(F.ln(films.count() / F.col("n")) * _WEIGHT_SCALE).cast("int")
    weights = (
        features.groupBy("facet", "value")
        .agg(F.count("value").alias("n"))
        .filter(F.col("n") > 1)
        .select("facet", "value", F.struct("value", idf.alias("weight")).alias("trait"))
    )
    facet_arrays = (
        F.collect_list(F.when(F.col("facet") == facet, F.col("trait"))).alias(facet)
        for facet in FACETS
    )
    return (
        lookup_join(features, weights, ["facet", "value"], "left")
        .groupBy("release_id", "takings")
        .agg(*facet_arrays)
    )


def _build_blocking_keys(films: DataFrame) -> DataFrame:
    """Return one row per film and combination of at most one weighted value from each facet."""
    for facet in FACETS:
        films = films.withColumn(
            facet, F.explode(F.concat(facet, F.array(F.lit(None))))
        )

    def get_facet_mask(bit: int, facet: str) -> Column:
        return F.col(facet).isNotNull().cast("int") * 2**bit

    return films.select(
        "film",
        F.xxhash64(*(f"{facet}.value" for facet in FACETS)).alias("shelf"),
        sum(F.coalesce(f"{facet}.weight", F.lit(0)) for facet in FACETS).alias(
            "weight"
        ),
        sum(get_facet_mask(bit, facet) for bit, facet in enumerate(FACETS)).alias(
            "facets"
        ),
    )


def _with_top_candidates(film_blocks: DataFrame, k: int) -> DataFrame:
    """Return a row per ``film`` and block it shares with other films, with the block's top ``k`` films in ``front``.

    Most blocks have at most ``k`` films, so ``front`` already lists every member. Only larger blocks need a join.
    """
    blocks = materialize(
        top(film_blocks, ["film"], _BLOCKING_COLUMNS, k + 1)
        .groupBy(*_BLOCKING_COLUMNS)
        .agg(F.sort_array(F.collect_list("film")).alias("front"))
        .filter(F.size("front") > 1)
    )
    small_blocks = blocks.filter(F.size("front") <= k).withColumn(
        "film", F.explode("front")
    )
    large_blocks = blocks.filter(F.size("front") > k).withColumn(
        "front", F.slice("front", 1, k)
    )
    prefiltered, _ = split_by_bloom_filter(film_blocks, large_blocks, ["shelf"])
    return small_blocks.unionByName(
        lookup_join(prefiltered, large_blocks, _BLOCKING_COLUMNS)
    ).drop("shelf")
