"""Regular-expression search over titles and names.

Patterns use Perl syntax and can match anywhere in the text. Matching is case- and
accent-sensitive, and null never matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.matching import contains_pattern, with_translated_patterns
from marquee.operators import trigrams
from marquee.operators.roles import Role, explode_billed_people, select_cast_fields
from marquee.operators.trigrams import SEARCH_KEY
from marquee.plans.keyed import lookup_join
from marquee.plans.ordering import add_rank
from marquee.plans.workspace import materialize, materialize_with_count

TITLE_ROUTE, CAST_ROUTE, DIRECTOR_ROUTE = ROUTES = (
    "title_search",
    "cast_search",
    "director_search",
)
ENTRY_COLUMNS = ["route", "page_key", "label"]


def search_titles(docs: DataFrame, pattern: str) -> DataFrame:
    """Return films with a matching title, ranked by title. An empty pattern matches every title."""
    matches = docs.filter(contains_pattern(pattern, F.col("title"))).select(
        "release_id",
        "title",
        "running_time",
        "poster",
        "summary",
        F.col("director.name").alias("director_name"),
        "director.director_id",
        "release_date",
    )
    sort_columns = ["title", "release_id"]
    return add_rank(matches.distinct(), sort_columns, tied_on=sort_columns)


def search_cast(docs: DataFrame, pattern: str) -> DataFrame:
    """Return actors with a matching name, one row per image link and film."""
    person_columns = ["actor_id", "name", "img_link"]
    entries = docs.select(
        F.inline(select_cast_fields("full_cast", *person_columns)),
        "release_id",
        "title",
    )
    return _find_matching_people(entries, person_columns, pattern)


def search_directors(docs: DataFrame, pattern: str) -> DataFrame:
    """Return directors with a matching name, one row per film."""
    entries = explode_billed_people(docs, Role.DIRECTOR, "release_id", "title")
    return _find_matching_people(entries, Role.DIRECTOR.person, pattern)


def search_batch(
    docs: DataFrame, requests: DataFrame, block_size: int = 1000
) -> DataFrame:
    """Validate each distinct logged search and, if it is valid, count the matching texts and releases.

    Distinct texts are indexed by the :mod:`~marquee.operators.trigrams` that the patterns require, in
    blocks of up to about ``block_size``. Each pattern is evaluated only on texts that contain its trigrams.
    """
    searches = materialize(
        with_translated_patterns(count_logged_searches(requests), ignore_case=False)
    )
    required_ngrams, _ = materialize_with_count(
        trigrams.extract_required_ngrams(searches.filter(is_runnable()))
    )
    occurrences = materialize(_get_searchable_texts(docs))
    is_text_row = F.col("release_id").isNull()
    texts = occurrences.filter(is_text_row)
    blocks = trigrams.collect_texts_by_block(
        texts.select("*", trigrams.assign_block("text", texts.count(), block_size))
    )
    candidate_slots = trigrams.candidates(
        required_ngrams, trigrams.postings(blocks, only=required_ngrams)
    )
    matches = materialize(trigrams.matches(candidate_slots, blocks))
    match_counts = (
        lookup_join(occurrences, matches, ["route", "text"])
        .groupBy(*SEARCH_KEY)
        .agg(
            F.count_if(is_text_row).alias("n_texts"),
            F.count_distinct("release_id").alias("n_releases"),
        )
    )
    recursion_failures = (
        matches.filter(F.col("text").isNull())
        .select(*SEARCH_KEY, F.lit(True).alias("endless"))
        .distinct()
    )
    is_valid = F.col("valid") & F.col("endless").isNull()
    count_columns = (
        F.when(is_valid, F.zeroifnull(name)).alias(name)
        for name in ("n_texts", "n_releases")
    )
    results = searches.join(match_counts, SEARCH_KEY, "left").join(
        recursion_failures, SEARCH_KEY, "left"
    )
    return results.select(
        *SEARCH_KEY, "requests", is_valid.alias("valid"), *count_columns
    )


def count_logged_searches(requests: DataFrame) -> DataFrame:
    """Count the logged search ``requests`` per ``route`` and ``argument``."""
    searches = requests.filter(
        F.col("route").isin(*ROUTES) & F.col("argument").isNotNull()
    )
    return searches.groupBy(*SEARCH_KEY).agg(F.count("*").alias("requests"))


def is_runnable() -> Column:
    """Check whether a translated search can return results. An empty pattern matches titles but not people."""
    return F.col("valid") & (
        (F.col("argument") != "") | (F.col("route") == TITLE_ROUTE)
    )


def build_search_entries(docs: DataFrame) -> DataFrame:
    """Return the distinct ``route``, ``page_key`` and ``label`` of searchable films, actors and directors."""
    return _explode_entries(_build_entry_arrays(docs).distinct()).distinct()


def find_existing_entries(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``entries`` (see :func:`build_search_entries`) present in ``docs``, in one scan if they are few."""
    return lookup_join(
        _explode_entries(_build_entry_arrays(docs)), entries, ENTRY_COLUMNS, "left_semi"
    ).distinct()


def _build_entry_arrays(docs: DataFrame) -> DataFrame:
    entry_arrays = (
        F.array(F.struct("release_id", "title")),
        select_cast_fields("full_cast", "actor_id", "name"),
        F.array(F.struct("director.director_id", "director.name")),
    )
    normalized_arrays = (
        entries.cast("array<struct<page_key:string,label:string>>")
        for entries in entry_arrays
    )
    return docs.select(*normalized_arrays).toDF(*ROUTES)


def _explode_entries(entry_arrays: DataFrame) -> DataFrame:
    entries = entry_arrays.unpivot([], ROUTES, "route", "entries").select(
        "route", F.inline("entries")
    )
    return entries.filter(F.col("label").isNotNull())


def _find_matching_people(
    entries: DataFrame, person_columns: list[str], pattern: str
) -> DataFrame:
    """Return the distinct matching entries with each person's ``n_films``. An empty pattern returns no rows."""
    films = entries.filter(
        contains_pattern(pattern, F.col("name")) if pattern else F.lit(False)
    ).distinct()
    return lookup_join(
        films,
        films.groupBy(*person_columns).agg(F.count("*").alias("n_films")),
        person_columns,
    )


def _get_searchable_texts(docs: DataFrame) -> DataFrame:
    """Return distinct ``(route, text, release_id)`` rows, plus one per route and text with a null ``release_id``."""
    return (
        docs.select(
            "release_id", F.array("title"), "full_cast.name", F.array("director.name")
        )
        .toDF("release_id", *ROUTES)
        .distinct()
        .unpivot("release_id", ROUTES, "route", "texts")
        .select("route", F.explode("texts").alias("text"), "release_id")
        .filter(F.col("text").isNotNull())
        .withColumn("release_id", F.explode(F.array("release_id", F.lit(None))))
        .distinct()
    )
