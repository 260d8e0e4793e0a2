"""A trigram index over short texts, used to evaluate each pattern only on candidate matches.

The distinct texts of each ``route`` are hashed into *blocks* of bounded size. A posting list holds the *slots*
(array indices) of the texts in a block that contain a *gram*: a case-folded n-gram of up to three characters.
Even a gram present in every text produces only one small row per block, and lists are intersected per block.

Every text contains the empty gram. Patterns with no required literal look it up, so they need no special case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.matching import filter_matching_texts
from marquee.functions.required_text import GAP
from marquee.plans.keyed import lookup_join

SEARCH_KEY = ["route", "argument"]
BLOCK_KEY = ["route", "block"]

_GRAM_LENGTH = 3
_RUNNABLE_SEARCH_COLUMNS = [*SEARCH_KEY, "pattern", "for_java"]


def assign_block(text: str, n_texts: int, block_size: int) -> Column:
    """Hash a text to a ``block``, such that ``n_texts`` distinct texts form blocks of up to about ``block_size``."""
    return F.pmod(F.xxhash64(text), F.lit(n_texts // block_size + 1)).alias("block")


def collect_texts_by_block(texts: DataFrame) -> DataFrame:
    """Collect distinct ``(route, block, text)`` rows into a sorted ``texts`` array per block."""
    return (
        repartition_by_block(texts)
        .groupBy(*BLOCK_KEY)
        .agg(F.sort_array(F.collect_list("text")).alias("texts"))
    )


def repartition_by_block(rows: DataFrame) -> DataFrame:
    """Repartition by block, so that :func:`postings` can aggregate without shuffling n-grams."""
    # N-grams are many times larger than their source texts, so adaptive execution would plan too few tasks.
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *BLOCK_KEY
    )


def postings(blocks: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Build the posting list (``slots``) per block and ``gram``, optionally for the routes and grams in ``only``."""
    ngrams = (
        blocks.select(*BLOCK_KEY, F.posexplode("texts").alias("slot", "text"))
        .select(
            *BLOCK_KEY, "slot", _casefold_characters(F.col("text")).alias("characters")
        )
        .select(
            *BLOCK_KEY,
            "slot",
            F.explode(_all_ngrams(F.col("characters"))).alias("gram")
        )
    )
    if only is not None:
        ngrams = lookup_join(
            ngrams,
            only.select("route", "gram").distinct(),
            ["route", "gram"],
            "left_semi",
        )
    return ngrams.groupBy(*BLOCK_KEY, "gram").agg(F.collect_list("slot").alias("slots"))


def extract_required_ngrams(searches: DataFrame) -> DataFrame:
    """Return one row per ``gram`` required by each ``alternative`` of a search, with their count as ``n_grams``.

    ``searches`` must be valid rows from :func:`~marquee.functions.matching.with_translated_patterns`.
    """
    literals = F.transform(
        F.array_remove(F.split("text", GAP), ""), _casefold_characters
    )
    ngrams = F.array_distinct(
        F.flatten(F.transform(literals, lambda literal: _ngrams(literal, _GRAM_LENGTH)))
    )
    return (
        searches.select(
            *_RUNNABLE_SEARCH_COLUMNS,
            F.posexplode("required").alias("alternative", "text")
        )
        .withColumn(
            "grams", F.when(F.size(ngrams) > 0, ngrams).otherwise(F.array(F.lit("")))
        )
        .select(
            *_RUNNABLE_SEARCH_COLUMNS,
            "alternative",
            F.size("grams").alias("n_grams"),
            F.explode("grams").alias("gram")
        )
    )


def candidates(required_ngrams: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Return, per search and block, the ``slots`` that contain all n-grams of at least one alternative."""
    common_slots = F.reduce("lists", F.get("lists", 0), F.array_intersect)
    return (
        lookup_join(posting_lists, required_ngrams, ["route", "gram"])
        .groupBy(*_RUNNABLE_SEARCH_COLUMNS, "block", "alternative", "n_grams")
        .agg(F.collect_list("slots").alias("lists"))
        .filter(F.size("lists") == F.col("n_grams"))
        .groupBy(*_RUNNABLE_SEARCH_COLUMNS, "block")
        .agg(F.array_distinct(F.flatten(F.collect_list(common_slots))).alias("slots"))
        .filter(F.size("slots") > 0)
    )


def matches(candidate_slots: DataFrame, blocks: DataFrame) -> DataFrame:
    """Evaluate each search on its :func:`candidates` and return the ``block`` and ``text`` of every match.

    A null text indicates that the pattern ran into infinite recursion.
    """
    texts = F.transform("slots", lambda slot: F.get("texts", slot))
    evaluated = lookup_join(candidate_slots, blocks, BLOCK_KEY).select(
        *SEARCH_KEY, "block", filter_matching_texts(texts).alias("found")
    )
    return evaluated.select(
        *SEARCH_KEY,
        "block",
        F.explode(F.coalesce("found", F.array(F.lit(None)))).alias("text")
    )


def _casefold_characters(text: Column) -> Column:
    """Split text into case-folded characters.

    Both conversions are needed to map all cases of a letter to one form, regardless of its position in a word.
    """
    # Concatenating an empty string prevents the optimizer from dropping the inner conversion.
    return F.split(F.upper(F.concat(F.lower(text), F.lit(""))), "")


def _ngrams(characters: Column, length: int) -> Column:
    """Return all n-grams of the given ``length``, or the whole text if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(characters) - length + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(characters, start, length), "")
    )


def _all_ngrams(characters: Column) -> Column:
    multichar_ngrams = (
        _ngrams(characters, length) for length in range(2, _GRAM_LENGTH + 1)
    )
    return F.array_distinct(F.concat(F.array(F.lit("")), characters, *multichar_ngrams))
