"""Spelling suggestions for plain-text searches that return no results.

An *edit* is a single-character insertion, deletion or substitution, or a transposition of adjacent characters.
All one-edit variants of a query are combined into one pattern. Each variant preserves most of the query, so an
index can prune candidates as it does for any other search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.trigrams import SEARCH_KEY
from marquee.plans.ordering import top

# Words and names without regex metacharacters. Shorter queries would match most labels within one edit.
_PLAIN_TEXT_PATTERN = r"\A[\p{L}\p{M}\p{N} ',-]{4,64}\z"


def is_plain_text(query_column: str) -> Column:
    """Check whether a query is plain text of a length eligible for suggestions."""
    return F.col(query_column).rlike(_PLAIN_TEXT_PATTERN)


def build_one_edit_pattern(query_column: str) -> Column:
    """Build a regex that matches a plain-text query within an edit distance of one."""
    query = F.col(query_column)

    def build_variants(position: Column) -> Column:
        def replace_substring(length: int, replacement: Column) -> Column:
            return F.concat(
                F.left(query, position - 1),
                replacement,
                F.substr(query, position + length),
            )

        transposed = F.reverse(F.substr(query, position, F.lit(2)))
        return F.array(
            replace_substring(0, F.lit(".")),
            replace_substring(1, F.lit(".?")),
            replace_substring(2, transposed),
        )

    alternatives = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(query)), build_variants)
    )
    return F.concat(F.lit("(?s)"), F.array_join(alternatives, "|"))


def select_closest_matches(fuzzy_matches: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` entries per search, ordered by length difference from the query, label and key."""
    length_diff = F.abs(F.length("label") - F.length("argument"))
    closest = top(
        fuzzy_matches.withColumn("surplus", length_diff),
        ["surplus", "label", "page_key"],
        SEARCH_KEY,
        limit,
    )
    return closest.select(*SEARCH_KEY, "position", "page_key", "label")
