"""A positional inverted index with phrase and proximity search, using only built-in Spark functions.

The index is a Parquet table of postings: ``term``, ``document`` and ``position``. As in a search engine,
it is partitioned by document. Each task inverts its input into one segment, with postings clustered by term.
Indexing therefore needs no shuffle, and no task holds the entire posting list of a frequent term.

A posting's position minus the term's offset in a phrase is a candidate start position. A search intersects the
candidates of each phrase's rarest terms, then looks up the other terms only in the remaining documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.keyed import broadcast_if_small, lookup_join
from marquee.plans.ordering import top
from marquee.plans.workspace import materialize, materialize_with_count

# Lowercase letters, digits and all non-ASCII characters. The equivalent negated class is several times slower in Java.
_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]++"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# End-of-document sentinel whose posting stores the document key. Words are never empty, so it cannot collide.
_END_TOKEN = ""


def words(text_col: str) -> Column:
    """Tokenise text into words, lowercasing only A-Z. Null text gives an empty array."""
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def split_on_word_boundaries(text: Column) -> Column:
    """Split text into separators and :func:`words`, preserving case. Word ``n`` is at ``2n + 1`` (both 0-based)."""
    pattern = f"(?i){_WORD}"
    pairs = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda a, b: F.array(a, b),
    )
    return F.array_compact(F.flatten(pairs))


class PositionalIndex:
    """An index backed by the postings in one folder, plus any folders added with :meth:`extended`.

    Searches read only the postings, so an index can be reused for any number of searches.
    """

    def __init__(self, spark: SparkSession, *folders: str):
        self.folders = folders
        self._postings = spark.read.parquet(*folders)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        key_col: str = "doc_id",
        text_col: str = "text",
    ) -> "PositionalIndex":
        """Index every word in ``docs`` and write the postings to a new ``folder``.

        Each row gets a unique ``document`` id, even if its key is null or duplicated.
        """
        _write_postings(docs.select(key_col, text_col), folder, first_document=0)
        return cls(docs.sparkSession, folder)

    def extended(
        self,
        docs: DataFrame,
        folder: str,
        key_col: str = "doc_id",
        text_col: str = "text",
    ) -> "PositionalIndex":
        """Index additional ``docs`` in a new ``folder`` and return the combined index. Key types must match.

        Existing postings are not rewritten, so only new documents are indexed and a failure leaves this index intact.
        """
        (max_document_id,) = self.documents().agg(F.max("document")).first()
        _write_postings(
            docs.select(key_col, text_col),
            folder,
            first_document=(max_document_id or 0) + 1,
        )
        return PositionalIndex(docs.sparkSession, *self.folders, folder)

    def documents(self) -> DataFrame:
        """Return each ``document`` with its ``key`` and ``n_words``."""
        sentinels = self._postings.filter(F.col("term") == _END_TOKEN)
        return sentinels.select(
            "document", "key", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0, n_rarest: int = 2) -> DataFrame:
        """Find all matches of ``phrases``, given as rows of a unique ``phrase`` id and its ``words``.

        A match contains the words in order, with at most ``slop`` intervening words in total; 0 matches exact
        phrases. Returns ``document``, ``phrase`` and the 0-based ``positions`` of the words. If several matches
        start at the same word, the one with the earliest positions is returned. ``n_rarest`` is the
        number of posting lists intersected first, and affects only performance.
        """
        if slop < 0 or not 1 <= n_rarest < 64:
            raise ValueError("slop must be 0 or more, and n_rarest from 1 to 63")
        length = F.size("words").alias("length")
        terms, n_terms = materialize_with_count(
            phrases.select(
                "phrase", length, F.posexplode("words").alias("offset", "term")
            )
        )
        vocabulary = broadcast_if_small(terms.select("term").distinct(), n_terms)
        postings = self._postings.drop("key").join(vocabulary, "term", "left_semi")

        # A term missing from the corpus has a null count and sorts first, so its phrase gets no candidate starts.
        term_counts = lookup_join(
            terms, postings.groupBy("term").count(), ["term"], "left"
        )
        rarest_terms = top(term_counts, ["count", "offset"], ["phrase"], n_rarest)
        rarest_terms = materialize(rarest_terms.withColumnRenamed("position", "rarity"))
        starts = materialize(
            _intersect_postings(
                postings, broadcast_if_small(rarest_terms, n_terms), n_rarest, slop
            )
        )

        candidate_docs, n_candidates = materialize_with_count(
            starts.select("document").distinct()
        )
        candidate_postings = postings.join(
            broadcast_if_small(candidate_docs, n_candidates), "document", "left_semi"
        )
        return _occurrences(
            starts.join(broadcast_if_small(terms, n_terms), "phrase"),
            candidate_postings,
            slop,
        )


def _write_postings(docs: DataFrame, folder: str, first_document: int) -> None:
    docs_with_ids = docs.toDF("key", "text").withColumn(
        "document", F.monotonically_increasing_id() + first_document
    )
    terms = F.posexplode(F.array_append(words("text"), _END_TOKEN)).alias(
        "position", "term"
    )
    postings = docs_with_ids.select("document", terms, "key")
    postings = postings.withColumn(
        "key", F.when(F.col("term") == _END_TOKEN, F.col("key"))
    )
    # Sort by a numeric hash so that Spark can use radix sort.
    postings.sortWithinPartitions(F.hash("term")).write.option(
        "compression", "zstd"
    ).parquet(folder)


def _intersect_postings(
    postings: DataFrame, rarest_terms: DataFrame, n_rarest: int, slop: int
) -> DataFrame:
    """Intersect the rarest terms' posting lists to find candidate starts per ``document`` and ``phrase``."""
    latest_start = F.col("position") - F.col("offset")
    return (
        postings.join(rarest_terms, "term")
        .withColumn("start", F.explode(F.sequence(latest_start - slop, latest_start)))
        .groupBy("document", "phrase", "start", "length")
        .agg(F.expr("bit_count(bit_or(shiftleft(1L, rarity)))").alias("n_lists"))
        .filter(F.col("n_lists") == F.least("length", F.lit(n_rarest)))
        .select("document", "phrase", "start")
    )


def _occurrences(
    expected_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Verify candidate starts against the postings, keeping those where all expected terms appear in order."""
    min_position = F.col("start") + F.col("offset")
    term_matches = (
        expected_terms.withColumn(
            "position", F.explode(F.sequence(min_position, min_position + slop))
        )
        .join(postings, ["document", "position", "term"], "left_semi")
        .groupBy("document", "phrase", "start", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "position"))).alias("places")
        )
    )

    def append_if_next(acc: Column, term_match: Column) -> Column:
        is_after_previous = term_match["position"] > F.coalesce(
            F.try_element_at(acc, F.lit(-1)), F.lit(-1)
        )
        is_next = (term_match["offset"] == F.size(acc)) & is_after_previous
        return F.when(is_next, F.array_append(acc, term_match["position"])).otherwise(
            acc
        )

    matches = term_matches.withColumn(
        "positions", F.aggregate("places", F.array().cast("array<int>"), append_if_next)
    )
    is_full_match = (F.size("positions") == F.col("length")) & (
        F.get("positions", 0) == F.col("start")
    )
    return matches.filter(is_full_match).select("document", "phrase", "positions")
