"""Pseudonymisation of PII and secrets with synthetic surrogates, using built-in Spark functions.

Unlike placeholders, surrogates keep the text natural and preserve referential integrity: all mentions
of a value get the same surrogate throughout the corpus, distinct values get distinct surrogates, and
no surrogate collides with a value detected anywhere in the corpus.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.entities import (
    may_contain_entities,
    extract_name_words,
    with_candidates,
    with_values,
)
from marquee.llm.surrogate_formats import with_candidate_surrogate, match_mention_format
from marquee.plans.keyed import lookup_join, intersect_keys
from marquee.plans.workspace import materialize, materialize_with_count

_MAX_ATTEMPTS = 64
_ENTITY_KEY = ["kind", "value"]
_EMPTY_ENTITIES_SQL = (
    "CAST(array() AS array<struct<kind: string, start: bigint, length: int>>)"
)


def replace_entities(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace entities in ``text`` with surrogates and add ``entities``: each surrogate's kind, start and length.

    Names keep their gender and script, and identifiers keep their format and valid check digits. See
    :mod:`~marquee.llm.entities` for what is detected. Output is deterministic for a given ``secret`` and corpus.
    The secret appears in the query plan, so protect Spark's logs as you would the secret. If no unused
    surrogate is available, given names are hyphenated and identifiers are lengthened.

    Texts without entities, including null and empty texts, are unchanged, and empty input produces empty
    output. Texts are scanned without truncation. Duplicate rows are preserved and get identical texts. Other
    columns pass through unchanged, except that an existing ``entities`` column is overwritten.
    """
    rows = docs.select(F.struct("*").alias("row"))
    content = F.col("row")[text]
    candidate_rows = rows.filter(may_contain_entities(content)).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    candidate_rows = materialize(with_candidates(candidate_rows, content))

    gap_lengths = F.transform("gaps", lambda gap: F.length(gap))
    with_gaps = F.zip_with(
        "candidates",
        gap_lengths,
        lambda candidate, gap: candidate.withField("gap_before", gap),
    )
    candidates = candidate_rows.select(
        "row_id", F.posexplode(F.array_compact(with_gaps))
    ).select("row_id", "pos", "col.*")
    names = extract_name_words(candidate_rows, "row_id").withColumnRenamed(
        "kind", "name_kind"
    )
    classified = candidates.withColumn("word", F.lower("mention")).join(
        names, ["row_id", "word"], "left"
    )
    candidates = materialize(
        classified.withColumn("kind", F.coalesce("kind", "name_kind")).select(
            *candidates.columns
        )
    )
    mentions = with_values(candidates.filter(F.col("kind").isNotNull()))
    replaced = lookup_join(
        mentions, assign_surrogates(mentions, secret), _ENTITY_KEY
    ).withColumn(
        "mention",
        F.concat(
            "label",
            match_mention_format(F.col("surrogate"), F.col("body"), F.col("kind")),
        ),
    )
    row_mentions = _aggregate_mentions_by_row(
        replaced.select(*candidates.columns).union(
            candidates.filter(F.col("kind").isNull())
        )
    )
    joined = candidate_rows.drop("candidates").join(row_mentions, "row_id", "left")
    segments = F.zip_with(
        "gaps",
        F.coalesce("mentions", F.array()),
        lambda gap, mention: F.concat_ws("", gap, mention),
    )
    updated_row = F.col("row").withField(f"`{text}`", F.concat_ws("", segments))
    updated_row = updated_row.withField(
        "entities", F.coalesce("entities", F.expr(_EMPTY_ENTITIES_SQL))
    )
    unchanged_docs = docs.filter(~may_contain_entities(F.col(text))).withColumn(
        "entities", F.expr(_EMPTY_ENTITIES_SQL)
    )
    return unchanged_docs.union(joined.select(updated_row.alias("row")).select("row.*"))


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``value``) pair in ``mentions``.

    Each attempt generates a candidate for every pending value. A candidate is rejected if it collides with
    a real value or an assigned surrogate. If several values share a candidate, the smallest value gets it.
    """
    pending, _ = materialize_with_count(mentions.select(*_ENTITY_KEY).distinct())
    reserved = pending.select(F.col("value").alias("surrogate"))
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        candidates, _ = materialize_with_count(
            with_candidate_surrogate(pending, secret, attempt)
        )
        winners = candidates.groupBy("surrogate").agg(
            F.min(F.struct(*_ENTITY_KEY)).alias("winner")
        )
        winners = winners.join(
            intersect_keys(reserved, candidates, ["surrogate"]),
            "surrogate",
            "left_anti",
        )
        resolved = lookup_join(candidates, winners, ["surrogate"], "left")
        resolved = materialize(
            resolved.withColumn(
                "winner", F.col("winner").eqNullSafe(F.struct(*_ENTITY_KEY))
            )
        )
        assigned.append(resolved.filter("winner").drop("winner"))
        pending = resolved.filter("NOT winner")
        reserved = reserved.union(assigned[-1].select("surrogate"))
        if not pending.count():
            return reduce(DataFrame.union, assigned)
    raise RuntimeError(
        "the corpus holds so many values of one format that no surrogates are left for them"
    )


def _aggregate_mentions_by_row(candidates: DataFrame) -> DataFrame:
    """Collect the rewritten ``mentions`` of each ``row_id`` in order, with the updated spans in ``entities``."""
    length = F.length("mention")
    end = F.sum(F.col("gap_before") + length).over(
        Window.partitionBy("row_id").orderBy("pos")
    )
    span = F.struct("kind", (end - length).alias("start"), length.alias("length"))
    with_spans = candidates.withColumn(
        "entity", F.when(F.col("kind").isNotNull(), span)
    )
    sorted_mentions = F.sort_array(F.collect_list(F.struct("pos", "mention", "entity")))
    return with_spans.groupBy("row_id").agg(
        sorted_mentions["mention"].alias("mentions"),
        F.array_compact(sorted_mentions["entity"]).alias("entities"),
    )
