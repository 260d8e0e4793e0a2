"""Detect and repair data quality issues caused by unchecked inserts and overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.formatting import format_rating
from marquee.operators.releases import HISTORY_ORDER
from marquee.operators.roles import is_enriched
from marquee.plans.keyed import get_last_per_key, lookup_join, split_by_bloom_filter
from marquee.plans.ordering import add_neighbour
from marquee.plans.workspace import materialize
from marquee.schemas import WEEK_KEY

# A change in any of these columns starts a new version in the enrichment history.
TRACKED_COLUMNS = ("title", "rating", "total_domestic", "total_world")


def get_latest_week_records(docs: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest stored record for each release and week."""
    return get_last_per_key(
        docs.select(*WEEK_KEY, "doc_id", *columns), WEEK_KEY, "doc_id"
    )


def dedup_weeks(docs: DataFrame) -> DataFrame:
    """Deduplicate by release and week, keeping the full latest record and adding duplicate metrics.

    ``copies`` is the number of stored documents, ``excess_takings`` is the amount by which the dropped
    duplicates inflated sums, and ``revised`` indicates whether the duplicates differ in any amount.

    Duplicates are detected from the keys alone, so nearly all other documents avoid a sort and a shuffle.
    """
    key_counts = docs.groupBy(*WEEK_KEY).agg(
        F.count("*").alias("copies"), F.count("doc_id").alias("ids")
    )
    candidates, unique_docs = split_by_bloom_filter(
        docs, key_counts.filter("copies > 1 OR ids = 0"), WEEK_KEY
    )
    takings = F.col("takings")
    cumul = F.col("takings_cumul")
    # Use expressions rather than 0 and False so that null amounts propagate, as they do for duplicates.
    excess = takings - takings
    revised = (takings < takings) | (cumul < cumul)
    non_key_columns = docs.drop(*WEEK_KEY).columns
    return _aggregate_duplicate_weeks(candidates).union(
        unique_docs.select(*WEEK_KEY, *non_key_columns, F.lit(1), excess, revised)
    )


def _aggregate_duplicate_weeks(docs: DataFrame) -> DataFrame:
    non_key_struct = F.struct(*(name for name in docs.columns if name not in WEEK_KEY))
    takings_differ, cumuls_differ = (
        F.min(name) < F.max(name) for name in ("takings", "takings_cumul")
    )
    return (
        docs.groupBy(*WEEK_KEY)
        .agg(
            F.max_by(non_key_struct, "doc_id").alias("kept"),
            F.count("*").alias("copies"),
            (F.sum("takings") - F.max_by("takings", "doc_id")).alias("excess_takings"),
            (takings_differ | cumuls_differ).alias("revised"),
        )
        .select(*WEEK_KEY, "kept.*", "copies", "excess_takings", "revised")
    )


def find_quality_issues(docs: DataFrame) -> DataFrame:
    """Return one row per document and ``finding`` that would distort a ranking or break a film's page."""
    cumul = F.col("takings_cumul")
    domestic = F.col("total_domestic")
    credited_ids = F.coalesce("full_cast.actor_id", F.array().cast("array<string>"))
    uncredited_leads = F.array_except(
        F.array_compact("main_cast.actor_id"), credited_ids
    )
    row_checks = {
        "cumul_below_takings": cumul < F.col("takings"),
        "cumul_above_total": cumul > domestic,
        "domestic_above_world": domestic > F.col("total_world"),
        "no_genres": is_enriched()
        & (F.coalesce(F.array_size("genres"), F.lit(0)) == 0),
        "lead_not_in_cast": F.array_size(uncredited_leads) > 0,
    }
    previous = F.col("neighbour")
    sequence_checks = {
        "repeated_week": (previous["year"] == F.col("year"))
        & (previous["week"] == F.col("week")),
        "cumul_fell": cumul < previous["takings_cumul"],
    }
    # Evaluate row-level checks first so the cast arrays are dropped before the shuffle and sort by release.
    flagged = docs.withColumns(row_checks).select(
        "release_id", *HISTORY_ORDER, cumul, *row_checks
    )
    return (
        add_neighbour(
            flagged, HISTORY_ORDER, ["release_id"], ["year", "week", "takings_cumul"]
        )
        .withColumns(sequence_checks)
        .unpivot(
            ["doc_id", "release_id"],
            [*row_checks, *sequence_checks],
            "finding",
            "applies",
        )
        .filter("applies")
        .select("doc_id", "finding", "release_id")
    )


def build_enrichment_history(items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each release's tracked columns from cleaned release items.

    Items are ordered by fetch time, so late-arriving items are sequenced correctly.
    """
    release_key = ["release_id"]
    snapshots = materialize(
        items.withColumn("rating", format_rating(F.col("rating"))).select(
            *release_key, "fetched_at", "item_id", *TRACKED_COLUMNS
        )
    )
    changes = materialize(
        add_neighbour(
            snapshots, ["fetched_at", "item_id"], release_key, TRACKED_COLUMNS
        )
        .filter(~F.col("neighbour").eqNullSafe(F.struct(*TRACKED_COLUMNS)))
        .select(
            *release_key,
            *TRACKED_COLUMNS,
            "fetched_at",
            F.col("position").alias("item_no"),
        )
    )
    versions = add_neighbour(
        changes, ["item_no"], release_key, ["item_no", "fetched_at"], step=1
    )
    end_positions = snapshots.groupBy(*release_key).agg(
        (F.count("*") + 1).alias("end_no")
    )
    return lookup_join(versions, end_positions, release_key).select(
        *release_key,
        F.col("position").cast("int").alias("version"),
        *TRACKED_COLUMNS,
        (F.coalesce("neighbour.item_no", "end_no") - F.col("item_no")).alias("n_items"),
        F.col("fetched_at").alias("valid_from"),
        F.col("neighbour.fetched_at").alias("valid_to"),
    )
