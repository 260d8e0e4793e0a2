"""Repair data that distorts rankings and pages: duplicate weeks, inconsistent details and variant spellings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.people import get_person_credits, get_canonical_names
from marquee.operators.quality import get_latest_week_records
from marquee.operators.releases import latest_details
from marquee.operators.roles import is_enriched
from marquee.plans.keyed import lookup_join, winner
from marquee.plans.workspace import materialize, materialize_with_count
from marquee.schemas import CHART, DETAIL_COLUMNS, ENRICHMENT, WEEK_DOCS, WEEK_KEY

_CAST_COLUMNS = ("full_cast", "main_cast")


class RepairResult(NamedTuple):
    """The result of :func:`repair`."""

    documents: DataFrame
    """The repaired documents, with ``n_renamed`` counting the renamed director and cast entries in each."""
    people: DataFrame
    """Mapping from each replaced ``spelling`` (possibly null) of a ``person_id`` to its ``replacement``."""
    distributors: DataFrame
    """Mapping from each replaced distributor ``spelling`` to its ``replacement``."""


def repair(docs: DataFrame) -> RepairResult:
    """Deduplicate weeks to their latest record, apply each release's latest details, and standardize names.

    A person's canonical name is the one used for their id in the most releases. Distributors that differ only in
    case or surrounding spaces get the spelling used in the most documents. All choices are based on the unrepaired
    documents, with ties broken by the smallest value. The operation is idempotent.
    """
    person_mapping, _ = materialize_with_count(_build_person_name_mapping(docs))
    distributor_mapping, _ = materialize_with_count(
        _build_distributor_name_mapping(docs)
    )
    canonical_names = person_mapping.select("person_id", "replacement").distinct()
    details = materialize(latest_details(docs, *DETAIL_COLUMNS))

    # Rename cast members once per release, and deduplicate its weeks using only the chart columns.
    chart_columns = [name for name in CHART.names if name not in WEEK_KEY]
    weeks = get_latest_week_records(docs, *chart_columns).drop("title")
    enriched = lookup_join(
        weeks,
        _apply_person_names(details, "release_id", canonical_names),
        ["release_id"],
    )
    unenriched = lookup_join(
        docs.filter(~is_enriched()),
        details.select("release_id"),
        ["release_id"],
        "left_anti",
    )
    repaired = enriched.unionByName(
        _apply_person_names(
            get_latest_week_records(unenriched, *chart_columns, *ENRICHMENT.names),
            "doc_id",
            canonical_names,
        )
    )

    joined = lookup_join(
        repaired,
        distributor_mapping.withColumnRenamed("spelling", "distributor"),
        ["distributor"],
        "left",
    )
    documents = joined.withColumn(
        "distributor", F.coalesce("replacement", "distributor")
    )
    return RepairResult(
        documents.select(*WEEK_DOCS.names, "n_renamed"),
        person_mapping,
        distributor_mapping,
    )


def _build_person_name_mapping(docs: DataFrame) -> DataFrame:
    credits = materialize(get_person_credits(docs))
    spellings = credits.select("person_id", F.col("name").alias("spelling")).distinct()
    canonical_names = get_canonical_names(credits).select(
        "person_id", F.col("name").alias("replacement")
    )
    return lookup_join(spellings, canonical_names, ["person_id"]).filter(
        "NOT spelling <=> replacement"
    )


def _build_distributor_name_mapping(docs: DataFrame) -> DataFrame:
    spelling_counts = (
        docs.groupBy(F.col("distributor").alias("spelling")).count().dropna()
    )
    spellings = spelling_counts.withColumn("plain", F.lower(F.trim("spelling")))
    canonical_names = spellings.groupBy("plain").agg(
        winner("spelling", "count").alias("replacement")
    )
    return (
        lookup_join(spellings, canonical_names, ["plain"])
        .filter("spelling != replacement")
        .select("spelling", "replacement")
    )


def _apply_person_names(
    rows: DataFrame, key: str, canonical_names: DataFrame
) -> DataFrame:
    """Apply ``canonical_names`` to directors and casts. Each row's lookup map is bounded by its own credits."""
    person_ids = F.array(
        F.array("director.director_id"), *(f"{cast}.actor_id" for cast in _CAST_COLUMNS)
    )
    credits = rows.select(
        key,
        F.explode(F.array_distinct(F.flatten(F.array_compact(person_ids)))).alias(
            "person_id"
        ),
    )
    names_by_id = F.map_from_entries(
        F.collect_list(F.struct("person_id", "replacement"))
    ).alias("names")
    name_maps = (
        lookup_join(credits, canonical_names, ["person_id"])
        .groupBy(key)
        .agg(names_by_id)
    )

    def resolve_name(entry: Column, id_field: str = "actor_id") -> Column:
        return F.coalesce(F.try_element_at("names", entry[id_field]), entry["name"])

    def count_renamed(entries: Column | str, id_field: str = "actor_id") -> Column:
        changed = F.filter(
            entries,
            lambda entry: ~resolve_name(entry, id_field).eqNullSafe(entry["name"]),
        )
        return F.zeroifnull(F.array_size(changed))

    director = F.col("director")
    return rows.join(name_maps, key, "left").withColumns(
        {
            "n_renamed": sum(
                map(count_renamed, _CAST_COLUMNS),
                count_renamed(F.array(director), "director_id"),
            ),
            "director": director.withField(
                "name", resolve_name(director, "director_id")
            ),
            **{
                cast: F.transform(
                    cast, lambda entry: entry.withField("name", resolve_name(entry))
                )
                for cast in _CAST_COLUMNS
            },
        }
    )
