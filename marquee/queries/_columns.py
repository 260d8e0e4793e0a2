"""Output columns and projections shared by several queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.formatting import format_rating
from marquee.schemas import DOUBLE, WEEK_KEY

# Chart columns in display order.
CHART_COLUMNS = (
    "release_id",
    "year",
    "week",
    "week_year",
    "rank",
    "rank_last_week",
    "title",
    "takings",
    "takings_diff_pct",
    "takings_cumul",
    "screens",
    "screens_diff",
    "n_weeks",
    "distributor",
)


def shown(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` from a DataFrame with film details, exposing nested fields as flattened columns.

    ``director_name`` and ``director_id`` come from the director struct, and ``n_cast`` and ``n_main``
    are the cast array sizes. A double-typed ``rating`` is returned as null for unrated films.
    """
    derived_columns = {
        "director_name": F.col("director.name"),
        "director_id": F.col("director.director_id"),
        "n_cast": F.array_size("full_cast.name"),
        "n_main": F.array_size("main_cast.name"),
    }
    if df.schema["rating"].dataType == DOUBLE:
        derived_columns["rating"] = format_rating(F.col("rating"))
    return df.withColumns(derived_columns).select(*columns)


def select_merge_outcome(docs: DataFrame) -> DataFrame:
    """Select each document's chart metrics and its merge action: ``inserted``, ``updated`` or ``kept``."""
    action = (
        F.when(F.col("merged_item_id").isNull(), "kept")
        .when(F.col("chart_item_id").isNull(), "updated")
        .otherwise("inserted")
    )
    return docs.select(
        *WEEK_KEY,
        action.alias("action"),
        F.col("merged_item_id").alias("item_id"),
        "title",
        "takings",
        "takings_cumul",
        "screens",
        "distributor",
        "total_domestic",
    )
