"""Weekly analyses: charts computed from raw takings, and each release's chart runs.

The window functions operate on one row per release and week, so the number of weeks bounds each partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marquee.functions.periods import iso_week_start, iso_year, week_start
from marquee.operators.quality import get_latest_week_records
from marquee.plans.keyed import lookup_join
from marquee.plans.ordering import add_row_number, ranking_order
from marquee.plans.workspace import materialize
from marquee.schemas import WEEK_KEY


def compute_weekly_metrics(reports: DataFrame) -> DataFrame:
    """Aggregate per-showing cinema reports into the columns of a published weekly chart.

    Week-over-week metrics are null if the release has no row for the previous calendar week.
    """
    showings = (
        reports.dropna(subset=["release_id", "shown_at", "takings"])
        .select(
            "report_id",
            "release_id",
            "cinema_id",
            "takings",
            week_start(F.col("shown_at")).alias("monday"),
        )
        .distinct()
    )
    weekly_totals = showings.groupBy("release_id", "monday").agg(
        F.sum("takings").alias("takings"),
        F.count_distinct("cinema_id").alias("screens"),
    )
    ranked = add_row_number(
        materialize(weekly_totals),
        ranking_order("takings", "release_id"),
        ["monday"],
        "rank",
    )
    window = _release_window()
    return ranked.select(
        "release_id",
        iso_year(F.col("monday")).alias("year"),
        F.weekofyear("monday").alias("week"),
        "takings",
        "screens",
        F.sum("takings").over(window).alias("takings_cumul"),
        "rank",
        (F.datediff("monday", F.min("monday").over(window)) / 7 + 1)
        .cast("int")
        .alias("n_weeks"),
        _previous_week_value("rank").alias("rank_last_week"),
        (F.col("screens") - _previous_week_value("screens")).alias("screens_diff"),
        _takings_change_pct().alias("takings_diff_pct"),
    )


def compute_release_runs(docs: DataFrame) -> DataFrame:
    """Summarize each release's runs of consecutive chart appearances.

    A week with no chart at all does not end a run. ``legs`` is the ratio of the run's total
    takings to its first week's takings.
    """
    calendar = add_row_number(
        docs.select("year", "week").distinct(), ["year", "week"], name="chart_no"
    )
    weeks = lookup_join(
        get_latest_week_records(docs, "takings", "rank", "screens"),
        calendar,
        ["year", "week"],
    )
    release_window = Window.partitionBy("release_id")
    # Gaps and islands: chart number minus row number is constant within a run, so it identifies the run.
    charts_missed = F.col("chart_no") - F.row_number().over(
        release_window.orderBy("chart_no")
    )
    return (
        weeks.withColumn("charts_missed", charts_missed)
        .groupBy("release_id", "charts_missed")
        .agg(
            F.min_by("year", "chart_no").alias("start_year"),
            F.min_by("week", "chart_no").alias("start_week"),
            F.count("*").alias("weeks"),
            F.sum("takings").alias("takings"),
            F.min(F.when(F.col("rank") > 0, F.col("rank"))).alias("best_rank"),
            F.max("screens").alias("peak_screens"),
            F.try_divide(F.sum("takings"), F.min_by("takings", "chart_no")).alias(
                "legs"
            ),
        )
        .withColumn(
            "charts_missed",
            F.row_number().over(release_window.orderBy("charts_missed")),
        )
        .withColumnRenamed("charts_missed", "run_no")
    )


def find_chart_inconsistencies(
    docs: DataFrame, tolerance_pct: float = 0.1
) -> DataFrame:
    """Find published week-over-week metrics that do not reconcile with the stored previous week.

    A mismatch indicates that a week's figures were revised after loading. Returns one row per
    document and ``field``, with the ``published`` and ``recomputed`` values.
    """
    recomputed = {
        "rank_last_week": F.nullif(_previous_week_value("rank"), F.lit(0)),
        "screens_diff": F.col("screens") - _previous_week_value("screens"),
        "takings_diff_pct": _takings_change_pct(),
    }
    comparisons = {
        name: F.struct(name, value).cast(
            "struct<published: double, recomputed: double>"
        )
        for name, value in recomputed.items()
    }
    return (
        get_latest_week_records(docs, "rank", "screens", "takings", *recomputed)
        .withColumn("monday", iso_week_start(F.col("year"), F.col("week")))
        .withColumns(comparisons)
        .unpivot(["doc_id", *WEEK_KEY], list(comparisons), "field", "values")
        .select("doc_id", *WEEK_KEY, "field", "values.*")
        .filter(F.abs(F.col("published") - F.col("recomputed")) > tolerance_pct)
    )


def _release_window() -> WindowSpec:
    return Window.partitionBy("release_id").orderBy("monday")


def _previous_week_value(col_name: str) -> Column:
    """Return the release's value for the previous calendar week, or null if it has no row for that week."""
    is_consecutive = F.datediff("monday", F.lag("monday").over(_release_window())) == 7
    return F.when(is_consecutive, F.lag(col_name).over(_release_window()))


def _takings_change_pct() -> Column:
    previous_takings = _previous_week_value("takings")
    return F.try_divide((F.col("takings") - previous_takings) * 100.0, previous_takings)
