"""Takings forecasts. Both models predict a multiplier on a known amount.

The log multiplier is a sum of piecewise linear effects, fitted by ridge regression in a
single pass over the training rows.
"""

from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.learning.holdout import (
    FIRST_TEST_YEAR,
    EvaluationResult,
    get_latest_run_weeks,
)
from marquee.plans.workspace import materialize


class _ModelSpec(NamedTuple):
    """Specification of a model that predicts ``label``, defined as ``ln(actual / takings)``."""

    # Maps each input's SQL expression to its knots. The effect is linear between knots and constant
    # outside them, and nulls get a separate indicator feature.
    effects: dict[str, tuple[float, ...]]
    # Labels are clipped to this range, so that a few outlier weeks cannot distort the fit.
    usual_range: tuple[float, float]
    # SQL aggregate over the training rows that gives the baseline's constant prediction.
    baseline: str


_SIZE_AND_QUALITY_KNOTS = {
    "nanvl(rating, NULL)": (4, 5, 6, 7, 8, 9),
    "ln(takings)": (5, 6, 7, 9, 13, 17),
    "ln(try_divide(takings, screens))": (2, 4, 6, 8, 10),
}

_NEXT_WEEK_MODEL = _ModelSpec(
    effects={
        **_SIZE_AND_QUALITY_KNOTS,
        "n_weeks": (1, 2, 3, 6, 12, 20, 40),
        "change": (-1.5, -0.8, -0.5, -0.2, 0.1, 0.4),
        "usual_change": (-1, -0.7, -0.45, -0.25, -0.1, 0.1),
        # Word of mouth: a well-rated film may grow in its second week, and then in its third.
        "if(n_weeks = 1, nanvl(rating, NULL), NULL)": (4, 6, 7, 9),
        "if(n_weeks = 2, change, NULL)": (-0.8, 0, 0.3),
    },
    usual_range=(-1.2, 0.7),
    baseline="percentile_approx(label, 0.5)",
)

_FINAL_TOTAL_MODEL = _ModelSpec(
    effects={**_SIZE_AND_QUALITY_KNOTS, "takings_cumul / takings": (1, 1.2, 1.5, 3)},
    usual_range=(0, 4),
    baseline="avg(label)",
)


def forecast_next_week(
    docs: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> EvaluationResult:
    """Forecast the following week's takings for each week from ``first_test_year`` onwards.

    Features use only the release's current and earlier weeks. The baseline applies the
    training set's median change to every week.
    """
    run_window = Window.partitionBy("release_id").orderBy("n_weeks")

    def get_takings_at(offset: int) -> Column:
        is_adjacent = (
            F.lead("n_weeks", offset).over(run_window)
            == F.col("n_weeks").cast("bigint") + offset
        )
        return F.when(is_adjacent, F.lead("takings", offset).over(run_window))

    change = F.col("change")
    examples = (
        get_latest_run_weeks(docs, "year", "takings", "screens", "rating")
        .filter(F.col("takings") > 0)
        .withColumns(
            {
                "actual": get_takings_at(1),
                "change": F.ln(F.col("takings") / get_takings_at(-1)),
            }
        )
        .withColumn(
            "usual_change",
            F.avg(F.when(change.isNotNull(), _clip(change, -1.5, 1))).over(run_window),
        )
        .filter(F.col("actual").isNotNull())
    )
    return _train_and_evaluate(
        _NEXT_WEEK_MODEL, examples, ["release_id", "n_weeks"], first_test_year
    )


def predict_final_total(
    docs: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> EvaluationResult:
    """Predict domestic totals from the opening week alone, for releases opening in ``first_test_year`` or later.

    The baseline multiplies opening takings by the training set's geometric mean multiplier.
    """
    openings = docs.filter(F.col("n_weeks") == 1).withColumnRenamed(
        "total_domestic", "actual"
    )
    examples = get_latest_run_weeks(
        openings, "year", "takings", "takings_cumul", "screens", "rating", "actual"
    )
    valid_examples = examples.filter((F.col("takings") > 0) & (F.col("actual") > 0))
    return _train_and_evaluate(
        _FINAL_TOTAL_MODEL, valid_examples, ["release_id"], first_test_year
    )


def _train_and_evaluate(
    spec: _ModelSpec, examples: DataFrame, keys: list[str], first_test_year: int
) -> EvaluationResult:
    """Train on the years before ``first_test_year`` and predict ``actual`` for the rest.

    The reported metric is mean absolute error in log space.
    """
    output_columns = [*keys, "takings", "actual"]
    input_exprs = (
        f"double({expr}) AS input_{i}" for i, expr in enumerate(spec.effects)
    )
    examples = materialize(
        examples.selectExpr(
            *output_columns, "year", "ln(actual / takings) AS label", *input_exprs
        )
    )
    train_df = examples.filter(F.col("year") < first_test_year)
    n_train, baseline_label = train_df.selectExpr("count(*)", spec.baseline).first()
    predicted_label = _fit(spec, train_df) if n_train else F.lit(0.0)
    test_df = examples.filter(F.col("year") >= first_test_year)
    return EvaluationResult(
        predictions=test_df.select(
            *output_columns,
            (F.col("takings") * F.exp(predicted_label)).alias("predicted"),
        ),
        report=test_df.agg(
            F.count("*").alias("n_tested"),
            F.avg(F.abs(F.col("label") - predicted_label)).alias("error"),
            F.avg(F.abs(F.col("label") - (baseline_label or 0.0))).alias(
                "baseline_error"
            ),
        ),
    )


def _build_feature_exprs(spec: _ModelSpec) -> list[str]:
    """Build SQL features for each input: a null indicator, and its value clipped to each knot interval."""
    features = []
    for i, knots in enumerate(spec.effects.values()):
        features.append(f"double(input_{i} IS NULL)")
        features += [
            f"least(greatest(input_{i}, {low}D), {high}D)"
            for low, high in pairwise(knots)
        ]
    return features


def _fit(spec: _ModelSpec, train_df: DataFrame) -> Column:
    """Fit the regression and return the predicted ``label`` as an expression over the input columns."""
    features = _build_feature_exprs(spec)
    labelled_points = train_df.select(
        _clip(F.col("label"), *spec.usual_range).alias("label"),
        array_to_vector(F.array(*map(F.expr, features))).alias("features"),
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(labelled_points)
    # Round the coefficients, because their last digits depend on the order in which partitions were summed.
    terms = [
        f"{weight:.6f}D * {feature}"
        for weight, feature in zip(model.coefficients, features)
    ]
    return _clip(
        F.expr(" + ".join([f"{model.intercept:.6f}D", *terms])), *spec.usual_range
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
