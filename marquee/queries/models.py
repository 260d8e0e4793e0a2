"""Forecasting, classification and recommendation queries.

Queries that are evaluated against a simple baseline write the report to their ``output`` directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.publish import publish
from marquee.learning import genres, multipliers, related, run_shapes
from marquee.learning.holdout import EvaluationResult
from marquee.plans.workspace import materialize, new_scratch_path
from marquee.queries._inputs import read_docs
from marquee.sources.tables import read_table

log = logging.getLogger(__name__)


def forecast_next_week(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Forecast each release's next-week takings from 2020 onward, training on earlier years."""
    return _report_and_get_predictions(
        multipliers.forecast_next_week(read_docs(spark, data_dir)), output
    )


def predict_final_total(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Predict the domestic total of each release from 2020 onward, based on its opening week."""
    predictions = _report_and_get_predictions(
        multipliers.predict_final_total(read_docs(spark, data_dir)), output
    )
    return predictions.withColumnRenamed("takings", "opening")


def predict_genres(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Predict a genre from the summary of each release that has no genre or dates from 2020 onward."""
    return _report_and_get_predictions(
        genres.predict_genres(read_docs(spark, data_dir)), output
    )


def cluster_run_shapes(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Cluster releases by takings curve (front-loaded, steady, sleeper), and write each cluster's mean curve."""
    clustering = run_shapes.cluster_run_shapes(read_docs(spark, data_dir))
    publish(clustering.clusters, f"{output or new_scratch_path(spark)}/clusters")
    return clustering.releases


def related_releases(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Recommend related films for each film's page, based on shared people, genres and themes."""
    return related.recommend_related_releases(
        related.build_film_features(read_docs(spark, data_dir)), size
    )


def suggestion_quality(
    spark: SparkSession, data_dir: str, size: int = 5, output: str = ""
) -> DataFrame:
    """Write a report comparing the recommendations' hit rate on page views with a top-grossing baseline."""
    features = materialize(related.build_film_features(read_docs(spark, data_dir)))
    views = read_table(spark, data_dir, "page_views")
    report = related.evaluate_recommendations(
        related.recommend_related_releases(features, size), features, views, size
    )
    return publish(report, f"{output or new_scratch_path(spark)}/report")


def _report_and_get_predictions(result: EvaluationResult, output: str) -> DataFrame:
    report_dir = f"{output or new_scratch_path(result.report.sparkSession)}/report"
    publish(result.report, report_dir)
    log.info("the comparison with the baseline is in %s", report_dir)
    return result.predictions
