"""Shared helpers for time-based holdout evaluation: train on earlier years and test on later ones."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from marquee.plans.keyed import get_last_per_key

FIRST_TEST_YEAR = 2020


class EvaluationResult(NamedTuple):
    """A model's predictions for the held-out rows, and a single-row report comparing it with a baseline."""

    predictions: DataFrame
    report: DataFrame


def get_latest_run_weeks(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest document for each release and week of its run."""
    keys = ["release_id", "n_weeks"]
    return get_last_per_key(
        docs.select(*keys, "doc_id", *columns), keys, "doc_id"
    ).drop("doc_id")
