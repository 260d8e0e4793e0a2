"""Naive Bayes classifier that predicts a film's genre from its plot summary.

The model is a table with one row per word and genre, so neither the vocabulary nor the label set needs
a cap or has to fit on one machine. Weights are fixed-point integers, so sums do not depend on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.learning.holdout import FIRST_TEST_YEAR, EvaluationResult
from marquee.plans.keyed import get_last_per_key, lookup_join, winner
from marquee.plans.workspace import materialize

# Sentinel token added to every summary. Its counts are the films per genre, and its weights are the class priors.
_PRIOR_TOKEN = ""
_WEIGHT_SCALE = 1_000_000


def train_genre_model(films: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Learn a ``weight`` for each ``word`` and ``genre`` from the films' ``summary`` and ``genres``.

    A film is a training example for each of its genres. Per-genre word frequencies are interpolated with
    corpus frequencies weighted by ``smoothing`` (Jelinek-Mercer smoothing), so a word that was never
    seen with a genre has weight 0 and needs no row.
    """
    is_prior = F.col("word") == _PRIOR_TOKEN
    n = F.col("n")
    counts = materialize(
        films.select(
            F.array_distinct("genres").alias("genres"),
            F.explode(_words()).alias("word"),
        )
        .select("word", F.explode("genres").alias("genre"))
        .groupBy("word", "genre")
        .agg(F.count("*").alias("n"))
    )
    n_words = counts.filter(~is_prior).agg(F.sum(n)).first()[0] or 1
    genre_totals = counts.groupBy("genre").agg(
        F.sum(F.when(~is_prior, n)).alias("in_genre")
    )
    word_totals = counts.groupBy("word").agg(F.sum(n).alias("overall"))
    lift = (n / F.col("in_genre")) / (F.col("overall") / n_words)
    log_weight = F.when(is_prior, F.ln(n)).otherwise(
        F.log1p(lift * (1 - smoothing) / smoothing)
    )
    joined = lookup_join(
        lookup_join(counts, genre_totals, ["genre"]), word_totals, ["word"]
    )
    return materialize(
        joined.select(
            "word",
            "genre",
            F.round(log_weight * _WEIGHT_SCALE).cast("bigint").alias("weight"),
        )
    )


def classify(films: DataFrame, model: DataFrame) -> DataFrame:
    """Add the genre ``predicted`` from each release's full ``summary``, or null if the model has no genres."""
    predictions = (
        lookup_join(
            films.select("release_id", F.explode(_words()).alias("word")),
            model,
            ["word"],
        )
        .groupBy("release_id", "genre")
        .agg(F.sum("weight").alias("score"))
        .groupBy("release_id")
        .agg(winner("genre", "score").alias("predicted"))
    )
    return films.join(predictions, "release_id", "left")


def predict_genres(
    docs: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> EvaluationResult:
    """Predict a genre for each release that has a summary and is either in the test years or unlabelled.

    The baseline always predicts the most frequent genre in the training set.
    """
    with_summary = docs.select(
        "release_id", "doc_id", "year", "genres", "summary"
    ).dropna(subset=["summary"])
    is_labelled = F.coalesce(F.array_size("genres") > 0, F.lit(False))
    films = materialize(
        get_last_per_key(with_summary, ["release_id"], "doc_id").withColumn(
            "labelled", is_labelled
        )
    )
    is_train = F.col("labelled") & (F.col("year") < first_test_year)
    model = train_genre_model(films.filter(is_train))
    results = materialize(classify(films.filter(~is_train), model).drop("summary"))

    def is_hit(prediction: Column) -> Column:
        return F.when(
            F.col("labelled"), F.array_contains("genres", prediction.cast("string"))
        )

    hit = is_hit(F.col("predicted"))
    majority_genre = (
        model.filter(F.col("word") == _PRIOR_TOKEN)
        .agg(winner("genre", "weight"))
        .first()[0]
    )
    return EvaluationResult(
        predictions=results.select(
            "release_id", "labelled", "predicted", hit.alias("hit")
        ),
        report=results.agg(
            F.count(hit).alias("n_tested"),
            F.avg(hit.cast("int")).alias("hit_rate"),
            F.avg(is_hit(F.lit(majority_genre)).cast("int")).alias("baseline_hit_rate"),
        ),
    )


def summary_words() -> Column:
    """Tokenise ``summary`` into distinct lower-case words, in any Unicode script."""
    return F.array_remove(
        F.array_distinct(F.split(F.lower("summary"), r"[^\p{L}\p{M}\p{N}]+")), ""
    )


def _words() -> Column:
    return F.array_append(summary_words(), _PRIOR_TOKEN)
