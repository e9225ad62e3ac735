"""Hold-out accuracy: predictions matched to truth by key, never by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY_COLUMNS = ["n_truth", "n_scored", "coverage", "rmse", "mse", "mae"]


def accuracy_columns(truth_col: str = "rating", pred_col: str = "prediction"):
    err = F.col(pred_col) - F.col(truth_col)
    return [
        F.count(F.lit(1)).alias("n_truth"),
        F.count(F.col(pred_col)).alias("n_scored"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    ]


def _finish(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys,
        "n_truth",
        "n_scored",
        F.try_divide(F.col("n_scored").cast("double"), F.col("n_truth").cast("double")).alias("coverage"),
        F.sqrt("mse").alias("rmse"),
        "mse",
        "mae",
    )


def prediction_accuracy(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """RMSE, MSE and MAE over truth pairs with a non-null prediction, plus coverage."""
    joined = truth.select("user", "item", "rating").join(
        predictions.select("user", "item", "prediction"), ["user", "item"], "left"
    )
    return _finish(joined.agg(*accuracy_columns()))


def accuracy_by_method(per_method: dict[str, DataFrame], truth: DataFrame) -> DataFrame:
    """One ``prediction_accuracy`` row per named prediction table, with a ``method`` column."""
    out = None
    for name, preds in per_method.items():
        row = prediction_accuracy(preds, truth).select(F.lit(name).alias("method"), *ACCURACY_COLUMNS)
        out = row if out is None else out.unionByName(row)
    return out


def error_by_activity(per_model: dict[str, DataFrame], truth: DataFrame) -> DataFrame:
    """Each model's error for users with at least ``min_visits`` visits, for every number that occurs.

    ``truth`` has (user, item, rating, user_mean, visits).  ``mean_rmse`` is the
    error of predicting the user's mean for the same ratings.  Errors are added
    up per number of visits first; running sums over those give all thresholds.
    """
    scored = None
    for name, predictions in per_model.items():
        rows = truth.join(predictions.select("user", "item", "prediction"), ["user", "item"], "left").withColumn("model", F.lit(name))
        scored = rows if scored is None else scored.unionByName(rows)
    square = lambda guess: F.coalesce(F.sum(F.when(F.col("prediction").isNotNull(), F.pow(F.col(guess) - F.col("rating"), 2))), F.lit(0.0))
    sums = scored.groupBy("model", F.col("visits").alias("min_visits")).agg(
        F.count("*").alias("n_truth"), F.count("prediction").alias("n_scored"),
        square("prediction").alias("error"), square("user_mean").alias("mean_error"),
    )
    at_least = Window.partitionBy("model").orderBy(F.desc("min_visits"))
    running = sums.select("model", "min_visits", *[F.sum(c).over(at_least).alias(c) for c in ("n_truth", "n_scored", "error", "mean_error")])
    return running.select(
        "model", "min_visits", "n_truth", "n_scored", F.sqrt(F.try_divide("error", "n_scored")).alias("rmse"),
        F.sqrt(F.try_divide("mean_error", "n_scored")).alias("mean_rmse"),
    )
