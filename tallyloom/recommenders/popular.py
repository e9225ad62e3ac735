"""Popularity model: a user's mean rating plus the item's mean centred rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.recommenders.matrix import center, user_means


def popular_fit(train: DataFrame) -> DataFrame:
    """Per item: ``offset`` = mean of its raters' centred ratings, ``raters`` = their number."""
    return (
        center(train)
        .groupBy("item")
        .agg(F.avg("centered").alias("offset"), F.count(F.lit(1)).alias("raters"))
    )


def popular_predict(split: DataFrame) -> DataFrame:
    """Predict each ``unknown`` pair: the user's ``known`` mean + the item's training offset."""
    model = popular_fit(split.where(F.col("split") == "train").select("user", "item", "rating"))
    known = user_means(split.where(F.col("split") == "known"))
    unknown = split.where(F.col("split") == "unknown").select("user", "item")
    offsets = bounded_broadcast(model.select("item", "offset"))
    return (
        unknown.join(known, "user", "left")
        .join(offsets, "item", "left")
        .select("user", "item", (F.col("user_mean") + F.col("offset")).alias("prediction"))
    )


def unrated_pairs(matrix: DataFrame, users: DataFrame | None = None, items: list[int] | None = None) -> DataFrame:
    """Every ``(user, item)`` of the matrix's users and items that is not rated.

    Item ids are dense, so each user's candidate items are generated from the
    id range and kept only if the item exists; no cross join is planned.
    """
    users = users if users is not None else matrix.select("user").distinct()
    existing = matrix.select("item").distinct()
    if items is None:
        top = matrix.agg(F.max("item")).first()[0] or 0
        item_ids = F.sequence(F.lit(1), F.lit(int(top))) if top > 0 else F.array().cast("array<int>")
    else:
        item_ids = F.array(*[F.lit(int(i)) for i in items]) if items else F.array().cast("array<int>")
    pairs = users.select("user", F.explode(item_ids).alias("item"))
    pairs = pairs.join(bounded_broadcast(existing), "item", "left_semi")
    return pairs.join(matrix.select("user", "item"), ["user", "item"], "left_anti")


def unrated_predictions(matrix: DataFrame, users: DataFrame | None = None, items: list[int] | None = None) -> DataFrame:
    """Popularity fitted on the whole matrix, scored on every unrated ``(user, item)``."""
    offsets = bounded_broadcast(popular_fit(matrix).select("item", "offset"))
    means = user_means(matrix)
    return (
        unrated_pairs(matrix, users, items)
        .join(means, "user")
        .join(offsets, "item", "left")
        .select("user", "item", (F.col("user_mean") + F.col("offset")).alias("prediction"))
    )


def prediction_grid(
    predictions: DataFrame, users: DataFrame, items: list[int], prefix_user: str = "u", prefix_item: str = "m"
) -> DataFrame:
    """Pivot predictions into one row per user and one column per listed item."""
    wide = (
        predictions.where(F.col("item").isin(items))
        .groupBy("user")
        .pivot("item", items)
        .agg(F.first("prediction"))
    )
    cols = [F.col(f"`{i}`").cast("double").alias(f"{prefix_item}{i}") for i in items]
    return (
        users.join(wide, "user", "left")
        .select(F.concat(F.lit(prefix_user), F.col("user").cast("string")).alias("user_label"), *cols)
    )


def display_grid(matrix: DataFrame, n_users: int = 9, n_items: int = 9) -> DataFrame:
    """Popularity predictions for users 1..n_users by items 1..n_items; rated cells empty."""
    users = matrix.select("user").where(F.col("user") <= n_users).distinct()
    items = list(range(1, n_items + 1))
    preds = unrated_predictions(matrix, users, items)
    return prediction_grid(preds, users, items)


# Reference SQL (DuckDB dialect) over a ``user_holdout_split`` view
# (user, item, rating, split) and a ``rating_matrix`` view.
POPULAR_FIT_SQL = """
SELECT item, avg(rating - um) AS "offset", count(*) AS raters
FROM (SELECT *, avg(rating) OVER (PARTITION BY "user") AS um FROM user_holdout_split WHERE split = 'train')
GROUP BY item
"""

POPULAR_PREDICT_SQL = f"""
WITH fit AS ({POPULAR_FIT_SQL}),
known AS (SELECT "user", avg(rating) AS um FROM user_holdout_split WHERE split = 'known' GROUP BY 1)
SELECT u."user", u.item, k.um + f."offset" AS prediction
FROM user_holdout_split u LEFT JOIN known k ON k."user" = u."user" LEFT JOIN fit f ON f.item = u.item
WHERE u.split = 'unknown'
"""

UNRATED_PREDICTIONS_SQL = """
WITH c AS (SELECT *, avg(rating) OVER (PARTITION BY "user") AS um FROM rating_matrix),
fit AS (SELECT item, avg(rating - um) AS "offset" FROM c GROUP BY item),
users AS (SELECT DISTINCT "user", um FROM c)
SELECT u."user", f.item, u.um + f."offset" AS prediction
FROM users u CROSS JOIN fit f
WHERE NOT EXISTS (SELECT 1 FROM rating_matrix r WHERE r."user" = u."user" AND r.item = f.item)
"""


def _composed(select: str) -> str:
    from tallyloom.recommenders.matrix import with_matrix_sql

    return with_matrix_sql("", select)


POPULAR_FIT_FULL_SQL = _composed(POPULAR_FIT_SQL)
POPULAR_PREDICT_FULL_SQL = _composed(POPULAR_PREDICT_SQL)
UNRATED_PREDICTIONS_FULL_SQL = _composed(UNRATED_PREDICTIONS_SQL)
PREDICTION_ACCURACY_FULL_SQL = _composed(f"""
SELECT count(*) AS n_truth, count(p.prediction) AS n_scored,
       count(p.prediction) / count(*) AS coverage,
       sqrt(avg((p.prediction - t.rating) ^ 2)) AS rmse, avg((p.prediction - t.rating) ^ 2) AS mse,
       avg(abs(p.prediction - t.rating)) AS mae
FROM user_holdout_split t LEFT JOIN ({POPULAR_PREDICT_SQL}) p ON p."user" = t."user" AND p.item = t.item
WHERE t.split = 'unknown'""")


def grid_sql(predictions: str, users: str, n_items: int = 9) -> str:
    """Pivot ``predictions`` (user, item, prediction) into m1..m<n_items> per row of ``users``."""
    cells = ", ".join(
        f"max(CASE WHEN p.item = {i} THEN p.prediction END) AS m{i}" for i in range(1, n_items + 1)
    )
    return f"""SELECT 'u' || CAST(u."user" AS VARCHAR) AS user_label, {cells}
FROM {users} u LEFT JOIN {predictions} p ON p."user" = u."user" GROUP BY u."user\""""


PREDICTION_GRID_FULL_SQL = _composed(
    grid_sql(f"({UNRATED_PREDICTIONS_SQL})", '(SELECT DISTINCT "user" FROM rating_matrix WHERE "user" <= 9)')
)
