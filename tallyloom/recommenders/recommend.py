"""Recommendations: each user's best items among those not yet rated.

The popularity and factor models predict every item for every user, so users
are scored a block at a time against all items and only the best few leave the
task; the full users x items table is never written.  Neighbourhood models
predict only what a user's neighbours have rated, which is taken from the
neighbours' ratings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.recommenders import factorization, neighbors, tiles
from tallyloom.recommenders.matrix import center, user_means
from tallyloom.recommenders.popular import popular_fit

KEPT = 5
DIGITS = 9
MODELS = ("mf", "popular", "ubcf_cosine", "ubcf_jaccard", "ubcf_pearson")
MOST_VISITED = "most_visited"
# Items whose offsets and factors travel with the tasks at once, and users scored at a time.
ITEM_TILE = 50_000
SCORED_USERS = 200

OPEN_ITEM = "user int, item int, prediction double"


def rank_items(predictions: DataFrame, kept: int = KEPT) -> DataFrame:
    """(user, item, prediction, pos): the ``kept`` highest predictions per user.

    Predictions are compared after rounding to nine decimals, ties go by item;
    missing ones are left out.
    """
    order = Window.partitionBy("user").orderBy(F.desc("prediction"), "item")
    rounded = predictions.where("prediction is not null").select("user", "item", F.round("prediction", DIGITS).alias("prediction"))
    return rounded.withColumn("pos", F.row_number().over(order).cast("int")).where(F.col("pos") <= kept)


def _blockwise(ratings: DataFrame, users: DataFrame, items: DataFrame, kept: int) -> DataFrame:
    """Candidates among all unrated items, from (user, user_mean, factors) and (item, offset, factors)."""
    rated = ratings.groupBy("user").agg(F.collect_set("item").alias("rated"))
    users = users.join(rated, "user").select("user", "user_mean", "factors", "rated")
    passes = max(1, -(-items.count() // ITEM_TILE))
    found = None
    for tile in range(passes):
        of_tile = items.where(F.pmod(F.col("item"), F.lit(passes)) == tile).toPandas().sort_values("item", ignore_index=True)
        shared = ratings.sparkSession.sparkContext.broadcast(of_tile)

        def score(batches: Iterable[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), SCORED_USERS):
                    yield tiles.best_open_items(batch.iloc[at:at + SCORED_USERS], shared.value, kept)

        part = users.mapInPandas(score, OPEN_ITEM)
        found = part if found is None else found.unionByName(part)
    return found


def _from_neighbors(ratings: DataFrame, wanted: DataFrame, method: str, nn: int) -> DataFrame:
    """Predictions for the items that a user's neighbours have rated and the user has not."""
    everyone = center(ratings.select("user", "item", "rating"))
    query = everyone.join(wanted, "user", "left_semi")
    near = neighbors.nearest_users(query, everyone, methods=(method,), nn=nn).select("user", "other", "similarity")
    rated = everyone.select(F.col("user").alias("other"), "item", "centered")
    # Each neighbour's ratings are added up per item before anything is kept.
    seen = near.join(rated, "other").groupBy("user", "item").agg(
        (F.sum(F.col("similarity") * F.col("centered")) / F.sum("similarity")).alias("shift")
    )
    return (
        seen.join(ratings.select("user", "item"), ["user", "item"], "left_anti")
        .join(user_means(ratings), "user")
        .select("user", "item", (F.col("user_mean") + F.col("shift")).alias("prediction"))
    )


def recommend(
    ratings: DataFrame, model: str, users: DataFrame | None = None, kept: int = KEPT, nn: int = 50,
    setting: tuple[int, float] | None = None, kept_dir: str | None = None,
) -> DataFrame:
    """The ``kept`` unrated items of each user with the highest predictions, from a model of all ``ratings``.

    ``ratings`` has one row per user and item.  ``model`` is one of ``MODELS``,
    or ``MOST_VISITED``, which takes an item's number of raters as prediction.
    ``users`` (user) limits who gets recommendations, not what the model learns
    from.  ``setting`` and ``kept_dir`` are those of the factor model's fit.
    Returns (user, item, prediction, pos); fewer rows where fewer items remain.
    """
    if model not in (*MODELS, MOST_VISITED):
        raise ValueError(f"unknown model {model!r}")
    wanted = (ratings if users is None else users).select("user").distinct()
    none = F.array().cast("array<double>").alias("factors")
    if model.startswith("ubcf_"):
        found = _from_neighbors(ratings, wanted, model.removeprefix("ubcf_"), nn)
    elif model == "mf":
        factors, means, offsets = factorization.baseline_mf_fit(ratings, setting, kept_dir=kept_dir)
        side = lambda name: factors.where(F.col("side") == name).select(F.col("id").alias(name), "factors")
        found = _blockwise(ratings, means.join(wanted, "user").join(side("user"), "user"), offsets.join(side("item"), "item"), kept)
    else:
        fit = popular_fit(ratings)
        means = user_means(ratings).join(wanted, "user")
        if model == MOST_VISITED:
            means, fit = means.withColumn("user_mean", F.lit(0.0)), fit.withColumn("offset", F.col("raters").cast("double"))
        found = _blockwise(ratings, means.select("user", "user_mean", none), fit.select("item", "offset", none), kept)
    return rank_items(found, kept)


def backtest(ratings: DataFrame, new_items: DataFrame, models=(*MODELS, MOST_VISITED), kept: int = KEPT, **options) -> DataFrame:
    """How many recommendations from past ``ratings`` came true, per model.

    ``new_items`` (user, item, without repeats) are rated items that a rated
    user took up afterwards and had not rated before; users who have any are
    tested.  ``expected_hits`` is what as many picks at random would find.
    """
    catalogue = ratings.select("item").distinct().count()
    taken = ratings.groupBy("user").agg((F.lit(catalogue) - F.count("*")).alias("open"))
    tested = new_items.groupBy("user").agg(F.count("*").alias("new")).join(taken, "user")
    chance = F.col("new") * F.least(F.lit(kept), F.col("open")) / F.col("open")
    totals = tested.agg(
        F.count("*").alias("members"), F.coalesce(F.sum("new"), F.lit(0)).alias("new_brands"),
        F.coalesce(F.sum(chance), F.lit(0.0)).alias("expected_hits"),
    )
    found = None
    for model in models:
        picks = recommend(ratings, model, tested, kept, **options).select("user", "item", F.lit(model).alias("model"))
        found = picks if found is None else found.unionByName(picks)
    came_true = new_items.select("user", "item", F.lit(1).alias("hit"))
    hits = found.join(came_true, ["user", "item"], "left").groupBy("model").agg(F.count("*").alias("recommended"), F.count("hit").alias("hits"))
    names = ratings.sparkSession.createDataFrame([(model,) for model in models], "model string")
    return (
        names.join(F.broadcast(totals)).join(hits, "model", "left")
        .select("model", "members", "new_brands", "expected_hits",
                *[F.coalesce(c, F.lit(0)).alias(c) for c in ("recommended", "hits")])
    )
