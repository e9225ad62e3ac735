"""User-based collaborative filtering with cosine, Jaccard and Pearson neighbours.

Similarity between query users and candidate users is computed over
co-rated items.  Grouping by item would put every rater of a popular item
into one task and emit all their pairs, so instead users are cut into tiles
of at most ``tile_users`` users; every (query tile, candidate tile) pair is
one task, which scores it in small blocks by dense matrix products.  Only
users with their ratings as lists are shuffled, each once per opposite tile.
For neighbour search a tile keeps only as many candidates per query user as
are asked for, and Spark merges tiles.

Rules: pairs with a sum of squares (cosine) or squared deviations (Pearson)
below 1e-12 are undefined and omitted; Pearson needs two co-rated items;
neighbours have similarity rounded to 9 decimals above 0, ranked by
similarity descending, ties by neighbour id.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.recommenders import tiles
from tallyloom.recommenders.matrix import center
from tallyloom.recommenders.tiles import DIGITS, METHODS
from tallyloom.runtime import ship_by_value

# Most users of either side in a task, and most of their ratings on average.
# Each further tile of candidates brings every query user another ``top_k`` of them.
TILE_USERS = 1_000_000
TILE_RATINGS = 4_000_000
# Tasks per core, and the fewest query users worth a task of their own.
TASKS_PER_CORE = 2
MIN_TILE_USERS = 100
SIM_SCHEMA = "method string, user int, other int, similarity double, co_rated long"


def rated_lists(ratings: DataFrame) -> DataFrame:
    """One row per user: user, items, ratings and centered as lists in the same order."""
    rated = F.collect_list(F.struct("item", F.col("rating").cast("double").alias("rating"), "centered")).alias("rated")
    return ratings.groupBy("user").agg(rated).select(
        "user", F.col("rated.item").alias("items"), F.col("rated.rating").alias("ratings"), F.col("rated.centered").alias("centered"))


def _shape(ratings: DataFrame, tile_users: int) -> tuple[int, int]:
    """Users, and how many of them one task takes at most."""
    users, rows = ratings.agg(F.count_distinct("user"), F.count("*")).first()
    return users, max(1, min(tile_users, TILE_RATINGS * users // max(1, rows)))


def similarities(
    query: DataFrame,
    candidates: DataFrame,
    methods=METHODS,
    top_k: int | None = None,
    exclude_self: bool = True,
    tile_users: int = TILE_USERS,
) -> DataFrame:
    """Similarities between query and candidate users over co-rated items.

    Both inputs hold ``(user, item, rating, centered)``.  With ``top_k`` each
    tile returns only a query user's ``top_k`` best candidates in it; the
    caller ranks those of all tiles.
    """
    methods = tuple(methods)
    (n_query, query_tile), (n_cand, cand_tile) = _shape(query, tile_users), _shape(candidates, tile_users)
    nt = max(1, math.ceil(n_cand / cand_tile))
    # Query users are dealt to more tasks than that if cores would stay idle.
    target = TASKS_PER_CORE * query.sparkSession.sparkContext.defaultParallelism
    nq = max(1, math.ceil(n_query / query_tile), min(math.ceil(target / nt), n_query // MIN_TILE_USERS))
    tile_of = lambda tiles: F.pmod(F.xxhash64("user"), F.lit(tiles)).cast("int")
    every = lambda tiles: F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    q = rated_lists(query).withColumns({"is_query": F.lit(True), "qt": tile_of(nq)}).withColumn("ct", every(nt))
    t = rated_lists(candidates).withColumns({"is_query": F.lit(False), "ct": tile_of(nt)}).withColumn("qt", every(nq))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [], []
        for batch in batches:
            of_query = batch.column("is_query")
            for side, rows in zip(sides, (of_query, pc.invert(of_query))):
                side.append(batch.filter(rows))
        if sides[0]:
            # Each side's rows go as soon as its arrays are made.
            query, others = [tiles.Users.of(pa.Table.from_batches([side.pop() for _ in range(len(side))])) for side in sides]
            yield from tiles.similar_users(query, others, methods, top_k, exclude_self)

    # One partition holds one tile pair.
    pairs = q.unionByName(t).repartitionById(nq * nt, (F.col("qt") * nt + F.col("ct")).cast("int"))
    return pairs.drop("qt", "ct").mapInArrow(score, SIM_SCHEMA)


def query_and_candidates(split: DataFrame):
    """Query users' known ratings and training users' ratings, each centred by its own mean."""
    query = center(split.where(F.col("split") == "known").select("user", "item", "rating"))
    train = center(split.where(F.col("split") == "train").select("user", "item", "rating"))
    return query, train


def user_similarity(split: DataFrame, method: str) -> DataFrame:
    """All ``(user, other, similarity, co_rated)`` between test and training users."""
    query, train = query_and_candidates(split)
    return similarities(query, train, methods=(method,)).select(
        "user", "other", "similarity", "co_rated"
    )


def rank_neighbors(scored: DataFrame, nn: int = 50) -> DataFrame:
    """Round to 9 decimals, keep > 0, rank per (method, user) and keep the best ``nn``."""
    rounded = scored.withColumn("similarity", F.round("similarity", DIGITS)).where(
        F.col("similarity") > 0
    )
    w = Window.partitionBy("method", "user").orderBy(F.col("similarity").desc(), F.col("other").asc())
    return (
        rounded.withColumn("pos", F.row_number().over(w).cast("int"))
        .where(F.col("pos") <= nn)
        .select("method", "user", "other", "similarity", "pos")
    )


def nearest_users(
    query: DataFrame, candidates: DataFrame, methods=METHODS, nn: int = 50, tile_users: int = TILE_USERS
) -> DataFrame:
    """Each query user's ``nn`` most similar candidates, per method."""
    scored = similarities(query, candidates, methods, top_k=nn, tile_users=tile_users)
    return rank_neighbors(scored, nn)


def neighbor_predict(
    pairs: DataFrame, neighbors: DataFrame, query_means: DataFrame, candidates: DataFrame
) -> DataFrame:
    """``mean(user) + Σ sim·c / Σ sim`` over neighbours who rated the item; null if none.

    ``pairs`` (user, item) to score, ``neighbors`` (user, other, similarity),
    ``query_means`` (user, user_mean), ``candidates`` centred (user, item, centered).
    """
    rated = candidates.select(F.col("user").alias("other"), "item", "centered")
    contrib = (
        pairs.join(neighbors.select("user", "other", "similarity"), "user")
        .join(rated, ["other", "item"])
        .groupBy("user", "item")
        .agg(
            F.sum(F.col("similarity") * F.col("centered")).alias("_num"),
            F.sum("similarity").alias("_den"),
        )
    )
    return (
        pairs.join(contrib, ["user", "item"], "left")
        .join(query_means, "user", "left")
        .select(
            "user",
            "item",
            (F.col("user_mean") + F.try_divide(F.col("_num"), F.col("_den"))).alias("prediction"),
        )
    )


def ubcf_predict(split: DataFrame, method: str, nn: int = 50) -> DataFrame:
    """User-based predictions for each test user's hidden ratings."""
    query, train = query_and_candidates(split)
    neighbors = nearest_users(query, train, methods=(method,), nn=nn)
    means = query.select("user", "user_mean").distinct()
    unknown = split.where(F.col("split") == "unknown").select("user", "item")
    return neighbor_predict(unknown, neighbors, means, train)


def ubcf_all_methods(split: DataFrame, nn: int = 50) -> DataFrame:
    """Predictions of all three methods at once: ``(method, user, item, prediction)``."""
    query, train = query_and_candidates(split)
    neighbors = nearest_users(query, train, methods=METHODS, nn=nn)
    means = query.select("user", "user_mean").distinct()
    unknown = split.where(F.col("split") == "unknown").select("user", "item")
    out = None
    for m in METHODS:
        p = neighbor_predict(
            unknown, neighbors.where(F.col("method") == m), means, train
        ).select(F.lit(m).alias("method"), "user", "item", "prediction")
        out = p if out is None else out.unionByName(p)
    return out


def ubcf_grid(
    matrix: DataFrame, n_users: int = 10, n_items: int = 9, method: str = "pearson", nn: int = 50
) -> DataFrame:
    """Neighbourhood predictions fitted on all ratings, users 1..n_users by items 1..n_items."""
    from tallyloom.recommenders.popular import prediction_grid, unrated_pairs

    everyone = center(matrix.select("user", "item", "rating"))
    query = everyone.where(F.col("user") <= n_users)
    neighbors = nearest_users(query, everyone, methods=(method,), nn=nn)
    users = matrix.select("user").where(F.col("user") <= n_users).distinct()
    items = list(range(1, n_items + 1))
    pairs = unrated_pairs(matrix, users, items)
    means = bounded_broadcast(query.select("user", "user_mean").distinct())
    preds = neighbor_predict(pairs, neighbors, means, everyone)
    return prediction_grid(preds, users, items)


ship_by_value(tiles)


# Reference SQL (DuckDB dialect), composed over the raw extracts by
# ``with_matrix_sql``.  ``sim_q``/``sim_t`` are the centred query (known) and
# candidate (train) ratings.
SIMILARITY_CTES = """
sim_q AS (SELECT "user", item, rating, rating - avg(rating) OVER (PARTITION BY "user") AS c
          FROM user_holdout_split WHERE split = 'known'),
sim_t AS (SELECT "user", item, rating, rating - avg(rating) OVER (PARTITION BY "user") AS c
          FROM user_holdout_split WHERE split = 'train'),
sim_nq AS (SELECT "user", count(*) AS n FROM sim_q GROUP BY 1),
sim_nt AS (SELECT "user", count(*) AS n FROM sim_t GROUP BY 1),
sim_pairs AS (
  SELECT q."user", t."user" AS other, count(*) AS co_rated,
         sum(q.c * t.c) AS sxy_c, sum(q.c * q.c) AS sxx_c, sum(t.c * t.c) AS syy_c,
         sum(q.rating) AS sx, sum(t.rating) AS sy, sum(q.rating * q.rating) AS sxx,
         sum(t.rating * t.rating) AS syy, sum(q.rating * t.rating) AS sxy
  FROM sim_q q JOIN sim_t t ON q.item = t.item AND q."user" <> t."user" GROUP BY 1, 2
),
sim_cosine AS (
  SELECT "user", other, sxy_c / sqrt(sxx_c * syy_c) AS similarity, co_rated FROM sim_pairs
  WHERE sxx_c >= 1e-12 AND syy_c >= 1e-12
),
sim_jaccard AS (
  SELECT p."user", p.other, p.co_rated / (a.n + b.n - p.co_rated) AS similarity, p.co_rated
  FROM sim_pairs p JOIN sim_nq a ON a."user" = p."user" JOIN sim_nt b ON b."user" = p.other
),
sim_pearson AS (
  SELECT "user", other,
         (sxy - sx * sy / co_rated) / sqrt((sxx - sx * sx / co_rated) * (syy - sy * sy / co_rated)) AS similarity,
         co_rated
  FROM sim_pairs
  WHERE co_rated >= 2 AND sxx - sx * sx / co_rated >= 1e-12 AND syy - sy * sy / co_rated >= 1e-12
),
nearest AS (
  SELECT * FROM (
    SELECT method, "user", other, similarity,
           CAST(row_number() OVER (PARTITION BY method, "user" ORDER BY similarity DESC, other) AS INTEGER) AS pos
    FROM (SELECT 'cosine' AS method, "user", other, round(similarity, 9) AS similarity FROM sim_cosine
          UNION ALL SELECT 'jaccard', "user", other, round(similarity, 9) FROM sim_jaccard
          UNION ALL SELECT 'pearson', "user", other, round(similarity, 9) FROM sim_pearson)
    WHERE similarity > 0) WHERE pos <= 50
),
ubcf AS (
  SELECT m.method, u."user", u.item,
         (SELECT avg(rating) FROM sim_q k WHERE k."user" = u."user")
           + sum(n.similarity * t.c) / sum(n.similarity) AS prediction
  FROM (SELECT 'cosine' AS method UNION ALL SELECT 'jaccard' UNION ALL SELECT 'pearson') m
  CROSS JOIN user_holdout_split u
  LEFT JOIN nearest n ON n.method = m.method AND n."user" = u."user"
    AND EXISTS (SELECT 1 FROM sim_t t2 WHERE t2."user" = n.other AND t2.item = u.item)
  LEFT JOIN sim_t t ON t."user" = n.other AND t.item = u.item
  WHERE u.split = 'unknown'
  GROUP BY m.method, u."user", u.item
)"""


def _composed(select: str) -> str:
    from tallyloom.recommenders.matrix import with_matrix_sql

    return with_matrix_sql(SIMILARITY_CTES, select)


USER_SIMILARITY_COSINE_SQL = _composed("SELECT * FROM sim_cosine")
USER_SIMILARITY_JACCARD_SQL = _composed("SELECT * FROM sim_jaccard")
USER_SIMILARITY_PEARSON_SQL = _composed("SELECT * FROM sim_pearson")
NEAREST_USERS_SQL = _composed("SELECT * FROM nearest")
UBCF_PREDICT_COSINE_SQL = _composed("SELECT \"user\", item, prediction FROM ubcf WHERE method = 'cosine'")
UBCF_PREDICT_JACCARD_SQL = _composed("SELECT \"user\", item, prediction FROM ubcf WHERE method = 'jaccard'")
UBCF_PREDICT_PEARSON_SQL = _composed("SELECT \"user\", item, prediction FROM ubcf WHERE method = 'pearson'")
UBCF_ACCURACY_SQL = _composed("""
SELECT p.method, count(*) AS n_truth, count(p.prediction) AS n_scored, count(p.prediction) / count(*) AS coverage,
       sqrt(avg((p.prediction - t.rating) ^ 2)) AS rmse, avg((p.prediction - t.rating) ^ 2) AS mse,
       avg(abs(p.prediction - t.rating)) AS mae
FROM ubcf p JOIN user_holdout_split t ON t."user" = p."user" AND t.item = p.item AND t.split = 'unknown'
GROUP BY p.method""")

UBCF_GRID_CTES = """
g_c AS (SELECT "user", item, rating, avg(rating) OVER (PARTITION BY "user") AS um,
               rating - avg(rating) OVER (PARTITION BY "user") AS c FROM rating_matrix),
g_pairs AS (
  SELECT a."user", b."user" AS other, count(*) AS n, sum(a.rating) AS sx, sum(b.rating) AS sy,
         sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy, sum(a.rating * b.rating) AS sxy
  FROM g_c a JOIN g_c b ON a.item = b.item AND a."user" <> b."user" WHERE a."user" <= 10 GROUP BY 1, 2
),
g_sim AS (
  SELECT "user", other, round((sxy - sx * sy / n) / sqrt((sxx - sx * sx / n) * (syy - sy * sy / n)), 9) AS sim
  FROM g_pairs WHERE n >= 2 AND sxx - sx * sx / n >= 1e-12 AND syy - sy * sy / n >= 1e-12
),
g_nb AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY sim DESC, other) AS pos
                 FROM g_sim WHERE sim > 0) WHERE pos <= 50
),
g_users AS (SELECT DISTINCT "user", um FROM g_c WHERE "user" <= 10),
g_items AS (SELECT DISTINCT item FROM rating_matrix WHERE item <= 9),
g_todo AS (
  SELECT u."user", i.item, u.um FROM g_users u CROSS JOIN g_items i
  WHERE NOT EXISTS (SELECT 1 FROM rating_matrix r WHERE r."user" = u."user" AND r.item = i.item)
),
g_contrib AS (SELECT nb."user", c.item, nb.sim, c.c FROM g_nb nb JOIN g_c c ON c."user" = nb.other),
g_pred AS (
  SELECT t."user", t.item, t.um + sum(x.sim * x.c) / sum(x.sim) AS prediction
  FROM g_todo t LEFT JOIN g_contrib x ON x."user" = t."user" AND x.item = t.item
  GROUP BY t."user", t.item, t.um
)"""


def _grid_sql() -> str:
    from tallyloom.recommenders.matrix import with_matrix_sql
    from tallyloom.recommenders.popular import grid_sql

    return with_matrix_sql(UBCF_GRID_CTES, grid_sql("g_pred", "g_users"))


UBCF_PREDICTION_GRID_SQL = _grid_sql()
