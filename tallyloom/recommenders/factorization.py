"""Matrix factorisation with Spark ML's explicit-feedback ALS.

Tuning is cross-validated with folds from a seeded pair hash (every rating in
exactly one fold), scoring only pairs whose user and item were seen in the
fold's training part (cold-start pairs are dropped from the score).  Predictions are the dot product of the stored factor
vectors, computed JVM-side; a cold user or item gets no score (null).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from hashlib import md5

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.recommenders.splits import fold_column
from tallyloom.runtime import materialize, read_if_there

RANKS = (10, 20)
REG_PARAMS = (0.01, 0.1)
FOLDS = 5
SEED = 1
MAX_ITER = 10


# Ratings per ALS block of users and of items: the number of blocks grows with the input.
# Every iteration sends a user's factors to each item block that holds one of the user's
# ratings, so item blocks are few and large.
RATINGS_PER_BLOCK = 500_000
RATINGS_PER_ITEM_BLOCK = 10_000_000


def als_blocks(n_ratings: int) -> tuple[int, int]:
    """Blocks of users and of items."""
    return max(2, -(-n_ratings // RATINGS_PER_BLOCK)), max(2, -(-n_ratings // RATINGS_PER_ITEM_BLOCK))


def _als(
    rank: int = 10,
    reg_param: float = 0.1,
    max_iter: int = MAX_ITER,
    seed: int = SEED,
    blocks: tuple[int, int] = (10, 10),
) -> ALS:
    return ALS(
        numUserBlocks=blocks[0],
        numItemBlocks=blocks[1],
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        rank=rank,
        regParam=reg_param,
        maxIter=max_iter,
        seed=seed,
        implicitPrefs=False,
        coldStartStrategy="drop",
        checkpointInterval=10,
    )


def mf_tune(
    train: DataFrame,
    ranks=RANKS,
    reg_params=REG_PARAMS,
    folds: int = FOLDS,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
    parallelism: int = 8,
) -> DataFrame:
    """Cross-validated RMSE per ``(factor_rank, reg_param)``; ``is_best`` marks the least.

    Every (setting, fold) model is an independent ALS fit, so all of them are
    submitted together from a thread pool (Spark schedules the concurrent
    jobs); only the per-fit RMSE values come back to the driver.
    """
    spark = train.sparkSession
    data = materialize(train.select("user", "item", "rating", fold_column(seed, folds).alias("fold")))
    blocks = als_blocks(data.count())
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")

    def fold_rmse(job: tuple[int, float, int]) -> tuple[int, float, float]:
        rank, reg, k = job
        fit_part = data.where(F.col("fold") != k)
        held_out = data.where(F.col("fold") == k)
        model = _als(rank, reg, max_iter, seed, blocks).fit(fit_part)
        return rank, reg, evaluator.evaluate(model.transform(held_out))

    jobs = [(int(r), float(g), k) for r in ranks for g in reg_params for k in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        results = list(pool.map(fold_rmse, jobs))
    per_setting: dict[tuple[int, float], list[float]] = {}
    for rank, reg, rmse in results:
        per_setting.setdefault((rank, reg), []).append(rmse)
    rows = [(r, g, sum(v) / len(v)) for (r, g), v in per_setting.items()]
    best = min(rows, key=lambda row: (row[2], row[0], row[1]))
    return spark.createDataFrame(
        [(r, g, cv, (r, g, cv) == best) for r, g, cv in rows],
        TUNING,
    )


TUNING = "factor_rank int, reg_param double, cv_rmse double, is_best boolean"


def kept_tuning(train: DataFrame, kept_dir: str, **options) -> DataFrame:
    """``mf_tune`` of these ratings, read from ``kept_dir`` if an earlier job has tuned the same ones.

    The result is one file, so a job that is stopped leaves all of it or nothing.
    """
    rows = F.sum(F.xxhash64("user", "item", "rating").cast("decimal(38,0)")).cast("string")
    count, digest = train.agg(F.count("*"), F.coalesce(rows, F.lit("0"))).first()
    path = f"{kept_dir.rstrip('/')}/{md5(f'{count} {digest} {sorted(options.items())}'.encode()).hexdigest()}"
    kept = read_if_there(train.sparkSession, path, TUNING)
    if kept.isEmpty():
        mf_tune(train, **options).coalesce(1).write.mode("append").parquet(path)
        kept = read_if_there(train.sparkSession, path, TUNING)
    # Two jobs may have tuned at once.
    return kept.dropDuplicates(["factor_rank", "reg_param"])


def best_setting(tuning: DataFrame) -> tuple[int, float]:
    row = tuning.where(F.col("is_best")).first()
    return int(row["factor_rank"]), float(row["reg_param"])


def mf_fit(train: DataFrame, rank: int, reg_param: float, max_iter: int = MAX_ITER, seed: int = SEED) -> ALSModel:
    rows = train.select("user", "item", "rating")
    return _als(rank, reg_param, max_iter, seed, als_blocks(rows.count())).fit(rows)


def factor_table(model: ALSModel) -> DataFrame:
    """``(side, id, factors)`` for every user and item the model has seen."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("side"),
            F.col("id").cast("int").alias("id"),
            F.col("features").cast("array<double>").alias("factors"),
        )

    return side(model.userFactors, "user").unionByName(side(model.itemFactors, "item"))


def dot(a: str, b: str):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def mf_predict(factors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Dot product of the pair's user and item factors; null when either is missing."""
    users = factors.where(F.col("side") == "user").select(F.col("id").alias("user"), F.col("factors").alias("_uf"))
    items = bounded_broadcast(
        factors.where(F.col("side") == "item").select(F.col("id").alias("item"), F.col("factors").alias("_if"))
    )
    return (
        pairs.select("user", "item")
        .join(users, "user", "left")
        .join(items, "item", "left")
        .select("user", "item", dot("_uf", "_if").alias("prediction"))
    )


def train_rmse_check(factors: DataFrame, train: DataFrame) -> DataFrame:
    """Training RMSE of the factors and of the global training mean, for the quality check."""
    scored = mf_predict(factors, train).join(train.select("user", "item", "rating"), ["user", "item"])
    mean = train.agg(F.avg("rating")).first()[0]
    err = F.col("prediction") - F.col("rating")
    base = F.lit(mean) - F.col("rating")
    return scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.sqrt(F.avg(base * base)).alias("baseline_rmse")
    )


def baseline_table(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Popularity baseline of ``train``: user means and item offsets of centred ratings."""
    from tallyloom.recommenders.popular import popular_fit
    from tallyloom.recommenders.matrix import user_means

    return user_means(train), popular_fit(train).select("item", "offset")


def _with_baseline(pairs: DataFrame, means: DataFrame, offsets: DataFrame) -> DataFrame:
    return (
        pairs.join(means, "user", "left")
        .join(bounded_broadcast(offsets), "item", "left")
        .withColumn("_base", F.col("user_mean") + F.col("offset"))
    )


def baseline_mf_fit(
    train: DataFrame, setting: tuple[int, float] | None = None, max_iter: int = MAX_ITER, seed: int = SEED,
    kept_dir: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Latent factors of the residual after the popularity baseline (user mean + item offset).

    Returns ``(factors, means, offsets)``.  Rating shares carry strong
    per-member and per-brand levels; factorising what the baseline leaves
    lets the factors model interactions only.  Without a ``setting`` (rank,
    L2) the best one for these residuals is found first, by cross-validation
    on ``train`` alone; ``kept_dir`` keeps it for later jobs.
    """
    means, offsets = baseline_table(train)
    resid = materialize(_with_baseline(train.select("user", "item", "rating"), means, offsets).select(
        "user", "item", (F.col("rating") - F.col("_base")).alias("rating")
    ))
    if setting is None:
        options = {"seed": seed, "max_iter": max_iter}
        setting = best_setting(kept_tuning(resid, kept_dir, **options) if kept_dir else mf_tune(resid, **options))
    rank, reg_param = setting
    factors = factor_table(mf_fit(resid, rank, reg_param, max_iter, seed))
    return factors, means, offsets


def baseline_mf_predict(factors: DataFrame, means: DataFrame, offsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Baseline + factor dot product; null for a cold user or item."""
    scored = mf_predict(factors, pairs)
    return _with_baseline(scored, means, offsets).select(
        "user", "item", (F.col("_base") + F.col("prediction")).alias("prediction")
    )
