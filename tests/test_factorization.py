"""ALS on planted low-rank ratings: tuning, factors, scoring and cold ids."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tallyloom.recommenders import evaluation, factorization


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(3)
    users = [[rnd.gauss(0, 1) for _ in range(3)] for _ in range(300)]
    items = [[rnd.gauss(0, 1) for _ in range(3)] for _ in range(30)]
    rows = []
    for u, uf in enumerate(users, start=1):
        for i, vf in enumerate(items, start=1):
            if rnd.random() < 0.5:
                rows.append((u, i, 5.0 + sum(a * b for a, b in zip(uf, vf)) + rnd.gauss(0, 0.1)))
    df = spark.createDataFrame(rows, "user int, item int, rating double")
    train = df.where(F.pmod(F.col("user") * 31 + F.col("item"), F.lit(5)) != 0)
    test = df.where(F.pmod(F.col("user") * 31 + F.col("item"), F.lit(5)) == 0)
    return train, test


def test_tuning_grid(planted):
    train, _ = planted
    tuning = factorization.mf_tune(train, max_iter=8).collect()
    assert sorted((r["factor_rank"], r["reg_param"]) for r in tuning) == [(10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1)]
    assert all(math.isfinite(r["cv_rmse"]) and r["cv_rmse"] > 0 for r in tuning)
    assert sum(r["is_best"] for r in tuning) == 1


def test_factors_beat_the_mean_and_cold_ids_get_null(spark, planted):
    train, test = planted
    factors = factorization.factor_table(factorization.mf_fit(train, 10, 0.1))
    rows = factors.collect()
    assert {r["side"] for r in rows} == {"user", "item"}
    assert all(len(r["factors"]) == 10 and all(math.isfinite(v) for v in r["factors"]) for r in rows)
    check = factorization.train_rmse_check(factors, train).first()
    assert check["rmse"] < check["baseline_rmse"]
    preds = factorization.mf_predict(factors, test)
    acc = evaluation.prediction_accuracy(preds, test).first()
    mean = train.agg(F.avg("rating")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert acc["rmse"] < base
    cold = spark.createDataFrame([(9999, 1), (1, 9999)], "user int, item int")
    assert [r["prediction"] for r in factorization.mf_predict(factors, cold).collect()] == [None, None]


def test_baseline_plus_factors_beats_user_means(planted):
    train, test = planted
    factors, means, offsets = factorization.baseline_mf_fit(train, (10, 0.1))
    preds = factorization.baseline_mf_predict(factors, means, offsets, test)
    acc = evaluation.prediction_accuracy(preds, test).first()
    by_mean = test.join(means, "user").select("user", "item", F.col("user_mean").alias("prediction"))
    assert acc["rmse"] < evaluation.prediction_accuracy(by_mean, test).first()["rmse"]


def test_more_ratings_do_not_send_user_factors_to_more_places():
    small, large = factorization.als_blocks(500_000), factorization.als_blocks(5_000_000)
    assert large[0] > small[0] and large[1] == small[1]
