import os

from pyspark.sql import functions as F

from tallyloom import tasks
from tallyloom.recommenders import neighbors, popular


def test_rating_jobs_rerun_replace_output(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = sorted(tasks.brand_rating_job(spark, folder, f"{out_dir}/brand").collect())
    second = sorted(tasks.brand_rating_job(spark, folder, f"{out_dir}/brand").collect())
    assert first == second and len(first) == len(set(first))
    m1 = sorted(tasks.merchant_rating_job(spark, folder, f"{out_dir}/merchant").collect())
    m2 = sorted(tasks.merchant_rating_job(spark, folder, f"{out_dir}/merchant").collect())
    assert m1 == m2


def test_brand_ratings_sum_to_ten(spark, data_dir):
    sums = tasks.brand_rating_sums(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert sums and all(r["ok"] for r in sums)


def test_hidden_ratings_do_not_leak_into_predictions(spark, data_dir):
    split = tasks.user_holdout_split(spark, os.path.join(data_dir, "sf0.01"))
    changed = split.withColumn(
        "rating", F.when(F.col("split") == "unknown", F.lit(99.0)).otherwise(F.col("rating"))
    )

    def preds(s):
        out = {("popular", r["user"], r["item"]): r["prediction"] for r in popular.popular_predict(s).collect()}
        for r in neighbors.ubcf_all_methods(s).collect():
            out[(r["method"], r["user"], r["item"])] = r["prediction"]
        return out

    assert preds(split) == preds(changed)


def test_triplet_files_round_trip_the_row_split(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    split = sorted(tuple(r) for r in tasks.row_holdout_split(spark, folder).collect())
    back = sorted(tuple(r) for r in tasks.triplet_import(spark, folder, f"{out_dir}/a").collect())
    assert back == split
    lines = {r["split"]: r["lines"] for r in tasks.holdout_triplet_export(spark, folder, f"{out_dir}/b").collect()}
    assert sum(lines.values()) == len(split)
    assert {r["split"]: r["rejected"] for r in tasks.triplet_rejected_lines(spark, folder, f"{out_dir}/c").collect()} == {
        "train": 0,
        "test": 0,
    }


def test_factorisation_beats_its_baselines(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.01")
    holdout = tasks.mf_holdout_evaluation(spark, folder, out_dir).first()
    assert holdout["n_scored"] <= holdout["n_test"] and holdout["rmse"] < holdout["baseline_rmse"]
    split = tasks.user_holdout_split(spark, folder)
    truth = split.where("split = 'unknown'")
    known = split.where("split = 'known'").groupBy("user").agg(F.avg("rating").alias("prediction"))
    from tallyloom.recommenders import evaluation

    by_mean = evaluation.prediction_accuracy(truth.select("user", "item").join(known, "user"), truth).first()
    mf = tasks.mf_user_split_accuracy(spark, folder).first()
    assert mf["n_truth"] == by_mean["n_truth"] and mf["rmse"] < by_mean["rmse"]


def test_models_are_compared_on_the_same_ratings(spark, data_dir):
    rows = {r["model"]: r for r in tasks.compare_models(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert set(rows) == {"popular", "ubcf_cosine", "ubcf_jaccard", "ubcf_pearson", "mf"}
    assert all(0 < r["coverage"] <= 1 and r["mae"] <= r["rmse"] for r in rows.values())
