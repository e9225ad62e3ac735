"""Activity history worked out by hand; the forecast knows nothing of its own month."""

import os

from pyspark.sql import functions as F

from tallyloom import tasks
from tallyloom.plans import activity


def test_longest_runs(spark):
    rows = [("a", 202311, True), ("a", 202312, True), ("a", 202401, True), ("a", 202401, True), ("a", 202403, True), ("a", 202404, False),
            ("b", 202401, True), ("b", 202403, True), ("c", 202401, None), (" c", 202401, False)]
    table = spark.createDataFrame(rows, "member_id string, activity_month int, has_activity boolean")
    found = {row["member_id"]: tuple(row)[1:] for row in activity.member_activity_history(table).collect()}
    assert found == {
        "a": ([202311, 202312, 202401, 202403], 4, 3, 202311), "b": ([202401, 202403], 2, 1, 202401),
        "c": ([], 0, 0, None), " c": ([], 0, 0, None),
    }


def test_forecast_uses_only_what_was_known_before(spark, data_dir):
    x = tasks._x(spark, os.path.join(data_dir, "sf0.01"))
    months, ledger = x.activity.select("member_id", "activity_month", "has_activity"), x.ledger.select("member_id", "posted_ts")
    first = {r["member_id"]: r for r in activity.activity_forecast(months, ledger).collect()}
    latest = months.agg(F.max("activity_month")).first()[0]
    assert set(first) == {r[0] for r in months.where(F.col("activity_month") == latest).select("member_id").distinct().collect()}
    assert all(0 <= r["probability"] <= 1 for r in first.values())
    flipped = months.withColumn("has_activity", F.when(F.col("activity_month") == latest, ~F.col("has_activity")).otherwise(F.col("has_activity")))
    start = F.to_timestamp_ntz(F.lit(f"{latest}01"), F.lit("yyyyMMdd"))
    later = ledger.where(F.col("posted_ts") < start)
    again = {r["member_id"]: r["probability"] for r in activity.activity_forecast(flipped, later).collect()}
    assert all(abs(again[m] - r["probability"]) < 1e-9 for m, r in first.items())
    error = activity.forecast_error(activity.activity_forecast(months, ledger), months).first()
    assert error["members"] > 500 and error["error"] < error["share_error"]


def test_forecast_without_history(spark):
    months = spark.createDataFrame([("a", 202401, True), ("b", 202401, None)], "member_id string, activity_month int, has_activity boolean")
    ledger = spark.createDataFrame([], "member_id string, posted_ts timestamp_ntz")
    found = sorted(map(tuple, activity.activity_forecast(months, ledger).collect()))
    assert found == [("a", 0.5, True), ("b", 0.5, None)]
