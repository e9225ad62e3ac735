import os

from pyspark.sql import functions as F

from tallyloom import tasks
from tallyloom.plans import brands, upserts


def test_ratings_merge_equals_full_recompute_and_repeats_cleanly(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    x = tasks._x(spark, folder)
    active = tasks._active(x)
    first = brands.first_location_per_code(x.locations)
    table, report = upserts.brand_ratings_upsert(spark, x.ledger, active, first, tasks.UPSERT_CUTOFF, out_dir)
    full = tasks.brand_ratings(spark, folder).select("member_id", "brand_code", "rating")
    assert sorted(table.collect()) == sorted(full.collect())
    r = report.first()
    assert r["inserted"] + r["updated"] > 0
    later = x.ledger.where(F.col("posted_ts") >= F.lit(tasks.UPSERT_CUTOFF).cast("timestamp_ntz"))
    again = upserts.merge_ratings(spark, out_dir, x.ledger, later, active, first).first()
    assert (again["inserted"], again["updated"], again["deleted"]) == (0, 0, 0)
    assert sorted(upserts.read_ratings_table(spark, out_dir).collect()) == sorted(full.collect())


def test_merchant_map_extension_adds_only_unseen(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    x = tasks._x(spark, folder)
    table, added = upserts.merchant_map_upsert(spark, x.ledger, x.rules, tasks.UPSERT_CUTOFF, out_dir)
    assert sorted(table.collect()) == sorted(tasks.normalize_merchants(spark, folder).collect())
    assert added >= 0
    assert upserts.extend_merchant_map(spark, out_dir, x.ledger, x.rules) == 0


def test_kept_map_cleans_only_new_descriptions(spark, out_dir):
    rules = spark.createDataFrame([(1, "[0-9]+", "", None)], "rule_seq int, pattern string, replacement string, note string")
    texts = lambda *found: spark.createDataFrame([(t,) for t in found], "description string")
    first = upserts.kept_merchant_map(spark, texts("CAFE 1", "CAFE 1", None), rules, out_dir)
    assert [tuple(r) for r in first.collect()] == [("CAFE 1", "CAFE ")]
    files = set(spark.read.parquet(f"{out_dir}/*").inputFiles())
    again = upserts.kept_merchant_map(spark, texts("CAFE 1"), rules, out_dir)
    assert again.count() == 1 and set(spark.read.parquet(f"{out_dir}/*").inputFiles()) == files
    more = upserts.kept_merchant_map(spark, texts("BAR 2"), rules, out_dir)
    assert [tuple(r) for r in more.collect()] == [("BAR 2", "BAR ")]
    assert spark.read.parquet(f"{out_dir}/*").count() == 2
