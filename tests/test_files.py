from pyspark.sql import functions as F

from tallyloom.sources import files


def test_csv_round_trip_keeps_text(spark, out_dir):
    # Made-up merchant labels with commas, quotes and non-ASCII text.
    rows = [("A1", 'SAY "HI", OK', 1.5, 1, 1), ("B2", "CAFÉ  DOUBLE SPACE", 10.0, 2, 2), ("C3", None, 0.01, 3, 3)]
    schema = "member_id string, merchant string, rating double, user int, item int"
    df = spark.createDataFrame(rows, schema)
    files.write_csv(df, out_dir)
    files.write_csv(df, out_dir)  # a rerun replaces the folder
    back = files.read_csv(spark, out_dir, schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_triplets_round_trip_and_rejects(spark, out_dir):
    df = spark.createDataFrame([(1, 2, 3.33), (4, 5, 10.0)], "user int, item int, rating double")
    files.write_triplets(df, out_dir)
    text = spark.read.text(out_dir).collect()
    assert sorted(r[0] for r in text) == ["1 2 3.33", "4 5 10.0"]
    back = files.read_triplets(spark, out_dir)
    assert back.where("_rejected").count() == 0
    assert sorted(tuple(r)[:3] for r in back.collect()) == [(1, 2, 3.33), (4, 5, 10.0)]


def test_bad_triplet_lines_are_rejected(spark, out_dir):
    # Made-up corrupted lines.
    lines = ["1 2 3.5", "x 2 1.0", "1 2", "3 4 5.0 9", "5 6 abc"]
    spark.createDataFrame([(l,) for l in lines], "value string").coalesce(1).write.text(out_dir)
    back = files.read_triplets(spark, out_dir)
    ok = [tuple(r)[:3] for r in back.where(~F.col("_rejected")).collect()]
    assert ok == [(1, 2, 3.5)]
    assert back.where("_rejected").count() == 4


def test_prediction_nulls_round_trip(spark, out_dir):
    df = spark.createDataFrame([(1, 1, None), (2, 3, 1.25)], "user int, item int, prediction double")
    files.write_predictions(df, out_dir)
    back = files.read_predictions(spark, out_dir)
    assert sorted((r[0], r[1], r[2]) for r in back.collect()) == [(1, 1, None), (2, 3, 1.25)]
