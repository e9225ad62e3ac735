import hashlib

from pyspark.sql import functions as F

from tallyloom.functions.flags import bad_flag, parse_flag
from tallyloom.functions.numeric import scaled_round, seeded_hash


def test_flag_spellings(spark):
    rows = [("TRUE",), (" true ",), ("T",), ("1",), ("False",), ("f",), ("0",), ("FALSE ",),
            ("Y",), ("NA",), ("?",), ("",), (None,), ("yes",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select("v", parse_flag("v").alias("b"), bad_flag("v").alias("bad")).collect()
    expect = {
        "TRUE": (True, 0), " true ": (True, 0), "T": (True, 0), "1": (True, 0),
        "False": (False, 0), "f": (False, 0), "0": (False, 0), "FALSE ": (False, 0),
        "Y": (None, 1), "NA": (None, 1), "?": (None, 1), "": (None, 1), None: (None, 0), "yes": (None, 1),
    }
    for r in got:
        assert (r["b"], r["bad"]) == expect[r["v"]], r


def test_scaled_round_is_exact_half_up(spark):
    pairs = [(41, 400, 1.03), (59, 400, 1.48), (1, 3, 3.33), (2, 3, 6.67), (1, 8, 1.25), (3, 3, 10.0)]
    df = spark.createDataFrame([(k, n) for k, n, _ in pairs], "k long, n long")
    got = [r[0] for r in df.select(scaled_round("k", "n")).collect()]
    assert got == [e for _, _, e in pairs]


def test_scaled_round_matches_integer_rule_everywhere(spark):
    df = spark.range(1, 121).select(F.col("id").alias("n")).withColumn("k", F.explode(F.sequence(F.lit(1), "n")))
    rows = df.select("k", "n", scaled_round("k", "n").alias("r")).collect()
    for r in rows:
        assert r["r"] == ((2000 * r["k"] + r["n"]) // (2 * r["n"])) / 100


def test_seeded_hash_matches_md5(spark):
    df = spark.createDataFrame([(1, 7), (42, 3), (123456, 25)], "user int, item int")
    got = df.select("user", "item", seeded_hash(5, "user", "item").alias("h")).collect()
    for r in got:
        text = f"5:{r['user']}:{r['item']}".encode()
        assert r["h"] == int(hashlib.md5(text).hexdigest()[:8], 16)
