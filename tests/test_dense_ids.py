from pyspark.sql import functions as F

from tallyloom.operators.dense_ids import dense_ids, ordinals


def test_ids_are_dense_and_sorted(spark):
    keys = ["b", "a", "c", "a", "B", "é", "b", None]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v int")
    out = dense_ids(df, {"k": "id"}, num_partitions=3).collect()
    ids = {r["k"]: r["id"] for r in out}
    expected = sorted({k for k in keys if k is not None}, key=lambda s: s.encode())
    assert [ids[k] for k in expected] == list(range(1, len(expected) + 1))
    assert ids[None] is None
    assert len(out) == len(keys)


def test_ids_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).cast("string").alias("k"))
    a = dict(dense_ids(df.repartition(1), {"k": "id"}, num_partitions=1).distinct().collect())
    b = dict(dense_ids(df.repartition(9), {"k": "id"}, num_partitions=13).distinct().collect())
    assert a == b and sorted(a.values()) == list(range(1, 1001))


def test_ordinals_per_group(spark):
    df = spark.createDataFrame([(g, x) for g in (0, 1) for x in range(50)], "g int, x int")
    out = ordinals(df, ["x"], "n", group_col="g", num_partitions=4).collect()
    for r in out:
        assert r["n"] == r["x"] + 1


def test_map_with_few_keys_is_broadcast(spark):
    ratings = spark.range(0, 3000).select((F.col("id") * 7919 % 1500).cast("string").alias("a"), (F.col("id") % 37).cast("string").alias("b"))
    out = dense_ids(ratings, {"a": "ia", "b": "ib"}, num_partitions=5)
    assert "hashpartitioning(b" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["ib"] for r in out.select("ib").distinct().collect()) == list(range(1, 38))
