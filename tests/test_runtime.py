from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.runtime import PARTITION_BYTES, cluster_conf


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_checked_size(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small = spark.range(0, 10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, max_bytes=200), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(bounded_broadcast(small, max_bytes=20), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_cluster_conf_sizes_partitions_from_input():
    conf = cluster_conf(100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // PARTITION_BYTES
    assert cluster_conf(1)["spark.sql.shuffle.partitions"] == "200"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
