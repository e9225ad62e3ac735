"""Tables replaced bucket by bucket, whole at any time even if a write is stopped.

Changed buckets are written to a folder of their own.  Only then one row per
changed bucket is appended to the table's log, as a single file, which says
where the bucket lies from now on.  A write that is stopped before that leaves
the table as it was; files that no log row names are never read.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.runtime import materialize, read_if_there

LOG = "version long, bucket int, buckets int, part string"
# Rows that a bucket is meant to hold when a table is first written, and the fewest buckets.
BUCKET_ROWS = 5_000_000
LEAST_BUCKETS = 64


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _newest(spark: SparkSession, table_dir: str) -> list:
    """(bucket, version, buckets, part) of each bucket's newest log row; at most one per bucket."""
    newest = F.max(F.struct("version", "buckets", "part"))
    return read_if_there(spark, f"{table_dir}/log", LOG).groupBy("bucket").agg(newest.alias("n")).select("bucket", "n.*").collect()


def _read(spark: SparkSession, table_dir: str, schema: str, entries: list) -> DataFrame:
    paths = [f"{table_dir}/{entry['part']}/bucket={entry['bucket']}" for entry in entries if entry["part"]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The table as of its last finished write; empty if there was none."""
    return _read(spark, table_dir, schema, _newest(spark, table_dir))


def _log(spark: SparkSession, table_dir: str, rows: DataFrame, changed: list[int], buckets: int, version: int) -> None:
    part = f"part-{uuid4().hex}"
    filled = {row[0] for row in rows.select("bucket").distinct().collect()}
    if filled:
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{table_dir}/{part}")
    entries = [(version, bucket, buckets, part if bucket in filled else None) for bucket in changed]
    spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{table_dir}/log")


def write_buckets(table: DataFrame, table_dir: str, key: str) -> None:
    """Replace the whole table, which is dealt to buckets by ``key``."""
    spark, table = table.sparkSession, materialize(table)
    buckets = max(LEAST_BUCKETS, -(-table.count() // BUCKET_ROWS))
    old = _newest(spark, table_dir)
    version = max((entry["version"] for entry in old), default=0) + 1
    changed = range(max([buckets, *(entry["bucket"] + 1 for entry in old)]))
    _log(spark, table_dir, table.withColumn("bucket", bucket_of(key, buckets)), list(changed), buckets, version)


def replace_rows(spark: SparkSession, table_dir: str, schema: str, key: str, gone: DataFrame, new: DataFrame) -> None:
    """Remove the rows that match ``gone`` on its columns, ``key`` among them, and add ``new``.

    Only buckets that hold a key of ``gone`` or ``new`` are rewritten.  Doing the
    same again gives the same table if ``gone`` covers ``new``.  A table that is
    not there is empty.  One that has outgrown its buckets gets more of them from
    ``write_buckets``.
    """
    entries = _newest(spark, table_dir)
    buckets = max((entry["buckets"] for entry in entries), default=LEAST_BUCKETS)
    version = max((entry["version"] for entry in entries), default=0) + 1
    gone, new = materialize(gone.distinct()), materialize(new)
    touched = gone.select(bucket_of(key, buckets).alias("bucket")).union(new.select(bucket_of(key, buckets)))
    changed = [row[0] for row in touched.distinct().collect()]
    if not changed:
        return
    current = _read(spark, table_dir, schema, [entry for entry in entries if entry["bucket"] in changed])
    rows = current.join(gone, gone.columns, "left_anti").unionByName(new.select(*current.columns))
    _log(spark, table_dir, materialize(rows.withColumn("bucket", bucket_of(key, buckets))), changed, buckets, version)
