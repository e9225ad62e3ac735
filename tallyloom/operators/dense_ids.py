"""Global ranks without funnelling rows through one partition.

A window ``dense_rank()`` without ``partitionBy`` moves every row to a single
task.  Here keys are range-partitioned, sorted within each partition and
numbered locally; a prefix sum over the (few) per-partition counts turns
local positions into global ones.  Range bounds are sampled, so the numbered
rows are checkpointed into the shared folder before anything reads them
twice: the numbers are then fixed even if tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.runtime import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordinals(
    df: DataFrame,
    order_cols: list[str],
    out_col: str,
    group_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` 1..N by ``order_cols`` ascending, per ``group_col``.

    ``order_cols`` (with ``group_col``) must identify rows uniquely, so the
    numbering is a function of the data.  Returns ``df`` with ``out_col``
    (long) added; the numbered rows are checkpointed.
    """
    n = _partitions(df, num_partitions)
    keys = ([group_col] if group_col else []) + list(order_cols)
    order = [F.col(c).asc_nulls_last() for c in keys]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS).alias("_part")
    grp = [F.col(group_col)] if group_col else []
    sizes = ranged.groupBy(part, *grp).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    # One row per (partition, group): a window over this tiny table is cheap.
    before = Window.partitionBy(*grp).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", *grp, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    join_on = [F.shiftright(F.col("_pos"), _LOCAL_BITS) == F.col("_part")]
    if group_col:
        offsets = offsets.withColumnRenamed(group_col, "_grp")
        join_on.append(F.col(group_col).eqNullSafe(F.col("_grp")))
    return (
        ranged.join(F.broadcast(offsets), join_on)
        .withColumn(out_col, F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1))
        .drop("_pos", "_part", "_offset", "_first", "_grp")
    )


def id_maps(
    df: DataFrame, keys: dict[str, str], num_partitions: int | None = None
) -> dict[str, DataFrame]:
    """Dense 1-based ids for several key columns in one pass.

    ``keys`` maps a key column of ``df`` to its id column name.  Returns, per
    key column, a DataFrame ``(key, id)`` over the distinct non-null values,
    ids ascending with the binary order of the key text.
    """
    names = list(keys)
    stacked = None
    for i, k in enumerate(names):
        part = (
            df.where(F.col(k).isNotNull())
            .select(F.lit(i).alias("_kind"), F.col(k).cast("string").alias("_key"))
            .distinct()
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    ranked = ordinals(stacked, ["_key"], "_id", group_col="_kind", num_partitions=num_partitions)
    out = {}
    for i, k in enumerate(names):
        key_type = df.schema[k].dataType
        m = ranked.where(F.col("_kind") == i).select(
            F.col("_key").cast(key_type).alias(k), F.col("_id").cast("int").alias(keys[k])
        )
        # A short map spares its table a shuffle by a key with few values.
        out[k] = bounded_broadcast(m)
    return out


def id_map(df: DataFrame, key: str, id_col: str, num_partitions: int | None = None) -> DataFrame:
    """Distinct non-null ``key`` values with their 1-based dense rank as ``id_col`` (int)."""
    return id_maps(df, {key: id_col}, num_partitions)[key]


def dense_ids(df: DataFrame, keys: dict[str, str], num_partitions: int | None = None) -> DataFrame:
    """Attach dense 1-based ids for each key column of ``keys`` (key -> id column)."""
    maps = id_maps(df, keys, num_partitions)
    out = df
    for k, m in maps.items():
        out = out.join(m, on=k, how="left")
    return out
