"""Loading a whole delivery of headed CSV extracts into typed tables.

Each extract is read once, as text.  While its typed table is written, Spark
counts rows, nulls and unreadable values on the way; distinct values are then
counted on the columnar table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.extracts import read_text_extract
from tallyloom.sources.schemas import SCHEMAS

PROFILE = "table_name string, column_name string, n_rows long, n_null long, unreadable long"


def load_extract(spark: SparkSession, folder: str, name: str, table_dir: str, null_value: str = "NA") -> DataFrame:
    """Write the CSV extract ``name`` as a typed table, replacing earlier output, and profile its columns.

    A field that is exactly ``null_value`` is null.  A value that is not of its
    column's type becomes null and counts as unreadable; its row stays.
    """
    fields = SCHEMAS[name].fields
    text = read_text_extract(spark, folder, name, null_value, line_breaks=True)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in fields}
    counted = Observation()
    counts = [F.count(F.lit(1)).alias("n_rows")]
    for f in fields:
        counts.append(F.count_if(typed[f.name].isNull()).alias(f"null {f.name}"))
        counts.append(F.count_if(typed[f.name].isNull() & F.col(f.name).isNotNull()).alias(f"unreadable {f.name}"))
    text.observe(counted, *counts).select(*[typed[f.name].alias(f.name) for f in fields]).write.mode("overwrite").parquet(table_dir)
    found = counted.get
    profile = spark.createDataFrame(
        [(name, f.name, found["n_rows"], found[f"null {f.name}"], found[f"unreadable {f.name}"]) for f in fields], PROFILE)
    distinct = spark.read.schema(SCHEMAS[name]).parquet(table_dir).agg(*[F.count_distinct(f.name).alias(f.name) for f in fields])
    return profile.join(distinct.unpivot([], [f.name for f in fields], "column_name", "distinct_values"), "column_name").select(
        *[c.split()[0] for c in PROFILE.split(", ")], "distinct_values")


def load_csv_delivery(spark: SparkSession, folder: str, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Load every extract of the delivery to ``<out_dir>/<name>.parquet``, where all jobs can read them.

    Returns one row per extract and column: rows, nulls, unreadable and distinct values.
    """
    return reduce(DataFrame.unionByName, [
        load_extract(spark, folder, name, f"{out_dir.rstrip('/')}/{name}.parquet") for name in names or SCHEMAS])
