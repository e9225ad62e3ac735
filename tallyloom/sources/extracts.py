"""Reading delivered extracts with their declared schemas.

``Extracts`` gives lazy access to every extract in one folder.  Parquet
files are read with the declared schema, so column pruning and filter
pushdown reach the scan; CSV extracts are read headed, with the same declared
types and no inference.  The session setting ``spark.tallyloom.extractFormat``
(parquet or csv) says which of the two all jobs read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.flags import parse_flag
from tallyloom.sources.schemas import SCHEMAS


FORMAT_SETTING = "spark.tallyloom.extractFormat"


def extract_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_extract(
    spark: SparkSession,
    folder: str,
    name: str,
    fmt: str | None = None,
    null_value: str = "NA",
    line_breaks: bool = False,
) -> DataFrame:
    """Read one extract by name with its declared schema, in the session's format unless given.

    In CSV, ``null_value`` stands for null.  Files are split between tasks
    unless their texts may hold ``line_breaks``.
    """
    schema, fmt = SCHEMAS[name], fmt or spark.conf.get(FORMAT_SETTING, "parquet")
    path = extract_path(folder, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return _csv(spark, null_value, line_breaks).schema(schema).csv(path)
    raise ValueError(f"unsupported extract format {fmt!r}")


def _csv(spark: SparkSession, null_value: str, line_breaks: bool) -> DataFrameReader:
    reader = spark.read.option("header", True).option("multiLine", line_breaks)
    return reader.option("escape", '"').option("mode", "PERMISSIVE").option("nullValue", null_value)


def read_text_extract(spark: SparkSession, folder: str, name: str, null_value: str = "NA", line_breaks: bool = False) -> DataFrame:
    """A CSV extract with all columns as the text delivered."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[name].fields])
    return _csv(spark, null_value, line_breaks).schema(text).csv(extract_path(folder, name, "csv"))


def unreadable_values(
    spark: SparkSession, folder: str, name: str, null_value: str = "NA", line_breaks: bool = False
) -> DataFrame:
    """(column, unreadable) of a CSV extract: values that are there but do not have the column's type.

    Such values are read as null.
    """
    fields = SCHEMAS[name].fields
    bad = [F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias(f.name) for f in fields]
    return read_text_extract(spark, folder, name, null_value, line_breaks).agg(*bad).unpivot([], [f.name for f in fields], "column", "unreadable")


def with_flags(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace text flag columns by parsed booleans."""
    return df.withColumns({n: parse_flag(n) for n in names})


ENROLLMENT_FLAGS = ["is_bns", "is_vcl", "is_prepaid"]
ATTRIBUTE_FLAGS = ["is_active", "opens_email"]
ACTIVITY_FLAGS = ["is_quality", "is_marketable", "is_reachable", "has_activity"]


class Extracts:
    """Lazy, declared-schema access to the extracts of one delivery folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._derived: dict[str, DataFrame] = {}

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from these extracts, built once per ``Extracts`` object."""
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def raw(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, name, self.fmt)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.raw("points_ledger")

    @cached_property
    def balance(self) -> DataFrame:
        return self.raw("account_balance")

    @cached_property
    def enrollment(self) -> DataFrame:
        """Enrolment rows with boolean card flags."""
        return with_flags(self.raw("enrollment"), ENROLLMENT_FLAGS)

    @cached_property
    def attributes(self) -> DataFrame:
        """Attribute rows with boolean flags."""
        return with_flags(self.raw("member_attributes"), ATTRIBUTE_FLAGS)

    @cached_property
    def activity(self) -> DataFrame:
        """Monthly activity rows with boolean flags."""
        return with_flags(self.raw("quality_activity"), ACTIVITY_FLAGS)

    @cached_property
    def detail(self) -> DataFrame:
        return self.raw("customer_detail")

    @cached_property
    def locations(self) -> DataFrame:
        return self.raw("proxy_locations")

    @cached_property
    def rules(self) -> DataFrame:
        return self.raw("merchant_rules")

