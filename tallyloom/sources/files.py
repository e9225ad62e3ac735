"""Text outputs: headed CSV exports and headerless space-separated triplet files.

Every writer replaces earlier output at its folder (Spark's overwrite mode
with the file commit protocol, so readers never see a half-written job), and
every reader parses by a declared schema, never by inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.sources.schemas import PREDICTIONS, TRIPLETS

_CORRUPT = "_corrupt_line"


def write_csv(df: DataFrame, path: str) -> None:
    """Headed, comma-separated CSV; text holding commas or quotes is quoted."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        # Text keeps its outer spaces.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder written by ``write_csv`` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)  # text may hold line breaks
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = " ") -> None:
    """Headerless delimited text by position; a null field is written empty."""
    df.write.mode("overwrite").option("sep", sep).option("header", False).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = " "
) -> DataFrame:
    """Headerless delimited text by position, with a ``_rejected`` flag per line.

    A line is rejected when it does not split into exactly the schema's
    fields or a field does not parse; rejected lines are flagged, never
    silently nulled.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    df = (
        spark.read.schema(with_corrupt)
        .option("sep", sep)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(path)
    )
    return df.withColumn("_rejected", F.col(_CORRUPT).isNotNull()).drop(_CORRUPT)


def write_triplets(df: DataFrame, path: str) -> None:
    """``user item rating`` lines, single spaces, no header."""
    write_delimited(df.select("user", "item", "rating"), path)


def read_triplets(spark: SparkSession, path: str) -> DataFrame:
    """Typed ``(user, item, rating)`` rows of a triplet folder, plus ``_rejected``."""
    df = read_delimited(spark, path, TRIPLETS)
    bad = F.col("_rejected") | F.col("user").isNull() | F.col("item").isNull() | F.col("rating").isNull()
    return df.withColumn("_rejected", bad)


def write_predictions(df: DataFrame, path: str) -> None:
    """``user item prediction`` lines; a null prediction is an empty field."""
    write_delimited(df.select("user", "item", "prediction"), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    df = read_delimited(spark, path, PREDICTIONS)
    bad = F.col("_rejected") | F.col("user").isNull() | F.col("item").isNull()
    return df.withColumn("_rejected", bad)
