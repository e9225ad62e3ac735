"""Loaders for the member-level extracts: typed, flag-parsed and deduplicated.

Each loader reads with the declared schema and applies the extract's own
rules: exact-copy removal where rows sharing a key are copies, flag parsing
where flags are text, and code normalisation where codes are mixed case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.flags import bad_flag
from tallyloom.functions.text import pattern_compiles
from tallyloom.sources.extracts import (
    ACTIVITY_FLAGS,
    ATTRIBUTE_FLAGS,
    ENROLLMENT_FLAGS,
    read_extract,
    with_flags,
)
from tallyloom.sources.schemas import SCHEMAS


def load_account_balance(raw: DataFrame) -> DataFrame:
    """One row per member; rows sharing a member key are identical copies."""
    return raw.dropDuplicates(["member_id"]).select("member_id", "points_balance", "updated_ts")


def load_enrollment(raw: DataFrame) -> DataFrame:
    """Every enrolment row with boolean card flags and a per-row unreadable-flag count."""
    bad = sum((bad_flag(c) for c in ENROLLMENT_FLAGS), F.lit(0)).cast("int")
    return with_flags(raw.withColumn("bad_flags", bad), ENROLLMENT_FLAGS).select(
        "member_id",
        "account_close_key",
        *ENROLLMENT_FLAGS,
        "enroll_ts",
        "bad_flags",
    )


def flag_report(raw: DataFrame, flags: list[str]) -> DataFrame:
    """Unreadable flag values per flag column: one row per column."""
    counts = raw.agg(*[F.sum(bad_flag(c)).cast("long").alias(c) for c in flags])
    stack = ", ".join(f"'{c}', `{c}`" for c in flags)
    return counts.selectExpr(f"stack({len(flags)}, {stack}) AS (flag, unreadable)")


def load_member_attributes(raw: DataFrame) -> DataFrame:
    """One row per member with boolean attribute flags."""
    return with_flags(raw.dropDuplicates(["member_id"]), ATTRIBUTE_FLAGS).select(
        "member_id", *ATTRIBUTE_FLAGS, "redemption_ytd", "redemption_ptd"
    )


def load_quality_activity(raw: DataFrame) -> DataFrame:
    """One row per member and month with the four activity flags as booleans."""
    return with_flags(
        raw.dropDuplicates(["member_id", "activity_month"]), ACTIVITY_FLAGS
    ).select("member_id", "activity_month", *ACTIVITY_FLAGS)


def write_quality_activity(activity: DataFrame, out_dir: str) -> None:
    """Write the activity table partitioned by month, replacing earlier output."""
    # Rows of a month land together; adaptive execution splits large months.
    activity.hint("rebalance", "activity_month").write.mode("overwrite").partitionBy(
        "activity_month"
    ).parquet(out_dir)


def load_customer_detail(raw: DataFrame) -> DataFrame:
    """Every profile row, language code trimmed and upper-cased."""
    return raw.withColumn("preferred_language", F.upper(F.trim("preferred_language")))


def load_proxy_locations(raw: DataFrame) -> DataFrame:
    """Every location row; ``row_seq`` is the delivery order and identifies the row."""
    return raw.select("row_seq", "location_code", "brand_code", "location_name", "province")


def load_merchant_rules(raw: DataFrame) -> DataFrame:
    """Rules in application order with their position and whether the pattern compiles."""
    # The rule table is small and never grows, so one ordered window is fine.
    position = F.row_number().over(Window.orderBy("rule_seq")).cast("int")
    return raw.select(
        position.alias("position"),
        "rule_seq",
        "pattern",
        "replacement",
        pattern_compiles(F.col("pattern")).alias("valid"),
    )


def ordered_rules(rules: DataFrame) -> list[tuple[str, str]]:
    """The rule table as ``(pattern, replacement)`` pairs in application order.

    Rules are written by hand and do not grow with the ledger; they are needed
    where the plan is made, as each is part of one column expression.
    """
    rows = rules.select("rule_seq", "pattern", "replacement").collect()
    rows.sort(key=lambda r: r["rule_seq"])
    return [(r["pattern"], r["replacement"] or "") for r in rows]


def extract_catalog(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Register each extract as a temp view and report rows, width and first-column nulls."""
    parts = []
    for name in names or list(SCHEMAS):
        df = read_extract(spark, folder, name)
        df.createOrReplaceTempView(name)
        first = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(F.col(first).isNull(), 1)).alias("null_first_column"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                "null_first_column",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "extract_catalog",
    "flag_report",
    "load_account_balance",
    "load_customer_detail",
    "load_enrollment",
    "load_member_attributes",
    "load_merchant_rules",
    "load_proxy_locations",
    "load_quality_activity",
    "ordered_rules",
    "write_quality_activity",
]


# Reference SQL (DuckDB dialect) over the raw extracts registered under their names.
def _flag(c: str) -> str:
    from tallyloom.plans.cohort import flag_sql

    return flag_sql(c)


def _bad(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND {_flag(c)} IS NULL THEN 1 ELSE 0 END"


LOAD_ACCOUNT_BALANCE_SQL = "SELECT DISTINCT member_id, points_balance, updated_ts FROM account_balance"

LOAD_ENROLLMENT_SQL = f"""
SELECT member_id, account_close_key, {_flag('is_bns')} AS is_bns, {_flag('is_vcl')} AS is_vcl,
       {_flag('is_prepaid')} AS is_prepaid, enroll_ts,
       CAST({_bad('is_bns')} + {_bad('is_vcl')} + {_bad('is_prepaid')} AS INTEGER) AS bad_flags
FROM enrollment
"""

LOAD_MEMBER_ATTRIBUTES_SQL = f"""
SELECT DISTINCT member_id, {_flag('is_active')} AS is_active, {_flag('opens_email')} AS opens_email,
       redemption_ytd, redemption_ptd
FROM member_attributes
"""

LOAD_QUALITY_ACTIVITY_SQL = f"""
SELECT DISTINCT member_id, activity_month, {_flag('is_quality')} AS is_quality,
       {_flag('is_marketable')} AS is_marketable, {_flag('is_reachable')} AS is_reachable,
       {_flag('has_activity')} AS has_activity
FROM quality_activity
"""

LOAD_CUSTOMER_DETAIL_SQL = """
SELECT member_id, city, province, postal_prefix, birth_year, gender, upper(trim(preferred_language)) AS preferred_language
FROM customer_detail
"""

LOAD_PROXY_LOCATIONS_SQL = "SELECT row_seq, location_code, brand_code, location_name, province FROM proxy_locations"

ENROLLMENT_FLAG_REPORT_SQL = f"""
SELECT 'is_bns' AS flag, CAST(sum({_bad('is_bns')}) AS BIGINT) AS unreadable FROM enrollment
UNION ALL SELECT 'is_vcl', CAST(sum({_bad('is_vcl')}) AS BIGINT) FROM enrollment
UNION ALL SELECT 'is_prepaid', CAST(sum({_bad('is_prepaid')}) AS BIGINT) FROM enrollment
"""


def _catalog_sql() -> str:
    parts = []
    for name, schema in SCHEMAS.items():
        first = schema.fields[0].name
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({len(schema.fields)} AS INTEGER) AS column_count, "
            f"count(*) FILTER (WHERE {first} IS NULL) AS null_first_column FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


EXTRACT_CATALOG_SQL = _catalog_sql()
