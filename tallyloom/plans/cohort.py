"""The analysis cohort: member profiles, the latest-month snapshot and active members.

Member keys are compared exactly as stored.  The latest month is the maximum
``activity_month`` of the whole activity table (not each member's latest),
evaluated once as a scalar subquery so the month filter reaches the scan and,
for month-partitioned tables, prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = [
    "member_id",
    "points_balance",
    "account_close_key",
    "is_bns",
    "is_vcl",
    "is_prepaid",
    "is_active",
    "opens_email",
    "redemption_ytd",
    "redemption_ptd",
]
ACTIVITY_FLAG_COLUMNS = ["is_quality", "is_marketable", "is_reachable", "has_activity"]


def member_profile(balance: DataFrame, enrollment: DataFrame, attributes: DataFrame) -> DataFrame:
    """Balance ⋈ enrolment ⋈ attributes on ``member_id``; repeated keys multiply."""
    return (
        balance.select("member_id", "points_balance")
        .join(
            enrollment.select(
                "member_id", "account_close_key", "is_bns", "is_vcl", "is_prepaid"
            ),
            "member_id",
        )
        .join(
            attributes.select(
                "member_id", "is_active", "opens_email", "redemption_ytd", "redemption_ptd"
            ),
            "member_id",
        )
        .select(*PROFILE_COLUMNS)
    )


def latest_month(activity: DataFrame):
    """Scalar-subquery column: the table-wide maximum ``activity_month``."""
    return activity.agg(F.max("activity_month")).scalar()


def latest_activity(activity: DataFrame) -> DataFrame:
    """Activity rows of the table-wide latest month."""
    return activity.where(F.col("activity_month") == latest_month(activity))


def latest_activity_month(activity: DataFrame) -> DataFrame:
    """One row: the latest month, its row count (repeats included) and distinct members."""
    return latest_activity(activity).agg(
        F.max("activity_month").cast("int").alias("latest_month"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("member_id").alias("members"),
    )


def member_snapshot(profile: DataFrame, activity: DataFrame) -> DataFrame:
    """Profiles ⋈ latest-month activity rows, adding the four activity flags."""
    latest = latest_activity(activity).select("member_id", *ACTIVITY_FLAG_COLUMNS)
    return profile.join(latest, "member_id").select(*PROFILE_COLUMNS, *ACTIVITY_FLAG_COLUMNS)


def active_members_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Distinct members of a snapshot whose ``has_activity`` is true."""
    return snapshot.where(F.col("has_activity")).select("member_id").distinct()


def active_members(
    balance: DataFrame, enrollment: DataFrame, attributes: DataFrame, activity: DataFrame
) -> DataFrame:
    """The cohort: members in balance, enrolment and attributes with latest-month activity.

    Equivalent to the distinct active members of ``member_snapshot`` but
    built from semi joins on distinct keys, so repeated rows never multiply
    before the distinct.
    """
    active = (
        latest_activity(activity).where(F.col("has_activity")).select("member_id").distinct()
    )
    for side in (balance, enrollment, attributes):
        active = active.join(side.select("member_id"), "member_id", "left_semi")
    return active


# Reference SQL (DuckDB dialect) over the raw extracts registered as views
# under their own names.  Fragments are shared by the SQL of later stages.
FLAG_SQL = (
    "CASE WHEN lower(trim({c})) IN ('true', 't', '1') THEN true "
    "WHEN lower(trim({c})) IN ('false', 'f', '0') THEN false END"
)


def flag_sql(column: str) -> str:
    return FLAG_SQL.format(c=column)


ACTIVE_MEMBERS_CTE = f"""
latest AS (SELECT max(activity_month) AS m FROM quality_activity),
active_members AS (
  SELECT DISTINCT q.member_id FROM quality_activity q, latest
  WHERE q.activity_month = latest.m AND {flag_sql('q.has_activity')}
    AND q.member_id IN (SELECT member_id FROM account_balance)
    AND q.member_id IN (SELECT member_id FROM enrollment)
    AND q.member_id IN (SELECT member_id FROM member_attributes)
)"""

PROFILE_CTE = f"""
profile AS (
  SELECT b.member_id, b.points_balance, e.account_close_key,
         {flag_sql('e.is_bns')} AS is_bns, {flag_sql('e.is_vcl')} AS is_vcl,
         {flag_sql('e.is_prepaid')} AS is_prepaid, {flag_sql('a.is_active')} AS is_active,
         {flag_sql('a.opens_email')} AS opens_email, a.redemption_ytd, a.redemption_ptd
  FROM account_balance b
  JOIN enrollment e ON e.member_id = b.member_id
  JOIN member_attributes a ON a.member_id = b.member_id
)"""

MEMBER_PROFILE_SQL = f"WITH {PROFILE_CTE.strip()} SELECT * FROM profile"

LATEST_ACTIVITY_MONTH_SQL = """
SELECT CAST(max(activity_month) AS INTEGER) AS latest_month, count(*) AS n_rows,
       count(DISTINCT member_id) AS members
FROM quality_activity
WHERE activity_month = (SELECT max(activity_month) FROM quality_activity)
"""

MEMBER_SNAPSHOT_SQL = f"""
WITH {PROFILE_CTE.strip()}
SELECT p.*, {flag_sql('q.is_quality')} AS is_quality, {flag_sql('q.is_marketable')} AS is_marketable,
       {flag_sql('q.is_reachable')} AS is_reachable, {flag_sql('q.has_activity')} AS has_activity
FROM profile p JOIN quality_activity q ON q.member_id = p.member_id
WHERE q.activity_month = (SELECT max(activity_month) FROM quality_activity)
"""

ACTIVE_MEMBERS_SQL = f"WITH {ACTIVE_MEMBERS_CTE.strip()} SELECT member_id FROM active_members"
