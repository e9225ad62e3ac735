"""Points over time: member statements, what members still hold, and how late postings arrive.

Statements and holdings are worked back from the balance extract, which says
what a member held at one moment: only postings recorded by then count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.plans.ledger import LOAD_POINTS_LEDGER_SQL

REDEMPTION_TYPE = 900
# Lower bounds, in days, of the bands of lateness.
LATE_DAYS = (0, 1, 8, 30, 120)
# Tasks that share the postings of one member when they meet their balance.
SHARES = 16


def year_month(time: Column | str) -> Column:
    """Calendar month as yyyymm."""
    return (F.year(time) * 100 + F.month(time)).cast("int")


def postings_in_balance(postings: DataFrame, balances: DataFrame) -> DataFrame:
    """Postings recorded when the member's balance was taken, with ``points_balance``.

    A pooled account can hold a large part of the ledger, so each member's
    postings are dealt to several tasks and the balance goes to all of them.
    """
    dealt = postings.withColumn("share", F.pmod(F.xxhash64("ledger_id"), F.lit(SHARES)).cast("int"))
    everywhere = balances.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return dealt.join(everywhere, ["member_id", "share"]).where("posted_ts <= updated_ts").drop("share", "updated_ts")


def member_statements(postings: DataFrame, balances: DataFrame) -> DataFrame:
    """Opening balance, points earned, redeemed and corrected, and closing balance per member and month.

    ``postings`` are valid and free of copies; ``balances`` has one row per
    member.  Without a known balance, opening and closing are null.
    """
    is_redemption, points = F.col("point_type_id") == REDEMPTION_TYPE, F.col("points")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, points)), F.lit(0))
    months = (
        postings_in_balance(postings, balances)
        .groupBy("member_id", year_month("posted_ts").alias("month"))
        .agg(F.max("points_balance").alias("balance"), F.sum("points").alias("change"), total(~is_redemption & (points > 0)).alias("earned"),
             (-total(is_redemption)).alias("redeemed"), total(~is_redemption & (points < 0)).alias("corrections"))
    )
    later = Window.partitionBy("member_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    closing = F.col("balance") - F.coalesce(F.sum("change").over(later), F.lit(0))
    return months.withColumn("closing", closing.cast("long")).select(
        "member_id", "month", (F.col("closing") - F.col("change")).alias("opening"), "earned", "redeemed", "corrections", "closing"
    )


def points_liability(postings: DataFrame, balances: DataFrame) -> DataFrame:
    """Points that members still hold, by the month they were earned in.

    Members spend their oldest points first, so a balance is filled from the
    latest month backwards.  Month 0 has what balances hold beyond all postings.
    """
    held = balances.where("points_balance > 0")
    # Members who hold nothing still earned points, so all balances take part.
    months = (
        postings_in_balance(postings.where("points > 0"), balances)
        .groupBy("member_id", year_month("point_ts").alias("earned_month"))
        .agg(F.sum("points").alias("earned"), F.greatest(F.coalesce(F.max("points_balance"), F.lit(0)), F.lit(0)).alias("balance"))
    )
    later = Window.partitionBy("member_id").orderBy(F.desc("earned_month")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.col("balance") - F.coalesce(F.sum("earned").over(later), F.lit(0)), F.lit(0))
    filled = months.withColumn("outstanding", F.least("earned", left))
    by_month = filled.groupBy("earned_month").agg(
        F.sum("earned").alias("earned"), F.sum("outstanding").alias("outstanding"), F.count_if(F.col("outstanding") > 0).alias("members")
    )
    explained = filled.groupBy("member_id").agg(F.sum("outstanding").alias("explained"))
    beyond = F.col("points_balance") - F.coalesce("explained", F.lit(0))
    rest = held.join(explained, "member_id", "left").agg(
        F.lit(0).alias("earned_month"), F.lit(0).cast("long").alias("earned"),
        F.coalesce(F.sum(beyond), F.lit(0)).cast("long").alias("outstanding"), F.count_if(beyond > 0).alias("members"),
    )
    return by_month.unionByName(rest)


def ledger_late_events(postings: DataFrame) -> DataFrame:
    """Postings per month of recording and band of lateness, with their share of the month."""
    late, band = F.col("posted_ts") - F.col("point_ts"), F.lit(LATE_DAYS[0])
    for days in LATE_DAYS[1:]:
        band = F.when(late >= F.make_dt_interval(F.lit(days)), days).otherwise(band)
    keys = [year_month("posted_ts").alias("posted_month"), band.cast("int").alias("from_days")]
    # Members are counted in two steps, so that no task gets all postings of a band.
    counts = (
        postings.groupBy(*keys, "member_id").agg(F.count("*").alias("postings"), F.sum("points").alias("points"))
        .groupBy("posted_month", "from_days")
        .agg(F.sum("postings").alias("postings"), F.count("*").alias("members"), F.sum("points").alias("points"))
    )
    return counts.withColumn("share", F.col("postings") / F.sum("postings").over(Window.partitionBy("posted_month")))


# Reference SQL (DuckDB dialect) over the raw extracts.
_IN_BALANCE_CTE = f"""
in_balance AS (
  SELECT l.*, b.points_balance FROM ({LOAD_POINTS_LEDGER_SQL.strip()}) l
  JOIN (SELECT DISTINCT * FROM account_balance) b ON l.member_id = b.member_id AND l.posted_ts <= b.updated_ts
)"""

MEMBER_STATEMENTS_SQL = f"""
WITH {_IN_BALANCE_CTE.strip()},
months AS (
  SELECT member_id, points_balance, CAST(strftime(posted_ts, '%Y%m') AS INTEGER) AS month, sum(points) AS change,
         coalesce(sum(points) FILTER (point_type_id <> 900 AND points > 0), 0) AS earned,
         -coalesce(sum(points) FILTER (point_type_id = 900), 0) AS redeemed,
         coalesce(sum(points) FILTER (point_type_id <> 900 AND points < 0), 0) AS corrections
  FROM in_balance GROUP BY ALL
),
closed AS (
  SELECT *, points_balance - coalesce((SELECT sum(change) FROM months l WHERE l.member_id = m.member_id AND l.month > m.month), 0) AS closing
  FROM months m
)
SELECT member_id, month, CAST(closing - earned + redeemed - corrections AS BIGINT) AS opening, CAST(earned AS BIGINT) AS earned,
       CAST(redeemed AS BIGINT) AS redeemed, CAST(corrections AS BIGINT) AS corrections, CAST(closing AS BIGINT) AS closing
FROM closed"""

POINTS_LIABILITY_SQL = f"""
WITH {_IN_BALANCE_CTE.strip()},
months AS (
  SELECT member_id, greatest(coalesce(points_balance, 0), 0) AS balance, CAST(strftime(point_ts, '%Y%m') AS INTEGER) AS earned_month,
         sum(points) AS earned
  FROM in_balance WHERE points > 0 GROUP BY ALL
),
filled AS (
  SELECT *, least(earned, greatest(0, balance - coalesce(
           (SELECT sum(earned) FROM months l WHERE l.member_id = m.member_id AND l.earned_month > m.earned_month), 0))) AS outstanding
  FROM months m
)
SELECT earned_month, CAST(sum(earned) AS BIGINT) AS earned, CAST(sum(outstanding) AS BIGINT) AS outstanding,
       count(*) FILTER (outstanding > 0) AS members
FROM filled GROUP BY 1
UNION ALL
SELECT 0, 0, CAST(coalesce(sum(beyond), 0) AS BIGINT), count(*) FILTER (beyond > 0) FROM (
  SELECT points_balance - coalesce((SELECT sum(earned) FROM months m WHERE m.member_id = b.member_id), 0) AS beyond
  FROM (SELECT DISTINCT * FROM account_balance) b WHERE points_balance > 0) WHERE beyond > 0"""

LEDGER_LATE_EVENTS_SQL = f"""
SELECT CAST(strftime(posted_ts, '%Y%m') AS INTEGER) AS posted_month,
       CAST(CASE WHEN posted_ts >= point_ts + INTERVAL 120 DAY THEN 120 WHEN posted_ts >= point_ts + INTERVAL 30 DAY THEN 30
                 WHEN posted_ts >= point_ts + INTERVAL 8 DAY THEN 8 WHEN posted_ts >= point_ts + INTERVAL 1 DAY THEN 1 ELSE 0 END AS INTEGER) AS from_days,
       count(*) AS postings, count(DISTINCT member_id) AS members, CAST(sum(points) AS BIGINT) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY strftime(posted_ts, '%Y%m')) AS share
FROM ({LOAD_POINTS_LEDGER_SQL.strip()}) GROUP BY strftime(posted_ts, '%Y%m'), 1, 2"""
