"""Reports on partner brands: visits per month, and which brands share members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.plans.brands import PARTNER_CTE


def month_number(year: Column, month: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return (year * 12 + month - 1).cast("int")


def brand_monthly_report(visits: DataFrame) -> DataFrame:
    """Visits, points and members per brand and month, with new and returning members.

    A member is new in the month of their first visit to the brand, and returns
    if they also came in the month before.  A member's visits are added up per
    month first, so a pooled account is one row from then on.
    """
    months = visits.groupBy(
        "brand_code", "member_id", month_number(F.year("point_ts"), F.month("point_ts")).alias("at")
    ).agg(F.count("*").alias("visits"), F.sum("points").alias("points"))
    before = F.lag("at").over(Window.partitionBy("brand_code", "member_id").orderBy("at"))
    return (
        months.withColumn("before", before)
        .groupBy("brand_code", "at")
        .agg(
            F.sum("visits").alias("visits"), F.sum("points").alias("points"), F.count("*").alias("members"),
            F.count_if(F.col("before").isNull()).alias("new_members"),
            F.count_if(F.col("before") == F.col("at") - 1).alias("returning_members"),
        )
        .select("brand_code", (F.floor(F.col("at") / 12) * 100 + F.col("at") % 12 + 1).cast("int").alias("month"),
                "visits", "points", "members", "new_members", "returning_members")
    )


def brand_affinity_lift(visits: DataFrame) -> DataFrame:
    """Per pair of brands the members who visit both, against what independent visits would give.

    Members with the same set of brands are counted together, so pairs are made
    once per set and not once per member.
    """
    sets = (
        visits.select("member_id", "brand_code").distinct()
        .groupBy("member_id").agg(F.array_sort(F.collect_list("brand_code")).alias("brands"))
        .groupBy("brands").agg(F.count("*").alias("members"))
    )
    pairs_of = lambda brands: F.flatten(F.transform(brands, lambda a, i: F.transform(
        F.slice(brands, i + 2, F.size(brands)), lambda b: F.struct(a.alias("brand_a"), b.alias("brand_b")))))
    brands = sets.select(F.explode("brands").alias("brand"), "members").groupBy("brand").agg(F.sum("members").alias("members"))
    both = (
        sets.select(F.explode(pairs_of(F.col("brands"))).alias("pair"), "members")
        .groupBy("pair.brand_a", "pair.brand_b").agg(F.sum("members").alias("members_both"))
    )
    # One row per brand becomes one list; the report has a row for each pair of it.
    every = brands.agg(F.array_sort(F.collect_list("brand")).alias("brands")).select(F.inline(pairs_of(F.col("brands"))))
    total = sets.agg(F.sum("members").alias("total"))
    side = lambda name: brands.select(F.col("brand").alias(f"brand_{name}"), F.col("members").alias(f"members_{name}"))
    expected = F.col("members_a") * F.col("members_b") / F.col("total")
    return (
        every.join(side("a"), "brand_a").join(side("b"), "brand_b").join(both, ["brand_a", "brand_b"], "left")
        .join(F.broadcast(total))  # a single row
        .select("brand_a", "brand_b", "members_a", "members_b", F.coalesce("members_both", F.lit(0)).alias("members_both"),
                expected.alias("expected"), (F.coalesce("members_both", F.lit(0)) / expected).alias("lift"))
    )


# Reference SQL (DuckDB dialect) over the raw extracts.
BRAND_MONTHLY_REPORT_SQL = f"""
WITH {PARTNER_CTE.strip()},
months AS (
  SELECT brand_code, member_id, CAST(date_trunc('month', point_ts) AS DATE) AS m, count(*) AS visits, sum(points) AS points
  FROM partner_visits GROUP BY 1, 2, 3
)
SELECT a.brand_code, CAST(year(a.m) * 100 + month(a.m) AS INTEGER) AS month, CAST(sum(a.visits) AS BIGINT) AS visits,
       CAST(sum(a.points) AS BIGINT) AS points, count(*) AS members,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM months b WHERE b.brand_code = a.brand_code AND b.member_id = a.member_id AND b.m < a.m)) AS new_members,
       count(*) FILTER (EXISTS (SELECT 1 FROM months b WHERE b.brand_code = a.brand_code AND b.member_id = a.member_id
                                AND b.m = a.m - INTERVAL 1 MONTH)) AS returning_members
FROM months a GROUP BY a.brand_code, a.m"""

BRAND_AFFINITY_LIFT_SQL = f"""
WITH {PARTNER_CTE.strip()},
visitors AS (SELECT DISTINCT brand_code, member_id FROM partner_visits),
per_brand AS (SELECT brand_code, count(*) AS members FROM visitors GROUP BY 1)
SELECT a.brand_code AS brand_a, b.brand_code AS brand_b, a.members AS members_a, b.members AS members_b, both_n AS members_both,
       a.members * b.members / total AS expected, both_n / (a.members * b.members / total) AS lift
FROM per_brand a JOIN per_brand b ON a.brand_code < b.brand_code,
     (SELECT count(DISTINCT member_id) AS total FROM visitors),
     LATERAL (SELECT count(*) AS both_n FROM visitors v JOIN visitors w ON v.member_id = w.member_id
              WHERE v.brand_code = a.brand_code AND w.brand_code = b.brand_code)"""
