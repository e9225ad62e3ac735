"""One row per member for analysts and campaigns, and how long members stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.brands import PARTNER_CTE, member_brand_counts
from tallyloom.plans.cohort import flag_sql
from tallyloom.plans.ledger import EVENT_COLUMNS, LEDGER_DEDUP_SQL, ledger_dedup
from tallyloom.plans.points import REDEMPTION_TYPE, year_month
from tallyloom.plans.reports import month_number


def member_features(
    active: DataFrame, balances: DataFrame, ledger: DataFrame, visits: DataFrame, activity: DataFrame
) -> DataFrame:
    """Balance, postings, points, partner visits, favourite brand and active months of each active member.

    ``balances`` has one row per member, ``visits`` are distinct partner visits
    and ``activity`` has boolean flags.  Counts and sums are 0 where nothing
    applies; times and the favourite brand are null.
    """
    # Spread over all columns of an event, or the join by member would keep a pooled account in one task.
    events = ledger_dedup(ledger.join(active, "member_id", "left_semi").repartition(*EVENT_COLUMNS))
    per_event = events.groupBy("member_id").agg(
        F.count("*").alias("events"), F.min("point_ts").alias("first_ts"), F.max("point_ts").alias("last_ts"),
        F.sum(F.when(F.col("points") > 0, F.col("points"))).alias("earned"),
        (-F.sum(F.when(F.col("point_type_id") == REDEMPTION_TYPE, F.col("points")))).alias("redeemed"),
        F.count_if(F.col("source_id") == 0).alias("card_events"),
    )
    most = F.min(F.struct((-F.col("brand_visits")).alias("n"), "brand_code"))
    per_brand = member_brand_counts(visits).groupBy("member_id").agg(
        F.sum("brand_visits").alias("visits"), F.count("*").alias("brands"), most.alias("most")
    )
    months = activity.where("has_activity").groupBy("member_id").agg(F.count_distinct("activity_month").alias("active_months"))
    together = active.join(balances.select("member_id", "points_balance"), "member_id", "left")
    for side in (per_event, per_brand, months):
        together = together.join(side, "member_id", "left")
    counted = lambda *names: [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names]
    return together.select(
        "member_id", "points_balance", *counted("events"), "first_ts", "last_ts", *counted("earned", "redeemed", "card_events", "visits", "brands"),
        F.col("most.brand_code").alias("top_brand"), (-F.col("most.n") / F.col("visits")).alias("top_share"), *counted("active_months"),
    )


def campaign_list(
    active: DataFrame, attributes: DataFrame, enrollment: DataFrame, detail: DataFrame, visits: DataFrame, recommended: DataFrame
) -> DataFrame:
    """Active card holders who open email, their language and one brand they have not visited.

    The brand is the member's best recommendation (``recommended``: member_id,
    brand_code); for others it is the brand with most members among those new
    to them.  Members who gave several languages get none.
    """
    reached = (
        active.join(attributes.where("opens_email"), "member_id", "left_semi")
        .join(enrollment.where("is_bns or is_vcl"), "member_id", "left_semi")
    )
    language = detail.groupBy("member_id").agg(F.min("preferred_language").alias("low"), F.max("preferred_language").alias("high")).select(
        "member_id", F.when(F.col("low") == F.col("high"), F.col("low")).alias("preferred_language")
    )
    visited = visits.select("member_id", "brand_code").distinct()
    reach = visited.groupBy("brand_code").agg(F.count("*").alias("n"))
    # One row per brand becomes one list, most visited first.
    ranked = reach.agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "brand_code"))).alias("ranked"))
    own = visited.groupBy("member_id").agg(F.collect_list("brand_code").alias("own"))
    unknown = F.filter("ranked.brand_code", lambda brand: ~F.array_contains(F.coalesce("own", F.array().cast("array<string>")), brand))
    return (
        reached.join(language, "member_id", "left").join(own, "member_id", "left")
        .join(recommended.select("member_id", F.col("brand_code").alias("best")), "member_id", "left")
        .join(F.broadcast(ranked))  # a single row
        .withColumn("popular", F.get(unknown, F.lit(0)))
        .select("member_id", "preferred_language", F.coalesce("best", "popular").alias("brand_code"),
                F.when(F.col("best").isNotNull(), "model").when(F.col("popular").isNotNull(), "popular").alias("basis"))
    )


def enrollment_retention(enrollment: DataFrame, activity: DataFrame) -> DataFrame:
    """Members of each enrolment month reported and active in that and every later month.

    A member enrols once, at the earliest time given.
    """
    enrolled = enrollment.groupBy("member_id").agg(year_month(F.min("enroll_ts")).alias("enroll_month")).where("enroll_month is not null")
    cohorts = enrolled.groupBy("enroll_month").agg(F.count("*").alias("members"))
    flags = activity.groupBy("member_id", "activity_month").agg(F.coalesce(F.bool_or("has_activity"), F.lit(False)).alias("active"))
    seen = flags.join(enrolled, "member_id").groupBy("enroll_month", "activity_month").agg(
        F.count("*").alias("reported"), F.count_if("active").alias("active")
    )
    months = activity.agg(F.collect_set("activity_month").alias("months"))
    number = lambda name: month_number(F.floor(F.col(name) / 100), F.col(name) % 100)
    return (
        cohorts.join(F.broadcast(months))  # a single row
        .select("enroll_month", "members", F.explode("months").alias("activity_month"))
        .where("activity_month >= enroll_month")
        .join(seen, ["enroll_month", "activity_month"], "left")
        .select("enroll_month", "activity_month", (number("activity_month") - number("enroll_month")).cast("int").alias("months_since"), "members",
                *[F.coalesce(name, F.lit(0)).alias(name) for name in ("reported", "active")],
                (F.coalesce("active", F.lit(0)) / F.col("members")).alias("retention"))
    )


# Reference SQL (DuckDB dialect) over the raw extracts.
MEMBER_FEATURES_SQL = f"""
WITH {PARTNER_CTE.strip()},
events AS ({LEDGER_DEDUP_SQL.strip().replace("WITH ids AS (SELECT DISTINCT * FROM points_ledger)", "")
            .replace("FROM ids", "FROM (SELECT DISTINCT * FROM points_ledger)")}),
favourite AS (SELECT * FROM member_brand_counts QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY brand_visits DESC, brand_code) = 1),
e AS (
  SELECT member_id, count(*) AS events, min(point_ts) AS first_ts, max(point_ts) AS last_ts, sum(points) FILTER (points > 0) AS earned,
         -sum(points) FILTER (point_type_id = 900) AS redeemed, count(*) FILTER (source_id = 0) AS card_events
  FROM events GROUP BY 1
),
v AS (SELECT member_id, count(*) AS visits, count(DISTINCT brand_code) AS brands FROM partner_visits GROUP BY 1)
SELECT a.member_id, (SELECT max(points_balance) FROM account_balance b WHERE b.member_id = a.member_id) AS points_balance,
       coalesce(events, 0) AS events, first_ts, last_ts, CAST(coalesce(earned, 0) AS BIGINT) AS earned,
       CAST(coalesce(redeemed, 0) AS BIGINT) AS redeemed, coalesce(card_events, 0) AS card_events, coalesce(visits, 0) AS visits,
       coalesce(brands, 0) AS brands, f.brand_code AS top_brand, f.brand_visits / visits AS top_share,
       (SELECT count(DISTINCT activity_month) FROM quality_activity q
        WHERE q.member_id = a.member_id AND {flag_sql('q.has_activity')}) AS active_months
FROM active_members a LEFT JOIN e ON e.member_id = a.member_id LEFT JOIN v ON v.member_id = a.member_id
LEFT JOIN favourite f ON f.member_id = a.member_id"""

ENROLLMENT_RETENTION_SQL = f"""
WITH enrolled AS (SELECT member_id, CAST(date_trunc('month', min(enroll_ts)) AS DATE) AS m FROM enrollment GROUP BY 1 HAVING min(enroll_ts) IS NOT NULL),
cohorts AS (SELECT m, count(*) AS members FROM enrolled GROUP BY 1),
months AS (SELECT DISTINCT activity_month, make_date(activity_month // 100, activity_month % 100, 1) AS d FROM quality_activity)
SELECT *, active / members AS retention FROM (
  SELECT CAST(strftime(c.m, '%Y%m') AS INTEGER) AS enroll_month, activity_month, CAST(date_diff('month', c.m, d) AS INTEGER) AS months_since, members,
         (SELECT count(DISTINCT q.member_id) FROM quality_activity q JOIN enrolled e ON e.member_id = q.member_id
          WHERE e.m = c.m AND q.activity_month = months.activity_month) AS reported,
         (SELECT count(DISTINCT q.member_id) FROM quality_activity q JOIN enrolled e ON e.member_id = q.member_id
          WHERE e.m = c.m AND q.activity_month = months.activity_month AND {flag_sql('q.has_activity')}) AS active
  FROM cohorts c JOIN months ON d >= c.m)"""
