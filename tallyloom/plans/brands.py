"""Partner-brand ratings: how each active member divides partner visits among brands.

ledger ⋉ active members ⋈ first location per code → partner transactions →
distinct earn visits → per-member totals and per-brand counts → visit-share
ratings with dense user and item ids.  Pooled accounts hold a large part of the
ledger, so postings are spread over all visit columns before anything is counted,
and counts per member are made from counts per member and brand; no account lands
whole in one task.  The location lookup is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import scaled_round
from tallyloom.operators.dense_ids import dense_ids
from tallyloom.runtime import materialize
from tallyloom.operators.first_per_key import first_per_key
from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.plans.cohort import ACTIVE_MEMBERS_CTE

PARTNER_EARN_TYPE = 1282
VISIT_COLUMNS = ["member_id", "points", "source_id", "brand_code", "point_ts"]


def first_location_per_code(locations: DataFrame) -> DataFrame:
    """One row per location code: the first delivered row (lowest ``row_seq``)."""
    return first_per_key(locations, "location_code", "row_seq").select(
        "location_code", "brand_code", "location_name", "province", "row_seq"
    )


def partner_transactions(
    ledger: DataFrame, active: DataFrame, first_locations: DataFrame
) -> DataFrame:
    """Active members' ledger rows at a known partner location, with its brand."""
    lookup = bounded_broadcast(first_locations.select("location_code", "brand_code"))
    return (
        ledger.join(active, "member_id", "left_semi")
        .join(lookup, F.col("source_id") == F.col("location_code"))
        .select("member_id", "points", "source_id", "brand_code", "point_ts", "point_type_id")
    )


def partner_visits(
    partner_tx: DataFrame, partner_type: int = PARTNER_EARN_TYPE
) -> DataFrame:
    """Distinct positive partner-earn visits with none of the five columns null."""
    return (
        partner_tx.where((F.col("points") > 0) & (F.col("point_type_id") == partner_type))
        .select(*VISIT_COLUMNS)
        .na.drop("any")
        # Otherwise the cohort join's partitioning by member would serve for the distinct too.
        .repartition(*VISIT_COLUMNS)
        .distinct()
    )


def eligible_members(visits: DataFrame, min_visits: int = 3, min_brands: int = 3) -> DataFrame:
    """Members with at least ``min_visits`` visits over at least ``min_brands`` brands."""
    return (
        member_brand_counts(visits)
        .groupBy("member_id")
        .agg(F.sum("brand_visits").alias("tot"), F.count("brand_code").alias("brands"))
        .where((F.col("tot") >= min_visits) & (F.col("brands") >= min_brands))
    )


def member_brand_counts(visits: DataFrame) -> DataFrame:
    """Visits per member and brand."""
    return visits.groupBy("member_id", "brand_code").agg(
        F.count(F.lit(1)).alias("brand_visits")
    )


def brand_shares(counts: DataFrame, eligible: DataFrame, scale: int = 10) -> DataFrame:
    """``scale * brand_visits / tot`` rounded half up to 2 decimals, eligible members only."""
    return counts.join(eligible.select("member_id", "tot"), "member_id").select(
        "member_id",
        "brand_code",
        scaled_round("brand_visits", "tot", scale).alias("rating"),
    )


def with_rating_ids(shares: DataFrame, member_col: str, item_col: str) -> DataFrame:
    """Attach dense 1-based ``user`` and ``item`` ids by ascending binary key order.

    The shares are checkpointed first, so the upstream plan runs once for
    the id numbering and the final join.
    """
    shares = materialize(shares)
    rated = dense_ids(shares, {member_col: "user", item_col: "item"})
    return rated.select(member_col, item_col, "rating", "user", "item")


def brand_ratings(counts: DataFrame, eligible: DataFrame, scale: int = 10) -> DataFrame:
    """Visit-share rating per eligible member and brand, with dense ids."""
    return with_rating_ids(brand_shares(counts, eligible, scale), "member_id", "brand_code")


def rating_id_maps(ratings: DataFrame) -> DataFrame:
    """Member -> user and brand -> item id maps behind a ratings table."""
    users = ratings.select(
        F.lit("user").alias("kind"), F.col("member_id").alias("natural_key"), F.col("user").alias("id")
    )
    items = ratings.select(
        F.lit("item").alias("kind"), F.col("brand_code").alias("natural_key"), F.col("item").alias("id")
    )
    return users.union(items).distinct()


def rating_sums(ratings: DataFrame) -> DataFrame:
    """Per user: ratings count, their sum to 2 decimals, and whether it is 10 ± 0.005 each."""
    return (
        ratings.groupBy("user")
        .agg(F.count(F.lit(1)).alias("n_items"), F.round(F.sum("rating"), 2).alias("rating_sum"))
        .withColumn(
            "ok", F.abs(F.col("rating_sum") - F.lit(10.0)) <= F.lit(0.005) * F.col("n_items")
        )
        .select(F.col("user").cast("int"), "n_items", "rating_sum", "ok")
    )


def location_code_conflicts(locations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Location codes delivered with several brands, and the postings that hang on which came first.

    A null brand is one of its own.  Copies of a posting count once.
    """
    codes = (
        locations.groupBy("location_code")
        .agg(F.count("*").alias("listings"), F.min(F.struct("row_seq", "brand_code")).alias("first"),
             F.array_sort(F.collect_set("brand_code")).alias("brands"), F.max(F.col("brand_code").isNull().cast("int")).alias("unnamed"))
        .where(F.col("location_code").isNotNull() & (F.size("brands") + F.col("unnamed") >= 2))
    )
    touched = (
        ledger.select("ledger_id", "source_id", "member_id").join(codes, F.col("source_id") == F.col("location_code"), "left_semi")
        # Otherwise one busy location would stay in the task that joined it.
        .repartition("ledger_id").dropDuplicates(["ledger_id"])
        .groupBy("source_id", "member_id").agg(F.count("*").alias("postings"))
        .groupBy(F.col("source_id").alias("location_code")).agg(F.sum("postings").alias("postings"), F.count("member_id").alias("members"))
    )
    return codes.join(touched, "location_code", "left").select(
        F.col("location_code").cast("long").alias("location_code"), "listings", F.col("first.brand_code").alias("kept_brand"), "brands",
        F.coalesce("postings", F.lit(0)).alias("postings"), F.coalesce("members", F.lit(0)).alias("members"),
    )


# Reference SQL (DuckDB dialect) over the raw extracts.
FIRST_LOCATION_CTE = """
first_location AS (
  SELECT location_code, brand_code, location_name, province, row_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY location_code ORDER BY row_seq) AS rn
    FROM proxy_locations WHERE location_code IS NOT NULL) WHERE rn = 1
)"""

PARTNER_ONLY_CTE = """
partner_transactions AS (
  SELECT l.member_id, l.points, l.source_id, f.brand_code, l.point_ts, l.point_type_id
  FROM points_ledger l JOIN first_location f ON l.source_id = f.location_code
  WHERE l.member_id IN (SELECT member_id FROM active_members)
),
partner_visits AS (
  SELECT DISTINCT member_id, points, source_id, brand_code, point_ts FROM partner_transactions
  WHERE points > 0 AND point_type_id = 1282 AND member_id IS NOT NULL AND points IS NOT NULL
    AND source_id IS NOT NULL AND brand_code IS NOT NULL AND point_ts IS NOT NULL
),
eligible_members AS (
  SELECT member_id, count(*) AS tot, count(DISTINCT brand_code) AS brands
  FROM partner_visits GROUP BY member_id HAVING count(*) >= 3 AND count(DISTINCT brand_code) >= 3
),
member_brand_counts AS (
  SELECT member_id, brand_code, count(*) AS brand_visits FROM partner_visits GROUP BY 1, 2
),
brand_ratings AS (
  SELECT c.member_id, c.brand_code,
         floor((2000 * c.brand_visits + e.tot) / (2 * e.tot)) / 100.0 AS rating,
         CAST(dense_rank() OVER (ORDER BY c.member_id) AS INTEGER) AS "user",
         CAST(dense_rank() OVER (ORDER BY c.brand_code) AS INTEGER) AS item
  FROM member_brand_counts c JOIN eligible_members e ON e.member_id = c.member_id
)"""

PARTNER_CTE = f"""
{ACTIVE_MEMBERS_CTE.strip()},
{FIRST_LOCATION_CTE.strip()},
{PARTNER_ONLY_CTE.strip()}"""

FIRST_LOCATION_PER_CODE_SQL = f"WITH {FIRST_LOCATION_CTE.strip()} SELECT * FROM first_location"
PARTNER_TRANSACTIONS_SQL = f"WITH {PARTNER_CTE.strip()} SELECT * FROM partner_transactions"
PARTNER_VISITS_SQL = f"WITH {PARTNER_CTE.strip()} SELECT * FROM partner_visits"
ELIGIBLE_MEMBERS_SQL = f"WITH {PARTNER_CTE.strip()} SELECT * FROM eligible_members"
MEMBER_BRAND_COUNTS_SQL = f"WITH {PARTNER_CTE.strip()} SELECT * FROM member_brand_counts"
BRAND_RATINGS_SQL = f"WITH {PARTNER_CTE.strip()} SELECT * FROM brand_ratings"
BRAND_RATING_TRIPLES_SQL = f"WITH {PARTNER_CTE.strip()} SELECT member_id, brand_code, rating FROM brand_ratings"
RATING_ID_MAPS_SQL = f"""WITH {PARTNER_CTE.strip()}
SELECT DISTINCT 'user' AS kind, member_id AS natural_key, "user" AS id FROM brand_ratings
UNION ALL
SELECT DISTINCT 'item' AS kind, brand_code AS natural_key, item AS id FROM brand_ratings"""
BRAND_RATING_SUMS_SQL = f"""WITH {PARTNER_CTE.strip()}
SELECT "user", count(*) AS n_items, round(sum(rating), 2) AS rating_sum,
       abs(round(sum(rating), 2) - 10) <= 0.005 * count(*) AS ok
FROM brand_ratings GROUP BY 1"""

LOCATION_CODE_CONFLICTS_SQL = """
SELECT location_code, count(*) AS listings, arg_min_null(brand_code, row_seq) AS kept_brand,
       list_sort(list(DISTINCT brand_code) FILTER (brand_code IS NOT NULL)) AS brands,
       (SELECT count(DISTINCT ledger_id) FROM points_ledger WHERE source_id = location_code) AS postings,
       (SELECT count(DISTINCT member_id) FROM points_ledger WHERE source_id = location_code) AS members
FROM proxy_locations WHERE location_code IS NOT NULL GROUP BY location_code
HAVING count(DISTINCT brand_code) + max(CASE WHEN brand_code IS NULL THEN 1 ELSE 0 END) >= 2"""


__all__ = [
    "brand_ratings",
    "brand_shares",
    "eligible_members",
    "first_location_per_code",
    "location_code_conflicts",
    "member_brand_counts",
    "partner_transactions",
    "partner_visits",
    "rating_id_maps",
    "rating_sums",
    "with_rating_ids",
]
