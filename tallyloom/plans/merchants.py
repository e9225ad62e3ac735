"""Merchant ratings: how members in an activity band spread visits over merchants.

active members' earn postings → canonical merchant text (ordered rules on the
distinct descriptions, joined back) → the most frequent cleaned texts →
labels with the partner brand → members in the activity band → distinct
visits per member and merchant → visit-share ratings with dense ids.

Frequencies are counted per raw description first (map-side combined) and
only then mapped to cleaned text, so ranking never shuffles the transactions
by text, where the generic partner description alone holds a third of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numeric import scaled_round
from tallyloom.functions.text import apply_rules, remove_all
from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.plans.brands import PARTNER_EARN_TYPE, with_rating_ids
from tallyloom.sources.loaders import ordered_rules

DIRECT_SOURCE = 0
PARTNER_PREFIX = "Partner Points Earned "
TOP_N = 150
BAND_LO, BAND_HI = 100, 200
MIN_VISITS = 3
LEDGER_COLUMNS = [
    "ledger_id",
    "member_id",
    "points",
    "source_id",
    "point_type_id",
    "point_ts",
    "posted_ts",
    "description",
]


def earn_transactions(
    ledger: DataFrame,
    active: DataFrame,
    direct_source: int = DIRECT_SOURCE,
    partner_type: int = PARTNER_EARN_TYPE,
) -> DataFrame:
    """Active members' postings that are direct purchases or partner earns, points > 0."""
    keep = ((F.col("source_id") == direct_source) | (F.col("point_type_id") == partner_type)) & (
        F.col("points") > 0
    )
    return ledger.where(keep).join(active, "member_id", "left_semi").select(*LEDGER_COLUMNS)


def normalize_merchants(descriptions: DataFrame, rules: DataFrame, col: str = "description") -> DataFrame:
    """Canonical text for each distinct non-null description: ``(description, clean_description)``."""
    chain = ordered_rules(rules)
    return (
        descriptions.select(col)
        .where(F.col(col).isNotNull())
        .distinct()
        .select(F.col(col).alias("description"), apply_rules(col, chain).alias("clean_description"))
    )


def _with_clean(df: DataFrame, merchant_map: DataFrame) -> DataFrame:
    """Attach ``clean_description``; a null description keeps a null clean text."""
    return df.join(merchant_map, "description", "left")


def top_merchants(earn: DataFrame, merchant_map: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` most frequent cleaned descriptions among ``earn`` rows, with ``pos``."""
    per_text = earn.groupBy("description").agg(F.count(F.lit(1)).alias("_n"))
    per_clean = (
        _with_clean(per_text, merchant_map)
        .groupBy("clean_description")
        .agg(F.sum("_n").alias("n"))
    )
    ranked = per_clean.orderBy(
        F.col("n").desc(), F.col("clean_description").asc_nulls_last()
    ).limit(top_n)
    # At most top_n rows remain, so one ordered window is cheap.
    pos = F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("clean_description").asc_nulls_last())
    )
    return ranked.select(pos.cast("int").alias("pos"), "clean_description", "n")


def top_merchant_transactions(
    earn: DataFrame, merchant_map: DataFrame, top: DataFrame
) -> DataFrame:
    """Earn rows whose cleaned description is in ``top`` (null matches null)."""
    wanted = merchant_map.join(
        F.broadcast(top.select("clean_description")),  # at most top_n rows
        merchant_map["clean_description"].eqNullSafe(top["clean_description"]),
        "left_semi",
    )
    null_in_top = top.where(F.col("clean_description").isNull()).select(
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("clean_description"),
    )
    lookup = bounded_broadcast(wanted.unionByName(null_in_top))
    return earn.join(
        lookup, earn["description"].eqNullSafe(lookup["description"])
    ).select(
        "member_id", "points", "source_id", "point_type_id", "point_ts", lookup["clean_description"]
    )


def label_merchants(
    top_tx: DataFrame, first_locations: DataFrame, partner_prefix: str = PARTNER_PREFIX
) -> DataFrame:
    """Cleaned text plus the location's brand, with the generic partner prefix removed."""
    lookup = bounded_broadcast(first_locations.select("location_code", "brand_code"))
    joined = top_tx.join(lookup, top_tx["source_id"] == lookup["location_code"], "left")
    label = remove_all(F.concat_ws(" ", "clean_description", "brand_code"), partner_prefix)
    return joined.select(
        "member_id",
        "points",
        "source_id",
        "point_type_id",
        "point_ts",
        "clean_description",
        "brand_code",
        F.when(label != "", label).alias("merchant"),
    )


def activity_band(labelled: DataFrame, lo: int = BAND_LO, hi: int = BAND_HI) -> DataFrame:
    """Members whose labelled row count ``n`` (repeats counted) lies in ``[lo, hi]``."""
    # Rows are counted where they lie; only counts per member are shuffled.
    return labelled.groupBy("member_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(lo, hi))


def band_transactions(labelled: DataFrame, band: DataFrame) -> DataFrame:
    """Distinct ``(member_id, n, merchant, point_ts, source_id, points)`` of band members."""
    return (
        labelled.join(band, "member_id")
        .select("member_id", "n", "merchant", "point_ts", "source_id", "points")
        .distinct()
    )


def member_merchant_counts(
    band_tx: DataFrame, min_visits: int = MIN_VISITS, exact: bool = False
) -> DataFrame:
    """Visits per member and merchant label, kept when ``>= min_visits`` (``==`` if exact)."""
    counts = band_tx.groupBy("member_id", "merchant").agg(F.count(F.lit(1)).alias("merch_n"))
    keep = F.col("merch_n") == min_visits if exact else F.col("merch_n") >= min_visits
    return counts.where(keep)


def merchant_ratings(counts: DataFrame, band: DataFrame, scale: int = 10) -> DataFrame:
    """``scale * merch_n / n`` half-up to 2 decimals, with dense user and item ids."""
    shares = (
        counts.where(F.col("merchant").isNotNull())
        .join(band.select("member_id", "n"), "member_id")
        .select("member_id", "merchant", scaled_round("merch_n", "n", scale).alias("rating"))
    )
    return with_rating_ids(shares, "member_id", "merchant")


def transaction_range_study(labelled: DataFrame, min_visits: int = MIN_VISITS) -> DataFrame:
    """Members, rated members and their ratings at every number ``n`` of labelled postings.

    Shows what any other activity band would keep: sum the rows of its range.
    """
    counts = labelled.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    visits = labelled.where(F.col("merchant").isNotNull()).select("member_id", "merchant", "point_ts", "source_id", "points").distinct()
    rated = member_merchant_counts(visits, min_visits).groupBy("member_id").agg(F.count(F.lit(1)).alias("pairs"))
    return (
        counts.join(rated, "member_id", "left")
        .groupBy("n")
        .agg(F.count(F.lit(1)).alias("members"), F.count("pairs").alias("rated_members"),
             F.coalesce(F.sum("pairs"), F.lit(0)).alias("rated_pairs"))
    )


# Reference SQL (DuckDB dialect) over the raw extracts.  The rule chain is a
# recursive CTE applying rule k to the output of rule k-1.
MERCHANT_CTE = """
rules AS (SELECT row_number() OVER (ORDER BY rule_seq) AS pos, pattern,
                 replace(coalesce(replacement, ''), '\\', '\\\\') AS repl FROM merchant_rules),
raw_text AS (SELECT DISTINCT description FROM points_ledger WHERE description IS NOT NULL),
chain AS (
  SELECT description, description AS clean, 0 AS pos FROM raw_text
  UNION ALL
  SELECT c.description, regexp_replace(c.clean, r.pattern, r.repl, 'g'), c.pos + 1
  FROM chain c JOIN rules r ON r.pos = c.pos + 1
),
merchant_map AS (
  SELECT description, clean AS clean_description FROM chain
  WHERE pos = (SELECT count(*) FROM rules)
)"""

EARN_CTE = """
earn AS (
  SELECT l.* FROM points_ledger l
  WHERE l.member_id IN (SELECT member_id FROM active_members)
    AND (l.source_id = 0 OR l.point_type_id = 1282) AND l.points > 0
),
top_merchants AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, clean_description ASC NULLS LAST) AS INTEGER) AS pos,
         clean_description, n
  FROM (SELECT m.clean_description, count(*) AS n FROM earn e
        LEFT JOIN merchant_map m ON e.description = m.description GROUP BY 1)
  QUALIFY pos <= 150
),
top_tx AS (
  SELECT e.member_id, e.points, e.source_id, e.point_type_id, e.point_ts, m.clean_description
  FROM earn e LEFT JOIN merchant_map m ON e.description = m.description
  JOIN top_merchants t ON t.clean_description IS NOT DISTINCT FROM m.clean_description
),
labelled AS (
  SELECT t.*, f.brand_code,
         nullif(replace(concat_ws(' ', t.clean_description, f.brand_code), 'Partner Points Earned ', ''), '')
           AS merchant
  FROM top_tx t LEFT JOIN first_location f ON f.location_code = t.source_id
),
band AS (
  SELECT member_id, count(*) AS n FROM labelled GROUP BY 1 HAVING count(*) BETWEEN 100 AND 200
),
band_tx AS (
  SELECT DISTINCT l.member_id, b.n, l.merchant, l.point_ts, l.source_id, l.points
  FROM labelled l JOIN band b ON b.member_id = l.member_id
),
merchant_counts AS (
  SELECT member_id, merchant, count(*) AS merch_n FROM band_tx GROUP BY 1, 2 HAVING count(*) >= 3
),
merchant_ratings AS (
  SELECT c.member_id, c.merchant, floor((2000 * c.merch_n + b.n) / (2 * b.n)) / 100.0 AS rating,
         CAST(dense_rank() OVER (ORDER BY c.member_id) AS INTEGER) AS "user",
         CAST(dense_rank() OVER (ORDER BY c.merchant) AS INTEGER) AS item
  FROM merchant_counts c JOIN band b ON b.member_id = c.member_id WHERE c.merchant IS NOT NULL
)"""


def _merchant_sql(select: str) -> str:
    from tallyloom.plans.brands import FIRST_LOCATION_CTE
    from tallyloom.plans.cohort import ACTIVE_MEMBERS_CTE

    ctes = ",\n".join(
        c.strip() for c in (ACTIVE_MEMBERS_CTE, FIRST_LOCATION_CTE, MERCHANT_CTE, EARN_CTE)
    )
    return f"WITH RECURSIVE {ctes}\n{select}"


NORMALIZE_MERCHANTS_SQL = _merchant_sql("SELECT * FROM merchant_map")
EARN_TRANSACTIONS_SQL = _merchant_sql("SELECT * FROM earn")
TOP_MERCHANTS_SQL = _merchant_sql("SELECT * FROM top_merchants")
TOP_MERCHANT_TRANSACTIONS_SQL = _merchant_sql("SELECT * FROM top_tx")
LABEL_MERCHANTS_SQL = _merchant_sql("SELECT * FROM labelled")
ACTIVITY_BAND_SQL = _merchant_sql("SELECT * FROM band")
BAND_TRANSACTIONS_SQL = _merchant_sql("SELECT * FROM band_tx")
MEMBER_MERCHANT_COUNTS_SQL = _merchant_sql("SELECT * FROM merchant_counts")
MERCHANT_RATINGS_SQL = _merchant_sql("SELECT * FROM merchant_ratings")
TRANSACTION_RANGE_STUDY_SQL = _merchant_sql("""
SELECT n, count(*) AS members, count(*) FILTER (pairs > 0) AS rated_members, CAST(sum(pairs) AS BIGINT) AS rated_pairs
FROM (SELECT member_id, count(*) AS n,
             (SELECT count(*) FROM (
                SELECT d.merchant FROM (SELECT DISTINCT member_id, merchant, point_ts, source_id, points FROM labelled) d
                WHERE d.member_id = l.member_id AND d.merchant IS NOT NULL GROUP BY d.merchant HAVING count(*) >= 3)) AS pairs
      FROM labelled l GROUP BY member_id) GROUP BY n""")
