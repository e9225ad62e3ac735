"""The wide member × transaction × location view for marketable card holders.

Members who open email and hold either card are joined to their profile
details, every ledger row and the location of each row.  The member-to-
ledger step is an outer join whose preserved side is the small one; it is
written as an inner join plus the members without any posting, so adaptive
execution can split a pooled account's ledger rows over many tasks (an
outer join could only split the member side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.plans.brands import first_location_per_code

LEDGER_PART = ["ledger_id", "points", "source_id", "point_type_id", "point_ts", "posted_ts", "description"]
WIDE_COLUMNS = [
    "member_id",
    "is_active",
    "opens_email",
    "redemption_ytd",
    "redemption_ptd",
    "account_close_key",
    "is_bns",
    "is_vcl",
    "is_prepaid",
    "enroll_ts",
    "city",
    "province",
    "postal_prefix",
    "birth_year",
    "gender",
    "preferred_language",
    *LEDGER_PART,
    "brand_code",
    "location_name",
    "location_province",
]


def marketable_members(attributes: DataFrame, enrollment: DataFrame, detail: DataFrame) -> DataFrame:
    """Attributes ⋈ enrolment, opens email and holds either card, left-joined to details."""
    return (
        attributes.join(enrollment, "member_id")
        .where(F.col("opens_email") & (F.col("is_bns") | F.col("is_vcl")))
        .join(detail, "member_id", "left")
    )


def member_wide_view(
    attributes: DataFrame,
    enrollment: DataFrame,
    detail: DataFrame,
    ledger: DataFrame,
    locations: DataFrame,
    dedupe_locations: bool = False,
) -> DataFrame:
    """The wide view; ``dedupe_locations`` keeps only each code's first delivered row."""
    members = marketable_members(attributes, enrollment, detail)
    postings = ledger.select("member_id", *LEDGER_PART)
    matched = members.join(postings, "member_id")
    posting_members = postings.select("member_id").distinct()
    unmatched = members.join(posting_members, "member_id", "left_anti")
    for c in LEDGER_PART:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(postings.schema[c].dataType))
    with_tx = matched.unionByName(unmatched)
    locs = first_location_per_code(locations) if dedupe_locations else locations
    lookup = bounded_broadcast(
        locs.select(
            "location_code",
            "brand_code",
            "location_name",
            F.col("province").alias("location_province"),
        )
    )
    return with_tx.join(lookup, with_tx["source_id"] == lookup["location_code"], "left").select(
        *WIDE_COLUMNS
    )


def _wide_sql(location_source: str) -> str:
    from tallyloom.plans.cohort import flag_sql

    return f"""
WITH members AS (
  SELECT a.member_id, {flag_sql('a.is_active')} AS is_active, {flag_sql('a.opens_email')} AS opens_email,
         a.redemption_ytd, a.redemption_ptd, e.account_close_key, {flag_sql('e.is_bns')} AS is_bns,
         {flag_sql('e.is_vcl')} AS is_vcl, {flag_sql('e.is_prepaid')} AS is_prepaid, e.enroll_ts
  FROM member_attributes a JOIN enrollment e ON e.member_id = a.member_id
  WHERE {flag_sql('a.opens_email')} AND ({flag_sql('e.is_bns')} OR {flag_sql('e.is_vcl')})
),
first_location AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_code ORDER BY row_seq) AS rn
                 FROM proxy_locations WHERE location_code IS NOT NULL) WHERE rn = 1
)
SELECT m.*, d.city, d.province, d.postal_prefix, d.birth_year, d.gender, d.preferred_language,
       l.ledger_id, l.points, l.source_id, l.point_type_id, l.point_ts, l.posted_ts, l.description,
       p.brand_code, p.location_name, p.province AS location_province
FROM members m
LEFT JOIN customer_detail d ON d.member_id = m.member_id
LEFT JOIN points_ledger l ON l.member_id = m.member_id
LEFT JOIN {location_source} p ON p.location_code = l.source_id
"""


MEMBER_WIDE_VIEW_SQL = _wide_sql("proxy_locations")
MEMBER_WIDE_VIEW_DEDUP_SQL = _wide_sql("first_location")
