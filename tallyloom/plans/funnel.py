"""Row and member counts at each stage from raw members to rated members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGES = [
    "profile",
    "snapshot",
    "active",
    "earn_rows",
    "band_members",
    "merchant_ratings",
    "partner_rows",
    "visits",
    "eligible",
    "brand_ratings",
]


def cohort_funnel(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per stage, in ``STAGES`` order: its rows and distinct non-null members."""
    out = None
    for no, name in enumerate(STAGES, start=1):
        row = stages[name].agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("member_id").alias("members")
        ).select(F.lit(no).cast("int").alias("stage_no"), F.lit(name).alias("stage"), "n_rows", "members")
        out = row if out is None else out.unionByName(row)
    return out


def _funnel_sql() -> str:
    from tallyloom.plans.brands import FIRST_LOCATION_CTE, PARTNER_ONLY_CTE
    from tallyloom.plans.cohort import ACTIVE_MEMBERS_CTE, PROFILE_CTE
    from tallyloom.plans.merchants import EARN_CTE, MERCHANT_CTE

    ctes = ",\n".join(
        c.strip()
        for c in (ACTIVE_MEMBERS_CTE, FIRST_LOCATION_CTE, MERCHANT_CTE, EARN_CTE, PARTNER_ONLY_CTE, PROFILE_CTE)
    )
    snapshot = (
        "SELECT p.member_id FROM profile p JOIN quality_activity q ON q.member_id = p.member_id "
        "WHERE q.activity_month = (SELECT max(activity_month) FROM quality_activity)"
    )
    sources = [
        "profile", f"({snapshot})", "active_members", "earn", "band", "merchant_ratings",
        "partner_transactions", "partner_visits", "eligible_members", "brand_ratings",
    ]
    parts = [
        f"SELECT CAST({no} AS INTEGER) AS stage_no, '{name}' AS stage, count(*) AS n_rows, "
        f"count(DISTINCT member_id) AS members FROM {src}"
        for no, (name, src) in enumerate(zip(STAGES, sources), start=1)
    ]
    return f"WITH RECURSIVE {ctes}\n" + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect) over the raw extracts.
COHORT_FUNNEL_SQL = _funnel_sql()
