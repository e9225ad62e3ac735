"""Declared schemas of the delivered extracts; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINTS_LEDGER = _struct(
    ("ledger_id", _L),
    ("member_id", _S),
    ("points", _L),
    ("source_id", _L),
    ("point_type_id", _I),
    ("point_ts", _TS),
    ("posted_ts", _TS),
    ("description", _S),
)
ACCOUNT_BALANCE = _struct(("member_id", _S), ("points_balance", _L), ("updated_ts", _TS))
ENROLLMENT = _struct(
    ("member_id", _S),
    ("account_close_key", _I),
    ("is_bns", _S),
    ("is_vcl", _S),
    ("is_prepaid", _S),
    ("enroll_ts", _TS),
)
MEMBER_ATTRIBUTES = _struct(
    ("member_id", _S),
    ("is_active", _S),
    ("opens_email", _S),
    ("redemption_ytd", _L),
    ("redemption_ptd", _L),
)
QUALITY_ACTIVITY = _struct(
    ("member_id", _S),
    ("activity_month", _I),
    ("is_quality", _S),
    ("is_marketable", _S),
    ("is_reachable", _S),
    ("has_activity", _S),
)
CUSTOMER_DETAIL = _struct(
    ("member_id", _S),
    ("city", _S),
    ("province", _S),
    ("postal_prefix", _S),
    ("birth_year", _I),
    ("gender", _S),
    ("preferred_language", _S),
)
PROXY_LOCATIONS = _struct(
    ("location_code", _L),
    ("brand_code", _S),
    ("location_name", _S),
    ("province", _S),
    ("row_seq", _L),
)
MERCHANT_RULES = _struct(
    ("rule_seq", _I), ("pattern", _S), ("replacement", _S), ("note", _S)
)

# Extract name -> declared schema, in delivery order.
SCHEMAS: dict[str, T.StructType] = {
    "points_ledger": POINTS_LEDGER,
    "account_balance": ACCOUNT_BALANCE,
    "enrollment": ENROLLMENT,
    "member_attributes": MEMBER_ATTRIBUTES,
    "quality_activity": QUALITY_ACTIVITY,
    "customer_detail": CUSTOMER_DETAIL,
    "proxy_locations": PROXY_LOCATIONS,
    "merchant_rules": MERCHANT_RULES,
}

# Model triplets: user, item, rating by position.
TRIPLETS = _struct(("user", _I), ("item", _I), ("rating", T.DoubleType()))
PREDICTIONS = _struct(("user", _I), ("item", _I), ("prediction", T.DoubleType()))
