"""Ledger hygiene, the latest month and the catalogue against results worked out by hand."""

from datetime import datetime

from tallyloom.plans import cohort
from tallyloom.sources.loaders import extract_catalog
from tallyloom.sources.schemas import ACCOUNT_BALANCE, QUALITY_ACTIVITY

MEMBER = "0123456789ABCDEF"
NOON, ONE = datetime(2024, 5, 1, 12), datetime(2024, 5, 1, 13)


def _posting(ledger_id, member=MEMBER, points=10, source=7, kind=1282, at=NOON, posted=ONE, text="CAFE"):
    return ledger_id, member, points, source, kind, at, posted, text


def test_latest_month_is_that_of_the_whole_table(spark):
    rows = [("a", 202401, "T", "T", "T", "T"), ("b", 202403, "T", "T", "T", "T"), ("b", 202403, "T", "T", "T", "T"), ("c", None, "T", "T", "T", "T")]
    found = cohort.latest_activity_month(spark.createDataFrame(rows, QUALITY_ACTIVITY)).collect()
    assert [tuple(r) for r in found] == [(202403, 2, 1)]


def test_catalogue_counts_rows_columns_and_nulls(spark, out_dir):
    rows = [("a", 1, NOON), (None, 2, NOON), (None, None, None)]
    spark.createDataFrame(rows, ACCOUNT_BALANCE).write.parquet(f"{out_dir}/account_balance.parquet")
    assert [tuple(r) for r in extract_catalog(spark, out_dir, ["account_balance"]).collect()] == [("account_balance", 3, 3, 2)]
    assert spark.table("account_balance").count() == 3
