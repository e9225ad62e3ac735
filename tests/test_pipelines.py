"""Both rating branches and the wide view on a small hand-worked delivery.

All members, locations and postings below are made up for the test.
"""

from datetime import datetime

import pytest

from tallyloom.plans import brands, cohort, merchants, wide_view
from tallyloom.sources import loaders
from tallyloom.sources.extracts import ACTIVITY_FLAGS, ATTRIBUTE_FLAGS, ENROLLMENT_FLAGS, with_flags
from tallyloom.sources.schemas import SCHEMAS

MEMBERS = ["m1", "m2", "m3", "m4", "m5", "m6"]


def jan(day):
    return datetime(2018, 1, day, 12, 0, 0)


@pytest.fixture(scope="module")
def tables(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    balance = df("account_balance", [(m, 100, jan(1)) for m in MEMBERS])
    flags = {"m1": ("TRUE", "FALSE"), "m2": ("false", "t"), "m3": ("0", "F"), "m4": ("F", "f"), "m5": ("1", "0")}
    enrollment = df("enrollment", [(m, 0, b, v, "FALSE", jan(1)) for m, (b, v) in flags.items()])
    attributes = df("member_attributes", [(m, "TRUE", "TRUE", 0, 0) for m in MEMBERS])
    activity = df(
        "quality_activity",
        [
            ("m1", 201712, "T", "T", "T", "false"),
            ("m1", 201801, "T", "T", "T", "true"),
            ("m2", 201801, "T", "T", "T", "TRUE"),
            ("m3", 201801, "T", "T", "T", " true"),
            ("m4", 201712, "T", "T", "T", "true"),
            ("m4", 201801, "T", "T", "T", "false"),
            ("m5", 201712, "T", "T", "T", "true"),
            ("m6", 201801, "T", "T", "T", "true"),
        ],
    )
    locations = df(
        "proxy_locations",
        [(10, "A", "a", "ON", 1), (10, "Z", "z", "ON", 2), (20, "B", "b", "ON", 3),
         (30, "C", "c", "ON", 4), (40, "D", "d", "ON", 5), (50, None, "n", "ON", 6)],
    )
    tx = [
        ("m1", 10, 10, 1282, 1, "P"), ("m1", 10, 10, 1282, 1, "P"), ("m1", 10, 10, 1282, 2, "P"),
        ("m1", 5, 20, 1282, 3, "P"), ("m1", 5, 30, 1282, 4, "P"), ("m1", -50, 30, 1282, 5, "P"),
        ("m1", 5, 50, 1282, 6, "P"),
        ("m2", 8, 20, 1282, 1, "P"), ("m2", 8, 30, 1282, 2, "P"), ("m2", 8, 40, 1282, 3, "P"),
        ("m2", 8, 10, 7, 4, "P"), ("m2", 8, 99, 1282, 5, "P"),
        ("m3", 4, 10, 1282, 1, "P"), ("m3", 4, 10, 1282, 2, "P"), ("m3", 4, 20, 1282, 3, "P"),
        ("m3", 3, 0, 1, 1, "COFFEE"), ("m3", 3, 0, 1, 1, "COFFEE"), ("m3", 3, 0, 1, 2, "COFFEE"),
        ("m3", 3, 0, 1, 3, "COFFEE"), ("m3", 2, 0, 1, 4, "FUEL"),
        ("m4", 9, 10, 1282, 1, "P"),
    ]
    ledger = df(
        "points_ledger",
        [(i + 1, m, p, s, t, jan(d), jan(d), desc) for i, (m, p, s, t, d, desc) in enumerate(tx)],
    )
    details = df("customer_detail", [("m1", "X", "ON", "K1", 1980, "F", "en"), ("m2", "Y", "QC", "H2", 1990, "M", "FR")])
    rules = spark.createDataFrame([], SCHEMAS["merchant_rules"])
    return {
        "balance": balance,
        "enrollment": with_flags(enrollment, ENROLLMENT_FLAGS),
        "attributes": with_flags(attributes, ATTRIBUTE_FLAGS),
        "activity": with_flags(activity, ACTIVITY_FLAGS),
        "locations": locations,
        "ledger": ledger,
        "detail": details,
        "rules": rules,
    }


@pytest.fixture(scope="module")
def active(tables):
    t = tables
    return cohort.active_members(t["balance"], t["enrollment"], t["attributes"], t["activity"])


def test_active_cohort(tables, active):
    assert sorted(r[0] for r in active.collect()) == ["m1", "m2", "m3"]
    snap = cohort.member_snapshot(
        cohort.member_profile(tables["balance"], tables["enrollment"], tables["attributes"]),
        tables["activity"],
    )
    assert sorted(r[0] for r in cohort.active_members_from_snapshot(snap).collect()) == ["m1", "m2", "m3"]


def test_brand_branch(tables, active):
    first = brands.first_location_per_code(tables["locations"])
    visits = brands.partner_visits(brands.partner_transactions(tables["ledger"], active, first))
    per_member = {r[0]: r[1] for r in visits.groupBy("member_id").count().collect()}
    assert per_member == {"m1": 4, "m2": 3, "m3": 3}
    eligible = brands.eligible_members(visits)
    assert sorted((r["member_id"], r["tot"], r["brands"]) for r in eligible.collect()) == [
        ("m1", 4, 3), ("m2", 3, 3)
    ]
    ratings = brands.brand_ratings(brands.member_brand_counts(visits), eligible)
    got = sorted(tuple(r) for r in ratings.collect())
    assert got == [
        ("m1", "A", 5.0, 1, 1), ("m1", "B", 2.5, 1, 2), ("m1", "C", 2.5, 1, 3),
        ("m2", "B", 3.33, 2, 2), ("m2", "C", 3.33, 2, 3), ("m2", "D", 3.33, 2, 4),
    ]
    sums = {r["user"]: r["ok"] for r in brands.rating_sums(ratings).collect()}
    assert sums == {1: True, 2: True}


def test_merchant_branch(tables, active):
    t = tables
    earn = merchants.earn_transactions(t["ledger"], active)
    by_text = {r[0]: r[1] for r in earn.groupBy("description").count().collect()}
    assert by_text == {"P": 13, "COFFEE": 4, "FUEL": 1}
    mmap = merchants.normalize_merchants(t["ledger"], t["rules"])
    top = merchants.top_merchants(earn, mmap, top_n=2)
    assert [(r["pos"], r["clean_description"], r["n"]) for r in top.collect()] == [(1, "P", 13), (2, "COFFEE", 4)]
    top_tx = merchants.top_merchant_transactions(earn, mmap, top)
    per_member = {r[0]: r[1] for r in top_tx.groupBy("member_id").count().collect()}
    assert per_member == {"m1": 6, "m2": 4, "m3": 7}
    labelled = merchants.label_merchants(top_tx, brands.first_location_per_code(t["locations"]), "P ")
    labels = {(r["source_id"], r["merchant"]) for r in labelled.collect()}
    assert (10, "P A") not in labels and (10, "A") in labels and (50, "P") in labels and (99, "P") in labels
    assert (0, "COFFEE") in labels
    band = merchants.activity_band(labelled, lo=5, hi=7)
    assert sorted(tuple(r) for r in band.collect()) == [("m1", 6), ("m3", 7)]
    band_tx = merchants.band_transactions(labelled, band)
    counts2 = merchants.member_merchant_counts(band_tx, min_visits=2)
    got2 = sorted((r["member_id"], r["merchant"], r["rating"]) for r in merchants.merchant_ratings(counts2, band).collect())
    assert got2 == [("m1", "A", 3.33), ("m3", "A", 2.86), ("m3", "COFFEE", 4.29)]
    counts3 = merchants.member_merchant_counts(band_tx, min_visits=3)
    got3 = [(r["member_id"], r["merchant"], r["rating"], r["user"], r["item"]) for r in merchants.merchant_ratings(counts3, band).collect()]
    assert got3 == [("m3", "COFFEE", 4.29, 1, 1)]


def test_label_keeps_words_starting_with_na(spark):
    # Made-up row: a null brand must not damage the text.
    tx = spark.createDataFrame([("m1", 1, 7, 1, None, "BANANA NATION")],
                               "member_id string, points long, source_id long, point_type_id int, point_ts timestamp_ntz, clean_description string")
    locs = spark.createDataFrame([(7, None, "x", None, 1)], SCHEMAS["proxy_locations"])
    out = merchants.label_merchants(tx, brands.first_location_per_code(locs)).collect()
    assert out[0]["merchant"] == "BANANA NATION"


def test_wide_view_counts(tables):
    t = tables
    view = wide_view.member_wide_view(t["attributes"], t["enrollment"], t["detail"], t["ledger"], t["locations"])
    per_member = {r[0]: r[1] for r in view.groupBy("member_id").count().collect()}
    # m1: 7 postings, the 4 at code 10 doubled by its two location rows; m2 5 + 1 (code 10).
    assert per_member == {"m1": 10, "m2": 6, "m5": 1}
    assert view.where("member_id = 'm5'").first()["ledger_id"] is None
    dedup = wide_view.member_wide_view(
        t["attributes"], t["enrollment"], t["detail"], t["ledger"], t["locations"], dedupe_locations=True
    )
    assert dict(dedup.groupBy("member_id").count().collect()) == {"m1": 7, "m2": 5, "m5": 1}


def test_loaders_dedupe_and_parse(spark):
    raw = spark.createDataFrame(
        [("A", 0, " TRUE", "junk", None, None), ("A", 1, "0", "", "t", None)], SCHEMAS["enrollment"]
    )
    rows = sorted(tuple(r) for r in loaders.load_enrollment(raw).collect())
    assert rows == [("A", 0, True, None, None, None, 1), ("A", 1, False, None, True, None, 1)]
    report = dict(loaders.flag_report(raw, ENROLLMENT_FLAGS).collect())
    assert report == {"is_bns": 0, "is_vcl": 2, "is_prepaid": 0}
    lang = spark.createDataFrame([("A", None, None, None, None, None, " fr "), ("B", None, None, None, None, None, None)], SCHEMAS["customer_detail"])
    assert sorted((r[0], r[6]) for r in loaders.load_customer_detail(lang).collect()) == [("A", "FR"), ("B", None)]
