"""Campaign lists, statements, held points and errors by activity, with values worked out by hand."""

import os
from datetime import datetime

import pytest

from tallyloom import tasks
from tallyloom.plans import members, points
from tallyloom.recommenders import evaluation

POSTING = "ledger_id long, member_id string, points long, point_type_id int, point_ts timestamp_ntz, posted_ts timestamp_ntz"
BALANCE = "member_id string, points_balance long, updated_ts timestamp_ntz"


@pytest.fixture(scope="module")
def account(spark):
    day = lambda month, day: datetime(2024, month, day)
    postings = [
        (1, "a", 100, 1282, day(1, 5), day(1, 6)), (2, "a", 50, 1282, day(1, 31), day(2, 1)), (3, "a", -30, 900, day(2, 3), day(2, 3)),
        (4, "a", -5, 7, day(2, 4), day(2, 4)), (5, "a", 20, 7, day(3, 1), day(3, 1)),
        (6, "a", 999, 7, day(4, 2), day(4, 2)),  # recorded after the balance was taken
        (7, "b", 10, 7, day(3, 1), day(3, 1)), (8, "c", 10, 7, day(3, 1), day(3, 1)), (9, "d", 40, 7, day(3, 1), day(3, 1)),
    ]
    balances = [("a", 60, day(4, 1)), ("b", None, day(4, 1)), ("d", 100, day(4, 1)), ("e", 7, day(4, 1)), ("f", -7, day(4, 1))]
    return spark.createDataFrame(postings, POSTING), spark.createDataFrame(balances, BALANCE)


def test_statements_lead_to_the_balance(account):
    found = sorted(map(tuple, points.member_statements(*account).collect()))
    assert found == [
        ("a", 202401, -75, 100, 0, 0, 25), ("a", 202402, 25, 50, 30, -5, 40), ("a", 202403, 40, 20, 0, 0, 60),
        ("b", 202403, None, 10, 0, 0, None), ("d", 202403, 60, 40, 0, 0, 100),
    ]


def test_held_points_are_the_latest_earned(account):
    found = sorted(map(tuple, points.points_liability(*account).collect()))
    # Of a's 60 points 20 are from March and 40 from January; d and e hold 60 and 7 beyond all postings.
    assert found == [(0, 0, 67, 2), (202401, 150, 40, 1), (202403, 70, 60, 2)]


def test_held_points_without_postings(account):
    postings, balances = account
    assert [tuple(r) for r in points.points_liability(postings.where("false"), balances.where("false")).collect()] == [(0, 0, 0, 0)]


def test_campaign_offers_only_new_brands(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    names = [(m,) for m in ("a", "b", "c", "d", "e", "f")]
    opens = table([("a", True), ("a", True), ("b", True), ("c", True), ("d", True), ("e", False), ("f", True)], "member_id string, opens_email boolean")
    cards = table([("a", True, None), ("b", None, True), ("b", True, True), ("c", True, False), ("d", True, False), ("e", True, True), ("f", False, None)],
                  "member_id string, is_bns boolean, is_vcl boolean")
    detail = table([("a", "EN"), ("a", "EN"), ("a", None), ("b", "EN"), ("b", "FR")], "member_id string, preferred_language string")
    visits = table([("a", "x"), ("b", "x"), ("b", "x"), ("z", "y"), ("z", "w"), ("c", "w"), ("c", "x"), ("c", "y")], "member_id string, brand_code string")
    best = table([("a", "y")], "member_id string, brand_code string")
    found = sorted(map(tuple, members.campaign_list(table(names, "member_id string"), opens, cards, detail, visits, best).collect()))
    assert found == [("a", "EN", "y", "model"), ("b", None, "w", "popular"), ("c", None, None, None), ("d", None, "x", "popular")]


def test_errors_add_up_over_more_active_users(spark):
    truth = spark.createDataFrame([(1, 1, 3.0, 2.0, 3), (2, 1, 4.0, 4.0, 5), (3, 2, 1.0, 3.0, 9)],
                                  "user int, item int, rating double, user_mean double, visits long")
    guesses = spark.createDataFrame([(1, 1, 5.0), (2, 1, 4.0), (3, 2, None)], "user int, item int, prediction double")
    found = sorted(map(tuple, evaluation.error_by_activity({"some": guesses}, truth).collect()))
    assert found == [("some", 3, 3, 2, pytest.approx(2 ** 0.5), pytest.approx(0.5 ** 0.5)), ("some", 5, 2, 1, 0.0, 0.0), ("some", 9, 1, 0, None, None)]


def test_campaign_and_errors_agree_with_the_comparison(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    errors = tasks.error_by_activity(spark, folder).collect()
    least = min(r["min_visits"] for r in errors)
    at_least = {r["model"]: r for r in errors if r["min_visits"] == least}
    for row in tasks.compare_models(spark, folder).where("model != 'mf'").collect():
        assert at_least[row["model"]]["n_scored"] == row["n_scored"]
        assert at_least[row["model"]]["rmse"] == pytest.approx(row["rmse"])
    listed = tasks.campaign_list(spark, folder, out_dir)
    visited = tasks.partner_visits(spark, folder).select("member_id", "brand_code")
    assert listed.count() == listed.select("member_id").distinct().count() > 0
    assert listed.join(visited, ["member_id", "brand_code"]).count() == 0
