"""Approximate screens stay within their stated error against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from tallyloom import tasks
from tallyloom.plans import approx, brands, merchants


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_brand_reach_within_tolerance(spark, folder):
    x = tasks._x(spark, folder)
    visits = tasks._partner_visits(x)
    est = {r["brand_code"]: (r["members_est"], r["visits"]) for r in approx.approx_brand_reach(visits).collect()}
    exact = visits.groupBy("brand_code").agg(F.count_distinct("member_id").alias("m"), F.count(F.lit(1)).alias("v"))
    for r in exact.collect():
        m_est, v = est[r["brand_code"]]
        assert v == r["v"]
        assert abs(m_est - r["m"]) <= (1 if r["m"] < 10 else 0.1 * r["m"])


def test_brand_spread_equals_exact_eligibility_below_ten(spark, folder):
    x = tasks._x(spark, folder)
    visits = tasks._partner_visits(x)
    got = {r["member_id"]: r["brands_est"] for r in approx.approx_member_brand_spread(visits).collect()}
    exact = {r["member_id"]: r["brands"] for r in brands.eligible_members(visits).collect()}
    assert {m for m, b in exact.items() if b < 10} == {m for m in got if exact.get(m, 99) < 10}
    for m, b in exact.items():
        if b < 10:
            assert got[m] == b


def test_top_merchants_within_tolerance(spark, folder):
    x = tasks._x(spark, folder)
    earn = tasks._earn(x)
    n = earn.count()
    exact = {r["clean_description"]: r["n"] for r in merchants.top_merchants(earn, tasks._merchant_map(x), 10_000).collect()}
    ordered = sorted(exact.values(), reverse=True)
    c150 = ordered[149] if len(ordered) >= 150 else 0
    # Tiny summaries force real truncation error on this small input.
    got = {r["clean_description"]: r["n_est"] for r in approx.approx_top_merchants(earn, x.rules, k=40).collect()}
    assert 0 < len(got) <= 150
    for text, est in got.items():
        assert exact[text] - 0.001 * n * 40 <= est <= exact[text]
    full = {r["clean_description"]: r["n_est"] for r in approx.approx_top_merchants(earn, x.rules).collect()}
    assert len(full) == min(150, len(exact))
    for text, c in exact.items():
        if c > c150 + 0.002 * n:
            assert text in full
        if c < c150 - 0.002 * n:
            assert text not in full


def test_hashed_neighbours_score_exactly_and_find_most(spark, folder):
    import numpy as np

    from tallyloom.recommenders import neighbors, splits

    split = splits.user_holdout_split(tasks._matrix(tasks._x(spark, folder)))
    query, train = neighbors.query_and_candidates(split)
    got = approx.approx_nearest_users(query, train, nn=5).collect()

    def vectors(df):
        out = {}
        for r in df.select("user", "item", "centered").collect():
            out.setdefault(r["user"], {})[r["item"]] = r["centered"]
        return out

    q, t = vectors(query), vectors(train)
    n_items = max(max(v) for v in list(q.values()) + list(t.values()))

    def unit(v):
        a = np.zeros(n_items)
        for i, c in v.items():
            a[i - 1] = c
        return a / np.linalg.norm(a)

    def defined(vs):
        return {u: unit(v) for u, v in vs.items() if sum(c * c for c in v.values()) >= 1e-12}

    qu, tu = defined(q), defined(t)
    for r in got:
        assert r["similarity"] == pytest.approx(float(qu[r["user"]] @ tu[r["other"]]), abs=1e-6)
    found = {(r["user"], r["other"]) for r in got}
    hits = total = 0
    for u, a in qu.items():
        scores = sorted(((float(a @ b), o) for o, b in tu.items() if o != u), reverse=True)[:5]
        best = {o for s, o in scores if s > 0}
        hits += len(best & {o for (uu, o) in found if uu == u})
        total += len(best)
    assert total and hits / total > 0.9


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    from tallyloom.recommenders import matrix

    rows = [(u, i, float((u * i) % 5 + i)) for u in range(1, 61) for i in range(1, 5)]
    users = matrix.center(spark.createDataFrame(rows, "user int, item int, rating double")).cache()
    find = lambda: sorted(map(tuple, approx.approx_nearest_users(users, users, nn=4, bits=1, tables=3).collect()))
    whole = find()
    monkeypatch.setattr(approx, "BUCKET_USERS", 7)
    assert whole and find() == whole
