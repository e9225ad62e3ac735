"""Recommenders on a 4-user, 4-item matrix whose values were worked out by hand."""

import pyarrow as pa
import pytest

from tallyloom.recommenders import evaluation, matrix, neighbors, popular, splits, tiles

RATINGS = [
    (1, 1, 5.0), (1, 2, 3.0), (1, 3, 2.0),
    (2, 1, 4.0), (2, 2, 3.0), (2, 3, 1.0), (2, 4, 2.0),
    (3, 1, 1.0), (3, 2, 2.0), (3, 4, 7.0),
    (4, 2, 4.0), (4, 3, 1.0), (4, 4, 5.0),
]
SIMS = {
    (1, 2): (0.920390, 0.928571, 0.75), (1, 3): (-0.754082, -1.0, 0.5), (1, 4): (0.866186, 1.0, 0.5),
    (2, 3): (-0.795884, -0.933257, 0.75), (2, 4): (0.614510, 0.720577, 0.75), (3, 4): (0.745656, 1.0, 0.5),
}
OFFSETS = {1: 0.277778, 2: -0.125, 3: -1.722222, 4: 1.611111}


@pytest.fixture(scope="module")
def m(spark):
    return spark.createDataFrame(RATINGS, "user int, item int, rating double")


def test_popular_offsets_and_unrated(m):
    fit = {r["item"]: r["offset"] for r in popular.popular_fit(m).collect()}
    assert fit == pytest.approx(OFFSETS, abs=1e-6)
    preds = {(r["user"], r["item"]): r["prediction"] for r in popular.unrated_predictions(m).collect()}
    assert set(preds) == {(1, 4), (3, 3), (4, 1)}
    assert preds[(1, 4)] == pytest.approx(4.944444, abs=1e-6)
    assert preds[(3, 3)] == pytest.approx(1.611111, abs=1e-6)
    assert preds[(4, 1)] == pytest.approx(3.611111, abs=1e-6)


def test_similarities_symmetric_and_exact(m):
    c = matrix.center(m)
    sims = neighbors.similarities(c, c).collect()
    got = {(r["method"], r["user"], r["other"]): r["similarity"] for r in sims}
    for (a, b), (cos, pear, jac) in SIMS.items():
        for u, v in ((a, b), (b, a)):
            assert got[("cosine", u, v)] == pytest.approx(cos, abs=1e-6)
            assert got[("pearson", u, v)] == pytest.approx(pear, abs=1e-6)
            assert got[("jaccard", u, v)] == pytest.approx(jac, abs=1e-6)
    assert not any(u == v for _, u, v in got)


def test_tiling_does_not_change_results(m):
    c = matrix.center(m)
    one = sorted(tuple(r) for r in neighbors.similarities(c, c, tile_users=100).collect())
    many = sorted(tuple(r) for r in neighbors.similarities(c, c, tile_users=1).collect())
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3]) and a[4] == b[4]


def test_a_tile_keeps_no_more_neighbours_than_asked_for(spark):
    # All users rate alike, so each is equally near to all others.
    rows = [(u, i, float(i)) for u in range(1, 41) for i in range(1, 4)]
    c = matrix.center(spark.createDataFrame(rows, "user int, item int, rating double"))
    found = neighbors.similarities(c, c, top_k=2).collect()
    assert len(found) == 40 * 2 * 3
    assert {r["other"] for r in found if r["user"] > 2} == {1, 2}


def test_users_are_sorted_without_a_copy_of_all_their_ratings():
    lists = lambda kind: pa.array([[user, user + 1, user + 2] for user in range(20_000)][::-1], pa.list_(kind))
    table = pa.table({"user": pa.array(range(20_000)[::-1], pa.int32()), "items": lists(pa.int32()),
                      "ratings": lists(pa.float64()), "centered": lists(pa.float64())})
    usual, counted = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(counted)
    try:
        users = tiles.Users.of(pa.Table.from_batches(table.to_batches(max_chunksize=1000)))
    finally:
        pa.set_memory_pool(usual)
    assert users.ids.tolist() == list(range(20_000)) and users.starts[-1] == 60_000
    assert users.items[:6].tolist() == [0, 1, 2, 1, 2, 3] and users.centered[-1] == 20_001
    assert counted.max_memory() < table.nbytes / 2
    nobody = tiles.Users.of(table.filter(pa.array([False] * 20_000)))
    assert len(nobody.ids) == len(nobody.items) == 0 and nobody.starts.tolist() == [0]


def test_no_further_users_are_compared_once_the_nearest_are_as_near_as_can_be(spark, monkeypatch):
    rows = [(u, i, float(i)) for u in range(1, 401) for i in range(1, 4)] + [(500, i, 2.0) for i in range(1, 4)]
    c = matrix.center(spark.createDataFrame(rows, "user int, item int, rating double"))
    table = neighbors.rated_lists(c).toArrow()
    users, compared = tiles.Users.of(table), []
    scores = tiles._scores
    monkeypatch.setattr(tiles, "OTHER_BLOCK", 10)
    monkeypatch.setattr(tiles, "_scores", lambda method, q, t, co: compared.append(co.size) or scores(method, q, t, co))
    for method in ("cosine", "pearson"):
        compared.clear()
        found = [row for batch in tiles.similar_users(users, users, (method,), 3, True) for row in batch.to_pylist()]
        assert sum(compared) <= 401 * 20
        assert {r["other"] for r in found if r["user"] > 3} == {1, 2, 3} and len(found) == 400 * 3


def test_users_with_few_ratings_share_one_tile(spark):
    # Each further tile would bring every query user neighbours of its own.
    ratings = spark.range(150_000).selectExpr("cast(id as int) as user", "1 as item")
    users, tile = neighbors._shape(ratings, neighbors.TILE_USERS)
    assert users == 150_000 and tile >= users


@pytest.mark.parametrize(
    "method,expected",
    [
        ("cosine", {(1, 4): 3.883798, (3, 3): 1.0, (4, 1): 3.149555}),
        ("pearson", {(1, 4): 3.956790, (3, 3): 1.0, (4, 1): 3.0}),
        ("jaccard", {(1, 4): 4.5, (3, 3): 1.9, (4, 1): 4.9}),
    ],
)
def test_neighbour_predictions_nn2(m, method, expected):
    c = matrix.center(m)
    near = neighbors.nearest_users(c, c, methods=(method,), nn=2, tile_users=2)
    pairs = popular.unrated_pairs(m)
    means = c.select("user", "user_mean").distinct()
    got = {(r["user"], r["item"]): r["prediction"] for r in neighbors.neighbor_predict(pairs, near, means, c).collect()}
    assert got == pytest.approx(expected, abs=1e-6)


def test_constant_rater_has_no_similarity(spark):
    rows = [(1, 1, 3.33), (1, 2, 3.33), (1, 3, 3.33), (2, 1, 1.0), (2, 2, 2.0), (2, 3, 4.0), (3, 9, 5.0)]
    c = matrix.center(spark.createDataFrame(rows, "user int, item int, rating double"))
    got = {(r["method"], r["user"], r["other"]) for r in neighbors.similarities(c, c).collect()}
    assert ("cosine", 1, 2) not in got and ("pearson", 1, 2) not in got and ("jaccard", 1, 2) in got
    assert not any(3 in (u, v) for _, u, v in got)  # user 3 shares no item


def test_user_split_laws(spark):
    rows = [(u, i, float((u * i) % 10 + 1)) for u in range(1, 200) for i in range(1, 1 + (u % 6) + 1)]
    m = spark.createDataFrame(rows, "user int, item int, rating double")
    s = splits.user_holdout_split(m).collect()
    assert len(s) == len(rows) and len({(r["user"], r["item"]) for r in s}) == len(rows)
    per_user = {}
    for r in s:
        per_user.setdefault(r["user"], []).append(r["split"])
    for u, labels in per_user.items():
        if "train" in labels:
            assert set(labels) == {"train"}
        else:
            assert labels.count("unknown") == 1 and len(labels) >= 2
    single = [u for u, labels in per_user.items() if len(labels) == 1]
    assert all(per_user[u] == ["train"] for u in single)
    share = sum(1 for labels in per_user.values() if "train" in labels) / len(per_user)
    assert 0.65 < share < 0.95


def test_row_split_size_and_partitioning(spark):
    rows = [(u, i, 1.0) for u in range(1, 38) for i in range(1, 9)]
    m = spark.createDataFrame(rows, "user int, item int, rating double")
    size = splits.holdout_size(37)
    assert size == 35  # round_half_up(7.4) * 5
    a = splits.row_holdout_split(m.repartition(1)).where("split = 'test'").collect()
    b = splits.row_holdout_split(m.repartition(7)).where("split = 'test'").collect()
    assert len(a) == size and sorted(a) == sorted(b)
    with pytest.raises(ValueError):
        few = [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]  # size 5 >= 3 rows
        splits.row_holdout_split(spark.createDataFrame(few, "user int, item int, rating double"))


def test_accuracy_matches_by_key(spark):
    truth = spark.createDataFrame([(1, 1, 3.0), (1, 2, 4.0), (2, 1, 5.0)], "user int, item int, rating double")
    preds = spark.createDataFrame([(1, 2, 5.0), (2, 1, 3.0), (9, 9, 1.0)], "user int, item int, prediction double")
    r = evaluation.prediction_accuracy(preds, truth).first()
    assert (r["n_truth"], r["n_scored"]) == (3, 2)
    assert r["coverage"] == pytest.approx(2 / 3)
    assert r["mse"] == pytest.approx((1 + 4) / 2) and r["mae"] == pytest.approx(1.5)
    empty = evaluation.prediction_accuracy(preds.where("false"), truth).first()
    assert empty["rmse"] is None and empty["n_scored"] == 0
