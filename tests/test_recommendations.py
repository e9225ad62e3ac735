"""Recommendations on small ratings whose results were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tallyloom.recommenders import factorization, popular, recommend

RATINGS = [
    (1, 1, 5.0), (1, 2, 3.0), (1, 3, 2.0),
    (2, 1, 4.0), (2, 2, 3.0), (2, 3, 1.0), (2, 4, 2.0),
    (3, 1, 1.0), (3, 2, 2.0), (3, 4, 7.0),
    (4, 2, 4.0), (4, 3, 1.0), (4, 4, 5.0),
    (5, 1, 9.0), (5, 4, 1.0),
]


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user int, item int, rating double").cache()


def rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.select("user", "pos", "item", "prediction").collect())


def test_popular_recommendations(ratings):
    # Means: 10/3, 2.5, 10/3, 10/3, 5.  Offsets: 1.208333, -0.125, -1.722222, 0.208333.
    assert rows(recommend.recommend(ratings, "popular")) == [
        (1, 1, 4, 3.541667), (3, 1, 3, 1.611111), (4, 1, 1, 4.541667), (5, 1, 2, 4.875), (5, 2, 3, 3.277778)]
    assert rows(recommend.recommend(ratings, "popular", kept=1))[-1] == (5, 1, 2, 4.875)


def test_most_visited_breaks_ties_by_item(ratings):
    assert rows(recommend.recommend(ratings, recommend.MOST_VISITED, ratings.where("user = 5"))) == [(5, 1, 2, 4.0), (5, 2, 3, 3.0)]
    tied = ratings.where("item != 2 or user != 4").where("user != 3")  # items 2 and 3: two and three raters, 1 has three
    assert rows(recommend.recommend(tied, recommend.MOST_VISITED, tied.where("user = 4")))[0][2] == 1


def test_neighbours_recommend_only_what_they_rated(ratings):
    # User 5 rated items 1 and 4.  Only user 2 ranks them alike: its items 2 and 3 stand at +0.5 and -1.5.
    assert rows(recommend.recommend(ratings, "ubcf_pearson", ratings.where("user = 5"))) == [(5, 1, 2, 5.5), (5, 2, 3, 3.5)]


def test_blocks_of_items_give_the_same_result(ratings, monkeypatch):
    whole = {model: rows(recommend.recommend(ratings, model, setting=(2, 0.1), kept=2)) for model in ("popular", "mf")}
    monkeypatch.setattr(recommend, "ITEM_TILE", 1)
    monkeypatch.setattr(recommend, "SCORED_USERS", 2)
    assert {model: rows(recommend.recommend(ratings, model, setting=(2, 0.1), kept=2)) for model in whole} == whole
    rated = {(user, item) for user, item, _ in RATINGS}
    assert all(not rated & {(user, item) for user, _, item, _ in found} for found in whole.values())


def test_popular_equals_all_predictions_ranked(spark):
    many = spark.range(3000).select((F.col("id") % 200).cast("int").alias("user"), (F.xxhash64("id") % 40 + 41).cast("int").alias("item"),
                                    (F.col("id") % 7).cast("double").alias("rating")).dropDuplicates(["user", "item"]).cache()
    assert rows(recommend.recommend(many, "popular")) == rows(recommend.rank_items(popular.unrated_predictions(many)))


def test_backtest_counts(spark, ratings):
    new = spark.createDataFrame([(5, 2), (1, 4), (3, 3)], "user int, item int")
    found = {r["model"]: tuple(r)[1:] for r in recommend.backtest(ratings, new, ("popular", recommend.MOST_VISITED), kept=1).collect()}
    # User 5 has two open items, the others one each: 1/2 + 1 + 1 hits by chance.
    assert found == {"popular": (3, 3, 2.5, 3, 3), "most_visited": (3, 3, 2.5, 3, 3)}
    none = recommend.backtest(ratings, new.limit(0), ("popular",)).first()
    assert tuple(none) == ("popular", 0, 0, 0.0, 0, 0)


def test_tuning_is_kept(spark, ratings, out_dir, monkeypatch):
    options = {"ranks": (2,), "reg_params": (0.1, 0.2), "folds": 2, "max_iter": 2}
    first = factorization.kept_tuning(ratings, out_dir, **options).orderBy("reg_param").collect()
    assert len(first) == 2 and sum(r["is_best"] for r in first) == 1
    monkeypatch.setattr(factorization, "mf_tune", lambda *args, **kwargs: pytest.fail("tuned again"))
    assert factorization.kept_tuning(ratings.orderBy("item"), out_dir, **options).orderBy("reg_param").collect() == first
    with pytest.raises(pytest.fail.Exception):
        factorization.kept_tuning(ratings.where("user != 1"), out_dir, **options).collect()
