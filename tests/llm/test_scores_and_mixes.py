"""Neighbours, quality, fingerprints and mixing: brute force, held-out accuracy and stated properties."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm import fingerprints, neighbours, quality


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 24)) * rng.uniform(0.5, 2, size=(1200, 1))
    vectors[100:130] = vectors[5]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, []), (2100, [1.0, 2.0]), (2120, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = neighbours.nearest_vectors(table).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = np.round(vectors @ vectors[query], 9)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1200), -scores))[:20]
        hits += len(set(best) & set(own["vec_id"]))
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert own["score"].to_numpy() == pytest.approx(vectors[own["vec_id"]] @ vectors[query])
    assert set(found["query_id"]) == set(range(0, 1200, 20)) and hits / (20 * 60) >= 0.9
    assert neighbours.nearest_vectors(table.limit(0)).count() == 0


def test_ties_among_many_equal_vectors_go_to_the_smallest_ids(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[1000:2500] = vectors[1000]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table).where("query_id between 1000 and 2499").toPandas().sort_values("rank")
    wrong = [query for query, own in found.groupby("query_id")
             if own["vec_id"].tolist() != [i for i in range(1000, 1021) if i != query][:20]]
    assert found["query_id"].nunique() == 75 and wrong == []


def test_few_vectors_are_all_neighbours(spark):
    vectors = np.random.default_rng(8).normal(size=(15, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(row["query_id"], row["vec_id"]) for row in neighbours.nearest_vectors(table, queries_every=1).collect()}
    assert found == {(i, j) for i in range(15) for j in range(15) if i != j}


def prose(rng, words):
    return " ".join(rng.choice(("the", "a", "river", "stone", "walks", "over", "old", "bridge.", "Rain", "sings")) + rng.choice("abcd") for _ in range(words))


def test_quality_on_held_out_labels(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        text = prose(rng, rng.randrange(30, 90))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), "en", f"s{i % 4}", None))
    rows += [(5000, None, None, None, None), (5001, "", "en", "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 900, 2)] + [(1, None), (None, 1), (3, 7)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(1, 900, 2)]
    assert sum(right) / len(right) > 0.97
    assert {r["score"] for r in quality.score_quality(docs, labels.where("quality = 1")).collect()} == {None}


def test_fingerprints_survive_edits(spark):
    rng = random.Random(4)
    vocabulary = [f"term{i}" for i in range(900)]
    texts = [" ".join(rng.sample(vocabulary, rng.choice((40, 200)))) for _ in range(80)] + ["", None, "unseen", "x " * 5000]
    rows = [(i, t, (t or "")[:len(t or "") * 9 // 10], texts[i - 1]) for i, t in enumerate(texts)] + [(900, texts[0], texts[0], texts[1])]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_versions(versions, fingerprints.build_lexicon(versions)).collect()}
    assert found[0]["fingerprint"] == found[900]["fingerprint"] == found[900]["edited_fingerprint"]
    assert found[900]["near_edited"] == 1.0
    near, apart = (np.mean([found[i][c] for i in range(80)]) for c in ("near_edited", "near_next"))
    assert near > 0.6 and apart < 0.2


def test_only_terms_within_the_band_count(spark):
    # "often" is in half of the texts; each "once..." in one, and they are many times as many as the others.
    texts = [" ".join(["often"] * (i % 2) + [f"term{(i + j) % 200}" for j in range(10)] + [f"once{i}x{j}" for j in range(100)]) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    lexicon = fingerprints.build_lexicon(docs)
    words = spark.createDataFrame([("often",), *[(f"term{i}",) for i in range(200)], *[(f"once{i}x{j}",) for i in range(600) for j in range(100)]], "text string")
    found = fingerprints.with_fingerprint(words, "text", "own", lexicon).where("own_level >= 0").select("text").collect()
    listed = {r["text"] for r in found}
    assert {f"term{i}" for i in range(200)} <= listed and "often" not in listed
    assert len(listed) - 200 < 60000 / 1000
    assert set(fingerprints.build_lexicon(docs.where("false"))) == {0}
