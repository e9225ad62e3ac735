"""Suffix tree scores, conversation repair and ranked search against plain versions, on rows made up here."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import ranking, repair

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def made_up_texts(rng, size):
    """Texts in which each word is mostly followed by the next one of the list."""
    known = "one two three four five six seven eight".split()
    texts = []
    for _ in range(size):
        at, words = rng.randrange(8), []
        for _ in range(rng.randrange(5, 60)):
            words.append(known[at].upper() if rng.random() < 0.1 else known[at])
            at = (at + 1) % 8 if rng.random() < 0.9 else rng.randrange(8)
        texts.append(" ".join(words))
    return texts


def exhaustive_repair(turns):
    """Cheapest (cost, letters) among all edits, by trying them all."""
    best = (4 * len(turns), "D" * len(turns))

    def go(i, roles, cost, letters):
        nonlocal best
        if cost > best[0] or not re.fullmatch("(s?((ua)*u?))?", roles):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        for role in "ua":
            go(i, roles + role, cost + 3, letters + "I")
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, cost + 4, letters + "D")
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                go(i + 1, roles + (initial or "?"), cost + extra, letters + "K")
                for role in "ua":
                    go(i + 1, roles + role, cost + 3 + extra, letters + "R")

    go(0, "", 0, "")
    return best


def test_repairs_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(400):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(6))]
        for stretch in (1, 2, 16):
            assert repair.cheapest_edits(turns, stretch) == exhaustive_repair(turns), turns


def test_long_conversations_in_stretches():
    rng = random.Random(6)
    turns = [(rng.choice("sua"), rng.choice([None, "blank", "truncated"])) for _ in range(3000)]
    assert repair.cheapest_edits(turns, 3) == repair.cheapest_edits(turns, 20)


def test_repaired_conversations(spark):
    """Made-up chat turns, damaged on purpose."""
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, None, "system", "Rules."), (2, 3, "user", "a"), (2, 5, "assistant", "b."), (2, 5, "assistant", "b."), (2, 6, "user", " \t"),
        (3, 0, "assistant", "Only me."), (4, None, None, None), (5, 7, "user", "So?"), (None, 0, "user", "Lost?"), (None, 1, "assistant", "Yes."),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x"))
    plans = repair.plan_repairs(table).cache()
    found = {row["conv_id"]: tuple(row)[1:] for row in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 1, 1, 1, 1, 11, "KKKDD"), 3: (0, 0, 0, 0, 0, 3, "IK"),
        4: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 0, 0, 0, 0, 3, "KI"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = repair.repaired_turns(table, plans)
    rows = sorted((r["conv_id"] or 0, r["place"], r["role"], r["text"]) for r in repaired.collect())
    assert rows == [
        (0, 0, "user", "Lost?"), (0, 1, "assistant", "Yes."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Rules."), (2, 1, "user", "a"), (2, 2, "assistant", "b."),
        (3, 0, "user", ""), (3, 1, "assistant", "Only me."), (5, 0, "user", "So?"), (5, 1, "assistant", ""),
    ]
    digests = {row["conv_id"]: row["repaired_sha256"] for row in repair.digest_turns(repaired).collect()}
    assert digests[1] == spark.range(1).select(F.sha2(F.lit("user:Hi.\nassistant:Hello!"), 256)).first()[0] and 4 not in digests
    assert repair.plan_repairs(table.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, kept):
    terms = lambda text: Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counted = [(i, terms(text)) for i, text in docs]
    documents, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding, ranked = Counter(t for _, c in counted for t in c), []
    for item, text in items:
        scores = []
        for i, c in counted:
            norm = 75 + 25 * sum(c.values()) * documents // max(length, 1)
            score = sum(n * floor(1000 * log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                        for t, n in terms(text).items() if t in c)
            if score and i is not None:
                scores.append((-score, i))
        ranked += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:kept], 1)]
    return ranked


def test_ranking_against_a_plain_version(spark, monkeypatch):
    rng = random.Random(7)
    word = lambda: rng.choice(("Zoo", "éa", "x9", "b-b", "the", "the", "k", "梦", "longer", "q_r"))
    docs = [(i, " ".join(word() for _ in range(rng.randrange(30)))) for i in range(700)]
    docs += [(700 + i, docs[5][1]) for i in range(40)] + [(800, None), (801, ""), (802, "the " * 20_000), (None, "zoo zoo")]
    items = [(1, "zoo the the"), (2, None), (3, "--- "), (4, "absent"), (5, docs[5][1]), (6, "the " * 3000 + "k")] + [(10 + i, word()) for i in range(20)]
    monkeypatch.setattr(ranking, "QUERY_TILE", 7)
    monkeypatch.setattr(ranking, "TERM_TILE", 3)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1))
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = sorted(map(tuple, ranking.rank_documents(table, asked, 15).collect()))
    assert found == sorted(plain_ranking(docs, items, 15))
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 9)
    assert sorted(map(tuple, ranking.rank_documents(table, asked, 15).collect())) == found
    assert ranking.rank_documents(table.limit(0), asked).count() == 0 == ranking.rank_documents(table, asked.limit(0)).count()


def test_products_beyond_the_exact_range_of_floats():
    left, right = np.array([[2.0**20 + 1, 3, 2.0**19]]), np.array([[2.0**35 + 1], [2.0**35 - 1], [7.0]])
    assert ranking.exact_product(left, right).tolist() == [[(2**20 + 1) * (2**35 + 1) + 3 * (2**35 - 1) + 7 * 2**19]]
