"""The similarity join and passage removal against brute force over small texts made up here."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from tallyloom.llm import jaccard, passages
from tallyloom.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    """Originals, copies with more and more edits, shared passages, repeated and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(70)]
    rows = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice((3, 30, 120, 300)))]
        for edits in range(5):
            copy = list(base)
            for _ in range(edits * len(copy) // 80):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.4:
                copy[len(copy) // 2:len(copy) // 2] = passage
            rows.append((len(rows), rng.choice((" ", "\n", "  ")).join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "one"), (1004, "ONE"), (1005, "É x"), (1006, "é x"),
             (1007, " ".join(["again"] * 400)), (1008, rows[4][1]), (1009, "a b c"), (1010, "long " * 30_000)]
    return rows


def shingles(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_groups(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {(doc_id, len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def test_groups_equal_brute_force(documents):
    rows = made_up_documents()
    found = jaccard.similar_groups(documents(rows))
    assert {tuple(row) for row in found.collect()} == brute_groups(rows)


def test_last_join_alone_finds_every_link(documents, monkeypatch):
    monkeypatch.setattr(jaccard, "CHAIN_ROUNDS", 0)
    rows = made_up_documents()
    assert {tuple(row) for row in jaccard.similar_groups(documents(rows)).collect()} == brute_groups(rows)


def test_repeated_rows_and_clashing_columns(documents):
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (5, "a b c d e f"), (None, "x")]
    docs = documents(rows).selectExpr("*", "1 as component_id", "2 as gram")
    assert sorted(map(tuple, jaccard.similar_groups(docs).collect())) == [(2, 2, 2), (2, 2, 2), (5, 2, 2)]
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row["doc_id"]) for row in kept.collect()) == ["2", "None"]
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(100, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 130)}


def brute_removal(rows):
    first, result = {}, {}
    for doc_id, text in sorted(rows):
        found = WORD.findall(text or "")
        removed = [False] * len(found)
        for i in range(len(found) - 49):
            if first.setdefault(tuple(found[i:i + 50]), doc_id) < doc_id:
                removed[i:i + 50] = [True] * 50
        result[doc_id] = (len(found), sum(removed), [w for w, gone in zip(found, removed) if not gone])
    return result


def test_removed_passages_equal_brute_force(documents, monkeypatch):
    rows = made_up_documents()
    wanted = brute_removal(rows)
    for row in passages.remove_repeated_passages(documents(rows)).collect():
        assert (row["n_words"] or 0, row["n_removed"] or 0, WORD.findall(row["text"] or "")) == wanted[row["doc_id"]]


def test_texts_without_repeats_stay_as_they_are(documents):
    docs = documents([(1, "  a\n b "), (2, None), (3, "")]).selectExpr("*", "'x' as n_words", "3 as version")
    found = passages.remove_repeated_passages(docs)
    assert {(r["doc_id"], r["text"]) for r in found.collect()} == {(1, "  a\n b "), (2, None), (3, "")}
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_automaton_knows_every_passage():
    rng = random.Random(3)
    texts = [[rng.randrange(3) for _ in range(60)] for _ in range(3)]
    automaton = passages.SuffixAutomaton()
    for text in texts:
        automaton.add_text(text)
    asked = [rng.randrange(3) for _ in range(80)]
    held = {tuple(t[i:j]) for t in texts for i in range(60) for j in range(i + 1, 61)}
    longest = [max(n for n in range(i + 2) if n == 0 or tuple(asked[i + 1 - n:i + 1]) in held) for i in range(80)]
    assert automaton.matching_lengths(asked) == longest


def test_a_task_holds_the_word_ngrams_of_few_texts():
    numbers = np.random.default_rng(3).integers(0, 10**6, (4000, 250))
    texts = pa.array([" ".join(map(str, row)) for row in numbers])
    ids = pa.array(range(4000), pa.int64())
    tracemalloc.start()
    try:
        signed = list(jaccard._signed([pa.record_batch({"doc_id": ids, "text": texts})]))
        links = list(jaccard._similar(75)([pa.record_batch({"a": ids, "b": ids, "text_a": texts, "text_b": texts})]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    counts = b"".join(row for batch in signed for row in batch.column("counts").to_pylist() if row)
    assert np.frombuffer(counts, np.uint16).sum() == 4000 * 246
    assert [a for batch in links for a in batch.column("a").to_pylist()] == ids.to_pylist()
    assert peak < 60_000_000
