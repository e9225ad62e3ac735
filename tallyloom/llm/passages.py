"""Remove passages that an earlier document already holds.

A passage is a run of ``WINDOW`` words or more.  Suffix automata find them: the
automaton of a reference text, fed another text word by word, knows at every
word the longest passage ending there that the reference holds too.

No automaton could hold a whole corpus, and comparing each document with each
automaton would take forever, so documents meet only references they share
something with.  Of each window of words the n-gram with the smallest hash, its
anchor, depends on the window alone; two equal windows therefore have equal
anchors.  An anchor's reference is the first stretch of a document that has it,
and every other document sends the words around that anchor there.  A reference
wanted by many documents is copied to several tasks.

A window that is not in its anchor's reference may still occur in a third
document; those few windows are matched among themselves by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.words import SEPARATORS, hash_ranges, window_hashes, words
from tallyloom.runtime import scratch_dir

WINDOW = 50
ANCHOR = 16
# Window starts per reference stretch: bounds an automaton, however long the document.
STRETCH = 20_000
# Documents compared with one copy of a reference.
DOCUMENTS_PER_COPY = 1000

ANCHORS = "doc_id long, version long, anchor long, stretch int"
SPANS = ("ref_doc long, ref_stretch int, copies int, is_reference boolean, doc_id long, version long, start int, "
         "words binary")
MATCHES = "doc_id long, version long, start int, windows int, unmatched long"


class SuffixAutomaton:
    """All passages of the texts added to it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.last, self.texts = [-1], [0], 0, 0

    def add_text(self, symbols: list[int]) -> None:
        self.texts += 1
        for symbol in symbols:
            self._add(symbol)
        self._add(-self.texts)  # parts this text from the next; no word hash is negative

    def _add(self, symbol: int) -> None:
        follow, link, length = self.next, self.link, self.length
        new, at = len(follow), self.last
        follow.append({})
        length.append(length[at] + 1)
        link.append(0)
        self.last = new
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at < 0:
            return
        old = follow[at][symbol]
        if length[old] == length[at] + 1:
            link[new] = old
            return
        clone = len(follow)
        follow.append(follow[old].copy())
        length.append(length[at] + 1)
        link.append(link[old])
        link[old] = link[new] = clone
        while at >= 0 and follow[at].get(symbol) == old:
            follow[at][symbol] = clone
            at = link[at]

    def matching_lengths(self, symbols: list[int]) -> list[int]:
        """For each symbol, how long a passage ending there the texts hold."""
        follow, link, length = self.next, self.link, self.length
        at, matched, found = 0, 0, []
        for symbol in symbols:
            target = follow[at].get(symbol)
            while target is None and at:
                at = link[at]
                matched = length[at]
                target = follow[at].get(symbol)
            if target is not None:
                at, matched = target, matched + 1
            found.append(matched)
        return found


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    size, reach, least = len(values) - width + 1, 1, values
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:size], least[width - reach:width - reach + size])


def window_anchors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's word hashes and the anchor of each of its windows."""
    for _, found in words(texts):
        grams, offsets = window_hashes(found, ANCHOR)
        for i in range(len(offsets) - 1):
            own = found.hashes[found.offsets[i]:found.offsets[i + 1]]
            if len(own) < WINDOW:
                yield own, own[:0]
            else:
                yield own, sliding_minimum(grams[offsets[i]:offsets[i + 1]], WINDOW - ANCHOR + 1)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)
    return starts, np.append(starts[1:], len(values))


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors, stretches, counts = [], [], []
        for _, found in window_anchors(batch.column("text")):
            starts, _ = _runs(found)
            cuts = np.arange(0, len(found), STRETCH)  # a run over a border belongs to both sides
            starts = np.union1d(starts, cuts).astype(np.int64)
            anchors.append(found[starts])
            stretches.append(starts // STRETCH)
            counts.append(len(starts))
        repeats = np.repeat(np.arange(batch.num_rows), counts)
        if len(repeats):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(repeats)),
                "version": batch.column("version").take(pa.array(repeats)),
                "anchor": np.concatenate(anchors).view(np.int64),
                "stretch": np.concatenate(stretches).astype(np.int32),
            })


def _spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around shared anchors, addressed to the anchors' references."""
    schema = pa.schema([
        ("ref_doc", pa.int64()), ("ref_stretch", pa.int32()), ("copies", pa.int32()), ("is_reference", pa.bool_()),
        ("doc_id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()), ("words", pa.binary()),
    ])
    for batch in batches:
        rows = []
        ids, versions = batch.column("doc_id").to_pylist(), batch.column("version").to_pylist()
        routes = batch.column("routes")
        for i, (own, anchors) in enumerate(window_anchors(batch.column("text"))):
            if not len(anchors):
                continue
            route = routes[i].values
            known, ref_docs, ref_stretches, copies = (route.field(k).to_numpy() for k in range(4))
            order = np.argsort(known)
            place = np.minimum(np.searchsorted(known, anchors.view(np.int64), sorter=order), len(known) - 1)
            target = np.where(known[order[place]] == anchors.view(np.int64), order[place], -1)
            # Neighbouring windows with one reference travel together.
            units = np.stack([np.where(target < 0, -1, x[target]) for x in (ref_docs, ref_stretches)])
            own_stretch = np.arange(len(anchors)) // STRETCH
            changes = (units[:, 1:] != units[:, :-1]).any(axis=0) | (own_stretch[1:] != own_stretch[:-1]) | ((target[1:] < 0) != (target[:-1] < 0))
            starts = np.concatenate(([0], np.flatnonzero(changes) + 1))
            for start, end in zip(starts.tolist(), np.append(starts[1:], len(anchors)).tolist()):
                if target[start] >= 0:
                    ref_doc, ref_stretch = int(units[0, start]), int(units[1, start])
                    rows.append({
                        "ref_doc": ref_doc, "ref_stretch": ref_stretch, "copies": int(copies[target[start]]),
                        "is_reference": ref_doc == ids[i] and ref_stretch == start // STRETCH,
                        "doc_id": ids[i], "version": versions[i], "start": start,
                        "words": own[start:end + WINDOW - 1].tobytes(),
                    })
            if len(rows) >= 5000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that their reference holds, and the hashes of those it does not.

    Rows come by reference, its own words first.
    """
    group, automaton = None, SuffixAutomaton()
    for batch in batches:
        found: list[tuple[int, int, int, int, int | None]] = []
        columns = [batch.column(c).to_pylist() for c in ("ref_doc", "ref_stretch", "part", "is_reference", "doc_id", "version", "start")]
        for *key, is_reference, doc_id, version, start, content in zip(*columns, batch.column("words")):
            own = np.frombuffer(content.as_buffer(), np.uint64)
            if key != group:
                group, automaton = key, SuffixAutomaton()
            if is_reference:
                automaton.add_text(own.tolist())
                continue
            held = np.array(automaton.matching_lengths(own.tolist()))[WINDOW - 1:] >= WINDOW
            for low, high in zip(*_runs(held)):
                if held[low]:
                    if key[0] < doc_id:
                        found.append((doc_id, version, start + int(low), int(high - low), None))
                else:
                    places = np.arange(low, high)
                    hashes = hash_ranges(own, places, places + WINDOW).view(np.int64)
                    found.extend((doc_id, version, start + p, 1, h) for p, h in zip(places.tolist(), hashes.tolist()))
        if found:
            doc_ids, versions, starts, windows, unmatched = zip(*found)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(starts, pa.int32()),
                pa.array(windows, pa.int32()), pa.array(unmatched, pa.int64()),
            ], ["doc_id", "version", "start", "windows", "unmatched"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, version, start, windows): runs of windows that a smaller doc_id has too.

    ``docs`` has doc_id, version (tells apart rows that share an id) and text.
    """
    folder = scratch_dir(docs.sparkSession, "passages")
    anchors = docs.mapInArrow(_anchors, ANCHORS)
    place = F.struct("doc_id", "stretch")
    firsts = (anchors.groupBy("anchor").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
              .where("first != last"))
    of_reference = Window.partitionBy("first")
    firsts = firsts.select("anchor", F.struct(
        "anchor", F.col("first.doc_id").alias("ref_doc"), F.col("first.stretch").alias("ref_stretch"),
        F.ceil(F.max("n").over(of_reference) / DOCUMENTS_PER_COPY).cast("int").alias("copies")).alias("route"))
    routes = (anchors.select("doc_id", "version", "anchor").join(firsts, "anchor")
              .groupBy("doc_id", "version").agg(F.collect_set("route").alias("routes")))
    spans = docs.join(routes, ["doc_id", "version"]).select("doc_id", "version", "text", "routes").mapInArrow(_spans, SPANS)
    copy = F.pmod(F.xxhash64("doc_id", "start"), F.col("copies")).cast("int")
    parts = F.when(F.col("is_reference"), F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array(copy))
    (spans.withColumn("part", F.explode(parts)).drop("copies")
     .repartition("ref_doc", "ref_stretch", "part")
     .sortWithinPartitions("ref_doc", "ref_stretch", "part", F.desc("is_reference"))
     .mapInArrow(_matches, MATCHES).write.parquet(f"{folder}/matches"))
    matches = docs.sparkSession.read.schema(MATCHES).parquet(f"{folder}/matches")
    rest = matches.where("unmatched is not null")
    firsts = rest.groupBy("unmatched").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    repeated = rest.join(firsts, "unmatched").where("first_doc < doc_id")
    return matches.where("unmatched is null").select("doc_id", "version", "start", "windows").union(
        repeated.select("doc_id", "version", "start", "windows"))


def _without(text: bytes, starts: np.ndarray, removed: np.ndarray) -> bytes:
    """``text``, whose words begin at ``starts``, without the marked words and the space after each."""
    low, high = _runs(removed)
    edges = np.append(starts, len(text))
    edges[0] = 0 if not removed[0] else edges[0]
    return b"".join(text[edges[a]:edges[b]] for a, b in zip(low, high) if not removed[a])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the words of passages that a smaller doc_id holds.

    Adds n_words and n_removed; an existing column of such a name is replaced.
    What remains of a text keeps its spacing; a text that loses all words is
    "".  Passages are looked for in the texts as given, not in what is left of
    them.  Null texts stay null and have no words.  Rows that share an id never
    count as earlier than one another; rows without id are left as they are.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    versioned = docs.select(*columns, F.xxhash64("text").alias("_version"))
    texts = versioned.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("_version").alias("version"), "text")
    runs = repeated_windows(texts).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "windows")).alias("_runs"))
    marked = versioned.join(runs.withColumnsRenamed({"doc_id": "_id", "version": "_of"}),
                            (F.col("doc_id") == F.col("_id")) & (F.col("_version") == F.col("_of")), "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.column("text"), batch.column("_runs")
            content, counts, losses = [], [], []
            for row, found in words(texts):
                for i in range(len(found.offsets) - 1):
                    low, high = found.offsets[i], found.offsets[i + 1]
                    text, loss = texts[row + i].as_py(), 0
                    if runs[row + i].is_valid:
                        spans = runs[row + i].values
                        starts = spans.field(0).to_numpy()
                        change = np.zeros(high - low + 1, np.int64)
                        np.add.at(change, starts, 1)
                        np.add.at(change, starts + spans.field(1).to_numpy() + WINDOW - 1, -1)
                        removed = np.cumsum(change[:-1]) > 0
                        loss, text = int(removed.sum()), text.encode()
                        lead = len(text) - len(text.lstrip(SEPARATORS))
                        text = _without(text, found.starts[low:high] - found.starts[low] + lead, removed).decode()
                    content.append(text)
                    counts.append(int(high - low))
                    losses.append(loss)
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("text", "_runs")}
            yield pa.RecordBatch.from_pydict({**columns, "text": pa.array(content, pa.string()), "n_words": counts, "n_removed": losses})

    inner = marked.select(F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("_rest"), "text", "_runs")
    done = inner.mapInArrow(cut, inner.select("_rest", "text").schema.add("n_words", "long").add("n_removed", "long"))
    return done.select(*[F.col("text") if c == "text" else F.col(f"_rest.`{c}`") for c in columns], "n_words", "n_removed")
