"""Ranked lexical search: the best documents for each of many queries.

Every term of a document has an impact on the document's score, which grows with
how often it occurs and shrinks with its frequency in the corpus and with the
document's length.  A score adds up the impacts of a query's terms.  For many
queries at once that is a matrix product: tiles of queries by terms times tiles
of terms by documents.  Impacts are whole numbers, and products whose sums could
reach 2**53 are split, so float64 arithmetic is exact and equal scores stay equal.

Queries are a stated set, usually small; beyond ``BLOCK_TERMS`` they are dealt to
several passes.  Documents are read once per pass; what they share with the
queries is kept as a table, from which the frequencies are taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.words import words
from tallyloom.runtime import scratch_dir

# Terms are made of ASCII letters and digits and of all characters beyond ASCII.
TERM_BYTES = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Distinct terms of queries, each query's counted, that travel with the tasks at once.
BLOCK_TERMS = 2_000_000
QUERY_TILE, TERM_TILE, DOCUMENT_TILE = 256, 4096, 512
# Candidates a task holds before it drops those that cannot be among the best.
HELD_CANDIDATES = 200_000
EXACT = 2**53

TERMS = "n_terms long, terms array<long>, counts array<int>"


class Queries(NamedTuple):
    """Some queries' terms: entry ``i`` says that ``query[i]`` has term ``vocabulary[term[i]]`` ``count[i]`` times."""

    ids: pa.Array
    vocabulary: np.ndarray
    query: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _lists(rows: np.ndarray, size: int, values: np.ndarray, kind: type) -> pa.ListArray:
    """``values`` as one list per row; ``rows`` names each value's row and is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)), pa.array(values.astype(kind)))


def count_terms(texts: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """Per row of (id, text): id, n_terms with repeats, its distinct terms and their counts.

    Terms are given by hash or, if there is a ``vocabulary`` of sorted hashes, by
    place in it, and others are left out.  A null text has no terms.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for row, found in words(batch.column("text"), lower=True, letters=TERM_BYTES):
                size = len(found.offsets) - 1
                n_terms = np.diff(found.offsets)
                rows, terms = np.repeat(np.arange(size), n_terms), found.hashes
                if wanted is not None:
                    places = np.searchsorted(wanted, terms)
                    known = (places < len(wanted)) & (np.append(wanted, terms[:1])[np.minimum(places, len(wanted))] == terms)
                    rows, terms = rows[known], places[known].astype(np.uint64)
                order = np.lexsort((terms, rows))
                rows, terms = rows[order], terms[order]
                fresh = np.flatnonzero(np.concatenate((np.ones(min(len(rows), 1), bool), (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))))
                counts = np.diff(np.append(fresh, len(rows)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(row, size), pa.array(n_terms),
                    _lists(rows[fresh], size, terms[fresh].view(np.int64), np.int64), _lists(rows[fresh], size, counts, np.int32),
                ], names=["id", "n_terms", "terms", "counts"])

    return texts.select("id", "text").mapInArrow(run, f"id long, {TERMS}")


def _entries(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of every entry in the lists of ``terms`` and ``counts``."""
    terms, counts = table.column("terms"), table.column("counts")
    if isinstance(terms, pa.ChunkedArray):
        terms, counts = terms.combine_chunks(), counts.combine_chunks()
    sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(sizes)), sizes), terms.flatten().to_numpy(), counts.flatten().to_numpy()


def _collected(queries: DataFrame) -> Queries:
    table = queries.toArrow()
    query, term, count = _entries(table)
    vocabulary, place = np.unique(term.view(np.uint64), return_inverse=True)
    ids = table.column("id").combine_chunks()
    return Queries(ids, vocabulary, query, place, count)


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix product of whole, non-negative numbers, in int64."""
    if not left.size or not right.size:
        return np.zeros((left.shape[0], right.shape[1]), np.int64)
    if left.sum(axis=1).max() * right.max() < EXACT:
        return (left @ right).astype(np.int64)
    if left.shape[1] == 1:
        return left.astype(np.int64) * right.astype(np.int64)
    half = left.shape[1] // 2
    return exact_product(left[:, :half], right[:half]) + exact_product(left[:, half:], right[half:])


class _Best:
    """The highest scores per query so far; of equal ones those with the smallest ids."""

    def __init__(self, queries: int, kept: int) -> None:
        self.kept, self.held, self.size = kept, [], 0
        # A score below this is not among a query's best.
        self.least = np.ones(queries, np.int64)

    def add(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Scores of documents ``ids`` for the queries from ``first`` on."""
        query, document = np.nonzero(scores >= self.least[first:first + len(scores), None])
        self.held.append((query + first, scores[query, document], ids[document]))
        self.size += len(query)
        if self.size > HELD_CANDIDATES:
            self.reduce()

    def reduce(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, score, ids = map(np.concatenate, zip(*self.held))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.kept - 1
        self.least[query[last]] = score[last]
        best = rank < self.kept
        self.held, self.size = [(query[best], score[best], ids[best])], 0
        return self.held[0]


def _score_tile(queries: Queries, row: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first query, scores by query and document) for one tile of documents."""
    present = np.unique(term)
    place = np.full(len(queries.vocabulary), -1)
    for first in range(0, len(queries.ids), QUERY_TILE):
        tile = slice(*np.searchsorted(queries.query, (first, first + QUERY_TILE)))
        shared = np.intersect1d(present, queries.term[tile])
        size = min(QUERY_TILE, len(queries.ids) - first)
        scores = np.zeros((size, documents), np.int64)
        for start in range(0, len(shared), TERM_TILE):
            terms = shared[start:start + TERM_TILE]
            place[:] = -1
            place[terms] = np.arange(len(terms))
            asked, held = place[queries.term[tile]], place[term]
            left, right = np.zeros((size, len(terms))), np.zeros((len(terms), documents))
            left[queries.query[tile][asked >= 0] - first, asked[asked >= 0]] = queries.count[tile][asked >= 0]
            right[held[held >= 0], row[held >= 0]] = impact[held >= 0]
            scores += exact_product(left, right)
        yield first, scores


def _search_block(docs: DataFrame, queries: Queries, kept: int, scratch: str) -> DataFrame:
    """(item_id, query, doc_id, score): each query's best documents of every task."""
    spark = docs.sparkSession
    count_terms(docs, queries.vocabulary).write.parquet(scratch)
    found = spark.read.parquet(scratch)
    documents, length = found.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # At most one row per term of the queries.
    holding = np.zeros(len(queries.vocabulary), np.int64)
    frequencies = found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[frequencies.column("term").to_numpy()] = frequencies.column("count").to_numpy()
    weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((queries, weight))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        best = _Best(len(queries.ids), kept)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENT_TILE):
                batch = whole.slice(at, DOCUMENT_TILE)
                row, term, count = _entries(batch)
                count = count.astype(np.int64)
                norm = 75 + 25 * batch.column("n_terms").to_numpy() * documents // max(length, 1)
                impact = weight[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[row]))
                for first, scores in _score_tile(queries, row, term, impact, batch.num_rows):
                    best.add(first, batch.column("id").to_numpy(), scores)
        if best.held:
            query, score, ids = best.reduce()
            yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(query)), pa.array(query), pa.array(ids), pa.array(score)],
                                             names=["item_id", "query", "doc_id", "score"])

    # Documents without id count in the frequencies only.
    return found.where("id is not null").mapInArrow(run, "item_id long, query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, kept: int = 20) -> DataFrame:
    """The ``kept`` highest-scoring rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, the best first, equal
    scores by smaller doc_id; scores of 0 are left out, hence also items without
    terms.  Documents with null or empty texts have no terms, and those without
    id are not returned.  Repeated documents are each ranked.  Repeated items are
    searched once; an id with several texts has a ranking for each.  Other
    columns are ignored; empty tables give an empty result.
    """
    scratch = scratch_dir(docs.sparkSession, "ranking")
    count_terms(items.select(F.col("item_id").cast("long").alias("id"), "text").distinct()).where("n_terms > 0").write.parquet(f"{scratch}/items")
    asked = docs.sparkSession.read.parquet(f"{scratch}/items")
    total = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_TERMS))
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = [
        _search_block(docs, _collected(asked.where(F.pmod(F.xxhash64("id", "terms"), F.lit(blocks)) == block)), kept, f"{scratch}/{block}")
        .withColumn("block", F.lit(block))
        for block in range(blocks)
    ]
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= kept).select("item_id", "rank", "doc_id", "score")
    )
