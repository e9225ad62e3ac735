"""Nearest vectors by inner product, found along shifted space-filling curves.

Vectors are projected to a few dimensions and put in the order in which a
Hilbert curve visits them; near vectors mostly come near each other.  Several
curves, each with a projection and shift of its own, cover one another's gaps.
Spark range-partitions each order; a query is compared with the vectors in the
blocks around its own place, and the best of all curves are merged.  Of equal
vectors only those that can be among the nearest are put on the curves.

The window is a share of all vectors, so recall does not sink as tables grow.
Embeddings that fill all their dimensions evenly need a wide one; a narrow one
does for clustered embeddings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.runtime import scratch_dir

NEIGHBOURS = 20
CURVES = 4
BLOCKS = 16           # range partitions per curve
WINDOW_SHARE = 0.4    # of all vectors, around a query, on each curve
LEAST_SEARCHED = 1000  # vectors in a window, so that small tables are searched as a whole
DIMENSIONS, BITS = 10, 6
# Queries held by a task at once; more are dealt to several tasks.
QUERIES_PER_TASK = 20_000

KEYED = "curve int, size int, key long, vec_id long, vector binary"
WINDOWED = "curve int, first int, last int, vec_id long, vector binary"
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below ``2 ** bits``."""
    axes = cells.T.astype(np.int64)
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:  # undo the curve's turns, from the coarsest cell to the finest
        low = bit - 1
        for i in range(len(axes)):
            turned = (axes[i] & bit) > 0
            swap = np.where(turned, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swap)
            axes[i] ^= swap
        bit >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips, bit = np.zeros_like(axes[0]), top
    while bit > 1:
        flips = np.where((axes[-1] & bit) > 0, flips ^ (bit - 1), flips)
        bit >>= 1
    axes ^= flips
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def curve_keys(directions: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit vectors on one curve, which has a projection and shift of its own."""
    random = np.random.default_rng(1000 + curve)
    size = directions.shape[1]
    dimensions = min(DIMENSIONS, size)
    projection = np.linalg.qr(random.normal(size=(size, size)))[0][:, :dimensions]
    places = np.clip(directions @ projection * np.sqrt(size) / 8 + 0.5, 0, 1)  # within four deviations
    shifted = (places + random.random(dimensions)) / 2
    return hilbert_keys(np.minimum(shifted * (1 << BITS), (1 << BITS) - 1), BITS)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector as doubles, norm) without vectors that are null, empty, zero or not finite throughout."""
    vector = F.col(vector_column).cast("array<double>")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (
        table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
        .where(F.col("vec_id").isNotNull())
        .withColumn("norm", F.sqrt(square))
        # A null component makes the norm null, one that is not finite makes it so too.
        .where((F.col("norm") > 0) & (F.col("norm") < float("inf")) & ~F.isnan("norm"))
    )


def nearest_vectors(table: DataFrame, queries_every: int = 20, neighbours: int = NEIGHBOURS,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The nearest others found for each row whose id is divisible by ``queries_every``.

    (query_id, rank, vec_id, score): score is the inner product in double
    precision, rank starts at 1, ties go to the smaller vec_id.  Vectors that
    are null, zero or hold null or non-finite components take no part, nor do
    rows without id; vectors of different lengths are never compared.  Of
    repeated ids the best score counts.
    """
    vectors = usable_vectors(table, id_column, vector_column)
    asked = F.col("vec_id") % queries_every == 0
    longest, queries, total = vectors.agg(F.max("norm"), F.count_if(asked), F.count("*")).first()
    longest = longest or 1.0
    # Of equal vectors the smallest ids win every tie: one more than asked for, as a query skips its own.
    smallest_first = Window.partitionBy("vector").orderBy("vec_id")
    candidates = (vectors.select("vec_id", "vector").withColumn("place", F.dense_rank().over(smallest_first))
                  .where(F.col("place") <= neighbours + 1).select("vec_id", "vector").distinct())

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _by_length(batches):
            # One more dimension makes all vectors equally long, so that the largest product is the nearest.
            rest = np.sqrt(np.maximum(0, 1 - (np.linalg.norm(matrix, axis=1) / longest) ** 2))
            filled = np.hstack([matrix / longest, rest[:, None]])
            for curve in range(CURVES):
                yield pa.RecordBatch.from_pydict({
                    "curve": pa.array(np.full(len(ids), curve, np.int32)),
                    "size": pa.array(np.full(len(ids), matrix.shape[1], np.int32)),
                    "key": pa.array(curve_keys(filled, curve)),
                    "vec_id": pa.array(ids),
                    "vector": pa.array([row.tobytes() for row in matrix], pa.binary()),
                })

    ordered = (candidates.mapInArrow(keyed, KEYED)
               .repartitionByRange(CURVES * BLOCKS, "curve", "key", "vec_id")
               .withColumn("block", F.spark_partition_id()))
    # Written out, so that a block keeps its rows whenever it is read again.
    folder = scratch_dir(table.sparkSession, "curves")
    ordered.write.parquet(folder)
    placed = table.sparkSession.read.parquet(folder)

    curves = {}
    for row in (placed.groupBy("curve", "size", "block").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("vectors"))
                .orderBy("curve", "size", "block").collect()):
        curves.setdefault((row["curve"], row["size"]), []).append((row["block"], row["low"], row["high"], row["vectors"]))
    curves = {which: np.array(blocks).T for which, blocks in curves.items()}
    # The share is of all vectors, also of the equal ones that are not on the curves.
    least = max(LEAST_SEARCHED, neighbours + 1, int(np.ceil(total * WINDOW_SHARE)))

    def windowed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _by_length(batches):
            directions = np.hstack([matrix / np.linalg.norm(matrix, axis=1)[:, None], np.zeros((len(ids), 1))])
            for curve in range(CURVES):
                blocks, lows, highs, counts = curves[curve, matrix.shape[1]]
                first, last = _window(curve_keys(directions, curve), lows, highs, counts, least)
                yield pa.RecordBatch.from_pydict({
                    "curve": pa.array(np.full(len(ids), curve, np.int32)),
                    "first": pa.array(blocks[first].astype(np.int32)),
                    "last": pa.array(blocks[last].astype(np.int32)),
                    "vec_id": pa.array(ids),
                    "vector": pa.array([row.tobytes() for row in matrix], pa.binary()),
                })

    parts = max(1, -(-queries // QUERIES_PER_TASK))
    questions = (vectors.where(asked).select("vec_id", "vector").mapInArrow(windowed, WINDOWED)
                 .select("curve", F.explode(F.sequence("first", "last")).alias("block"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
                         F.lit(True).alias("is_query"), "vec_id", "vector"))
    answers = placed.select("curve", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                            F.lit(False).alias("is_query"), "vec_id", "vector")
    met = (questions.unionByName(answers).repartition("curve", "block", "part")
           .sortWithinPartitions("curve", "block", "part", F.col("is_query").desc()))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asked = None, {}
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("curve", "block", "part")], axis=1)
            is_query = batch.column("is_query").to_numpy(zero_copy_only=False)
            ids, content = batch.column("vec_id").to_numpy(), batch.column("vector")
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1) | (is_query[1:] != is_query[:-1])) + 1
            for rows in np.split(np.arange(len(ids)), changes):
                if tuple(keys[rows[0]]) != group:
                    group, asked = tuple(keys[rows[0]]), {}
                for size, found_ids, matrix in _matrices(ids[rows], content.slice(rows[0], len(rows))):
                    if is_query[rows[0]]:
                        asked.setdefault(size, []).append((found_ids, matrix))
                    elif size in asked:
                        for query_ids, queries in asked[size]:
                            yield from _best(query_ids, queries, found_ids, matrix, neighbours)

    found = met.mapInArrow(compare, FOUND).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each batch, vectors of equal length as one matrix."""
    for batch in batches:
        ids = batch.column("vec_id").to_numpy()
        sizes = np.diff(batch.column("vector").offsets.to_numpy())
        flat = batch.column("vector").flatten().to_numpy()
        ends = np.cumsum(sizes)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            yield ids[rows], flat[(ends[rows] - size)[:, None] + np.arange(size)]


def _window(keys: np.ndarray, lows: np.ndarray, highs: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the blocks to search for each key, given the blocks' lowest and highest keys and sizes.

    The window lies around the key's place, pushed inwards at the ends of the
    curve, and holds every block that has the key itself.  It is widened until
    it holds ``least`` vectors or the whole curve.
    """
    reach = int(np.ceil(len(lows) * WINDOW_SHARE))
    left = np.minimum(np.searchsorted(highs, keys), len(lows) - 1)
    right = np.maximum(np.searchsorted(lows, keys, side="right") - 1, left)
    first = np.clip((left + right) // 2 - reach // 2, 0, len(lows) - reach)
    first, last = np.minimum(first, left), np.maximum(first + reach - 1, right)
    ends = np.cumsum(counts)
    while (short := (ends[last] - ends[first] + counts[first] < least) & (last - first + 1 < len(lows))).any():
        first, last = np.maximum(first - short, 0), np.minimum(last + short, len(lows) - 1)
    return first, last


def _matrices(ids: np.ndarray, content: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of equal length as one matrix of doubles."""
    rows = content.to_pylist()
    sizes = np.array([len(row) for row in rows])
    for size in np.unique(sizes):
        chosen = np.flatnonzero(sizes == size)
        yield int(size), ids[chosen], np.frombuffer(b"".join(rows[i] for i in chosen)).reshape(len(chosen), -1)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    """The ``count`` best of these vectors for each query, ties to the smaller id."""
    for at in range(0, len(query_ids), 1000):
        few = queries[at:at + 1000]
        scores = few @ vectors.T
        scores[query_ids[at:at + 1000, None] == ids] = -np.inf
        if len(ids) > count:
            worst = np.partition(scores, len(ids) - count, axis=1)[:, len(ids) - count]
            # Matrix products may differ in the last bits between equal vectors: keep all that could tie.
            near = scores >= (worst - 1e-9 * (1 + np.abs(worst)))[:, None]
        else:
            near = np.ones_like(scores, bool)
        query, other = np.nonzero(near & (scores > -np.inf))
        exact = (few[query] * vectors[other]).sum(axis=1)
        order = np.lexsort((ids[other], -exact, query))
        query, other, exact = query[order], other[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < count
        yield pa.RecordBatch.from_pydict({"query_id": query_ids[at + query[keep]], "vec_id": ids[other[keep]], "score": exact[keep]})
