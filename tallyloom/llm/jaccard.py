"""Groups of documents whose sets of word n-grams are similar (Jaccard).

An exact similarity join.  Each document's n-grams are ordered from rare to
common; two documents that are similar enough share an n-gram within a short
prefix of that order, so only prefixes are joined.  Sizes, positions in the
order and the spread of the n-grams rule out most of the pairs that meet; what
is left is verified once, on whole texts.

Groups of copies do not become all their pairs.  Equal sets are one from the
start.  Then each prefix n-gram links its documents in a chain, in an order of
its own, and whatever these few comparisons connect needs none among itself.
Last, all pairs that still lie in different groups are compared, so that no link
between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.words import mix, sequence_hashes, window_hashes, words
from tallyloom.runtime import scratch_dir

WORDS = 5
PERCENT = 75
# Counters of n-gram frequency: they only set the order, so sharing one costs no link.
COUNTERS, SLICE = 1 << 21, 1 << 11
# Rounds of chains, and how many of its rarest shared n-grams find a document a partner in each.
CHAIN_ROUNDS, PARTNERS = 2, 16
# Texts whose n-grams a task holds at a time.
HELD_TEXTS = 500
# N-grams are counted by this many ranges of their hashes.
SPREAD = 64
# A set's sketch: for each of 512 ranges of hashes, whether it holds an odd number of n-grams, as 8 longs.
# Two sets differ in at least as many n-grams as their sketches differ in bits.
SKETCH = [f"sketch{i}" for i in range(8)]

SIGNED = f"doc_id long, n_shingles long, sign1 long, sign2 long, {', '.join(f'{c} long' for c in SKETCH)}, slice int, counts binary"
ENTRY = "gram long, doc_id long, size int, place int"


def shingle_sets(texts: pa.Array, width: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes; a shorter text is one n-gram, an empty one none."""
    for _, found in words(texts, lower=True):
        hashes, offsets = window_hashes(found, width)
        whole = sequence_hashes(found)
        lengths = np.diff(found.offsets)
        for i, length in enumerate(lengths):
            if length >= width:
                grams = np.sort(hashes[offsets[i]:offsets[i + 1]])
                yield grams[np.concatenate(([True], grams[1:] != grams[:-1]))]
            else:
                yield whole[i:i + 1] if length else whole[:0]


def prefix_length(size: int, percent: int = PERCENT) -> int:
    """How many of the rarest n-grams must hold one that a similar document shares."""
    return size - -(-percent * size // 100) + 1 if size else 0


def _sketch(grams: np.ndarray) -> np.ndarray:
    ranges = ((grams >> np.uint64(32)) & np.uint64(64 * len(SKETCH) - 1)).astype(np.int64)
    return np.packbits(np.bincount(ranges, minlength=64 * len(SKETCH)) & 1).view(np.int64)


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size, signature and sketch, then the task's frequency counts."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("sign1", pa.int64()), ("sign2", pa.int64()),
                        *((c, pa.int64()) for c in SKETCH), ("slice", pa.int32()), ("counts", pa.binary())])
    counts = np.zeros(COUNTERS, np.uint32)
    for batch in batches:
        sizes, first, second, sketches = [], [], [], []
        for grams in shingle_sets(batch.column("text")):
            sizes.append(len(grams))
            first.append(mix(grams).sum(dtype=np.uint64))
            second.append(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            sketches.append(_sketch(grams))
            np.add.at(counts, (grams & np.uint64(COUNTERS - 1)).astype(np.int64), np.uint32(1))
        nothing = pa.nulls(len(sizes))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
            pa.array(np.array(second, np.uint64).view(np.int64)),
            *(pa.array(c) for c in np.array(sketches, np.int64).reshape(-1, len(SKETCH)).T), nothing.cast(pa.int32()), nothing.cast(pa.binary()),
        ], schema=schema)
    if counts.any():
        slices = np.minimum(counts, 65535).astype(np.uint16).reshape(-1, SLICE)
        nothing = pa.nulls(len(slices)).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([
            *[nothing] * (4 + len(SKETCH)), pa.array(np.arange(len(slices), dtype=np.int32)),
            pa.array([part.tobytes() for part in slices], pa.binary()),
        ], schema=schema)


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frequency classes (quarter powers of two) of each slice, its rows coming one after the other."""
    current, total = None, np.zeros(SLICE)

    def line() -> pa.RecordBatch:
        classes = np.minimum(4 * np.log2(1 + total), 255).astype(np.uint8)
        return pa.RecordBatch.from_pydict({"slice": pa.array([current], pa.int32()), "classes": [classes.tobytes()]})

    for batch in batches:
        for number, content in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            if number != current:
                if current is not None:
                    yield line()
                current, total = number, np.zeros(SLICE)
            total += np.frombuffer(content.as_buffer(), np.uint16)
    if current is not None:
        yield line()


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, a few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, HELD_TEXTS):
            yield batch.slice(at, HELD_TEXTS)


def _entries(docs: DataFrame, classes: np.ndarray, percent: int) -> DataFrame:
    """The prefix of each document: its rarest n-grams with their places in the order."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)  # one byte per counter, whatever the input

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            ids, grams, owners, sizes, places = part.column("doc_id").to_numpy(zero_copy_only=False), [], [], [], []
            for doc_id, found in zip(ids, shingle_sets(part.column("text"))):
                count = prefix_length(len(found), percent)
                rarest = np.argsort(shared.value[found & np.uint64(COUNTERS - 1)], kind="stable")[:count]
                grams.append(found[rarest])
                owners.append(np.full(count, doc_id, np.int64))
                sizes.append(np.full(count, len(found), np.int32))
                places.append(np.arange(count, dtype=np.int32))
            columns = [np.concatenate(x) for x in (grams, owners, sizes, places)]
            for at in range(0, len(columns[0]), 200_000):
                some = [column[at:at + 200_000] for column in columns]
                yield pa.RecordBatch.from_pydict({"gram": some[0].view(np.int64), "doc_id": some[1], "size": some[2], "place": some[3]})

    return docs.mapInArrow(run, ENTRY)


def _spread(grams: np.ndarray) -> np.ndarray:
    return np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=SPREAD)


def _similar(percent: int):
    """Pairs of texts (a, b, text_a, text_b) that are similar enough, as links (a, b)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            kept = []
            for i, (x, y) in enumerate(zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b")))):
                needed = -(-percent * (len(x) + len(y)) // (100 + percent))
                # They share no more than they do in each range of hashes.
                if np.minimum(_spread(x), _spread(y)).sum() >= needed and len(np.intersect1d(x, y, assume_unique=True)) >= needed:
                    kept.append(i)
            if kept:
                yield part.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    return run


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text).

    Two documents are linked if they share at least ``percent`` of all distinct
    n-grams of the two; component_id is the smallest doc_id that links lead to,
    the document's own included.  Null or wordless texts have no n-grams and no
    links.  Repeated rows come back as often; rows that share an id but not the
    text count as one document for links.  Rows without id are left out.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "similar-groups")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    docs.mapInArrow(_signed, SIGNED).write.parquet(f"{folder}/signed")
    read = spark.read.schema(SIGNED).parquet(f"{folder}/signed")
    signed = read.where("slice is null").drop("slice", "counts")
    slices = (read.where("slice is not null").select("slice", "counts").repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(_summed, "slice int, classes binary"))
    classes = np.zeros((COUNTERS // SLICE, SLICE), np.uint8)
    for row in slices.collect():  # as many rows as there are slices
        classes[row["slice"]] = np.frombuffer(row["classes"], np.uint8)

    # Equal sets go by their smallest id from here on.
    sets = signed.where("n_shingles > 0").groupBy("sign1", "sign2").agg(F.min("doc_id").alias("first_id"))
    # An id with several texts has a row for each, so that none of their links is ruled out.
    firsts = (signed.where("n_shingles > 0").join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", *SKETCH).distinct())
    by_gram = Window.partitionBy("gram").orderBy("doc_id")
    met = (_entries(docs, classes.ravel(), percent)
           .withColumns({"before": F.lag("doc_id").over(by_gram), "after": F.lead("doc_id").over(by_gram)})
           .where("before is not null or after is not null").drop("before", "after"))
    in_order = Window.partitionBy("doc_id").orderBy("place", "gram")
    (met.join(firsts, "doc_id")
     .withColumn("turn", F.row_number().over(in_order)).write.parquet(f"{folder}/met"))
    met = spark.read.schema(f"{ENTRY}, {', '.join(f'{c} long' for c in SKETCH)}, turn int").parquet(f"{folder}/met")
    docs.join(met.select("doc_id").distinct(), "doc_id", "left_semi").write.parquet(f"{folder}/texts")
    texts = spark.read.schema("doc_id long, text string").parquet(f"{folder}/texts")

    needed = F.ceil(percent * (F.col("size") + F.col("other_size")) / (100 + percent))
    possible = (  # by sizes, and by what can follow the n-gram at which the two meet
        (F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent)
        & (F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) >= needed)
    )

    def verify(pairs: DataFrame, name: str) -> DataFrame:
        """Compare pairs not compared before; all links so far."""
        pairs = pairs.where(possible).select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
        for earlier in compared:
            pairs = pairs.join(earlier, ["a", "b"], "left_anti")
        pairs.write.parquet(f"{folder}/pairs-{name}")
        pairs = spark.read.schema("a long, b long").parquet(f"{folder}/pairs-{name}")
        compared.append(pairs)
        both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))
        both.mapInArrow(_similar(percent), "a long, b long").write.parquet(f"{folder}/links/{name}")
        return spark.read.schema("a long, b long").option("recursiveFileLookup", "true").parquet(f"{folder}/links")

    compared: list[DataFrame] = []
    groups = spark.createDataFrame([], "node long, component long")
    grouped = lambda: (met.join(groups, met.doc_id == groups.node, "left")
                       .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))
    for number in range(CHAIN_ROUNDS):
        chain = Window.partitionBy("gram").orderBy(F.xxhash64("doc_id", "gram", F.lit(number)), "doc_id")
        pairs = (grouped().withColumns({
            "other": F.lag("doc_id").over(chain), "other_size": F.lag("size").over(chain),
            "other_place": F.lag("place").over(chain), "other_component": F.lag("component").over(chain),
        }).where((F.col("turn") <= PARTNERS) & (F.col("component") != F.col("other_component"))))
        groups = connected_components(verify(pairs, f"chain-{number}"))
    # A pair across groups has a side outside its n-gram's main group; if both are, it comes up once.
    now = grouped()
    main = now.groupBy("gram").agg(F.mode("component").alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    main = main.where("low != high").select("gram", "main")
    others = now.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("size", "place", "component", *SKETCH)], F.col("doc_id").alias("other"))
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SKETCH), F.lit(0))
    pairs = (now.join(main, "gram").where("component != main").join(others, "gram")
             .where("component != other_component and (other_component = main or doc_id < other)")
             .where(possible & (differ <= F.col("size") + F.col("other_size") - 2 * needed)))
    groups = connected_components(verify(pairs, "rest"))

    return (
        signed.join(sets, ["sign1", "sign2"], "left")
        .withColumn("node", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")))
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of similar documents, once.

    Rows without id are kept as they are.
    """
    first = similar_groups(docs, percent).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))
