"""Document fingerprints in the I-Match manner.

Very common terms say little about a text and very rare ones change with every
typing error, so only terms within a band of document frequency count: the
lexicon.  A fingerprint hashes the sorted distinct lexicon terms of a text, not
once but for many random subsets of the lexicon, so that an edit leaves the
hashes of untouched subsets alone.  Subsets come in nested sizes; a text uses
the two sizes that leave it one or two terms per subset, whatever its length.

Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = "[\\x20\\x09-\\x0D]+"
# Share of all documents that a lexicon term occurs in.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.2
# A lexicon term marks three slots of a table with at least 32 slots per term, so
# that at most one in 1,200 other terms is taken for a lexicon term.
PROBES, SLOTS_PER_TERM, SLICES = (0, 21, 42), 32, 1 << 10
SUBSETS = 32


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms, whatever their case."""
    return F.array_distinct(F.transform(F.split(F.lower(text), SEPARATORS), lambda term: F.xxhash64(term)))


def build_lexicon(docs: DataFrame) -> bytes:
    """A table of slots in which the terms within the band, over all of ``docs`` (text), are marked.

    Every term is counted on its own.  A lexicon term takes up a fixed share of
    the documents, so there are at most ``1 / LEAST_SHARE`` times as many as an
    average document has terms, however many documents there are.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    total = texts.count()
    counts = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    within = counts.where(F.col("count").between(max(2, total * LEAST_SHARE), max(2, total * MOST_SHARE)))
    slices = within.groupBy(F.pmod("term", F.lit(SLICES))).agg(F.collect_list("term").alias("terms")).collect()
    size = sum(len(row["terms"]) for row in slices)
    lexicon = bytearray(1 << max(10, (size * SLOTS_PER_TERM - 1).bit_length()))
    for row in slices:
        for term in row["terms"]:
            for shift in PROBES:
                lexicon[(term >> shift) % len(lexicon)] = 1
    return bytes(lexicon)


def with_fingerprint(docs: DataFrame, text: str, into: str, lexicon: bytes) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in ``{into}_level`` and ``{into}_hashes``.

    Equal texts have equal fingerprints; a null text counts as empty.  A text
    without lexicon terms has the hash of the whole text as its only one.
    """
    slot = lambda term, shift: F.pmod(F.shiftright(term, shift), F.lit(len(lexicon))).cast("int")
    marked = lambda table, term, shift: F.substring(table, slot(term, shift) + 1, F.lit(1)) == F.lit(b"\x01")
    listed = lambda table: lambda term: reduce(and_, [marked(table, term, shift) for shift in PROBES])
    content, terms, level = F.coalesce(F.col(text), F.lit("")), f"_{into}_terms", F.col(f"{into}_level")
    draw = lambda term: F.shiftrightunsigned(term, 20)

    def subsets(level: Column) -> Column:
        count = F.pow(F.lit(2.0), level).cast("long")
        near = F.filter(F.col(terms), lambda term: draw(term) % count < SUBSETS)
        numbers = F.sequence(F.lit(0), F.least(count, F.lit(SUBSETS)).cast("int") - 1)
        # Arrays of one element hold on to what would otherwise be worked out for each subset.
        return F.transform(F.array(near), lambda near: F.transform(numbers, lambda i: F.transform(
            F.array(F.filter(near, lambda term: draw(term) % count == i)),
            lambda own: F.when(F.size(own) > 0, F.xxhash64(own)))[0]))[0]

    whole = F.array(F.array(F.xxhash64(content)))
    # The table stands in the plan once, as an array, whose bytes plan descriptions leave out.
    found = F.transform(F.array(F.lit(lexicon)), lambda table: F.sort_array(F.filter(_terms(content), listed(table))))[0]
    return (
        docs.withColumn(terms, found)
        .withColumn(f"{into}_level", F.coalesce(F.floor(F.log2(F.size(terms))), F.lit(-1)).cast("int"))
        .withColumn(f"{into}_hashes", F.when(level < 0, whole).otherwise(F.array(subsets(level), subsets(level + 1))))
        .drop(terms)
    )


def as_string(name: str) -> Column:
    """The fingerprint ``name`` as text, for storing and comparing for equality."""
    layer = lambda hashes: F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ",", "-")
    return F.concat_ws(":", F.col(f"{name}_level").cast("string"), F.array_join(F.transform(f"{name}_hashes", layer), ";"))


def likeness(one: str, other: str) -> Column:
    """Share of equal hashes, from 0 to 1, where both fingerprints use subsets of one size."""
    def share(a: Column, b: Column) -> Column:
        either = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda x: x.isNotNull()))
        equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
        return F.when(either > 0, equal / either).otherwise(F.lit(0.0))

    level, other_level, a, b = (F.col(f"{name}_{part}") for part in ("level", "hashes") for name in (one, other))
    return (
        F.when((level < 0) & (other_level < 0), share(a[0], b[0]))
        .when((level < 0) | (other_level < 0), 0.0)
        .when(level == other_level, (share(a[0], b[0]) + share(a[1], b[1])) / 2)
        .when(level == other_level + 1, share(a[0], b[1]))
        .when(level + 1 == other_level, share(a[1], b[0]))
        .otherwise(0.0)
    )


def fingerprint_versions(versions: DataFrame, lexicon: bytes) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how alike they are.

    ``versions`` has doc_id, text, edited and next_text, some other text to tell
    apart.
    """
    found = versions
    for text, into in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        found = with_fingerprint(found, text, into, lexicon)
    return found.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        as_string("own").alias("fingerprint"),
        as_string("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )
