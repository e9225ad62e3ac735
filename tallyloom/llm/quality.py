"""A quality classifier trained from few labels by co-training.

Two classifiers look at different sides of a page: one at its text (words and
the shapes of words), one at what surrounds it (source, language, length and
layout figures).  In each round both score all unlabelled documents, and each
passes the documents it is surest of to the other as if they were labelled: a
fixed share of all different texts, so they grow with the corpus.
At the end each view's scores are calibrated on labelled documents that neither
was trained on, and the two are combined to score every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.words import shape_hashes, text_bytes, words
from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.runtime import scratch_dir

# Labelled documents used, chosen by the hash of their ids; a fifth of them only calibrates.
LABELLED_ROWS = 20_000
ROUNDS = 2
# Share of all different texts that a view passes on per round and class, and how sure it must be.
PASSED_SHARE, SURE = 0.08, 0.95
# Training rows per task: few tasks spare each of the many fitting steps a shuffle.
FIT_TASKS, FIT_ROWS = 4, 50_000
# Each step of a fit is a Spark job; further steps change no more than a document's last decimals.
FIT_STEPS = 15
TEXT_FEATURES = 1 << 15

FIGURES = ("log_chars", "log_words", "distinct", "word_chars", "capitals", "signs", "digits", "lines")
DESCRIBED = "doc_id long, source string, lang string, terms array<int>, counts array<int>, " + ", ".join(f"{f} double" for f in FIGURES)
# Kinds of bytes: those inside a character, capitals, signs, digits, line breaks and the rest.
INSIDE, CAPITAL, SIGN, DIGIT, BREAK, REST = range(6)
_KIND = np.array([
    INSIDE if 128 <= b < 192 else CAPITAL if 65 <= b <= 90 else DIGIT if 48 <= b <= 57 else BREAK if b == 10
    else REST if b >= 192 or 97 <= b <= 122 or b in b" .,\t\v\f\r" else SIGN for b in range(256)
])


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for first, found in words(batch.column("text")):
            word_terms, shape_terms = ((h % TEXT_FEATURES).astype(np.int32) for h in (found.hashes, shape_hashes(found)))
            terms, counts, figures = [], [], []
            for i, (start, end) in enumerate(zip(found.offsets[:-1], found.offsets[1:]), first):
                term, count = np.unique(np.concatenate((word_terms[start:end], shape_terms[start:end])), return_counts=True)
                terms.append(term)
                counts.append(count.astype(np.int32))
                kinds = np.bincount(_KIND[data[bounds[i]:bounds[i + 1]]], minlength=6)
                chars, n = kinds[1:].sum(), end - start
                figures.append((np.log1p(chars), np.log1p(n), len(np.unique(found.hashes[start:end])) / max(n, 1), chars / max(n, 1),
                                *(kinds[[CAPITAL, SIGN, DIGIT, BREAK]] / max(chars, 1))))
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(t) for t in terms]))), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (terms, counts)]
            rows = batch.slice(first, len(terms))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("doc_id", "source", "lang")), *lists, *(pa.array(f, pa.float64()) for f in np.array(figures).T)],
                ["doc_id", "source", "lang", "terms", "counts", *FIGURES])


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, source, lang, hashed terms with counts, layout figures) of each document.

    The terms are the words and, so that unknown words tell something too,
    their shapes: runs of capitals, small letters and digits become one sign.
    """
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    return docs.select(F.col("doc_id").cast("long"), "text", empty("source"), empty("lang")).mapInArrow(_described, DESCRIBED)


@F.udf(returnType=VectorUDT(), useArrow=False)
def _unit_vector(terms: list[int], counts: list[int]) -> SparseVector:
    """The counts as a vector of length one; made for training rows only."""
    norm = np.linalg.norm(counts) if counts else 1.0
    return Vectors.sparse(TEXT_FEATURES, terms, [c / norm for c in counts])


class TextView:
    """A linear classifier on a document's terms."""

    def fit(self, rows: DataFrame) -> TextView:
        regression = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-3, maxIter=FIT_STEPS, standardization=False)
        model = regression.fit(rows.select("label", "weight", _unit_vector("terms", "counts").alias("features")))
        self.weights, self.intercept = model.coefficients.toArray(), model.intercept
        return self

    def margin(self, rows: DataFrame, into: str) -> DataFrame:
        """``rows`` with the log-odds that their terms give them."""
        weights, intercept = self.weights, self.intercept

        @F.arrow_udf("double")
        def log_odds(terms: pa.Array, counts: pa.Array) -> pa.Array:
            owner = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
            count = counts.flatten().to_numpy(zero_copy_only=False).astype(float)
            total = np.bincount(owner, weights[terms.flatten().to_numpy(zero_copy_only=False)] * count, len(terms))
            norm = np.sqrt(np.bincount(owner, count * count, len(terms)))
            return pa.array(total / np.where(norm > 0, norm, 1.0) + intercept)

        return rows.withColumn(into, log_odds("terms", "counts"))


class PageView:
    """A linear classifier on what surrounds a document's words."""

    def fit(self, rows: DataFrame) -> PageView:
        self.model = _page_pipeline().fit(rows.drop("terms", "counts"))
        return self

    def margin(self, rows: DataFrame, into: str) -> DataFrame:
        """``rows`` with the log-odds that source, language and figures give them."""
        return self.model.transform(rows).select(*rows.columns, vector_to_array("rawPrediction")[1].alias(into))


def _page_pipeline() -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=["source", "lang"], outputCol="origin", numFeatures=64),
        VectorAssembler(inputCols=list(FIGURES), outputCol="figures"),
        StandardScaler(inputCol="figures", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=["origin", "scaled"], outputCol="features"),
        LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-3, maxIter=FIT_STEPS, standardization=False),
    ])


VIEWS = {"text": TextView, "page": PageView}


def _balanced(rows: DataFrame) -> DataFrame:
    """With weights under which both classes count the same."""
    good, total = rows.agg(F.sum("label"), F.count("*")).first()
    return rows.coalesce(max(FIT_TASKS, -(-total // FIT_ROWS))).withColumn("weight", F.when(F.col("label") == 1, total / (2 * good)).otherwise(total / (2 * (total - good))))


def _fit(training: dict[str, DataFrame]) -> dict[str, TextView | PageView]:
    """A classifier per view; the views do not wait for each other."""
    spark = next(iter(training.values())).sparkSession
    with ThreadPool(len(VIEWS)) as pool:
        one = inheritable_thread_target(spark)(lambda view: VIEWS[view]().fit(_balanced(training[view])))
        return dict(zip(VIEWS, pool.map(one, VIEWS)))


def _labelled(described: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to ``LABELLED_ROWS`` described documents with label; ``held_out`` marks those for calibration."""
    known = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    rows = described.join(F.broadcast(known), "doc_id")
    return rows.withColumns({"label": F.col("label").cast("double"), "held_out": F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0})


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text_score, page_score, score) for every row of ``docs``.

    Scores are chances of good quality between 0 and 1; ``labels`` has doc_id
    and quality (1 good, 0 poor; other values are ignored, of repeated ids the
    better label counts).  Null texts, sources and languages count as empty.
    If labels of one class are missing there is nothing to tell apart: all
    scores are null.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "quality")
    # Texts are read once; all rounds work on their descriptions.
    describe(docs).write.parquet(f"{folder}/described")
    described = spark.read.schema(DESCRIBED).parquet(f"{folder}/described")
    _labelled(described, labels).write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    classes = labelled.groupBy("held_out").agg(F.count_distinct("label").alias("n")).where("n = 2").count()
    if classes < 2:
        return described.select("doc_id", *[F.lit(None).cast("double").alias(c) for c in ("text_score", "page_score", "score")])

    training = {view: labelled.where("not held_out").drop("held_out") for view in VIEWS}
    models = _fit(training)
    given = labelled.select("doc_id")
    for number in range(ROUNDS):
        margins = described.join(bounded_broadcast(given), "doc_id", "left_anti")
        for view, model in models.items():
            margins = model.margin(margins, f"{view}_margin")
        # Copies of a text have equal terms, hence equal margins: one of them speaks for all.
        one = F.min_by(F.struct("doc_id", "page_margin"), F.xxhash64("doc_id")).alias("one")
        margins.groupBy("text_margin").agg(one).select("text_margin", "one.*").write.parquet(f"{folder}/margins-{number}")
        margins = spark.read.parquet(f"{folder}/margins-{number}")
        for view, other in (("text", "page"), ("page", "text")):
            margin, sure = F.col(f"{view}_margin"), log(SURE / (1 - SURE))
            low, high = margins.agg(F.percentile_approx(margin, [PASSED_SHARE, 1 - PASSED_SHARE], 10_000)).first()[0] or (0.0, 0.0)
            label = F.when(margin >= max(high, sure), 1.0).when(margin <= min(low, -sure), 0.0)
            passed = margins.select("doc_id", label.alias("label")).where("label is not null")
            path = f"{folder}/for-{other}-{number}"
            described.join(bounded_broadcast(passed), "doc_id").write.parquet(path)
            training[other] = training[other].unionByName(spark.read.parquet(path))
            given = given.union(spark.read.parquet(path).select("doc_id"))
        models = _fit(training)

    held_out = labelled.where("held_out").coalesce(FIT_TASKS)
    scored = described
    log_odds = {}
    for view, model in models.items():
        scored = model.margin(scored, f"{view}_margin")
        margins = model.margin(held_out, "margin")
        calibration = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=FIT_STEPS).fit(
            VectorAssembler(inputCols=["margin"], outputCol="features").transform(margins))
        log_odds[view] = F.lit(float(calibration.coefficients[0])) * F.col(f"{view}_margin") + float(calibration.intercept)
    good = held_out.agg(F.avg("label")).first()[0]
    prior = log(good / (1 - good))
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    # Each view's odds hold the prior odds, which count once.
    return scored.select("doc_id", chance(log_odds["text"]).alias("text_score"), chance(log_odds["page"]).alias("page_score"),
                         chance(log_odds["text"] + log_odds["page"] - prior).alias("score"))
