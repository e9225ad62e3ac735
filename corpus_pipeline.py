"""From raw documents to a mixed, encoded training corpus.

Five stages, each a function of (spark, docs, folder) whose result is written
and read again before the next one starts: poor documents go, one document of
each group of near copies stays, repeated passages are cut out, sources are
mixed to their weights, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import curriculum, jaccard, jobs, passages, quality
from tallyloom.operators.lookup import bounded_broadcast
from tallyloom.runtime import materialize, scratch_dir

# Documents below this chance of being good are rejected.
LEAST_QUALITY = 0.5


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the quality classifier rejects; unscored ones stay."""
    scores = quality.score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rejected = materialize(scores.where(f"score < {LEAST_QUALITY}").select("doc_id").distinct())
    # As long as the rejected ids are few bytes, no text is shuffled.
    return docs.join(bounded_broadcast(rejected), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares three quarters of its five-word shingles."""
    return jaccard.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has; n_chars follows."""
    return passages.remove_repeated_passages(docs).selectExpr(
        *[f"cast(length(text) as bigint) as {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, repeated as their source's weight asks."""
    return curriculum.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text, the text that they decode to, and its position in training, from 0."""
    return jobs.encode_documents(curriculum.with_position(docs.select("doc_id", "text")), jobs.piece_model_path(), "position")


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs, scratch = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    return docs
