"""Approximate counts for dashboards and screens over very large ledgers.

* Distinct members per brand and distinct brands per member use HLL sketches
  (``hll_sketch_agg``).  Small cardinalities stay in the sketch's exact
  coupon mode, so counts below a few hundred come out exact; large ones carry
  about 1.6 % relative error at ``lg_config_k = 12``.
* Frequent merchant texts are found in one pass without shuffling rows: the
  rule chain runs inline, each partition counts its cleaned texts and keeps
  its ``k`` largest, and the small summaries are summed.  A text missing from
  a partition's summary had at most ``rows / k`` occurrences there, so every
  estimate is low by at most ``N / k`` and never high.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import apply_rules
from tallyloom.recommenders import tiles
from tallyloom.runtime import materialize, ship_by_value
from tallyloom.sources.loaders import ordered_rules

LG_CONFIG_K = 12
SUMMARY_SIZE = 2000
# Most users of a bucket, of either side, that one task compares on average.
BUCKET_USERS = 20_000
FOUND = pa.schema([("method", pa.string()), ("user", pa.int32()), ("other", pa.int32()), ("similarity", pa.float64()), ("co_rated", pa.int64())])


def approx_distinct(col: str, lg_config_k: int = LG_CONFIG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k))


def approx_brand_reach(visits: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Per brand: estimated distinct visiting members and the exact visit count."""
    return visits.groupBy("brand_code").agg(
        approx_distinct("member_id", lg_config_k).alias("members_est"),
        F.count(F.lit(1)).alias("visits"),
    )


def approx_member_brand_spread(
    visits: DataFrame, min_visits: int = 3, min_brands: int = 3, lg_config_k: int = LG_CONFIG_K
) -> DataFrame:
    """Members with ``tot >= min_visits`` and estimated distinct brands ``>= min_brands``."""
    return (
        visits.groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("tot"),
            approx_distinct("brand_code", lg_config_k).alias("brands_est"),
        )
        .where((F.col("tot") >= min_visits) & (F.col("brands_est") >= min_brands))
    )


def _partition_summary(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for pdf in batches:
            vc = pdf["clean_description"].value_counts(dropna=False)
            for text, n in vc.items():
                counts[None if pd.isna(text) else text] += int(n)
        top = counts.most_common(k)
        yield pd.DataFrame({"clean_description": [t for t, _ in top], "n": [n for _, n in top]})

    return summarize


def approx_top_merchants(earn: DataFrame, rules: DataFrame, top_n: int = 150, k: int = SUMMARY_SIZE) -> DataFrame:
    """Up to ``top_n`` cleaned texts ranked by estimated count (ties by text, null last)."""
    cleaned = earn.select(apply_rules("description", ordered_rules(rules)).alias("clean_description"))
    summaries = cleaned.mapInPandas(_partition_summary(k), "clean_description string, n long")
    est = summaries.groupBy("clean_description").agg(F.sum("n").alias("n_est"))
    order = [F.col("n_est").desc(), F.col("clean_description").asc_nulls_last()]
    top = est.orderBy(*order).limit(top_n)
    # At most top_n rows remain, so one ordered window is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "clean_description", "n_est")


def approx_nearest_users(
    query: DataFrame, candidates: DataFrame, nn: int = 50, bits: int | None = None, tables: int = 32
) -> DataFrame:
    """Opt-in approximate cosine neighbours: (user, other, similarity, pos), up to ``nn`` per user.

    In each of ``tables`` tables a user's centred ratings are summed under
    ``bits`` random signs per item; the signs of these sums name the bucket.
    Two users are compared if they share a bucket in some table, which similar
    ones do most often.  A bit more halves the pairs compared per table; unless
    given, ``bits`` grows with the number of candidates, so that an even spread
    leaves about ``nn`` of them per bucket.

    Similarity is the cosine over all items, unrated ones counting as zero;
    only positive ones are returned.  Users whose centred ratings are all zero
    have no defined cosine and get no neighbours.
    """

    if bits is None:
        bits = max(1, round(math.log2(max(candidates.select("user").distinct().count() / nn, 1))))

    def vectors(df: DataFrame, name: str) -> DataFrame:
        rated = df.groupBy("user").agg(
            F.map_from_entries(F.collect_list(F.struct("item", "centered"))).alias("rated"),
            F.sqrt(F.sum(F.col("centered") * F.col("centered"))).alias("norm"),
        )
        # A constant rater has a zero vector and no defined cosine: left out.
        return rated.where("norm >= 1e-6").select(
            F.col("user").alias(name), F.transform_values("rated", lambda _, v: v / F.col("norm")).alias("rated")
        )

    def sign(table: Column, bit: Column) -> Column:
        signed = F.transform(F.map_entries("rated"), lambda e: e["value"] * (F.pmod(F.xxhash64(e["key"], table, bit), F.lit(2)) * 2 - 1))
        return F.when(F.aggregate(signed, F.lit(0.0), lambda total, v: total + v) > 0, "1").otherwise("0")

    # Few bytes, but much to compute: every core gets its share of users.
    tasks = 4 * query.sparkSession.sparkContext.defaultParallelism

    def buckets(df: DataFrame, name: str) -> DataFrame:
        numbers = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
        key = lambda table: F.array_join(F.transform(numbers(bits), lambda bit: sign(table, bit)), "")
        keyed = materialize(vectors(df, name).repartition(tasks, name).select(name, "rated", F.transform(numbers(tables), key).alias("buckets")))
        return keyed.select(name, "rated", F.posexplode("buckets").alias("table", "bucket"))

    users, others = buckets(query, "user"), buckets(candidates, "other")
    key = ["table", "bucket"]

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*key).agg(F.ceil(F.count("*") / F.lit(BUCKET_USERS)).cast("int").alias(name))

    # Large buckets are dealt to several tasks, which compare each part with each; there are few of them.
    large = F.broadcast(parts(users, "user_parts").join(parts(others, "other_parts"), key).where("user_parts > 1 or other_parts > 1"))

    def dealt(df: DataFrame, name: str, opposite: str) -> DataFrame:
        count = lambda side: F.coalesce(f"{side}_parts", F.lit(1))
        return df.join(large, key, "left").select(
            *key, F.lit(name == "user").alias("is_query"), F.col(name).alias("user"),
            F.map_keys("rated").alias("items"), F.map_values("rated").alias("ratings"), F.map_values("rated").alias("centered"),
            F.pmod(F.xxhash64(name), count(name)).cast("int").alias(f"{name}_part"),
            F.explode(F.sequence(F.lit(0), count(opposite) - 1)).alias(f"{opposite}_part"),
        )

    def score(rows: pa.Table) -> pa.Table:
        of_query = rows.column("is_query")
        sides = tiles.Users.of(rows.filter(of_query)), tiles.Users.of(rows.filter(pc.invert(of_query)))
        found = tiles.similar_users(*sides, (tiles.WHOLE_COSINE,), nn, True)
        return pa.Table.from_batches(found, FOUND).select(["user", "other", "similarity"])

    pairs = dealt(users, "user", "other").unionByName(dealt(others, "other", "user"))
    # A bucket's nearest are enough, as a user's nearest of all are among them.
    scored = pairs.groupBy(*key, "user_part", "other_part").applyInArrow(score, "user int, other int, similarity double")
    scored = scored.repartition("user").dropDuplicates(["user", "other"]).withColumn("similarity", F.round("similarity", 9))
    nearest = Window.partitionBy("user").orderBy(F.col("similarity").desc(), F.col("other").asc())
    return scored.where("similarity > 0").withColumn("pos", F.row_number().over(nearest).cast("int")).where(F.col("pos") <= nn)


def _ship() -> None:
    import sys

    ship_by_value(sys.modules[__name__])
    ship_by_value(tiles)


_ship()
