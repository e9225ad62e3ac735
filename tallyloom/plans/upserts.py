"""Incremental maintenance of the brand ratings table and the merchant text map.

A merge recomputes only members with new visits, over all their visits, and
rewrites only the buckets of the ratings table that hold them.  Repeating a
merge changes nothing, and a merge that is stopped leaves the table as it was.

The merchant map only grows: descriptions never seen before are cleaned and
appended; existing entries are never rewritten.  What a stopped write left out is
cleaned by the next job.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.bucketed import read_buckets, replace_rows, write_buckets
from tallyloom.plans import brands
from tallyloom.plans.merchants import normalize_merchants
from tallyloom.runtime import materialize, read_if_there
from tallyloom.sources.loaders import ordered_rules

RATING_KEY = ["member_id", "brand_code"]
RATINGS = "member_id string, brand_code string, rating double"
MERCHANT_MAP = "description string, clean_description string"


def _ratings(visits: DataFrame) -> DataFrame:
    return brands.brand_shares(brands.member_brand_counts(visits), brands.eligible_members(visits))


def _visits(ledger: DataFrame, active: DataFrame, first_locations: DataFrame) -> DataFrame:
    return brands.partner_visits(brands.partner_transactions(ledger, active, first_locations))


def write_ratings_table(ratings: DataFrame, table_dir: str) -> None:
    """Write ``(member_id, brand_code, rating)`` bucketed by member, replacing the table."""
    write_buckets(ratings.select(*RATING_KEY, F.col("rating").cast("double")), table_dir, "member_id")


def read_ratings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_buckets(spark, table_dir, RATINGS)


def merge_ratings(
    spark: SparkSession,
    table_dir: str,
    ledger_all: DataFrame,
    new_postings: DataFrame,
    active: DataFrame,
    first_locations: DataFrame,
) -> DataFrame:
    """Merge later postings into the ratings table; returns the inserted/updated/deleted counts."""
    affected = materialize(_visits(new_postings, active, first_locations).select("member_id").distinct())
    new = materialize(
        _ratings(_visits(ledger_all.join(affected, "member_id", "left_semi"), active, first_locations))
        .select(*RATING_KEY, F.col("rating").cast("double"))
    )
    old = read_ratings_table(spark, table_dir).join(affected, "member_id", "left_semi")
    diff = old.alias("o").join(new.alias("n"), RATING_KEY, "full_outer")
    report = materialize(diff.agg(
        F.count_if(F.col("o.rating").isNull()).alias("inserted"),
        F.count_if(F.col("o.rating") != F.col("n.rating")).alias("updated"),
        F.count_if(F.col("n.rating").isNull()).alias("deleted"),
    ))
    replace_rows(spark, table_dir, RATINGS, "member_id", affected, new)
    return report


def brand_ratings_upsert(
    spark: SparkSession,
    ledger: DataFrame,
    active: DataFrame,
    first_locations: DataFrame,
    cutoff: str,
    table_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Build the table from postings before ``cutoff``, then merge the later ones.

    Returns ``(table, report)``.
    """
    before = ledger.where(F.col("posted_ts") < F.lit(cutoff).cast("timestamp_ntz"))
    after = ledger.where(F.col("posted_ts") >= F.lit(cutoff).cast("timestamp_ntz"))
    write_ratings_table(_ratings(_visits(before, active, first_locations)), table_dir)
    report = merge_ratings(spark, table_dir, ledger, after, active, first_locations)
    return read_ratings_table(spark, table_dir), report


def read_merchant_map(spark: SparkSession, map_dir: str) -> DataFrame:
    """(description, clean_description), one row per description; empty before the first write ends."""
    # Two jobs may have added the same description at once.
    return read_if_there(spark, map_dir, MERCHANT_MAP).dropDuplicates(["description"])


def extend_merchant_map(spark: SparkSession, map_dir: str, descriptions: DataFrame, rules: DataFrame) -> int:
    """Clean and append only descriptions not yet in the map; returns how many were added."""
    known = read_if_there(spark, map_dir, MERCHANT_MAP).select("description")
    unseen = descriptions.select("description").where(F.col("description").isNotNull()).distinct()
    added = materialize(normalize_merchants(unseen.join(known, "description", "left_anti"), rules))
    n = added.count()
    if n:
        added.write.mode("append").parquet(map_dir)
    return n


def kept_merchant_map(spark: SparkSession, descriptions: DataFrame, rules: DataFrame, maps_dir: str) -> DataFrame:
    """Canonical text of all ``descriptions``, from the map kept for these rules under ``maps_dir``.

    Only descriptions that the map lacks are cleaned, and added to it.  Other
    rules have a map of their own.
    """
    chain = md5(repr(ordered_rules(rules)).encode()).hexdigest()[:16]
    map_dir = f"{maps_dir.rstrip('/')}/rules-{chain}"
    extend_merchant_map(spark, map_dir, descriptions, rules)
    return read_merchant_map(spark, map_dir).join(descriptions.select("description").distinct(), "description", "left_semi")


def merchant_map_upsert(
    spark: SparkSession, ledger: DataFrame, rules: DataFrame, cutoff: str, map_dir: str
) -> tuple[DataFrame, int]:
    """Map with the postings before ``cutoff``, then extended with later descriptions; returns (map, added)."""
    ts = F.lit(cutoff).cast("timestamp_ntz")
    extend_merchant_map(spark, map_dir, ledger.where(F.col("posted_ts") < ts), rules)
    added = extend_merchant_map(spark, map_dir, ledger.where(F.col("posted_ts") >= ts), rules)
    return read_merchant_map(spark, map_dir), added
