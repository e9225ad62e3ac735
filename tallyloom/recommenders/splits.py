"""Seeded, reproducible hold-out splits.

Randomness comes from ``md5`` of ``seed:user`` or ``seed:user:item`` (first
8 hex digits as an unsigned 32-bit number), so a split depends only on the
data and the seed — never on partitioning or on the engine.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numeric import seeded_hash
from tallyloom.operators.dense_ids import ordinals

_HASH_RANGE = 1 << 32


def user_holdout_split(
    matrix: DataFrame, seed: int = 5, train_share: float = 0.8, given: int = -1
) -> DataFrame:
    """Split users: a hashed ``train_share`` trains; the others hide or reveal ratings.

    ``given=-k`` hides each test user's first ``k`` ratings (by pair hash,
    ties by item) as ``unknown`` and reveals the rest as ``known``;
    ``given=k`` reveals the first ``k``.  Users with too few ratings to hold
    one out train.
    """
    if given == 0:
        raise ValueError("given must hide (negative) or reveal (positive) some ratings")
    need = abs(given) + 1
    per_user = Window.partitionBy("user")
    order = Window.partitionBy("user").orderBy(seeded_hash(seed, "user", "item"), "item")
    trains = (seeded_hash(seed, "user") < F.lit(float(train_share) * _HASH_RANGE)) | (
        F.count(F.lit(1)).over(per_user) < need
    )
    rank = F.row_number().over(order)
    hidden = rank <= -given if given < 0 else rank > given
    split = F.when(trains, "train").when(hidden, "unknown").otherwise("known")
    return matrix.select("user", "item", "rating", split.alias("split"))


def holdout_size(n_users: int, user_fraction: float = 0.2, per_user: int = 5) -> int:
    """``round_half_up(user_fraction * n_users) * per_user``, in exact arithmetic."""
    q = Fraction(str(user_fraction)) * n_users
    return int((q + Fraction(1, 2)) // 1) * per_user


def row_holdout_split(
    matrix: DataFrame, seed: int = 1, user_fraction: float = 0.2, per_user: int = 5
) -> DataFrame:
    """Exactly ``holdout_size`` rows, first by pair hash (ties by user, item), are ``test``."""
    counts = matrix.agg(F.count_distinct("user").alias("u"), F.count(F.lit(1)).alias("n")).first()
    size = holdout_size(counts["u"], user_fraction, per_user)
    if size >= counts["n"]:
        raise ValueError(f"hold-out of {size} rows leaves no training row out of {counts['n']}")
    keyed = matrix.select("user", "item", "rating", seeded_hash(seed, "user", "item").alias("_h"))
    numbered = ordinals(keyed, ["_h", "user", "item"], "_ord")
    split = F.when(F.col("_ord") <= size, "test").otherwise("train")
    return numbered.select("user", "item", "rating", split.alias("split"))


def fold_column(seed: int, folds: int):
    """Fold number in ``[0, folds)`` from a seeded hash of the pair."""
    return F.pmod(seeded_hash(seed, "user", "item"), F.lit(folds)).cast("int")


# Reference SQL (DuckDB dialect) over a ``rating_matrix`` view of (user, item, rating).
def hash_sql(expr: str) -> str:
    return f"CAST('0x' || substr(md5({expr}), 1, 8) AS UBIGINT)"


_USER_TEXT = 'CAST("user" AS VARCHAR)'
_PAIR_TEXT = _USER_TEXT + " || ':' || CAST(item AS VARCHAR)"

USER_HOLDOUT_SPLIT_SQL = f"""
SELECT "user", item, rating,
  CASE WHEN {hash_sql("'5:' || " + _USER_TEXT)} < 0.8 * 4294967296
         OR count(*) OVER (PARTITION BY "user") < 2 THEN 'train'
       WHEN row_number() OVER (PARTITION BY "user" ORDER BY {hash_sql("'5:' || " + _PAIR_TEXT)}, item) = 1
         THEN 'unknown'
       ELSE 'known' END AS split
FROM rating_matrix
"""

ROW_HOLDOUT_SPLIT_SQL = f"""
WITH sized AS (SELECT CAST(floor(count(DISTINCT "user") / 5.0 + 0.5) AS BIGINT) * 5 AS size FROM rating_matrix)
SELECT "user", item, rating,
  CASE WHEN row_number() OVER (ORDER BY {hash_sql("'1:' || " + _PAIR_TEXT)}, "user", item)
       <= (SELECT size FROM sized) THEN 'test' ELSE 'train' END AS split
FROM rating_matrix
"""


def _composed(select: str) -> str:
    from tallyloom.recommenders.matrix import with_matrix_sql

    return with_matrix_sql("", select)


USER_HOLDOUT_SPLIT_FULL_SQL = _composed("SELECT * FROM user_holdout_split")
ROW_HOLDOUT_SPLIT_FULL_SQL = _composed("SELECT * FROM row_holdout_split")
