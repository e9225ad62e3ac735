"""The sparse rating matrix as triplets: cells, shape and per-user centring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """One cell per ``(user, item)``; repeated cells sum.  Absent cells are unknown."""
    return ratings.groupBy("user", "item").agg(F.sum("rating").cast("double").alias("rating"))


def matrix_summary(matrix: DataFrame) -> DataFrame:
    """Users, items, stored cells, density (null when empty) and mean rating."""
    s = matrix.agg(
        F.count_distinct("user").alias("n_users"),
        F.count_distinct("item").alias("n_items"),
        F.count(F.lit(1)).alias("n_cells"),
        F.avg("rating").alias("mean_rating"),
    )
    density = F.try_divide(
        F.col("n_cells").cast("double"), (F.col("n_users") * F.col("n_items")).cast("double")
    )
    return s.select("n_users", "n_items", "n_cells", density.alias("density"), "mean_rating")


def center(ratings: DataFrame, user_col: str = "user") -> DataFrame:
    """Add ``user_mean`` (over the user's rated items only) and ``centered``."""
    mean = F.avg("rating").over(Window.partitionBy(user_col))
    return ratings.withColumn("user_mean", mean).withColumn(
        "centered", F.col("rating") - F.col("user_mean")
    )


def center_ratings(matrix: DataFrame) -> DataFrame:
    return center(matrix).select("user", "item", "rating", "user_mean", "centered")


def user_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user").agg(F.avg("rating").alias("user_mean"))


# Reference SQL (DuckDB dialect) over the raw extracts, building on the
# brand-ratings SQL.  ``with_matrix_sql`` prefixes the CTEs that define the
# rating matrix and the two hold-out splits.
def with_matrix_sql(ctes: str, select: str) -> str:
    from tallyloom.plans.brands import PARTNER_CTE
    from tallyloom.recommenders.splits import ROW_HOLDOUT_SPLIT_SQL, USER_HOLDOUT_SPLIT_SQL

    base = f"""{PARTNER_CTE.strip()},
rating_matrix AS (SELECT "user", item, CAST(sum(rating) AS DOUBLE) AS rating FROM brand_ratings GROUP BY 1, 2),
user_holdout_split AS ({USER_HOLDOUT_SPLIT_SQL}),
row_holdout_split AS ({ROW_HOLDOUT_SPLIT_SQL})"""
    extra = f",\n{ctes.strip()}" if ctes.strip() else ""
    return f"WITH {base}{extra}\nSELECT * FROM ({select})"


RATING_MATRIX_SQL = with_matrix_sql("", "SELECT * FROM rating_matrix")
RATING_MATRIX_SUMMARY_SQL = with_matrix_sql(
    "",
    """SELECT count(DISTINCT "user") AS n_users, count(DISTINCT item) AS n_items, count(*) AS n_cells,
       count(*) / nullif(count(DISTINCT "user") * count(DISTINCT item), 0) AS density, avg(rating) AS mean_rating
FROM rating_matrix""",
)
CENTER_RATINGS_SQL = with_matrix_sql(
    "",
    """SELECT "user", item, rating, avg(rating) OVER (PARTITION BY "user") AS user_mean,
       rating - avg(rating) OVER (PARTITION BY "user") AS centered FROM rating_matrix""",
)
