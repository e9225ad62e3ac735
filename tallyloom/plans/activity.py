"""Members' activity over time: their history, and a forecast of the latest month.

The forecast for a month uses what was known before it began: activity flags of
earlier months and postings recorded before its first day.  Those facts are
sums over the member's own earlier months, so one window pass makes the same
features for every month, and the model learns from earlier months just as it
is then applied to the latest one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.plans.cohort import flag_sql
from tallyloom.plans.reports import month_number

# Months looked back on, and months that the model learns from.
SPANS = (1, 3, 6, 12)
LEARNT_MONTHS = 12


def _number(yyyymm: str) -> Column:
    return month_number(F.floor(F.col(yyyymm) / 100), F.col(yyyymm) % 100)


def member_activity_history(activity: DataFrame) -> DataFrame:
    """Per member the active months and the longest unbroken run of them.

    ``activity`` has a boolean ``has_activity``; only true counts.  Months of a
    run keep the same distance to their rank among the member's active months.
    """
    months = activity.groupBy("member_id", "activity_month").agg(F.coalesce(F.bool_or("has_activity"), F.lit(False)).alias("active"))
    rank = F.row_number().over(Window.partitionBy("member_id", "active").orderBy("activity_month"))
    runs = (
        months.withColumn("run", F.when(F.col("active"), _number("activity_month") - rank))
        .groupBy("member_id", "run")
        .agg(F.collect_list(F.when(F.col("active"), F.col("activity_month"))).alias("months"))
    )
    longest = F.max(F.struct(F.size("months").alias("n"), (-F.array_min("months")).alias("start")))
    return (
        runs.groupBy("member_id")
        .agg(F.array_sort(F.flatten(F.collect_list("months"))).alias("active_months"), longest.alias("longest"))
        .select("member_id", "active_months", F.size("active_months").alias("n_active"),
                F.col("longest.n").alias("longest_streak"), (-F.col("longest.start")).cast("int").alias("streak_start"))
    )


def monthly_features(activity: DataFrame, ledger: DataFrame) -> DataFrame:
    """(member_id, month, actual, features...) for every row of the activity table, copies once.

    ``month`` counts months; features sum up the member's earlier months only.
    """
    flags = activity.dropDuplicates(["member_id", "activity_month"]).select(
        "member_id", _number("activity_month").alias("month"), F.col("has_activity").alias("actual"), F.lit(True).alias("asked")
    )
    postings = (
        ledger.where(F.col("member_id").isNotNull())
        .groupBy("member_id", month_number(F.year("posted_ts"), F.month("posted_ts")).alias("month"))
        .agg(F.count("*").alias("postings"))
    )
    months = flags.join(postings, ["member_id", "month"], "full_outer")
    own = Window.partitionBy("member_id").orderBy("month")
    features = {}
    for span in SPANS:
        past = own.rangeBetween(-span, -1)
        features[f"active_{span}"] = F.coalesce(F.count_if(F.col("actual")).over(past), F.lit(0))
        features[f"inactive_{span}"] = F.coalesce(F.count_if(~F.col("actual")).over(past), F.lit(0))
        features[f"postings_{span}"] = F.log1p(F.coalesce(F.sum("postings").over(past), F.lit(0)))
    earlier = own.rangeBetween(Window.unboundedPreceding, -1)
    known, active = F.count("actual").over(earlier), F.count_if(F.col("actual")).over(earlier)
    # The member's own share of active months, pulled towards one half while few are known.
    features["share"] = (active + 1) / (known + 2)
    features["known"] = F.log1p(known)
    return months.select("member_id", "month", "actual", "asked", *[c.cast("double").alias(name) for name, c in features.items()]).where("asked").drop("asked")


def activity_forecast(activity: DataFrame, ledger: DataFrame) -> DataFrame:
    """(member_id, probability, actual): the chance that each member is active in the latest month.

    Without known flags in earlier months every chance is one half.
    """
    rows = monthly_features(activity, ledger)
    # The month alone comes from the latest rows; their flags are not looked at.
    latest = activity.agg(F.max(_number("activity_month"))).first()[0]
    names = [c for c in rows.columns if c not in ("member_id", "month", "actual")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    known = rows.where((F.col("month") < latest) & (F.col("month") >= latest - LEARNT_MONTHS) & F.col("actual").isNotNull())
    asked = rows.where(F.col("month") == latest)
    if known.isEmpty():
        return asked.select("member_id", F.lit(0.5).alias("probability"), "actual")
    model = LogisticRegression(labelCol="label", regParam=0.001, maxIter=50).fit(
        known.select("features", F.col("actual").cast("double").alias("label")))
    # A model of only one kind of example knows a single class.
    chance = vector_to_array("probability")[1] if model.numClasses == 2 else F.lit(0.0)
    return model.transform(asked).select("member_id", chance.alias("probability"), "actual")


def forecast_error(forecast: DataFrame, activity: DataFrame) -> DataFrame:
    """Mean squared error of the forecast, and of giving everyone the share of earlier active months."""
    latest = activity.agg(F.max("activity_month")).first()[0]
    earlier = activity.where(F.col("activity_month") < latest).dropDuplicates(["member_id", "activity_month"])
    share = earlier.agg(F.avg(F.col("has_activity").cast("double"))).first()[0]
    truth = F.col("actual").cast("double")
    return forecast.where("actual is not null").agg(
        F.count("*").alias("members"), F.avg(F.pow(F.col("probability") - truth, 2)).alias("error"),
        F.avg(F.pow(F.lit(share).cast("double") - truth, 2)).alias("share_error"),
    )


# Reference SQL (DuckDB dialect) over the raw extracts.
MEMBER_ACTIVITY_HISTORY_SQL = f"""
WITH months AS (
  SELECT DISTINCT member_id, activity_month AS m, activity_month // 100 * 12 + activity_month % 100 AS number
  FROM quality_activity WHERE {flag_sql('has_activity')}
),
runs AS (
  SELECT member_id, count(*) AS n, min(m) AS start
  FROM (SELECT *, number - row_number() OVER (PARTITION BY member_id ORDER BY number) AS run FROM months) GROUP BY member_id, run
)
SELECT a.member_id, coalesce((SELECT list(m ORDER BY m) FROM months b WHERE b.member_id = a.member_id), []) AS active_months,
       CAST((SELECT count(*) FROM months b WHERE b.member_id = a.member_id) AS INTEGER) AS n_active,
       CAST(coalesce((SELECT max(n) FROM runs r WHERE r.member_id = a.member_id), 0) AS INTEGER) AS longest_streak,
       (SELECT start FROM runs r WHERE r.member_id = a.member_id ORDER BY n DESC, start LIMIT 1) AS streak_start
FROM (SELECT DISTINCT member_id FROM quality_activity) a"""
