"""tallyloom: loyalty-programme analytics and recommendation on Apache Spark.

The package turns raw loyalty extracts (points ledger, balances, enrolment,
attributes, monthly activity, partner locations and merchant text rules) into
member cohorts, visit-share ratings and recommender evaluations.  Every
operator takes and returns Spark DataFrames and keeps its work on the cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "recommenders", "streaming"]
