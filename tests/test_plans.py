"""Physical-plan checks: pushdown, no Python in the rating path, no cartesian products."""

import os
import re

from tallyloom import tasks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_brand_path_prunes_and_pushes_down(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(tasks.partner_visits(spark, folder))
    assert "PushedFilters: [IsNotNull(points), IsNotNull(point_type_id), GreaterThan(points,0), EqualTo(point_type_id,1282)" in plan or (
        "GreaterThan(points,0)" in plan and "EqualTo(point_type_id,1282)" in plan
    )
    assert "ReadSchema: struct<member_id:string,points:bigint,source_id:bigint,point_type_id:int,point_ts:timestamp_ntz>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_merchant_path_has_no_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(tasks.label_merchants(spark, folder))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_wide_view_has_no_cartesian_product(spark, data_dir):
    plan = _plan(tasks.member_wide_view(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rule_chain_is_evaluated_once(spark, data_dir):
    from tallyloom.plans.merchants import normalize_merchants
    from tallyloom.sources.extracts import Extracts

    x = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    n_rules = x.rules.count()
    df = normalize_merchants(x.ledger, x.rules)
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    # Once per distinct description, in the aggregate's result expression.
    assert plan.count("regexp_replace(") == n_rules
    assert "PushedFilters: [IsNotNull(description)]" in plan


def test_visits_are_spread_before_members_are_counted(spark, data_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = _plan(tasks.eligible_members(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        for key in settings:
            spark.conf.unset(key)
    # From the result down: by member, by member and brand, by all columns of a visit, then the cohort join.
    keys = [re.sub(r"#\d+L?", "", found) for found in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]
    assert keys[:3] == ["member_id", "member_id, brand_code", "member_id, points, source_id, brand_code, point_ts"]
