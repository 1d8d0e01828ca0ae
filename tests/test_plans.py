"""Physical-plan properties that matter at scale."""

import contextlib
import io

from ruletag.operators import cohort as C
from ruletag.plans import inputs
from ruletag.sources.messages import scope_condition


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_partition_scope_reaches_the_scan(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scoped = inputs.messages(spark, data_dir).where(scope_condition("2024-04-15", "b1"))
    plan = formatted(scoped)
    assert "EqualTo(the_date,2024-04-15)" in plan


def test_report_reads_only_the_columns_it_needs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    plan = formatted(inputs.messages(spark, data_dir).groupBy("mobile_id").count())
    assert "ReadSchema: struct<mobile_id:string>" in plan


def test_cohort_lookback_is_one_semi_join(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    members = C.cohort_members(inputs.cohorts(spark, data_dir), "c1")
    plan = physical(C.lookback_rows(inputs.history(spark, data_dir), members))
    assert plan.count("LeftSemi") == 1 and "BroadcastHashJoin" in plan
