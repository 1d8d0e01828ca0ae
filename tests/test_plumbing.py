"""Small helpers: stream paths, scratch folders, rule-set caching."""

from ruletag.operators.rules import compile_rules
from ruletag.plans.workspace import Workspace, checkpoint_root
from ruletag.schemas import RULE_SCHEMA
from ruletag.streaming.jobs import stream_path
from tests.test_classify import EDGE_RULES


def test_stream_path_globs_the_last_component():
    assert stream_path("/data/sf/inbox_messages.parquet") == "/data/sf/{inbox_messages.parquet}"
    assert stream_path("s3a://bucket/tables/inbox/") == "s3a://bucket/tables/{inbox}"


def test_workspace_lives_under_the_session_folder(spark):
    root = checkpoint_root(spark)
    a, b = Workspace(spark), Workspace(spark)
    assert a.root.startswith(root) and a.root != b.root
    name, location = a.table("result")
    assert location.startswith(a.root) and a.run_id in name


def test_same_rule_table_is_validated_once(spark):
    table = spark.createDataFrame(EDGE_RULES, RULE_SCHEMA)
    first = compile_rules(spark, table)
    assert compile_rules(spark, spark.createDataFrame(EDGE_RULES, RULE_SCHEMA)) is first
    changed = [EDGE_RULES[0][:7] + ("other",) + EDGE_RULES[0][8:]] + EDGE_RULES[1:]
    assert compile_rules(spark, spark.createDataFrame(changed, RULE_SCHEMA)) is not first
