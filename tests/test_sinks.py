"""Partition-replacing writes and the jobs built on them."""

import uuid

import pytest
from pyspark.sql import functions as F

from ruletag.plans import cohorts
from ruletag.schemas import MESSAGE_SCHEMA, RESULT_SCHEMA, RULE_SCHEMA
from ruletag.sinks.tables import (
    append_partitions,
    create_result_table,
    drop_batch_partitions,
    overwrite_partitions,
    replace_scope,
    table_partitions,
)
from ruletag.sources.tables import read_history
from tests.test_classify import EDGE_RULES


@pytest.fixture
def table(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    create_result_table(spark, name, str(tmp_path / name))
    return name


def result_rows(spark, rows):
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def read(spark, table):
    return sorted((tuple(r) for r in read_history(spark, table).collect()), key=repr)


def test_overwrite_replaces_only_present_partitions(spark, table):
    append_partitions(result_rows(spark, [("a", "t1", "0", "x", "2024-01-01", "b1"), ("b", "t1", "0", "x", "2024-01-02", "b1")]), table)
    rows, parts = overwrite_partitions(result_rows(spark, [("c", "t2", "1", "y", "2024-01-01", "b1")]), table)
    assert rows == 1 and parts == {("2024-01-01", "b1")}
    assert read(spark, table) == [("b", "t1", "0", "x", "2024-01-02", "b1"), ("c", "t2", "1", "y", "2024-01-01", "b1")]


def test_scope_without_new_rows_is_emptied_and_batch_007_stays_text(spark, table):
    append_partitions(result_rows(spark, [("a", "t1", "0", "x", "2024-01-01", "007"), ("b", "t1", "0", "x", "2024-01-01", "b2")]), table)
    empty = result_rows(spark, [])
    replace_scope(empty, table, F.col("file_no") == "b2")
    assert read(spark, table) == [("a", "t1", "0", "x", "2024-01-01", "007")]
    assert table_partitions(spark, table) == [("2024-01-01", "007")]


def test_drop_batch_drops_every_date(spark, table):
    rows = [("a", "t1", "0", "x", f"2024-01-0{d}", f) for d in (1, 2, 3) for f in ("b1", "b2")]
    append_partitions(result_rows(spark, rows), table)
    assert drop_batch_partitions(spark, table, "b1") == 3
    assert {r[5] for r in read(spark, table)} == {"b2"} and len(read(spark, table)) == 3
    assert drop_batch_partitions(spark, table, "missing") == 0


def _sources(spark, tmp_path, msgs):
    src = str(tmp_path / "src.parquet")
    rules = str(tmp_path / "rules.parquet")
    spark.createDataFrame(msgs, MESSAGE_SCHEMA).write.parquet(src)
    spark.createDataFrame(EDGE_RULES, RULE_SCHEMA).write.parquet(rules)
    return src, rules


def _msg(key, text, day, batch, et="2024-01-05 10:00:00"):
    return (key, "id1", et, None, None, text, None, None, None, day, batch)


def test_deliveries_read_only_the_months_they_need(spark, table):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    rows = [("a", "t1", "0", "x", f"2024-{m:02}-05", "b1") for m in range(1, 13)]
    append_partitions(result_rows(spark, rows), table)
    cohort = spark.createDataFrame([("a", "2024-10-05", "c1")], "mobile_id string, back_date string, pt string")
    for window, months in (("months", range(3, 11)), ("exact", range(3, 10))):
        found = cohorts.cohort_delivery(read_history(spark, table), cohort, "c1", window)
        assert sorted(r.the_date for r in found.collect()) == [f"2024-{m:02}-05" for m in months]
        filters = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("PushedFilters")[0]
        assert "2024-02" in filters and "2024-1" in filters


def test_empty_cohort_never_clears_a_delivery(spark, table):
    append_partitions(result_rows(spark, [("a", "t1", "0", "x", "2024-01-01", "c9")]), table)
    history = result_rows(spark, [("a", "t1", "0", "x", "2024-01-01", "b1")])
    cohort = spark.createDataFrame([("a", "2024-01-10", "c1")], "mobile_id string, back_date string, pt string")
    report = cohorts.deliver(spark, history, cohort, table, "c9")
    assert report.get("skipped") and read(spark, table) == [("a", "t1", "0", "x", "2024-01-01", "c9")]
    report = cohorts.deliver(spark, history, cohort, table, "c1")
    assert report["rows"] == 1
    assert read(spark, table) == [("a", "t1", "0", "x", "2024-01-01", "c1"), ("a", "t1", "0", "x", "2024-01-01", "c9")]
