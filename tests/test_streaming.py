"""Streaming jobs: same result as the batch job, and restarts neither lose nor repeat rows."""

import datetime as dt

import pytest

from ruletag.plans import inputs
from ruletag.schemas import MESSAGE_SCHEMA, RESULT_COLUMNS, RULE_SCHEMA
from ruletag.sinks.tables import append_micro_batch
from ruletag.sources.tables import read_history, table_path
from ruletag.streaming import jobs
from ruletag.streaming.jobs import (
    classify_stream_to,
    dedup_stream_to,
    late_split_stream_to,
    streamed_window_counts,
)
from tests.test_classify import EDGE_RULES


def test_stream_matches_batch_and_survives_restart(spark, data_root, tmp_path, monkeypatch):
    data_dir = f"{data_root}/odd"
    folder = tmp_path / "in"
    msgs = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, inputs.MESSAGES))
    first, second = msgs.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(str(folder / "part1"))
    ckpt, where = str(tmp_path / "ckpt"), str(tmp_path / "streamed")
    rules = table_path(data_dir, inputs.RULES)
    classify_stream_to(spark, str(folder) + "/*", rules, "streamed", ckpt, where)
    second.write.parquet(str(folder / "part2"))

    def fail_after_writing(batch, table, batch_id):
        append_micro_batch(batch, table, batch_id)
        raise RuntimeError("lost after the write")

    # The second batch is written, but the stream stops before it notes that.
    monkeypatch.setattr(jobs, "append_micro_batch", fail_after_writing)
    with pytest.raises(Exception, match="lost after the write"):
        classify_stream_to(spark, str(folder) + "/*", rules, "streamed", ckpt)
    monkeypatch.undo()
    for _ in range(2):
        classify_stream_to(spark, str(folder) + "/*", rules, "streamed", ckpt)
    got = sorted(map(tuple, read_history(spark, "streamed").collect()), key=repr)
    want = inputs.classified(spark, data_dir, hits_only=True).select(*RESULT_COLUMNS)
    assert got == sorted(map(tuple, want.collect()), key=repr)


def test_stream_dedup_passes_each_key_once(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    dedup_stream_to(spark, table_path(data_dir, inputs.MESSAGES), out, ckpt)
    dedup_stream_to(spark, table_path(data_dir, inputs.MESSAGES), out, ckpt)
    rows = spark.read.schema(MESSAGE_SCHEMA).parquet(out)
    keys = [r[0] for r in rows.select("row_key").collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {r[0] for r in inputs.messages(spark, data_dir).select("row_key").distinct().collect()}


def test_late_rows_are_kept_out_of_the_counts(spark, tmp_path):
    def message(key, time, day):
        return (key, "id1", time, None, None, "top of the", None, None, None, day, "b1")

    # New York's clocks skip this hour; the messages' own clock doesn't.
    rows = [message("on time", "2024-03-10 02:30:00", "2024-03-17"), message("late", "2024-03-10 02:30:00", "2024-03-18")]
    source, rules, out, ckpt = (str(tmp_path / n) for n in ("in", "rules", "out", "ckpt"))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(source)
    spark.createDataFrame(EDGE_RULES, RULE_SCHEMA).write.parquet(rules)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for _ in range(2):
            late_split_stream_to(spark, source, rules, out, ckpt)
        late = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/quarantine").collect()
        counts = streamed_window_counts(spark, f"{out}/counts").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.row_key for r in late] == ["late"]
    assert [tuple(r) for r in counts] == [(dt.datetime(2024, 3, 10, 2), "phrase", 1)]
