"""Jobs that write a result table return the rows it then holds."""

import pytest

from ruletag.plans import inputs, maintenance
from ruletag.schemas import RESULT_COLUMNS
from ruletag.sinks import tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def hits(spark, folder):
    """All result rows, from the classification that other tests hold against a row-at-a-time model."""
    return [tuple(r) for r in inputs.classified(spark, folder, hits_only=True).select(*RESULT_COLUMNS).collect()]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_keeps_partitions_without_new_rows(spark, folder, hits):
    new = [r for r in hits if r[4] is not None and any(f"2024-03-0{i}" in r[4] for i in range(1, 8))]
    replaced = {r[4:] for r in new}
    old = [r for r in rows(inputs.history(spark, folder)) if r[4:] not in replaced]
    assert_same_rows(rows(maintenance.master_refresh(spark, folder)), old + new)


def test_label_codes(spark, folder):
    from ruletag.plans.rule_reports import label_code_lookup

    codes = {r.label: r.code for r in inputs.label_codes(spark, folder).collect()}
    found = label_code_lookup(spark, folder).collect()
    assert found
    for r in found:
        assert r.codes == [codes.get(x) for x in r.labels] and r.unmapped == r.codes.count(None)


def test_small_partitions_are_shared_out(spark, tmp_path):
    """Many partitions of few rows are written by several tasks, not one after the other."""
    want = [(f"{i * 7919:x}", "t1", "0", f"label {i}", f"2024-01-{i % 28 + 1:02d}", f"b{i % 3}") for i in range(3000)]
    tables.create_result_table(spark, "shared_out", str(tmp_path / "shared_out"))
    tables.append_partitions(spark.createDataFrame(want, ", ".join(f"{c} string" for c in RESULT_COLUMNS)), "shared_out")
    assert len({file.name.split("-")[1] for file in tmp_path.rglob("part-*")}) > 1
    assert_same_rows(rows(spark.table("shared_out").select(*RESULT_COLUMNS)), want)
