"""Label conflicts among near duplicates, and erasure of recipients, recomputed by brute force."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from ruletag.plans import erasure
from ruletag.sources.messages import read_messages
from ruletag.sources.tables import read_history
from tests.compare import assert_same_rows


def pandas_table(folder, name):
    table = pd.read_parquet(f"{folder}/{name}.parquet").astype(object)
    return table.where(table.notna(), None)


def clean(mobile_id):
    return (mobile_id or "").strip().lower()


@pytest.fixture(scope="module")
def few_rows(spark, sf0001, tmp_path_factory):
    """A folder of the four tables with messages and history of few partitions."""
    folder = str(tmp_path_factory.mktemp("few"))
    for name in ("inbox_messages", "tagged_history", "cohort_ids", "review_verdicts"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if "the_date" in table.columns:
            day = F.when(F.col("the_date") != "", F.concat(F.substring("the_date", 1, 7), F.lit("-01"))).otherwise(F.col("the_date"))
            table = table.withColumn("the_date", day).withColumn("file_no", F.substring("file_no", 1, 2))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_erasure(spark, few_rows):
    tables = {name: pandas_table(few_rows, name) for name in erasure.READERS}
    requested = {clean(r.mobile_id) for r in tables["cohort_ids"].itertuples() if r.pt.startswith("c1")} - {""}
    quoted = {r.row_key for r in tables["inbox_messages"].itertuples() if clean(r.mobile_id) in requested}
    erased, kept = Counter(), Counter()
    for name, table in tables.items():
        for r in table.itertuples():
            part = (name, getattr(r, "the_date", None), getattr(r, "file_no", None))
            gone = r.row_key in quoted if name == "review_verdicts" else clean(r.mobile_id) in requested
            (erased if gone else kept)[part] += 1
    want = [(*part, n, kept[part]) for part, n in erased.items()]
    assert {w[0] for w in want} == set(tables)

    loaded = erasure.loaded_tables(spark, few_rows)
    ids = spark.createDataFrame([(f" {i.upper()} ",) for i in requested] + [(None,), (" ",)], "mobile_id string")
    assert_same_rows(erasure.erase(spark, loaded, ids).collect(), want)
    for name, read in erasure.READERS.items():
        left = read(spark, loaded[name])
        assert left.count() == sum(n for part, n in kept.items() if part[0] == name)
        if "mobile_id" in left.columns:
            assert not {clean(r.mobile_id) for r in left.select("mobile_id").collect()} & requested
    left = read_messages(spark, loaded["inbox_messages"]).groupBy("the_date", "file_no").count().collect()
    assert_same_rows(left, [(*part[1:], n) for part, n in kept.items() if part[0] == "inbox_messages"])
    assert read_history(spark, loaded["tagged_history"]).count() > 0
    assert erasure.erase(spark, loaded, ids).isEmpty()
