"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ruletag.plans.workspace import checkpoint_root

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_AT_ONCE = "spark.sql.parquet.columnarReaderBatchSize"


def saved(df: DataFrame, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: a lost executor costs only the tasks that ran on it.
    The shuffle files behind ``df`` are freed as soon as it is written, so a
    job of several steps needs the disk of its largest step.

    ``rows_at_once``: how many rows of Parquet files a task reads together while
    ``df`` is computed.  Spark's own number takes much memory if rows hold long arrays.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    settings = {FREE_SHUFFLES: "true"} | ({ROWS_AT_ONCE: str(rows_at_once)} if rows_at_once else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
