"""Table upkeep: batch scans, archiving audit tables, dropping and merging partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ruletag.plans import inputs
from ruletag.plans.classification import refresh_result_table, run_audit
from ruletag.plans.workspace import Workspace
from ruletag.sinks.tables import append_partitions, archive_table, create_result_table
from ruletag.sinks.tables import drop_batch_partitions as drop_partitions_of_batch
from ruletag.sources.messages import scan_file_no as scan_file_no_rows
from ruletag.sources.tables import read_history, table_path

EXAMPLE_BATCH = "b1"


def scan_file_no(spark: SparkSession, data_dir: str, file_no: str = EXAMPLE_BATCH) -> DataFrame:
    """One exact batch across dates, skipping rows whose date is NULL or empty."""
    return scan_file_no_rows(inputs.messages(spark, data_dir), file_no)


def drop_batch(spark: SparkSession, table: str, file_no: str) -> DataFrame:
    """Drop every partition of batch ``file_no`` from a result table and return the table."""
    drop_partitions_of_batch(spark, table, file_no)
    return read_history(spark, table)


def archive_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an audit, then move that audit table out of the way under an archive name.

    Returns the archived table's rows, which the rename leaves untouched.
    """
    ws = Workspace(spark)
    audit, location = ws.table("audit")
    run_audit(
        spark,
        table_path(data_dir, inputs.MESSAGES),
        audit,
        table_path(data_dir, inputs.RULES),
        location,
    )
    archived = f"{audit}_archived"
    archive_table(spark, audit, archived)
    return spark.table(archived)


def history_table(spark: SparkSession, data_dir: str) -> str:
    """The labelled history as a new partitioned result table."""
    table, location = Workspace(spark).table("result")
    create_result_table(spark, table, location)
    append_partitions(inputs.history(spark, data_dir), table)
    return table


def drop_batch_partitions(spark: SparkSession, data_dir: str, file_no: str = EXAMPLE_BATCH) -> DataFrame:
    """The labelled history as a result table, after one batch is dropped from it."""
    return drop_batch(spark, history_table(spark, data_dir), file_no)


def master_refresh(spark: SparkSession, data_dir: str, start: str = "2024-03-01", end: str = "2024-03-08") -> DataFrame:
    """The labelled history as a result table, after a new run over [start, end) is merged into it."""
    table = history_table(spark, data_dir)
    refresh_result_table(spark, table_path(data_dir, inputs.MESSAGES), table, table_path(data_dir, inputs.RULES), start, end)
    return read_history(spark, table)
