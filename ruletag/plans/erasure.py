"""Erasing recipients who ask for it from every table that holds their data.

The steps are ordered so that a job which fails half-way can be run again:
reviews are found through the messages they quote, so they go first, and the
cohort table, from which a request list may come, goes last.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.functions.text import strip_space
from ruletag.plans import inputs
from ruletag.plans.maintenance import history_table
from ruletag.plans.workspace import Workspace
from ruletag.schemas import PARTITION_COLUMNS
from ruletag.sinks.tables import append_partitions, create_table_like, drop_partitions, overwrite_partitions, write_audit_table
from ruletag.sources.messages import read_messages
from ruletag.sources.tables import read_cohort, read_history, read_verdicts

#: How each table is read, in the order of erasure.
READERS = {
    inputs.VERDICTS: read_verdicts,
    inputs.MESSAGES: read_messages,
    inputs.HISTORY: read_history,
    inputs.COHORTS: read_cohort,
}


def id_key(mobile_id: Column | str) -> Column:
    """What all spellings of an id share; NULL for ids that are NULL or blank."""
    key = F.translate(strip_space(mobile_id), ascii_uppercase, ascii_lowercase)
    return F.when(key != "", key)


def _stored(df: DataFrame, workspace: Workspace, kind: str) -> DataFrame:
    """``df`` written out, so that it outlives changes to the tables it comes from."""
    _, location = workspace.table(kind)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _losses(rows: DataFrame, key: Column, erased_keys: DataFrame, name: str, partitioned: bool) -> DataFrame:
    """Rows to erase and to keep, for each partition that loses any."""
    parts = [F.col(c) if partitioned else F.lit(None).cast("string").alias(c) for c in PARTITION_COLUMNS]
    marked = rows.select(*parts, key.alias("key")).join(erased_keys.withColumn("hit", F.lit(True)), "key", "left")
    counts = marked.groupBy(*PARTITION_COLUMNS).agg(F.count("hit").alias("erased"), F.count_if(F.col("hit").isNull()).alias("kept"))
    return counts.where("erased > 0").select(F.lit(name).alias("table_name"), *PARTITION_COLUMNS, "erased", "kept")


def erase(spark: SparkSession, tables: dict[str, str], requested: DataFrame) -> DataFrame:
    """Remove all rows of the requested ``mobile_id`` values, and return what each partition lost.

    ``tables`` maps inbox_messages, tagged_history, cohort_ids and review_verdicts
    to the tables that hold them; the first two are partitioned by date and
    batch.  Case and white space around ids don't matter.  Reviews of erased
    messages go too, since their notes may quote them.  Partitions and tables
    that lose nothing aren't written.  Running it again erases nothing.
    """
    workspace = Workspace(spark)
    ids = requested.select(id_key("mobile_id").alias("key")).where("key is not null").distinct()
    ids = _stored(ids, workspace, "requested")
    messages = read_messages(spark, tables[inputs.MESSAGES])
    quoted = messages.join(ids, id_key("mobile_id") == F.col("key"), "left_semi").select(F.col("row_key").alias("key"))
    quoted = _stored(quoted.distinct(), workspace, "quoted")
    reports = []
    for name, read in READERS.items():
        rows, partitioned = read(spark, tables[name]), name in (inputs.MESSAGES, inputs.HISTORY)
        key, gone = (F.col("row_key"), quoted) if name == inputs.VERDICTS else (id_key("mobile_id"), ids)
        losses = _stored(_losses(rows, key, gone, name, partitioned), workspace, f"losses_{name}")
        reports.append(losses)
        if losses.isEmpty():
            continue
        if partitioned:
            _erase_from_partitions(rows, tables[name], ids, losses)
        else:
            kept = _stored(rows.join(gone.select(F.col("key").alias("gone")), key == F.col("gone"), "left_anti"), workspace, f"kept_{name}")
            kept.select(*spark.table(tables[name]).columns).write.insertInto(tables[name], overwrite=True)
    first, *others = reports
    for report in others:
        first = first.unionByName(report)
    return first


def _erase_from_partitions(rows: DataFrame, table: str, ids: DataFrame, losses: DataFrame) -> None:
    """Rewrite the partitions that lose rows, and drop those that lose all."""
    touched = losses.select(*[F.col(c).alias(f"lost_{c}") for c in PARTITION_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"lost_{c}")) for c in PARTITION_COLUMNS]
    kept = rows.join(touched, same, "left_semi").join(ids, id_key("mobile_id") == F.col("key"), "left_anti")
    overwrite_partitions(kept, table)
    emptied = losses.where("kept = 0").select(*PARTITION_COLUMNS).collect()  # no more than the table has partitions
    drop_partitions(rows.sparkSession, table, [tuple(p) for p in emptied])


def loaded_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Copies of the four tables that hold recipients' data, as new tables."""
    workspace = Workspace(spark)
    messages, location = workspace.table("inbox")
    received = inputs.messages(spark, data_dir)
    create_table_like(spark, messages, received, location)
    append_partitions(received, messages)
    tables = {inputs.MESSAGES: messages, inputs.HISTORY: history_table(spark, data_dir)}
    for name, rows in ((inputs.COHORTS, inputs.cohorts(spark, data_dir)), (inputs.VERDICTS, inputs.verdicts(spark, data_dir))):
        tables[name], location = workspace.table(name)
        write_audit_table(rows, tables[name], location)
    return tables


def erase_recipients(spark: SparkSession, data_dir: str, cohort_prefix: str = "c1") -> DataFrame:
    """Erase the members of all cohorts whose batch starts with ``cohort_prefix``.

    One row for each table and partition that loses rows: rows erased and kept.
    """
    members = inputs.cohorts(spark, data_dir).where(F.startswith("pt", F.lit(cohort_prefix)))
    return erase(spark, loaded_tables(spark, data_dir), members)
