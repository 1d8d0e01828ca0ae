"""Result, delivery, audit and sample tables.

Partition replacement follows four rules:

* writes use dynamic partition overwrite, so only partitions present in the
  new rows are replaced; the session setting is restored afterwards;
* partitions in a job's scope that the new rows no longer produce are dropped
  *after* the write, so a failed job never leaves its scope empty;
* an empty partition value is stored under a name of its own, apart from NULL;
  the readers in :mod:`ruletag.sources` turn it back;
* user values reach DDL only as parameter markers, never pasted into SQL.

Rows are spread over writers with the ``rebalance`` hint on the partition
columns: adaptive execution splits a hot partition over several tasks and
merges small ones, and ``maxRecordsPerFile`` caps file size.  This replaces a
counting pass and a random salt.
"""

from __future__ import annotations

from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ruletag.schemas import PARTITION_COLUMNS, RESULT_COLUMNS
from ruletag.sources.io import EMPTY_PARTITION, partitions_stored

# Rows per output file of a classification write.
ROWS_PER_BUCKET = 16_000_000
# Hive's marker for a NULL partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partition specs per DROP statement.
DROP_BATCH = 200

# Partition column that streams add to a result table.
MICRO_BATCH = "micro_batch"

RESULT_COMMENTS = {
    "mobile_id": "mapped recipient id",
    "time_slot": "time-of-day slot t1..t4",
    "date_slot": "1 on weekends, 0 on weekdays",
    "rule_hit": "comma-joined labels",
    "the_date": "partition date yyyy-MM-dd",
    "file_no": "batch id",
    MICRO_BATCH: "micro-batch of the stream that wrote the row",
}


def quote_name(name: str) -> str:
    """Quote each part of ``db.table`` as its own identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_result_table(
    spark: SparkSession, table: str, location: str | None = None, fmt: str = "orc", streamed: bool = False
) -> None:
    """Create the partitioned result table if it is missing (all strings).

    A ``streamed`` table has the micro-batch as a third partition column, see
    :func:`append_micro_batch`; it is read like any other result table.
    """
    more = [MICRO_BATCH] if streamed else []
    cols = ", ".join(f"{c} STRING COMMENT {_string_literal(RESULT_COMMENTS[c])}" for c in RESULT_COLUMNS + more)
    partitions = ", ".join(PARTITION_COLUMNS + more)
    sql = f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({cols}) USING {fmt} PARTITIONED BY ({partitions})"
    if location is not None:
        sql += f" LOCATION {_string_literal(location)}"
    spark.sql(sql)


def create_table_like(
    spark: SparkSession, table: str, schema_df: DataFrame, location: str | None = None, fmt: str = "orc"
) -> None:
    """Create ``table`` with the columns and types of ``schema_df``, partitioned by date and batch."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema_df.schema.fields)
    sql = f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({cols}) USING {fmt} PARTITIONED BY (the_date, file_no)"
    if location is not None:
        sql += f" LOCATION {_string_literal(location)}"
    spark.sql(sql)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def dynamic_partition_overwrite(spark: SparkSession):
    return session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def table_partitions(spark: SparkSession, table: str) -> list[tuple[str | None, str | None]]:
    """(the_date, file_no) of every partition; NULL for the default partition.

    This is catalog metadata, bounded by the table's partition count.
    """
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {quote_name(table)}").collect():
        values = {}
        for part in row[0].split("/"):
            key, _, raw = part.partition("=")
            values[key] = {DEFAULT_PARTITION: None, EMPTY_PARTITION: ""}.get(raw, unquote(raw))
        out.append((values.get("the_date"), values.get("file_no")))
    return out


def drop_partitions(spark: SparkSession, table: str, specs: list[tuple[str | None, str | None]]) -> int:
    """Drop the given full (the_date, file_no) partitions; returns how many."""
    specs = sorted(set(specs), key=lambda s: (s[0] or "", s[1] or ""))
    for start in range(0, len(specs), DROP_BATCH):
        chunk = specs[start : start + DROP_BATCH]
        clauses, args = [], {}
        for i, (d, f) in enumerate(chunk):
            clauses.append(f"PARTITION (the_date = :d{i}, file_no = :f{i})")
            args[f"d{i}"], args[f"f{i}"] = (DEFAULT_PARTITION if v is None else v or EMPTY_PARTITION for v in (d, f))
        spark.sql(f"ALTER TABLE {quote_name(table)} DROP IF EXISTS " + ", ".join(clauses), args=args)
    return len(specs)


def drop_batch_partitions(spark: SparkSession, table: str, file_no: str) -> int:
    """Drop every (the_date, ``file_no``) partition, across all dates."""
    specs = [p for p in table_partitions(spark, table) if p[1] == file_no]
    return drop_partitions(spark, table, specs)


def partitions_matching(spark: SparkSession, specs, condition: Column) -> list[tuple[str | None, str | None]]:
    """The partitions whose values satisfy a scope predicate on the_date/file_no."""
    if not specs:
        return []
    frame = spark.createDataFrame(list(specs), "the_date string, file_no string")
    return [(r[0], r[1]) for r in frame.where(F.coalesce(condition, F.lit(False))).collect()]


def _insert(df: DataFrame, columns: list[str], table: str, rows_per_file: int, overwrite: bool = False) -> None:
    """Insert rows into dynamic partitions.

    Opening a file takes longer than writing a few rows, so small partitions
    are shared out among all cores, however few bytes they hold together.
    """
    rows = partitions_stored(df.select(*columns)).hint("rebalance", *PARTITION_COLUMNS)
    with session_setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
        rows.write.option("maxRecordsPerFile", rows_per_file).insertInto(table, overwrite=overwrite)


def overwrite_partitions(
    df: DataFrame, table: str, rows_per_file: int = ROWS_PER_BUCKET
) -> tuple[int, set[tuple[str | None, str | None]]]:
    """Replace the partitions present in ``df``; others stay.

    Returns the number of rows written and the partitions they landed in,
    gathered while writing (no second pass over the data).
    """
    spark = df.sparkSession
    columns = spark.table(table).columns
    obs = Observation("written")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.struct(*[F.col(c) for c in PARTITION_COLUMNS])).alias("parts"),
    )
    with dynamic_partition_overwrite(spark):
        _insert(observed, columns, table, rows_per_file, overwrite=True)
    try:
        metrics = obs.get
    except Py4JJavaError as error:
        # Spark leaves the observation out of a plan that it knows to be empty.
        if error.java_exception.getClass().getName() != "java.lang.AssertionError" or not df.isEmpty():
            raise
        metrics = {}
    return int(metrics.get("rows", 0)), {(p["the_date"], p["file_no"]) for p in metrics.get("parts", [])}


def replace_scope(
    df: DataFrame, table: str, scope: Column, rows_per_file: int = ROWS_PER_BUCKET
) -> dict:
    """Make ``table`` hold exactly ``df`` within the partitions ``scope`` selects.

    Partitions outside the scope are never touched.  The new rows are written
    first; in-scope partitions they do not cover are dropped afterwards.
    """
    spark = df.sparkSession
    rows, written = overwrite_partitions(df, table, rows_per_file)
    in_scope = partitions_matching(spark, table_partitions(spark, table), scope)
    stale = [p for p in in_scope if p not in written]
    dropped = drop_partitions(spark, table, stale)
    return {"rows": rows, "partitions": len(written), "dropped": dropped}


def finished_steps(spark: SparkSession, table: str, tag: str) -> set[str]:
    """Steps of job ``tag`` that the table's properties record as done."""
    start = _step_prefix(tag)
    found = [r[0] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(table)}").collect()]
    return {key.removeprefix(start) for key in found if key.startswith(start)}


def record_steps(spark: SparkSession, table: str, tag: str, steps: list[str]) -> None:
    """Record steps of job ``tag`` in the table's properties, which are gone when the table is."""
    pairs = ", ".join(f"{_string_literal(_step_prefix(tag) + step)} = 'done'" for step in steps)
    spark.sql(f"ALTER TABLE {quote_name(table)} SET TBLPROPERTIES ({pairs})")


def _step_prefix(tag: str) -> str:
    return f"finished.{tag}."


def append_partitions(df: DataFrame, table: str, rows_per_file: int = ROWS_PER_BUCKET) -> None:
    """Append rows into dynamic partitions."""
    _insert(df, df.sparkSession.table(table).columns, table, rows_per_file)


def append_micro_batch(df: DataFrame, table: str, batch_id: int, rows_per_file: int = ROWS_PER_BUCKET) -> None:
    """Append one micro-batch of a stream to a streamed result table.

    Rows go to partitions of their own.  If the stream fails and runs the batch
    again, they are replaced, so that none is lost or written twice.
    """
    rows = df.withColumn(MICRO_BATCH, F.lit(str(batch_id)))
    with dynamic_partition_overwrite(df.sparkSession):
        _insert(rows, [*RESULT_COLUMNS, MICRO_BATCH], table, rows_per_file, overwrite=True)


def write_audit_table(
    df: DataFrame, table: str, location: str | None = None, fmt: str = "orc", rows_per_file: int = ROWS_PER_BUCKET
) -> None:
    """Create or replace a whole, unpartitioned table, in files of even size."""
    writer = df.hint("rebalance").write.mode("overwrite").format(fmt).option("maxRecordsPerFile", rows_per_file)
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def archive_table(spark: SparkSession, table: str, archive_as: str | None = None) -> str:
    """Move an old table out of the way: rename it, or drop it when no new name is given."""
    if not spark.catalog.tableExists(table):
        return "absent"
    if archive_as is None:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(table)}")
        return "dropped"
    spark.sql(f"ALTER TABLE {quote_name(table)} RENAME TO {quote_name(archive_as)}")
    return "renamed"
