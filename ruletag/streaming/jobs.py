"""Streaming classification, deduplication, first hits, windowed counts and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.functions.dates import iso_date, iso_timestamp_ntz
from ruletag.operators.classify import classify
from ruletag.operators.cohort import LOOKBACK_DAYS, cohort_members
from ruletag.operators.rules import RuleSet
from ruletag.plans import inputs
from ruletag.plans.workspace import Workspace
from ruletag.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, RESULT_COLUMNS
from ruletag.sinks.tables import append_micro_batch, create_result_table
from ruletag.sources.tables import read_history, table_path

# Lateness allowance of the hourly windowed counts.
LATENESS = "16 days"


def stream_path(path: str) -> str:
    """``path`` as a one-entry glob, so a single file streams as well as a folder."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def message_stream(spark: SparkSession, path: str, files_per_trigger: int = 16) -> DataFrame:
    """The message files at ``path`` (a file or a folder) as a stream, all columns strings."""
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_path(path))
        .select(*MESSAGE_COLUMNS)
    )


def classified_hits(stream: DataFrame, ruleset: RuleSet) -> DataFrame:
    return classify(stream, ruleset, hits_only=True)


def wall_clock_instant(ts_ntz) -> Column:
    """A time-zone-free time as the instant with that wall clock in UTC.

    Watermarks and windows need instants; keeping the wall clock in UTC makes
    hourly windows follow the message's own clock whatever the session zone.
    """
    return F.concat(ts_ntz.cast("string"), F.lit("Z")).cast("timestamp")


def wall_clock(instant) -> Column:
    """Inverse of :func:`wall_clock_instant`, to the second."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit("1970-01-01").cast("timestamp_ntz"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def classify_stream_to(
    spark: SparkSession, source: str, rules_source: str, target: str, checkpoint: str, target_location: str | None = None
) -> None:
    """Classify arriving messages and append the hits to the result table ``target``, made if it is missing.

    The checkpoint belongs to the table: a restart with it goes on where the
    stream stopped, and neither loses nor repeats rows.
    """
    ruleset = inputs.load_rules(spark, rules_source)
    create_result_table(spark, target, target_location, streamed=True)
    query = (
        classified_hits(message_stream(spark, source), ruleset)
        .select(*RESULT_COLUMNS)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: append_micro_batch(batch, target, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def dedup_stream_to(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    """Pass each row_key on once; the set of seen keys is checkpointed state."""
    unique = message_stream(spark, source).dropDuplicates(["row_key"])
    query = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    run_to_end(query)


def _keyed_batches(output: str):
    """A foreachBatch writer that puts each batch in its own folder, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return write


def first_hit_stream_to(spark: SparkSession, source: str, rules_source: str, output: str, checkpoint: str) -> None:
    """Keep, per recipient and label, the earliest event time and its smallest row_key."""
    ruleset = inputs.load_rules(spark, rules_source)
    hits = classified_hits(message_stream(spark, source), ruleset)
    events = hits.select(
        "mobile_id", "row_key", iso_timestamp_ntz("event_time").alias("ts"), F.explode_outer("labels").alias("label")
    ).where(F.col("mobile_id").isNotNull() & F.col("ts").isNotNull())
    firsts = events.groupBy("mobile_id", "label").agg(F.min(F.struct("ts", "row_key")).alias("first"))
    query = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keyed_batches(output))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def window_count_stream_to(
    spark: SparkSession,
    source: str,
    rules_source: str,
    output: str,
    checkpoint: str,
    lateness: str | None = LATENESS,
    passed: Column | None = None,
) -> None:
    """Hourly hits per label by event time, accepting rows up to ``lateness`` late.

    Without ``lateness`` every row counts, and the state keeps one row per hour
    and label.  ``passed`` limits the counts to some of the messages.
    """
    ruleset = inputs.load_rules(spark, rules_source)
    stream = message_stream(spark, source)
    hits = classified_hits(stream if passed is None else stream.where(passed), ruleset)
    events = (
        hits.select(wall_clock_instant(iso_timestamp_ntz("event_time")).alias("ts"), F.explode_outer("labels").alias("label"))
        .where(F.col("ts").isNotNull())
    )
    if lateness:
        events = events.withWatermark("ts", lateness)
    counts = events.groupBy(F.window("ts", "1 hour").alias("w"), "label").agg(F.count(F.lit(1)).alias("hits"))
    query = (
        counts.select(wall_clock(F.col("w.start")).alias("window_start"), "label", "hits")
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keyed_batches(output))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def streamed_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts that :func:`window_count_stream_to` has reached."""
    # Counts only grow, so a window's latest value is its largest update.
    return spark.read.parquet(output).groupBy("window_start", "label").agg(F.max("hits").alias("hits"))


def filed_late(days: int) -> Column:
    """The partition date is more than ``days`` after the receive day; false where either is no date."""
    return F.coalesce(F.datediff(iso_date("the_date"), iso_date(F.substring("event_time", 1, 10))) > days, F.lit(False))


def late_split_stream_to(
    spark: SparkSession, source: str, rules_source: str, output: str, checkpoint: str, allowance_days: int = 7
) -> None:
    """Keep messages filed late out of the hourly counts, in a table of their own.

    Late messages go to ``quarantine`` below ``output``, the hourly label counts
    of all others to ``counts``.  Lateness depends on the message alone, so
    the order of arrival changes neither.
    """
    late = filed_late(allowance_days)
    query = (
        message_stream(spark, source)
        .where(late)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start(f"{output}/quarantine")
    )
    run_to_end(query)
    window_count_stream_to(spark, source, rules_source, f"{output}/counts", f"{checkpoint}/counts", lateness=None, passed=~late)


def cohort_alert_stream_to(
    spark: SparkSession, source: str, rules_source: str, cohort: DataFrame, output: str, checkpoint: str
) -> None:
    """Alert when a cohort member receives a hit dated within 220 days before their reference date."""
    ruleset = inputs.load_rules(spark, rules_source)
    members = (
        cohort_members(cohort).select(
            F.col("mobile_id").alias("_id"), "pt", "back_date", F.col("back").alias("_b")
        ).distinct()
    )
    hits = classified_hits(message_stream(spark, source), ruleset).withColumn("_t", iso_date("the_date"))
    cond = (
        (hits["mobile_id"] == members["_id"])
        & (hits["_t"] >= F.date_sub(members["_b"], LOOKBACK_DAYS))
        & (hits["_t"] <= members["_b"])
    )
    alerts = hits.join(members, cond).select("row_key", "mobile_id", "pt", "back_date", "rule_hit", "the_date")
    query = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    run_to_end(query)


# ---------------------------------------------------------------------------
# Reports over a folder of tables: run the stream to the end of its input and
# read the sink back.


def _paths(spark: SparkSession, kind: str) -> tuple[str, str]:
    ws = Workspace(spark)
    _, out = ws.table(kind)
    return out, f"{ws.root}/{kind}-checkpoint"


def classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the message files as a stream into a new result table and return its rows."""
    ws = Workspace(spark)
    target, location = ws.table("stream_result")
    checkpoint = f"{ws.root}/stream_result-checkpoint"
    classify_stream_to(spark, table_path(data_dir, inputs.MESSAGES), table_path(data_dir, inputs.RULES), target, checkpoint, location)
    return read_history(spark, target)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_dedup")
    dedup_stream_to(spark, table_path(data_dir, inputs.MESSAGES), out, ckpt)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out)


def stream_first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_first_hit")
    first_hit_stream_to(spark, table_path(data_dir, inputs.MESSAGES), table_path(data_dir, inputs.RULES), out, ckpt)
    updates = spark.read.parquet(out).select("mobile_id", "label", "first")
    best = updates.groupBy("mobile_id", "label").agg(F.min("first").alias("first"))
    return best.select("mobile_id", "label", F.col("first.ts").alias("first_time"), F.col("first.row_key").alias("row_key"))


def stream_label_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_window_counts")
    window_count_stream_to(
        spark, table_path(data_dir, inputs.MESSAGES), table_path(data_dir, inputs.RULES), out, ckpt
    )
    return streamed_window_counts(spark, out)


def stream_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows diverted to the side table because they arrived too late."""
    out, ckpt = _paths(spark, "stream_late")
    late_split_stream_to(spark, table_path(data_dir, inputs.MESSAGES), table_path(data_dir, inputs.RULES), out, ckpt)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/quarantine").select(*MESSAGE_COLUMNS)


def stream_cohort_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_alerts")
    cohort_alert_stream_to(
        spark,
        table_path(data_dir, inputs.MESSAGES),
        table_path(data_dir, inputs.RULES),
        inputs.cohorts(spark, data_dir),
        out,
        ckpt,
    )
    return spark.read.parquet(out).select("row_key", "mobile_id", "pt", "back_date", "rule_hit", "the_date")
