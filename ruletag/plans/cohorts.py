"""Cohort delivery: copy members' labelled history into a delivery table.

The delivery table has the result schema, partitioned by ``the_date`` then
``file_no``, with ``file_no`` set to the cohort pattern.  A delivery replaces
batch ``p`` whole: new rows are written first, then ``(the_date, p)``
partitions the new rows do not cover are dropped, so a failure never leaves
the batch empty.  A cohort with no members changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.functions.dates import month_of
from ruletag.operators import cohort as C
from ruletag.operators.classify import classify
from ruletag.operators.labels import explode_labels
from ruletag.plans import inputs
from ruletag.plans.workspace import Workspace
from ruletag.schemas import RESULT_COLUMNS
from ruletag.sinks.tables import create_result_table, replace_scope
from ruletag.sources.tables import read_cohort, read_history

# Example cohort pattern for the reports: unanchored, so it also selects c10-c12.
EXAMPLE_PATTERN = "c1"

WINDOWS = ("months", "exact", "legacy")


def legacy_rows(history: DataFrame, members: DataFrame) -> DataFrame:
    """Month-window rows, without the final month when the old loop skipped it."""
    spine = C.month_spine(C.cohort_bounds(members)).where("in_legacy").select("month")
    # The spine holds one row per calendar month between the cohort's bounds.
    kept = C.lookback_rows(history, members).withColumn("month", month_of("the_date"))
    return kept.join(F.broadcast(spine), "month", "left_semi").drop("month")


def cohort_delivery(history: DataFrame, cohort: DataFrame, pattern: str, window: str = "months") -> DataFrame:
    """The delivery rows of cohort ``pattern`` (result columns, ``file_no = pattern``)."""
    members = C.cohort_members(cohort, pattern)
    start, end = C.cohort_bounds(members).first()
    if start is None:
        history = history.limit(0)
    elif window == "exact":
        history = history.where(C.in_bounds(start, end))
    else:
        history = history.where(C.in_month_bounds(start, end))
    if window == "months":
        rows = C.lookback_rows(history, members)
    elif window == "exact":
        rows = C.exact_window_rows(history, members)
    elif window == "legacy":
        rows = legacy_rows(history, members)
    else:
        raise ValueError(f"window must be one of {WINDOWS}")
    return C.delivery_rows(rows, pattern)


def deliver(
    spark: SparkSession,
    history: DataFrame,
    cohort: DataFrame,
    target: str,
    pattern: str,
    window: str = "months",
    target_location: str | None = None,
) -> dict:
    """Replace batch ``pattern`` of ``target`` with the cohort's delivery rows."""
    create_result_table(spark, target, target_location)
    if C.cohort_members(cohort, pattern).limit(1).count() == 0:
        return {"rows": 0, "partitions": 0, "dropped": 0, "skipped": "cohort has no members"}
    rows = cohort_delivery(history, cohort, pattern, window)
    return replace_scope(rows, target, F.col("file_no") == F.lit(pattern))


def run_cohort_extract(
    spark: SparkSession,
    master_table: str,
    delivery_table: str,
    pattern: str,
    cohort_table: str,
    window: str = "months",
    target_location: str | None = None,
) -> dict:
    """Deliver a cohort from a result table (catalog name or path)."""
    return deliver(
        spark,
        read_history(spark, master_table),
        read_cohort(spark, cohort_table),
        delivery_table,
        pattern,
        window,
        target_location,
    )


def delivered(spark: SparkSession, target: str, pattern: str) -> DataFrame:
    """What a delivery table holds for batch ``pattern``."""
    return read_history(spark, target).where(F.col("file_no") == pattern)


def _delivery_job(spark: SparkSession, data_dir: str, pattern: str, window: str) -> DataFrame:
    ws = Workspace(spark)
    target, location = ws.table("delivery")
    history, cohort = inputs.history(spark, data_dir), inputs.cohorts(spark, data_dir)
    deliver(spark, history, cohort, target, pattern, window, location)
    return delivered(spark, target, pattern)


def cohort_extract(spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_PATTERN) -> DataFrame:
    """Deliver a cohort's history within each member's look-back months."""
    return _delivery_job(spark, data_dir, pattern, "months")


def cohort_exact_window_extract(spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_PATTERN) -> DataFrame:
    """Deliver a cohort's history within exactly 220 days before each reference date."""
    return _delivery_job(spark, data_dir, pattern, "exact")


def cohort_legacy_extract(spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_PATTERN) -> DataFrame:
    """Deliver as the old month loop did, including its skipped final month."""
    return _delivery_job(spark, data_dir, pattern, "legacy")


def cohort_extract_fresh(spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_PATTERN) -> DataFrame:
    """Classify new messages and deliver the cohort's hits straight from them."""
    ruleset = inputs.rules(spark, data_dir)
    hits = classify(inputs.messages(spark, data_dir), ruleset, hits_only=True).select(*RESULT_COLUMNS)
    ws = Workspace(spark)
    target, location = ws.table("delivery")
    cohort = inputs.cohorts(spark, data_dir)
    deliver(spark, hits, cohort, target, pattern, "months", location)
    return delivered(spark, target, pattern)


def cohort_bounds(spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_PATTERN) -> DataFrame:
    """Earliest look-back start and latest reference date of a cohort."""
    return C.cohort_bounds(C.cohort_members(inputs.cohorts(spark, data_dir), pattern))


def cohort_month_spine(spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_PATTERN) -> DataFrame:
    """Months a delivery covers, and whether the old month loop reached each."""
    return C.month_spine(cohort_bounds(spark, data_dir, pattern))


def cohort_member_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every (pt, member id): history rows its windows hold and their distinct labels."""
    cohort = inputs.cohorts(spark, data_dir)
    pairs = (
        cohort.where(F.col("mobile_id").isNotNull() & (F.col("mobile_id") != ""))
        .select("pt", "mobile_id")
        .distinct()
    )
    kept = C.pair_rows(inputs.history(spark, data_dir), cohort)
    per_pair = (
        kept.select("pt", "mobile_id", "rows", F.posexplode(F.split("rule_hit", ",", -1)).alias("_pos", "label"))
        .groupBy("pt", "mobile_id")
        .agg(
            F.sum(F.when(F.col("_pos") == 0, F.col("rows"))).alias("rows"),
            F.count_distinct("label").alias("labels"),
        )
    )
    return pairs.join(per_pair, ["pt", "mobile_id"], "left").select(
        "pt",
        "mobile_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("labels", F.lit(0)).cast("bigint").alias("labels"),
    )


def cohort_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort batch and label: members reached and delivered rows."""
    kept = C.pair_rows(inputs.history(spark, data_dir), inputs.cohorts(spark, data_dir))
    return (
        explode_labels(kept.withColumn("labels", F.array_distinct(F.split("rule_hit", ",", -1))))
        .groupBy("pt", "label")
        .agg(F.count_distinct("mobile_id").alias("members"), F.sum("rows").alias("rows"))
    )

