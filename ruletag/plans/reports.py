"""Label analytics over classified messages and the labelled history.

All reports start from :func:`ruletag.plans.inputs.classified` (every
message with ``labels`` and ``rule_hit``) or from the history table, and are
plain Spark aggregations: partial aggregation runs map-side, so a recipient
holding a large share of the traffic costs one pre-aggregated row per task
rather than one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruletag.functions.dates import iso_date, month_of
from ruletag.operators.labels import computed_once, explode_labels, hit_labels
from ruletag.operators.topk import top_k, top_k_per_group
from ruletag.plans import inputs

SLOTS = ["t1", "t2", "t3", "t4"]


def _hit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rows, one row per (row, label)."""
    return hit_labels(inputs.classified(spark, data_dir, hits_only=True))


def _daily_hit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mobile_id, label, day) of hits with an id and a valid zero-padded date."""
    return (
        _hit_labels(spark, data_dir)
        .where(F.col("mobile_id").isNotNull())
        .withColumn("day", iso_date("the_date"))
        .where(F.col("day").isNotNull())
    )


def label_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct recipients per day, time slot and label."""
    return (
        _hit_labels(spark, data_dir)
        .groupBy("the_date", "time_slot", "label")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("mobile_id").alias("recipients"))
    )


def label_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label's messages per time slot and on weekends."""
    n = F.count(F.lit(1))
    aggs = [n.alias("messages")]
    aggs += [(F.count_if(F.col("time_slot") == s) / n).alias(f"{s}_share") for s in SLOTS]
    aggs.append((F.count_if(F.col("date_slot") == "1") / n).alias("weekend_share"))
    return _hit_labels(spark, data_dir).groupBy("label").agg(*aggs)


def label_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient and label: hits, first and last day, active days."""
    return (
        _daily_hit_labels(spark, data_dir)
        .groupBy("mobile_id", "label")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("active_days"),
        )
    )


def top_ids_per_label(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` recipients with most hits of each label."""
    counts = (
        _hit_labels(spark, data_dir)
        .where(F.col("mobile_id").isNotNull())
        .groupBy("label", "mobile_id")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    ranked = top_k_per_group(
        counts, ["label"], [F.col("hits").desc(), F.col("mobile_id").asc()], k, bucket_key=["mobile_id"]
    )
    return ranked.select("label", "rank", "mobile_id", "hits")


def first_hit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients whose first labelled message falls on each day, and the running total."""
    firsts = (
        _daily_hit_labels(spark, data_dir)
        .groupBy("mobile_id")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    # One row per calendar day: the running total needs no partitioning.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return firsts.select("day", "new_ids", F.sum("new_ids").over(running).cast("bigint").alias("total_ids"))


def _distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    # At most one row per recipient, label and calendar day.
    return _daily_hit_labels(spark, data_dir).select("mobile_id", "label", "day").distinct()


def user_label_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive days per recipient and label (earliest when tied)."""
    w = Window.partitionBy("mobile_id", "label").orderBy("day")
    islands = _distinct_days(spark, data_dir).withColumn(
        "_grp", F.date_sub("day", F.row_number().over(w).cast("int"))
    )
    runs = islands.groupBy("mobile_id", "label", "_grp").agg(
        F.count(F.lit(1)).alias("streak_days"), F.min("day").alias("streak_start")
    )
    best = runs.groupBy("mobile_id", "label").agg(
        F.min(F.struct((-F.col("streak_days")).alias("neg_days"), F.col("streak_start").alias("start"))).alias("_b")
    )
    return best.select(
        "mobile_id",
        "label",
        (-F.col("_b.neg_days")).cast("bigint").alias("streak_days"),
        F.col("_b.start").alias("streak_start"),
    )


def label_recency_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient and label with two or more days: largest and latest gap in days."""
    w = Window.partitionBy("mobile_id", "label").orderBy("day")
    gaps = _distinct_days(spark, data_dir).withColumn("_gap", F.datediff("day", F.lag("day").over(w)))
    return (
        gaps.groupBy("mobile_id", "label")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.max("_gap").alias("max_gap"),
            F.max_by("_gap", "day").alias("last_gap"),
        )
        .where(F.col("days") >= 2)
        .select(
            "mobile_id",
            "label",
            "days",
            F.col("max_gap").cast("int").alias("max_gap"),
            F.col("last_gap").cast("int").alias("last_gap"),
        )
    )


def label_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows per label in the history, gaps filled with 0, and a 3-month rolling total."""
    hist = inputs.history(spark, data_dir)
    monthly = (
        hist.select(month_of("the_date").alias("month"), F.explode(F.array_distinct(F.split("rule_hit", ",", -1))).alias("label"))
        .withColumn("_m", F.try_to_date(F.concat("month", F.lit("-01")), "yyyy-MM-dd"))
        .where(F.col("_m").isNotNull())
        .groupBy("label", "_m")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    spans = monthly.groupBy("label").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    calendar = spans.select("label", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("_m"))
    filled = calendar.join(monthly, ["label", "_m"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    w = Window.partitionBy("label").orderBy("_m").rowsBetween(-2, 0)
    return filled.select(
        "label",
        F.date_format("_m", "yyyy-MM").alias("month"),
        F.col("rows").cast("bigint").alias("rows"),
        F.sum("rows").over(w).cast("bigint").alias("rolling_3"),
    )


def sender_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct recipients per sender number and label."""
    return (
        _hit_labels(spark, data_dir)
        .where(F.col("main_call_no").isNotNull())
        .groupBy("main_call_no", "label")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("mobile_id").alias("recipients"))
    )


def top_recipients(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` recipients with most messages and their share of all rows."""
    msgs = inputs.messages(spark, data_dir)
    total = msgs.agg(F.count(F.lit(1)))
    counts = msgs.where(F.col("mobile_id").isNotNull()).groupBy("mobile_id").agg(F.count(F.lit(1)).alias("rows"))
    top = top_k(counts, [F.col("rows").desc(), F.col("mobile_id").asc()], k)
    return top.select("rank", "mobile_id", "rows", (F.col("rows") / total.scalar()).alias("share"))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages holding each pair of different labels (a < b)."""
    sets = (
        computed_once(inputs.classified(spark, data_dir, hits_only=True).select("labels"), "labels")
        .where(F.size("labels") >= 2)
        .groupBy("labels")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Pairs inside one message's label set: bounded by the label vocabulary.
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("labels") - 1),
            lambda i: F.transform(
                F.sequence(i + 1, F.size("labels")),
                lambda j: F.struct(
                    F.element_at("labels", i).alias("label_a"), F.element_at("labels", j).alias("label_b")
                ),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "n")
        .groupBy(F.col("p.label_a").alias("label_a"), F.col("p.label_b").alias("label_b"))
        .agg(F.sum("n").cast("bigint").alias("messages"))
    )


def unlabelled_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and unlabelled messages per receiving app."""
    n = F.count(F.lit(1))
    unl = F.count_if(F.col("rule_hit") == "")
    return (
        inputs.classified(spark, data_dir)
        .groupBy("app_name")
        .agg(n.alias("messages"), unl.alias("unlabelled"), (unl / n).alias("share"))
    )


def slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages and hits per time slot and weekend flag."""
    return (
        inputs.classified(spark, data_dir)
        .groupBy("time_slot", "date_slot")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("rule_hit") != "").alias("hits"))
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct messages, NULL texts and hits per (the_date, file_no)."""
    return (
        inputs.classified(spark, data_dir)
        .groupBy("the_date", "file_no")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("row_key").alias("row_keys"),
            F.count_if(F.col("msg").isNull()).alias("null_msgs"),
            F.count_if(F.col("rule_hit") != "").alias("hits"),
        )
    )


def label_share_drift(
    spark: SparkSession, data_dir: str, old_start: str = "2023-12-01", old_end: str = "2024-02-29"
) -> DataFrame:
    """Each label's share of hits in recent history against new classifications."""
    hist = inputs.history(spark, data_dir)
    old = hist.where(
        iso_date("the_date").isNotNull() & (F.col("the_date") >= old_start) & (F.col("the_date") <= old_end)
    ).select(F.array_distinct(F.split("rule_hit", ",", -1)).alias("labels"))
    new = inputs.classified(spark, data_dir, hits_only=True).select("labels")

    def shares(df: DataFrame, name: str) -> DataFrame:
        total = df.agg(F.count(F.lit(1)))
        per = explode_labels(df.select("labels")).groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
        return per.select("label", (F.col("_n") / total.scalar()).alias(name))

    both = shares(old, "old_share").join(shares(new, "new_share"), "label", "full")
    return both.select(
        "label",
        F.coalesce("old_share", F.lit(0.0)).alias("old_share"),
        F.coalesce("new_share", F.lit(0.0)).alias("new_share"),
        (F.coalesce("new_share", F.lit(0.0)) - F.coalesce("old_share", F.lit(0.0))).alias("drift"),
    )


def approx_ids_per_label_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct recipients per day and label."""
    return (
        _hit_labels(spark, data_dir)
        .groupBy("the_date", "label")
        .agg(F.approx_count_distinct("mobile_id", rsd).cast("double").alias("approx_recipients"))
    )


def approx_msg_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length per label."""
    q = F.percentile_approx(F.length("msg"), [0.5, 0.9, 0.99], accuracy)
    return (
        _hit_labels(spark, data_dir)
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "label",
            "n",
            F.element_at("_q", 1).cast("int").alias("p50"),
            F.element_at("_q", 2).cast("int").alias("p90"),
            F.element_at("_q", 3).cast("int").alias("p99"),
        )
    )
