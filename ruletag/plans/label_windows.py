"""What recipients are labelled with in the days after or before a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruletag.functions.dates import iso_date
from ruletag.operators import cohort as C
from ruletag.operators.labels import computed_once
from ruletag.plans import inputs

FEATURE_DAYS = (30, 90, 220)


def label_days(rows: DataFrame) -> DataFrame:
    """mobile_id, day, label and hits: rows per recipient, valid date and label."""
    known = rows.where((F.col("mobile_id") != "") & (F.col("rule_hit") != "")).withColumn("day", iso_date("the_date"))
    # Whole cells are counted first: there are fewer of them than of labels.
    cells = known.where(F.col("day").isNotNull()).groupBy("mobile_id", "day", "rule_hit").agg(F.count("*").alias("n"))
    labels = F.explode(F.array_distinct(F.split("rule_hit", ",", -1))).alias("label")
    return cells.select("mobile_id", "day", labels, "n").groupBy("mobile_id", "day", "label").agg(F.sum("n").alias("hits"))


def label_followups(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """How often recipients of ``label`` receive ``next_label`` within the next ``days`` days.

    ``starts`` counts days on which a recipient got ``label``, ``followed``
    those with ``next_label`` on one of the days after.
    """
    daily = label_days(inputs.history(spark, data_dir))
    per_day = daily.groupBy("mobile_id", "day").agg(F.collect_set("label").alias("labels"))
    # One row per recipient and day, so a window holds at most ``days`` sets of labels.
    later = Window.partitionBy("mobile_id").orderBy(F.unix_date("day")).rangeBetween(1, days)
    followed = (
        per_day.select("mobile_id", "labels", F.array_distinct(F.flatten(F.collect_list("labels").over(later))).alias("next"))
        .select("mobile_id", F.explode("labels").alias("label"), "next")
        .select("mobile_id", "label", F.explode("next").alias("next_label"))
        .where(F.col("label") != F.col("next_label"))
        .groupBy("label", "next_label")
        .agg(F.count("*").alias("followed"), F.count_distinct("mobile_id").alias("recipients"))
    )
    starts = daily.groupBy("label").agg(F.count("*").alias("starts"))
    return followed.join(starts, "label").select(
        "label", "next_label", "starts", "followed", "recipients", (F.col("followed") / F.col("starts")).alias("share")
    )


def days_around(spark: SparkSession, data_dir: str, members: DataFrame, back: int, ahead: int) -> DataFrame:
    """Every member with the labelled days from ``back`` days before to ``ahead`` days after its day ``back``.

    Adds label, hits and ``before``, the days from the labelled one to ``back``.
    """
    start, end = C.cohort_bounds(members, back).first()
    covered = C.in_bounds(start, end + dt.timedelta(ahead)) if start else F.lit(False)
    columns = ["mobile_id", "rule_hit", "the_date"]
    history = inputs.history(spark, data_dir).where(covered).select(*columns)
    new = inputs.classified(spark, data_dir, hits_only=True).where(covered)
    # Months as a second key spread a busy recipient over several tasks.
    hits = label_days(history.unionByName(computed_once(new.select(*columns), "rule_hit"))).withColumn("month", F.trunc("day", "month"))
    first, last = (F.trunc(F.date_add("back", days), "month") for days in (-back, ahead))
    before = F.datediff("back", "day")
    return (
        members.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
        .join(hits, ["mobile_id", "month"])
        .withColumn("before", before)
        .where(F.col("before").between(-ahead, back))
    )


def dated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """pt, mobile_id, back_date and ``back``, its date, of every cohort member with both."""
    cohorts = inputs.cohorts(spark, data_dir).where(F.col("mobile_id") != "")
    return cohorts.select("pt", "mobile_id", "back_date", iso_date("back_date").alias("back")).where(F.col("back").isNotNull()).distinct()


def cohort_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each cohort member received each label in the 30, 90 and 220 days before the reference date.

    Covers the labelled history and newly classified messages.  Nothing from
    the reference date on counts.  Members without a hit have one row with an
    empty label.
    """
    span = max(FEATURE_DAYS)
    members = dated_members(spark, data_dir)
    before = F.col("before")
    found = (
        days_around(spark, data_dir, members, span, 0)
        .where(before > 0)
        .groupBy("pt", "mobile_id", "back_date", "label")
        .agg(
            *[F.sum(F.when(before <= d, F.col("hits")).otherwise(0)).alias(f"hits_{d}") for d in FEATURE_DAYS],
            F.min(before).alias("last_days"),
        )
    )
    keys = ("pt", "mobile_id", "back_date")
    same = [F.col(f"member.{k}").eqNullSafe(F.col(f"found.{k}")) for k in keys]
    return members.alias("member").join(found.alias("found"), same, "left").select(
        *[f"member.{k}" for k in keys],
        F.coalesce("label", F.lit("")).alias("label"),
        *[F.coalesce(f"hits_{d}", F.lit(0)).cast("bigint").alias(f"hits_{d}") for d in FEATURE_DAYS],
        "last_days",
    )


def label_backtest(
    spark: SparkSession, data_dir: str, target: str = "loan_overdue", known_until: str = "2024-07-01", back: int = 220, ahead: int = 90
) -> DataFrame:
    """How much likelier members who had a label before their reference date are to get ``target`` after it.

    Per cohort and label: members, those overdue (with ``target`` in the
    ``ahead`` days from the reference date on), those with the label in the
    ``back`` days before it, those with both, and the lift of the overdue share.
    Members whose outcome isn't known by ``known_until`` are left out.
    """
    settled = dated_members(spark, data_dir).where(F.date_add("back", ahead) <= F.lit(known_until).cast("date"))
    keys = ["pt", "mobile_id", "back_date"]
    days = days_around(spark, data_dir, settled, back, ahead - 1)
    found = days.groupBy(*keys).agg(
        F.collect_set(F.when(F.col("before") > 0, F.col("label"))).alias("labels"),
        F.max((F.col("before") <= 0) & (F.col("label") == target)).alias("overdue"),
    )
    totals = settled.groupBy("pt").agg(F.count("*").alias("members"))
    overdue = found.groupBy("pt").agg(F.count_if("overdue").alias("overdue"))
    labels = found.select("pt", "overdue", F.explode("labels").alias("label")).groupBy("pt", "label")
    held = labels.agg(F.count("*").alias("with_label"), F.count_if("overdue").alias("both"))
    lift = F.when(F.col("overdue") > 0, (F.col("both") / F.col("with_label")) / (F.col("overdue") / F.col("members")))
    return held.join(totals, "pt").join(overdue, "pt").select("pt", "label", "members", "overdue", "with_label", "both", lift.alias("lift"))


def label_volume_alerts(spark: SparkSession, data_dir: str, first: str = "2023-01-01", last: str = "2024-06-30", usual_days: int = 28) -> DataFrame:
    """Days on which a label has far more or fewer rows than usual: a broken rule, or a feed that is missing.

    ``usual`` is the median of the ``usual_days`` days before, days without rows
    included; a day is flagged if it is more than five times the root of that away.
    """
    within = F.col("the_date").between(first, last)
    history = inputs.history(spark, data_dir).where(within).select("the_date", "rule_hit")
    new = computed_once(inputs.classified(spark, data_dir, hits_only=True).where(within).select("the_date", "rule_hit"), "rule_hit")
    cells = history.unionByName(new).where("rule_hit <> ''").groupBy("the_date", "rule_hit").agg(F.count("*").alias("n"))
    dated = cells.select(iso_date("the_date").alias("day"), F.explode(F.array_distinct(F.split("rule_hit", ",", -1))).alias("label"), "n")
    counts = dated.where("day is not null").groupBy("label", "day").agg(F.sum("n").alias("rows"))
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    daily = counts.select("label").distinct().select("label", calendar).join(counts, ["label", "day"], "left").na.fill(0, ["rows"])
    # A label has one row per day here, however common it is.
    earlier = F.sort_array(F.collect_list("rows").over(Window.partitionBy("label").orderBy("day").rowsBetween(-usual_days, -1)))
    middle = [F.element_at("earlier", i) for i in ((usual_days + 1) // 2, usual_days // 2 + 1)]
    known = daily.withColumn("earlier", earlier).where(F.size("earlier") == usual_days)
    usual = known.select("label", "day", "rows", ((middle[0] + middle[1]) / 2).alias("usual"))
    return usual.where(F.pow(F.col("rows") - F.col("usual"), 2) > 25 * F.greatest(F.col("usual"), F.lit(1.0)))
