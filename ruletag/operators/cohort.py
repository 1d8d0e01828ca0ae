"""Cohort look-back: which labelled history rows belong to a cohort's members.

A member is a cohort row with a non-empty id, a valid reference date
``back_date`` and a batch ``pt`` matching the cohort pattern.  The default
window works on months, compared as ``yyyy-MM`` text: a history row of month
``M`` belongs to a member when ``month(back_date - 220 days) < M <=
month(back_date)``.  The start month is left out and the whole month of
``back_date`` is kept.

A month window spans at most eight months, so each member expands into its
months and the look-back becomes an equi-join on ``(mobile_id, month)``:
repeated members collapse in a ``distinct``, every history row matches a
member-month at most once, and a hot id is spread over its months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruletag.functions.dates import loose_date, month_of
from ruletag.schemas import RESULT_COLUMNS

LOOKBACK_DAYS = 220


def member_condition(pattern: str | None = None) -> Column:
    cond = (
        F.col("mobile_id").isNotNull()
        & (F.col("mobile_id") != "")
        & loose_date("back_date").isNotNull()
    )
    if pattern is not None:
        cond = cond & F.coalesce(F.col("pt").rlike(pattern), F.lit(False))
    return cond


def cohort_members(cohort: DataFrame, pattern: str | None = None) -> DataFrame:
    """Member rows, with ``back`` as a date."""
    return cohort.where(member_condition(pattern)).withColumn("back", loose_date("back_date"))


def cohort_bounds(members: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row: earliest ``back - days`` and latest ``back`` (NULLs when empty)."""
    return members.agg(
        F.min(F.date_sub("back", days)).alias("start_date"),
        F.max("back").alias("end_date"),
    )


def member_months(members: DataFrame, keys: list[str], days: int = LOOKBACK_DAYS) -> DataFrame:
    """Distinct ``keys + [month]`` for every month inside a member's window."""
    first = F.add_months(F.trunc(F.date_sub("back", days), "month"), 1)
    last = F.trunc("back", "month")
    months = F.sequence(first, last, F.expr("interval 1 month"))
    return (
        members.where(first <= last)
        .select(*keys, F.explode(months).alias("_m"))
        .select(*keys, F.date_format("_m", "yyyy-MM").alias("month"))
        .distinct()
    )


def lookback_rows(history: DataFrame, members: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """History rows in some member's month window; repeats of history rows kept."""
    months = member_months(members, ["mobile_id"], days)
    keyed = history.withColumn("month", month_of("the_date"))
    return keyed.join(months, ["mobile_id", "month"], "left_semi").drop("month")


def in_bounds(start: dt.date, end: dt.date) -> Column:
    """the_date within [start, end], both known before the scan, so that a partitioned table is pruned."""
    return loose_date("the_date").between(F.lit(start), F.lit(end))


def in_month_bounds(start: dt.date, end: dt.date) -> Column:
    """the_date's first seven characters within the months of ``start`` and ``end``."""
    last = end.strftime("%Y-%m")
    return (F.col("the_date") >= start.strftime("%Y-%m")) & (F.col("the_date") < last[:-1] + chr(ord(last[-1]) + 1))


def exact_window_rows(history: DataFrame, members: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """History rows whose date ``t`` has ``back - days <= t < back`` for some member."""
    windows = (
        members.select(
            F.col("mobile_id").alias("_id"),
            F.date_sub("back", days).alias("_lo"),
            F.col("back").alias("_hi"),
        )
        .distinct()
        # Months as a second key spread a hot id over several tasks.
        .withColumn("_m", F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("interval 1 month"))))
    )
    keyed = history.withColumn("_t", loose_date("the_date")).withColumn("_month", F.trunc("_t", "month"))
    same = (keyed["mobile_id"] == windows["_id"]) & (keyed["_month"] == windows["_m"])
    inside = (keyed["_t"] >= windows["_lo"]) & (keyed["_t"] < windows["_hi"])
    return keyed.join(windows, same & inside, "left_semi").drop("_t", "_month")


def month_spine(bounds: DataFrame) -> DataFrame:
    """Months from month(start) to month(end), and whether the old loop reached each.

    The old loop starts on the start day and adds one month at a time,
    clamping the day to the month's length and carrying the clamped day
    forward, while the date is <= end.  Only the last month can be missed:
    when the carried day exceeds the end's day of month.
    """
    start, end = F.col("start_date"), F.col("end_date")
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    carried = F.aggregate(
        F.slice(months, 2, F.greatest(F.size(months) - 1, F.lit(0))),
        F.dayofmonth(start),
        lambda acc, m: F.least(acc, F.dayofmonth(F.last_day(m))),
    )
    last_reached = carried <= F.dayofmonth(end)
    return (
        bounds.where(start.isNotNull() & end.isNotNull())
        .select(F.posexplode(months).alias("_i", "_m"), F.size(months).alias("_n"), last_reached.alias("_last"))
        .select(
            F.date_format("_m", "yyyy-MM").alias("month"),
            F.when(F.col("_i") == F.col("_n") - 1, F.col("_last")).otherwise(F.lit(True)).alias("in_legacy"),
        )
    )


def delivery_rows(rows: DataFrame, batch: str) -> DataFrame:
    """Result columns with ``file_no`` set to the cohort batch."""
    return rows.select(*[F.lit(batch).alias(c) if c == "file_no" else F.col(c) for c in RESULT_COLUMNS])


def pair_months(cohort: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Distinct (pt, mobile_id, month) over every member row of every batch."""
    return member_months(cohort_members(cohort), ["pt", "mobile_id"], days)


def pair_rows(history: DataFrame, cohort: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """pt, mobile_id, rule_hit and rows: how many history rows each batch's windows hold, in one or more parts.

    The history is counted before the join, so a busy id costs a few rows a month.
    """
    months = pair_months(cohort, days)
    counted = history.groupBy("mobile_id", month_of("the_date").alias("month"), "rule_hit").agg(F.count("*").alias("rows"))
    return counted.join(months, ["mobile_id", "month"]).drop("month")
