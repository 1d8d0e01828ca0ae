"""Keeping the rule table up to date: what to review, where rules are missing, what a change would do."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ruletag.functions.text import template
from ruletag.operators import rules as R
from ruletag.operators.classify import rule_passes, with_labels
from ruletag.operators.labels import computed_once
from ruletag.plans import inputs

# Parts of a label that are ranked by themselves first, so that no task sorts a whole label.
PARTS = 1024


def review_queue(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Draw up to ``n`` unreviewed messages of each label, and of those without a label, for human review.

    The draw follows a hash of ``row_key``: it is the same on every run, and a
    message delivered many times has the chance of any other.  ``population``
    is the number of messages that the draw of a label stands for.
    """
    texts = inputs.messages(spark, data_dir).where(F.col("row_key").isNotNull() & F.col("msg").rlike(r"(?U)\S"))
    distinct = texts.groupBy("row_key").agg(F.min("msg").alias("msg"))
    unreviewed = distinct.join(inputs.verdicts(spark, data_dir).select("row_key"), "row_key", "left_anti")
    labelled = with_labels(unreviewed, inputs.rules(spark, data_dir)).select(
        F.explode_outer(F.split("rule_hit", ",", -1)).alias("label"), "row_key", "msg"
    )
    order = [F.md5("row_key"), F.col("row_key")]
    part = Window.partitionBy("label", F.pmod(F.xxhash64("row_key"), F.lit(PARTS)))
    ranked = labelled.select("*", F.row_number().over(part.orderBy(*order)).alias("_rank"), F.count("*").over(part).alias("_size"))
    label = Window.partitionBy("label")
    # Each part keeps its first row, which carries the size of the part.
    drawn = ranked.where(F.col("_rank") <= max(n, 1)).select(
        "label",
        "row_key",
        "msg",
        F.sum(F.when(F.col("_rank") == 1, F.col("_size"))).over(label).alias("population"),
        F.row_number().over(label.orderBy(*order)).alias("_rank"),
    )
    return drawn.where(F.col("_rank") <= n).drop("_rank")


def sender_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated templates of senders whose messages are mostly unlabelled: candidates for new rules."""
    unlabelled = F.col("rule_hit") == ""
    sent = computed_once(inputs.classified(spark, data_dir).where(F.col("main_call_no").isNotNull()), "rule_hit")
    counts = (
        sent.select("main_call_no", "row_key", unlabelled.alias("open"), F.when(unlabelled, template("msg")).alias("template"))
        .groupBy("main_call_no", "open", "template")
        .agg(F.count("*").alias("n"), F.count_distinct("row_key").alias("template_messages"))
    )
    senders = (
        counts.groupBy("main_call_no")
        .agg(F.sum("n").alias("messages"), F.sum(F.when(F.col("open"), F.col("n")).otherwise(0)).alias("unlabelled"))
        .where(F.col("unlabelled") / F.col("messages") > 0.5)
    )
    repeated = counts.where(F.col("template").isNotNull() & (F.col("template_messages") >= 2))
    return repeated.join(senders, "main_call_no").select("main_call_no", "messages", "unlabelled", "template", "template_messages")


def changed_hits(messages: DataFrame, old: R.RuleSet, new: R.RuleSet, rule_ids: Collection[str]) -> DataFrame:
    """Messages that two rule sets label differently, with ``old_hit`` and ``new_hit``.

    ``rule_ids`` are the rules in which the sets differ.  Only messages on
    which one of them passes can change, so all other rules run on those alone.
    """
    passing = [rule_passes(r) for rules in (old, new) for r in rules.rules if r.rule_id in rule_ids]
    touched = messages.where(reduce(lambda a, b: a | b, passing, F.lit(False)))
    before = with_labels(touched, old).drop("labels").withColumnRenamed("rule_hit", "old_hit")
    after = with_labels(before, new).drop("labels").withColumnRenamed("rule_hit", "new_hit")
    return computed_once(after, "old_hit", "new_hit").where(F.col("old_hit") != F.col("new_hit"))


def rule_change_impact(spark: SparkSession, data_dir: str, flips: Collection[str] = ("K0402", "K2902")) -> DataFrame:
    """Every message whose labels change when the rules ``flips`` are switched on or off.

    Nothing is written.  Fails on rule ids that the table lacks, and on a
    change that leaves a rule in use with a defect.
    """
    table = inputs.rule_table(spark, data_dir)
    flipped = F.col("rule_id").isin(*flips) if flips else F.lit(False)
    known = {r.rule_id for r in table.where(flipped).select("rule_id").distinct().collect()}
    if missing := sorted(set(flips) - known):
        raise ValueError(f"the rule table has no rules {', '.join(missing)}")
    active = F.when(flipped, 1 - F.col("is_active")).otherwise(F.col("is_active"))
    changed = table.withColumn("is_active", active.cast(table.schema["is_active"].dataType))
    messages = inputs.messages(spark, data_dir).select("row_key", "the_date", "file_no", "msg")
    return changed_hits(messages, R.compile_rules(spark, table), R.compile_rules(spark, changed), flips)
