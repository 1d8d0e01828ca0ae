"""Loading the inputs of a job from a folder of one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ruletag.operators.classify import classify
from ruletag.operators.rules import RuleSet, compile_rules
from ruletag.sources.messages import read_messages
from ruletag.sources.tables import (
    read_cohort,
    read_history,
    read_label_codes,
    read_rule_table,
    read_verdicts,
    table_path,
)

MESSAGES = "inbox_messages"
RULES = "rule_catalog"
RULE_DRAFTS = "rule_drafts"
HISTORY = "tagged_history"
COHORTS = "cohort_ids"
VERDICTS = "review_verdicts"
LABEL_CODES = "label_codes"


def load_rules(spark: SparkSession, rules_source: str) -> RuleSet:
    """Read and validate a rule table; raises naming every defective rule."""
    return compile_rules(spark, read_rule_table(spark, rules_source))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, MESSAGES))


def rules(spark: SparkSession, data_dir: str) -> RuleSet:
    return load_rules(spark, table_path(data_dir, RULES))


def rule_table(spark: SparkSession, data_dir: str, name: str = RULES) -> DataFrame:
    return read_rule_table(spark, table_path(data_dir, name))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, table_path(data_dir, HISTORY))


def cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cohort(spark, table_path(data_dir, COHORTS))


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_verdicts(spark, table_path(data_dir, VERDICTS))


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_label_codes(spark, table_path(data_dir, LABEL_CODES))


def classified(spark: SparkSession, data_dir: str, hits_only: bool = False) -> DataFrame:
    """Every message (or only hits) with slots, ``labels`` and ``rule_hit``."""
    ruleset = rules(spark, data_dir)
    return classify(messages(spark, data_dir), ruleset, hits_only=hits_only)
