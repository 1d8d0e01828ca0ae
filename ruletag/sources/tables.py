"""Readers for the rule table and the other inputs, each with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruletag.schemas import (
    COHORT_SCHEMA,
    LABEL_CODE_SCHEMA,
    RESULT_SCHEMA,
    RULE_SCHEMA,
    VERDICT_SCHEMA,
)
from ruletag.sources.io import read_table


def read_rule_table(spark: SparkSession, source: str) -> DataFrame:
    """The sixteen rule columns, cells taken literally (no trimming, no NA)."""
    return read_table(spark, source, RULE_SCHEMA)


def read_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Cohort rows: ``mobile_id``, ``back_date`` (as text) and the batch ``pt``."""
    if "/" in source:
        return read_table(spark, source, COHORT_SCHEMA)
    df = spark.table(source)
    return df.select(
        F.col("mobile_id").cast("string"),
        # A DATE-typed reference date prints as yyyy-MM-dd, like the text form.
        F.col("back_date").cast("string"),
        F.col("pt").cast("string"),
    )


def read_history(spark: SparkSession, source: str) -> DataFrame:
    """A result table (six string columns)."""
    return read_table(spark, source, RESULT_SCHEMA)


def read_verdicts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, VERDICT_SCHEMA)


def read_label_codes(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, LABEL_CODE_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
