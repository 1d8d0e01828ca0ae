"""Message-table scans.

Every scan is a plain predicate on the partition columns, so on a table
partitioned by ``the_date`` and ``file_no`` it becomes a partition filter, and
on Parquet files a pushed-down filter.  User values are passed as literals,
never pasted into SQL text.  Patterns are unanchored regexes: batch ``b1``
also selects ``b10``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from ruletag.sources.io import read_table

# Date argument that switches a partition scan to "one exact batch, any date".
CUSTOMER_MODE = "customer"
# Batch argument that switches a partition scan to "date pattern, all batches".
ALL_BATCHES = "all"


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """The eleven message columns, all strings (``scan_all``)."""
    return read_table(spark, source, MESSAGE_SCHEMA).select(*MESSAGE_COLUMNS)


def batch_condition(the_date: str, file_no_pattern: str) -> Column:
    """Exact date, batch by unanchored regex."""
    return (F.col("the_date") == F.lit(the_date)) & F.col("file_no").rlike(file_no_pattern)


def date_pattern_condition(date_pattern: str) -> Column:
    """Date by unanchored regex, every batch; NULL dates never match."""
    return F.coalesce(F.col("the_date").rlike(date_pattern), F.lit(False))


def customer_batch_condition(file_no: str) -> Column:
    """One exact batch across every date, NULL and invalid dates included."""
    return F.col("file_no") == F.lit(file_no)


def file_no_condition(file_no: str) -> Column:
    """One exact batch, dropping rows whose date holds nothing but newlines."""
    return (F.col("file_no") == F.lit(file_no)) & F.coalesce(F.col("the_date").rlike("(?d)."), F.lit(False))


def scope_condition(the_date: str, file_no: str) -> Column:
    """The partition scope of a classification run.

    ``the_date == 'customer'`` selects batch ``file_no`` exactly, over all
    dates; it is tested first.  Otherwise ``file_no == 'all'`` selects every
    batch of the dates matching regex ``the_date``.  Otherwise the exact date
    and the batches matching regex ``file_no``.
    """
    if the_date == CUSTOMER_MODE:
        return customer_batch_condition(file_no)
    if file_no == ALL_BATCHES:
        return date_pattern_condition(the_date)
    return batch_condition(the_date, file_no)


def scan_partition(messages: DataFrame, the_date: str, file_no: str) -> DataFrame:
    return messages.where(scope_condition(the_date, file_no))


def scan_batch(messages: DataFrame, the_date: str, file_no_pattern: str) -> DataFrame:
    return messages.where(batch_condition(the_date, file_no_pattern))


def scan_date_pattern(messages: DataFrame, date_pattern: str) -> DataFrame:
    return messages.where(date_pattern_condition(date_pattern))


def scan_customer_batch(messages: DataFrame, file_no: str) -> DataFrame:
    return messages.where(customer_batch_condition(file_no))


def scan_file_no(messages: DataFrame, file_no: str) -> DataFrame:
    return messages.where(file_no_condition(file_no))
