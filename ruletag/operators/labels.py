"""Label-level views of classified rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labels_of(rule_hit) -> Column:
    """The labels of a comma-joined cell; an empty cell has none."""
    c = F.col(rule_hit) if isinstance(rule_hit, str) else rule_hit
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, ",", -1))


def computed_once(df: DataFrame, *columns: str) -> DataFrame:
    """``df``, with ``columns`` behind a generator.

    Spark moves a filter on a column below the expression that makes it and
    repeats the expression there: for labels, every rule and many times over.
    It doesn't move filters below a generator.
    """
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.inline_outer(F.array(F.struct(*columns)))).select(*df.columns)


def explode_labels(df: DataFrame, labels: str = "labels") -> DataFrame:
    """One row per (input row, label); rows without labels disappear.

    The outer form keeps Spark from filtering on the size of the array below
    the labelling, which would run every rule again for the filter.
    """
    return df.withColumn("label", F.explode_outer(labels)).drop(labels).where(F.col("label").isNotNull())


def hit_labels(classified: DataFrame) -> DataFrame:
    """Hit rows of a classified frame, one row per label they hold."""
    return explode_labels(classified)
