"""Resolve a source argument to a DataFrame with a declared schema.

A source is either a storage path (Parquet, ORC, or a tab-separated rule
file) or the name of a catalog table or view.  Paths are always read with the
declared schema, so a batch such as ``007`` stays a string and ``the_date``
never turns into a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruletag.schemas import PARTITION_COLUMNS


#: Stands for an empty text in partition columns: Hive-style tables store both '' and NULL as NULL.
EMPTY_PARTITION = "__EMPTY__"


def partitions_stored(df: DataFrame) -> DataFrame:
    """``df`` with '' in partition columns written out, so that it stays apart from NULL."""
    return df.withColumns({c: F.when(F.col(c) == "", EMPTY_PARTITION).otherwise(F.col(c)) for c in PARTITION_COLUMNS})


def partitions_restored(df: DataFrame) -> DataFrame:
    """Inverse of :func:`partitions_stored`; filters on the result still prune partitions."""
    found = [c for c in PARTITION_COLUMNS if c in df.columns]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_PARTITION, "").otherwise(F.col(c)) for c in found})


def is_path(source: str) -> bool:
    return "/" in source or source.endswith((".parquet", ".orc", ".tsv", ".txt", ".csv"))


def read_table(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Read ``source`` and return exactly the schema's columns, cast to its types."""
    if is_path(source):
        if source.endswith(".orc"):
            return spark.read.schema(schema).orc(source)
        if source.endswith((".tsv", ".txt", ".csv")):
            return read_delimited(spark, source, schema)
        return spark.read.schema(schema).parquet(source)
    df = partitions_restored(spark.table(source))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read a delimited text file cell by cell, literally.

    No quote character, so a ``"`` is text; no NULL marker, so ``NA`` or an
    empty cell stays a string.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .schema(T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields]))
        .csv(path)
    )
    return raw.select(
        [
            (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )
