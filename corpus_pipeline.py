"""From raw documents to a training corpus: clean, deduplicate, decontaminate and mix.

Documents need doc_id, which must be unique, text, source and lang.  All other
columns pass through every stage, whatever their names; ``n_chars`` is brought up
to date where it exists.  Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.decontamination import benchmark_matches
from ruletag.llm.lines import remove_repeated_lines
from ruletag.llm.mixing import mix
from ruletag.llm.quality_rules import apply_rules, learn_rules
from ruletag.llm.queries import table
from ruletag.llm.scratch import saved
from ruletag.llm.simhash import near_duplicates
from ruletag.operators.labels import computed_once


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the learned quality rules accept.  Null, empty and very short texts go."""
    rules = learn_rules(docs, table(spark, sf_dir, "labels"))
    judged = apply_rules(docs.select("text", F.struct("*").alias("document")), rules).select("document", "kept")
    return computed_once(judged, "kept").where("kept").select("document.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out repeated lines; a document that loses all its words goes.  A null text stays."""
    left = remove_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("document")))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    columns = [new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col("document")[f.name].alias(f.name) for f in docs.schema]
    return left.where(r"n_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'").select(*columns)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Null and empty texts are one group.
    """
    later = near_duplicates(docs, words=3, max_bits=3).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items.  Null and empty texts hold none."""
    leaks = benchmark_matches(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that large sources and languages weigh less; adds the weights."""
    return mix(docs, powers={"source": 0.5, "lang": 0.7, "topic": 1.0})


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", simhash_dedup),
    ("benchmark decontamination", decontamination),
    ("mixing sources", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
