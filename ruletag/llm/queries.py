"""Each corpus operator on the tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.alignment import aligned_tokens, with_link_counts
from ruletag.llm.decontamination import benchmark_matches
from ruletag.llm.licences import scan_licences
from ruletag.llm.lines import remove_repeated_lines
from ruletag.llm.mixing import mix
from ruletag.llm.phrases import remove_repeated_phrases
from ruletag.llm.quality_rules import apply_rules, learn_rules
from ruletag.llm.simhash import near_duplicates as simhash_groups
from ruletag.llm.substrings import remove_repeated_substrings
from ruletag.llm.toxicity import score_toxicity, train
from ruletag.llm.warc import captured_pages, read_records, write_archives
from ruletag.plans.workspace import checkpoint_root
from ruletag.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are in phrases of 13 words that an earlier document holds."""
    return remove_repeated_phrases(table(spark, folder, "documents")).drop("kept")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with how much of each notice is there."""
    return scan_licences(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names and units."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    return simhash_groups(table(spark, folder, "documents"), words=3, max_bits=3)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's statistics, and whether learned quality rules keep it."""
    documents = table(spark, folder, "documents")
    judged = apply_rules(documents, learn_rules(documents, table(spark, folder, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document are in strings of 50 bytes that an earlier document holds."""
    return remove_repeated_substrings(table(spark, folder, "documents")).drop("kept")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a third of the documents is held out from learning."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(documents, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of documents in which large sources and languages weigh less than they do in the corpus."""
    return mix(table(spark, folder, "documents"), powers={"source": 0.5, "lang": 0.7, "topic": 1.0}).drop("text")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that an earlier line matches."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives, read back and joined into captures."""
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, folder, "pages"), path)
    return captured_pages(read_records(spark, path, payloads=False))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in each document, and how common their links are.

    The folder of the vocabulary files comes from TOKENIZER_DIR.
    """
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = aligned_tokens(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(aligned.withColumn("groups_sha256", digest).withColumn("n_links", F.size("links").cast("long")).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
