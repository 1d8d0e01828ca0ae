"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_bits`` of each other agree on all but ``max_bits`` of
their blocks, so they meet under one key.  Below a key, a table of Hamming
distances to reference fingerprints discards most pairs: two fingerprints can't
be closer than their distances to any reference differ.  Survivors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ruletag.llm.components import components
from ruletag.llm.scratch import saved
from ruletag.llm.tokens import mixed

#: Fingerprints compared in one piece; a larger group is split into pairs of parts.
GROUP = 1 << 15
PIVOTS = mixed(np.arange(1, 17, dtype=np.uint64) << np.uint64(32))
#: Row i has bit k of i in byte k, so that sums of up to 255 rows count bits.
BIT_COUNTS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprint(text: str | None, words: int) -> int:
    """A bit is 1 where more than half of the hashes of all shingles have it set."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    bits = BIT_COUNTS[hashes.view(np.uint8).reshape(-1, 8)]
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0).view(np.uint8)
    ones = counts.reshape(-1, 64).sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "bits"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("bits", T.LongType())])
    return documents.select("doc_id", "text").mapInArrow(compute, schema)


def block_masks(max_bits: int) -> list[int]:
    """Masks such that fingerprints with ``max_bits`` differing bits agree under one of them."""
    edges = np.linspace(0, 64, max_bits + 4).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join every component of ``bits``: each member with the one its component was found from."""
    distances = np.bitwise_count(bits[:, None] ^ PIVOTS)
    order = np.argsort(distances[:, 0], kind="stable")
    bits, distances = bits[order], distances[order].astype(np.int8)
    while len(bits):
        root = bits[0]
        members = [(bits[0], distances[0])]
        bits, distances = bits[1:], distances[1:]
        while members and len(bits):
            one, to_pivots = members.pop()
            low, high = np.searchsorted(distances[:, 0], [to_pivots[0] - max_bits, to_pivots[0] + max_bits + 1])
            near = np.arange(low, high)
            for k in range(1, len(PIVOTS)):
                if len(near) < 64:
                    break
                near = near[np.abs(distances[near, k] - to_pivots[k]) <= max_bits]
            near = near[np.bitwise_count(bits[near] ^ one) <= max_bits]
            if len(near):
                members += zip(bits[near], distances[near])
                yield from zip(bits[near].view(np.int64).tolist(), repeat(int(root.view(np.int64))))
                bits, distances = np.delete(bits, near), np.delete(distances, near, axis=0)


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all within ``max_bits`` of each other."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [p for row in batch.column("group") for p in linked(row.values.to_numpy().view(np.uint64), max_bits)]
            if pairs:
                a, b = zip(*pairs)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(block_masks(max_bits))])
    keyed = distinct.select("bits", F.explode(keys).alias("k")).select("bits", "k.*")
    met = keyed.withColumn("size", F.count("*").over(Window.partitionBy("mask", "key"))).where("size > 1")
    parts = F.ceil(F.col("size") / GROUP)
    part = F.pmod(F.xxhash64("bits"), parts)
    dealt = met.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    groups = dealt.groupBy("mask", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return groups.agg(F.collect_list("bits").alias("group")).select("group").mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Documents with their fingerprint and group: doc_id, fingerprint, component_id.

    Fingerprints of ``words``-word shingles link at ``max_bits`` or fewer
    differing bits; component_id is the smallest doc_id that a chain of links
    reaches.  Texts of fewer words are one shingle; texts without words, and
    nulls, have fingerprint zero and link like any other.  One row comes back
    for each row given; a row without doc_id takes part in linking, but names
    no group.  Columns beside doc_id and text are ignored.
    """
    prints = saved(fingerprints(documents, words))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(distinct.select("bits"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = grouped.withColumn("component_id", F.min("first").over(Window.partitionBy("root"))).select("bits", "component_id")
    hexadecimal = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return prints.join(named, "bits").select("doc_id", hexadecimal, "component_id")
