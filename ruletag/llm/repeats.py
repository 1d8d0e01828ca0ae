"""Finding every window of a text that also starts in an earlier document.

A window is ``size`` neighbouring words or bytes.  Comparing each of them by a
shuffle would move many times the corpus, so windows are compared in groups:

1. Each window is named by its *anchor*, the least hash among the ``gram``-long
   stretches inside it.  Neighbouring windows mostly share their anchor; such a
   run is one *segment* and one shuffled row.  Equal windows have equal anchors.
2. Where a whole segment also stands in an earlier document, all its windows
   are settled.  An anchor that meets only one segment settles them too.
3. What is left are the edges of repeated passages: segments that share an
   anchor but not all of their text.  One copy of each goes on to the next
   step, with longer anchors and so shorter segments, and in the end single
   windows are compared.

No step holds a group of equal rows in memory, and a passage that a third of
all documents share makes rows in proportion to those documents, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ruletag.llm.scratch import saved
from ruletag.llm.tokens import Hasher, Units, sliding_minimum, text_blocks, units

POSITION = 0xFFFFFFFF


def text_marks(hasher: Hasher, sums: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """31 bits that tell texts under one doc_id apart, shifted above a position."""
    return (hasher.spans(sums, bounds[:-1], bounds[1:]) >> np.uint64(33)).astype(np.int64) << 32


def segments(texts: DataFrame, size: int, gram: int, words: bool) -> DataFrame:
    """One row for each run of windows with one anchor: where it is, and hashes of anchor and text.

    Texts that come with places have only the windows there.  An anchor as long
    as a window makes each window a segment.
    """
    placed = "places" in texts.columns

    def blocks(batch: pa.RecordBatch, hasher: Hasher) -> Iterator[tuple[int, int, Units, np.ndarray, np.ndarray | bool]]:
        if placed:
            for low, high, _, unit, sums, _, fields, start in placed_blocks(batch, hasher, words):
                inside = np.zeros(max(0, len(unit.values) - size + 1), bool)
                inside[spread(start, fields.field("run").to_numpy())] = True
                yield low, high, unit, sums, inside
        else:
            for low, high, data, bounds in text_blocks(batch.column("text")):
                unit = units(hasher, data, bounds, words)
                yield low, high, unit, hasher.sums(unit.values), True

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for low, high, unit, sums, inside in blocks(batch, hasher):
                if len(unit.values) < size:
                    continue
                anchors = sliding_minimum(hasher.windows(sums, gram), size - gram + 1)
                owner = np.repeat(np.arange(high - low, dtype=np.int32), np.diff(unit.bounds))
                whole = np.concatenate(([False], inside & (owner[: len(anchors)] == owner[size - 1 :]), [False]))
                turn = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (gram == size), [True]))
                first = np.flatnonzero(whole[1:-1] & (turn[:-1] | ~whole[:-2]))
                last = np.flatnonzero(whole[1:-1] & (turn[1:] | ~whole[2:]))
                text = owner[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors[first].view(np.int64)),
                        pa.array(hasher.spans(sums, first, last + size).view(np.int64)),
                        batch.column("doc_id").take(pa.array(text + low)),
                        pa.array(text_marks(hasher, sums, unit.bounds)[text] | (first - unit.bounds[text])),
                        pa.array((last - first + 1).astype(np.int32)),
                    ],
                    names=["anchor", "segment", "doc_id", "place", "run"],
                )

    schema = T.StructType(
        [
            T.StructField("anchor", T.LongType()),
            T.StructField("segment", T.LongType()),
            T.StructField("doc_id", texts.schema["doc_id"].dataType),
            T.StructField("place", T.LongType()),
            T.StructField("run", T.IntegerType()),
        ]
    )
    given = ["doc_id", "text", "places"] if placed else ["doc_id", "text"]
    return texts.where(F.col("doc_id").isNotNull()).select(*given).mapInArrow(cut, schema)


def shared_segments(found: DataFrame) -> DataFrame:
    """Segments whose anchor stands in other text too; ``known``: an earlier document holds all of it."""
    by_anchor = Window.partitionBy("anchor")
    return (
        found.select(
            "*",
            F.min("doc_id").over(Window.partitionBy("anchor", "segment")).alias("holder"),
            F.min("segment").over(by_anchor).alias("least"),
            F.max("segment").over(by_anchor).alias("most"),
            F.count("*").over(by_anchor).alias("crowd"),
        )
        .withColumn("known", F.col("doc_id") > F.col("holder"))
        .where(F.col("known") | (F.col("least") != F.col("most")))
        .select("doc_id", "place", "run", "anchor", "crowd", "known")
    )


def with_places(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Each text with all its places in one array, which is no longer than the text."""
    fields = [c for c in places.columns if c != "doc_id"]
    lists = places.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("places"))
    return texts.select("doc_id", "text").join(lists, "doc_id", how)


def placed_blocks(
    batch: pa.RecordBatch, hasher: Hasher, words: bool
) -> Iterator[tuple[int, int, np.ndarray, Units, np.ndarray, np.ndarray, pa.StructArray, np.ndarray]]:
    """Blocks of texts with their places: rows, bytes, units, sums, text of each place, its fields, its unit."""
    places = batch.column("places")
    parents = pc.list_parent_indices(places).to_numpy()
    fields = places.flatten()
    for low, high, data, bounds in text_blocks(batch.column("text")):
        unit = units(hasher, data, bounds, words)
        sums = hasher.sums(unit.values)
        a, b = np.searchsorted(parents, [low, high])
        text = parents[a:b] - low
        place = fields.field("place").slice(a, b - a).to_numpy()
        own = np.flatnonzero((place & ~POSITION) == text_marks(hasher, sums, unit.bounds)[text])
        text = text[own]
        chosen = fields.slice(a, b - a).take(pa.array(own))
        yield low, high, data, unit, sums, text, chosen, unit.bounds[text] + (place[own] & POSITION)


def spread(starts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Every number of the runs that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())


def repeated_windows(
    texts: DataFrame, size: int, grams: tuple[int, ...], words: bool, settle: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Runs of windows that also start in a document with a smaller doc_id: doc_id, place, run.

    ``grams`` are the anchor lengths of the steps.  The last is ``size``, or
    else ``settle(texts with places)`` compares the windows that are left.
    """
    known, left = [], texts.select("doc_id", "text")
    for gram in grams:
        found = saved(shared_segments(segments(left, size, gram, words)))
        known.append(found.where("known").select("doc_id", "place", "run"))
        left = with_places(texts, found.where("not known").drop("known"), "inner")
    if settle:
        known.append(saved(settle(left)))
    return reduce(DataFrame.unionByName, known)


def without_windows(
    texts: DataFrame, repeated: DataFrame, size: int, words: bool, describe: Callable, schema: str
) -> DataFrame:
    """Every text with what the repeated windows cover taken out, as ``describe`` reports it."""

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for low, high, data, unit, _, _, fields, start in placed_blocks(batch, hasher, words):
                change = np.zeros(len(unit.values) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + fields.field("run").to_numpy() + size - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                rows = [describe(data, unit, gone, a, b) for a, b in zip(unit.bounds[:-1], unit.bounds[1:])]
                ids = batch.column("doc_id").slice(low, high - low)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*rows))], names=names)

    kind = texts.schema["doc_id"].dataType
    out = T.StructType([T.StructField("doc_id", kind), *T._parse_datatype_string(schema).fields])
    names = out.names
    return with_places(texts, repeated, "left").mapInArrow(take_out, out)
