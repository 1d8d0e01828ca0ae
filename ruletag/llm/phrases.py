"""Removing phrases that an earlier document already holds.

Recurring passages are confirmed by their anchors (see ``repeats``).  Where
passages begin and end, the phrases in question are compiled into Aho-Corasick
automata, one for each shard of anchors, and the texts that hold those anchors
stream through them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruletag.llm.repeats import placed_blocks, repeated_windows, without_windows
from ruletag.llm.tokens import Hasher, Units

#: Characters of text behind one automaton.
SHARD_CHARACTERS = 4_000_000
#: Texts around one anchor that go to the same shard; beyond, each phrase is sharded by itself.
CROWD = 1_000


def phrases(words: list[str], size: int) -> list[str]:
    return [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]


def occurrences(rows: list[tuple], size: int, first: dict[str, tuple]) -> Iterator[tuple]:
    """Doc_id and place of each phrase that an earlier document holds.

    ``first`` has the shard and least doc_id of phrases in rows before these, and gains those in these.
    """
    for shard, doc_id, _, text in rows:
        for phrase in phrases(text.split(" "), size):
            if phrase not in first or doc_id < first[phrase][1]:
                first[phrase] = shard, doc_id
    automaton = ahocorasick.Automaton()
    for phrase, (_, doc_id) in first.items():
        automaton.add_word(f" {phrase} ", doc_id)
    automaton.make_automaton()
    for _, doc_id, place, text in rows:
        for end, holder in automaton.iter(f" {text} "):
            if holder < doc_id:
                yield doc_id, place + text.count(" ", 0, end - 1) - size + 1


def streamed(rows: Iterable[tuple], size: int, most: int = SHARD_CHARACTERS) -> Iterator[list[tuple]]:
    """Occurrences in rows of any number, sorted by shard and doc_id, with about ``most`` characters held at a time.

    A phrase comes first under its least doc_id, so that is all later pieces of its shard need.
    """
    first: dict[str, tuple] = {}
    piece: list[tuple] = []
    characters = 0
    for row in rows:
        if characters > most:
            yield list(occurrences(piece, size, first))
            first = {phrase: holder for phrase, holder in first.items() if holder[0] == row[0]}
            piece, characters = [], 0
        piece.append(row)
        characters += len(row[3])
    if piece:
        yield list(occurrences(piece, size, first))


def locate_phrases(placed: DataFrame, size: int) -> DataFrame:
    """The phrases at the given places that an earlier document holds."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids = batch.column("doc_id")
            for low, _, data, unit, sums, text, fields, start in placed_blocks(batch, hasher, words=True):
                rows = []
                for k, row, at, place, run, anchor, crowd in zip(
                    range(len(text)), text, start, *(fields.field(c).to_pylist() for c in ("place", "run", "anchor", "crowd"))
                ):
                    step = 1 if crowd > CROWD else run
                    for i in range(0, run, step):
                        a, b = at + i, at + i + step + size - 1
                        words = data[unit.starts[a] : unit.ends[b - 1]].tobytes().split()
                        shard = anchor if step == run else int(hasher.spans(sums, a, b).view(np.int64))
                        rows.append((shard, ids[low + int(row)].as_py(), place + i, b" ".join(words).decode()))
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for hits in streamed(rows, size):
            if hits:
                ids, places = zip(*hits)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(places)], names=["doc_id", "place"])

    key = T.StructField("doc_id", placed.schema["doc_id"].dataType)
    place = T.StructField("place", T.LongType())
    schema = T.StructType([T.StructField("shard", T.LongType()), key, place, T.StructField("text", T.StringType())])
    shards = placed.mapInArrow(cut, schema).repartition("shard").sortWithinPartitions("shard", "doc_id")
    return shards.mapInArrow(locate, T.StructType([key, place])).withColumn("run", F.lit(1))


def kept_words(data: np.ndarray, unit: Units, gone: np.ndarray, a: int, b: int) -> tuple:
    if a == b:
        return 0, 0, hashlib.sha256(b"").hexdigest(), ""
    cut = gone[a:b]
    words = data[unit.starts[a] : unit.ends[b - 1]].tobytes().split()
    kept = b" ".join(w for w, g in zip(words, cut.tolist()) if not g) if cut.any() else b" ".join(words)
    return b - a, int(cut.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()


def remove_repeated_phrases(documents: DataFrame, size: int = 13, gram: int = 6) -> DataFrame:
    """Remove every word covered by ``size`` words in a row that also start under a smaller doc_id.

    Words are what ASCII white space separates, unchanged.  Texts are judged as
    given, not as left after removal.  Returns doc_id, n_words, n_removed,
    kept_sha256 and kept (the remaining words, joined by one space).  A null
    text has no words.  Rows without doc_id come back whole and count for no
    other row; rows that repeat a doc_id come back once each.  Columns beside
    doc_id and text are ignored.
    """
    repeated = repeated_windows(documents, size, (gram,), True, lambda placed: locate_phrases(placed, size))
    schema = "n_words long, n_removed long, kept_sha256 string, kept string"
    return without_windows(documents, repeated, size, True, kept_words, schema)
