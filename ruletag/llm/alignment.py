"""Which tokens of two tokenizers cover the same stretch of text.

The spans that both libraries report say in which character a token ends.
Where a token ends inside a character (byte-level pieces, byte fallback), its
decoded bytes and those of the tokens after it say at which byte.  Offsets
where tokens of both end cut a text into groups, and the two tokens that end
there are linked.

Words recur, so each block of texts encodes its distinct pieces once.  A piece
begins at a single space before a printing character; neither tokenizer has a
token that reaches across such a place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruletag.llm.scratch import saved
from ruletag.llm.tokens import BLOCK_BYTES, BYTE_VALUES, Hasher, text_blocks

#: Bytes of text whose distinct pieces are encoded together.
SHARED_BYTES = 1 << 23
#: Bytes of pieces that go to a tokenizer in one call.
CALL_BYTES = 1 << 16
#: Texts whose links a task reads together; a text has up to about one for each word.
LINKED_TEXTS = 128
SPACE = 32
#: First bytes of printing characters.  White space outside ASCII begins with 0xC2 or 0xE1 to 0xE3.
PRINTING = np.isin(np.arange(256), [*range(33, 127), *range(0xC3, 0xE0), *range(0xE4, 0xF5)])
ALIGNED = "block long, n_a long, n_b long, n_groups long, groups string, links array<long>"


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte."""
    same = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in same]
    return {chr(b): b for b in same} | {chr(256 + i): b for i, b in enumerate(others)}


def spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


class ByteTokens:
    """Byte-level tokens; ``source`` is a tokenizer's JSON."""

    def __init__(self, source: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source.decode())
        self.tokenizer.encode_special_tokens = True
        code = byte_characters()
        entries = self.tokenizer.get_vocab(with_added_tokens=False)
        self.decoded = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.decoded[i] = bytes(code[c] for c in entry) if code.keys() >= set(entry) else entry.encode()

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """Tokens, and after how many characters each ends or is cut off."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return encoding.ids, spans(encoding.offsets)[:, 1]


class PieceTokens:
    """Pieces with byte fallback; ``source`` is a model file, which puts a space before a text."""

    def __init__(self, source: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=source)
        ids = range(self.processor.get_piece_size())
        self.is_byte = np.array([self.processor.is_byte(i) for i in ids])
        pieces = [self.processor.id_to_piece(i) for i in ids]
        self.decoded = [bytes([int(p[3:5], 16)]) if b else p.replace("▁", " ").encode() for p, b in zip(pieces, self.is_byte)]

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        found = self.processor.encode(text[1:], return_type="offset_mapping")
        starts, ends = spans(found["offsets"]).T
        # All bytes of a character but the last have an empty span before it.
        return found["ids"], ends + 1 + (self.is_byte[np.array(found["ids"], np.int64)] & (starts == ends))


def byte_ends(tokens: ByteTokens | PieceTokens, text: str, data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Tokens of a text and the byte at which each ends; None if their bytes aren't the text's.

    ``starts``: where each character begins, and the length.
    """
    ids, characters = tokens.encode(text)
    decoded = [tokens.decoded[i] for i in ids]
    if b"".join(decoded) != data:
        return None
    ends = starts[characters]
    inside = np.flatnonzero(characters[1:] == characters[:-1])
    if len(inside):
        read = np.cumsum(np.fromiter(map(len, decoded), np.int64, len(decoded)))
        last = np.searchsorted(characters, characters[inside], "right") - 1
        ends[inside] -= read[last] - read[inside]
    return np.array(ids, np.int64), ends


class Tokenizers:
    """Both tokenizers, and every id as text before each of the marks that may follow it."""

    def __init__(self, a: bytes, b: bytes):
        self.a, self.b = ByteTokens(a), PieceTokens(b)
        self.marked = [f"{i}{mark}" for i in range(max(len(self.a.decoded), len(self.b.decoded))) for mark in ",|;"]


@dataclass
class Pieces:
    """Distinct pieces in arrays: tokens of both kinds, groups as text (null if the tokens don't spell the piece) and links.

    ``links`` holds those of all pieces; the ``n_links[i]`` of piece i begin at ``first[i]``.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    groups: pa.Array
    n_links: np.ndarray
    first: np.ndarray
    links: np.ndarray


def ranges(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut what lies between ``bounds`` into runs of up to ``most`` bytes, or of one stretch: its first and its end."""
    low = 0
    while low < len(bounds) - 1:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + most, "right")) - 1)
        yield low, high
        low = high


def align(both: Tokenizers, data: bytes, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For the pieces of a text, cut at ``bounds``: tokens of each kind, groups, number of links, and the links of all.

    The pieces come one by one if the tokens don't spell the text.
    """
    text = data.decode()
    starts = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
    found = [byte_ends(x, text, data, starts) for x in (both.a, both.b)]
    if None in found:
        if len(bounds) == 2:
            none = np.zeros(1, np.int64)
            return [(none, none, pa.nulls(1, pa.string()), none, none[:0])]
        return [x for low, high in zip(bounds, bounds[1:]) for x in align(both, data[low:high], np.array([0, high - low]))]
    (a_ids, a_ends), (b_ids, b_ends) = found
    cuts, a_at, b_at = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
    links = a_ids[a_at] << 32 | b_ids[b_at]
    group = np.concatenate([np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)])
    side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
    order = np.lexsort((side, group))
    group, side = group[order], side[order]
    # After a token comes a comma, or what closes its side or group.
    mark = np.where(np.append(group[1:] != group[:-1], True), 2, np.append(side[1:] != side[:-1], False))
    words = [both.marked[i] for i in (np.concatenate([a_ids, b_ids])[order] * 3 + mark).tolist()]
    n_a, n_b, n_links = (np.searchsorted(e, bounds, "right") for e in (a_ends, b_ends, cuts))
    edges = (n_a + n_b).tolist()
    groups = pa.array(["".join(words[i:j])[:-1] for i, j in zip(edges, edges[1:])], pa.string())
    return [(np.diff(n_a), np.diff(n_b), groups, np.diff(n_links), links)]


def piece_hashes(hasher: Hasher, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each two neighbouring cuts."""
    out = [np.empty(0, np.uint64)]
    for low, high in ranges(cuts, BLOCK_BYTES):
        own = cuts[low : high + 1] - cuts[low]
        out.append(hasher.spans(hasher.sums(BYTE_VALUES[data[cuts[low] : cuts[high]]]), own[:-1], own[1:]))
    return np.concatenate(out)


def distinct_pieces(both: Tokenizers, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Pieces:
    """Align each piece ``[start, end)`` of ``data``; those with clean edges share calls."""
    raw = data.tobytes()
    clean = PRINTING[data[np.minimum(starts + 1, ends - 1)]] & (data[ends - 1] != SPACE)
    order = np.argsort(~clean, kind="stable")
    sizes = (ends - starts)[order]
    call = np.where(clean[order], np.cumsum(sizes) // CALL_BYTES, -1 - np.arange(len(order)))
    found = []
    for own in np.split(np.arange(len(order)), np.flatnonzero(np.diff(call)) + 1):
        if len(own):
            text = b"".join([raw[starts[i] : ends[i]] for i in order[own]])
            found += align(both, text, np.concatenate(([0], np.cumsum(sizes[own]))))
    n_a, n_b, groups, n_links, links = zip(*found)
    n_links = np.concatenate(n_links)
    back = np.argsort(order)
    first = (np.cumsum(n_links) - n_links)[back]
    return Pieces(np.concatenate(n_a)[back], np.concatenate(n_b)[back], pa.concat_arrays(groups).take(pa.array(back)), n_links[back], first, np.concatenate(links))


def aligned_texts(known: Pieces, piece: np.ndarray, first: np.ndarray, filled: np.ndarray) -> list[pa.Array]:
    """n_a, n_b, n_groups, groups and links of texts: text i, if ``filled``, is made of the pieces from ``first[i]`` on."""
    total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[first])
    groups = known.groups.take(pa.array(piece))
    held = (total(groups.is_null().to_numpy(zero_copy_only=False)) == 0) & filled
    n_links = known.n_links[piece] * np.repeat(held, np.diff(first))
    ends = np.cumsum(n_links)
    links = known.links[np.arange(ends[-1]) + np.repeat(known.first[piece] - (ends - n_links), n_links)]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), groups), ";")
    offsets = np.concatenate(([0], ends))[first]
    counts = [total(known.n_a[piece]) * held, total(known.n_b[piece]) * held, np.diff(offsets)]
    return [*map(pa.array, counts), pc.if_else(pa.array(held), joined, ""), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(links))]


def aligned_block(both: Tokenizers, hasher: Hasher, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, list[pa.Array]]]:
    """Align the texts of a block, each of which begins with a space: first text, end text, columns of :func:`aligned_texts`.

    Groups and links take several times the room of a text, so they come for a few texts at a time.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[1 : len(data) - 1] = (data[1:-1] == SPACE) & (data[:-2] != SPACE) & PRINTING[data[2:]]
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    _, at, piece = np.unique(piece_hashes(hasher, data, cuts), return_index=True, return_inverse=True)
    known = distinct_pieces(both, data, cuts[at], cuts[at + 1])
    first, filled = np.searchsorted(cuts, bounds), np.diff(bounds) > 1
    for low, high in ranges(bounds, BLOCK_BYTES):
        own = first[low : high + 1]
        yield low, high, aligned_texts(known, piece[own[0] : own[-1]], own - own[0], filled[low:high])


def aligned_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Tokens of two tokenizers in each text, and how they align.

    ``byte_tokenizer`` is the path of a byte-level BPE's JSON file, which
    encodes the text after a space, ``piece_model`` that of a piece model with
    byte fallback, which adds the space itself.  Both are read here and sent to
    the executors.  Strings of special tokens in a text are plain text.

    Returns doc_id, n_a, n_b, n_groups, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids
    in order, groups apart by semicolons), ``links`` (for each place where
    tokens of both end, the first's id times 2^32 plus the second's) and the
    ``block``, a number that neighbouring texts of up to about a megabyte share.
    A null or empty text has no tokens, nor has one whose tokens don't spell it.
    One row comes back for each row given; columns beside doc_id and text are
    ignored.
    """
    sources = [open(path, "rb").read() for path in (byte_tokenizer, piece_model)]
    shared = documents.sparkSession.sparkContext.broadcast(sources)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, hasher = Tokenizers(*shared.value), Hasher()
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, data, bounds in text_blocks(batch.column("text"), SHARED_BYTES):
                ids = batch.column("doc_id").slice(start, end - start)
                data, bounds = np.insert(data, bounds[:-1], SPACE), bounds + np.arange(len(bounds))
                for low, high, aligned in aligned_block(both, hasher, data, bounds):
                    columns = [ids.slice(low, high - low), pa.array(np.full(high - low, block)), *aligned]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *re.findall(r"(\w+) \w", ALIGNED)])
                    block += 1

    fields = [documents.schema["doc_id"], *T._parse_datatype_string(ALIGNED).fields]
    return documents.select("doc_id", "text").mapInArrow(encode, T.StructType(fields))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds how common a document's links are; ``links`` and ``block`` go.

    A pair of ids counts as often as it is linked in all documents.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` is the
    number of links whose pair no other pair of the same second id exceeds.
    Blocks ask for the count of each pair once, so frequent pairs cost no more
    than rare ones.
    """
    aligned = saved(aligned)
    asked = saved(aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("n")), LINKED_TEXTS)
    counts = asked.groupBy("link").agg(F.sum("n").alias("n")).withColumn("second", F.col("link").bitwiseAND((1 << 32) - 1))
    most = counts.groupBy("second").agg(F.max("n").alias("most"))
    rated = counts.join(most, "second").select("link", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = asked.select("block", "link").join(rated, "link")
    kept = [f for f in aligned.schema.fields if f.name not in ("block", "links")]
    names = [f.name for f in kept]

    def rate(documents: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["link"].to_numpy())
        known = answers["link"].to_numpy()[order]
        lists = documents["links"].combine_chunks()
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
        at = order[np.searchsorted(known, lists.flatten().to_numpy())]
        sums = [np.diff(np.concatenate(([0], np.cumsum(answers[c].to_numpy().astype(np.int64)[at])))[ends]) for c in ("best", "n")]
        return pa.Table.from_arrays([*(documents[c] for c in names), *map(pa.array, sums)], names=[*names, "n_best", "count_sum"])

    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return saved(aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(rate, schema), LINKED_TEXTS)
