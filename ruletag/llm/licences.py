"""Finding licence notices in documents.

Every window of a text, in sizes that fit the notices, gets eight minimum
hashes over its five-word shingles; a notice is retrieved where one of them
agrees.  A window that holds 80 % of a notice of its size has a Jaccard
similarity of two thirds at least, so it is retrieved with a probability of
1 - (1/3)^8 = 0.9998.  The notice's shingles near that window are then counted
exactly.  A notice under five words is one shingle of its own length, looked up
as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ruletag.llm.tokens import Hasher, mixed, owners, plain_words, text_blocks

SHINGLE = 5
HASHES = 8
FILTER_BITS = 1 << 16
#: Whole licences, so that one without its opening is found too.  A file is named by licence and, after "_", version.
TEXTS = tuple(
    (file.name.removesuffix(".txt").partition("_")[0], file.read_text(encoding="utf-8"))
    for file in sorted(files("ruletag.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
)
#: Common notices, as licences and their guides word them, and whole licences.
NOTICES = (
    ("All rights reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL", "licensed under the GNU General Public License"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    *TEXTS,
)


def minimum_hashes(shingles: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Hash function, window size and the minima of all windows; ``sizes`` are ascending powers of two."""
    for k in range(HASHES):
        low, reach = mixed(shingles ^ np.uint64(k + 1)), 1
        for size in sizes:
            while reach < size:
                low = np.minimum(low[:-reach], low[reach:])
                reach *= 2
            yield k, size, low


def scan_licences(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = 0.8) -> DataFrame:
    """Notices in documents: doc_id, licence, containment, first_word, the best match for each licence.

    ``containment`` is the least share of a notice's five-word shingles that
    must stand near each other; a notice under five words must be there whole.
    Case and ASCII punctuation don't matter.  Null and empty texts have no
    rows.  Repeated rows are scanned each; columns beside doc_id and text are
    ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()

        def word_sums(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            words, first, _, _ = plain_words(hasher, data, bounds)
            return hasher.sums(words), first

        held, short = [], []
        for licence, notice in notices:
            data = np.frombuffer(notice.encode(), np.uint8)
            sums, _ = word_sums(data, np.array([0, len(data)]))
            own = hasher.windows(sums, SHINGLE)
            if len(own):
                held.append((licence, np.unique(own), 1 << int(np.log2(len(np.unique(own)))), own))
            elif len(sums) > 1:
                short.append((licence, len(sums) - 1, hasher.windows(sums, len(sums) - 1)[0]))
        sizes = sorted({size for _, _, size, _ in held})
        bands: dict[tuple[int, int, int], set[int]] = {}
        filters = {(k, size): np.zeros(FILTER_BITS, bool) for k in range(HASHES) for size in sizes}
        for i, (_, _, fits, ordered) in enumerate(held):
            for k, size, low in minimum_hashes(ordered, [fits]):
                for value in low.tolist():
                    bands.setdefault((k, size, value), set()).add(i)
                    filters[k, size][value % FILTER_BITS] = True

        for batch in batches:
            for row, _, data, bounds in text_blocks(batch.column("text")):
                sums, first = word_sums(data, bounds)
                whole, owner = owners(first, SHINGLE)
                # Texts too short for a share of a notice need no window of its size; the last text gets room for a window.
                fitting = [s for s in sizes if s * containment <= np.diff(first).max()]
                found = np.append(hasher.windows(sums, SHINGLE), np.zeros(max(fitting, default=0), np.uint64))
                text = np.full(len(found), -1)
                text[whole] = owner
                near: set[tuple[int, int, int]] = set()
                for k, size, low in minimum_hashes(found, fitting):
                    for at in np.flatnonzero(filters[k, size][(low % np.uint64(FILTER_BITS)).astype(np.int64)]):
                        for i in bands.get((k, size, int(low[at])), ()):
                            near.add((i, int(text[at]), int(at) // size * size))
                best: dict[tuple[int, str], tuple[float, int]] = {}
                for i, doc, at in near:
                    licence, own, _, _ = held[i]
                    a, b = max(0, at - len(own)), at + 3 * len(own)
                    there = a + np.flatnonzero(np.isin(found[a:b], own) & (text[a:b] == doc))
                    share = len(np.unique(found[there])) / len(own)
                    if doc >= 0 and share >= containment:
                        place = int(there[0] - first[doc])
                        best[doc, licence] = max(best.get((doc, licence), (0.0, 0)), (share, -place))
                for licence, size, value in short:
                    inside, owner = owners(first, size)
                    there = hasher.windows(sums, size)[inside] == value
                    for doc, at in zip(owner[there].tolist(), inside[there].tolist()):
                        best[doc, licence] = max(best.get((doc, licence), (0.0, 0)), (1.0, int(first[doc]) - at))
                if best:
                    docs, names = zip(*best)
                    shares, places = zip(*best.values())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(np.array(docs) + row)), pa.array(names), pa.array(shares), pa.array([-p for p in places])],
                        names=["doc_id", "licence", "containment", "first_word"],
                    )

    schema = T.StructType(
        [
            T.StructField("doc_id", documents.schema["doc_id"].dataType),
            T.StructField("licence", T.StringType()),
            T.StructField("containment", T.DoubleType()),
            T.StructField("first_word", T.LongType()),
        ]
    )
    return documents.select("doc_id", "text").mapInArrow(scan, schema)
