"""Removing byte strings that an earlier document already holds.

The order of suffixes is never built for the whole corpus: suffixes are dealt
into buckets by a sampled position inside them, each sampled position is named
once by the text around it, and only suffixes that such names can't tell apart
are compared to their full depth (see ``repeats``).
"""

from __future__ import annotations

import hashlib
import numpy as np
from pyspark.sql import DataFrame

from ruletag.llm.repeats import repeated_windows, without_windows
from ruletag.llm.tokens import Units


def kept_bytes(data: np.ndarray, unit: Units, gone: np.ndarray, a: int, b: int) -> tuple:
    cut = gone[a:b]
    spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
    kept = data[a:b][~cut].tobytes()
    return b - a, int(cut.sum()), spans, hashlib.sha256(kept).hexdigest(), kept


def remove_repeated_substrings(documents: DataFrame, size: int = 50, grams: tuple[int, ...] = (20, 38)) -> DataFrame:
    """Remove every byte covered by a ``size``-byte string that also starts under a smaller doc_id.

    Texts are judged as given, not as left after removal, and no match crosses
    documents.  Returns doc_id, n_bytes, n_removed, n_spans (runs removed),
    kept_sha256 and kept (the remaining bytes; a cut may fall inside a
    character).  A null text is empty.  Rows without doc_id come back whole and
    count for no other row; rows that repeat a doc_id come back once each.
    Columns beside doc_id and text are ignored.
    """
    repeated = repeated_windows(documents, size, (*grams, size), words=False)
    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return without_windows(documents, repeated, size, False, kept_bytes, schema)
