"""Passwords, keys and tokens in texts.

Three patterns find what is written like a secret.  A small convolutional
network over characters judges every other string that could be a key, together
with the text around it.  It learns from labelled findings; part of them is held
out, to turn its output into a probability and to set the threshold that still
finds the wanted share of secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")
CANDIDATE = re.compile("[A-Za-z0-9+/_.=-]{12,}")
KINDS = ("assign", "access", "hex", "learned")

#: Characters before and after a candidate that the network sees.
BEFORE, AFTER = 24, 8
#: Neighbouring characters that a filter spans.
WIDTH = 5
#: Codes: 0 to 128 for a candidate's characters, as many for those around it, and a gap between windows.
CODES = 129
GAP = 2 * CODES
#: Positions that are computed at once.
STEP = 1 << 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, first character and end of what the patterns find, in order."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def candidate_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Strings with a digit that could be keys and don't overlap what is known."""
    starts = [start for _, start, _ in known]
    reach = [0, *accumulate((end for _, _, end in known), max)]
    found = (m.span() for m in CANDIDATE.finditer(text) if re.search("[0-9]", m[0]))
    return [(low, high) for low, high in found if reach[bisect_left(starts, high)] <= low]


def window(text: str, start: int, end: int) -> np.ndarray:
    """Codes of a candidate and its surroundings, then a gap."""
    low = max(0, start - BEFORE)
    codes = np.frombuffer(text[low : end + AFTER].encode("utf-32-le"), np.uint32)
    codes = np.minimum(codes, CODES - 1).astype(np.int64)
    codes[: start - low] += CODES
    codes[end - low :] += CODES
    return np.append(codes, np.full(WIDTH - 1, GAP))


@dataclass
class SecretModel:
    """Filters (place, code, filter), their weights, and how outputs become probabilities."""

    filters: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 2.0

    def responses(self, codes: np.ndarray) -> np.ndarray:
        """Each filter at each place but the last few, along the last axis of ``codes``."""
        count = codes.shape[-1] - WIDTH + 1
        found = sum(self.filters[k][codes[..., k : k + count]] for k in range(WIDTH))
        found[codes[..., :count] == GAP] = 0
        return np.maximum(found, 0, out=found)

    def outputs(self, windows: list[np.ndarray]) -> np.ndarray:
        """The network's output for windows of any length."""
        strongest = np.zeros((len(windows), self.filters.shape[2]), np.float32)
        codes = np.concatenate([*windows, np.full(WIDTH, GAP)])
        owner = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
        for low in range(0, len(owner), STEP):
            own = owner[low : low + STEP]
            begins = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            best = np.maximum.reduceat(self.responses(codes[low : low + len(own) + WIDTH - 1]), begins, axis=0)
            strongest[own[begins]] = np.maximum(strongest[own[begins]], best)
        return strongest @ self.weights[:-1] + self.weights[-1]

    def probabilities(self, windows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.outputs(windows) + self.offset, -40, 40))) if windows else np.empty(0)


def fit(windows: list[np.ndarray], secret: np.ndarray, filters: int, epochs: int, seed: int) -> SecretModel:
    """Fit filters and weights together, in small batches, with Adam."""
    rng = np.random.default_rng(seed)
    model = SecretModel(rng.normal(0, 0.1, (WIDTH, GAP + 1, filters)).astype(np.float32), rng.normal(0, 0.3, filters + 1).astype(np.float32))
    model.filters[:, GAP] = 0
    codes = np.full((len(windows), max(map(len, windows)) + WIDTH), GAP)
    for row, own in zip(codes, windows):
        row[: len(own)] = own
    parameters = [model.filters, model.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 128)):
            found = model.responses(codes[batch])
            at = found.argmax(axis=1)
            strongest = np.take_along_axis(found, at[:, None], axis=1)[:, 0]
            error = 1 / (1 + np.exp(-np.clip(strongest @ model.weights[:-1] + model.weights[-1], -40, 40))) - secret[batch]
            error /= len(batch)
            # Only the place where a filter responds most has a share in the output.
            share = np.where(strongest > 0, error[:, None] * model.weights[:-1], 0)
            slope = np.zeros_like(model.filters)
            for k in range(WIDTH):
                np.add.at(slope[k], (np.take_along_axis(codes[batch], at + k, axis=1), np.arange(filters)), share)
            slope[:, GAP] = 0
            step += 1
            for p, g, (mean, square) in zip(parameters, (slope, np.append(error @ strongest, error.sum())), moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def calibrate(model: SecretModel, windows: list[np.ndarray], secret: np.ndarray, recall: float) -> None:
    """Fit probabilities to held-out findings, and set the highest threshold that finds a share of ``recall`` of the secrets."""
    x = np.stack([model.outputs(windows), np.ones(len(windows))], axis=1)
    # Targets just inside 0 and 1 keep the fit finite where outputs tell all findings apart.
    hits = secret.sum()
    target = np.where(secret == 1, (hits + 1) / (hits + 2), 1 / (len(secret) - hits + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
    model.slope, model.offset = map(float, w)
    found = np.sort(model.probabilities(windows)[secret == 1])[::-1]
    model.threshold = float(found[int(np.ceil(recall * len(found))) - 1])


def train(findings: DataFrame, recall: float = 0.95, sample: int = 8_000, longest: int = 200, filters: int = 32, epochs: int = 12) -> SecretModel | None:
    """Learn from labelled findings: ``text``, ``start`` and ``end`` in characters, and ``secret`` (0 or 1).

    At most ``sample`` findings of up to ``longest`` characters are drawn by a
    hash; every fourth is held out for calibration.  Findings with a null or with
    a place outside their text are left out.  None comes back if secrets or
    other findings are missing on either side.
    """
    usable = findings.where(
        (F.col("start") >= 0) & (F.col("end") > F.col("start")) & (F.col("end") <= F.length("text")) & (F.col("end") - F.col("start") <= longest) & F.col("secret").isin(0, 1)
    )
    low = F.greatest(F.col("start") - BEFORE, F.lit(0)).cast("int")
    near = F.substring("text", low + 1, (F.col("end") + AFTER - low).cast("int"))
    drawn = usable.select(near.alias("text"), (F.col("start") - low).alias("start"), (F.col("end") - low).alias("end"), F.col("secret").cast("int").alias("secret"))
    rows = drawn.orderBy(F.xxhash64("text", "start", "end"), "text", "start", "end", "secret").limit(sample).collect()
    windows, secret = [window(r.text, r.start, r.end) for r in rows], np.array([r.secret for r in rows])
    held = np.arange(len(rows)) % 4 == 3
    if any(len(np.unique(secret[part])) < 2 for part in (held, ~held)):
        return None
    model = fit([w for w, h in zip(windows, held) if not h], secret[~held], filters, epochs, seed=0)
    calibrate(model, [w for w, h in zip(windows, held) if h], secret[held], recall)
    return model


def find_secrets(documents: DataFrame, model: SecretModel | None) -> DataFrame:
    """doc_id and ``secrets``: kind, start, end (in characters, exclusive) and probability of each secret, by start.

    Kinds are ``assign`` (a value given to a password, secret, token or API key),
    ``access`` (an access key id), ``hex`` (16 or more hexadecimal digits) and
    ``learned``, what the model adds; without a model nothing is added.  What a
    pattern finds has probability 1.  A null or empty text has no secrets.  One
    row comes back for each row given; columns beside doc_id and text are ignored.
    """
    span = "array<struct<kind: string, start: int, end: int, probability: double>>"
    fields = T.StructType([documents.schema["doc_id"], T.StructField("secrets", T._parse_datatype_string(span))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places, windows = [], [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                known = pattern_spans(text)
                found.append([(*span, 1.0) for span in known])
                for place in candidate_spans(text, known) if model else []:
                    places.append((row, *place))
                    windows.append(window(text, *place))
            for (row, *place), p in zip(places, model.probabilities(windows).tolist() if windows else []):
                if p >= model.threshold:
                    found[row].append(("learned", *place, p))
            spans = [[dict(zip(("kind", "start", "end", "probability"), s)) for s in sorted(own, key=lambda s: (s[1], KINDS.index(s[0])))] for own in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(scan, fields)
