"""A toxicity score that mentions of a group don't move.

A logistic model over the words that tell labelled texts apart.  While it is
fitted, every identity term in a labelled text is swapped for each other term
and for a neutral word, and the squared change of the score is a penalty beside
the loss.  A term that merely occurs in toxic texts so gains no weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"\w+")
#: Words that name groups of people, by origin, faith, sex, age, orientation and disability.
IDENTITY_TERMS = (
    "african american arab asian atheist black blind buddhist catholic christian deaf disabled elderly european female "
    "gay hindu hispanic immigrant immigrants indigenous jew jewish jews latino lesbian male man men mexican migrant "
    "migrants muslim muslims old queer refugee refugees straight trans transgender white woman women young"
).split()


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of each word that a text holds, and the score of a text with none, both as log odds."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[w] for w in self.weights.keys() & words_of(text))
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def word_sets(texts: DataFrame) -> DataFrame:
    """doc_id, toxic and the distinct words of each text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([sorted(words_of(t.as_py())) for t in batch.column("text")], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), words], names=["toxic", "words"])

    return texts.select("toxic", "text").mapInArrow(split, "toxic int, words array<string>")


def fit(rows: np.ndarray, toxic: np.ndarray, identity: np.ndarray, ridge: float, fairness: float) -> np.ndarray:
    """Weights, the bias last, by Newton's method.  ``identity``: columns of identity terms."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    penalty = np.diag(np.r_[np.full(rows.shape[1], ridge), 1e-6])
    # Mentions swapped for the neutral word change the score by w_i, for term j by w_i - w_j.
    mentions = 1 + rows[:, identity].sum(axis=0)
    for i, count in zip(identity, mentions):
        penalty[i, i] += fairness * count
        for j in identity[identity != i]:
            penalty[[i, j], [i, j]] += fairness * count / len(identity)
            penalty[[i, j], [j, i]] -= fairness * count / len(identity)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(
    documents: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 400, ridge: float = 0.05, fairness: float = 1.0
) -> ToxicityModel:
    """Fit the model on at most ``sample`` labelled documents, drawn by a hash of their doc_id.

    The driver holds ``sample`` times ``features`` numbers at most.  Labels
    other than 0 and 1, and documents without a label, are left out.  With no
    usable label every text scores 0.5.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sets = word_sets(texts).cache()
    try:
        total, bad = sets.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        if not total:
            return ToxicityModel({}, 0.0)
        counts = sets.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
        odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (total - bad + 1))
        told = F.abs(odds) * F.sqrt("n")
        best = counts.where("n >= 3").orderBy(told.desc(), "word").limit(features).select("word").collect()
        names = sorted({r.word for r in best} | set(IDENTITY_TERMS))
        place = {w: i for i, w in enumerate(names)}
        chosen = F.array(*map(F.lit, names))
        held = sets.select("toxic", F.array_intersect("words", chosen).alias("words")).collect()
    finally:
        sets.unpersist()
    rows = np.zeros((len(held), len(names)))
    for row, r in zip(rows, held):
        row[[place[w] for w in r.words]] = 1
    identity = np.array([place[w] for w in IDENTITY_TERMS])
    w = fit(rows, np.array([r.toxic for r in held], float), identity, ridge, fairness)
    return ToxicityModel(dict(zip(names, w[:-1].tolist())), float(w[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) of every whole text.

    A null or empty text gets the score of a text without known words.  One row
    comes back for each row given; columns beside doc_id and text are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])
    scored = documents.select("doc_id", "text").mapInArrow(judge, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
