"""Hard negatives: vectors of another label that score almost as high as a positive.

Every anchor is compared with all rows, block by block.  Within a block, rows of
similar length form a bucket with a sorted list of values for each coordinate.
How high a score must be bounds the angle between a row and the anchor, and so
the values that the row can have in the anchor's largest coordinates.  Only
rows within all these ranges are scored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ruletag.llm.scratch import saved

#: Numbers that the rows or the anchors of a block hold at most, give or take how ids are spread.
BLOCK_VALUES = 1 << 21
BUCKET_ROWS = 1024
#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 4
ROUNDING = 1e-9


class Bucket:
    """Rows of similar length, and the order of their directions along each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        directions = vectors / np.where(lengths == 0, 1, lengths)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.values = np.take_along_axis(directions, self.order, axis=0)

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows whose inner product with ``anchor`` may be ``least`` or more."""
        length = np.sqrt(anchor @ anchor)
        if least <= 0:
            return slice(None)
        if least > length * self.longest * (1 + ROUNDING):
            return slice(0)
        angle = np.arccos(min(1.0, least / (length * self.longest)))
        found = np.zeros(len(self.ids), np.int8)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        for f in focus:
            own = np.arccos(np.clip(anchor[f] / length, -1, 1))
            low, high = np.cos(min(np.pi, own + angle)) - ROUNDING, np.cos(max(0.0, own - angle)) + ROUNDING
            found[self.order[np.searchsorted(self.values[:, f], low) : np.searchsorted(self.values[:, f], high, "right"), f]] += 1
        return np.flatnonzero(found == len(focus))

    def scores(self, anchor: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """ids, labels and scores of all rows that score ``least`` or more."""
        rows = self.feasible(anchor, least)
        scores = (self.vectors[rows] @ anchor).astype(np.int64)
        high = scores >= least
        return self.ids[rows][high], self.labels[rows][high], scores[high]


def matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Buckets of falling length."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    parts = (order[i : i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS))
    return [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


def first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` highest scores; of equal ones those with the smallest ids."""
    return np.lexsort((ids, -scores))[:count]


def best_of_label(rows: pa.Table, anchors: pa.Table, count: int) -> pa.Table:
    """For each anchor the ``count`` best other rows of its label."""
    found = []
    if rows.num_rows and anchors.num_rows:
        ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows)
        by_label = {label: buckets(ids[own], labels[own], vectors[own]) for label in np.unique(labels) for own in [labels == label]}
        for anchor_id, label, anchor in zip(anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors)):
            best_ids, best, least = np.empty(0, np.int64), np.empty(0, np.int64), -np.inf
            for bucket in by_label.get(label, []):
                more_ids, _, more = bucket.scores(anchor, least)
                other = more_ids != anchor_id
                best_ids, best = np.append(best_ids, more_ids[other]), np.append(best, more[other])
                top = first(best_ids, best, count)
                best_ids, best = best_ids[top], best[top]
                least = best[-1] if len(best) == count else -np.inf
            found.append((np.full(len(best), anchor_id), best_ids, best))
    return as_table(found, ["anchor_id", "positive_id", "positive_score"])


def best_below(rows: pa.Table, anchors: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """For each anchor and positive score the ``count`` best rows of other labels within ``low`` to ``high`` percent of it."""
    found = []
    if rows.num_rows and anchors.num_rows:
        parts = buckets(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows))
        for anchor_id, label, positives, anchor in zip(
            anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), anchors["positive_scores"].to_pylist(), matrix(anchors)
        ):
            hits = [part.scores(anchor, min(positives) * low / 100 - ROUNDING) for part in parts]
            ids, labels, scores = (np.concatenate(x) for x in zip(*hits))
            ids, scores = ids[labels != label], scores[labels != label]
            for positive in positives:
                near = np.flatnonzero((100 * scores >= low * positive) & (100 * scores <= high * positive))
                near = near[first(ids[near], scores[near], count)]
                found.append((np.full(len(near), anchor_id), np.full(len(near), positive), ids[near], scores[near]))
    return as_table(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def as_table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64) for _ in names]
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=names)


def in_blocks(rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` on every block of rows with every block of anchors of the same dimension.

    There are several blocks of rows for each core, or more if they would hold
    over BLOCK_VALUES numbers.
    """
    sizes = lambda df: df.agg(F.coalesce(F.sum("dimension"), F.lit(0))).first()[0]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks, anchor_blocks = max(4 * cores, sizes(rows) // BLOCK_VALUES + 1), sizes(anchors) // BLOCK_VALUES + 1

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int")).withColumn(other, every)

    key = ["dimension", "row_block", "anchor_block"]
    left = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(key)
    return left.cogroup(dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(key)).applyInArrow(search, schema)


def ranked(found: DataFrame, key: list[str], score: str, other: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key by falling score and rising id, with their rank."""
    order = Window.partitionBy(key).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``low`` to ``high`` percent of the positive.

    ``vectors`` has vec_id, label and embedding, ``is_anchor`` tells its anchors.
    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product with the anchor, exact below 2^53.  An anchor's positives are the
    ``positives`` best other rows of its label.  Of equal scores the smaller
    vec_id comes first.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; fewer rows where fewer qualify, none for a positive with
    a negative score.  Rows with a null id or label, or with a null or
    non-finite component, take no part.  Of rows that repeat a vec_id the one
    with the least label and vector counts.  Vectors of different dimensions
    are never compared.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    rows = saved(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("dimension")))
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    same = in_blocks(rows, anchors, lambda r, a: best_of_label(r, a, positives), "anchor_id long, positive_id long, positive_score long")
    found = saved(ranked(same, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    wanted = found.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    schema = "anchor_id long, positive_score long, negative_id long, negative_score long"
    below = in_blocks(rows, saved(anchors.join(wanted, "vec_id")), lambda r, a: best_below(r, a, negatives, low, high), schema)
    best = ranked(below, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return found.join(best, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
