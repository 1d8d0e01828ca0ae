"""Hard negatives on small made-up vectors, against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from ruletag.llm import negatives
from ruletag.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows, every):
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = min(usable.get(i, (math.inf, ())), (label, tuple(math.floor(256 * x) for x in vector)))
    for a, (label, anchor) in usable.items():
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, own) for i, (own, v) in usable.items() if len(v) == len(anchor))
            for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
                near = [(n, i) for n, i, own in scored if own != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
                yield from ((a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1))


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BUCKET_ROWS", 16)
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(0, None, 1), (1, [1.0, None], 1), (2, [math.nan] * 6, 1), (3, [math.inf] * 6, 2), (None, centres[0], 1), (5, centres[0], None), (6, [], 1)]
    for i in range(10, 700):
        near = [rng.choice([0.25, 1, 1, 3]) * (x + rng.gauss(0, 0.1)) / 4 for x in rng.choice(centres)]
        rows.append((i, near if i % 9 else [0.5] * 6 if i % 2 else near[:4], rng.randrange(3)))
    rows += [(20, [0.0] * 6, 0), (20, [0.0] * 6, 0), (700, [0.0] * 6, 1), (701, [0.0] * 6, 2)]
    # Floats as the table stores them.
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(4).cache()
    stored = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    got = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    want = sorted(plain_negatives(stored, 10))
    assert len(want) > 500 and got == want
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_ranges_leave_few_rows_to_score():
    """Close neighbours are found among far fewer rows than there are."""
    import numpy as np

    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(1000, 8)) * 256
    bucket = negatives.Bucket(np.arange(1000), np.zeros(1000), vectors, np.sqrt((vectors**2).sum(axis=1)))
    anchor = vectors[3] / 2
    least = 0.97 * np.sqrt(anchor @ anchor) * bucket.longest
    rows = bucket.feasible(anchor, least)
    assert len(rows) < 200 and set(np.flatnonzero(vectors @ anchor >= least)) <= set(rows)
