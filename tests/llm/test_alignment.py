"""Aligning the tokens of two public tokenizers on made-up texts, against whole texts encoded one by one."""

import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from ruletag.llm.alignment import ByteTokens, PieceTokens, Tokenizers, aligned_block, aligned_tokens, with_link_counts
from ruletag.llm.tokens import BLOCK_BYTES, Hasher

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["'s", "▁", "𓀀", " ", "　", "\x1c", "\x85", "中", "<|endoftext|>", "<s>", "\r\n", "  ", "👍", "ﬁ", "\x00", "ß ", " the", "Ａ"]


def plain_groups(a, b, text):
    """The groups of a text as lists of ids, from its tokens' bytes alone."""
    if not text:
        return []
    sides = []
    for tokens, ids in ((a, a.tokenizer.encode(" " + text, add_special_tokens=False).ids), (b, b.processor.encode(text))):
        if b"".join(tokens.decoded[i] for i in ids) != (" " + text).encode():
            return []
        sides.append(dict(zip(accumulate(len(tokens.decoded[i]) for i in ids), ids)))
    cuts = sorted(sides[0].keys() & sides[1].keys())
    groups = [[[], []] for _ in cuts]
    for side, ends in enumerate(sides):
        for end, i in ends.items():
            groups[bisect_left(cuts, end)][side].append(i)
    return groups


def test_alignment(spark):
    rng = random.Random(8)
    parts = [*"ab é\n\t  .,1", *ODD]
    texts = [None, "", " ", "▁", "x" * 70_000, "many words " * 30_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(600)]
    a, b = (kind(open(path, "rb").read()) for kind, path in zip((ByteTokens, PieceTokens), FILES))
    table = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = {r.doc_id: r for r in with_link_counts(aligned_tokens(table, *FILES)).collect()}
    groups = [plain_groups(a, b, t) for t in texts]
    count = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    most = defaultdict(int)
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    for i, own in enumerate(groups):
        r, links = got[i], [(x[-1], y[-1]) for x, y in own]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in own), texts[i][:80]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own))
        assert (r.n_best, r.count_sum) == (sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links))


def test_alignment_of_few_rows(spark):
    assert with_link_counts(aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES)).collect() == []
    rows = with_link_counts(aligned_tokens(spark.createDataFrame([(1, None), (1, "a b"), (1, "a b")], "doc_id long, text string"), *FILES)).collect()
    assert sorted((r.n_groups, r.count_sum) for r in rows) == [(0, 0), (2, 4), (2, 4)]


def test_results_of_a_large_block_come_in_parts():
    """Groups and links take several times the room of a text, so they come for about a megabyte at a time."""
    both = Tokenizers(*(open(path, "rb").read() for path in FILES))
    texts = [b" many words" * 10_000] * 30
    bounds = np.cumsum([0, *map(len, texts)])
    parts = list(aligned_block(both, Hasher(), np.frombuffer(b"".join(texts), np.uint8), bounds))
    assert [i for low, high, _ in parts for i in range(low, high)] == list(range(len(texts)))
    assert max(bounds[high] - bounds[low] for low, high, _ in parts) <= BLOCK_BYTES
    assert all(len(column) == high - low for low, high, columns in parts for column in columns)


def test_blocks_hold_about_a_megabyte(spark):
    """Links of a block are rated together, so a block's size bounds the memory of that step."""
    texts = spark.range(0, 30, 1, 1).selectExpr("id AS doc_id", "repeat('many words ', 10000) AS text")
    blocks = aligned_tokens(texts, *FILES).groupBy("block").count().collect()
    assert sum(r["count"] for r in blocks) == 30
    assert max(r["count"] for r in blocks) * 110_001 <= BLOCK_BYTES
