"""Repeated phrases and substrings against a direct search of all windows."""

import hashlib
import random

from ruletag.llm.phrases import remove_repeated_phrases, streamed
from ruletag.llm.substrings import remove_repeated_substrings


def odd_texts():
    """Made-up texts: copies, shared passages, tiny alphabets, periodic, empty and null texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts = [None, "", "  ", "a" * 400, "a" * 90, "ab " * 100, passage, passage + " end", "x\x1cy\xa0z " * 30]
    for i in range(60):
        words = rng.choices(vocabulary[:3] if i % 7 == 0 else vocabulary, k=rng.randint(1, 150))
        if i % 3 == 0:
            at = rng.randint(0, len(words))
            cut = rng.randint(0, 20)
            words[at:at] = passage.split()[cut : cut + rng.randint(10, 40)]
        texts.append("\t\n"[i % 2].join([" ".join(words[:50]), " ".join(words[50:])]))
    texts += [texts[20], texts[20], texts[21] + " tail"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def covered(sequences, size):
    first = {}
    for doc, s in sequences:
        for i in range(len(s) - size + 1):
            first.setdefault(s[i : i + size], doc)
    for doc, s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - size + 1):
            if first[s[i : i + size]] < doc:
                gone[i : i + size] = [True] * size
        yield doc, s, gone


def test_phrases(spark):
    rows = odd_texts()
    got = {r.doc_id: r for r in remove_repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for doc, words, gone in covered([(d, tuple((t or "").encode().split())) for d, t in rows], 13):
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), sum(gone)), doc
        assert got[doc].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_substrings(spark):
    rows = odd_texts()
    table = spark.createDataFrame([(t, d, "x") for d, t in rows], "text string, doc_id long, places string")
    got = {r.doc_id: r for r in remove_repeated_substrings(table).collect()}
    assert len(got) == len(rows)
    for doc, data, gone in covered([(d, (t or "").encode()) for d, t in rows], 50):
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans) == (len(data), sum(gone), spans), doc
        assert got[doc].kept == bytes(b for b, g in zip(data, gone) if not g)


def test_keys_that_repeat_or_lack(spark):
    """Made-up rows: one doc_id with two texts, rows without doc_id, and an empty table."""
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text), (1, "short"), (2, text), (2, text), (None, text)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_phrases(table).collect())
    assert got == [(0, 30, 0), (1, 1, 0), (1, 30, 0), (2, 30, 30), (2, 30, 30)]
    assert remove_repeated_substrings(table.limit(0)).collect() == []


def test_crowded_phrase_is_streamed():
    """One phrase in 5,000 documents between phrases of other shards."""
    read = []

    def rows():
        for shard, text, n in ((1, "a b c", 1), (2, "c d e", 5_000), (3, "e f g", 2)):
            for doc_id in range(n):
                read.append(doc_id)
                yield shard, doc_id, 4, text

    pieces = streamed(rows(), 3, most=500)
    found = next(pieces)
    assert len(read) < 200
    found += [hit for piece in pieces for hit in piece]
    assert found == [(doc_id, 4) for doc_id in range(1, 5_000)] + [(1, 4)]
