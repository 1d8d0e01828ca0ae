"""SimHash groups against a comparison of all pairs."""

import random

import xxhash

from ruletag.llm.components import components
from ruletag.llm.simhash import near_duplicates, near_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most):
    """The smallest key that each (key, fingerprint) reaches."""
    group = {k: k for k, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= most and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def test_documents(spark):
    rng = random.Random(3)
    words = [f"wörd{i}" for i in range(400)]
    texts = [None, "", " \t", "one", "ONE", "two words", "É a b c", "é a b c"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(3, 500))
        texts += [" ".join(base), "\n".join(base).upper(), " ".join(base[:-1] + ["other"])]
        for _ in range(4):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rows = list(enumerate(texts, -3))
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [(d, plain_fingerprint(t)) for d, t in rows]
    groups = plain_groups(prints, 3)
    assert {d: (r.fingerprint, r.component_id) for d, r in got.items()} == {d: (f"{p:016x}", groups[d]) for d, p in prints}


def test_links_join_dense_and_chained_fingerprints(spark, monkeypatch):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for center in list(prints)[:3]:
        at = center
        for _ in range(60):
            for _ in range(rng.randint(1, 4)):
                at ^= 1 << rng.randrange(64)
            prints |= {at, at ^ 1, center ^ (1 << rng.randrange(64))}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = plain_groups([(s, p) for s, p in zip(signed, prints)], 3)
    for group in (1 << 15, 7):
        monkeypatch.setattr("ruletag.llm.simhash.GROUP", group)
        links = near_links(spark.createDataFrame([(s,) for s in signed], "bits long"), 3)
        roots = {r.node: r.root for r in components(links).collect()}
        assert {s: roots.get(s, s) for s in signed} == want


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert near_duplicates(table.limit(0)).collect() == []
    assert [r.component_id for r in near_duplicates(table).collect()] == [1, 1, 1]
