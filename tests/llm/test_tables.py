"""Line dedup, mixing and web archives on small made-up tables."""

import base64
import hashlib
import random

from pyspark.sql import functions as F

from ruletag.llm import lines
from ruletag.llm.lines import remove_repeated_lines
from ruletag.llm.mixing import ATTRIBUTES, mix, rake, tempered
from ruletag.llm.warc import captured_pages, captures, read_records, write_archives


def shingle_set(line):
    words = line.lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_line_dedup(spark):
    rng = random.Random(6)
    texts, pool = [None, "", "\n", "a\n\na\n A ", "a b c\nb a c"], []
    for _ in range(60):
        lines = []
        for _ in range(rng.randint(1, 6)):
            if pool and rng.random() < 0.5:
                words = list(rng.choice(pool))
                for _ in range(rng.randint(0, 2)):
                    at = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
                    words[at : at + 1] = rng.choice([[], ["new"], [words[at], "more"]])
                    words = words or ["x"]
            else:
                words = [f"v{rng.randrange(900)}" for _ in range(rng.choice([1, 3, 5, 9, 30, 70]))]
            pool.append(words)
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_removed int")
    got = {r.doc_id: r for r in remove_repeated_lines(table).collect()}
    earlier = []
    for i, text in enumerate(texts):
        kept = []
        for line in [] if text is None else text.split("\n"):
            own = shingle_set(line)
            if not own or not any(len(own & s) >= 0.8 * len(own | s) - 1e-9 for s in earlier):
                kept.append(line)
            if own:
                earlier.append(own)
        assert got[i].text == (None if text is None else "\n".join(kept)), i
        assert got[i].n_lines - got[i].n_removed == len(kept)
    assert remove_repeated_lines(table.limit(0)).collect() == []


def test_lines_with_common_passages(spark, monkeypatch):
    """Lines that share a long passage with all others, and those near copies whose rare words are the same."""
    monkeypatch.setattr(lines, "CROWD", 3)
    passage = " ".join(f"p{i}" for i in range(40))
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(12))
    texts = [f"{passage} {own(i)}" for i in range(30)] + [f"{passage} {own(i)} more" for i in range(0, 30, 3)]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.n_removed} == set(range(30, 40))


def test_lines_of_repeated_rows(spark):
    rows = [(1, "same line"), (1, "same line"), (None, "same line"), (2, "same line\nother")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "same line"), (1, ""), (1, ""), (2, "other")]


def test_raking_meets_targets(spark):
    rng = random.Random(7)
    tokens = {(s, x): rng.uniform(1, 100) for s in "abcd" for x in "xyz"}
    targets = [{"a": 1, "b": 1, "c": 1, "d": 1}, {"x": 0.5, "y": 0.3, "z": 0.2}]
    cells = spark.createDataFrame([(*c, n) for c, n in tokens.items()], "s string, x string, n double")
    shares = {k: spark.createDataFrame([(v, float(w)) for v, w in t.items()], f"{k} string, share double") for k, t in zip("sx", targets)}
    weights = {(r.s, r.x): r.weight for r in rake(cells, shares).collect()}
    total = sum(tokens[c] * weights[c] for c in tokens)
    for k, target in enumerate(targets):
        for value, share in target.items():
            held = sum(tokens[c] * weights[c] for c in tokens if c[k] == value) / total
            assert abs(held - share / sum(target.values())) < 1e-4


def test_mix_draws_by_weight(spark):
    table = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit("five words in this text").alias("text"),
        F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"),
        F.when(F.col("id") % 3 == 0, "en").otherwise("de").alias("lang"),
        F.lit("clash").alias("weight"),
    )
    drawn = mix(table, targets={"source": {"big": 0.4, "small": 0.4, "(none)": 0.2}})
    count = {r.source: r.n for r in drawn.groupBy("source").agg(F.count("*").alias("n")).collect()}
    total = sum(count.values())
    assert all(abs(count[s] / total - share) < 0.03 for s, share in {"big": 0.4, "small": 0.4, None: 0.2}.items())
    assert set(drawn.columns) == {*table.columns, "topic", "n_tokens", "probability"}
    assert mix(table.limit(0)).collect() == []


def test_mix_keeps_its_budget_beside_a_rare_source(spark):
    """One source of 40 short documents beside 40,000 others."""
    table = spark.range(40_040).select(
        F.col("id").alias("doc_id"),
        F.lit("five words in this text").alias("text"),
        F.when(F.col("id") < 40, "rare").otherwise(F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
        F.lit("en").alias("lang"),
    )
    for budget in (None, 50_000):
        count = {r.source: r.n for r in mix(table, powers={"source": 0.5}, budget=budget).groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
        wanted = budget or 5 * 40_040
        assert abs(sum(count.values()) / wanted - 1) < 0.03
        assert abs(count["rare"] / wanted - 40**0.5 / (40**0.5 + 4 * 10_000**0.5)) < 0.005


def test_mix_gives_each_of_many_sources_its_share(spark):
    """600 sources of 100 documents and 1,400 of one."""
    table = spark.range(61_400).select(
        F.col("id").alias("doc_id"),
        F.lit("five words in this text").alias("text"),
        F.when(F.col("id") < 60_000, F.concat(F.lit("large"), F.col("id") % 600)).otherwise(F.concat(F.lit("small"), "id")).alias("source"),
        F.lit("en").alias("lang"),
    )
    drawn = mix(table, powers={"source": 0.5}).groupBy(F.col("source").startswith("small").alias("small")).agg(F.sum("n_tokens").alias("n"))
    count = {r.small: r.n for r in drawn.collect()}
    assert abs(count[True] / sum(count.values()) - 1_400 / (1_400 + 600 * 10)) < 0.01
    named = mix(table, targets={"source": {"large1": 1.0, "absent": 1.0}}, budget=5_000)
    assert {r.source for r in named.select("source").distinct().collect()} == {"large1"}


def test_tempered_shares(spark):
    cells = spark.createDataFrame([("a", 100.0), ("b", 25.0)], "source string, n double")
    assert {r.source: r.share for r in tempered(cells, "source", 0.5).collect()} == {"a": 10.0, "b": 5.0} and ATTRIBUTES[0] == "source"


def test_archives_round_trip(spark, tmp_path):
    """Made-up pages, one of which looks like an archive itself."""
    html = [None, "", "<p>é</p>", "<p>é</p>", "WARC/1.1\r\nWARC-Type: response\r\n\r\nx\r\n\r\n", "a\nb\r\n", "<p>é</p>", "x" * 100_000]
    rows = [(i * 3 - 4, None if i == 2 else f"http://h.example/{i} a\r\n", h) for i, h in enumerate(html)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([*rows, (None, "u", "v")], "page_id long, url string, html string"), path)
    records = read_records(spark, path)
    got = {r.page_id: r for r in captured_pages(records).collect()}
    assert len(got) == len(rows)
    first = {}
    for page_id, _, page in rows:
        data = (page or "").encode()
        holder = first.setdefault(data, page_id)
        want = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if holder == page_id else "revisit", None if holder == page_id else holder)
        assert tuple(got[page_id])[1:] == want
    nested = captures(records).collect()
    assert sorted(r.response.body for r in nested if r.response.type == "response") == sorted({h or "" for h in html})
    assert all(r.request.url == r.response.url == r.metadata.url for r in nested)


def test_archives_of_no_pages(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert captured_pages(read_records(spark, path)).collect() == []
