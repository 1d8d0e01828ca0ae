"""Quality rules learned from labelled documents, as a list of readable conditions.

Sequential covering: grow a conjunction of thresholds that best tells rejected
documents from accepted ones, prune it on documents it wasn't grown on, keep it
if it still holds there, take out what it covers, and go on.  The list becomes
one Spark expression; scoring needs no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruletag.llm.expressions import SPACE_RUN, bound, shingles, words_in

#: What rules may test, all known for every document.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "characters_per_word": "word_chars / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "capitals_per_character": "n_capitals / word_chars",
    "words": "double(n_words)",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    threshold: float
    above: bool

    def holds(self, row: dict) -> bool:
        return (row[self.measure] >= self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more."""
    windows = shingles(words, 3, lambda w, i: F.struct(F.xxhash64(w).alias("hash"), i.alias("at")))

    def repeated(found: Column) -> Column:
        same = lambda x, i: (x["hash"] == F.get(found, i - 1)["hash"]) | (x["hash"] == F.get(found, i + 1)["hash"])
        return F.sort_array(F.transform(F.filter(found, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return bound(bound(F.sort_array(windows), repeated), covered)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_capitals of the whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = bound(words_in(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    counted = {
        "_words": of_words,
        "word_chars": F.length(F.regexp_replace(text, SPACE_RUN, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
    }
    return documents.select(*documents.columns, *[c.alias(n) for n, c in counted.items()]).select(
        *documents.columns, F.col("_words.n").alias("n_words"), F.col("_words.repeated").alias("n_repeat_words"), *list(counted)[1:]
    )


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def covered_by(rule: Rule, rows: list[dict]) -> list[dict]:
    return [r for r in rows if all(c.holds(r) for c in rule)]


def purity(rule: Rule, rows: list[dict]) -> float:
    """Share of rejected documents among those covered, drawn towards one half where few are."""
    found = covered_by(rule, rows)
    return (sum(r["bad"] for r in found) + 1) / (len(found) + 2)


def grown(rows: list[dict], steps: int, longest: int) -> Rule:
    """Add the condition with the greatest information gain until only rejected documents are left."""
    rule: Rule = ()
    while len(rule) < longest and (bad := sum(r["bad"] for r in rows)) < len(rows) and bad:
        best = (0.0, None)
        for measure in MEASURES:
            ordered = sorted(rows, key=lambda r: r[measure])
            below = seen = 0
            cuts = {round(len(rows) * k / steps) for k in range(1, steps)} | {round(k * bad / 4) for k in range(1, 8)}
            cuts |= {len(rows) - c for c in cuts}
            for i, row in enumerate(ordered):
                if i in cuts and row[measure] > ordered[i - 1][measure]:
                    middle = (row[measure] + ordered[i - 1][measure]) / 2
                    for above, n, p in ((False, seen, below), (True, len(rows) - seen, bad - below)):
                        gain = p * (math.log2(p / n) - math.log2(bad / len(rows))) if p else 0.0
                        if gain > best[0]:
                            best = (gain, Condition(measure, middle, above))
                seen += 1
                below += row["bad"]
        if best[1] is None:
            break
        rule += (best[1],)
        rows = covered_by(rule, rows)
    return rule


def decision_list(rows: list[dict], least: float = 0.95, steps: int = 64, longest: int = 3, most: int = 12) -> list[Rule]:
    """Rules that reject: each must be right for a share of ``least`` on rows it wasn't grown on."""
    grow, prune = [r for r in rows if r["part"]], [r for r in rows if not r["part"]]
    rules: list[Rule] = []
    while len(rules) < most and (rule := grown(grow, steps, longest)):
        while len(rule) > 1 and purity(rule[:-1], prune) >= purity(rule, prune):
            rule = rule[:-1]
        if purity(rule, prune) < least:
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not all(c.holds(r) for c in rule)] for part in (grow, prune))
    return rules


def learn_rules(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[Rule]:
    """Learn from at most ``sample`` labelled documents, drawn by a hash of their doc_id.

    ``labels`` has doc_id and quality; values other than 0 and 1 are left out.
    Without rejected documents the list is empty; so it is where too few are
    labelled to confirm a rule (about 20 rejected ones for each rule).
    """
    known = labels.where("quality in (0, 1)").select("doc_id", (F.col("quality") == 0).cast("int").alias("bad")).distinct()
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    part = (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) > 0).alias("part")
    # A filter here would move below the join, and Spark would measure all documents for it.
    measures = [F.when(F.col("n_words") > 0, F.expr(c)).alias(n) for n, c in MEASURES.items()]
    rows = with_statistics(texts).select("bad", part, base_failed().alias("failed"), *measures)
    return decision_list([r.asDict() for r in rows.collect() if not r.failed])


def apply_rules(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the statistics, base_failed, rule (the first that rejects, null if none does) and kept.

    Every whole text counts.  A null text has no words and so fails.  All rows
    and columns stay; a column that has the name of a new one is replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "base_failed", "rule", "kept"]
    measured = with_statistics(documents.drop(*new)).withColumn("base_failed", base_failed())
    verdict = F.when(F.col("base_failed"), F.lit(None).cast("string"))
    for rule in rules:
        every = rule[0].column()
        for condition in rule[1:]:
            every &= condition.column()
        verdict = verdict.when(every, F.lit(" and ".join(map(str, rule))))
    return measured.withColumn("rule", verdict).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
