"""Rule classification as native Spark expressions.

Every rule becomes ``rlike`` tests on the message column, so classification
runs in the JVM with no Python worker; literal patterns compile once per
task.  The plan is a short chain of projections, each carrying one array column:

1. ``_fires``: one boolean per level-1 rule (forward patterns, then veto);
2. ``_fires`` extended with the level-2 rules by one fold in id order: each
   step checks the gate first (an earlier rule carrying the parent's label
   cell fired) and only then runs the rule's patterns, so a closed gate
   costs no regex work.  A projection per rule would let the optimizer
   inline the chain into an exponentially large expression;
3. ``rule_hit``: for each label, in code point order, the label if any rule
   whose cell holds it fired, joined with commas; sorted and distinct by
   construction.  ``labels`` is its split.  Both stay code-generated: a
   higher-order function here would be re-run for every exploded label.

Keeping one alias per projection matters: a column per rule lets the
optimizer's constraint inference grow exponentially once a filter or join
sits on top.

A message can only hit when some level-1 rule fires (every gate chain starts
at level 1), which gives a cheap filter for hits-only outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruletag.functions.regex import engine_pattern
from ruletag.functions.slots import date_slot, time_slot
from ruletag.operators.labels import labels_of
from ruletag.operators.rules import Rule, RuleSet

FIRES = "_fires"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rule_matches(rule: Rule, msg="msg") -> Column:
    """All three forward patterns found in the text (NULL text: false)."""
    m = _col(msg)
    cond = None
    for p in rule.forward:
        t = m.rlike(engine_pattern(p))
        cond = t if cond is None else (cond & t)
    return F.coalesce(cond, F.lit(False))


def rule_vetoed(rule: Rule, msg="msg") -> Column:
    """The veto pattern is found; never true when the veto is ``.``."""
    if rule.veto is None:
        return F.lit(False)
    return F.coalesce(_col(msg).rlike(engine_pattern(rule.veto)), F.lit(False))


def rule_passes(rule: Rule, msg="msg") -> Column:
    """Forward patterns found and not vetoed; the gate is not considered."""
    return rule_matches(rule, msg) & ~rule_vetoed(rule, msg)


def _bool_array(cols: list[Column]) -> Column:
    if not cols:
        return F.array().cast("array<boolean>")
    return F.array(*cols)


def _int_array(values: list[int]) -> Column:
    if not values:
        return F.array().cast("array<int>")
    return F.array(*[F.lit(v) for v in values]).cast("array<int>")


def gate_indexes(ruleset: RuleSet) -> list[list[int]]:
    """For each level-2 rule, positions (in evaluation order) of its gate rules."""
    pos = {r.rule_id: i for i, r in enumerate(ruleset.rules)}
    return [[pos[g.rule_id] for g in ruleset.gate_rules(r)] for r in ruleset.level2]


def fires_column(ruleset: RuleSet, level1_fires: Column, msg="msg", passes=rule_passes) -> Column:
    """All fires in evaluation order: a fold of the level-2 rules over ``level1_fires``.

    Each fold step checks the rule's gate against the verdicts so far and
    only then runs that rule's patterns.
    """
    level2 = ruleset.level2
    if not level2:
        return level1_fires
    gates = F.array(*[_int_array(g) for g in gate_indexes(ruleset)])

    def step(acc: Column, j: Column) -> Column:
        is_open = F.exists(F.element_at(gates, j + 1), lambda g: F.element_at(acc, g + 1))
        chosen = None
        for i, r in enumerate(level2):
            test = passes(r, msg)
            chosen = F.when(j == i, test) if chosen is None else chosen.when(j == i, test)
        return F.concat(acc, F.array(is_open & chosen))

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(level2) - 1)), level1_fires, step)


def with_fires(df: DataFrame, ruleset: RuleSet, msg="msg") -> DataFrame:
    """Add ``_fires``: per rule, in evaluation order, whether it adds its label."""
    cols = list(df.columns)
    out = df.select(*cols, _bool_array([rule_passes(r, msg) for r in ruleset.level1]).alias(FIRES))
    return out.select(*cols, fires_column(ruleset, F.col(FIRES), msg).alias(FIRES))


def rule_hit_from_fires(ruleset: RuleSet, fires: Column) -> Column:
    """Comma-joined sorted distinct labels of the fired rules ('' when none)."""
    parts = []
    for label in ruleset.labels():
        cond = None
        for i, r in enumerate(ruleset.rules):
            if label in r.label_parts:
                c = F.element_at(fires, i + 1)
                cond = c if cond is None else (cond | c)
        parts.append(F.when(cond, F.lit(label)))
    if not parts:
        return F.lit("")
    # concat_ws skips the NULLs of labels that did not fire.
    return F.concat_ws(",", *parts)


def any_level1_passes(ruleset: RuleSet, msg="msg") -> Column:
    """True when some level-1 rule fires: necessary for any hit."""
    cond = F.lit(False)
    for r in ruleset.level1:
        cond = cond | rule_passes(r, msg)
    return cond


def _labels_can_be_blank(ruleset: RuleSet) -> bool:
    # A label cell made only of commas adds no visible label.
    return any(all(p == "" for p in r.label_parts) for r in ruleset.rules)


def with_labels(df: DataFrame, ruleset: RuleSet, msg="msg", keep_fires: bool = False) -> DataFrame:
    """Add ``labels`` (array) and ``rule_hit`` (comma-joined, '' when none)."""
    fired = with_fires(df, ruleset, msg)
    keep = [c for c in fired.columns if keep_fires or c != FIRES]
    out = fired.select(*keep, rule_hit_from_fires(ruleset, F.col(FIRES)).alias("rule_hit"))
    return out.withColumn("labels", labels_of("rule_hit"))


def classify(df: DataFrame, ruleset: RuleSet, hits_only: bool = False, msg="msg") -> DataFrame:
    """Tag messages with ``time_slot``, ``date_slot``, ``labels`` and ``rule_hit``.

    Keeps every input column.  With ``hits_only`` the rows no rule labels are
    dropped first, on the cheap level-1 test, before labels are built.
    """
    if hits_only:
        df = df.where(any_level1_passes(ruleset, msg))
    out = with_labels(df, ruleset, msg)
    if hits_only and _labels_can_be_blank(ruleset):
        out = out.where(F.col("rule_hit") != "")
    return out.withColumn("time_slot", time_slot("event_time")).withColumn("date_slot", date_slot("the_date"))
