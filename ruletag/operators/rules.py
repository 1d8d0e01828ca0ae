"""The rule table: validation, the rules in use, and their gate structure.

A rule is three forward patterns that must all be found in the text, a veto
pattern (``.`` means none), a label cell (which may hold ``a,b``), a level and
a parent.  Level-1 rules are evaluated first; then level-2 rules in ``id``
order, each firing only when its parent's label cell has already been added.
Any earlier rule carrying the same label cell opens that gate, so a level-2
rule can open the gate of a later level-2 rule.

The rule table is configuration (tens to hundreds of rows).  Validation runs
as a Spark job over it; the validated rules are then collected once and
compiled into column expressions by :mod:`ruletag.operators.classify`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruletag.functions.regex import engine_pattern, pattern_problem
from ruletag.schemas import FORWARD_COLUMNS, VETO_COLUMN

# Rule levels that take part in classification; others are ignored silently.
USED_LEVELS = (1, 2)
# Veto cell that means "no veto".
NO_VETO = "."

PATTERN_COLUMNS = FORWARD_COLUMNS + [VETO_COLUMN]


class RuleError(ValueError):
    """The rule table has defects; the message names every rule and defect."""


def in_use_condition() -> Column:
    return (F.col("is_active") == 1) & F.col("rule_level").isin(*USED_LEVELS)


def rules_in_use(rules: DataFrame) -> DataFrame:
    return rules.where(in_use_condition())


@F.pandas_udf(T.BooleanType())
def _bad_regex(p1: pd.Series, p2: pd.Series, p3: pd.Series, veto: pd.Series) -> pd.Series:
    out = []
    for cells in zip(p1, p2, p3, veto):
        out.append(any(pattern_problem(c) is not None for c in cells if isinstance(c, str)))
    return pd.Series(out, dtype=bool)


def rule_defects(rules: DataFrame) -> DataFrame:
    """Every defect that makes a rule in use unusable: ``id, rule_id, defect``.

    Only active rules of level 1 or 2 are checked.  Defects:
    ``duplicate_rule_id``, ``empty_pattern``, ``empty_label``, ``bad_regex``
    (does not compile in Python, or uses a construct other dialects read
    differently), and for level 2 ``missing_parent`` (no row of the table has
    that ``rule_id``) or ``inactive_parent`` (such rows exist, none in use).
    """
    checked = rules_in_use(rules)
    parents = rules.select(
        F.col("rule_id").alias("_pid"),
        in_use_condition().alias("_pused"),
    ).groupBy("_pid").agg(F.max(F.col("_pused").cast("int")).alias("_pused"))
    w = Window.partitionBy("rule_id")
    flagged = (
        checked.withColumn("_dups", F.count(F.lit(1)).over(w))
        .join(parents, F.col("upper_id") == F.col("_pid"), "left")
        .select(
            "id",
            "rule_id",
            F.array(
                F.when(F.col("_dups") > 1, F.lit("duplicate_rule_id")),
                F.when(
                    F.exists(
                        F.array(*[F.col(c) for c in PATTERN_COLUMNS]),
                        lambda x: x.isNull() | (x == ""),
                    ),
                    F.lit("empty_pattern"),
                ),
                F.when(
                    F.col("class_label_en").isNull() | (F.col("class_label_en") == ""),
                    F.lit("empty_label"),
                ),
                F.when(_bad_regex(*[F.col(c) for c in PATTERN_COLUMNS]), F.lit("bad_regex")),
                F.when((F.col("rule_level") == 2) & F.col("_pid").isNull(), F.lit("missing_parent")),
                F.when(
                    (F.col("rule_level") == 2) & F.col("_pid").isNotNull() & (F.col("_pused") == 0),
                    F.lit("inactive_parent"),
                ),
            ).alias("_defects"),
        )
    )
    return flagged.select("id", "rule_id", F.explode(F.array_compact("_defects")).alias("defect"))


@dataclass(frozen=True)
class Rule:
    id: int
    rule_id: str
    forward: tuple[str, str, str]
    veto: str | None
    label: str
    level: int
    upper_id: str | None
    class_label_ch: str | None = None
    domain_label_en: str | None = None
    domain_label_ch: str | None = None

    @property
    def label_parts(self) -> list[str]:
        return self.label.split(",")


@dataclass
class RuleSet:
    """Validated rules in evaluation order: level 1 by id, then level 2 by id."""

    rules: list[Rule]
    by_id: dict[str, Rule] = field(init=False)

    def __post_init__(self) -> None:
        self.rules = sorted(self.rules, key=lambda r: (r.level, r.id))
        self.by_id = {r.rule_id: r for r in self.rules}

    @property
    def level1(self) -> list[Rule]:
        return [r for r in self.rules if r.level == 1]

    @property
    def level2(self) -> list[Rule]:
        return [r for r in self.rules if r.level == 2]

    def parent_label(self, rule: Rule) -> str | None:
        parent = self.by_id.get(rule.upper_id) if rule.upper_id is not None else None
        return parent.label if parent is not None else None

    def gate_rules(self, rule: Rule) -> list[Rule]:
        """Rules evaluated before ``rule`` whose label cell equals its parent's."""
        if rule.level != 2:
            return []
        target = self.parent_label(rule)
        out = []
        for other in self.rules:
            if other is rule:
                break
            if other.label == target:
                out.append(other)
        return out

    def labels(self) -> list[str]:
        """Every label a message can receive, in code point order."""
        return sorted({p for r in self.rules for p in r.label_parts})

    def patterns(self) -> list[str]:
        pats = []
        for r in self.rules:
            pats.extend(r.forward)
            if r.veto is not None:
                pats.append(r.veto)
        return sorted(set(pats))


def _row_to_rule(row) -> Rule:
    veto = row[VETO_COLUMN]
    return Rule(
        id=int(row["id"]),
        rule_id=row["rule_id"],
        forward=tuple(row[c] for c in FORWARD_COLUMNS),
        veto=None if veto == NO_VETO else veto,
        label=row["class_label_en"],
        level=int(row["rule_level"]),
        upper_id=row["upper_id"],
        class_label_ch=row["class_label_ch"],
        domain_label_en=row["domain_label_en"],
        domain_label_ch=row["domain_label_ch"],
    )


def engine_rejects(spark: SparkSession, patterns: list[str], as_run=engine_pattern) -> list[str]:
    """Patterns that Spark's regex engine refuses to compile (empty if none).

    All patterns are tried in one tiny query; only on failure is the list
    split to find the culprits.
    """
    if not patterns:
        return []

    def probe(pats: list[str]) -> bool:
        try:
            spark.range(1).select(
                [F.lit("").rlike(as_run(p)).alias(f"p{i}") for i, p in enumerate(pats)]
            ).collect()
            return True
        except Exception:
            return False

    if probe(patterns):
        return []
    if len(patterns) == 1:
        return patterns
    mid = len(patterns) // 2
    return engine_rejects(spark, patterns[:mid], as_run) + engine_rejects(spark, patterns[mid:], as_run)


# Validated rule sets by the content of their rule table, per process.
_VALIDATED: dict[tuple, RuleSet] = {}


def compile_rules(spark: SparkSession, rules: DataFrame) -> RuleSet:
    """Validate the rule table and return the rules in use.

    Raises :class:`RuleError` naming each defective rule before any message is
    read.  The table is read once per call; validation runs again only when
    its content differs from a table validated before.
    """
    content = tuple(sorted(tuple(r) for r in rules.collect()))
    cached = _VALIDATED.get(content)
    if cached is not None:
        return cached
    ruleset = _validate(spark, rules)
    _VALIDATED[content] = ruleset
    return ruleset


def _validate(spark: SparkSession, rules: DataFrame) -> RuleSet:
    defects = rule_defects(rules).orderBy("id", "defect").collect()
    if defects:
        detail = "; ".join(f"rule {d['rule_id']!r} (id {d['id']}): {d['defect']}" for d in defects)
        raise RuleError(f"rule table rejected: {detail}")
    rows = rules_in_use(rules).collect()
    ruleset = RuleSet([_row_to_rule(r) for r in rows])
    rejected = set(engine_rejects(spark, ruleset.patterns()))
    if rejected:
        bad = [
            r.rule_id
            for r in ruleset.rules
            if rejected & set(list(r.forward) + ([r.veto] if r.veto else []))
        ]
        raise RuleError(f"rule table rejected: patterns the engine cannot compile in rules {bad}")
    return ruleset


def rules_load_frame(rules: DataFrame) -> DataFrame:
    """The rules in use in file order, with position, veto and parent label.

    ``position`` ranks ``id`` among the rules in use; ``veto`` is NULL for
    ``.``; ``parent_label`` is the label cell of the rule in use named by
    ``upper_id`` (NULL for level 1).
    """
    used = rules_in_use(rules)
    parents = used.select(F.col("rule_id").alias("_pid"), F.col("class_label_en").alias("_plabel"))
    # The rule table is configuration, so one ordered window over it is cheap.
    return (
        used.join(parents, (F.col("upper_id") == F.col("_pid")) & (F.col("rule_level") == 2), "left")
        .select(
            F.row_number().over(Window.orderBy("id")).cast("int").alias("position"),
            "rule_id",
            F.col("rule_level").cast("int").alias("rule_level"),
            F.col("class_label_en").alias("label"),
            "upper_id",
            F.col("_plabel").alias("parent_label"),
            F.when(F.col(VETO_COLUMN) != F.lit(NO_VETO), F.col(VETO_COLUMN)).alias("veto"),
        )
    )
