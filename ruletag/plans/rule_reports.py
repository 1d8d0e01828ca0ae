"""Audits of the rule table and of how rules behave on the messages.

The rule table is configuration (tens to hundreds of rows); its structure
(parents, gates, chains) is computed with joins over it.  Per-rule counts over
the message table are one scan: one boolean array per row, summed per rule.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruletag.operators import rules as R
from ruletag.operators.classify import (
    FIRES,
    any_level1_passes,
    fires_column,
    rule_matches,
    rule_vetoed,
    with_fires,
)
from ruletag.operators.labels import computed_once
from ruletag.plans import inputs


def rules_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules in use in file order with position, veto and parent label.

    Fails, naming each rule, when the table has a defect.
    """
    table = inputs.rule_table(spark, data_dir)
    R.compile_rules(spark, table)
    return R.rules_load_frame(table)


def rules_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defect of the candidate rules: ``id, rule_id, defect``."""
    return R.rule_defects(inputs.rule_table(spark, data_dir, inputs.RULE_DRAFTS))


def _used(rules: DataFrame) -> DataFrame:
    return R.rules_in_use(rules).select(
        "id", "rule_id", F.col("rule_level").cast("int").alias("level"), "upper_id", F.col("class_label_en").alias("label")
    )


def gate_edges(rules: DataFrame) -> DataFrame:
    """(rule_id, id, upper_id, parent_label, parent_level, parent_num, gate_id, gate_level) for level-2 rules."""
    used = _used(rules)
    parents = used.select(
        F.col("rule_id").alias("_pid"),
        F.col("label").alias("parent_label"),
        F.col("level").alias("parent_level"),
        F.col("id").alias("parent_num"),
    )
    l2 = used.where(F.col("level") == 2).join(parents, F.col("upper_id") == F.col("_pid"), "left").drop("_pid")
    g = used.select(
        F.col("rule_id").alias("gate_id"), F.col("label").alias("_glabel"), F.col("level").alias("gate_level"), F.col("id").alias("_gnum")
    )
    cond = (F.col("_glabel") == F.col("parent_label")) & (
        (F.col("gate_level") == 1) | ((F.col("gate_level") == 2) & (F.col("_gnum") < F.col("id")))
    )
    return l2.join(g, cond, "left").drop("_glabel", "_gnum")


def rules_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each level-2 rule: parent, parent label, the earlier rules that open its gate."""
    edges = gate_edges(inputs.rule_table(spark, data_dir))
    return edges.groupBy("rule_id", "upper_id", "parent_label", "parent_level", "parent_num", "id").agg(
        F.array_sort(F.collect_list("gate_id")).alias("gate_rule_ids")
    ).select(
        "rule_id",
        "upper_id",
        "parent_label",
        "gate_rule_ids",
        F.coalesce((F.col("parent_level") == 2) & (F.col("parent_num") > F.col("id")), F.lit(False)).alias(
            "parent_later"
        ),
    )


def gate_source_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each level-2 rule, the level-1 rules whose firing can ultimately open its gate."""
    edges = gate_edges(inputs.rule_table(spark, data_dir)).where(F.col("gate_id").isNotNull())
    direct = edges.where(F.col("gate_level") == 1).select("rule_id", F.col("gate_id").alias("source"))
    via = edges.where(F.col("gate_level") == 2).select("rule_id", F.col("gate_id").alias("via"))
    # Gates only point to earlier rules, so the closure settles within one
    # round per level-2 rule; each round is a join over the rule table.
    sources = direct.distinct()
    size = sources.count()
    while True:
        step = via.join(sources.withColumnRenamed("rule_id", "via"), "via").select("rule_id", "source")
        grown = direct.union(step).distinct().cache()
        n = grown.count()
        if n == size:
            sources = grown
            break
        sources, size = grown, n
    level2 = _used(inputs.rule_table(spark, data_dir)).where(F.col("level") == 2).select("rule_id")
    per_rule = sources.groupBy("rule_id").agg(F.array_sort(F.collect_set("source")).alias("level1_sources"))
    return level2.join(per_rule, "rule_id", "left").select(
        "rule_id",
        F.coalesce("level1_sources", F.array().cast("array<string>")).alias("level1_sources"),
        (F.size(F.coalesce("level1_sources", F.array())) > 0).alias("reachable"),
    )


def rule_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule in use traced up its parent chain to its root."""
    used = _used(inputs.rule_table(spark, data_dir))
    parents = used.groupBy("rule_id").agg(F.min(F.struct("id", "level", "upper_id")).alias("_p")).select(
        F.col("rule_id").alias("_pid"), F.col("_p.level").alias("_plevel"), F.col("_p.upper_id").alias("_pupper")
    )
    state = used.select(
        "rule_id",
        F.array("rule_id").alias("path"),
        F.col("upper_id").alias("_up"),
        (F.col("level") == 1).alias("done"),
        (F.col("level") == 1).alias("complete"),
    )
    while True:
        open_rows = state.where(~F.col("done"))
        if open_rows.limit(1).count() == 0:
            break
        stepped = open_rows.join(parents, F.col("_up") == F.col("_pid"), "left")
        missing = F.col("_pid").isNull()
        cycle = F.array_contains("path", F.col("_pid"))
        advanced = stepped.select(
            "rule_id",
            F.when(missing | cycle, F.col("path")).otherwise(F.concat(F.array("_pid"), "path")).alias("path"),
            F.when(missing | cycle, F.col("_up")).otherwise(F.col("_pupper")).alias("_up"),
            (missing | cycle | (F.col("_plevel") == 1)).alias("done"),
            (~missing & ~cycle & (F.col("_plevel") == 1)).alias("complete"),
        )
        state = state.where(F.col("done")).union(advanced).cache()
    return state.select(
        "rule_id",
        F.element_at("path", 1).alias("root_rule_id"),
        (F.size("path") - 1).cast("int").alias("depth"),
        "path",
        "complete",
    )


def _per_rule_rows(one_row: DataFrame, ruleset: R.RuleSet, fields: dict[str, list[Column]]) -> DataFrame:
    """Turn one aggregate row of per-rule columns into one row per rule."""
    structs = []
    for i, r in enumerate(ruleset.rules):
        parts = [F.lit(r.rule_id).alias("rule_id"), F.lit(r.level).cast("int").alias("rule_level")]
        parts += [cols[i].alias(name) for name, cols in fields.items()]
        structs.append(F.struct(*parts))
    return one_row.select(F.inline(F.array(*structs)))


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule in use: rows matched, vetoed, blocked by the gate, and fired."""
    ruleset = inputs.rules(spark, data_dir)
    msgs = inputs.messages(spark, data_dir).select("msg")
    n = len(ruleset.rules)
    # One verdict per rule, so that each pattern runs once: NULL without a match, else whether it is vetoed.
    verdicts = F.array(*[F.when(rule_matches(r), rule_vetoed(r)) for r in ruleset.rules])
    judged = computed_once(msgs.select(verdicts.alias("_vetoed")), "_vetoed")
    verdict = {r.rule_id: F.element_at("_vetoed", i + 1) for i, r in enumerate(ruleset.rules)}

    def passes(rule: R.Rule, msg: str = "msg") -> Column:
        return F.coalesce(~verdict[rule.rule_id], F.lit(False))

    level1 = F.array(*[passes(r) for r in ruleset.level1])
    tested = judged.select("_vetoed", fires_column(ruleset, level1, passes=passes).alias(FIRES))
    m = [verdict[r.rule_id].isNotNull() for r in ruleset.rules]
    v = [F.coalesce(verdict[r.rule_id], F.lit(False)) for r in ruleset.rules]
    f = [F.element_at(FIRES, i + 1) for i in range(n)]
    aggs = []
    for i, r in enumerate(ruleset.rules):
        aggs += [
            F.count_if(m[i]).alias(f"m{i}"),
            F.count_if(v[i]).alias(f"v{i}"),
            (F.count_if(m[i] & ~v[i] & ~f[i]) if r.level == 2 else F.lit(0).cast("bigint")).alias(f"g{i}"),
            F.count_if(f[i]).alias(f"f{i}"),
        ]
    one = tested.agg(*aggs)
    return _per_rule_rows(
        one,
        ruleset,
        {
            "matched": [F.col(f"m{i}") for i in range(n)],
            "vetoed": [F.col(f"v{i}") for i in range(n)],
            "gate_closed": [F.col(f"g{i}") for i in range(n)],
            "fired": [F.col(f"f{i}") for i in range(n)],
        },
    ).select("rule_id", "rule_level", "matched", "vetoed", "gate_closed", "fired")


def rule_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule in use: rows it labels, and how many of them another rule labels the same way.

    ``covered`` counts rows where some other rule carrying the same label cell
    also fires; ``unique`` the rest.  A rule with ``unique == 0`` adds no
    label of its own on this data and is a candidate for removal.
    """
    ruleset = inputs.rules(spark, data_dir)
    msgs = inputs.messages(spark, data_dir).select("msg")
    fired = with_fires(msgs.where(any_level1_passes(ruleset)), ruleset)
    f = [F.element_at(FIRES, i + 1) for i in range(len(ruleset.rules))]
    aggs = []
    for i, r in enumerate(ruleset.rules):
        cover = F.lit(False)
        for j, other in enumerate(ruleset.rules):
            if j != i and other.label == r.label:
                cover = cover | f[j]
        aggs += [F.count_if(f[i]).alias(f"f{i}"), F.count_if(f[i] & cover).alias(f"c{i}")]
    n = len(ruleset.rules)
    out = _per_rule_rows(
        fired.agg(*aggs),
        ruleset,
        {"fired": [F.col(f"f{i}") for i in range(n)], "covered": [F.col(f"c{i}") for i in range(n)]},
    )
    return out.select("rule_id", "rule_level", "fired", "covered", (F.col("fired") - F.col("covered")).alias("unique"))


def _python_verdicts(rules: list[tuple]):
    """A pandas UDF: per text, each rule's verdict under Python's ``re``.

    ``rules`` holds (forward patterns, veto or None); the function body uses
    only the standard library, so it ships to executors as plain code.
    """

    def compile_or_none(p):
        try:
            return re.compile(p)
        except (re.error, TypeError, ValueError, OverflowError, RecursionError):
            return None

    def verdicts(texts: pd.Series) -> pd.Series:
        compiled = [
            ([compile_or_none(p) for p in fwd], None if veto is None else compile_or_none(veto), veto is None)
            for fwd, veto in rules
        ]
        # A batch's repeated texts are judged once.
        places, distinct = pd.factorize(texts)
        out = []
        for t in distinct:
            row = []
            for fwd, veto, no_veto in compiled:
                if any(p is None for p in fwd) or (not no_veto and veto is None):
                    row.append(False)
                    continue
                ok = all(p.search(t) is not None for p in fwd)
                row.append(bool(ok and (no_veto or veto.search(t) is None)))
            out.append(row)
        return pd.Series([out[i] for i in places])

    return F.pandas_udf(verdicts, T.ArrayType(T.BooleanType()))


def rule_dialect_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: rows whose verdict differs between Python's regex and Java's default one."""
    ruleset = inputs.rules(spark, data_dir)
    raw = sorted({p for r in ruleset.rules for p in list(r.forward) + ([r.veto] if r.veto else [])})
    broken = set(R.engine_rejects(spark, raw, as_run=lambda p: p))

    def java_verdict(r: R.Rule) -> Column:
        pats = list(r.forward) + ([r.veto] if r.veto else [])
        if broken & set(pats):
            return F.lit(False)
        found = F.lit(True)
        for p in r.forward:
            found = found & F.col("msg").rlike(p)
        if r.veto is not None:
            found = found & ~F.col("msg").rlike(r.veto)
        return F.coalesce(found, F.lit(False))

    texts = inputs.messages(spark, data_dir).where(F.col("msg").isNotNull())
    py = _python_verdicts([(tuple(r.forward), r.veto) for r in ruleset.rules])
    judged = computed_once(
        texts.select("row_key", py(F.col("msg")).alias("_py"), F.array(*[java_verdict(r) for r in ruleset.rules]).alias("_jv")), "_py", "_jv"
    )
    n = len(ruleset.rules)
    aggs = []
    for i in range(n):
        differ = F.element_at("_py", i + 1) != F.element_at("_jv", i + 1)
        aggs += [
            F.count_if(differ).alias(f"d{i}"),
            F.min(F.when(differ, F.col("row_key"))).alias(f"e{i}"),
        ]
    one = judged.agg(*aggs)
    return _per_rule_rows(
        one,
        ruleset,
        {"rows_differ": [F.col(f"d{i}") for i in range(n)], "example_row_key": [F.col(f"e{i}") for i in range(n)]},
    ).select("rule_id", "rows_differ", "example_row_key")


def label_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit message with every rule that fired and that rule's display label and domain."""
    ruleset = inputs.rules(spark, data_dir)
    meta = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.label).alias("class_label_en"),
                F.lit(r.class_label_ch).cast("string").alias("class_label_ch"),
                F.lit(r.domain_label_en).cast("string").alias("domain_label_en"),
            )
            for r in ruleset.rules
        ]
    )
    msgs = inputs.messages(spark, data_dir).select("row_key", "the_date", "file_no", "msg")
    fired = with_fires(msgs.where(any_level1_passes(ruleset)), ruleset)
    return (
        fired.select("row_key", "the_date", "file_no", F.posexplode(FIRES).alias("_i", "_f"))
        .where("_f")
        .select("row_key", "the_date", "file_no", F.element_at(meta, F.col("_i") + 1).alias("_r"))
        .select("row_key", "the_date", "file_no", "_r.rule_id", "_r.class_label_en", "_r.class_label_ch", "_r.domain_label_en")
    )


def label_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels the rules can emit against labels the code map knows."""
    emitted = (
        R.rules_in_use(inputs.rule_table(spark, data_dir))
        .select(F.explode(F.split("class_label_en", ",", -1)).alias("label"))
        .distinct()
        .withColumn("emitted", F.lit(True))
    )
    mapped = inputs.label_codes(spark, data_dir).select("label", "code").withColumn("mapped", F.lit(True))
    return emitted.join(mapped, "label", "full").select(
        "label",
        F.coalesce("emitted", F.lit(False)).alias("emitted"),
        F.coalesce("mapped", F.lit(False)).alias("mapped"),
        "code",
    )


def label_code_map(codes: DataFrame, labels: set[str]) -> Column:
    """The codes of ``labels`` as a literal map, however large the code table is."""
    found = {r["label"]: r["code"] for r in codes.where(F.col("label").isin(*labels)).collect()} if labels else {}
    if not found:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x).cast("string") for pair in found.items() for x in pair])


def label_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's labels with their short codes (NULL where unmapped)."""
    labels = {label for rule in inputs.rules(spark, data_dir).rules for label in rule.label_parts}
    codes = label_code_map(inputs.label_codes(spark, data_dir), labels)
    hits = inputs.classified(spark, data_dir, hits_only=True)
    with_codes = hits.select(
        "row_key", "the_date", "file_no", "labels", F.transform("labels", lambda x: F.try_element_at(codes, x)).alias("codes")
    )
    return with_codes.withColumn("unmapped", F.size(F.filter("codes", lambda c: c.isNull())).cast("int"))


def sampled_rule_hit_rate(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Each rule's firing rate on a Bernoulli sample of about 1000 messages (at least 1%)."""
    ruleset = inputs.rules(spark, data_dir)
    msgs = inputs.messages(spark, data_dir)
    total = msgs.count()
    p = max(0.01, min(1.0, 1000.0 / total)) if total else 1.0
    sample = msgs.sample(withReplacement=False, fraction=p, seed=seed).select("msg")
    fired = with_fires(sample, ruleset)
    n = len(ruleset.rules)
    one = fired.agg(
        F.count(F.lit(1)).alias("_m"), *[F.count_if(F.element_at(FIRES, i + 1)).alias(f"f{i}") for i in range(n)]
    )
    rows = _per_rule_rows(
        one,
        ruleset,
        {"sample_rows": [F.col("_m")] * n, "_fired": [F.col(f"f{i}") for i in range(n)]},
    )
    return rows.select("rule_id", "sample_rows", (F.col("_fired") / F.col("sample_rows")).alias("rate"))

