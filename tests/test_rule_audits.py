"""Reports on the rule table and on how rules behave, against the row-at-a-time model."""

import re
from collections import Counter

import pandas as pd
import pytest

from ruletag.plans import inputs, label_windows, reports, rule_reports, rule_upkeep
from ruletag.schemas import MESSAGE_SCHEMA, RULE_SCHEMA
from ruletag.sinks.tables import archive_table
from ruletag.sources.tables import read_rule_table
from tests.model import model_fired, rules_from_rows

FORWARD = [f"level_{i}_forward_rule_content" for i in (1, 2, 3)]
VETO = "level_1_backward_rule_content"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rules(folder):
    return rules_from_rows(pd.read_parquet(f"{folder}/rule_catalog.parquet").to_dict("records"))


def folder_of(spark, path, messages, rules):
    """A folder with these messages (row_key, msg) and rules (rule_id, forward pattern, veto)."""
    rows = [tuple({"row_key": k, "msg": m}.get(c) for c in MESSAGE_SCHEMA.names) for k, m in messages]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{path}/inbox_messages.parquet")
    fixed = {"class_label_en": "label", "rule_level": 1, "upper_id": "-1", "is_active": 1}
    table = [{**fixed, "id": i, "rule_id": r, **dict.fromkeys(FORWARD, "."), FORWARD[0]: p, VETO: v} for i, (r, p, v) in enumerate(rules)]
    spark.createDataFrame([tuple(r.get(c) for c in RULE_SCHEMA.names) for r in table], RULE_SCHEMA).write.parquet(f"{path}/rule_catalog.parquet")
    return str(path)


def test_rule_hit_report_counts_every_outcome(spark, folder, rules):
    texts = [m for m in pd.read_parquet(f"{folder}/inbox_messages.parquet")["msg"] if isinstance(m, str)]
    want = {r["rule_id"]: Counter() for r in rules}
    for text in texts:
        fired = {r["rule_id"] for r in model_fired(text, rules)}
        for r in rules:
            if all(re.search(r[c], text) for c in FORWARD):
                vetoed = r[VETO] != "." and re.search(r[VETO], text)
                outcome = "vetoed" if vetoed else "fired" if r["rule_id"] in fired else "gate_closed"
                want[r["rule_id"]].update(["matched", outcome])
    got = rule_reports.rule_hit_report(spark, folder).collect()
    assert {r.rule_id: (r.matched, r.vetoed, r.gate_closed, r.fired) for r in got} == {
        k: (c["matched"], c["vetoed"], c["gate_closed"], c["fired"]) for k, c in want.items()
    }
    assert sum(r.vetoed for r in got) and sum(r.gate_closed for r in got)


def test_each_rule_runs_a_few_times_at_most(spark, folder):
    """Filters on labels must not copy the rules below the labelling."""
    count = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")
    once = count(inputs.classified(spark, folder))
    assert count(rule_reports.rule_hit_report(spark, folder)) == once
    for report in (
        reports.label_cooccurrence,
        reports.label_daily_counts,
        reports.label_share_drift,
        reports.unlabelled_by_app,
        rule_reports.rule_overlap_report,
        rule_reports.label_metadata,
        rule_upkeep.rule_change_impact,
        rule_upkeep.sender_gap_report,
        rule_upkeep.review_queue,
        label_windows.cohort_feature_table,
    ):
        assert count(report(spark, folder)) <= 4 * once, report.__name__


def test_dialects_differ_where_digits_and_line_ends_do(spark, tmp_path):
    """Made-up messages with full-width digits and a carriage return."""
    messages = [("k2", "code １２３"), ("k1", "code １２３"), ("k3", "code 123"), ("k4", "a\rb"), ("k5", None), ("k6", "code １２３ stop")]
    rules = [("digits", r"\d{3}", "stop"), ("any", "a.b", "."), ("same", "code", "."), ("late_veto", "code", r"\d")]
    got = rule_reports.rule_dialect_check(spark, folder_of(spark, tmp_path / "tables", messages, rules)).collect()
    assert {r.rule_id: (r.rows_differ, r.example_row_key) for r in got} == {
        "digits": (2, "k1"),
        "any": (1, "k4"),
        "same": (0, None),
        "late_veto": (3, "k1"),
    }
    plan = rule_reports.rule_dialect_check(spark, str(tmp_path / "tables"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan


def test_rules_load(spark, folder, rules):
    labels = {r["rule_id"]: r["class_label_en"] for r in rules}
    want = [
        (i, r["rule_id"], r["rule_level"], r["class_label_en"], r["upper_id"], labels.get(r["upper_id"]) if r["rule_level"] == 2 else None, None if r[VETO] == "." else r[VETO])
        for i, r in enumerate(rules, 1)
    ]
    columns = ("position", "rule_id", "rule_level", "label", "upper_id", "parent_label", "veto")
    assert sorted(tuple(r[c] for c in columns) for r in rule_reports.rules_load(spark, folder).collect()) == want


def test_rules_from_a_tab_separated_file(spark, tmp_path):
    """Made-up cells that other readers would trim, unquote or take for missing."""
    cells = {"id": "1", "rule_id": "NA", FORWARD[0]: ' "a" ', FORWARD[1]: "\\d", FORWARD[2]: ".", VETO: "null", "class_label_en": "a,b", "rule_level": "1", "is_active": "1"}
    path = tmp_path / "rules.tsv"
    path.write_text("\n".join("\t".join(row) for row in (RULE_SCHEMA.names, [cells.get(c, "x") for c in RULE_SCHEMA.names])) + "\n")
    row = read_rule_table(spark, str(path)).first()
    assert (row.id, row.rule_id, row[FORWARD[0]], row[FORWARD[1]], row[VETO], row.class_label_en) == (1, "NA", ' "a" ', "\\d", "null", "a,b")


def test_ancestry_and_gate_sources(spark, folder, rules):
    by_id = {r["rule_id"]: r for r in rules}

    def chain(rule):
        path = [rule["rule_id"]]
        while by_id[path[0]]["rule_level"] == 2 and by_id[path[0]]["upper_id"] in by_id and by_id[path[0]]["upper_id"] not in path:
            path.insert(0, by_id[path[0]]["upper_id"])
        return path[0], len(path) - 1, path, by_id[path[0]]["rule_level"] == 1

    got = {r.rule_id: tuple(r)[1:] for r in rule_reports.rule_ancestry(spark, folder).collect()}
    assert got == {r["rule_id"]: chain(r) for r in rules}

    def sources(rule):
        parent = by_id[rule["upper_id"]]["class_label_en"]
        gates = [g for g in rules if g["class_label_en"] == parent and (g["rule_level"] == 1 or g["id"] < rule["id"])]
        return {s for g in gates for s in ([g["rule_id"]] if g["rule_level"] == 1 else sources(g))}

    want = {r["rule_id"]: (sorted(sources(r)), bool(sources(r))) for r in rules if r["rule_level"] == 2}
    assert {r.rule_id: (r.level1_sources, r.reachable) for r in rule_reports.gate_source_closure(spark, folder).collect()} == want


def test_sampled_rates_are_near_the_exact_ones(spark, folder, rules):
    texts = pd.read_parquet(f"{folder}/inbox_messages.parquet")["msg"]
    fired = Counter(r["rule_id"] for m in texts if isinstance(m, str) for r in model_fired(m, rules))
    for r in rule_reports.sampled_rule_hit_rate(spark, folder).collect():
        exact = fired[r.rule_id] / len(texts)
        assert abs(r.rate - exact) <= max(0.01, 4 * (exact * (1 - exact) / r.sample_rows) ** 0.5)


def test_an_audit_table_is_renamed_dropped_or_absent(spark):
    spark.range(3).write.saveAsTable("audit_to_archive")
    assert archive_table(spark, "audit_to_archive", "audit_archived") == "renamed"
    assert not spark.catalog.tableExists("audit_to_archive") and spark.table("audit_archived").count() == 3
    assert archive_table(spark, "audit_to_archive", "audit_archived") == "absent"
    assert archive_table(spark, "audit_archived") == "dropped"
    assert not spark.catalog.tableExists("audit_archived")
