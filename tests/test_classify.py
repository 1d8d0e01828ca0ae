"""Classification against a row-at-a-time model, and its edge cases."""

import pytest
from pyspark.sql import functions as F

from ruletag.operators.classify import classify
from ruletag.operators.rules import RuleError, compile_rules, rule_defects
from ruletag.plans import inputs
from ruletag.schemas import MESSAGE_SCHEMA, RULE_SCHEMA
from tests.model import model_date_slot, model_labels, model_time_slot, rules_from_rows


def rule_row(id_, rule_id, f1, f2, f3, veto, label, level, parent, active):
    return (id_, rule_id, f1, f2, f3, veto, "", label, "", "", level, parent, active, "", "1/1/2024 00:00:00", "1/1/2024 00:00:00")


# Latin-script rules covering the hierarchy: two roots sharing a label, a
# comma label, a lookbehind, a level-2 chain, an inactive and a level-3 rule.
EDGE_RULES = [
    rule_row(1, "F1", "the .{0,30}(and|with)", "tion", ".", "worthless|@", "english", 1, "-1", 1),
    rule_row(2, "F2", "that|this", "from", ".", ".", "english", 1, "-1", 1),
    rule_row(3, "F3", "[éèê]", " (le|la) ", "ment", ".", "french,accented", 1, "-1", 1),
    rule_row(4, "F4", "(?<![a-z])of the", ".", ".", ".", "phrase", 1, "-1", 1),
    rule_row(5, "F5", "ing[ .]", ".", ".", ".", "gerund", 2, "F2", 1),
    rule_row(6, "F6", "ly[ .]", ".", ".", ".", "adverb", 2, "F5", 1),
    rule_row(7, "F7", ".", ".", ".", ".", "inactive", 1, "-1", 0),
    rule_row(8, "F8", ".", ".", ".", ".", "too_deep", 3, "F5", 1),
]

EDGE_CASES = [
    ("the cat and a nation", "english"),
    ("the cat and a dog", ""),
    ("the cat and a worthless nation", ""),
    ("this from the cat and a nation", "english"),
    ("THIS FROM", ""),
    ("été le moment", "accented,french"),
    ("roof the", ""),
    ("top of the", "phrase"),
    ("running fast", ""),
    ("the cat and a nation running fast", "english,gerund"),
    ("this from running quickly.", "adverb,english,gerund"),
    ("", ""),
    (None, ""),
]


def messages(spark, texts, event_time="2024-01-05 10:00:00", the_date="2024-01-05"):
    rows = [(f"k{i}", "id", event_time, None, None, t, None, None, None, the_date, "b1") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def labels_for(spark, rule_rows, texts):
    ruleset = compile_rules(spark, spark.createDataFrame(rule_rows, RULE_SCHEMA))
    out = classify(messages(spark, texts), ruleset).select("row_key", "rule_hit").collect()
    by_key = {r["row_key"]: r["rule_hit"] for r in out}
    return [by_key[f"k{i}"] for i in range(len(texts))]


def test_edge_cases(spark):
    texts = [t for t, _ in EDGE_CASES]
    assert labels_for(spark, EDGE_RULES, texts) == [e for _, e in EDGE_CASES]


def test_file_order_matters_for_level2_chains(spark):
    swapped = [r for r in EDGE_RULES]
    f5, f6 = swapped[4], swapped[5]
    swapped[4] = (5,) + f6[1:]
    swapped[5] = (6,) + f5[1:]
    assert labels_for(spark, swapped, ["this from running quickly."]) == ["english,gerund"]


def test_cjk_range_rule(spark):
    # A made-up notice text for the test.
    rules = [rule_row(1, "C1", "[\\u4e00-\\u9fa5]{2}罚款", "\\d+元", ".", "可能", "fine", 1, "-1", 1)]
    got = labels_for(spark, rules, ["您被交警罚款200元", "您可能被交警罚款200元", "罚款200元", "您被交警罚款２００元"])
    assert got == ["fine", "", "", "fine"]


def test_unicode_classes_follow_python(spark):
    # Python's \d and \w are Unicode-aware and '.' matches '\r'.
    rules = [rule_row(1, "U1", "code \\d{4}\\b", "a.b", ".", ".", "u", 1, "-1", 1)]
    got = labels_for(spark, rules, ["code ４５６７ a\rb", "code 4567x a\rb", "code 4567 a\nb"])
    assert got == ["u", "", ""]


@pytest.mark.parametrize(
    "bad,defect",
    [
        (rule_row(9, "F1", "x", ".", ".", ".", "dup", 1, "-1", 1), "duplicate_rule_id"),
        (rule_row(9, "E1", "", ".", ".", ".", "e", 1, "-1", 1), "empty_pattern"),
        (rule_row(9, "E2", "x", ".", ".", ".", "", 1, "-1", 1), "empty_label"),
        (rule_row(9, "E3", "[unclosed", ".", ".", ".", "e", 1, "-1", 1), "bad_regex"),
        (rule_row(9, "E4", "(?P<n>x)", ".", ".", ".", "e", 1, "-1", 1), "bad_regex"),
        (rule_row(9, "E5", "x", ".", ".", ".", "e", 2, "NOPE", 1), "missing_parent"),
        (rule_row(9, "E6", "x", ".", ".", ".", "e", 2, "F7", 1), "inactive_parent"),
    ],
)
def test_loading_rejects_defects_naming_the_rule(spark, bad, defect):
    table = spark.createDataFrame(EDGE_RULES + [bad], RULE_SCHEMA)
    with pytest.raises(RuleError) as err:
        compile_rules(spark, table)
    assert defect in str(err.value) and bad[1] in str(err.value)
    assert defect in {r["defect"] for r in rule_defects(table).collect()}


def test_slots(spark):
    times = ["2024-01-05 00:00:00", "2024-01-05 06:00:00", "2024-01-05 06:00:00.900", "2024-01-05",
             "2024-01-05 06:00:01", "2024-01-05 12:00:00", "2024-01-05 12:00:01", "2024-01-05 18:00:00",
             "2024-01-05 18:00:01", "2024-01-05 23:59:59", "2024-01-05 6:30:00", None]
    dates = ["2024-01-05", "2024-01-08", "2024-01-06", "2024-01-07", "2024-1-6", None, "2024-02-30", "", " 2024-01-06"]
    ruleset = compile_rules(spark, spark.createDataFrame(EDGE_RULES, RULE_SCHEMA))
    rows = [(f"k{i}", "id", t, None, None, "x", None, None, None, d, "b1")
            for i, (t, d) in enumerate((t, d) for t in times for d in dates)]
    out = classify(spark.createDataFrame(rows, MESSAGE_SCHEMA), ruleset).collect()
    for r in out:
        assert r["time_slot"] == model_time_slot(r["event_time"]), r
        assert r["date_slot"] == model_date_slot(r["the_date"]), r
    assert {r["time_slot"] for r in out if r["event_time"] == "2024-01-05 6:30:00"} == {"t4"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table_matches_python_model(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    table = inputs.rule_table(spark, data_dir)
    rules = rules_from_rows([r.asDict() for r in table.collect()])
    got = inputs.classified(spark, data_dir).select("msg", "event_time", "the_date", "rule_hit", "time_slot", "date_slot")
    rows = got.collect()
    assert rows
    for r in rows:
        assert r["rule_hit"] == model_labels(r["msg"], rules), r["msg"]
        assert r["time_slot"] == model_time_slot(r["event_time"])
        assert r["date_slot"] == model_date_slot(r["the_date"])


def test_hits_only_keeps_exactly_the_hits(spark, data_root):
    data_dir = f"{data_root}/odd"
    all_rows = inputs.classified(spark, data_dir).where(F.col("rule_hit") != "").select("row_key", "rule_hit")
    hits = inputs.classified(spark, data_dir, hits_only=True).select("row_key", "rule_hit")
    assert sorted(map(tuple, all_rows.collect())) == sorted(map(tuple, hits.collect()))


def test_classification_stays_in_the_jvm(spark, data_root):
    plan = inputs.classified(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
