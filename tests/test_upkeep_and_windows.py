"""Review draws, rule gaps, rule changes and label windows, recomputed by brute force."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pandas as pd
import pytest
from ruletag.plans import label_windows, rule_upkeep
from tests.compare import assert_same_rows
from tests.model import model_labels, rules_from_rows
from tests.test_reports_bruteforce import iso_day, model, rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/odd"


def pandas_table(data_dir, name):
    table = pd.read_parquet(f"{data_dir}/{name}.parquet").astype(object)
    return table.where(table.notna(), None)


def test_review_queue(spark, data_dir, model):
    msgs, rules = model
    reviewed = set(pandas_table(data_dir, "review_verdicts").row_key)
    texts = {}
    for r in msgs.itertuples():
        if r.row_key is not None and r.msg is not None and r.msg.strip() and r.row_key not in reviewed:
            texts[r.row_key] = min(r.msg, texts.get(r.row_key, r.msg))
    per_label = defaultdict(list)
    for key, msg in texts.items():
        for label in model_labels(msg, rules).split(","):
            per_label[label].append((hashlib.md5(key.encode()).hexdigest(), key, msg))
    want = [(label, key, msg, len(found)) for label, found in per_label.items() for _, key, msg in sorted(found)[:5]]
    assert_same_rows(rows(rule_upkeep.review_queue(spark, data_dir, n=5)), want)


def test_rule_change(spark, data_dir, model):
    msgs, _ = model
    flips = {"K0402", "K2902"}
    table = pandas_table(data_dir, "rule_catalog").to_dict("records")
    changed = rules_from_rows([{**r, "is_active": 1 - r["is_active"]} if r["rule_id"] in flips else r for r in table])
    hits = [(r, model_labels(r.msg, changed)) for r in msgs.itertuples()]
    want = [(r.row_key, r.the_date, r.file_no, r.msg, r.rule_hit, new) for r, new in hits if new != r.rule_hit]
    assert want
    assert_same_rows(rows(rule_upkeep.rule_change_impact(spark, data_dir)), want)
    assert rule_upkeep.rule_change_impact(spark, data_dir, ()).collect() == []
    with pytest.raises(ValueError, match="no-such-rule"):
        rule_upkeep.rule_change_impact(spark, data_dir, ["no-such-rule"])


def test_label_followups(spark, data_dir):
    days = defaultdict(set)
    for r in pandas_table(data_dir, "tagged_history").itertuples():
        if r.mobile_id and r.rule_hit and iso_day(r.the_date):
            for label in r.rule_hit.split(","):
                days[r.mobile_id, iso_day(r.the_date)].add(label)
    starts, followed, ids = Counter(), Counter(), defaultdict(set)
    for (mobile, day), labels in days.items():
        later = set().union(*(days.get((mobile, day + dt.timedelta(k)), ()) for k in range(1, 8)))
        for a in labels:
            starts[a] += 1
            for b in later - {a}:
                followed[a, b] += 1
                ids[a, b].add(mobile)
    want = [(a, b, starts[a], n, len(ids[a, b]), n / starts[a]) for (a, b), n in followed.items()]
    assert want
    assert_same_rows(rows(label_windows.label_followups(spark, data_dir)), want)


def test_cohort_features(spark, data_dir, model):
    msgs, _ = model
    hits = defaultdict(list)
    for table in (pandas_table(data_dir, "tagged_history"), msgs):
        for r in table.itertuples():
            if r.mobile_id and r.rule_hit and iso_day(r.the_date):
                hits[r.mobile_id].append((iso_day(r.the_date), r.rule_hit.split(",")))
    want = []
    for pt, mobile, back_date in {(r.pt, r.mobile_id, r.back_date) for r in pandas_table(data_dir, "cohort_ids").itertuples()}:
        back = iso_day(back_date)
        if not mobile or back is None:
            continue
        ages = defaultdict(list)
        for day, labels in hits[mobile]:
            if 1 <= (back - day).days <= 220:
                for label in labels:
                    ages[label].append((back - day).days)
        counted = [(label, *(sum(x <= d for x in a) for d in (30, 90, 220)), min(a)) for label, a in ages.items()]
        want += [(pt, mobile, back_date, *c) for c in counted or [("", 0, 0, 0, None)]]
    assert_same_rows(rows(label_windows.cohort_feature_table(spark, data_dir)), want)
