"""Reports recomputed by brute force in pandas from the row-at-a-time model."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from ruletag.plans import cohorts, reports, rule_reports
from tests.compare import assert_same_rows
from tests.model import model_date_slot, model_fired, model_labels, model_time_slot, rules_from_rows

SCALE = "odd"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/{SCALE}"


@pytest.fixture(scope="module")
def model(data_dir):
    msgs = pd.read_parquet(f"{data_dir}/inbox_messages.parquet")
    rules = rules_from_rows(pd.read_parquet(f"{data_dir}/rule_catalog.parquet").to_dict("records"))
    msgs = msgs.astype(object).where(msgs.notna(), None)
    msgs["rule_hit"] = [model_labels(m, rules) for m in msgs["msg"]]
    msgs["time_slot"] = [model_time_slot(t) for t in msgs["event_time"]]
    msgs["date_slot"] = [model_date_slot(d) for d in msgs["the_date"]]
    msgs["labels"] = [h.split(",") if h else [] for h in msgs["rule_hit"]]
    return msgs, rules


def iso_day(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def hit_label_rows(msgs):
    for r in msgs.itertuples():
        for label in r.labels:
            yield r, label


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_label_daily_counts(spark, data_dir, model):
    msgs, _ = model
    msg_n, ids = Counter(), defaultdict(set)
    for r, label in hit_label_rows(msgs):
        key = (r.the_date, r.time_slot, label)
        msg_n[key] += 1
        if r.mobile_id is not None:
            ids[key].add(r.mobile_id)
    want = [k + (n, len(ids[k])) for k, n in msg_n.items()]
    assert_same_rows(rows(reports.label_daily_counts(spark, data_dir)), want)


def test_top_ids_per_label(spark, data_dir, model):
    msgs, _ = model
    per = defaultdict(Counter)
    for r, label in hit_label_rows(msgs):
        if r.mobile_id is not None:
            per[label][r.mobile_id] += 1
    want = []
    for label, c in per.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want += [(label, i + 1, m, n) for i, (m, n) in enumerate(ranked)]
    assert_same_rows(rows(reports.top_ids_per_label(spark, data_dir)), want)


def _days(msgs):
    days = defaultdict(set)
    for r, label in hit_label_rows(msgs):
        d = iso_day(r.the_date)
        if r.mobile_id is not None and d is not None:
            days[(r.mobile_id, label)].add(d)
    return days


def test_streaks_gaps_and_first_hits(spark, data_dir, model):
    msgs, _ = model
    days = _days(msgs)
    streaks, gaps = [], []
    for (m, label), ds in days.items():
        ds = sorted(ds)
        best, start, run_start, run = 1, ds[0], ds[0], 1
        for a, b in zip(ds, ds[1:]):
            if (b - a).days == 1:
                run += 1
            else:
                run_start, run = b, 1
            if run > best:
                best, start = run, run_start
        streaks.append((m, label, best, start))
        if len(ds) >= 2:
            diffs = [(b - a).days for a, b in zip(ds, ds[1:])]
            gaps.append((m, label, len(ds), max(diffs), diffs[-1]))
    assert_same_rows(rows(reports.user_label_streaks(spark, data_dir)), streaks)
    assert_same_rows(rows(reports.label_recency_gaps(spark, data_dir)), gaps)
    first = defaultdict(lambda: None)
    for (m, _), ds in days.items():
        first[m] = min(ds) if first[m] is None else min(first[m], min(ds))
    per_day = Counter(first.values())
    total, want = 0, []
    for d in sorted(per_day):
        total += per_day[d]
        want.append((d, per_day[d], total))
    assert_same_rows(rows(reports.first_hit_ids(spark, data_dir)), want)


def test_slot_unlabelled_and_partition_counts(spark, data_dir, model):
    msgs, _ = model
    slots = Counter((r.time_slot, r.date_slot) for r in msgs.itertuples())
    hits = Counter((r.time_slot, r.date_slot) for r in msgs.itertuples() if r.rule_hit)
    assert_same_rows(rows(reports.slot_counts(spark, data_dir)), [k + (n, hits[k]) for k, n in slots.items()])
    apps = Counter(r.app_name for r in msgs.itertuples())
    unl = Counter(r.app_name for r in msgs.itertuples() if not r.rule_hit)
    assert_same_rows(
        rows(reports.unlabelled_by_app(spark, data_dir)), [(a, n, unl[a], unl[a] / n) for a, n in apps.items()]
    )
    parts = defaultdict(list)
    for r in msgs.itertuples():
        parts[(r.the_date, r.file_no)].append(r)
    want = [
        k + (len(v), len({x.row_key for x in v}), sum(x.msg is None for x in v), sum(bool(x.rule_hit) for x in v))
        for k, v in parts.items()
    ]
    assert_same_rows(rows(reports.partition_inventory(spark, data_dir)), want)


def test_cooccurrence(spark, data_dir, model):
    msgs, _ = model
    pairs = Counter()
    for r in msgs.itertuples():
        ls = r.labels
        for i in range(len(ls)):
            for j in range(i + 1, len(ls)):
                pairs[(ls[i], ls[j])] += 1
    assert_same_rows(rows(reports.label_cooccurrence(spark, data_dir)), [k + (n,) for k, n in pairs.items()])


def test_rule_hit_report_and_metadata(spark, data_dir, model):
    msgs, rules = model
    report = {r["rule_id"]: r for r in rule_reports.rule_hit_report(spark, data_dir).collect()}
    meta = rule_reports.label_metadata(spark, data_dir)
    fired = Counter(r["rule_id"] for r in meta.collect())
    for r in rules:
        got = report[r["rule_id"]]
        assert got["matched"] - got["vetoed"] - got["gate_closed"] == got["fired"] == fired.get(r["rule_id"], 0)
    # Every label of a hit comes from some fired rule of that row.
    assert sum(fired.values()) >= sum(len(x) > 0 for x in msgs["labels"])


def test_rule_overlap_report(spark, data_dir, model):
    msgs, rules = model
    fired, covered = Counter(), Counter()
    for m in msgs["msg"]:
        added = model_fired(m, rules)
        for r in added:
            fired[r["rule_id"]] += 1
            if any(o is not r and o["class_label_en"] == r["class_label_en"] for o in added):
                covered[r["rule_id"]] += 1
    want = [
        (r["rule_id"], r["rule_level"], fired[r["rule_id"]], covered[r["rule_id"]], fired[r["rule_id"]] - covered[r["rule_id"]])
        for r in rules
    ]
    assert_same_rows(rows(rule_reports.rule_overlap_report(spark, data_dir)), want)


def test_approximations_within_bounds(spark, data_dir, model):
    msgs, _ = model
    ids = defaultdict(set)
    lengths = defaultdict(list)
    for r, label in hit_label_rows(msgs):
        if r.mobile_id is not None:
            ids[(r.the_date, label)].add(r.mobile_id)
        lengths[label].append(len(r.msg))
    est = rows(reports.approx_ids_per_label_day(spark, data_dir))
    errs = []
    for d, label, e in est:
        exact = len(ids[(d, label)])
        if exact:
            errs.append(abs(e - exact) / exact)
            assert abs(e - exact) <= 0.1 * exact
    assert sum(errs) / len(errs) <= 0.03
    for label, n, p50, p90, p99 in rows(reports.approx_msg_length_quantiles(spark, data_dir)):
        ls = lengths[label]
        assert n == len(ls)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert sum(x < v for x in ls) <= (q + 0.01) * n and sum(x <= v for x in ls) >= (q - 0.01) * n


def test_cohort_spine_follows_the_old_loop(spark, data_dir):
    cohort = pd.read_parquet(f"{data_dir}/cohort_ids.parquet")
    ok = cohort[cohort.mobile_id.notna() & (cohort.mobile_id != "") & cohort.back_date.notna() & cohort.pt.str.contains("c1")]
    backs = [dt.date.fromisoformat(b) for b in ok.back_date]
    start, end = min(backs) - dt.timedelta(days=220), max(backs)
    legacy, day, cur = set(), start.day, start
    while cur <= end:
        legacy.add(cur.strftime("%Y-%m"))
        y, m = (cur.year + (cur.month // 12), cur.month % 12 + 1)
        import calendar

        day = min(day, calendar.monthrange(y, m)[1])
        cur = dt.date(y, m, day)
    months, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    want = [(mo, mo in legacy) for mo in months]
    assert_same_rows(rows(cohorts.cohort_month_spine(spark, data_dir)), want)
    legacy_rows = rows(cohorts.cohort_legacy_extract(spark, data_dir))
    default_rows = rows(cohorts.cohort_extract(spark, data_dir))
    kept = Counter(default_rows)
    for r in legacy_rows:
        assert kept[r] > 0 and r[4][:7] in legacy
