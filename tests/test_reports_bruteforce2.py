"""More reports recomputed by brute force from the row-at-a-time model."""

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest

from ruletag.plans import reports
from ruletag.streaming import jobs as streaming
from tests.compare import assert_same_rows
from tests.test_reports_bruteforce import hit_label_rows, iso_day, model, rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/odd"


def test_profiles_and_senders(spark, data_dir, model):
    msgs, _ = model
    prof = defaultdict(list)
    slot = defaultdict(list)
    send_n, send_ids = Counter(), defaultdict(set)
    for r, label in hit_label_rows(msgs):
        d = iso_day(r.the_date)
        if r.mobile_id is not None and d is not None:
            prof[(r.mobile_id, label)].append(d)
        slot[label].append((r.time_slot, r.date_slot))
        if r.main_call_no is not None:
            send_n[(r.main_call_no, label)] += 1
            if r.mobile_id is not None:
                send_ids[(r.main_call_no, label)].add(r.mobile_id)
    want = [k + (len(v), min(v), max(v), len(set(v))) for k, v in prof.items()]
    assert_same_rows(rows(reports.label_user_profile(spark, data_dir)), want)
    want = []
    for label, v in slot.items():
        n = len(v)
        want.append((label, n) + tuple(sum(s == t for s, _ in v) / n for t in ("t1", "t2", "t3", "t4")) + (sum(w == "1" for _, w in v) / n,))
    assert_same_rows(rows(reports.label_slot_profile(spark, data_dir)), want)
    want = [k + (n, len(send_ids[k])) for k, n in send_n.items()]
    assert_same_rows(rows(reports.sender_label_counts(spark, data_dir)), want)


def test_share_drift(spark, data_dir, model):
    msgs, _ = model
    hist = pd.read_parquet(f"{data_dir}/tagged_history.parquet")
    old = [set(h.split(",")) for h, d in zip(hist.rule_hit, hist.the_date) if iso_day(d) and "2023-12-01" <= d <= "2024-02-29"]
    new = [set(ls) for ls in msgs["labels"] if ls]
    labels = set().union(*old, *new)
    want = []
    for label in labels:
        o = sum(label in s for s in old) / len(old)
        n = sum(label in s for s in new) / len(new)
        want.append((label, o, n, n - o))
    assert_same_rows(rows(reports.label_share_drift(spark, data_dir)), want)


def test_streaming_stateful_results(spark, data_dir, model):
    msgs, _ = model
    first, counts = {}, Counter()
    for r, label in hit_label_rows(msgs):
        et = r.event_time
        try:
            ts = dt.datetime.strptime(et[:19], "%Y-%m-%d %H:%M:%S") if et and len(et) in (19, 21, 22, 23, 24, 25, 26) else None
            if ts is not None and len(et) > 19:
                frac = et[20:]
                if not (et[19] == "." and frac.isdigit() and 1 <= len(frac) <= 6):
                    ts = None
                else:
                    ts = ts.replace(microsecond=int(frac.ljust(6, "0")))
        except ValueError:
            ts = None
        if ts is None:
            continue
        counts[(ts.replace(minute=0, second=0, microsecond=0), label)] += 1
        if r.mobile_id is not None:
            key = (r.mobile_id, label)
            if key not in first or (ts, r.row_key) < first[key]:
                first[key] = (ts, r.row_key)
    want = [k + v for k, v in first.items()]
    assert_same_rows(rows(streaming.stream_first_hit(spark, data_dir)), want)
    assert_same_rows(rows(streaming.stream_label_window_counts(spark, data_dir)), [k + (n,) for k, n in counts.items()])


def _members(data_dir, pattern=None):
    cohort = pd.read_parquet(f"{data_dir}/cohort_ids.parquet")
    out = []
    for r in cohort.itertuples():
        if r.mobile_id is None or r.mobile_id == "" or r.back_date is None:
            continue
        if pattern is not None and pattern not in r.pt:
            continue
        try:
            b = dt.date.fromisoformat(r.back_date)
        except ValueError:
            continue
        out.append((r.mobile_id, r.pt, r.back_date, b))
    return out


def test_fresh_extract_and_stream_alerts(spark, data_dir, model):
    from ruletag.plans import cohorts

    msgs, _ = model
    hits = msgs[msgs.rule_hit != ""]
    mem = _members(data_dir, "c1")
    windows = defaultdict(list)
    for m, _, _, b in mem:
        windows[m].append(((b - dt.timedelta(days=220)).strftime("%Y-%m"), b.strftime("%Y-%m")))
    want = [
        (r.mobile_id, r.time_slot, r.date_slot, r.rule_hit, r.the_date, "c1")
        for r in hits.itertuples()
        if r.the_date is not None and any(lo < r.the_date[:7] <= hi for lo, hi in windows.get(r.mobile_id, []))
    ]
    assert_same_rows(rows(cohorts.cohort_extract_fresh(spark, data_dir)), want)
    members = set((m, pt, bd, b) for m, pt, bd, b in _members(data_dir))
    alerts = []
    for r in hits.itertuples():
        t = iso_day(r.the_date)
        if t is None:
            continue
        for m, pt, bd, b in members:
            if m == r.mobile_id and b - dt.timedelta(days=220) <= t <= b:
                alerts.append((r.row_key, m, pt, bd, r.rule_hit, r.the_date))
    assert_same_rows(rows(streaming.stream_cohort_alerts(spark, data_dir)), alerts)
