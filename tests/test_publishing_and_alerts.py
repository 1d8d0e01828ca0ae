"""Publishing clean results, volume alerts and the label backtest, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest

from ruletag.plans import label_windows
from ruletag.sinks.tables import append_partitions, create_result_table
from tests.compare import assert_same_rows
from tests.test_reports_bruteforce import iso_day, model, rows
from tests.test_upkeep_and_windows import pandas_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/odd"


def labelled(data_dir, msgs):
    for table in (pandas_table(data_dir, "tagged_history"), msgs):
        for r in table.itertuples():
            if r.rule_hit and iso_day(r.the_date):
                yield r.mobile_id, iso_day(r.the_date), set(r.rule_hit.split(","))


def test_volume_alerts(spark, data_dir, model):
    counts = Counter((label, day) for _, day, labels in labelled(data_dir, model[0]) for label in labels)
    first, last = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    want = []
    for label in {x for x, day in counts if first <= day <= last}:
        daily = [counts[label, first + dt.timedelta(i)] for i in range((last - first).days + 1)]
        for i in range(28, len(daily)):
            usual = median(daily[i - 28 : i])
            if (daily[i] - usual) ** 2 > 25 * max(usual, 1):
                want.append((label, first + dt.timedelta(i), daily[i], float(usual)))
    assert want
    assert_same_rows(rows(label_windows.label_volume_alerts(spark, data_dir, "2024-01-01", "2024-06-30")), want)


def test_label_backtest(spark, data_dir, model):
    hits = defaultdict(list)
    for mobile, day, labels in labelled(data_dir, model[0]):
        hits[mobile].append((day, labels))
    members, overdue, with_label, both = Counter(), Counter(), Counter(), Counter()
    for pt, mobile, back_date in {(r.pt, r.mobile_id, r.back_date) for r in pandas_table(data_dir, "cohort_ids").itertuples()}:
        back = iso_day(back_date)
        if not mobile or back is None or back + dt.timedelta(90) > dt.date(2024, 7, 1):
            continue
        late = any("loan_overdue" in labels for day, labels in hits[mobile] if 0 <= (day - back).days < 90)
        members[pt] += 1
        overdue[pt] += late
        for label in set().union(*(labels for day, labels in hits[mobile] if 0 < (back - day).days <= 220)):
            with_label[pt, label] += 1
            both[pt, label] += late
    want = [
        (pt, label, members[pt], overdue[pt], n, both[pt, label], both[pt, label] / n / (overdue[pt] / members[pt]) if overdue[pt] else None)
        for (pt, label), n in with_label.items()
    ]
    assert any(w[-1] for w in want)
    assert_same_rows(rows(label_windows.label_backtest(spark, data_dir)), want)
