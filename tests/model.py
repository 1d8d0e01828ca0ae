"""A small row-at-a-time model of the classification semantics, for tests.

It states the rules directly with Python's ``re``: all three forward patterns
found, the veto absent (or ``.``), level-1 rules first, then level-2 rules in
id order gated on their parent's label cell having been added.
"""

from __future__ import annotations

import datetime as dt
import re


def rules_from_rows(rows):
    used = [r for r in rows if r["is_active"] == 1 and r["rule_level"] in (1, 2)]
    used.sort(key=lambda r: r["id"])
    return used


def model_labels(msg, rules):
    added = model_fired(msg, rules)
    if not added:
        return ""
    return ",".join(sorted(set(",".join(r["class_label_en"] for r in added).split(","))))


def model_fired(msg, rules):
    """The rules that add their label to ``msg``, in evaluation order."""
    if msg is None:
        return []
    by_id = {r["rule_id"]: r for r in rules}
    added = []

    def passes(r):
        fwd = (r["level_1_forward_rule_content"], r["level_2_forward_rule_content"], r["level_3_forward_rule_content"])
        if not all(re.search(p, msg) for p in fwd):
            return False
        veto = r["level_1_backward_rule_content"]
        return veto == "." or re.search(veto, msg) is None

    for r in rules:
        if r["rule_level"] == 1 and passes(r):
            added.append(r)
    for r in rules:
        if r["rule_level"] == 2:
            parent = by_id.get(r["upper_id"])
            cells = [a["class_label_en"] for a in added]
            if parent is not None and parent["class_label_en"] in cells and passes(r):
                added.append(r)
    return added


def model_time_slot(event_time):
    if event_time is None:
        return None
    s = event_time[11:]
    if s >= "18:00:01":
        return "t4"
    if s >= "12:00:01":
        return "t3"
    if s >= "06:00:01":
        return "t2"
    return "t1"


def model_date_slot(the_date):
    if the_date is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", the_date):
        return None
    y, m, d = (int(x) for x in the_date.split("-"))
    try:
        day = dt.date(y, m, d)
    except ValueError:
        return None
    return "1" if day.weekday() >= 5 else "0"
