"""Time-of-day slot and weekend flag.

The slot compares the text after position 11 of the receive time with fixed
bounds, so ``06:00:00.9`` is still ``t1``, a bare date is ``t1`` and an
unpadded ``6:30:00`` sorts after ``18:00:01`` and is ``t4``.  Upper bounds are
inclusive to the second.  The weekend flag comes from the partition date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ruletag.functions.dates import loose_date

# Lower bounds (inclusive) of slots t4, t3 and t2, compared as text.
SLOT_BOUNDS = [("18:00:01", "t4"), ("12:00:01", "t3"), ("06:00:01", "t2")]


def time_slot(event_time) -> Column:
    et = F.col(event_time) if isinstance(event_time, str) else event_time
    tail = F.substring(et, 12, 1 << 30)
    out = None
    for bound, slot in SLOT_BOUNDS:
        cond = tail >= F.lit(bound)
        out = F.when(cond, F.lit(slot)) if out is None else out.when(cond, F.lit(slot))
    out = out.otherwise(F.lit("t1"))
    return F.when(et.isNotNull(), out)


def date_slot(the_date) -> Column:
    """'1' on Saturday or Sunday, '0' on weekdays, NULL if not a date."""
    d = loose_date(the_date)
    return F.when(d.isNull(), F.lit(None).cast("string")).when(
        F.dayofweek(d).isin(1, 7), F.lit("1")
    ).otherwise(F.lit("0"))
