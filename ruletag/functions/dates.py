"""Date parsing that never raises: invalid input becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_date(c) -> Column:
    """``yyyy-M-d`` with or without zero padding; NULL when not a real date."""
    return F.try_to_date(_col(c), "yyyy-M-d")


def iso_date(c) -> Column:
    """A valid zero-padded ``yyyy-MM-dd`` date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_datetime(c) -> Column:
    """True for ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction."""
    return _col(c).rlike(_ISO_DATETIME)


def iso_timestamp_ntz(c) -> Column:
    """Parse a valid zero-padded ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as timestamp_ntz."""
    return F.when(is_iso_datetime(c), _col(c).try_cast("timestamp_ntz"))


def month_of(c) -> Column:
    """First seven characters, the ``yyyy-MM`` month of a date string."""
    return F.substring(_col(c), 1, 7)
