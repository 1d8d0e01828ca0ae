"""Column expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_in(text: Column) -> Column:
    """The words of a text; none for a null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def shingles(words: Column, size: int, make: Callable[[Column, Column], Column]) -> Column:
    """``make(struct of size neighbouring words, its number)`` for every place; ``words`` is used ``size`` times."""
    count = F.greatest(F.size(words) - (size - 1), F.lit(0))
    return F.transform(F.arrays_zip(*[F.slice(words, i + 1, count).alias(str(i)) for i in range(size)]), make)
