"""Words of a text as a column: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK, NOT_BLANK = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), "")


def runs(items: Column, size: int, make) -> Column:
    """``make(i)`` for every start ``i`` (from 0) of a run of ``size`` neighbours in ``items``."""
    starts = F.when(F.size(items) >= size, F.sequence(F.lit(0), F.size(items) - size))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), make)
