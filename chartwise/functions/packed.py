"""Date-times packed into text: two prefix characters, then ``yyyyMMddHHmmss``.

``packed_date`` and ``packed_time`` slice characters without validation, so
a truncated value such as ``0:2025`` gives ``2025--``; ``packed_timestamp``
is the validating alternative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _slice(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length)


def packed_date(c: Column) -> Column:
    """``yyyy-MM-dd`` from 1-based characters 3-6, 7-8 and 9-10; NULL stays NULL."""
    return F.concat(_slice(c, 3, 4), F.lit("-"), _slice(c, 7, 2), F.lit("-"), _slice(c, 9, 2))


def packed_time(c: Column) -> Column:
    """``HH:mm:ss`` from characters 11-12, 13-14 and 15-16; NULL stays NULL."""
    return F.concat(_slice(c, 11, 2), F.lit(":"), _slice(c, 13, 2), F.lit(":"), _slice(c, 15, 2))


def packed_timestamp(c: Column) -> Column:
    """Characters 3-16 read as ``yyyyMMddHHmmss``; NULL unless a real calendar date-time.

    Built from its parts as a zone-less timestamp, so the session time zone
    never shifts a value.
    """
    digits = _slice(c, 3, 14)

    def part(pos: int, n: int) -> Column:
        return F.substring(digits, pos, n).cast("int")

    ok = digits.rlike("^[0-9]{14}$") & (part(13, 2) < 60)
    parsed = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2))
    return F.when(ok, parsed)


def display_timestamp(ts: Column) -> Column:
    """``MM/dd/yyyy HH:mm:ss`` text of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "MM/dd/yyyy HH:mm:ss")
