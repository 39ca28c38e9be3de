"""Timestamp helpers for zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal.

    The value travels as text, so the Python process's time zone never shifts
    it (a naive ``datetime`` literal would be read in local time).
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def parse_ts(value: dt.datetime | str) -> dt.datetime:
    """A naive ``datetime`` from a datetime or ISO text."""
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, both without a zone, in any session time zone."""
    gap = end - start
    part = lambda name: F.extract(F.lit(name), gap).cast("bigint")
    minutes = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("bigint")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")
