"""Epoch-millisecond times as zone-free wall-clock timestamps.

Log times are epoch milliseconds.  They become ``TIMESTAMP_NTZ`` values by
adding an interval to the NTZ epoch, which never consults the session time
zone (``timestamp_seconds`` and ``from_unixtime`` do).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(ms) -> Column:
    """Milliseconds to whole seconds; ``div`` truncates toward zero like SQL integer division."""
    return F.call_function("div", _col(ms), F.lit(1000))


def start_time_of(ms) -> Column:
    """Epoch milliseconds to a timestamp_ntz truncated to whole seconds."""
    return F.timestamp_add("SECOND", whole_seconds(ms), F.expr(_EPOCH))


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a timestamp_ntz that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH))


def utc_date_of(ms) -> Column:
    """The UTC calendar date of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def hour_of(ms) -> Column:
    return F.hour(epoch_ms_to_timestamp(ms))


def weekday_sunday0(ts: Column) -> Column:
    """Day of week with Sunday = 0 to Saturday = 6."""
    return F.dayofweek(ts) - 1


def iso_week_of(ts: Column) -> Column:
    """ISO 8601 week number, 1 to 53 (the calendar year is taken separately)."""
    return F.weekofyear(ts)
