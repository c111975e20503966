"""Time expressions on wall-clock (``timestamp_ntz``) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_ntz(col: Column | str) -> Column:
    """Back to wall-clock time after functions that return ``timestamp``."""
    return _c(col).cast("timestamp_ntz")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed between two times: both ends truncated to
    the minute, then subtracted (negative when ``end`` is earlier)."""
    s = F.unix_seconds(F.date_trunc("minute", _c(start)))
    e = F.unix_seconds(F.date_trunc("minute", _c(end)))
    return F.floor((e - s) / 60).cast("bigint")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole seconds from ``start`` to ``end``."""
    return (F.unix_seconds(_c(end).cast("timestamp")) - F.unix_seconds(_c(start).cast("timestamp"))).cast("bigint")


def month_start(col: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_c(col).cast("date"), "month")


def hour_start(col: Column | str) -> Column:
    return to_ntz(F.date_trunc("hour", _c(col)))


def parse_timestamp(col: Column | str, fmt: str = TEXT_TIME_FORMAT) -> Column:
    """Text to wall-clock time; null when the text does not parse."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)).cast("timestamp_ntz")


def format_timestamp(col: Column | str, fmt: str = TEXT_TIME_FORMAT) -> Column:
    return F.date_format(_c(col), fmt)


def to_epoch_millis(col: Column | str) -> Column:
    return F.unix_millis(_c(col).cast("timestamp"))


def from_epoch_millis(col: Column | str) -> Column:
    return F.timestamp_millis(_c(col)).cast("timestamp_ntz")


def half_open(col: Column | str, start, end) -> Column:
    """``start <= col < end``: a time slice that pushes down to the scan."""
    c = _c(col)
    return (c >= F.lit(start)) & (c < F.lit(end))
