"""Timestamp helpers that use epoch arithmetic to be independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO 8601 date or timestamp to epoch milliseconds, defaulting to UTC."""
    parsed = datetime.fromisoformat(iso_timestamp)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return (parsed - _EPOCH) // timedelta(milliseconds=1)


def millis_to_timestamp(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null instead of failing on overflow."""
    in_range = F.col(millis).between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS)
    return F.when(in_range, F.timestamp_millis(millis))


def period_start(millis: Column, period_ms: int) -> Column:
    """Round `millis` down to the start of its epoch-aligned period."""
    return millis - F.pmod(millis, F.lit(period_ms))


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_millis(period_start(F.unix_millis(timestamp), HOUR_MS))


def utc_date(timestamp: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_millis(timestamp) / DAY_MS).cast("int"))
