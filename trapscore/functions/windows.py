"""Epoch-aligned tumbling and hopping windows on the record time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trapscore.functions.columns import MICROS_PER_MINUTE, col


def check_window_minutes(window_minutes) -> int:
    """Window sizes are whole, positive minutes; anything else is refused."""
    if isinstance(window_minutes, bool) or not isinstance(window_minutes, int) or window_minutes <= 0:
        raise ValueError(f"window_minutes must be a positive integer, got {window_minutes!r}")
    return window_minutes


def window_start(ts: str | Column, window_minutes: int) -> Column:
    """Largest multiple of the window width since the epoch not after ``ts``."""
    width = check_window_minutes(window_minutes) * MICROS_PER_MINUTE
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(us / F.lit(width)) * F.lit(width))


def window_end(start: str | Column, window_minutes: int) -> Column:
    width = check_window_minutes(window_minutes) * MICROS_PER_MINUTE
    return F.timestamp_micros(F.unix_micros(col(start)) + F.lit(width))


def window_end_of(ts: str | Column, window_minutes: int) -> Column:
    """End of the window holding ``ts`` (exclusive bound)."""
    width = check_window_minutes(window_minutes) * MICROS_PER_MINUTE
    us = F.unix_micros(col(ts))
    return F.timestamp_micros((F.floor(us / F.lit(width)) + 1) * F.lit(width))


def tumbling_window(df, window_minutes: int = 1, ts: str = "record_ts"):
    """Add ``window_start`` and ``window_end`` of the half-open window holding ``ts``."""
    check_window_minutes(window_minutes)
    return (df.withColumn("window_start", window_start(ts, window_minutes))
              .withColumn("window_end", window_end("window_start", window_minutes)))


def hopping_window_starts(ts: str | Column, size_minutes: int, slide_minutes: int) -> Column:
    """Array of the starts of every hopping window holding ``ts``.

    Windows are [s, s + size) for each s that is a multiple of the slide, so a
    record lies in size / slide windows.
    """
    check_window_minutes(size_minutes)
    check_window_minutes(slide_minutes)
    if size_minutes % slide_minutes:
        raise ValueError("size_minutes must be a multiple of slide_minutes")
    slide = slide_minutes * MICROS_PER_MINUTE
    n = size_minutes // slide_minutes
    us = F.unix_micros(col(ts))
    last = F.floor(us / F.lit(slide)) * F.lit(slide)
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.timestamp_micros(last - i.cast("long") * F.lit(slide)))
