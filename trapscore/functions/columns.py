"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Times are computed from epoch microseconds, which makes days
and hours UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Separator between device, model and decision in the summary group key.
GROUP_KEY_SEPARATOR = "-group-"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Text without surrounding white space: spaces, tabs and line breaks."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r"))


def text_norm(c: str | Column) -> Column:
    """Surrounding white space removed and lower-cased; null stays null."""
    return F.lower(strip(c))


def device_norm(c: str | Column = "device_id") -> Column:
    return text_norm(c)


def model_norm(c: str | Column = "model_id") -> Column:
    return text_norm(c)


def prob_or_zero(c: str | Column = "probability") -> Column:
    """A missing probability counts as 0.0, as the event decoder does."""
    return F.coalesce(col(c), F.lit(0.0))


# Values up to this size are summed exactly.
_EXACT_LIMIT = 4.0
_UNIT = 2.0**30


def exact_sums(value: Column) -> dict[str, Column]:
    """Sums from which ``exact_total`` makes the total of ``value``, the same for any order of the rows.

    A value is cut into two whole numbers, of 2**-30 and 2**-60, whose sums have no rounding.
    NaN and values beyond the usual range of scores are added as they are.
    """
    fits = F.abs(value) <= _EXACT_LIMIT  # false for NaN, which Spark orders above all numbers
    high = F.floor(value * _UNIT)
    return {"sum_high": F.sum(F.when(fits, high).otherwise(F.lit(0))),
            "sum_low": F.sum(F.when(fits, F.floor((value * _UNIT - high) * _UNIT)).otherwise(F.lit(0))),
            "sum_rest": F.sum(F.when(fits, F.lit(0.0)).otherwise(value))}


def exact_total() -> Column:
    """The total of the three sums of ``exact_sums``, which can be added up further before."""
    return (F.col("sum_high") + F.col("sum_low") / _UNIT) / _UNIT + F.col("sum_rest")


def is_nan(c: str | Column) -> Column:
    return F.isnan(col(c)) & col(c).isNotNull()


def group_key(device: str | Column = "device_id", model: str | Column = "model_id",
              decision: str | Column = "image_decision") -> Column:
    """Device, model and decision joined by ``-group-``; a null part reads ``null``.

    The strings are used as stored, so a null model and the text ``null`` share
    a key. The key is also the message key of the summary topic.
    """
    parts = [F.coalesce(col(p), F.lit("null")) for p in (device, model, decision)]
    return F.concat_ws(GROUP_KEY_SEPARATOR, *parts)


def utc_day(ts: str | Column = "record_ts") -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def truncate_micros(ts: str | Column, width_micros: int) -> Column:
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(us / F.lit(width_micros)) * F.lit(width_micros))


def hour_of(ts: str | Column = "record_ts") -> Column:
    """Timestamp truncated to its UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)
