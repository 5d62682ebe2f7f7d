"""Scalar column expressions.

Every expression here is a composition of built-in Spark functions, so it
stays inside whole-stage code generation. Calendar expressions work on the
epoch offset of the timestamp rather than on the session time zone, which
makes results the same whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def month_start(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def is_utc_midnight(ts) -> Column:
    """True when a timestamp is exactly 00:00:00.000000 UTC."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) == 0


def utc_day_bounds(first_day: dt.date, last_day: dt.date | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC instant range [first_day 00:00, last_day + 1 00:00).

    Used as an extra literal predicate next to a ``utc_date`` filter so that
    Parquet row groups outside the period are skipped at the scan.
    """
    last_day = last_day or first_day
    lo = dt.datetime.combine(first_day, dt.time(0), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    return lo, hi


def canonical_pair(a, b) -> tuple[Column, Column]:
    """Unordered wallet pair as (smaller, larger) in byte order.

    Spark compares strings by their UTF-8 bytes, so ``least``/``greatest``
    give the byte-order minimum and maximum; a self-trade gives equal halves.
    """
    a, b = _col(a), _col(b)
    return F.least(a, b), F.greatest(a, b)


def short_address(c) -> Column:
    """An address as 20 bytes instead of its 42 characters, so that shuffles
    carry half as much. Any other text follows 20 zero bytes and a mark, so
    different texts stay different; ``full_address`` gives the text back."""
    text = _col(c)
    return F.when(text.rlike(r"\A0x[0-9a-f]{40}\z"), F.unhex(F.substring(text, 3, 40))).otherwise(
        F.concat(F.unhex(F.lit("00" * 20 + "01")), text.cast("binary")))


def full_address(c) -> Column:
    """The text that ``short_address`` has shortened."""
    short = _col(c)
    return F.when(F.octet_length(short) == 20, F.concat(F.lit("0x"), F.lower(F.hex(short)))).otherwise(
        F.substring(short, 22, 2147483647).cast("string"))


# A decimal number with optional sign, fraction and exponent, after trimming.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_numeric(c) -> Column:
    """Parse loosely typed JSON text as a double; anything else gives NULL.

    Accepts JSON numbers and strings holding a decimal number with optional
    sign, fraction and exponent once spaces are trimmed ('1e3' is 1000).
    Hex ('0x10'), type suffixes ('1d'), 'NaN', 'inf', '' and words give NULL,
    where a bare ``try_cast`` would accept some of them.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def credits_half_even(datapoints) -> Column:
    """Feed credits: datapoints / 1000 rounded half to even; NULL counts 0."""
    dp = _col(datapoints).cast("decimal(38,3)")
    return F.coalesce(F.bround(dp / F.lit(1000), 0).cast("bigint"), F.lit(0).cast("bigint"))
