"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark SQL functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def duration_us(text: str) -> int:
    """Microseconds of a duration such as '5 minutes', '30 seconds' or '1 hour'."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
    }
    return int(float(amount) * scale[unit])


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_tier(amount: ColumnOrName) -> Column:
    """LOW below 10.00, MEDIUM below 25.00, HIGH from 25.00; null stays null."""
    a = _col(amount)
    return (
        F.when(a < F.lit(10).cast("decimal(18,2)"), "LOW")
        .when(a < F.lit(25).cast("decimal(18,2)"), "MEDIUM")
        .when(a.isNotNull(), "HIGH")
    )


def status_branch(new_status: ColumnOrName) -> Column:
    """Branch of a status update; first match wins, matching is exact."""
    s = _col(new_status)
    return (
        F.when(s.isin("ACCEPTED", "PREPARING", "READY", "PICKED_UP"), "in_progress")
        .when(s == "DELIVERED", "completed")
        .when(s == "DELIVERY_FAILED", "failed")
        .otherwise("other")
    )


def utf8_text(b: ColumnOrName) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(b).cast("string"))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since the epoch of an instant (time-zone independent)."""
    return F.unix_micros(_col(ts))


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (negative if reversed)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def abs_whole_seconds(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Whole seconds of |a - b|, truncated after taking the absolute value.

    Works for ``timestamp_ntz`` payload times: the difference of two wall
    clock values is taken in microseconds, so 00.9 s to 02.1 s gives 1.
    """
    diff = F.timestamp_diff("MICROSECOND", _col(b), _col(a))
    return F.floor(F.abs(diff) / F.lit(1_000_000)).cast("long")


def last_header(headers: ColumnOrName, name: str) -> Column:
    """Value bytes of the last header called ``name``; null when absent."""
    matching = F.filter(_col(headers), lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matching, F.lit(-1))["value"]


def header_text(headers: ColumnOrName, name: str) -> Column:
    """Last header ``name`` as UTF-8 text; null when absent."""
    return utf8_text(last_header(headers, name))


def header_int(headers: ColumnOrName, name: str) -> Column:
    """Last header ``name`` as a 4-byte big-endian signed int.

    Absent gives null; a value that is not exactly 4 bytes gives null too.
    Callers pick their own default for the absent case.
    """
    v = last_header(headers, name)
    unsigned = F.conv(F.hex(v), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(v) == 4, signed.cast("int"))


def header_long(headers: ColumnOrName, name: str) -> Column:
    """Last header ``name`` as an 8-byte big-endian signed long (null if not 8 bytes)."""
    v = last_header(headers, name)
    unsigned = F.conv(F.hex(v), 16, 10).cast("decimal(20,0)")
    two63 = F.lit(str(2**63)).cast("decimal(20,0)")
    two64 = F.lit(str(2**64)).cast("decimal(20,0)")
    signed = F.when(unsigned >= two63, unsigned - two64).otherwise(unsigned)
    return F.when(F.octet_length(v) == 8, signed.cast("long"))


def key_hash_partition(key: ColumnOrName, n: int | Column) -> Column:
    """Partition of a string key under the producer's key hash.

    For the UTF-8 bytes b of the key, h starts at 1 and becomes 31*h + b
    (signed bytes, 32-bit wraparound); the partition is |h| mod n with the
    absolute value taken in 64 bits.  A null or empty key, or n = 0, gives 0.
    The fold runs over the bytes as Latin-1 characters, whose code points are
    the byte values, in long arithmetic so that it stays exact under ANSI mode.
    """
    k = _col(key).cast("binary")
    n_col = n if isinstance(n, Column) else F.lit(n)
    folded = F.aggregate(
        F.split(F.decode(k, "ISO-8859-1"), ""),
        F.lit(1).cast("long"),
        lambda acc, c: (acc * F.lit(31) + F.ascii(c).bitwiseXOR(F.lit(128)) - F.lit(128)).bitwiseAND(F.lit(2**32 - 1)),
    )
    # The sign is taken by arithmetic: a condition would fold the key once more for each mention.
    h32 = folded.bitwiseXOR(F.lit(2**31)) - F.lit(2**31)
    part = F.pmod(F.abs(h32), n_col.cast("long"))
    return (
        F.when(k.isNull() | (F.octet_length(k) == 0) | (n_col == 0), F.lit(0))
        .otherwise(part)
        .cast("int")
    )

