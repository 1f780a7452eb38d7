"""Column expressions shared by the parsers and operators.

Everything here builds JVM-side Catalyst expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch-second magnitude that fits a microsecond timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854

# Default bitmap size and multiplier of the one-hash visitor bitmap.
BITMAP_BITS = 2**29
BITMAP_SEED = 61


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove U+0020 spaces at both ends, and nothing else (tabs, NBSP, BOM stay)."""
    return F.btrim(col(c), F.lit(" "))


def strict_long(c) -> Column:
    """Text to bigint when it is an optional '-' then ASCII digits in range, else NULL."""
    c = col(c)
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("bigint"))


def strict_int(c) -> Column:
    """Text to int when it is an optional '-' then ASCII digits in int range, else NULL."""
    c = col(c)
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("int"))


def seconds_to_ts(c) -> Column:
    """Epoch seconds (bigint) to a timestamp; NULL when out of timestamp range."""
    c = col(c)
    return F.when(c.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def epoch_seconds(c) -> Column:
    """Timestamp to whole epoch seconds (floor)."""
    return F.unix_seconds(col(c))


def epoch_millis(c) -> Column:
    """Timestamp to epoch milliseconds (floor)."""
    return F.unix_millis(col(c))


def floor_to(seconds_col, width: int) -> Column:
    """Floor epoch seconds to a multiple of ``width``; correct for negative times."""
    return F.floor(col(seconds_col) / F.lit(width)).cast("bigint") * F.lit(width)


def utc_day(seconds_col) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(seconds_col) / F.lit(86400)).cast("int"))


def hash_position(user_col, bits: int = BITMAP_BITS, seed: int = BITMAP_SEED) -> Column:
    """One-hash bitmap position of a user id.

    Start at 0 and, for each character of the decimal text of the id, set
    ``h = (h * seed + code(char)) mod bits``. Taking the modulus at every step
    keeps the arithmetic inside bigint and gives the same low bits as the
    unbounded product. A non-positive ``bits`` means 2^27.
    """
    if bits <= 0:
        bits = 2**27
    text = col(user_col).cast("string")
    return F.when(
        text.isNotNull(),
        F.aggregate(
            F.split(text, ""),
            F.lit(0).cast("bigint"),
            lambda acc, ch: F.pmod(acc * F.lit(seed) + F.ascii(ch), F.lit(bits)),
        ),
    )


def window_text(ts_col) -> Column:
    """Window bound as 'yyyy-MM-dd HH:mm:ss.S' (session must be UTC)."""
    return F.date_format(col(ts_col), "yyyy-MM-dd HH:mm:ss.S")
