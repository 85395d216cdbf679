"""Scalar column functions.

All are compositions of built-in functions, so they stay inside whole-stage
code generation. Time arithmetic works on wall-clock ``timestamp_ntz`` values
and never goes through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch() -> Column:
    """The wall-clock epoch 1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def nan_to_null(c) -> Column:
    """NaN means "no value": map it to NULL so comparisons and NULL tests agree."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_valid(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def exceeds(c, threshold: float) -> Column:
    """Strict ``c > threshold`` where a missing (NULL or NaN) value gives false."""
    return F.coalesce(nan_to_null(c) > F.lit(threshold), F.lit(False))


def present_count(*cols) -> Column:
    """How many of the columns hold a value (NULL and NaN count as absent)."""
    terms = [is_valid(c).cast("int") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def row_mean(*cols) -> Column:
    """Mean across columns over the present ones; NULL when none is present.

    Every present column weighs equally. ``try_divide`` keeps the all-absent
    case NULL under ANSI mode instead of raising on 0/0.
    """
    sums = [F.coalesce(nan_to_null(c), F.lit(0.0)) for c in cols]
    total = sums[0]
    for s in sums[1:]:
        total = total + s
    return F.try_divide(total, present_count(*cols).cast("double"))


def bucket_start(c, seconds: int) -> Column:
    """Start of the clock-aligned bucket ``[start, start + seconds)`` holding ``c``.

    A tumbling ``window`` keeps ``timestamp_ntz`` wall-clock values; unlike
    ``date_trunc`` it does not convert through the session time zone.
    """
    return F.window(_col(c), f"{seconds} seconds").start


def floor_to(c, seconds: int) -> Column:
    """Arithmetic form of ``bucket_start``, usable several times in one projection."""
    whole = F.floor(interval_seconds(_col(c) - epoch()) / F.lit(seconds)) * F.lit(seconds)
    return epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), whole.cast("decimal(18,6)"))


def interval_seconds(iv) -> Column:
    """A day-time interval as exact decimal seconds (fraction kept)."""
    iv = _col(iv)
    return (F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * 86400
            + F.extract(F.lit("HOUR"), iv) * 3600
            + F.extract(F.lit("MINUTE"), iv) * 60
            + F.extract(F.lit("SECOND"), iv))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, fraction kept.

    Subtracting two ``timestamp_ntz`` values gives a wall-clock interval, with no
    session time zone involved, so a daylight-saving change never adds an hour.
    """
    return interval_seconds(_col(end) - _col(start)).cast("double")


def epoch_whole_seconds(c) -> Column:
    """Whole wall-clock seconds since 1970-01-01 00:00:00, from integer date and time fields.

    Date and hour/minute/second fields of a ``timestamp_ntz`` never involve the
    session time zone, and integer arithmetic keeps this cheap on hot paths.
    """
    c = _col(c)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def chunk_index(c, seconds: int) -> Column:
    """Index of the clock-aligned chunk of ``seconds`` (a whole number) holding ``c``; 0 at the epoch."""
    return F.floor(epoch_whole_seconds(c) / F.lit(seconds)).cast("long")


def add_seconds(c, seconds) -> Column:
    """``c`` shifted by a number of seconds (a Column or an int), on the wall clock."""
    q = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), q.cast("decimal(18,6)"))
