"""Time-of-day arithmetic on millisecond columns.

Log lines carry a clock time without a date. A time is read leniently: optional
blanks or tabs, then ``h:m:s.f`` where every field is one or more digits read as
a decimal integer (``.5`` is 5 ms, hour 25 is allowed, later text is ignored).
Anything else is unreadable and gives NULL. All arithmetic stays on longs in the
JVM, so the expressions run inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.settings import DAY_MS

# Leading clock text: optional blanks or tabs, then h:m:s.f with one or more digits each.
CLOCK_PREFIX = r"\A[ \t]*(\d+:\d+:\d+\.\d+)"

_CLOCK_PY = re.compile(r"[ \t]*(\d+):(\d+):(\d+)\.(\d+)")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def time_of_day_ms(time_text: Column | str) -> Column:
    """Milliseconds since midnight of a clock text, NULL when unreadable.

    Values are not reduced modulo a day; a field too large for a long makes the
    time unreadable rather than wrapping.
    """
    clock = F.regexp_extract(_c(time_text), CLOCK_PREFIX, 1)
    parts = F.split(clock, r"[:.]")

    def field(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("long")

    h, m, s, f = field(1), field(2), field(3), field(4)
    minutes = F.try_add(F.try_multiply(h, F.lit(60)), m)
    seconds = F.try_add(F.try_multiply(minutes, F.lit(60)), s)
    return F.try_add(F.try_multiply(seconds, F.lit(1000)), f)


def clock_text_ms(text: str) -> int:
    """Read one clock parameter such as ``23:20:35.679`` by the same rule, in Python."""
    m = _CLOCK_PY.match(text or "")
    if m is None:
        raise ValueError(f"unreadable clock time {text!r}; expected h:m:s.f")
    h, mi, s, f = (int(g) for g in m.groups())
    return ((h * 60 + mi) * 60 + s) * 1000 + f


def _width_ms(interval_seconds: Column | int) -> Column:
    return interval_seconds * 1000 if isinstance(interval_seconds, Column) else F.lit(int(interval_seconds) * 1000)


def bucket_start_ms(time_ms: Column | str, interval_seconds: Column | int) -> Column:
    """Start of the fixed-width bucket holding ``time_ms``, folded into one day.

    Buckets are anchored at midnight of an unbounded clock and then folded, so
    the same clock time on different days, or hour 25 and hour 1, share a bucket.
    """
    width_ms = _width_ms(interval_seconds)
    t = _c(time_ms)
    return F.pmod(t - F.pmod(t, width_ms), F.lit(DAY_MS))


def clock_label(ms_of_day: Column | str) -> Column:
    """``HH:mm:ss`` of a millisecond-of-day value, milliseconds truncated."""
    seconds = F.floor(_c(ms_of_day) / F.lit(1000))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / F.lit(3600)),
        F.pmod(F.floor(seconds / F.lit(60)), F.lit(60)),
        F.pmod(seconds, F.lit(60)),
    )


def interval_label(bucket_ms: Column | str, interval_seconds: Column | int) -> Column:
    """``HH:mm:ss-HH:mm:ss`` label of a bucket; the end wraps past midnight."""
    start = _c(bucket_ms)
    end = F.pmod(start + _width_ms(interval_seconds), F.lit(DAY_MS))
    return F.concat_ws("-", clock_label(start), clock_label(end))
