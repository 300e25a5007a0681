"""Record filters: message pattern, level and time-of-day range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.clock import clock_text_ms
from logweave.functions.patterns import matches_fully
from logweave.operators.derive import with_time
from logweave.settings import DEFAULT_END, DEFAULT_LEVEL, DEFAULT_START, MESSAGE_PATTERN


def filter_message(records: DataFrame, message_pattern: str = MESSAGE_PATTERN) -> DataFrame:
    """Keep records whose message the pattern matches in full (Java regex)."""
    return records.filter(matches_fully("message", message_pattern))


def filter_level(records: DataFrame, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Keep records of exactly this level; case counts, so ``error`` selects nothing."""
    return records.filter(F.col("level") == F.lit(level))


def filter_time_range(
    records: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    on_bad_time: str = "fail",
) -> DataFrame:
    """Keep records with ``start <= time_ms <= end``; both ends count.

    The range never wraps midnight, so a start after the end selects nothing,
    and hours of 24 or more compare by their raw value.
    """
    start_ms, end_ms = clock_text_ms(start), clock_text_ms(end)
    if "time_ms" in records.columns:
        records = records.drop("time_ms")
    timed = with_time(records, on_bad_time)
    return timed.filter(F.col("time_ms").between(F.lit(start_ms), F.lit(end_ms)))
