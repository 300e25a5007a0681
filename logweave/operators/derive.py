"""Derived columns of records: time of day, offsets, buckets and lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.clock import bucket_start_ms, clock_text_ms, interval_label, time_of_day_ms
from logweave.functions.text import code_points
from logweave.settings import DEFAULT_INTERVAL_SECONDS, check_interval_seconds, check_on_bad_time

UNREADABLE_TIME = "unreadable time of day in a selected log record"


def readable_or_fail(time_ms: str = "time_ms"):
    """``time_ms``, or a task failure when it is NULL (unreadable)."""
    t = F.col(time_ms)
    return F.when(t.isNull(), F.raise_error(F.lit(UNREADABLE_TIME))).otherwise(t)


def with_time(records: DataFrame, on_bad_time: str | None = None) -> DataFrame:
    """Add ``time_ms``, milliseconds since midnight of ``time_text``.

    ``on_bad_time``: None keeps unreadable times as NULL, ``"drop"`` removes those
    records and ``"fail"`` makes the job fail on the first one evaluated.
    """
    out = records.withColumn("time_ms", time_of_day_ms("time_text"))
    if on_bad_time is None:
        return out
    if check_on_bad_time(on_bad_time) == "drop":
        return out.filter(F.col("time_ms").isNotNull())
    return out.withColumn("time_ms", readable_or_fail())


def with_offset(records: DataFrame, origin: str) -> DataFrame:
    """Add ``offset_ms``, signed milliseconds from the clock time ``origin`` to each record."""
    if "time_ms" not in records.columns:
        records = with_time(records)
    return records.withColumn("offset_ms", F.col("time_ms") - F.lit(clock_text_ms(origin)))


def with_interval(records: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Add ``bucket_ms`` and its ``HH:mm:ss-HH:mm:ss`` label ``time_interval``.

    Records with unreadable time get no bucket and are left out; apply the
    caller's ``on_bad_time`` policy first when they must fail the job instead.
    """
    width = check_interval_seconds(interval_seconds)
    if "time_ms" not in records.columns:
        records = with_time(records)
    return (
        records.filter(F.col("time_ms").isNotNull())
        .withColumn("bucket_ms", bucket_start_ms("time_ms", width))
        .withColumn("time_interval", interval_label("bucket_ms", width))
    )


def with_lengths(records: DataFrame) -> DataFrame:
    """Add ``line_length`` and ``message_length`` in Unicode code points."""
    return records.withColumn("line_length", code_points("line")).withColumn(
        "message_length", code_points("message")
    )
