"""Further views of the same records: per folder, per bucket and level, parse quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.clock import bucket_start_ms, interval_label, time_of_day_ms
from logweave.functions.patterns import matches_fully
from logweave.operators.parse import malformed, parse_records, with_fields
from logweave.settings import DEFAULT_INTERVAL_SECONDS, LOG_PATTERN, MESSAGE_PATTERN, check_interval_seconds
from logweave.plans.reports import error_interval_counts
from logweave.sources.log_lines import one_row_per_line


def level_interval_counts(
    lines: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS, log_pattern: str = LOG_PATTERN
) -> DataFrame:
    """Records per level and bucket, every level at once; unreadable times left out."""
    width = check_interval_seconds(interval_seconds)
    records = parse_records(lines, log_pattern)
    ids = ["line_id"] if "line_id" in records.columns else []
    narrow = records.select(*ids, "level", bucket_start_ms(time_of_day_ms("time_text"), width).alias("bucket_ms"))
    return (
        one_row_per_line(narrow.filter(F.col("bucket_ms").isNotNull()))
        .groupBy("level", "bucket_ms")
        .agg(F.count(F.lit(1)).alias("message_count"))
        .select("level", interval_label("bucket_ms", width).alias("time_interval"), "message_count")
    )


def matching_share_by_level(
    lines: DataFrame, message_pattern: str = MESSAGE_PATTERN, log_pattern: str = LOG_PATTERN
) -> DataFrame:
    """Per level: records, records whose message matches, and the matching share."""
    records = parse_records(lines, log_pattern)
    ids = ["line_id"] if "line_id" in records.columns else []
    narrow = records.select(*ids, "level", matches_fully("message", message_pattern).alias("matches"))
    return (
        one_row_per_line(narrow)
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_if("matches").alias("matching_count"))
        .select(
            "level",
            "record_count",
            "matching_count",
            (F.col("matching_count").cast("double") / F.col("record_count")).alias("matching_share"),
        )
    )


def folder_parse_quality(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Per folder: input lines, records, malformed lines and records with unreadable time.

    One scan and one layout evaluation per line; the per-line flags are
    de-duplicated on ``line_id`` and summed per folder with a partial aggregate,
    so a folder holding a large share of all lines costs no more than any other.
    """
    ids = ["line_id"] if "line_id" in lines.columns else []
    fields = with_fields(lines, log_pattern)
    is_record = F.col("level").isNotNull()
    bad_time = is_record & time_of_day_ms("time_text").isNull()
    per_line = one_row_per_line(
        fields.select(*ids, "folder", is_record.alias("is_record"), bad_time.alias("bad_time"))
    )
    return per_line.groupBy("folder").agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if("is_record").alias("records"),
        F.count_if(~F.col("is_record")).alias("malformed_lines"),
        F.count_if("bad_time").alias("unreadable_time_records"),
    )


def bad_time_records(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Well-formed records whose time of day cannot be read."""
    records = parse_records(lines, log_pattern)
    ids = ["line_id"] if "line_id" in records.columns else []
    return one_row_per_line(
        records.filter(time_of_day_ms("time_text").isNull()).select(*ids, "folder", "time_text", "level")
    )


# Reasons a line is not a record, tested in this order; the first that applies is given.
MALFORMED_REASONS = (
    ("blank", r"\A\s*\z"),
    ("line_terminator", "[\n\r\u0085\u2028\u2029]"),
    ("stack_trace", r"\A(?:\s+at\s|Caused by:|\s*\.\.\.\s\d+\smore)"),
    ("no_separator", r"\A(?![\s\S]*\s-\s)"),
    ("unknown_level", r"\A\S+\s\[[^\]]*\]\s++(?!(?:WARN|ERROR|DEBUG|INFO)\s)"),
    ("no_logger", r"\A\S+\s\[[^\]]*\]\s+(?:WARN|ERROR|DEBUG|INFO)\s+-\s"),
)


def malformed_reason(line: str = "line"):
    """The first reason of :data:`MALFORMED_REASONS` that applies to a line, else ``other``."""
    out = F.lit("other")
    for reason, pattern in reversed(MALFORMED_REASONS):
        out = F.when(F.col(line).rlike(pattern), F.lit(reason)).otherwise(out)
    return out


def malformed_line_reasons(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Per folder and reason, how many input lines are not records.

    Tells a team why lines land in the quarantine: blank lines, line terminators
    inside a line, stack traces, lines without a spaced hyphen, levels other than
    the four upper-case ones, a missing logger, or something else.
    """
    ids = ["line_id"] if "line_id" in lines.columns else []
    bad = malformed(lines, log_pattern).select(*ids, "folder", malformed_reason().alias("reason"))
    return (
        one_row_per_line(bad)
        .groupBy("folder", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def error_bursts(
    lines: DataFrame,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    factor: float = 3.0,
    min_count: int = 3,
    message_pattern: str = MESSAGE_PATTERN,
    log_pattern: str = LOG_PATTERN,
) -> DataFrame:
    """Per folder, the buckets whose matching ERROR count stands out from the folder's usual.

    A bucket is a burst when it holds at least ``min_count`` counted records and
    at least ``factor`` times the median count of the folder's non-empty
    buckets. The median is exact; a folder has at most one row per bucket of a
    day, so each group stays small. Unreadable times are left out.
    """
    counts = error_interval_counts(
        lines, interval_seconds, message_pattern=message_pattern, on_bad_time="drop", log_pattern=log_pattern, by=("folder",)
    )
    medians = counts.groupBy("folder").agg(F.percentile("message_count", 0.5).alias("folder_median"))
    return (
        counts.join(medians, "folder")
        .filter(
            (F.col("message_count") >= F.lit(min_count))
            & (F.col("message_count") >= F.lit(factor) * F.col("folder_median"))
        )
        .select(
            "folder",
            "time_interval",
            "message_count",
            "folder_median",
            (F.col("message_count") / F.col("folder_median")).alias("ratio"),
        )
    )
