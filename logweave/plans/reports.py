"""The four log reports, each one declarative Spark plan.

* Task 1, :func:`level_counts_in_range`: per level, records whose message matches
  a pattern and whose time of day lies in a closed range.
* Task 2, :func:`error_interval_ranking`: time-of-day buckets ranked by how many
  records of one level with a matching message they hold.
* Task 3, :func:`level_counts`: records per level.
* Task 4, :func:`longest_message_line`: per level, the length of the whole line
  carrying the longest message.

Every function takes *lines* (``line`` plus, from the shipped table, ``line_id``
and ``folder``) or, in its ``*_of_records`` form, records already parsed. Lines
are parsed, filtered and narrowed to the few columns a report needs before
copies of a line are dropped, so the only wide-data shuffle is a narrow one on
``line_id``; the aggregation after it is partial, then final. Reports that
accept ``on_bad_time="fail"`` check for unreadable times in the aggregated
result, so only records the report selects can fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.clock import bucket_start_ms, clock_label, clock_text_ms, interval_label, time_of_day_ms
from logweave.functions.patterns import matches_fully
from logweave.functions.text import code_points
from logweave.operators.aggregate import (
    count_by_level,
    drop_groups_with_unreadable,
    fail_on_unreadable,
    longest_by_level,
    rank_intervals,
)
from logweave.operators.parse import parse_records, with_fields
from logweave.settings import (
    DEFAULT_END,
    DEFAULT_INTERVAL_SECONDS,
    DEFAULT_LEVEL,
    DEFAULT_START,
    LOG_PATTERN,
    MESSAGE_PATTERN,
    check_interval_seconds,
    check_on_bad_time,
)
from logweave.sources.log_lines import one_row_per_line


def _ids(df: DataFrame) -> list[str]:
    return ["line_id"] if "line_id" in df.columns else []


def _dedup(df: DataFrame, unique_lines: bool) -> DataFrame:
    return df if unique_lines else one_row_per_line(df)


def _time(df: DataFrame):
    return F.col("time_ms") if "time_ms" in df.columns else time_of_day_ms("time_text")


# --- task 3 -----------------------------------------------------------------


def level_counts_of_records(records: DataFrame, by: tuple[str, ...] = (), unique_lines: bool = False) -> DataFrame:
    """Records per level (and per ``by`` columns such as ``folder``)."""
    return count_by_level(_dedup(records.select(*_ids(records), *by, "level"), unique_lines), by)


def level_counts(lines: DataFrame, log_pattern: str = LOG_PATTERN, by: tuple[str, ...] = ()) -> DataFrame:
    """Task 3: ``level``, ``message_count`` over all well-formed lines, no other filter."""
    return level_counts_of_records(parse_records(lines, log_pattern), by)


# --- task 1 -----------------------------------------------------------------


def level_counts_in_range_of_records(
    records: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    message_pattern: str = MESSAGE_PATTERN,
    on_bad_time: str = "fail",
    unique_lines: bool = False,
) -> DataFrame:
    check_on_bad_time(on_bad_time)
    start_ms, end_ms = clock_text_ms(start), clock_text_ms(end)
    selected = records.filter(matches_fully("message", message_pattern)).select(
        *_ids(records), "level", _time(records).alias("time_ms")
    )
    t = F.col("time_ms")
    per_level = (
        _dedup(selected, unique_lines)
        .groupBy("level")
        .agg(
            F.count_if(t.between(F.lit(start_ms), F.lit(end_ms))).alias("message_count"),
            F.count_if(t.isNull()).alias("unreadable"),
        )
    )
    if on_bad_time == "fail":
        per_level = fail_on_unreadable(per_level, "unreadable")
    return per_level.filter(F.col("message_count") > 0).select("level", "message_count")


def level_counts_in_range(
    lines: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    message_pattern: str = MESSAGE_PATTERN,
    on_bad_time: str = "fail",
    log_pattern: str = LOG_PATTERN,
) -> DataFrame:
    """Task 1: per level, matching records with ``start <= time_ms <= end``.

    Both ends count and the range never wraps midnight. With ``on_bad_time``
    ``"fail"`` a matching record with unreadable time fails the job; with
    ``"drop"`` it is skipped.
    """
    return level_counts_in_range_of_records(
        parse_records(lines, log_pattern), start, end, message_pattern, on_bad_time
    )


# --- task 2 -----------------------------------------------------------------


def interval_counts_of_records(
    records: DataFrame,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    level: str = DEFAULT_LEVEL,
    message_pattern: str = MESSAGE_PATTERN,
    on_bad_time: str = "fail",
    by: tuple[str, ...] = (),
    unique_lines: bool = False,
) -> DataFrame:
    """Matching records of one level per bucket: ``bucket_ms``, ``time_interval``, ``message_count``.

    With ``by`` (such as ``folder``) the buckets are counted per group, and
    ``"fail"`` drops the groups holding an unreadable selected record instead
    of failing the whole job.
    """
    width = check_interval_seconds(interval_seconds)
    check_on_bad_time(on_bad_time)
    selected = (
        records.filter(F.col("level") == F.lit(level))
        .filter(matches_fully("message", message_pattern))
        .select(*_ids(records), *by, bucket_start_ms(_time(records), width).alias("bucket_ms"))
    )
    per_bucket = _dedup(selected, unique_lines).groupBy(*by, "bucket_ms").agg(
        F.count(F.lit(1)).alias("message_count")
    )
    if on_bad_time == "fail":
        flagged = per_bucket.withColumn(
            "unreadable", F.when(F.col("bucket_ms").isNull(), F.col("message_count")).otherwise(F.lit(0))
        )
        if by:
            per_bucket = drop_groups_with_unreadable(flagged, "unreadable", by)
        else:
            per_bucket = fail_on_unreadable(flagged, "unreadable")
    return per_bucket.filter(F.col("bucket_ms").isNotNull()).select(
        *by, "bucket_ms", interval_label("bucket_ms", width).alias("time_interval"), "message_count"
    )


def error_interval_counts(
    lines: DataFrame,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    level: str = DEFAULT_LEVEL,
    message_pattern: str = MESSAGE_PATTERN,
    on_bad_time: str = "fail",
    log_pattern: str = LOG_PATTERN,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Task 2's first stage: matching records of ``level`` per bucket, unranked."""
    return interval_counts_of_records(
        parse_records(lines, log_pattern), interval_seconds, level, message_pattern, on_bad_time, by
    )


def error_interval_ranking(
    lines: DataFrame,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    level: str = DEFAULT_LEVEL,
    message_pattern: str = MESSAGE_PATTERN,
    on_bad_time: str = "fail",
    log_pattern: str = LOG_PATTERN,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Task 2 in one pass: ``time_interval``, ``message_count``, ``position``, busiest first.

    Ties on the count go to the later label (label descending as text).
    """
    counts = error_interval_counts(lines, interval_seconds, level, message_pattern, on_bad_time, log_pattern, by)
    return rank_intervals(counts, by).select(*by, "time_interval", "message_count", "position")


def multi_width_interval_counts(
    lines: DataFrame,
    widths: tuple[int, ...] = (7, 20, 60, 300, 3600),
    level: str = DEFAULT_LEVEL,
    message_pattern: str = MESSAGE_PATTERN,
    log_pattern: str = LOG_PATTERN,
) -> DataFrame:
    """Matching records of ``level`` per bucket at several widths, in one job.

    Records are first counted per second of the unfolded clock (a bucket of any
    whole-second width is a function of that second), so the per-width
    expansion runs on that small table rather than on every record. Unreadable
    times are left out.
    """
    checked = tuple(check_interval_seconds(w) for w in widths)
    records = parse_records(lines, log_pattern)
    selected = (
        records.filter(F.col("level") == F.lit(level))
        .filter(matches_fully("message", message_pattern))
        .select(*_ids(records), time_of_day_ms("time_text").alias("time_ms"))
        .filter(F.col("time_ms").isNotNull())
        .select(*_ids(records), F.expr("time_ms div 1000").alias("second"))
    )
    per_second = one_row_per_line(selected).groupBy("second").agg(F.count(F.lit(1)).alias("n"))
    widths_col = F.array(*[F.lit(w) for w in checked])
    expanded = per_second.select(F.explode(widths_col).alias("interval_seconds"), "second", "n")
    bucket = F.pmod(
        (F.col("second") - F.pmod(F.col("second"), F.col("interval_seconds"))) * F.lit(1000), F.lit(86_400_000)
    )
    per_bucket = expanded.groupBy("interval_seconds", bucket.alias("bucket_ms")).agg(
        F.sum("n").alias("message_count")
    )
    end = F.pmod(F.col("bucket_ms") + F.col("interval_seconds") * F.lit(1000), F.lit(86_400_000))
    return per_bucket.select(
        F.col("interval_seconds").cast("int").alias("interval_seconds"),
        F.concat_ws("-", clock_label("bucket_ms"), clock_label(end)).alias("time_interval"),
        F.col("message_count").cast("long").alias("message_count"),
    )


# --- task 4 -----------------------------------------------------------------


def longest_message_line_of_records(
    records: DataFrame, message_pattern: str | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    if message_pattern is not None:
        records = records.filter(matches_fully("message", message_pattern))
    measured = records.select(
        *by,
        "level",
        (F.col("line_length") if "line_length" in records.columns else code_points("line")).alias("line_length"),
        (F.col("message_length") if "message_length" in records.columns else code_points("message")).alias(
            "message_length"
        ),
    )
    return longest_by_level(measured, by)


def longest_message_line(
    lines: DataFrame, message_pattern: str | None = None, log_pattern: str = LOG_PATTERN
) -> DataFrame:
    """Task 4: per level, the length of the whole line carrying the longest message.

    Ties on message length go to the longer line. It is neither the longest
    line nor the longest message of the level. With ``message_pattern`` only
    records whose message matches take part. Redelivered copies change no
    maximum, so no de-duplication is needed.
    """
    return longest_message_line_of_records(parse_records(lines, log_pattern), message_pattern)


# --- all four in one pass -------------------------------------------------


def task_summary(
    lines: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    level: str = DEFAULT_LEVEL,
    message_pattern: str = MESSAGE_PATTERN,
    log_pattern: str = LOG_PATTERN,
    by: tuple[str, ...] = (),
    every_line: bool = False,
) -> DataFrame:
    """One small table from which all four reports follow, in a single pass.

    Rows are grouped by level and, for task 2's records, by bucket (``-1`` for an
    unreadable time, NULL for records task 2 does not select). Each row holds
    the record count, the task-1 count, task 1's unreadable count and the packed
    task-4 maximum. It has at most levels x (buckets + 2) rows, for each value of
    the columns ``by``. With ``every_line`` lines that are no records count too, under
    a NULL level.
    """
    width = check_interval_seconds(interval_seconds)
    start_ms, end_ms = clock_text_ms(start), clock_text_ms(end)
    records = with_fields(lines, log_pattern) if every_line else parse_records(lines, log_pattern)
    t = time_of_day_ms("time_text")
    narrow = records.select(
        *_ids(records),
        *by,
        "level",
        matches_fully("message", message_pattern).alias("matches"),
        t.alias("time_ms"),
        (F.shiftleft(code_points("message"), 32) + code_points("line")).alias("packed"),
    )
    m, tm = F.col("matches"), F.col("time_ms")
    task2_bucket = F.when(
        (F.col("level") == F.lit(level)) & m,
        F.coalesce(bucket_start_ms(tm, width), F.lit(-1).cast("long")),
    )
    return (
        one_row_per_line(narrow)
        .groupBy(*by, "level", task2_bucket.alias("bucket_ms"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(m & tm.between(F.lit(start_ms), F.lit(end_ms))).alias("in_range"),
            F.count_if(m & tm.isNull()).alias("unreadable"),
            F.max("packed").alias("packed"),
        )
    )


def reports_from_summary(
    summary: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS, on_bad_time: str = "drop"
) -> dict[int, DataFrame]:
    """The four reports, keyed by task number, derived from :func:`task_summary`."""
    check_on_bad_time(on_bad_time)
    width = check_interval_seconds(interval_seconds)
    by_level = summary.groupBy("level").agg(
        F.sum("records").alias("records"),
        F.sum("in_range").alias("in_range"),
        F.sum("unreadable").alias("unreadable"),
        F.max("packed").alias("packed"),
    )
    task1 = by_level
    if on_bad_time == "fail":
        task1 = fail_on_unreadable(task1, "unreadable")
    task1 = task1.filter(F.col("in_range") > 0).select("level", F.col("in_range").cast("long").alias("message_count"))

    per_bucket = (
        summary.filter(F.col("bucket_ms").isNotNull())
        .groupBy("bucket_ms")
        .agg(F.sum("records").cast("long").alias("message_count"))
    )
    if on_bad_time == "fail":
        per_bucket = fail_on_unreadable(
            per_bucket.withColumn(
                "unreadable", F.when(F.col("bucket_ms") < 0, F.col("message_count")).otherwise(F.lit(0))
            ),
            "unreadable",
        )
    task2 = rank_intervals(
        per_bucket.filter(F.col("bucket_ms") >= 0).select(
            interval_label("bucket_ms", width).alias("time_interval"), "message_count"
        )
    ).select("time_interval", "message_count", "position")

    task3 = by_level.select("level", F.col("records").cast("long").alias("message_count"))
    task4 = by_level.select("level", F.col("packed").bitwiseAND(F.lit((1 << 32) - 1)).cast("long").alias("line_length"))
    return {1: task1, 2: task2, 3: task3, 4: task4}
