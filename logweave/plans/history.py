"""When lines were written, where a host fell silent, what fills the logs, and whole stack traces.

Log files roll over daily and carry their date in their name, such as
``orders-api.2026-02-03.002.log``. A record's written time is midnight of that date plus
its time of day, in the time zone of ``ingest_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.clock import time_of_day_ms
from logweave.operators.parse import parse_records, with_fields
from logweave.settings import DAY_MS, LOG_PATTERN
from logweave.sources.log_files import CLOCK_START
from logweave.sources.log_lines import one_row_per_line

HOUR_MS = 3_600_000

# Letters and digits around at least one digit: order numbers, ids, durations.
# The lookbehind and possessive repeats change no match; they keep long runs of letters linear.
VARIABLE_PART = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

# Bytes of one log file that are put in order by one task.
CELL_BYTES = 64 << 20


def file_date(file_name: str = "file_name") -> Column:
    """The first dot-separated part of a file name that is a real date ``yyyy-MM-dd``, else NULL."""
    days = F.transform(F.split(file_name, r"\."), lambda p: F.when(p.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), p.try_cast("date")))
    return F.get(F.filter(days, lambda d: d.isNotNull()), F.lit(0))


def late_line_report(lines: DataFrame, late_after_ms: int = HOUR_MS, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Per folder, records with a written time (``timed_lines``) and those that arrived later than allowed (``late_lines``)."""
    fields = with_fields(lines, log_pattern).select(
        "line_id", "folder", "ingest_ts", file_date().alias("day"), time_of_day_ms("time_text").alias("time_ms")
    )
    timed = F.col("day").isNotNull() & F.col("time_ms").isNotNull()
    # Beyond 3,000 years a clock time exceeds what an interval holds, and no line is late by it.
    allowed = F.when(F.col("time_ms") < 10**14, F.make_dt_interval(secs=((F.col("time_ms") + late_after_ms) / 1000).cast("decimal(18,6)")))
    late = timed & F.coalesce(F.col("ingest_ts") - F.col("day").cast("timestamp_ntz") > allowed, F.lit(False))
    flags = fields.select("line_id", "folder", timed.alias("timed"), late.alias("late"))
    return one_row_per_line(flags).groupBy("folder").agg(F.count_if("timed").alias("timed_lines"), F.count_if("late").alias("late_lines"))


def moment(ms: Column) -> Column:
    """The timestamp, without zone, of milliseconds since 1970."""
    days = F.floor(ms / DAY_MS)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")).cast("timestamp_ntz") + F.make_dt_interval(
        secs=(F.pmod(ms, F.lit(DAY_MS)) / 1000).cast("decimal(18,6)")
    )


def written_records(lines: DataFrame, *columns: Column | str, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """``line_id``, ``folder``, ``at`` and the given columns of records whose written time falls on their file date, one row per line.

    ``at`` is the written time in milliseconds since 1970.
    """
    day_ms = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")).cast("long") * DAY_MS
    timed = parse_records(lines, log_pattern).withColumns({"day": file_date(), "time_ms": time_of_day_ms("time_text")})
    written = timed.filter(F.col("day").isNotNull() & (F.col("time_ms") < DAY_MS))
    return one_row_per_line(written.select("line_id", "folder", (day_ms + F.col("time_ms")).alias("at"), *columns))


def longest_silence_per_folder(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Per folder, its first and last written time and the longest time between two records in a row.

    Records without a written time, or with an hour above 23, take no part. Ties go to the
    earliest silence; a folder with one record has none. Gaps are first taken within each
    hour, where a folder has at most one distinct time per millisecond, then between hours,
    so a folder with a large share of all lines is spread over many tasks.
    """
    written = written_records(lines, log_pattern=log_pattern)
    times = written.groupBy("folder", F.floor(F.col("at") / HOUR_MS).alias("hour"), "at").agg(F.count(F.lit(1)).alias("n"))

    def silence(begin: str, end: Column) -> Column:
        gap = end - F.col(begin)
        return F.when(gap.isNotNull(), F.struct(gap.alias("ms"), (-F.col(begin)).alias("minus_start")))

    inside = F.lead("at").over(Window.partitionBy("folder", "hour").orderBy("at"))
    hours = (
        times.withColumn("silence", silence("at", inside))
        .groupBy("folder", "hour")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("silence").alias("inside"), F.sum("n").alias("n"))
    )
    following = F.lead("first").over(Window.partitionBy("folder").orderBy("hour"))  # a row per hour
    folders = (
        hours.withColumn("between", silence("last", following))
        .groupBy("folder")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max(F.greatest("inside", "between")).alias("longest"), F.sum("n").alias("n"))
    )
    at_once = F.when(F.col("n") > 1, F.struct(F.lit(0).cast("long").alias("ms"), (-F.col("first")).alias("minus_start")))
    longest = F.coalesce("longest", at_once)
    return folders.select(
        "folder",
        moment(F.col("first")).alias("first_time"),
        moment(F.col("last")).alias("last_time"),
        moment(-longest["minus_start"]).alias("silence_start"),
        longest["ms"].alias("silence_ms"),
    )


def message_signatures(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Records per level and message signature, with how many folders have it and its first and last file date.

    In a signature every run of letters and digits that holds a digit is ``#``, and blanks at the end are gone.
    """
    signature = F.regexp_replace(F.regexp_replace("message", VARIABLE_PART, "#"), r"(?<!\s)\s++\z", "")
    narrow = parse_records(lines, log_pattern).select("line_id", "level", signature.alias("signature"), "folder", file_date().alias("day"))
    per_folder = (
        one_row_per_line(narrow)
        .groupBy("level", "signature", "folder")
        .agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first"), F.max("day").alias("last"))
    )
    return per_folder.groupBy("level", "signature").agg(
        F.sum("n").alias("record_count"),
        F.count(F.lit(1)).alias("folder_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def stack_trace_assembly(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Records with the lines that continue them, such as stack traces, joined by newlines in file order.

    A record, or any line that begins with a clock time, opens an entry; other lines that are
    not blank continue the entry before them in their file. What continues an entry that is no
    record is left out. Files are put in order in cells of ``CELL_BYTES``; each cell
    tells the next ones which entry it left open, so a huge file is not one task's work.
    """
    fields = with_fields(lines, log_pattern).filter(~F.col("line").rlike(r"\A\s*\z"))
    opens = F.col("level").isNotNull() | F.col("line").rlike(CLOCK_START)
    place = F.struct("byte_offset", "line_id")
    entry = F.struct(F.when(F.col("level").isNotNull(), F.col("line_id")).alias("line_id"), "level", "message")
    cell = ["folder", "file_name", "cell"]
    ordered = one_row_per_line(
        fields.select(
            "line_id",
            "folder",
            "file_name",
            F.floor(F.col("byte_offset") / CELL_BYTES).alias("cell"),
            place.alias("place"),
            F.when(opens, entry).alias("entry"),
            F.when(~opens, F.col("line")).alias("more"),
        )
    )
    before = F.last("entry", ignorenulls=True).over(Window.partitionBy(*cell).orderBy("place"))
    found = ordered.withColumn("own", before).filter(F.col("more").isNotNull()).select(*cell, "place", "more", "own")
    last = ordered.groupBy(*cell).agg(F.max_by("entry", F.when(F.col("entry").isNotNull(), F.col("place"))).alias("left_open"))
    earlier = Window.partitionBy("folder", "file_name").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*cell, F.last("left_open", ignorenulls=True).over(earlier).alias("carried"))  # a row per cell
    owned = found.join(carried, cell).select("folder", "place", "more", F.coalesce("own", "carried").alias("entry"))
    return (
        owned.filter("entry.line_id is not null")
        .groupBy("entry.line_id", "folder", "entry.level", "entry.message")
        .agg(F.array_sort(F.collect_list(F.struct("place", "more"))).alias("rest"))
        .select(
            "line_id",
            "folder",
            "level",
            "message",
            F.size("rest").cast("long").alias("continuation_count"),
            F.array_join(F.transform("rest", lambda x: x.more), "\n").alias("continuation"),
        )
    )
