"""Whole log files in order: what the collector lost of them, and all of them merged into one log.

A file is put in order in cells of ``CELL_BYTES``. A row per cell tells the next cells what they
need to know of it, so a huge file is the work of many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.clock import time_of_day_ms
from logweave.functions.text import is_visible_file
from logweave.operators.parse import with_fields
from logweave.plans.history import CELL_BYTES, file_date, moment
from logweave.settings import DAY_MS, LOG_PATTERN
from logweave.sources.log_lines import one_row_per_line
from logweave.workspace import stored


def lost_line_audit(shipped: DataFrame) -> DataFrame:
    """Per log file, how many bytes and unbroken gaps of it no shipped line covers, and where the longest gap begins.

    A line covers its bytes as shipped and its newline. What was lost after a file's last line cannot be seen.
    """
    end = F.col("byte_offset") + F.octet_length("line") + 1
    cell = F.floor(F.col("byte_offset") / CELL_BYTES)
    rows = shipped.filter(is_visible_file("file_path")).select("line_id", "file_path", F.col("byte_offset").alias("begin"), end.alias("end"), cell.alias("cell"))
    lines = one_row_per_line(rows)
    in_order = Window.partitionBy("file_path").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    reached = lines.groupBy("file_path", "cell").agg(F.max("end").alias("end"))
    reached = reached.select("file_path", "cell", F.coalesce(F.max("end").over(in_order), F.lit(0)).alias("reached"))  # a row per cell
    before = Window.partitionBy("file_path", "cell").orderBy("begin", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("reached", F.max("end").over(before))
    gaps = lines.join(reached, ["file_path", "cell"]).withColumn("covered", covered).withColumn("gap", F.greatest(F.col("begin") - F.col("covered"), F.lit(0)))
    longest = F.max(F.when(F.col("gap") > 0, F.struct("gap", (-F.col("covered")).alias("minus_start"))))
    return gaps.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.max("end").alias("file_bytes"),
        F.sum("gap").alias("missing_bytes"),
        F.count_if(F.col("gap") > 0).alias("gap_count"),
        (-longest["minus_start"]).alias("longest_gap_start"),
    )


def merged_log(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """All input lines as one log in order of time: ``position`` (from 1, without gaps), ``line_id``, ``folder``, ``log_time``, ``line``.

    A record stands at its written time, and lines that follow it in its file, such as stack traces,
    stay below it. Records without a written time on their file's date follow the one before them;
    lines before a file's first time come last. Ties go by folder and file, then by place in the file.
    """
    day_ms = F.datediff(file_date(), F.lit("1970-01-01").cast("date")).cast("long") * DAY_MS
    time_ms = time_of_day_ms("time_text")
    rows = with_fields(lines, log_pattern).select(
        "line_id",
        "folder",
        F.concat_ws("/", F.nullif("folder", F.lit("")), "file_name").alias("file_path"),
        "byte_offset",
        "line",
        F.when(time_ms < DAY_MS, day_ms + time_ms).alias("own"),
        F.floor(F.col("byte_offset") / CELL_BYTES).alias("cell"),
    )
    place = F.struct("byte_offset", "line_id")
    # copies do not change a maximum, so this part needs no texts and no shuffle of every line
    last = rows.groupBy("file_path", "cell").agg(F.max_by("own", F.when(F.col("own").isNotNull(), place)).alias("last"))
    earlier = Window.partitionBy("file_path").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("file_path", "cell", F.last("last", ignorenulls=True).over(earlier).alias("carried"))  # a row per cell
    # copies share their cell, so one shuffle of the texts serves both to drop them and to put the cell in order
    rows = one_row_per_line(rows.repartition("file_path", "cell"))
    so_far = F.last("own", ignorenulls=True).over(Window.partitionBy("file_path", "cell").orderBy("byte_offset", "line_id"))
    timed = rows.join(carried, ["file_path", "cell"]).withColumn("at", F.coalesce(so_far, "carried"))

    order = [F.col("at").asc_nulls_last(), "file_path", "byte_offset", "line_id"]
    ordered = timed.repartitionByRange(*order).sortWithinPartitions(*order)
    # tasks hold ranges in order; the number of a row says its task and its place there
    numbered = stored(ordered.select("line_id", "folder", "at", "line", F.monotonically_increasing_id().alias("number")), "merged-log")
    task = F.shiftright("number", 33)
    sizes = numbered.groupBy(task.alias("task")).count()
    begins = sizes.select("task", F.coalesce(F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("begin"))  # a row per task
    inside = F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    placed = numbered.withColumn("task", task).join(F.broadcast(begins), "task")
    return placed.select((F.col("begin") + inside + 1).alias("position"), "line_id", "folder", moment(F.col("at")).alias("log_time"), "line")


def write_merged_log(merged: DataFrame, path: str) -> None:
    """Write a merged log as text files which, read by file name, give it in order."""
    merged.repartitionByRange("position").sortWithinPartitions("position").select("line").write.text(path)
