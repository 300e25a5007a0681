"""Running reports and stream loads over arrival files built here.

Copies arrive batches after their originals, a query stops and resumes from its
checkpoint, and the end state must equal the batch report over all rows.
"""

from __future__ import annotations

import datetime as dt
import os

from logweave.plans import reports
from logweave.sources.log_lines import input_lines
from logweave.streaming import running
from tests.test_reports_semantics import HAND_LOG

SCHEMA = "line_id long, host string, file_path string, byte_offset long, ingest_ts timestamp_ntz, line string"


def arrivals(spark):
    """Three arrival batches; ids 1 and 7 come again in the last one, as redelivered copies."""
    rows = [(i + 1, "h", "h/app.log", i * 10, dt.datetime(2026, 2, 2, 1), t) for i, t in enumerate(HAND_LOG)]
    rows.append((99, "h", "h/_upload.tmp", 0, dt.datetime(2026, 2, 2, 1), HAND_LOG[0]))
    return [rows[:6], rows[6:], [rows[0], rows[6], rows[1]]], rows


def land(spark, landing, batch_no, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"arrival-{batch_no:04d}"))


def run_in_two_sessions(spark, scratch, start):
    landing = os.path.join(scratch, "landing")
    batches, rows = arrivals(spark)
    for session in ((0, 1), (2,)):
        for k in session:
            land(spark, landing, k, batches[k])
        stream = running.stream_shipped_lines(spark, os.path.join(landing, "arrival-*"), max_files_per_trigger=1)
        start(stream).awaitTermination()
    return spark.createDataFrame(rows, SCHEMA)


def test_running_level_counts_equal_the_batch_report(spark, scratch):
    updates, ckpt = os.path.join(scratch, "updates"), os.path.join(scratch, "ckpt")
    shipped = run_in_two_sessions(
        spark, scratch, lambda s: running.run_updates(running.running_level_counts(s), updates, ckpt)
    )
    got = {r.level: r.message_count for r in running.current_report(spark, updates, ("level",)).collect()}
    want = {r.level: r.message_count for r in reports.level_counts(input_lines(shipped)).collect()}
    assert got == want == {"DEBUG": 3, "ERROR": 5, "INFO": 2, "WARN": 1}
    assert spark.read.parquet(updates).select("batch_id").distinct().count() >= 2


def test_running_interval_counts_keep_growing_buckets(spark, scratch):
    updates, ckpt = os.path.join(scratch, "updates"), os.path.join(scratch, "ckpt")
    run_in_two_sessions(spark, scratch, lambda s: running.run_updates(running.running_interval_counts(s), updates, ckpt))
    got = {r.time_interval: r.message_count for r in running.current_interval_counts(spark, updates).collect()}
    assert got == {"10:01:00-10:02:00": 2, "23:59:00-00:00:00": 1, "10:00:00-10:01:00": 1}


def test_running_longest_message_line(spark, scratch):
    updates, ckpt = os.path.join(scratch, "updates"), os.path.join(scratch, "ckpt")
    run_in_two_sessions(
        spark, scratch, lambda s: running.run_updates(running.running_longest_message_line(s), updates, ckpt)
    )
    got = {r.level: r.line_length for r in running.current_longest_message_line(spark, updates).collect()}
    assert got == {"DEBUG": 35, "ERROR": 46, "INFO": 44, "WARN": 44}


def test_running_reports_over_a_plain_log_folder(spark, scratch):
    from logweave.sources.log_lines import read_log_folder

    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    updates, ckpt = os.path.join(scratch, "updates"), os.path.join(scratch, "ckpt")
    halves = (HAND_LOG[:7], HAND_LOG[7:])
    for k, part in enumerate(halves):
        with open(os.path.join(folder, f"app.{k}.log"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(part) + "\r\n")
        with open(os.path.join(folder, f"_upload.{k}.tmp"), "w", encoding="utf-8") as fh:
            fh.write(HAND_LOG[0] + "\n")
        stream = running.stream_log_folder(spark, folder, max_files_per_trigger=1)
        running.run_updates(running.running_interval_counts(stream), updates, ckpt).awaitTermination()
    got = {r.time_interval: r.message_count for r in running.current_interval_counts(spark, updates).collect()}
    want = {r.time_interval: r.message_count for r in reports.error_interval_counts(read_log_folder(spark, folder)).collect()}
    assert got == want == {"10:01:00-10:02:00": 2, "23:59:00-00:00:00": 1, "10:00:00-10:01:00": 1}
