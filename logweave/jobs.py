"""Ready-to-run jobs over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
``tables_dir`` (``log_lines``, ``interval_count_lines``, ``report_requests``) and
returns a DataFrame. Jobs that write reports or tables put them in a new folder
under the session's shared checkpoint folder and return what they wrote.
Reports run with ``on_bad_time="drop"`` so a service writing an unreadable
clock does not stop them; the library functions default to ``"fail"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.aggregate import interval_order
from logweave.operators.derive import with_interval, with_lengths, with_offset, with_time
from logweave.operators.filters import filter_level, filter_message, filter_time_range
from logweave.operators.parse import FIELDS, keep_wellformed, parse_records
from logweave.plans import activity, analysis, history, lengths, reports, rollup, search, staged, tables, templates, timeline
from logweave.plans.requests import run_requests
from logweave.settings import MESSAGE_PATTERN
from logweave.sources.interval_counts import distinct_counts, parse_count_lines, stored_count_lines
from logweave.sources.log_lines import input_lines, log_text_scan as scan_lines, one_row_per_line, read_shipped_lines
from logweave.sources.report_sink import with_positions, write_numbered_reports, write_report
from logweave.workspace import fresh_folder, materialize, stored


def _level_order():
    return [F.col("level").asc()]


# Clock time the offset job measures from.
OFFSET_ORIGIN = "13:05:54.942"


def shipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shipped_lines(spark, f"{tables_dir}/log_lines.parquet")


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_lines(shipped(spark, tables_dir))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_records(lines_of(spark, tables_dir))


def _write_level_report(report: DataFrame, label: str, value: str) -> DataFrame:
    done = materialize(report)
    write_report(done, fresh_folder(report.sparkSession, label), "level", value, _level_order())
    return done


def _write_ranking(report: DataFrame, label: str) -> DataFrame:
    done = materialize(report)
    write_report(done, fresh_folder(report.sparkSession, label), "time_interval", "message_count", interval_order())
    return done


# --- scans, filters, derived columns ----------------------------------------


def log_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of visible log files, one row per physical line."""
    return scan_lines(shipped(spark, tables_dir))


def wellformed_line_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input lines that match the log layout in full."""
    return one_row_per_line(keep_wellformed(lines_of(spark, tables_dir)).select("line_id", "line"))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input lines that do not fit the layout, written to their own quarantine table."""
    path = fresh_folder(spark, "quarantine")
    tables.merge_by_line_id(tables.quarantine_of(lines_of(spark, tables_dir)), path)
    return tables.read_table(spark, path, tables.QUARANTINE_COLUMNS)


def log_record_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with the five fields of the log layout."""
    return one_row_per_line(_records(spark, tables_dir).select("line_id", "line", *FIELDS))


def message_pattern_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose message matches the default message pattern."""
    return one_row_per_line(filter_message(_records(spark, tables_dir)).select("line_id", "level", "message"))


def time_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records inside the default closed time range; unreadable times dropped."""
    kept = filter_time_range(_records(spark, tables_dir), on_bad_time="drop")
    return one_row_per_line(kept.select("line_id", "level", "time_ms"))


def level_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of level ERROR."""
    return one_row_per_line(filter_level(_records(spark, tables_dir)).select("line_id", "level", "message"))


def log_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's time of day in milliseconds (NULL when unreadable)."""
    return one_row_per_line(with_time(_records(spark, tables_dir)).select("line_id", "time_text", "time_ms"))


def log_time_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed milliseconds from 13:05:54.942 to each record's time of day."""
    return one_row_per_line(with_offset(_records(spark, tables_dir), OFFSET_ORIGIN).select("line_id", "offset_ms"))


def log_interval_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with readable time in its 60-second bucket."""
    assigned = with_interval(_records(spark, tables_dir), 60)
    return one_row_per_line(assigned.select("line_id", "time_ms", "bucket_ms", "time_interval"))


def log_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's line and message length in code points."""
    measured = with_lengths(_records(spark, tables_dir))
    return one_row_per_line(measured.select("line_id", "level", "line_length", "message_length"))


def bad_time_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose time of day cannot be read."""
    return analysis.bad_time_records(lines_of(spark, tables_dir))


def redelivered_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped table with one row per line_id, hidden files included, written as a table."""
    path = fresh_folder(spark, "shipped-dedup")
    tables.dedup_shipped(shipped(spark, tables_dir), path)
    return tables.read_table(spark, path, tables.SHIPPED_COLUMNS)


# --- the four reports ----------------------------------------------------------


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 3: records per level, written as a level,count report."""
    return _write_level_report(reports.level_counts(lines_of(spark, tables_dir)), "level-counts", "message_count")


def level_counts_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 with its defaults, written as a level,count report."""
    rep = reports.level_counts_in_range(lines_of(spark, tables_dir), on_bad_time="drop")
    return _write_level_report(rep, "level-counts-in-range", "message_count")


def error_interval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching ERROR records per 60-second bucket, unranked."""
    return reports.error_interval_counts(lines_of(spark, tables_dir), on_bad_time="drop")


def error_interval_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 2 in one pass, written as a ranked label,count report."""
    rep = reports.error_interval_ranking(lines_of(spark, tables_dir), on_bad_time="drop")
    return _write_ranking(rep, "error-interval-ranking")


def error_interval_ranking_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 2 in two stages with the counts stored in between."""
    root = fresh_folder(spark, "error-interval-ranking-staged")
    return staged.staged_interval_ranking(
        lines_of(spark, tables_dir), f"{root}/counts", f"{root}/ranking", on_bad_time="drop"
    )


def longest_message_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 4 as coded: all records take part."""
    rep = reports.longest_message_line(lines_of(spark, tables_dir))
    return _write_level_report(rep, "longest-message-line", "line_length")


def longest_matching_message_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 4 as documented: only records whose message matches take part."""
    rep = reports.longest_message_line(lines_of(spark, tables_dir), MESSAGE_PATTERN)
    return _write_level_report(rep, "longest-matching-message-line", "line_length")


def report_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level counts report rendered with ':' as separator, as written."""
    rep = materialize(reports.level_counts(lines_of(spark, tables_dir)))
    path = fresh_folder(spark, "level-counts-colon")
    write_report(rep, path, "level", "message_count", _level_order(), sep=":")
    written = spark.read.text(path).select(
        F.col("value").alias("report_line"), F.col("_metadata.file_name").alias("file_name")
    )
    # Number the lines file by file in name order; a report has one line per level.
    return with_positions(
        written.withColumn("level", F.substring_index("report_line", ":", 1)),
        [F.col("file_name").asc(), F.col("level").asc()],
    ).select("position", "report_line")


def all_task_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports with default settings from one pass, each written to its own folder."""
    summary = materialize(reports.task_summary(lines_of(spark, tables_dir)))
    per_task = reports.reports_from_summary(summary, on_bad_time="drop")
    keys = {
        1: ("level", "message_count"),
        2: ("time_interval", "message_count"),
        3: ("level", "message_count"),
        4: ("level", "line_length"),
    }
    out = None
    for task_no, rep in per_task.items():
        key, value = keys[task_no]
        if "position" not in rep.columns:
            rep = with_positions(rep, _level_order())
        part = rep.select(
            F.lit(task_no).cast("int").alias("task_no"),
            F.col("position").cast("long").alias("position"),
            F.col(key).alias("report_key"),
            F.col(value).cast("long").alias("report_value"),
        )
        out = part if out is None else out.unionByName(part)
    done = materialize(out)
    write_numbered_reports(done, fresh_folder(spark, "all-task-reports"), "task_no")
    return done


def requested_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored report request run against the log lines."""
    requests = spark.read.parquet(f"{tables_dir}/report_requests.parquet")
    return run_requests(requests, shipped(spark, tables_dir), fresh_folder(spark, "requested-reports")).reports


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each stored report request: ok, empty, failed or rejected, and why."""
    requests = spark.read.parquet(f"{tables_dir}/report_requests.parquet")
    return run_requests(requests, shipped(spark, tables_dir), fresh_folder(spark, "request-outcomes")).outcomes


# --- stored interval counts ------------------------------------------------------


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_count_lines(spark.read.parquet(f"{tables_dir}/interval_count_lines.parquet"))


def interval_counts_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored label,count lines, typed."""
    return parse_count_lines(_stored(spark, tables_dir).select("run_id", "file_path", "line"))


def interval_counts_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored (label, count) pairs per run, never summed."""
    counts = parse_count_lines(_stored(spark, tables_dir).select("run_id", "line"))
    return distinct_counts(counts, ("run_id",))


def stored_interval_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored run, its valid counts collapsed and ranked; one report written per run."""
    ranking = materialize(staged.stored_interval_ranking(_stored(spark, tables_dir)))
    staged.write_stored_rankings(ranking, fresh_folder(spark, "stored-interval-rankings"))
    return ranking


# --- further views -------------------------------------------------------------


def level_interval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per level and 60-second bucket."""
    return analysis.level_interval_counts(lines_of(spark, tables_dir))


def level_counts_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 3 per input folder in one job."""
    return reports.level_counts(lines_of(spark, tables_dir), by=("folder",)).select(
        "folder", "level", "message_count"
    )


def error_interval_ranking_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 2 per input folder in one job."""
    return reports.error_interval_ranking(lines_of(spark, tables_dir), on_bad_time="drop", by=("folder",))


def matching_share_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level, records, matching records and their share."""
    return analysis.matching_share_by_level(lines_of(spark, tables_dir))


def error_interval_counts_multi_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching ERROR records per bucket at 7, 20, 60, 300 and 3600 seconds."""
    return reports.multi_width_interval_counts(lines_of(spark, tables_dir))


def folder_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: input lines, records, malformed lines, unreadable times."""
    return analysis.folder_parse_quality(lines_of(spark, tables_dir))


def log_records_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the log lines into a typed records table and a quarantine, merged by line_id."""
    root = fresh_folder(spark, "records-load")
    tables.load_log_records_in_batches(shipped(spark, tables_dir), f"{root}/load", batch_days=3)
    return tables.records_table(spark, f"{root}/load")


def malformed_line_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, why input lines fail the layout: blank, stack trace, unknown level and so on."""
    return analysis.malformed_line_reasons(lines_of(spark, tables_dir))


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, 60-second buckets with at least three times the folder's median matching ERROR count."""
    return analysis.error_bursts(lines_of(spark, tables_dir))


def level_counts_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 3 the load-once way: load the lines into the records table, then count levels from it.

    The records table holds one row per line, so the count needs no
    de-duplication and reads only the ``level`` column.
    """
    path = f"{fresh_folder(spark, 'records-for-reports')}/load"
    tables.load_log_records(shipped(spark, tables_dir), path)
    return reports.level_counts_of_records(tables.records_table(spark, path), unique_lines=True)


# --- written times and whole entries ---------------------------------------------


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, how many lines arrived more than an hour after they were written."""
    return history.late_line_report(lines_of(spark, tables_dir))


def longest_silence_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, the longest time without any record, to find hosts that stopped logging."""
    return history.longest_silence_per_folder(lines_of(spark, tables_dir))


def message_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per level and kind of message, numbers and ids aside, to see what fills the logs."""
    return history.message_signatures(lines_of(spark, tables_dir))


def stack_trace_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their stack traces and other continuation lines."""
    return history.stack_trace_assembly(lines_of(spark, tables_dir))


def message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed texts behind the messages, so that those that differ in a name or number fall together."""
    return templates.message_templates(lines_of(spark, tables_dir))


# --- what happened around an error, an id or a thread ------------------------------


def request_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids followed through the logs of several hosts, in order of time."""
    return activity.request_traces(lines_of(spark, tables_dir))


def error_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ERROR with the warning that came last before it in its thread, to see what announces failures."""
    return activity.error_precursors(lines_of(spark, tables_dir))


def thread_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each thread worked, for how long, and which spells held errors."""
    return activity.thread_sessions(lines_of(spark, tables_dir))


def error_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute at which each folder's rate of errors changed most, such as after a release."""
    return activity.error_rate_shifts(lines_of(spark, tables_dir))


def report_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports after every day's arrivals, each day's lines read once."""
    path = f"{fresh_folder(spark, 'report-totals')}/totals"
    arrived = shipped(spark, tables_dir)
    for day in tables.arrival_days(arrived):
        rollup.add_arrivals(input_lines(tables.arrived_on(arrived, day, day)), path)
    return rollup.reports_by_day(spark, path)


def message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual message lengths per level and running week, from stored summaries."""
    return lengths.weekly_length_quantiles(stored(lengths.length_summaries(lines_of(spark, tables_dir)), "length-summaries"))


SEARCHES = ("timeout lock", "Ledger retrying", "payload sku qty", "Größe")


def message_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word searches over all messages, from an index that grows with every few days of arrivals."""
    path = f"{fresh_folder(spark, 'message-index')}/index"
    arrived = shipped(spark, tables_dir)
    days = tables.arrival_days(arrived)
    for i in range(0, len(days), 3):
        search.add_messages(input_lines(tables.arrived_on(arrived, days[i], days[i : i + 3][-1])), path)
    return search.search_messages(spark, path, SEARCHES)


def lost_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files of which the collector lost lines, since every report over them is too low."""
    return timeline.lost_line_audit(shipped(spark, tables_dir))


def merged_log_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log files of all hosts merged into one log in order of time, also written as text files."""
    merged = timeline.merged_log(lines_of(spark, tables_dir))
    timeline.write_merged_log(merged, f"{fresh_folder(spark, 'merged-log')}/text")
    return merged
