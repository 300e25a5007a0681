"""Run stored report requests against the log lines.

Each request names a task (1 to 4), an optional host folder and optional
parameters; NULL fields take the defaults. The requests table is a small control
table; it is fetched to the driver (its size is checked) to plan the run.

The work is shared, so neither the scans nor the plan grow with the number of requests:

1. The lines are parsed and de-duplicated once into a small *facts* table: record counts
   per folder, level, second of the day and set of matching patterns, with the packed
   task-4 maximum. Only seconds in which a requested range begins or ends keep their
   milliseconds. Every pattern's regex runs once per record, and no message text is kept.
2. The facts are summed per folder and over all folders, then joined with the requests:
   once for the tasks that match messages, once for those that do not.
3. The reports are evaluated once and written in one job, each to its own folder
   ``request_id=<id>`` in report order.

Failures stay with their request. An unknown task number, an invalid bucket
width, an unreadable range or an invalid pattern is logged and the request is
skipped before any job starts. Under ``on_bad_time="fail"`` a request that
selects a record with unreadable time is marked failed in its own rows (no
exception, so the other branches of the job go on), logged, and gives no rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.clock import bucket_start_ms, clock_text_ms, interval_label, time_of_day_ms
from logweave.functions.patterns import full, matches_fully
from logweave.functions.text import code_points
from logweave.operators.aggregate import packed_lengths, unpacked_line_length
from logweave.operators.parse import parse_records
from logweave.settings import (
    DEFAULT_END,
    DEFAULT_INTERVAL_SECONDS,
    DEFAULT_LEVEL,
    DEFAULT_SEP,
    DEFAULT_START,
    LOG_PATTERN,
    MESSAGE_PATTERN,
    check_interval_seconds,
    check_on_bad_time,
    check_sep,
)
from logweave.sources.log_lines import input_lines, one_row_per_line
from logweave.workspace import materialize

log = logging.getLogger(__name__)

RESULT_COLUMNS = ("request_id", "position", "report_key", "report_value", "report_line")
RESULT_SCHEMA = "request_id long, position long, report_key string, report_value long, report_line string"


@dataclass(frozen=True)
class Request:
    request_id: int
    task_no: int
    host: str | None
    start: str
    end: str
    interval_seconds: int
    level: str
    message_pattern: str
    sep: str
    on_bad_time: str


def _request_of(row) -> Request:
    def pick(value, default):
        return default if value is None else value

    return Request(
        request_id=row["request_id"],
        task_no=row["task_no"],
        host=row["host"],
        start=pick(row["range_start"], DEFAULT_START),
        end=pick(row["range_end"], DEFAULT_END),
        interval_seconds=pick(row["interval_seconds"], DEFAULT_INTERVAL_SECONDS),
        level=pick(row["level"], DEFAULT_LEVEL),
        message_pattern=pick(row["message_pattern"], MESSAGE_PATTERN),
        sep=pick(row["sep"], DEFAULT_SEP),
        on_bad_time=pick(row["on_bad_time"], "fail"),
    )


def validate(req: Request) -> str | None:
    """Why a request cannot run, or None when it can (patterns are checked separately)."""
    if req.task_no not in (1, 2, 3, 4):
        return f"unknown task number {req.task_no}"
    try:
        check_sep(req.sep)
        check_on_bad_time(req.on_bad_time)
        if req.task_no == 1:
            clock_text_ms(req.start)
            clock_text_ms(req.end)
        if req.task_no == 2:
            check_interval_seconds(req.interval_seconds)
    except ValueError as err:
        return str(err)
    return None


def invalid_patterns(spark: SparkSession, patterns: list[str]) -> dict[str, str]:
    """Patterns that are no Java regex, with the error. Any other failure is raised."""
    bad = {}
    for p in patterns:
        try:
            spark.sql("values ('')").select(F.col("col1").rlike(full(p))).collect()  # evaluated while planning, without a job
        except PySparkException as error:
            if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
                raise
            bad[p] = str(error).splitlines()[0]
    return bad


def _uses_pattern(req: Request) -> bool:
    return req.task_no in (1, 2)


def build_facts(
    shipped: DataFrame, patterns: list[str], edges_ms: list[int], path: str, log_pattern: str = LOG_PATTERN
) -> DataFrame:
    """Write the counts all requests read.

    Records are de-duplicated on narrow columns, then counted (``n``) per folder,
    level, ``slot_ms`` and ``matched``, the numbers of the patterns their message
    matches; ``packed`` is the task-4 maximum. ``slot_ms`` is the time of day cut to
    its second, but whole in the seconds that hold one of ``edges_ms``.
    """
    lines = shipped if "folder" in shipped.columns else input_lines(shipped)
    records = parse_records(lines, log_pattern).withColumns(
        {"time_ms": time_of_day_ms("time_text"), "line_length": code_points("line"), "message_length": code_points("message")}
    )
    ids = ["line_id"] if "line_id" in records.columns else []
    second = F.floor(F.col("time_ms") / 1000)
    on_edge = second.isin(sorted({ms // 1000 for ms in edges_ms}))
    slot = F.when(on_edge, F.col("time_ms")).otherwise(second * 1000).alias("slot_ms")
    numbers = [F.when(matches_fully("message", p), F.lit(i)) for i, p in enumerate(patterns)]
    matched = F.array_compact(F.array(*numbers)) if numbers else F.array().cast("array<int>")
    narrow = records.select(*ids, "folder", "level", slot, packed_lengths().alias("packed"), matched.alias("matched"))
    facts = (
        one_row_per_line(narrow)
        .groupBy("folder", "level", "slot_ms", "matched")
        .agg(F.count(F.lit(1)).alias("n"), F.max("packed").alias("packed"))
    )
    facts.write.mode("errorifexists").parquet(path)
    return shipped.sparkSession.read.schema(facts.schema).parquet(path)


REQUEST_SCHEMA = (
    "request_id long, task_no int, every boolean, scope string, pattern_no int, wanted_level string, "
    "start_ms long, end_ms long, width long, sep string, fail_mode boolean"
)


def _request_table(spark: SparkSession, requests: list[Request], patterns: list[str]) -> DataFrame:
    """Requests as rows to join with the facts; ``every`` marks those for all folders."""
    number = {p: i for i, p in enumerate(patterns)}
    rows = []
    for r in requests:
        times = (clock_text_ms(r.start), clock_text_ms(r.end)) if r.task_no == 1 else (None, None)
        pattern_no = number[r.message_pattern] if _uses_pattern(r) else None
        width = r.interval_seconds if r.task_no == 2 else None
        rows.append((r.request_id, r.task_no, r.host is None, r.host or "", pattern_no, r.level, *times, width, r.sep, r.on_bad_time == "fail"))
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def answers(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request's aggregated rows over the facts, before numbering.

    Columns: the request, its report key and value, whether the row is a report
    line, how many selected records had an unreadable time, and sort keys that
    order every task's report (``rank`` ascending, then ``key_up`` ascending,
    then ``key_down`` descending).
    """
    one = F.struct(F.lit(False).alias("every"), F.col("folder").alias("scope"))
    whole = F.struct(F.lit(True).alias("every"), F.lit("").alias("scope"))

    def scoped(table: DataFrame) -> DataFrame:
        return table.withColumn("s", F.explode(F.array(one, whole))).select("s.*", *[c for c in table.columns if c != "folder"])

    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("string")
    request = ["request_id", "sep", "fail_mode"]

    by_level = scoped(facts.groupBy("folder", "level").agg(F.sum("n").alias("n"), F.max("packed").alias("packed")))
    by_level = by_level.groupBy("every", "scope", "level").agg(F.sum("n").alias("n"), F.max("packed").alias("packed"))
    plain = by_level.join(requests.filter("task_no in (3, 4)"), ["every", "scope"]).select(
        *request,
        F.col("level").alias("report_key"),
        F.when(F.col("task_no") == 3, F.col("n")).otherwise(unpacked_line_length()).alias("report_value"),
        F.lit(True).alias("is_line"),
        zero.alias("unreadable"),
        zero.alias("rank"),
        F.col("level").alias("key_up"),
        none.alias("key_down"),
    )

    matching = facts.select("folder", "level", "slot_ms", F.explode("matched").alias("pattern_no"), "n")
    matching = scoped(matching).groupBy("every", "scope", "pattern_no", "level", "slot_ms").agg(F.sum("n").alias("n"))
    slot, ranged = F.col("slot_ms"), F.col("task_no") == 1
    selected = F.when(ranged, slot.isNull() | slot.between(F.col("start_ms"), F.col("end_ms"))).otherwise(F.col("level") == F.col("wanted_level"))
    counted = (
        matching.join(requests.filter("task_no in (1, 2)"), ["every", "scope", "pattern_no"])
        .filter(selected)
        .groupBy(*request, "task_no", "width", F.when(ranged, F.col("level")).alias("of_level"), F.when(~ranged, bucket_start_ms(slot, F.col("width"))).alias("bucket_ms"))
        .agg(F.sum(F.when(slot.isNotNull(), F.col("n")).otherwise(zero)).alias("value"), F.sum(F.when(slot.isNull(), F.col("n")).otherwise(zero)).alias("unreadable"))
    )
    label = F.when(F.col("bucket_ms").isNotNull(), interval_label("bucket_ms", F.col("width")))
    timed = counted.select(
        *request,
        F.when(ranged, F.col("of_level")).otherwise(label).alias("report_key"),
        F.col("value").alias("report_value"),
        (F.col("value") > 0).alias("is_line"),
        "unreadable",
        F.when(ranged, zero).otherwise(-F.col("value")).alias("rank"),
        F.col("of_level").alias("key_up"),
        F.when(~ranged, label).alias("key_down"),
    )
    return plain.unionByName(timed)


def number_lines(branches: DataFrame) -> DataFrame:
    """Flag failed requests and number each request's report lines in its order.

    Both windows partition by request, and a request holds at most one row per
    level or per bucket of a day, so each window partition stays small.
    """
    per_request = Window.partitionBy("request_id")
    flagged = branches.withColumn(
        "failed", F.col("fail_mode") & (F.sum("unreadable").over(per_request) > 0)
    )
    # Rows of a failed request are kept until the end, so its failure is seen.
    lines = flagged.filter(F.col("is_line") | F.col("failed"))
    order = per_request.orderBy(F.col("rank").asc(), F.col("key_up").asc(), F.col("key_down").desc())
    return lines.select(
        "request_id",
        F.row_number().over(order).cast("long").alias("position"),
        "report_key",
        "report_value",
        F.concat(F.col("report_key"), F.col("sep"), F.col("report_value").cast("string")).alias("report_line"),
        "failed",
    )


def write_request_reports(reports: DataFrame, path: str) -> None:
    """Write each request's lines, in position order, to ``path/request_id=<id>``."""
    order = [F.col("request_id").asc(), F.col("position").asc()]
    num_files = max(1, reports.sparkSession.sparkContext.defaultParallelism)
    (
        reports.repartitionByRange(num_files, *order)
        .sortWithinPartitions(*order)
        .select("request_id", F.col("report_line").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("request_id")
        .text(path)
    )


@dataclass(frozen=True)
class RequestRun:
    """The lines of every successful report, and one outcome row per request."""

    reports: DataFrame
    outcomes: DataFrame


OUTCOME_SCHEMA = "request_id long, task_no int, outcome string, report_lines long, detail string"


def run_requests(
    requests: DataFrame, shipped: DataFrame, output_root: str, log_pattern: str = LOG_PATTERN
) -> RequestRun:
    """Run every request; return the successful reports' lines and each request's outcome.

    ``shipped`` is the shipped log table, or lines of plain log files with their ``folder``.

    Outcomes are ``ok`` (report written), ``empty`` (ran, selected nothing),
    ``failed`` (unreadable time under ``on_bad_time="fail"``) or ``rejected``
    (never ran), with the reason in ``detail``.
    """
    spark = shipped.sparkSession
    reqs = [_request_of(r) for r in requests.orderBy("request_id").collect()]
    outcomes: dict[int, tuple] = {}
    runnable = []
    for req in reqs:
        problem = validate(req)
        if problem is None:
            runnable.append(req)
        else:
            log.error("request %s rejected: %s", req.request_id, problem)
            outcomes[req.request_id] = (req.task_no, "rejected", 0, problem)
    patterns = sorted({r.message_pattern for r in runnable if _uses_pattern(r)})
    bad_patterns = invalid_patterns(spark, patterns)
    for req in [r for r in runnable if _uses_pattern(r) and r.message_pattern in bad_patterns]:
        problem = f"invalid pattern: {bad_patterns[req.message_pattern]}"
        log.error("request %s rejected: %s", req.request_id, problem)
        outcomes[req.request_id] = (req.task_no, "rejected", 0, problem)
    runnable = [r for r in runnable if not (_uses_pattern(r) and r.message_pattern in bad_patterns)]
    patterns = [p for p in patterns if p not in bad_patterns]
    ok = spark.createDataFrame([], RESULT_SCHEMA)
    if runnable:
        edges = [ms for r in runnable if r.task_no == 1 for ms in (clock_text_ms(r.start), clock_text_ms(r.end))]
        facts = build_facts(shipped, patterns, edges, f"{output_root}/_facts", log_pattern)
        done = materialize(number_lines(answers(facts, _request_table(spark, runnable, patterns))))
        # At most one row per request, so the per-request summary is fetched to log and report it.
        summary = {
            r.request_id: (r.failed, r.lines)
            for r in done.groupBy("request_id")
            .agg(F.max("failed").alias("failed"), F.count(F.lit(1)).alias("lines"))
            .collect()
        }
        for req in runnable:
            failed, lines = summary.get(req.request_id, (False, 0))
            if failed:
                detail = "unreadable time of day in a selected record"
                log.error("request %s failed: %s", req.request_id, detail)
                outcomes[req.request_id] = (req.task_no, "failed", 0, detail)
            else:
                outcomes[req.request_id] = (req.task_no, "ok" if lines else "empty", lines, None)
        ok = done.filter(~F.col("failed")).drop("failed")
        write_request_reports(ok, f"{output_root}/reports")
    rows = [(rid, *outcome) for rid, outcome in sorted(outcomes.items())]
    return RequestRun(ok, spark.createDataFrame(rows, OUTCOME_SCHEMA))


def requested_reports(
    requests: DataFrame, shipped: DataFrame, output_root: str, log_pattern: str = LOG_PATTERN
) -> DataFrame:
    """Run every request; return the lines of each successful report, tagged with its request."""
    return run_requests(requests, shipped, output_root, log_pattern).reports
