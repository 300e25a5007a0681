"""Files in, byte-exact reports out; stored counts; idempotent table loads; report requests."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logweave.operators.aggregate import interval_order
from logweave.plans import reports, staged
from logweave.plans.requests import requested_reports
from logweave.sources.interval_counts import parse_count_lines
from logweave.sources.log_lines import read_log_folder
from logweave.sources.report_sink import write_report
from tests.test_reports_semantics import HAND_LOG, lines_of


def read_report(path: str) -> list[str]:
    """Lines of a written report, file by file in name order."""
    out = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def write_log_folder(root: str) -> str:
    folder = os.path.join(root, "logs")
    os.makedirs(folder)
    half = len(HAND_LOG) // 2
    with open(os.path.join(folder, "app.log"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(HAND_LOG[:half]) + "\r\n")
    with gzip.open(os.path.join(folder, "app.1.log.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(HAND_LOG[half:]) + "\n")
    for hidden in ("_upload.tmp", ".app.log.swp"):
        with open(os.path.join(folder, hidden), "w", encoding="utf-8") as fh:
            fh.write("10:00:00.000 [t] ERROR a.B - bf2bf2bf2bf2bf2\n")
    return folder


def test_folder_reader_sees_visible_files_only_and_strips_crlf(spark, scratch):
    lines = read_log_folder(spark, write_log_folder(scratch))
    texts = sorted(r.line for r in lines.collect())
    assert texts == sorted(HAND_LOG)
    rep = reports.level_counts(lines)
    assert {r.level: r.message_count for r in rep.collect()} == {"DEBUG": 3, "ERROR": 5, "INFO": 2, "WARN": 1}


def test_level_report_file_is_exact(spark, scratch):
    rep = reports.level_counts(lines_of(spark, HAND_LOG))
    out = os.path.join(scratch, "task3")
    write_report(rep, out, "level", "message_count", [F.col("level").asc()], sep=":")
    assert read_report(out) == ["DEBUG:3", "ERROR:5", "INFO:2", "WARN:1"]
    with pytest.raises(PySparkException):
        write_report(rep, out, "level", "message_count", [F.col("level").asc()])


def test_ranking_keeps_one_order_across_files(spark, scratch):
    texts = [f"10:{m:02d}:00.000 [t] ERROR a.B - bf2bf2bf2bf2bf2" for m in range(30) for _ in range(m % 4 + 1)]
    rep = reports.error_interval_ranking(lines_of(spark, texts))
    out = os.path.join(scratch, "task2")
    write_report(rep, out, "time_interval", "message_count", interval_order(), num_files=3)
    written = read_report(out)
    expected = [f"{r.time_interval},{r.message_count}" for r in rep.orderBy("position").collect()]
    assert written == expected
    counts = [int(x.split(",")[1]) for x in written]
    assert counts == sorted(counts, reverse=True)
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1


STORED = [
    "10:00:00-10:01:00,9",
    "10:01:00-10:02:00,10",
    "10:02:00-10:03:00,9",
    "10:02:00-10:03:00,9",
    "10:03:00-10:04:00;4",
    "10:04:00-10:05:00,-1",
    "interval,count",
    "10:05:00-10:06:00,99999999999999999999999",
    "1:06:00-10:07:00,3",
    "10:07:00-10:08:00,3 ",
]


def test_stored_counts_are_validated_collapsed_and_ranked(spark, scratch):
    folder = os.path.join(scratch, "stage1")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000"), "w") as fh:
        fh.write("\n".join(STORED) + "\n")
    with open(os.path.join(folder, ".part-00000.crc"), "w") as fh:
        fh.write("junk,1\n")
    out = os.path.join(scratch, "ranking")
    ranking = staged.rank_stored_folder(spark, folder, out)
    assert read_report(out) == ["10:01:00-10:02:00,10", "10:02:00-10:03:00,9", "10:00:00-10:01:00,9"]
    assert [r.position for r in ranking.orderBy("position").collect()] == [1, 2, 3]


def test_stored_lines_of_a_table_keep_repeats(spark):
    df = spark.createDataFrame([(1, line) for line in STORED], "run_id long, line string")
    assert parse_count_lines(df).count() == 4


def test_staged_ranking_equals_one_pass_ranking(spark, scratch):
    lines = lines_of(spark, HAND_LOG)
    two_stage = staged.staged_interval_ranking(
        lines, os.path.join(scratch, "counts"), os.path.join(scratch, "ranking"), interval_seconds=7
    )
    one_pass = reports.error_interval_ranking(lines, 7)
    assert sorted(two_stage.collect()) == sorted(one_pass.collect())
    rerun = staged.rank_stored_folder(spark, os.path.join(scratch, "counts"))
    assert sorted(rerun.collect()) == sorted(one_pass.collect())


def test_staged_ranking_fails_before_stage_two(spark, scratch):
    lines = lines_of(spark, HAND_LOG + ["noon [t] ERROR a.B - bf2bf2bf2bf2bf2"])
    with pytest.raises(PySparkException):
        staged.staged_interval_ranking(lines, os.path.join(scratch, "c"), os.path.join(scratch, "r"))
    assert not os.path.exists(os.path.join(scratch, "r"))


def shipped_of(spark, texts, day=2, first_id=1, repeat=()):
    rows = [
        (first_id + i, "h", f"h/app{'' if i % 5 else '_x'}.log".replace("app_x", "_x"), i * 10, dt.datetime(2026, 2, day, 1), t)
        for i, t in enumerate(texts)
    ]
    rows += [r for r in rows if r[0] in repeat]
    return spark.createDataFrame(
        rows, "line_id long, host string, file_path string, byte_offset long, ingest_ts timestamp_ntz, line string"
    )


def test_folder_names_come_back_as_they_are_on_disk(spark, scratch):
    folder = os.path.join(scratch, "host a+ü%20")
    os.mkdir(folder)
    with open(os.path.join(folder, "app 1.log"), "w") as out:
        out.write("a line\n")
    row = read_log_folder(spark, folder).first()
    assert row.folder.endswith("/host a+ü%20") or row.folder == "host a+ü%20"
    assert row.file_name == "app 1.log"


def test_open_quotations_are_valid_patterns(spark):
    from logweave.functions.patterns import matches_fully

    rows = spark.createDataFrame([(".order",), ("xorder",)], "t string")
    assert [r.t for r in rows.filter(matches_fully("t", r"\Q.order")).collect()] == [".order"]
    assert [r.t for r in rows.filter(matches_fully("t", r"\Q.\Eorder")).collect()] == [".order"]


def test_requests_equal_the_reports_run_directly(spark, scratch):
    shipped = shipped_of(spark, HAND_LOG + ["noon [t] ERROR a.B - bf2bf2bf2bf2bf2"], repeat=(2,))
    requests = spark.createDataFrame(
        [
            (1, 1, None, "10:00:00.000", "10:01:00.000", None, None, None, None, "drop"),
            (2, 2, "h", None, None, 7, None, None, ":", "drop"),
            (3, 3, None, None, None, None, None, None, None, None),
            (4, 4, "h", None, None, None, None, None, None, None),
            (5, 2, None, None, None, 0, None, None, None, "drop"),
            (6, 9, None, None, None, None, None, None, None, None),
            (7, 1, None, None, None, None, None, None, None, "fail"),
            (8, 2, "nowhere", None, None, 60, "error", ".*", None, "drop"),
            (9, 1, None, None, None, None, None, "([a-", None, "drop"),
        ],
        "request_id long, task_no int, host string, range_start string, range_end string, interval_seconds int, "
        "level string, message_pattern string, sep string, on_bad_time string",
    )
    out = requested_reports(requests, shipped, os.path.join(scratch, "requests"))
    got = {}
    for r in out.collect():
        got.setdefault(r.request_id, []).append((r.position, r.report_key, r.report_value, r.report_line))
    from logweave.sources.log_lines import input_lines

    lines = input_lines(shipped)
    t1 = reports.level_counts_in_range(lines, "10:00:00.000", "10:01:00.000", on_bad_time="drop")
    assert sorted((k, v) for _, k, v, _ in got[1]) == sorted((r.level, r.message_count) for r in t1.collect())
    t2 = reports.error_interval_ranking(lines, 7, on_bad_time="drop")
    assert sorted(got[2]) == sorted(
        (r.position, r.time_interval, r.message_count, f"{r.time_interval}:{r.message_count}") for r in t2.collect()
    )
    t3 = reports.level_counts(lines)
    assert sorted((k, v) for _, k, v, _ in got[3]) == sorted((r.level, r.message_count) for r in t3.collect())
    t4 = reports.longest_message_line(lines)
    assert sorted((k, v) for _, k, v, _ in got[4]) == sorted((r.level, r.line_length) for r in t4.collect())
    assert set(got) == {1, 2, 3, 4}
    assert read_report(os.path.join(scratch, "requests", "reports", "request_id=3")) == [
        line for *_, line in sorted(got[3])
    ]


def test_group_rank_spread_over_slices_equals_a_window(spark):
    from pyspark.sql import Window

    from logweave.operators.aggregate import rank_in_groups

    # One hot group with most rows, several small ones, spread over more slices than groups.
    rows = [(1, f"{i:05d}", i % 7) for i in range(500)] + [(g, f"{i:05d}", i) for g in (2, 3, 4) for i in range(5)]
    df = spark.createDataFrame(rows, "run_id long, time_interval string, message_count long")
    order = interval_order()
    got = rank_in_groups(df, ("run_id",), order, num_partitions=6)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("run_id").orderBy(*order)))
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_request_outcomes_agree_with_the_report_lines(spark, data_dir, scratch):
    from logweave import jobs
    from logweave.plans.check_sql import REQUESTED_REPORTS_SQL
    from logweave.plans.requests import run_requests
    from tests.helpers import duckdb_rows

    tables_dir = f"{data_dir}/sf0.01"
    requests = spark.read.parquet(f"{tables_dir}/report_requests.parquet")
    run = run_requests(requests, jobs.shipped(spark, tables_dir), os.path.join(scratch, "run"))
    outcomes = {r.request_id: r for r in run.outcomes.collect()}
    assert len(outcomes) == requests.count()
    expected = duckdb_rows(tables_dir, REQUESTED_REPORTS_SQL).groupby("request_id").size().to_dict()
    for rid, row in outcomes.items():
        assert row.report_lines == expected.get(rid, 0), rid
        assert (row.outcome == "ok") == (rid in expected)
    rejected = {r.request_id for r in requests.collect() if r.task_no not in (1, 2, 3, 4)}
    rejected |= {
        r.request_id
        for r in requests.collect()
        if r.task_no == 2 and r.interval_seconds is not None and not 1 <= r.interval_seconds <= 86400
    }
    assert {rid for rid, row in outcomes.items() if row.outcome == "rejected"} == rejected
    assert any(row.outcome == "failed" for row in outcomes.values())


def test_request_failing_on_its_only_records_is_reported_failed(spark, scratch):
    from logweave.plans.requests import run_requests

    shipped = shipped_of(spark, ["x", "noon [t] ERROR a.B - bf2bf2bf2bf2bf2"])
    requests = spark.createDataFrame(
        [(1, 1, None, None, None, None, None, None, None, "fail"), (2, 2, None, None, None, 60, None, None, None, None)],
        "request_id long, task_no int, host string, range_start string, range_end string, interval_seconds int, "
        "level string, message_pattern string, sep string, on_bad_time string",
    )
    run = run_requests(requests, shipped, os.path.join(scratch, "run"))
    assert {r.request_id: r.outcome for r in run.outcomes.collect()} == {1: "failed", 2: "failed"}
    assert run.reports.count() == 0


def test_numbered_reports_go_to_their_own_folders_in_order(spark, scratch):
    from logweave.sources.report_sink import write_numbered_reports

    rows = [(t, p, f"k{p:03d}", p * t) for t in (1, 2) for p in range(1, 41)]
    df = spark.createDataFrame(rows, "task_no int, position long, report_key string, report_value long")
    out = os.path.join(scratch, "reports")
    write_numbered_reports(df, out, "task_no", num_files=5)
    for t in (1, 2):
        assert read_report(os.path.join(out, f"task_no={t}")) == [f"k{p:03d},{p * t}" for p in range(1, 41)]


def test_many_requests_and_patterns_share_one_parse(spark, scratch):
    from logweave.plans.requests import run_requests

    shipped = shipped_of(spark, HAND_LOG, repeat=(2,))
    rows = [(i, 1 + i % 4, None, "10:00:00.000", "10:01:00.000", 60, None, f"(.*)(bf2){{5}}(.*)|none{i}", None, "drop") for i in range(200)]
    rows.append((900, 1, None, None, None, None, None, r"\Qorder", None, "drop"))
    requests = spark.createDataFrame(
        rows,
        "request_id long, task_no int, host string, range_start string, range_end string, interval_seconds int, "
        "level string, message_pattern string, sep string, on_bad_time string",
    )
    run = run_requests(requests, shipped, os.path.join(scratch, "run"))
    lines = {}
    for r in run.reports.collect():
        lines.setdefault(r.request_id, []).append((r.position, r.report_line))
    first = [sorted(lines.get(i, [])) for i in range(4)]
    assert all(first) and all(sorted(lines.get(i, [])) == first[i % 4] for i in range(200))
    assert run.outcomes.filter("request_id = 900 and outcome = 'empty'").count() == 1


def test_only_pattern_errors_reject_a_request(spark):
    from logweave.plans.requests import invalid_patterns

    assert set(invalid_patterns(spark, ["(a", "a{2", "ok", r"\Qorder"])) == {"(a", "a{2"}


def test_staged_ranking_with_another_separator_and_several_files(spark, scratch):
    texts = [f"10:{m:02d}:00.000 [t] ERROR a.B - bf2bf2bf2bf2bf2" for m in range(20) for _ in range(m % 3 + 1)]
    lines = lines_of(spark, texts)
    counts, ranking = os.path.join(scratch, "counts"), os.path.join(scratch, "ranking")
    got = staged.staged_interval_ranking(lines, counts, ranking, sep=":", num_files=3)
    assert all(":" in line and "," not in line for line in read_report(counts))
    expected = reports.error_interval_ranking(lines).orderBy("position").collect()
    assert read_report(ranking) == [f"{r.time_interval}:{r.message_count}" for r in expected]
    assert sorted(got.collect()) == sorted(expected)


def test_per_folder_reports_over_several_plain_log_folders(spark, scratch):
    root = os.path.join(scratch, "hosts")
    for host, texts in (("host-a", HAND_LOG[:7]), ("host-b", HAND_LOG[7:])):
        os.makedirs(os.path.join(root, host))
        with open(os.path.join(root, host, "app.log"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(texts) + "\n")
    lines = read_log_folder(spark, os.path.join(root, "*"))
    rep = reports.level_counts(lines, by=("folder",))
    got = {(r.folder.rsplit("/", 1)[-1], r.level): r.message_count for r in rep.collect()}
    assert got == {("host-a", "ERROR"): 5, ("host-a", "WARN"): 1, ("host-a", "INFO"): 1, ("host-b", "DEBUG"): 3, ("host-b", "INFO"): 1}


def test_each_stored_run_gets_its_own_ranked_report(spark, scratch):
    lines = [(1, f"10:{m:02d}:00-10:{m + 1:02d}:00,{m % 7}") for m in range(40)]
    lines += [(2, "09:00:00-09:01:00,5"), (2, "09:01:00-09:02:00,5"), (2, "09:01:00-09:02:00,5"), (2, "bad,1")]
    count_lines = spark.createDataFrame(lines, "run_id long, line string")
    ranking = staged.stored_interval_ranking(count_lines)
    out = os.path.join(scratch, "rankings")
    staged.write_stored_rankings(ranking, out)
    for run in (1, 2):
        expected = [
            f"{r.time_interval},{r.message_count}"
            for r in ranking.filter(f"run_id = {run}").orderBy("position").collect()
        ]
        assert read_report(os.path.join(out, f"run_id={run}")) == expected
    assert read_report(os.path.join(out, "run_id=2")) == ["09:01:00-09:02:00,5", "09:00:00-09:01:00,5"]
