"""Report semantics on small logs built here, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logweave.operators.derive import with_interval, with_lengths, with_offset, with_time
from logweave.operators.filters import filter_level, filter_message, filter_time_range
from logweave.operators.parse import keep_wellformed, parse_records
from logweave.plans import reports

HAND_LOG = [
    "10:00:00.000 [t] ERROR a.B - bf2bf2bf2bf2bf2",
    "10:01:00.000 [t] ERROR a.B - xbf2bf2bf2bf2bf2x",
    "10:01:00.001 [t] ERROR a.B - K7mK7mK7mK7mK7m",
    "09:59:59.999 [t] WARN  a.B - bf2bf2bf2bf2bf2",
    "10:00:30.000 [t] INFO  a.B - bf2bf2bf2bf2",
    "10:00:30.000 [t] ERROR a.B - bf2bf2bf2bf2bf2 - tail",
    "23:59:59.999 [t] ERROR a.B - bf2bf2bf2bf2bf2",
    "10:00:30.000 [t] TRACE a.B - bf2bf2bf2bf2bf2",
    "    at a.B.run(B.java:7)",
    "",
    "10:00:30.000 [t] INFO  - no logger",
    "10:00:30.000 [a-very-long-thread-name] DEBUG a.B - hi",
    "10:00:30.000 [t] DEBUG a.B - hello",
    "10:00:30.000 [tt] DEBUG a.B - howdy",
    "10:00:30.000 [t] INFO  a.B - bf2bf2bf2bf2bf2",
]


def lines_of(spark, texts, folder="host-a", repeat=()):
    """Lines as the shipped table gives them; ``repeat`` lists line ids shipped twice."""
    rows = [(i + 1, folder, "app.log", i * 100, dt.datetime(2026, 2, 2, 10), t) for i, t in enumerate(texts)]
    rows += [r for r in rows if r[0] in repeat]
    return spark.createDataFrame(
        rows, "line_id long, folder string, file_name string, byte_offset long, ingest_ts timestamp_ntz, line string"
    )


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_wellformed_lines_of_hand_log(spark):
    kept = keep_wellformed(lines_of(spark, HAND_LOG))
    assert sorted(r.line_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7, 12, 13, 14, 15]


def test_message_pattern_needs_five_adjacent_tokens(spark):
    matched = filter_message(parse_records(lines_of(spark, HAND_LOG)))
    assert sorted(r.line_id for r in matched.collect()) == [1, 2, 3, 4, 7, 15]


def test_task1_range_includes_both_ends(spark):
    rep = reports.level_counts_in_range(lines_of(spark, HAND_LOG), "10:00:00.000", "10:01:00.000")
    assert as_dict(rep, "level", "message_count") == {"ERROR": 2, "INFO": 1}


def test_task1_start_after_end_selects_nothing(spark):
    rep = reports.level_counts_in_range(lines_of(spark, HAND_LOG), "10:01:00.000", "10:00:00.000")
    assert rep.count() == 0


def test_task2_ranking_ties_go_to_the_later_label(spark):
    rep = reports.error_interval_ranking(lines_of(spark, HAND_LOG))
    rows = [(r.time_interval, r.message_count, r.position) for r in rep.orderBy("position").collect()]
    assert rows == [("10:01:00-10:02:00", 2, 1), ("23:59:00-00:00:00", 1, 2), ("10:00:00-10:01:00", 1, 3)]


def test_task3_counts_and_copies_count_once(spark):
    rep = reports.level_counts(lines_of(spark, HAND_LOG, repeat=(1, 12, 9)))
    assert as_dict(rep, "level", "message_count") == {"DEBUG": 3, "ERROR": 5, "INFO": 2, "WARN": 1}


def test_task4_is_the_line_of_the_longest_message(spark):
    rep = reports.longest_message_line(lines_of(spark, HAND_LOG))
    assert as_dict(rep, "level", "line_length") == {"DEBUG": 35, "ERROR": 46, "INFO": 44, "WARN": 44}
    plain_max = parse_records(lines_of(spark, HAND_LOG)).groupBy("level").agg(F.max(F.length("line")).alias("m"))
    assert as_dict(plain_max, "level", "m")["DEBUG"] == len(HAND_LOG[11]) != 35


def test_task4_over_matching_messages(spark):
    rep = reports.longest_message_line(lines_of(spark, HAND_LOG), reports.MESSAGE_PATTERN)
    assert as_dict(rep, "level", "line_length") == {"ERROR": 46, "INFO": 44, "WARN": 44}


def test_quoted_header_wins_and_blanks_stay(spark):
    texts = ["10:00:00.000 [t] INFO  a.B - saw [u] ERROR c.D - boom", "10:00:00.000 [t] INFO  a.B - pad  "]
    rows = {r.line_id: r for r in with_time(parse_records(lines_of(spark, texts))).collect()}
    assert (rows[1].level, rows[1].logger, rows[1].message, rows[1].time_ms) == ("ERROR", "c.D", "boom", 36000000)
    assert rows[2].message == "pad  "


def test_lines_that_are_never_records(spark):
    texts = [
        "10:00:00.000 [t] info  a.B - lower-case level",
        "10:00:00.000 [t] INFO  a.B - ",
        "10:00:00.000 [t] INFO  a.B - split message",
    ]
    assert parse_records(lines_of(spark, texts)).count() == 0


def test_sixteen_tokens_still_match(spark):
    texts = ["10:00:00.000 [t] INFO  a.B - " + "bf2" * 16]
    assert filter_message(parse_records(lines_of(spark, texts))).count() == 1


@pytest.mark.parametrize(
    "clock, expected_ms",
    [("13:05:54.942", 47154942), ("10:00:00.5", 36000005), ("25:00:00.000", 90000000), ("noon", None)],
)
def test_time_of_day_is_read_leniently(spark, clock, expected_ms):
    texts = [f"{clock} [t] INFO  a.B - m"]
    assert with_time(parse_records(lines_of(spark, texts))).first().time_ms == expected_ms


def test_dated_time_is_wellformed_but_unreadable(spark):
    texts = ["2024-01-01 10:00:00,000 [t] INFO  a.B - m"]
    records = parse_records(lines_of(spark, texts))
    assert reports.level_counts(lines_of(spark, texts)).first().message_count == 1
    assert with_time(records).first().time_ms is None


def test_offset_from_origin(spark):
    texts = ["13:05:57.468 [t] INFO  a.B - m", "13:05:50.000 [t] INFO  a.B - m"]
    got = sorted(r.offset_ms for r in with_offset(parse_records(lines_of(spark, texts)), "13:05:54.942").collect())
    assert got == [-4942, 2526]


@pytest.mark.parametrize(
    "clock, width, label",
    [
        ("13:05:54.942", 60, "13:05:00-13:06:00"),
        ("13:05:54.942", 20, "13:05:40-13:06:00"),
        ("23:59:59.999", 7, "23:59:54-00:00:01"),
        ("25:00:00.000", 60, "01:00:00-01:01:00"),
    ],
)
def test_bucket_labels(spark, clock, width, label):
    texts = [f"{clock} [t] INFO  a.B - m"]
    assert with_interval(parse_records(lines_of(spark, texts)), width).first().time_interval == label


@pytest.mark.parametrize("width", [0, -5, 86401, None])
def test_invalid_widths_are_rejected_before_any_job(spark, width):
    with pytest.raises(ValueError):
        reports.error_interval_ranking(lines_of(spark, HAND_LOG), width)


def test_lengths_count_code_points(spark):
    texts = ["10:00:00.000 [t] INFO  a.B - a\U0001f600"]
    row = with_lengths(parse_records(lines_of(spark, texts))).first()
    assert (row.message_length, row.line_length) == (2, len(texts[0]))


def test_level_filter_is_case_sensitive(spark):
    records = parse_records(lines_of(spark, HAND_LOG))
    assert filter_level(records, "error").count() == 0
    assert filter_level(records, "ERROR").count() == 5


def test_fail_mode_fails_only_for_selected_records(spark):
    bad_match = HAND_LOG + ["noon [t] ERROR a.B - bf2bf2bf2bf2bf2"]
    bad_other = HAND_LOG + ["noon [t] ERROR a.B - nothing to see"]
    with pytest.raises(PySparkException):
        reports.level_counts_in_range(lines_of(spark, bad_match), on_bad_time="fail").collect()
    with pytest.raises(PySparkException):
        reports.error_interval_ranking(lines_of(spark, bad_match), on_bad_time="fail").collect()
    ok = reports.level_counts_in_range(lines_of(spark, bad_other), "10:00:00.000", "10:01:00.000", on_bad_time="fail")
    assert as_dict(ok, "level", "message_count") == {"ERROR": 2, "INFO": 1}
    dropped = reports.error_interval_ranking(lines_of(spark, bad_match), on_bad_time="drop")
    assert dropped.count() == 3


def test_time_range_filter_fail_and_drop(spark):
    records = parse_records(lines_of(spark, HAND_LOG + ["noon [t] INFO  a.B - m"]))
    kept = filter_time_range(records, "10:00:00.000", "10:01:00.000", on_bad_time="drop")
    assert sorted(r.line_id for r in kept.collect()) == [1, 2, 5, 6, 12, 13, 14, 15]
    with pytest.raises(PySparkException):
        filter_time_range(records, "10:00:00.000", "10:01:00.000", on_bad_time="fail").collect()


def test_per_folder_fail_drops_only_that_folder(spark):
    good = lines_of(spark, HAND_LOG, folder="good")
    bad = lines_of(spark, ["noon [t] ERROR a.B - bf2bf2bf2bf2bf2", HAND_LOG[0]], folder="bad").withColumn(
        "line_id", F.col("line_id") + 1000
    )
    rep = reports.error_interval_ranking(good.unionByName(bad), on_bad_time="fail", by=("folder",))
    assert {r.folder for r in rep.collect()} == {"good"}


def test_all_four_reports_from_one_pass_equal_the_single_reports(spark):
    lines = lines_of(spark, HAND_LOG, repeat=(2, 7))
    summary = reports.task_summary(lines, "10:00:00.000", "10:01:00.000")
    per_task = reports.reports_from_summary(summary)
    assert as_dict(per_task[1], "level", "message_count") == {"ERROR": 2, "INFO": 1}
    assert [r.time_interval for r in per_task[2].orderBy("position").collect()] == [
        "10:01:00-10:02:00",
        "23:59:00-00:00:00",
        "10:00:00-10:01:00",
    ]
    assert as_dict(per_task[3], "level", "message_count") == {"DEBUG": 3, "ERROR": 5, "INFO": 2, "WARN": 1}
    assert as_dict(per_task[4], "level", "line_length") == {"DEBUG": 35, "ERROR": 46, "INFO": 44, "WARN": 44}


def test_interval_total_is_the_same_for_every_width(spark):
    lines = lines_of(spark, HAND_LOG)
    multi = reports.multi_width_interval_counts(lines, (1, 7, 60, 3600, 86400))
    totals = {r.interval_seconds: r.total for r in multi.groupBy("interval_seconds").agg(F.sum("message_count").alias("total")).collect()}
    assert set(totals.values()) == {4}
    single = reports.error_interval_counts(lines, 7)
    want = {r.time_interval: r.message_count for r in single.collect()}
    got = {r.time_interval: r.message_count for r in multi.filter("interval_seconds = 7").collect()}
    assert got == want


def test_repartitioning_the_input_changes_nothing(spark):
    lines = lines_of(spark, HAND_LOG, repeat=(3, 4))
    a = sorted(reports.level_counts(lines).collect())
    b = sorted(reports.level_counts(lines.repartition(5)).collect())
    assert a == b


def test_malformed_line_reasons(spark):
    from logweave.plans.analysis import malformed_line_reasons

    texts = [
        "",
        "   ",
        "10:00:00.000 [t] INFO  a.B - line break",
        "    at a.B.run(B.java:7)",
        "Caused by: java.io.IOException",
        "10:00:00.000 [t] INFO  a.B no hyphen",
        "10:00:00.000 [t] TRACE a.B - trace",
        "10:00:00.000 [t]  info a.B - lower",
        "10:00:00.000 [t] INFO  - no logger",
        "10:00:00.000 [t]  INFO  - padded, no logger",
        "just text - with a hyphen",
        "10:00:00.000 [t] INFO  a.B - fine",
    ]
    got = {r.reason: r.line_count for r in malformed_line_reasons(lines_of(spark, texts)).collect()}
    assert got == {
        "blank": 2,
        "line_terminator": 1,
        "stack_trace": 2,
        "no_separator": 1,
        "unknown_level": 2,
        "no_logger": 2,
        "other": 1,
    }


def test_error_bursts_stand_out_from_the_folder_median(spark):
    from logweave.plans.analysis import error_bursts

    quiet = [f"10:{m:02d}:00.000 [t] ERROR a.B - bf2bf2bf2bf2bf2" for m in range(5)]
    burst = ["10:30:00.000 [t] ERROR a.B - bf2bf2bf2bf2bf2"] * 4
    other = lines_of(spark, ["11:00:00.000 [t] ERROR a.B - bf2bf2bf2bf2bf2"] * 2, folder="host-b").withColumn(
        "line_id", F.col("line_id") + 100
    )
    lines = lines_of(spark, quiet + burst).unionByName(other)
    rows = [(r.folder, r.time_interval, r.message_count, r.folder_median) for r in error_bursts(lines).collect()]
    assert rows == [("host-a", "10:30:00-10:31:00", 4, 1.0)]


def test_a_line_copied_into_a_third_of_all_rows_counts_once(spark):
    hot = [(1, "host-a", "app.log", 0, dt.datetime(2026, 2, 2, 10), "10:00:00.000 [t] INFO  a.B - hot")] * 3000
    rest = [
        (i, "host-a", "app.log", i, dt.datetime(2026, 2, 2, 10), f"10:00:00.000 [t] ERROR a.B - m{i}")
        for i in range(2, 6002)
    ]
    lines = spark.createDataFrame(
        hot + rest,
        "line_id long, folder string, file_name string, byte_offset long, ingest_ts timestamp_ntz, line string",
    ).repartition(6)
    assert as_dict(reports.level_counts(lines), "level", "message_count") == {"INFO": 1, "ERROR": 6000}
    plan = reports.level_counts(lines)._jdf.queryExecution().executedPlan().toString().splitlines()
    exchange = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(line_id" in line)
    assert "HashAggregate(keys=[line_id" in plan[exchange + 1]
