"""Invariants that tie the reports to each other, checked on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave import jobs
from logweave.plans import reports


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def level_counts(spark, tables_dir):
    return {r.level: r.message_count for r in jobs.level_counts(spark, tables_dir).collect()}


def test_level_counts_sum_to_the_wellformed_lines(spark, tables_dir, level_counts):
    assert sum(level_counts.values()) == jobs.wellformed_line_filter(spark, tables_dir).count()


def test_range_counts_never_exceed_level_counts(spark, tables_dir, level_counts):
    for r in jobs.level_counts_in_range(spark, tables_dir).collect():
        assert 0 < r.message_count <= level_counts[r.level]


def test_quarantine_and_records_cover_every_input_line_once(spark, tables_dir):
    scanned = {r.line_id for r in jobs.log_text_scan(spark, tables_dir).select("line_id").collect()}
    good = {r.line_id for r in jobs.wellformed_line_filter(spark, tables_dir).select("line_id").collect()}
    bad = {r.line_id for r in jobs.malformed_line_quarantine(spark, tables_dir).select("line_id").collect()}
    assert good | bad == scanned and not good & bad


def test_folder_and_share_views_agree_with_level_counts(spark, tables_dir, level_counts):
    quality = jobs.folder_parse_quality(spark, tables_dir).collect()
    assert sum(r.records for r in quality) == sum(level_counts.values())
    assert all(r.input_lines == r.records + r.malformed_lines for r in quality)
    assert sum(r.unreadable_time_records for r in quality) == jobs.bad_time_records(spark, tables_dir).count()
    share = {r.level: r.record_count for r in jobs.matching_share_by_level(spark, tables_dir).collect()}
    assert share == level_counts
    per_folder = jobs.level_counts_per_folder(spark, tables_dir).groupBy("level").agg(F.sum("message_count").alias("n"))
    assert {r.level: r.n for r in per_folder.collect()} == level_counts


def test_interval_totals_agree_across_widths_and_stages(spark, tables_dir):
    single = jobs.error_interval_counts(spark, tables_dir)
    total = single.agg(F.sum("message_count")).first()[0]
    multi = jobs.error_interval_counts_multi_width(spark, tables_dir)
    per_width = {r.interval_seconds: r.n for r in multi.groupBy("interval_seconds").agg(F.sum("message_count").alias("n")).collect()}
    assert set(per_width.values()) == {total}
    ranking = sorted(jobs.error_interval_ranking(spark, tables_dir).collect())
    assert ranking == sorted(jobs.error_interval_ranking_staged(spark, tables_dir).collect())
    by_level = jobs.level_interval_counts(spark, tables_dir).filter("level = 'ERROR'")
    errors = {r.time_interval: r.message_count for r in by_level.collect()}
    assert all(errors[r.time_interval] >= r.message_count for r in single.collect())


def test_one_pass_reports_equal_the_separate_jobs(spark, tables_dir, level_counts):
    rows = jobs.all_task_reports(spark, tables_dir).collect()
    task3 = {r.report_key: r.report_value for r in rows if r.task_no == 3}
    assert task3 == level_counts
    task4 = {r.report_key: r.report_value for r in rows if r.task_no == 4}
    assert task4 == {r.level: r.line_length for r in jobs.longest_message_line(spark, tables_dir).collect()}


def test_longest_line_is_neither_plain_maximum(spark, tables_dir):
    lengths = jobs.log_lengths(spark, tables_dir)
    longest_line = {r.level: r.m for r in lengths.groupBy("level").agg(F.max("line_length").alias("m")).collect()}
    report = {r.level: r.line_length for r in jobs.longest_message_line(spark, tables_dir).collect()}
    assert all(report[k] <= longest_line[k] for k in report)
    lines = jobs.lines_of(spark, tables_dir)
    matching = {r.level: r.line_length for r in reports.longest_message_line(lines, reports.MESSAGE_PATTERN).collect()}
    assert matching != report
