"""Physical plans: no Python in the data path, partial aggregation before shuffles, few regex copies."""

from __future__ import annotations

import re

import pytest

from logweave import jobs
from logweave.plans import analysis, reports
from logweave.settings import LOG_PATTERN


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def report_plans(spark, tables_dir):
    lines = jobs.lines_of(spark, tables_dir)
    return {
        "level_counts": reports.level_counts(lines),
        "level_counts_in_range": reports.level_counts_in_range(lines, on_bad_time="fail"),
        "error_interval_ranking": reports.error_interval_ranking(lines, on_bad_time="fail"),
        "longest_message_line": reports.longest_message_line(lines),
        "task_summary": reports.task_summary(lines),
        "folder_parse_quality": analysis.folder_parse_quality(lines),
        "multi_width": reports.multi_width_interval_counts(lines),
    }


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    return {name: plan_of(df) for name, df in report_plans(spark, f"{data_dir}/sf0.001").items()}


@pytest.mark.parametrize(
    "name",
    ["level_counts", "level_counts_in_range", "error_interval_ranking", "longest_message_line", "task_summary",
     "folder_parse_quality", "multi_width"],
)
def test_no_python_evaluation(plans, name):
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plans[name])


@pytest.mark.parametrize("name", ["level_counts", "longest_message_line", "task_summary", "folder_parse_quality"])
def test_grouping_exchanges_follow_a_partial_aggregate(plans, name):
    lines = plans[name].splitlines()
    checked = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and "REPARTITION_BY_NUM" not in line:
            checked += 1
            below = lines[i + 1]
            partial = "partial_" in below or "functions=[]" in below
            assert "HashAggregate(keys=" in below and partial, (name, line, below)
    assert checked > 0


@pytest.mark.parametrize("name", ["level_counts", "error_interval_ranking", "task_summary", "folder_parse_quality"])
def test_layout_regex_is_evaluated_at_most_twice(plans, name):
    needle = LOG_PATTERN[:20]
    assert plans[name].count(needle) <= 2, plans[name]


def test_scan_reads_only_needed_columns(plans):
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plans["level_counts"]).group(1)
    assert "ingest_ts" not in schema and "host" not in schema and "byte_offset" not in schema
