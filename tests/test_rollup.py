"""Report totals by arrival day: any order of batches, and repeated ones, give the same reports."""

from __future__ import annotations

import datetime as dt
import os

from logweave.plans.rollup import add_arrivals, reports_by_day

# Made up for the tests.
MATCH = "bf2bf2bf2bf2bf2"


def _lines(spark, day: int, texts: list[str], first_id: int):
    rows = [(first_id + i, "h", dt.datetime(2026, 2, day, 12), text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "line_id long, folder string, ingest_ts timestamp_ntz, line string")


def test_batches_in_any_order_and_repeated(spark, scratch):
    early = [f"23:25:00.000 [t] ERROR a.B - {MATCH}", "23:25:00.000 [t] INFO a.B - a long message", "not a record"]
    late = [f"23:25:30.000 [t] ERROR a.B - {MATCH} and more", f"x [t] ERROR a.B - {MATCH}"]
    batches = {
        "half": _lines(spark, 2, early[:1], 0),
        "first": _lines(spark, 2, early, 0),
        "blank": _lines(spark, 3, ["", " "], 10),
        "last": _lines(spark, 4, late, 20),
    }
    want = {
        (day, task, key, value)
        for days, rows in (
            ((2, 3), [(1, "ERROR", 1), (2, "23:25:00-23:26:00", 1), (3, "ERROR", 1), (3, "INFO", 1), (4, "ERROR", len(early[0])), (4, "INFO", len(early[1]))]),
            ((4,), [(1, "ERROR", 2), (2, "23:25:00-23:26:00", 2), (3, "ERROR", 3), (3, "INFO", 1), (4, "ERROR", len(late[0])), (4, "INFO", len(early[1]))]),
        )
        for day in days
        for task, key, value in rows
    }
    for number, order in enumerate((["half", "first", "blank", "last"], ["last", "first", "last", "half", "blank", "first"])):
        path = os.path.join(scratch, f"totals{number}")
        for name in order:
            add_arrivals(batches[name], path)
        rows = reports_by_day(spark, path).collect()
        assert {(r.as_of_date.day, r.task_no, r.report_key, r.report_value) for r in rows} == want and len(rows) == len(want)
