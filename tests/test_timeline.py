"""Merged logs and lost lines where files span several cells; all log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logweave.plans import timeline
from logweave.sources.log_lines import input_lines


@pytest.fixture(autouse=True)
def small_cells(monkeypatch):
    monkeypatch.setattr(timeline, "CELL_BYTES", 64)


def _shipped(spark, files: dict[str, list[str]], lost=()):
    rows, line_id = [], 0
    for path, texts in files.items():
        at = 0
        for text in texts:
            line_id += 1
            if line_id not in lost:
                rows.append((line_id, "h", path, at, dt.datetime(2026, 2, 3), text))
            at += len(text.encode()) + 1
    return spark.createDataFrame(rows + rows[:2], "line_id long, host string, file_path string, byte_offset long, ingest_ts timestamp_ntz, line string")


def test_traces_stay_below_their_record_across_cells(spark, scratch):
    trace = [f"  at frame {i} of a long stack trace" for i in range(8)]
    files = {
        "a/x.2026-02-03.log": ["begin", "10:00:02.000 [t] ERROR a.B - ü", *trace, "10:00:01.000 [t] INFO a.B - late"],
        "b/y.2026-02-03.log": ["10:00:01.500 [t] INFO a.B - other", "25:00:00.000 [t] INFO a.B - no time of that day"],
    }
    merged = timeline.merged_log(input_lines(_shipped(spark, files)))
    want = [files["a/x.2026-02-03.log"][-1], *files["b/y.2026-02-03.log"], *files["a/x.2026-02-03.log"][1:-1], "begin"]
    rows = sorted(merged.collect())
    assert [(r.position, r.line) for r in rows] == list(enumerate(want, 1))
    assert rows[-1].log_time is None and rows[2].log_time == dt.datetime(2026, 2, 3, 10, 0, 1, 500_000)
    timeline.write_merged_log(merged, os.path.join(scratch, "merged"))
    names = sorted(name for name in os.listdir(os.path.join(scratch, "merged")) if name.endswith(".txt"))
    assert "".join(open(os.path.join(scratch, "merged", name), encoding="utf-8").read() for name in names) == "\n".join(want) + "\n"


def test_numbering_does_not_shuffle_the_lines_again(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a log of many files
    try:
        merged = timeline.merged_log(input_lines(_shipped(spark, {"a/x.log": ["10:00:01.000 [t] INFO a.B - one", "two"]})))
        merged.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert [r.line for r in sorted(merged.collect())] == ["10:00:01.000 [t] INFO a.B - one", "two"]


def test_lost_lines_leave_gaps(spark):
    files = {"a/x.log": ["y" * 99, "ü" * 10, "z" * 9, "w" * 9, "", "v" * 200, "u"], "a/whole.log": ["1", "2"], "a/_hidden": ["1"]}
    rows = {r.file_path: tuple(r)[1:] for r in timeline.lost_line_audit(_shipped(spark, files, lost=(2, 4, 5))).collect()}
    assert rows == {"a/x.log": (4, 100 + 21 + 10 + 10 + 1 + 201 + 2, 21 + 11, 2, 100), "a/whole.log": (2, 4, 0, 0, None)}
