"""Properties on generated logs, checked against a brute-force reading in Python.

The generated lines are made up for the test. They use ASCII without line
terminators or control characters, where Python's and Java's regex classes agree.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.plans import reports
from logweave.settings import LOG_PATTERN, MESSAGE_PATTERN

TIMES = st.sampled_from(["10:00:00.000", "23:59:59.999", "25:00:00.5", "7:3:9.1", "noon", "2026-02-03 10:00:00,123"])
LEVELS = st.sampled_from(["INFO ", "ERROR", "WARN ", "DEBUG", "TRACE", "info "])
WORDS = st.sampled_from(["bf2", "K7m", "x", "-", " - ", "[q]", "ERROR", "a.B", "  ", "ag1", "Z9w"])
MESSAGES = st.lists(WORDS, min_size=0, max_size=12).map("".join)
LINES = st.one_of(
    st.builds(lambda t, lv, lg, m: f"{t} [th] {lv} {lg} - {m}", TIMES, LEVELS, st.sampled_from(["a.B", "", "x y"]), MESSAGES),
    MESSAGES,
)


def brute_force(texts):
    levels, in_range, longest = {}, {}, {}
    for text in texts:
        m = re.fullmatch(LOG_PATTERN, text)
        if not m:
            continue
        level, message = m.group(3), m.group(5)
        levels[level] = levels.get(level, 0) + 1
        clock = re.match(r"[ \t]*(\d+):(\d+):(\d+)\.(\d+)", m.group(1))
        if re.fullmatch(MESSAGE_PATTERN, message) and clock:
            h, mi, s, f = (int(g) for g in clock.groups())
            if 36000000 <= ((h * 60 + mi) * 60 + s) * 1000 + f <= 86399999:
                in_range[level] = in_range.get(level, 0) + 1
        key = (len(message), len(text))
        longest[level] = max(longest.get(level, key), key)
    return levels, in_range, {k: v[1] for k, v in longest.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINES, min_size=1, max_size=40))
def test_reports_match_brute_force(spark, texts):
    rows = [(i, "h", "a.log", i, dt.datetime(2026, 2, 2), t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(
        rows + rows[:3],
        "line_id long, folder string, file_name string, byte_offset long, ingest_ts timestamp_ntz, line string",
    )
    levels, in_range, longest = brute_force(texts)
    summary = reports.reports_from_summary(reports.task_summary(lines, "10:00:00.000", "23:59:59.999"))
    assert {r.level: r.message_count for r in summary[3].collect()} == levels
    assert {r.level: r.message_count for r in summary[1].collect()} == in_range
    assert {r.level: r.line_length for r in summary[4].collect()} == longest
    total = reports.level_counts(lines).groupBy().sum("message_count").first()[0] or 0
    assert total == sum(levels.values())


def read_clock(text):
    """The time-of-day rule read by hand: NULL when unreadable or too large for a long."""
    m = re.match(r"[ \t]*([0-9]+):([0-9]+):([0-9]+)\.([0-9]+)", text)
    if not m:
        return None
    h, mi, s, f = (int(g) for g in m.groups())
    value = ((h * 60 + mi) * 60 + s) * 1000 + f
    return value if value < 2**63 and max(h, mi, s, f) < 2**63 else None


CLOCK_PARTS = st.sampled_from(["0", "5", "07", "23", "59", "999", "25", "47", "123456789012345678901", ""])
CLOCKS = st.builds(
    lambda lead, h, m, s, f, sep, tail: f"{lead}{h}:{m}:{s}{sep}{f}{tail}",
    st.sampled_from(["", " ", "\t", "  \t", "x"]),
    CLOCK_PARTS, CLOCK_PARTS, CLOCK_PARTS, CLOCK_PARTS,
    st.sampled_from([".", ",", ":"]),
    st.sampled_from(["", " trailing", ".5", ":00"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CLOCKS, min_size=1, max_size=30))
def test_clock_reading_matches_the_rule(spark, texts):
    from logweave.functions.clock import time_of_day_ms

    df = spark.createDataFrame([(t,) for t in texts], "time_text string")
    got = [r.ms for r in df.select(time_of_day_ms("time_text").alias("ms")).collect()]
    assert got == [read_clock(t) for t in texts]


def label_by_hand(time_ms, width_s):
    """Bucket start and HH:mm:ss-HH:mm:ss label of a time, by the rule read by hand."""
    w = width_s * 1000
    start = (time_ms - time_ms % w) % 86_400_000
    end = (start + w) % 86_400_000

    def clock(ms):
        s = ms // 1000
        return f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"

    return start, f"{clock(start)}-{clock(end)}"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(min_value=0, max_value=48 * 3_600_000 - 1), min_size=1, max_size=40),
    st.sampled_from([1, 7, 13, 20, 60, 61, 300, 3599, 3600, 86_399, 86_400]),
)
def test_buckets_match_the_rule(spark, times, width):
    from pyspark.sql import functions as F

    from logweave.functions.clock import bucket_start_ms, interval_label

    df = spark.createDataFrame([(t,) for t in times], "time_ms long")
    rows = df.select(bucket_start_ms("time_ms", width).alias("b")).select(
        "b", interval_label(F.col("b"), width).alias("label")
    ).collect()
    assert [(r.b, r.label) for r in rows] == [label_by_hand(t, width) for t in times]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(1, 4), st.integers(0, 9), st.integers(0, 50)), min_size=1, max_size=80, unique=True),
    st.integers(1, 9),
)
def test_group_rank_equals_a_window(spark, rows, slices):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from logweave.operators.aggregate import interval_order, rank_in_groups

    df = spark.createDataFrame(
        [(g, f"{k:02d}:00:00-{k:02d}:01:00", c) for g, k, c in rows],
        "run_id long, time_interval string, message_count long",
    ).distinct()
    order = interval_order()
    got = rank_in_groups(df, ("run_id",), order, num_partitions=slices)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("run_id").orderBy(*order)))
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())
