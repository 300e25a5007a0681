"""Reports over log lines rendered from the events table, against known results.

The lines are made up for the test: each event becomes a log line whose level,
logger, message tokens and padding follow from its id, type and user, with
stack-trace lines, an unknown level, long loggers with short messages and
second hyphens mixed in. The expected values were worked out independently for
these exact lines.
"""

from __future__ import annotations

import pytest

from logweave.operators.filters import filter_message
from logweave.operators.parse import keep_wellformed, parse_records
from logweave.plans import reports

RENDER_SQL = """
SELECT event_id AS line_id, 'events' AS folder, CASE WHEN event_id % 50 = 49
  THEN '    at app.Worker.run(Worker.java:' || CAST(user_id AS STRING) || ')'
  ELSE date_format(ts, 'HH:mm:ss.SSS') || ' [worker-' || CAST(user_id AS STRING) || '] '
    || CASE WHEN event_id % 97 = 96 THEN 'TRACE'
            WHEN event_type = 'error' THEN 'ERROR'
            WHEN event_type = 'purchase' THEN 'WARN '
            WHEN event_type = 'signup' THEN 'DEBUG'
            ELSE 'INFO ' END
    || ' app.' || CASE WHEN event_id % 9 = 1 THEN repeat('sub.', 20) ELSE '' END
    || event_type || ' - ' || props || ' '
    || repeat(CASE WHEN user_id % 2 = 0 THEN 'bf2' ELSE 'K7m' END, CAST(event_id % 9 AS INT))
    || repeat('x', CAST(event_id % 53 + CASE WHEN event_id % 9 = 0 THEN 40 ELSE 0 END AS INT))
    || CASE WHEN event_id % 31 = 30 THEN ' - retried' ELSE '' END
  END AS line
FROM events
"""

# Per scale: line count, well-formed lines, matching messages, task 1 to 4 per level
# (DEBUG, ERROR, INFO, WARN; None when absent), task 2 rows, total and first line,
# task 2 rows at 7 s, and task 4 over matching messages only.
EXPECTED = {
    "sf0.001": dict(
        lines=1000, wellformed=970, matching=417,
        task1=(None, 1, 1, 1), task3=(194, 194, 386, 196), task4=(144, 140, 144, 147), task4m=(125, 124, 128, 130),
        task2_rows=77, task2_total=78, task2_first=("17:42:00-17:43:00", 2), task2_rows_7s=78,
    ),
    "sf0.01": dict(
        lines=10000, wellformed=9699, matching=4172,
        task1=(11, 6, 14, 13), task3=(1944, 1955, 3875, 1925), task4=(147, 145, 146, 149), task4m=(131, 130, 130, 133),
        task2_rows=634, task2_total=826, task2_first=("16:34:00-16:35:00", 5), task2_rows_7s=805,
    ),
}
LEVELS = ("DEBUG", "ERROR", "INFO", "WARN")


def per_level(df, value):
    got = {r.level: r[value] for r in df.collect()}
    return tuple(got.get(level) for level in LEVELS)


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_reports_over_rendered_events(spark, data_dir, scale):
    want = EXPECTED[scale]
    spark.read.parquet(f"{data_dir}/{scale}/events.parquet").createOrReplaceTempView("events")
    lines = spark.sql(RENDER_SQL)
    assert lines.count() == want["lines"]
    assert keep_wellformed(lines).count() == want["wellformed"]
    assert filter_message(parse_records(lines)).count() == want["matching"]
    assert per_level(reports.level_counts_in_range(lines), "message_count") == want["task1"]
    assert per_level(reports.level_counts(lines), "message_count") == want["task3"]
    assert per_level(reports.longest_message_line(lines), "line_length") == want["task4"]
    matching = reports.longest_message_line(lines, reports.MESSAGE_PATTERN)
    assert per_level(matching, "line_length") == want["task4m"]
    ranking = reports.error_interval_ranking(lines).orderBy("position").collect()
    assert len(ranking) == want["task2_rows"]
    assert sum(r.message_count for r in ranking) == want["task2_total"]
    assert (ranking[0].time_interval, ranking[0].message_count) == want["task2_first"]
    assert reports.error_interval_ranking(lines, 7).count() == want["task2_rows_7s"]
