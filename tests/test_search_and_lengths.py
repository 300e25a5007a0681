"""The word index opens only files that can match, and length summaries stay within their error."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from logweave.plans.lengths import SIZE, length_quantiles, length_summaries, weekly_length_quantiles
from logweave.plans.search import add_messages, files_with_words, search_messages


def _lines(spark, messages, first_id=0, folder="h"):
    """Log lines made up for the tests, each with the file date given with its message."""
    rows = [(first_id + i, folder, f"app.{day}.log", f"10:00:00.000 [t] INFO a.B - {message}") for i, (day, message) in enumerate(messages)]
    return spark.createDataFrame(rows, "line_id long, folder string, file_name string, line string")


def test_searches_open_only_files_with_all_words(spark, scratch):
    path = os.path.join(scratch, "index")
    first = _lines(spark, [(1, m) for m in ("lock timeout-lock", "locked timeout", "Öl GRÖßE", "größe")]).coalesce(1)
    second = _lines(spark, [(1, m) for m in ("Timeout of LOCK", "a lock", "🙂x")], first_id=10).coalesce(1)
    add_messages(first, path)
    add_messages(second.union(second), path)
    add_messages(first.limit(1), path)

    def found(*searches):
        return sorted((r.search, r.line_id) for r in search_messages(spark, path, searches).collect())

    assert found("timeout lock", "timeout lock", "LOCK lock a", "--", "") == [("LOCK lock a", 11), ("timeout lock", 0), ("timeout lock", 10)]
    assert found("grÖße", "🙂X", "none") == [("grÖße", 2), ("🙂X", 12)]
    assert files_with_words(spark, path, ["größe"]).count() == 1
    # a file that cannot match is not opened: searches work without it
    other = files_with_words(spark, path, ["öl", "Öl"]).first().file
    damaged = next(os.path.join(folder, other) for folder, _, names in os.walk(path) if other in names)
    with open(damaged, "r+b") as out:
        out.write(b"x" * os.path.getsize(damaged))
    assert found("a lock") == [("a lock", 11)]


def test_length_quantiles_stay_within_a_hundredth(spark):
    rng = random.Random(7)
    lengths = {f"2026-02-{day:02}": [int(rng.lognormvariate(4, 1)) + 1 for _ in range(4000)] for day in range(1, 11)}
    lengths["none"] = [5] * 10
    parts = [_lines(spark, [(day, "x" * n) for n in own[i::2]], 100_000 * k + 50_000 * i, f"h{i}") for k, (day, own) in enumerate(lengths.items()) for i in (0, 1)]
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.union(part)
    summaries = length_summaries(lines).cache()
    assert summaries.count() == 20 and summaries.agg(F.max(F.length("sketch"))).first()[0] < 32 * SIZE

    def check(row, values):
        assert row.record_count == len(values) and row.p50 <= row.p95 <= row.p99
        for share, length in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert length in values
            assert sum(v < length for v in values) <= (share + 0.01) * len(values)
            assert sum(v <= length for v in values) >= (share - 0.01) * len(values)

    weeks = weekly_length_quantiles(summaries).collect()
    assert len(weeks) == 10
    for row in weeks:
        span = [str(row.week_end - dt.timedelta(days=i)) for i in range(7)]
        check(row, [n for day in span for n in lengths.get(day, [])])
    one = length_quantiles(summaries.filter("folder = 'h1' and file_date >= '2026-02-09'"), "folder").first()
    check(one, [n for day in ("2026-02-09", "2026-02-10") for n in lengths[day][1::2]])
    summaries.unpersist()
