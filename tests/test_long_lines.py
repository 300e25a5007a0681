"""The layout cut from the end of a line gives the fields of the whole pattern, in linear time."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from logweave.functions.patterns import full
from logweave.operators.parse import FIELDS, wellformed, with_fields
from logweave.settings import LOG_PATTERN

PIECES = ["a", "12:00:00.1", " ", "  ", "\t", " [", "[", "]", "] ", "]  ", "INFO", "WARN ", " ERROR ", " - ", "-", " -  ", "- ", "x y", "\r", "\n", "\x0b", "\u2028", "\u0085", "é"]


def test_cuts_equal_the_whole_pattern(spark):
    # lines made up at random from the parts of the layout
    rng = random.Random(7)
    plain = [p for p in PIECES if p not in ("\r", "\n", "\u2028", "\u0085")]
    lines = ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(3000)]
    for _ in range(12000):
        noise = ["".join(rng.choices(plain if rng.random() < 0.8 else PIECES, k=rng.randint(0, 3))) for _ in range(6)]
        lines.append("{}t [{}] INFO {}l{} - {}m{}".format(*noise))
    frame = spark.createDataFrame([(line,) for line in lines], "line string").repartition(8)
    groups = [F.regexp_extract("line", full(LOG_PATTERN), i + 1) for i in range(len(FIELDS))]
    matched = F.col("line").rlike(full(LOG_PATTERN))
    want = F.when(matched, F.array(*groups))
    got = F.when(F.col("level").isNotNull(), F.array(*FIELDS))
    checked = with_fields(frame).select("line", want.alias("want"), got.alias("got"), matched.alias("fits"), wellformed().alias("test"))
    assert checked.filter("fits").count() > 5000
    assert checked.filter("not (want <=> got) or fits <> test").limit(5).collect() == []


def test_long_lines_with_many_headers_parse_quickly(spark):
    header = "12:00:00.000 [main] INFO app.Service "
    malformed = header * (65_536 // len(header))
    records = [header + "- " + malformed, malformed + "- end", (header + "- ") * 1500 + "end"]
    frame = spark.createDataFrame([(malformed,), *((r,) for r in records)], "line string").coalesce(1)
    with_fields(frame.limit(0)).collect()
    begin = time.monotonic()
    rows = with_fields(frame).select("level", wellformed().alias("fits")).collect()
    assert time.monotonic() - begin < 4
    assert [(r.level, r.fits) for r in rows] == [(None, False)] + [("INFO", True)] * 3
