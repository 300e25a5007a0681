"""How long messages usually are, from small stored summaries instead of the lines.

For each folder, level and file date one quantile sketch is kept. Sketches merge, so any span of
dates and set of folders is answered from them alone. A sketch takes a few kilobytes however
many records it stands for. With ``SIZE`` entries a quantile's rank is off by less than a
hundredth of the records, and not at all for groups smaller than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import code_points
from logweave.operators.parse import parse_records
from logweave.plans.history import file_date
from logweave.settings import LOG_PATTERN
from logweave.sources.log_lines import one_row_per_line

SIZE = 1000
SHARES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def length_summaries(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """``folder``, ``level``, ``file_date``, ``record_count`` and the ``sketch`` of the message lengths; files without a date are left out."""
    measured = parse_records(lines, log_pattern).select("line_id", "folder", "level", file_date().alias("file_date"), code_points("message").alias("length"))
    dated = one_row_per_line(measured.filter("file_date is not null"))
    return dated.groupBy("folder", "level", "file_date").agg(
        F.count(F.lit(1)).alias("record_count"), F.kll_sketch_agg_bigint("length", F.lit(SIZE)).alias("sketch")
    )


def length_quantiles(summaries: DataFrame, *by: Column | str) -> DataFrame:
    """Records and the lengths ``p50``, ``p95`` and ``p99`` of each group of summaries."""
    merged = summaries.groupBy(*by).agg(F.sum("record_count").alias("record_count"), F.kll_merge_agg_bigint("sketch", F.lit(SIZE)).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return merged.select("*", *quantiles).drop("sketch")


def weekly_length_quantiles(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per level and file date, :func:`length_quantiles` of the ``days`` days that end with it."""
    dates = summaries.select("level", F.col("file_date").alias("week_end")).distinct()
    reaching = summaries.withColumn("week_end", F.explode(F.sequence("file_date", F.date_add("file_date", days - 1))))
    return length_quantiles(reaching.join(dates, ["level", "week_end"]), "level", "week_end")
