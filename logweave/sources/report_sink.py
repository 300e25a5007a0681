"""Two-column text reports: ``key<sep>value`` lines, no header, no quoting.

The text writer is used rather than CSV so a separator such as ``:`` is never
quoted. Lines keep one total order across any number of output files: rows are
range-partitioned on the report order and sorted within each partition, so part
files read in name order give the report in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.settings import DEFAULT_SEP, check_sep


def report_line(key: Column | str, value: Column | str, sep: str = DEFAULT_SEP) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k.cast("string"), F.lit(check_sep(sep)), v.cast("string"))


def with_positions(report: DataFrame, order: list[Column], partition_by: list[str] | None = None) -> DataFrame:
    """Add ``position``, the 1-based line number in report order.

    Reports hold at most one row per level or per bucket of a day (86,400 at a
    width of one second), so numbering them in one ordered window is bounded.
    """
    window = Window.orderBy(*order)
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(*order)
    return report.withColumn("position", F.row_number().over(window).cast("long"))


def write_report(
    report: DataFrame,
    path: str,
    key: str,
    value: str,
    order: list[Column],
    sep: str = DEFAULT_SEP,
    num_files: int = 1,
) -> None:
    """Write ``key<sep>value`` lines to a new folder ``path`` in one total order.

    Refuses a folder that already exists.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    lines = (
        report.repartitionByRange(num_files, *order)
        .sortWithinPartitions(*order)
        .select(report_line(key, value, sep).alias("value"))
    )
    lines.write.mode("errorifexists").text(path)


def write_numbered_reports(
    lines: DataFrame, path: str, report_col: str, sep: str = DEFAULT_SEP, num_files: int | None = None
) -> None:
    """Write several numbered reports in one job, each to ``path/<report_col>=<value>``.

    ``lines`` holds ``report_col``, ``position``, ``report_key`` and
    ``report_value``. Range partitioning on (report, position) keeps every
    report's lines in order across its part files.
    """
    order = [F.col(report_col).asc(), F.col("position").asc()]
    n = num_files or max(1, lines.sparkSession.sparkContext.defaultParallelism)
    (
        lines.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(report_col, report_line("report_key", "report_value", sep).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(report_col)
        .text(path)
    )
