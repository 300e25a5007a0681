"""Stored interval counts: ``label<sep>count`` lines written by the first stage.

A stored line is valid when the counts pattern matches all of it and the count
fits a signed 64-bit integer. Everything else (headers, blank lines, other
separators, signs, trailing blanks, one-digit hours, junk of checksum files) is
dropped silently, as the ranking stage has always done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.patterns import full
from logweave.functions.text import is_visible_file
from logweave.settings import DEFAULT_SEP, check_sep, counts_pattern


def parse_count_lines(lines: DataFrame, sep: str = DEFAULT_SEP, line_col: str = "line") -> DataFrame:
    """Keep valid count lines and type them as ``time_interval`` and ``message_count``.

    Other columns of ``lines`` are kept; the text column is replaced.
    """
    pattern = full(counts_pattern(check_sep(sep)))
    text = F.col(line_col)
    count = F.regexp_extract(text, pattern, 2).try_cast("long")
    others = [c for c in lines.columns if c != line_col]
    return (
        lines.filter(text.rlike(pattern))
        .select(
            *others,
            F.regexp_extract(text, pattern, 1).alias("time_interval"),
            count.alias("message_count"),
        )
        .filter(F.col("message_count").isNotNull())
    )


def stored_count_lines(table: DataFrame) -> DataFrame:
    """Rows of a stored-counts table (``run_id``, ``file_path``, ``line``) of visible files only."""
    return table.filter(is_visible_file("file_path"))


def read_count_folder(spark: SparkSession, path: str, sep: str = DEFAULT_SEP) -> DataFrame:
    """Valid counts of the visible files of a stored folder, with the file each came from."""
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
    return parse_count_lines(text, sep)


def distinct_counts(counts: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Collapse identical (label, count) rows, within each group, without summing.

    A label stored with two different counts keeps both rows; a file copied
    under a second name adds nothing.
    """
    return counts.select(*group_cols, "time_interval", "message_count").distinct()
