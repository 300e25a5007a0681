"""Readers for raw log lines.

Two inputs give the same ``Lines`` shape (``folder``, ``file_name``, ``line`` and,
when the collector provides them, ``line_id``, ``byte_offset``, ``ingest_ts``):

* the shipped log table a log collector writes (one row per shipped line, with
  redelivered copies repeating a ``line_id``), and
* folders of plain log files, read as a folder reader sees them.

Both keep only lines of visible files (names not starting with ``_`` or ``.``)
and remove one final carriage return, as a text reader does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import file_name_of, folder_of, is_visible_file, source_path, strip_final_cr

# Schema of the shipped log table, read as declared and never inferred.
SHIPPED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_shipped_lines(spark: SparkSession, path: str) -> DataFrame:
    """The shipped log table at ``path`` (Parquet), with its fixed schema."""
    return spark.read.schema(SHIPPED_SCHEMA).parquet(path)


def input_lines(shipped: DataFrame) -> DataFrame:
    """Lines of visible files with their folder and file name, final CR removed.

    Redelivered copies are kept here: they are identical rows, so callers drop
    them with :func:`one_row_per_line` after narrowing to the columns they need,
    which keeps the de-duplicating shuffle small.
    """
    return shipped.filter(is_visible_file("file_path")).select(
        "line_id",
        folder_of("file_path").alias("folder"),
        file_name_of("file_path").alias("file_name"),
        "byte_offset",
        "ingest_ts",
        strip_final_cr("line").alias("line"),
    )


def one_row_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per physical line (``line_id``) when the input has line ids.

    Rows equal in ``line_id`` are copies, equal in every column and so in every
    column derived from them; de-duplicating on all columns of the (narrowed)
    rows therefore keeps one row per ``line_id``. Grouping on all columns needs
    no per-group buffer, so Spark plans a hash aggregate rather than a sort, and
    an input already hash-partitioned on ``line_id`` needs no further shuffle.
    Ids are spread evenly, so a host shipping a large share of lines skews nothing.
    """
    if "line_id" not in df.columns:
        return df
    return df.dropDuplicates()


def log_text_scan(shipped: DataFrame) -> DataFrame:
    """One row per physical line of every visible log file, text untouched but the final CR."""
    return one_row_per_line(input_lines(shipped)).select(
        "line_id", "folder", "file_name", "byte_offset", "line"
    )


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the plain log files under ``path`` (a folder, file or glob).

    Spark's text reader skips hidden files, reads gzip by extension and splits
    on LF, CRLF or CR. The result has ``folder``, ``file_name`` and ``line``.
    """
    source = source_path()
    return spark.read.text(path).select(
        folder_of(source).alias("folder"),
        file_name_of(source).alias("file_name"),
        F.col("value").alias("line"),
    )
