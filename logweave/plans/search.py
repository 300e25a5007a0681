"""Search log messages for words through a stored index.

New lines are written as files of bounded length, and for every file its distinct words are noted.
A search reads the notes of its own words, keeps the files that have all of them, and opens
only those.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.parse import parse_records
from logweave.plans.parts import finish_part, finished_parts, new_part, read_parts
from logweave.settings import LOG_PATTERN
from logweave.sources.log_lines import one_row_per_line

MESSAGE_SCHEMA = "line_id long, folder string, level string, message string"
WORD_SCHEMA = "word string, file string"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""ASCII letters and digits, and every character above them."""
FILE_RECORDS = 200_000
"""Messages per file: fewer make searches read less, and the index longer."""


def _words(message: Column | str) -> Column:
    """The distinct words of a message, ASCII letters in lower case."""
    lower = F.translate(message, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)))


def add_messages(lines: DataFrame, index_path: str, log_pattern: str = LOG_PATTERN, file_records: int = FILE_RECORDS) -> None:
    """Add the messages of input lines to the index at ``index_path``; what it holds already is not read."""
    spark = lines.sparkSession
    parts, part = finished_parts(spark, index_path), new_part()
    records = one_row_per_line(parse_records(lines, log_pattern).select("line_id", "folder", "level", "message"))
    messages = f"{index_path}/messages/part={part}"
    records.write.option("maxRecordsPerFile", file_records).parquet(messages)
    written = spark.read.schema(MESSAGE_SCHEMA).parquet(messages)
    words = written.select(F.explode(_words("message")).alias("word"), F.col("_metadata.file_name").alias("file")).distinct()
    # in order of words, so that a search skips the files and row groups of others
    words.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{index_path}/words/part={part}")
    finish_part(spark, index_path, len(parts) + 1, part)


def files_with_words(spark: SparkSession, index_path: str, searches: Sequence[str]) -> DataFrame:
    """``search``, its ``words``, and every ``file`` of the index that has all of them."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    asked = {search: sorted(set(re.findall(WORD, search.translate(lower)))) for search in searches}
    wanted = spark.createDataFrame([(search, words) for search, words in asked.items() if words], "search string, words array<string>")
    every = sorted({word for words in asked.values() for word in words})
    notes = read_parts(spark, f"{index_path}/words", finished_parts(spark, index_path), WORD_SCHEMA).filter(F.col("word").isin(every))
    held = wanted.select("search", "words", F.explode("words").alias("word")).join(notes, "word")
    return held.groupBy("search", "words", "file").count().filter(F.col("count") == F.size("words")).drop("count")


def search_messages(spark: SparkSession, index_path: str, searches: Sequence[str]) -> DataFrame:
    """``search``, ``line_id``, ``folder``, ``level`` and ``message`` of every message that has all words of a search.

    Words are whole words; ASCII letters match without case, others exactly, and their order does
    not matter. A search without words finds nothing. Lines that were added twice are found once.
    """
    found = files_with_words(spark, index_path, searches)
    files = [row.file for row in found.select("file").distinct().collect()]  # names of files to open
    messages = read_parts(spark, f"{index_path}/messages", finished_parts(spark, index_path), MESSAGE_SCHEMA)
    opened = messages.filter(F.col("_metadata.file_name").isin(files)).select("*", F.col("_metadata.file_name").alias("file"), _words("message").alias("own"))
    hits = opened.join(found, "file").filter(F.size(F.array_except("words", "own")) == 0)
    return hits.select("search", "line_id", "folder", "level", "message").distinct()
