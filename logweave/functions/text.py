"""Column helpers for file paths and line text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_final_cr(line: Column | str) -> Column:
    """Remove one final carriage return, as a text reader does for CRLF files."""
    return F.regexp_replace(_c(line), r"\r\z", "")


def file_name_of(path: Column | str) -> Column:
    """The part of a path after its last ``/`` (the whole path when it has none)."""
    return F.substring_index(_c(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """The part of a path before its last ``/`` (empty when it has none)."""
    return F.regexp_extract(_c(path), r"\A([\s\S]*)/", 1)


def is_visible_file(path: Column | str) -> Column:
    """False for hidden or temporary files, whose names start with ``_`` or ``.``.

    Folder readers skip such files, so their lines belong to no log.
    """
    name = file_name_of(path)
    return ~(name.startswith("_") | name.startswith("."))


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts one), as a long."""
    return F.length(_c(text)).cast("long")


def source_path() -> Column:
    """The path of the file a row was read from, with blanks and non-ASCII letters as they are on disk."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
