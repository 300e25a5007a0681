"""Whole-string regex predicates under Java regex rules.

Spark's ``rlike`` searches for a match anywhere; the reports need the pattern to
match the whole text, so every pattern is anchored with ``\\A`` and ``\\z``
(``$`` would also accept a final line terminator).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def full(pattern: str) -> str:
    """Anchor a pattern so it must match the whole string. A quotation left open (``\\Q``) ends with the pattern."""
    if r"\Q" in re.sub(r"\\Q.*?\\E|\\[^Q]", "", pattern, flags=re.DOTALL):
        pattern += r"\E"
    return r"\A(?:" + pattern + r")\z"


def matches_fully(col: Column | str, pattern: str) -> Column:
    """True when ``pattern`` matches all of ``col`` (Java regex, case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(full(pattern))
