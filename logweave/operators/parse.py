"""Parse raw lines into log records.

A line is *well-formed* when the log layout matches all of it under Java regex
rules (``.`` stops at line terminators such as U+2028, ``\\s`` is ASCII white
space, case counts). Its five groups are taken under Java's greedy, leftmost
rules, so when a message quotes another log header the last header wins and the
message keeps trailing blanks.

Matched as one pattern, the default layout backtracks over every pair of headers
and hyphens in a line, which takes minutes on a long line that quotes many. Greedy
groups mean "the last place that works", so such a line is cut from its end instead:
at the last spaced hyphen, then at the last level before it, then at the last
bracket before that. Each cut is linear in the line's length and the fields are the
same. This holds where ``.`` matches every character; a line with a carriage
return or newline inside is matched as one pattern, and one with any other line
terminator is never well-formed. Other layouts are tested first and split after.

The cuts are computed in projections beneath a generator, so filters on the parsed
fields are not pushed below it and never run them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.patterns import full
from logweave.settings import LOG_PATTERN

FIELDS = ("time_text", "thread", "level", "logger", "message")

# The default layout in three cuts, from the end of the line to its start. Their blanks
# are white space without line ends, so no cut matches a line that has one.
_BLANK = r"[ \t\x0B\f]"
MESSAGE_CUT = rf"(.+){_BLANK}-{_BLANK}+(.+)"
LEVEL_CUT = rf"(.+)\]{_BLANK}+(WARN|ERROR|DEBUG|INFO){_BLANK}+(.+)"
THREAD_CUT = rf"(.+){_BLANK}\[(.+)"

_NEVER = r"[\u0085\u2028\u2029]"
_BREAK = r"[\r\n]"


def _groups(text: Column, pattern: str, count: int) -> Column:
    """The groups of a full match as an array; the text alone when ``pattern`` does not match.

    No group may span a line break (true of any group built from ``.``).
    """
    joined = "\n".join(f"${i + 1}" for i in range(count))
    return F.split(F.regexp_replace(text, full(pattern), joined), "\n", count)


def _broken(text: Column) -> Column:
    """True for a line that has line ends inside and may still be well-formed."""
    return text.rlike(_BREAK) & ~text.rlike(_NEVER)


def wellformed(line: Column | str = "line", log_pattern: str = LOG_PATTERN) -> Column:
    """True when ``log_pattern`` matches the whole line."""
    text = F.col(line) if isinstance(line, str) else line
    test = text.rlike(full(log_pattern))
    if log_pattern != LOG_PATTERN:
        return test
    before_hyphen = F.regexp_extract(text, full(MESSAGE_CUT), 1)
    before_level = F.regexp_extract(before_hyphen, full(LEVEL_CUT), 1)
    return before_level.rlike(full(THREAD_CUT)) | (_broken(text) & test)


def keep_wellformed(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Keep lines the layout matches in full; others vanish silently."""
    return lines.filter(wellformed("line", log_pattern))


def malformed(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Lines the layout does not match: blanks, stack traces, unknown levels and the like."""
    return lines.filter(~wellformed("line", log_pattern))


def with_fields(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Every line with the five fields of the layout, all NULL when the line is not well-formed.

    ``log_pattern`` must have the five groups in this order; none of them may
    span a line break (true of any group built from ``.``).
    """
    text = F.col("line")
    whole = F.when(text.rlike(full(log_pattern)), _groups(text, log_pattern, len(FIELDS)))
    if log_pattern == LOG_PATTERN:
        staged = lines.withColumn("_tail", _groups(text, MESSAGE_CUT, 2))
        staged = staged.withColumn("_middle", F.when((F.size("_tail") == 2) & ~text.contains("\n"), _groups(F.get("_tail", F.lit(0)), LEVEL_CUT, 3)))
        staged = staged.withColumn("_start", F.when(F.size("_middle") == 3, _groups(F.get("_middle", F.lit(0)), THREAD_CUT, 2)))
        cut = F.concat("_start", F.slice("_middle", 2, 2), F.slice("_tail", 2, 1))
        groups = F.when(F.size("_start") == 2, cut).when(_broken(text), whole)
        staged = staged.withColumn("_groups", groups).drop("_tail", "_middle", "_start")
    else:
        staged = lines.withColumn("_groups", whole)
    g = F.col("_groups")
    fields = F.struct(*[g.getItem(i).alias(name) for i, name in enumerate(FIELDS)])
    return staged.select("*", F.inline(F.array(fields))).drop("_groups")


def parse_records(lines: DataFrame, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Well-formed lines with ``time_text``, ``thread``, ``level``, ``logger``, ``message``.

    Fields are neither trimmed nor typed.
    """
    return with_fields(lines, log_pattern).filter(F.col("level").isNotNull())
