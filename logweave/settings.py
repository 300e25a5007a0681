"""Default parameters of the log reports and their validation.

Every report takes these as keyword arguments; the defaults below reproduce the
classic behaviour of the four log reports.
"""

from __future__ import annotations

# Layout of one log line: time text, [thread], level, logger, spaced hyphen, message.
# The five groups, in this order, are time_text, thread, level, logger, message.
LOG_PATTERN = r"(.+)\s\[(.+)\]\s+(WARN|ERROR|DEBUG|INFO)\s+(.+)\s+-\s+(.+)\s*"

# A message of interest holds a run of at least five adjacent tokens, each either
# [a-c][e-g][0-3] or [A-Z][5-9][f-w]; the upper bound of 15 has no effect.
MESSAGE_PATTERN = r"(.*)([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}(.*)"

# Default closed time-of-day range of the range report (task 1).
DEFAULT_START = "23:20:35.679"
DEFAULT_END = "23:33:43.717"

# Default bucket width in seconds and level of the interval ranking (task 2).
DEFAULT_INTERVAL_SECONDS = 60
DEFAULT_LEVEL = "ERROR"

# Default separator of report lines.
DEFAULT_SEP = ","

# The four levels the default layout accepts, in report (code point) order.
LEVELS = ("DEBUG", "ERROR", "INFO", "WARN")

ON_BAD_TIME = ("fail", "drop")

DAY_MS = 86_400_000
MAX_INTERVAL_SECONDS = 86_400


def counts_pattern(sep: str = DEFAULT_SEP) -> str:
    """Pattern of one stored interval-count line: label, separator, decimal count.

    The separator is quoted so any text can serve as one, and the pattern always
    follows the separator the counts were written with.
    """
    label = r"([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2})"
    return label + quote_regex(sep) + r"([0-9]+)"


def quote_regex(text: str) -> str:
    """Quote text for a Java regex so every character stands for itself."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def check_interval_seconds(interval_seconds) -> int:
    """Reject bucket widths outside 1 to 86,400 seconds before any job starts."""
    if interval_seconds is None or isinstance(interval_seconds, bool):
        raise ValueError(f"interval_seconds must be an integer, got {interval_seconds!r}")
    width = int(interval_seconds)
    if width != interval_seconds or not 1 <= width <= MAX_INTERVAL_SECONDS:
        raise ValueError(
            f"interval_seconds must lie between 1 and {MAX_INTERVAL_SECONDS}, got {interval_seconds!r}"
        )
    return width


def check_on_bad_time(on_bad_time: str) -> str:
    if on_bad_time not in ON_BAD_TIME:
        raise ValueError(f"on_bad_time must be 'fail' or 'drop', got {on_bad_time!r}")
    return on_bad_time


def check_sep(sep: str) -> str:
    if not isinstance(sep, str) or sep == "" or "\n" in sep or "\r" in sep:
        raise ValueError(f"sep must be non-empty text without line breaks, got {sep!r}")
    return sep
