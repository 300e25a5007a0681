"""logweave: log analytics on Spark.

Turns raw application log lines into typed records and reports: records per
level, pattern matches per level in a time-of-day range, time-of-day buckets
ranked by error count, and the length of the line carrying each level's longest
message. Every step is a DataFrame-to-DataFrame function built from Spark's
built-in expressions, so the same code runs on a laptop or a cluster.
"""

from logweave.operators.derive import with_interval, with_lengths, with_offset, with_time
from logweave.operators.filters import filter_level, filter_message, filter_time_range
from logweave.operators.parse import keep_wellformed, malformed, parse_records
from logweave.plans.reports import (
    error_interval_counts,
    error_interval_ranking,
    level_counts,
    level_counts_in_range,
    longest_message_line,
)
from logweave.sources.log_lines import input_lines, read_log_folder, read_shipped_lines
from logweave.sources.report_sink import write_report

__all__ = [
    "error_interval_counts",
    "error_interval_ranking",
    "filter_level",
    "filter_message",
    "filter_time_range",
    "input_lines",
    "keep_wellformed",
    "level_counts",
    "level_counts_in_range",
    "longest_message_line",
    "malformed",
    "parse_records",
    "read_log_folder",
    "read_shipped_lines",
    "with_interval",
    "with_lengths",
    "with_offset",
    "with_time",
    "write_report",
]
