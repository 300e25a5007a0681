"""Task 2 as two stages with the per-bucket counts kept in a folder in between.

Stage one counts matching records of one level per bucket and stores
``label<sep>count`` lines in a folder the user names. Stage two rereads stored
lines, keeps the valid ones, treats identical lines as one and ranks them
busiest first. Stage two can run alone from a stored folder, which is the
restart path after a stop between the stages.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.aggregate import interval_order, rank_in_groups, rank_intervals
from logweave.plans.reports import error_interval_counts
from logweave.sources.interval_counts import distinct_counts, parse_count_lines, read_count_folder
from logweave.sources.report_sink import write_report
from logweave.settings import DEFAULT_INTERVAL_SECONDS, DEFAULT_LEVEL, DEFAULT_SEP, LOG_PATTERN, MESSAGE_PATTERN
from logweave.workspace import materialize

log = logging.getLogger(__name__)


def rank_stored_counts(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Valid stored counts (``time_interval``, ``message_count``) collapsed and ranked.

    Identical (label, count) pairs are one row; a label with different counts
    keeps one row per count, never a sum. ``position`` is 1-based within ``by``.
    One stored folder holds at most a day of buckets, which one ordered window
    ranks; many runs at once are ranked with :func:`rank_in_groups`, so a run
    holding a large share of all stored lines is not ranked by a single task.
    """
    pairs = distinct_counts(counts, by)
    ranked = rank_in_groups(pairs, by, interval_order()) if by else rank_intervals(pairs)
    return ranked.select(*by, "time_interval", "message_count", "position")


def stored_interval_ranking(count_lines: DataFrame, sep: str = DEFAULT_SEP) -> DataFrame:
    """Per stored run (``run_id``), the ranking of its valid, de-duplicated count lines.

    ``count_lines`` holds ``run_id`` and ``line`` of visible stored files.
    """
    counts = parse_count_lines(count_lines.select("run_id", "line"), sep)
    return rank_stored_counts(counts, ("run_id",))


def write_stored_rankings(ranking: DataFrame, path: str, sep: str = DEFAULT_SEP) -> None:
    """Write one ranked report per run, as folder ``run_id=<id>`` under ``path``.

    Rows are range-partitioned on (run, rank order) and sorted, so each run's
    lines keep their order across its part files, and a run holding a large
    share of all rows is split over several tasks.
    """
    order = [F.col("run_id").asc(), *interval_order()]
    num_files = max(1, ranking.sparkSession.sparkContext.defaultParallelism)
    (
        ranking.repartitionByRange(num_files, *order)
        .sortWithinPartitions(*order)
        .select(
            "run_id",
            F.concat(F.col("time_interval"), F.lit(sep), F.col("message_count").cast("string")).alias("value"),
        )
        .write.mode("errorifexists")
        .partitionBy("run_id")
        .text(path)
    )


def rank_stored_folder(
    spark: SparkSession, counts_path: str, report_path: str | None = None, sep: str = DEFAULT_SEP, num_files: int = 1
) -> DataFrame:
    """Stage two alone: reread a stored counts folder, validate, collapse and rank it.

    When ``report_path`` is given the ranking is written there as
    ``label<sep>count`` lines in rank order (refusing an existing folder).
    """
    ranking = rank_stored_counts(read_count_folder(spark, counts_path, sep))
    if report_path is None:
        return ranking
    ranking = materialize(ranking)
    write_report(ranking, report_path, "time_interval", "message_count", interval_order(), sep, num_files)
    return ranking


def staged_interval_ranking(
    lines: DataFrame,
    counts_path: str,
    report_path: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    level: str = DEFAULT_LEVEL,
    message_pattern: str = MESSAGE_PATTERN,
    on_bad_time: str = "fail",
    sep: str = DEFAULT_SEP,
    num_files: int = 1,
    log_pattern: str = LOG_PATTERN,
) -> DataFrame:
    """Task 2 in two stages; returns the final ranking as written to ``report_path``.

    Stage two starts only when stage one has written all its counts: a failure
    in stage one (an unreadable time in ``"fail"`` mode, an existing folder)
    raises before anything is ranked.
    """
    counts = error_interval_counts(lines, interval_seconds, level, message_pattern, on_bad_time, log_pattern)
    stage_one = materialize(counts.select("time_interval", "message_count"))
    order = [F.col("time_interval").asc()]
    write_report(stage_one, counts_path, "time_interval", "message_count", order, sep, num_files)
    log.info("stage one stored interval counts in %s", counts_path)
    return rank_stored_folder(lines.sparkSession, counts_path, report_path, sep, num_files)
