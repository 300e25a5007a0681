"""Aggregations of records: counts per level or bucket, arg-max lengths, ranking.

All of them aggregate partially before their exchange, so each map task sends at
most one row per group however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.derive import UNREADABLE_TIME

_LOW32 = (1 << 32) - 1


def count_by_level(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Records per level (and per any extra group columns): ``message_count``."""
    return records.groupBy(*by, "level").agg(F.count(F.lit(1)).alias("message_count"))


def packed_lengths(message_length: str = "message_length", line_length: str = "line_length") -> Column:
    """Message length in the high 32 bits, line length in the low 32 bits.

    The maximum of this long is the record with the longest message and, among
    those, the longest line; a plain ``max`` on a long keeps the aggregate a
    hash aggregate with constant state per group.
    """
    return F.shiftleft(F.col(message_length), 32) + F.col(line_length)


def unpacked_line_length(packed: str = "packed") -> Column:
    return F.col(packed).bitwiseAND(F.lit(_LOW32)).cast("long")


def longest_by_level(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per level, the length of the whole line that carries the longest message.

    Ties on message length go to the longer line. Copies of a line change no
    maximum, so this needs no de-duplication. Expects ``line_length`` and
    ``message_length``.
    """
    return (
        records.groupBy(*by, "level")
        .agg(F.max(packed_lengths()).alias("packed"))
        .select(*by, "level", unpacked_line_length().alias("line_length"))
    )


def rank_intervals(counts: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Order buckets busiest first and number them: ``position`` is 1-based.

    Order: ``message_count`` descending, then ``time_interval`` descending as text.
    The input is already aggregated (at most one row per bucket of a day per
    group), so the ordered window stays small.
    """
    order = interval_order()
    window = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return counts.withColumn("position", F.row_number().over(window).cast("long"))


def rank_in_groups(
    rows: DataFrame, group_cols: tuple[str, ...], order: list[Column], num_partitions: int | None = None
) -> DataFrame:
    """Add ``position``, the 1-based rank of each row within its group, for groups of any size.

    Rows are range-partitioned on (group, order), so a group holding a large
    share of all rows is spread over many tasks instead of one. Each task
    numbers its slice of a group; a small table of slice sizes (at most one row
    per partition and group) gives each slice its offset. The order must be
    total within a group (no two rows tie).
    """
    n = num_partitions or max(1, rows.sparkSession.sparkContext.defaultParallelism)
    sliced = rows.repartitionByRange(n, *[F.col(c) for c in group_cols], *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    keys = ["_slice", *group_cols]
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    sizes = local.groupBy(*keys).agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, keys)
        .withColumn("position", (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_slice", "_local", "_offset")
    )


def interval_order() -> list[Column]:
    return [F.col("message_count").desc(), F.col("time_interval").desc()]


def fail_on_unreadable(aggregated: DataFrame, bad_col: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Fail the job when any group of ``aggregated`` counted an unreadable time.

    ``bad_col`` holds, per aggregated row, how many selected records had an
    unreadable time. The check runs on the small aggregated result, after the
    other filters, so records the report does not select can never fail it.
    """
    window = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    flagged = aggregated.withColumn("_unreadable_total", F.sum(bad_col).over(window))
    total = F.col("_unreadable_total")
    checked = flagged.filter(F.when(total > 0, F.raise_error(F.lit(UNREADABLE_TIME))).otherwise(F.lit(True)))
    return checked.drop("_unreadable_total")


def drop_groups_with_unreadable(aggregated: DataFrame, bad_col: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Drop every row of the groups that counted an unreadable time, keeping the others."""
    flagged = aggregated.withColumn("_unreadable_total", F.sum(bad_col).over(Window.partitionBy(*partition_by)))
    return flagged.filter(F.col("_unreadable_total") == 0).drop("_unreadable_total")
