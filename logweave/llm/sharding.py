"""Spread records over weighted shards so that few of them move when shards come or go.

Every shard draws a number for every record from the record's key and its own name, and the
highest draw gets the record (rendezvous hashing). A new shard can only win records for
itself, so no record moves between the others; a removed shard's records spread over those
left. Draws are scaled so that a shard of weight two wins twice as many records as one of
weight one. No table of places is kept: the key and the shards decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored

CELL_ROWS = 100_000
"""Records numbered by one task at a time, about."""


def shard_of(key: Column | str, weights: Sequence[float]) -> Column:
    """Number, from zero, of the shard that gets each key; shard ``i`` has weight ``weights[i]``.

    Shards of weight zero get nothing. Equal keys share a shard, null keys too.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError(f"weights must not be negative, and one must be positive: {weights}")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-weight / F.log(uniform)).alias("draw"), F.lit(-shard).alias("minus"))

    draws = [draw(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return -F.array_max(F.array(*draws))["minus"]


def with_slots(records: DataFrame) -> DataFrame:
    """Number the records of every ``shard`` from zero without gaps, in a new column ``slot``.

    The order depends on the records alone, so reruns agree; records equal in all columns are
    interchangeable. Shards are numbered in cells of about ``CELL_ROWS`` records, each starting
    where the cells before it end, so a large shard is the work of many tasks.
    """
    columns = [c for c in records.columns if c != "slot"]
    rows = stored(records.select("shard", F.struct(*columns).alias("record")), "sharded")
    cells = rows.count() // CELL_ROWS + 1
    # the hash of whole records also spreads those that share a key
    marked = rows.withColumn("order", F.xxhash64("record")).withColumn("cell", F.pmod("order", F.lit(cells)))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = marked.groupBy("shard", "cell").count()
    begins = sizes.select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))  # a row per shard and cell
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("order", "record")) - 1
    placed = marked.withColumn("inside", inside).join(begins, ["shard", "cell"])
    return placed.select("record.*", (F.col("begin") + F.col("inside")).alias("slot"))


def shard_records(records: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """The records with their ``shard`` and their ``slot`` in it, replacing columns of these names.

    One row per input row. An empty table gives an empty one. Columns of map type cannot take part.
    """
    return with_slots(records.withColumn("shard", shard_of(key, weights)))


def write_shards(records: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write every shard as Parquet files below ``path/shard=<number>``, its records in order of ``slot``.

    Files hold ranges of slots, so a shard of any size is written by many tasks.
    """
    placed = shard_records(records, weights, key)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
