"""The four reports kept up to date from newly arrived lines alone.

Each batch of arrival days leaves a few totals per day: records per level and, for the errors
of task 2, per interval. Counts add up and the longest message of two sets is the longer of
both, so the reports of any span of days come from its totals, and no line is read twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.clock import interval_label
from logweave.plans.reports import task_summary
from logweave.settings import DEFAULT_INTERVAL_SECONDS

TOTALS_SCHEMA = "ingest_date date, level string, bucket_ms long, records long, in_range long, unreadable long, packed long, batch string"


def add_arrivals(lines: DataFrame, totals_path: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS, **settings) -> None:
    """Add the totals of a batch of input lines to the table at ``totals_path``.

    A batch holds all lines that arrived on its days so far. A day may be added again, after more of its
    lines came or by mistake: of its batches the one with the most lines counts, so batches may
    come in any order and any number of times. ``settings`` are those of the reports; all
    batches of a table must have the same. Each batch is one small file, there as a whole or not at all.
    """
    dated = lines.withColumn("ingest_date", F.to_date("ingest_ts"))
    totals = task_summary(dated, interval_seconds=interval_seconds, by=("ingest_date",), every_line=True, **settings)
    totals.withColumn("batch", F.lit(uuid.uuid4().hex)).coalesce(1).write.mode("append").parquet(totals_path)


def reports_by_day(spark: SparkSession, totals_path: str, interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """The four reports as they stood after every day of arrivals: ``as_of_date``, ``task_no``, ``report_key``, ``report_value``."""
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
    batches = totals.groupBy("ingest_date", "batch").agg(F.sum("records").alias("lines"))
    counted = batches.groupBy("ingest_date").agg(F.max_by("batch", F.struct("lines", "batch")).alias("batch"))
    days = sorted(row[0] for row in counted.select("ingest_date").collect())  # a value per day
    totals = totals.join(counted, ["ingest_date", "batch"])

    level, records = F.col("level"), F.col("records")
    line_length = F.col("packed").bitwiseAND(F.lit((1 << 32) - 1))
    # what each task makes of a total: its key, what is added up, and the longest message with its line
    none = F.lit(None).cast("long")
    tasks = F.array(
        F.struct(F.lit(1).alias("task_no"), level.alias("key"), F.col("in_range").alias("n"), none.alias("packed")),
        F.struct(F.lit(2).alias("task_no"), F.when(F.col("bucket_ms") >= 0, interval_label("bucket_ms", interval_seconds)).alias("key"), records.alias("n"), none.alias("packed")),
        F.struct(F.lit(3).alias("task_no"), level.alias("key"), records.alias("n"), none.alias("packed")),
        F.struct(F.lit(4).alias("task_no"), level.alias("key"), records.alias("n"), F.col("packed").alias("packed")),
    )
    parts = totals.filter(level.isNotNull()).select("ingest_date", F.explode(tasks).alias("t")).select("ingest_date", "t.*")
    daily = parts.filter("key is not null and n > 0").groupBy("task_no", "key", "ingest_date").agg(F.sum("n").alias("n"), F.max("packed").alias("packed"))

    key = Window.partitionBy("task_no", "key").orderBy("ingest_date")  # a row per day
    so_far = daily.select(
        "task_no",
        "key",
        "ingest_date",
        F.lead("ingest_date").over(key).alias("next_date"),
        F.sum("n").over(key).alias("n"),
        F.max("packed").over(key).alias("packed"),
    )
    every_day = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    holds = F.filter(every_day, lambda day: (day >= F.col("ingest_date")) & (F.col("next_date").isNull() | (day < F.col("next_date"))))
    value = F.when(F.col("task_no") == 4, line_length).otherwise(F.col("n"))
    return so_far.select(F.explode(holds).alias("as_of_date"), "task_no", F.col("key").alias("report_key"), value.cast("long").alias("report_value"))
