"""Find the fixed texts behind log messages, whatever names and numbers they were filled with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.parse import parse_records
from logweave.settings import LOG_PATTERN
from logweave.sources.log_lines import one_row_per_line
from logweave.workspace import stored

OPEN = "<*>"


def message_templates(lines: DataFrame, least_records: int = 10, least_share: float = 0.002, log_pattern: str = LOG_PATTERN) -> DataFrame:
    """Message templates with their records, errors, folders and one example line.

    A word belongs to the template where it stands at its place in at least ``least_records``
    records and in ``least_share`` of all, counted among messages of the same number of words;
    other words become ``<*>``. At any place at most ``1 / least_share`` words can reach that share,
    so the list of fixed words stays small however many records there are.
    """
    words = F.filter(F.split("message", r"[ \t\n\x0B\f\r]+"), lambda word: word != "")
    records = parse_records(lines, log_pattern).select("line_id", "folder", (F.col("level") == "ERROR").alias("is_error"), words.alias("words"))
    records = stored(one_row_per_line(records), "message-words").withColumn("size", F.size("words"))
    least = max(least_records, records.count() * least_share)

    places = records.select("size", F.posexplode("words").alias("place", "word")).groupBy("size", "place", "word").count()
    fixed = places.filter(F.col("count") >= least).groupBy("size", "place").agg(F.collect_list("word").alias("own"))
    fixed = fixed.groupBy("size").agg(F.map_from_entries(F.collect_list(F.struct("place", "own"))).alias("fixed"))
    # written first, so that Spark knows how small it is
    joined = records.join(stored(fixed, "fixed-words"), "size", "left")

    def shown(word, place):
        return F.when(F.array_contains(F.try_element_at("fixed", place), word), word).otherwise(OPEN)

    template = F.array_join(F.transform("words", shown), " ")
    per_folder = joined.groupBy(template.alias("template"), "folder").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("is_error").alias("errors"), F.min("line_id").alias("example")
    )
    return per_folder.groupBy("template").agg(
        F.sum("records").alias("record_count"),
        F.sum("errors").alias("error_count"),
        F.count(F.lit(1)).alias("folder_count"),
        F.min("example").alias("example_line_id"),
    )
