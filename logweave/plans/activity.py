"""What happened around an error, an id or a thread: traces, precursors, sessions and shifts in error rates.

All of them use a record's written time (see :mod:`logweave.plans.history`) and take the
records of all files of a folder together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.plans.history import moment, written_records

MINUTE_MS = 60_000


def request_traces(lines: DataFrame, least_length: int = 5) -> DataFrame:
    """Where each order, session or item id was seen: per id and folder its first and last time, records and errors.

    An id is a run of ASCII letters and digits with at least ``least_length`` characters and a digit.
    Only ids that records of two folders or more hold are returned; ``hop`` is the folder's place
    among them in order of first time. Records are counted per id and folder before they are
    shuffled, so an id that stands in a large share of all lines costs no more than others.
    """
    runs = F.regexp_extract_all("message", F.lit(f"[A-Za-z0-9]{{{least_length},}}+"), F.lit(0))
    ids = F.array_distinct(F.filter(runs, lambda run: run.rlike("[0-9]")))
    records = written_records(lines, (F.col("level") == "ERROR").alias("is_error"), ids.alias("ids"))
    per_folder = (
        records.select("folder", "at", "is_error", F.explode("ids").alias("trace_id"))
        .groupBy("trace_id", "folder")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("record_count"), F.count_if("is_error").alias("error_count"))
    )
    own = Window.partitionBy("trace_id")  # a row per folder
    placed = per_folder.withColumns({"hop": F.row_number().over(own.orderBy("first", "folder")).cast("long"), "folders": F.count(F.lit(1)).over(own)})
    times = (moment(F.col("first")).alias("first_time"), moment(F.col("last")).alias("last_time"))
    return placed.filter("folders > 1").select("trace_id", "folder", "hop", *times, "record_count", "error_count")


def error_precursors(lines: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Every ERROR record with the last WARN of its folder and thread at most ``within_minutes`` before it, or NULLs.

    Of several warnings written at that time the one with the greatest ``line_id`` is taken. Time is
    cut into slots of that length. A warning can only precede errors of its own slot and the next,
    so it goes to both, and a busy thread is the work of as many tasks as it has slots.
    """
    width = within_minutes * MINUTE_MS
    is_error = F.col("level") == "ERROR"
    records = written_records(lines, "thread", "level", F.when(~is_error, F.col("message")).alias("message")).filter(F.col("level").isin("ERROR", "WARN"))
    slot = F.floor(F.col("at") / width)
    placed = records.withColumn("slot", F.explode(F.when(is_error, F.array(slot)).otherwise(F.array(slot, slot + 1))))
    warning = F.when(~is_error, F.struct("line_id", "message", "at"))
    before = Window.partitionBy("folder", "thread", "slot").orderBy("at", is_error, "line_id").rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("warning", F.last(warning, ignorenulls=True).over(before)).filter(is_error)
    gap = F.col("at") - F.col("warning.at")
    warning = F.when(gap <= width, F.col("warning"))
    return found.select(
        "line_id",
        "folder",
        "thread",
        moment(F.col("at")).alias("error_time"),
        warning["line_id"].alias("warn_line_id"),
        warning["message"].alias("warn_message"),
        F.when(gap <= width, gap).alias("gap_ms"),
    )


def thread_sessions(lines: DataFrame, quiet_minutes: int = 15) -> DataFrame:
    """Spells of activity per folder and thread; one ends where the next record is more than ``quiet_minutes`` later.

    Records within one slot of that length belong together, so they are counted per slot first,
    and only a row per slot is put in order.
    """
    width = quiet_minutes * MINUTE_MS
    records = written_records(lines, "thread", (F.col("level") == "ERROR").alias("is_error"))
    slots = records.groupBy("folder", "thread", F.floor(F.col("at") / width).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("records"), F.count_if("is_error").alias("errors")
    )
    thread = Window.partitionBy("folder", "thread").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(thread) > width, F.lit(True)).cast("int")
    return (
        slots.withColumn("opens", opens)
        .withColumn("session", F.sum("opens").over(thread))
        .groupBy("folder", "thread", "session")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("record_count"), F.sum("errors").alias("error_count"))
        .select("folder", "thread", moment(F.col("first")).alias("session_start"), moment(F.col("last")).alias("session_end"), "record_count", "error_count")
    )


def error_rate_shifts(lines: DataFrame) -> DataFrame:
    """Per folder, the minute at which its rate of ERROR records changed most lastingly.

    With N minutes and E errors, a split after k minutes that hold C errors weighs |N C - k E|: how
    far the errors up to there are from an even spread. Between two minutes with errors the
    weight changes in a straight line, so only the splits just before and just after such a minute
    can be the greatest, and minutes without errors need no rows. Ties go to the earliest split.
    """
    minute = F.floor(F.col("at") / MINUTE_MS)
    per_minute = written_records(lines, (F.col("level") == "ERROR").alias("is_error")).groupBy("folder", minute.alias("minute")).agg(F.count_if("is_error").alias("errors"))
    folder = Window.partitionBy("folder")  # a row per minute
    series = per_minute.withColumns(
        {
            "start": F.min("minute").over(folder),
            "n": F.max("minute").over(folder) - F.min("minute").over(folder) + 1,
            "e": F.sum("errors").over(folder),
            "after": F.sum("errors").over(folder.orderBy("minute")),
        }
    ).filter("errors > 0")
    place = F.col("minute") - F.col("start")
    splits = F.array(F.struct(place.alias("k"), (F.col("after") - F.col("errors")).alias("c")), F.struct((place + 1).alias("k"), F.col("after").alias("c")))
    split = series.select("folder", "start", "n", "e", F.explode(splits).alias("s")).select("folder", "start", "n", "e", "s.k", "s.c").filter("k > 0 and k < n")

    def product(a: str, b: str):
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    weighed = split.withColumn("weight", F.abs(product("n", "c") - product("k", "e"))).filter("weight > 0")
    best = weighed.groupBy("folder").agg(F.max(F.struct("weight", (-F.col("k")).alias("minus_k"), "c", "start", "n", "e")).alias("b")).select("folder", "b.*")
    k = -F.col("minus_k")
    return best.select(
        "folder",
        moment((F.col("start") + k) * MINUTE_MS).alias("shift_minute"),
        k.alias("minutes_before"),
        F.col("c").alias("errors_before"),
        (F.col("n") - k).alias("minutes_after"),
        (F.col("e") - F.col("c")).alias("errors_after"),
    )
