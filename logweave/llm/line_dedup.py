"""Remove passages that repeat across a corpus, wherever they stand in their lines.

Two kinds of windows are compared. Every three consecutive lines of a document (blank
lines aside) form one; a shorter document is one window. And windows of 26 words start at
chosen words: of every 25 neighbouring words the one with the smallest hash. The choice
depends on these words alone, so any 50 words in a row that two texts share hold a window
that is chosen in both, whatever surrounds them and however their lines are broken.

Where a window of lines repeats, all its occurrences but the first are covered; a window of
words is covered where an earlier document has it. Covered words that touch are merged into
runs, and the runs are cut out. Everything removed therefore still stands somewhere earlier
in the corpus. Single short lines that recur in different
surroundings stay, and so may up to 24 words at either end of a passage within lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.pii import _once

WINDOW_LINES = 3
WINDOW_WORDS = 26
CHOICE = 25
"""Neighbouring words of which one starts a window; with ``WINDOW_WORDS`` it makes passages of 50 words certain to be found."""
PLACE_BITS = 31


def _line_windows(lines: Column) -> Column:
    """Windows of three lines, from the word hashes of every line."""
    begins = F.flatten(F.transform(lines, lambda line: F.transform(line, lambda _, i: i == 0)))
    starts = F.filter(F.transform(begins, lambda begin, i: F.when(begin, i)), lambda i: i.isNotNull())
    placed = F.zip_with(starts, lines, lambda i, line: F.struct(i.alias("first"), (i + F.size(line) - 1).alias("last"), F.xxhash64(line).alias("hash")))

    def windows(own: Column) -> Column:
        zipped = F.arrays_zip(own.alias("own"), F.slice(own, 2, F.size(own)).alias("next"), F.slice(own, 3, F.size(own)).alias("third"))
        whole = F.slice(zipped, 1, F.greatest(F.size(own) - WINDOW_LINES + 1, F.lit(1)))
        return F.transform(whole, window)

    def window(x: Column) -> Column:
        own, following, third = x["own"], x["next"], x["third"]
        return F.struct(
            own["first"].alias("first"),
            F.coalesce(third["last"], following["last"], own["last"]).alias("last"),
            # two hashes of 64 bits: windows of a very large corpus do not collide
            F.xxhash64(own["hash"], following["hash"], third["hash"]).alias("h1"),
            F.xxhash64(third["hash"], following["hash"], own["hash"]).alias("h2"),
            F.lit(True).alias("lines"),
        )

    return _once(placed, windows)


def _word_windows(words: Column) -> Column:
    """Windows of ``WINDOW_WORDS`` words that start at the smallest of every ``CHOICE`` neighbouring hashes."""
    high = F.lit(((1 << 32) - 1) << PLACE_BITS)
    ranked = F.transform(words, lambda word, i: word.bitwiseAND(high).bitwiseOR(i.cast("long")))

    def smallest(step: int) -> Callable[[Column], Column]:
        return lambda least: F.transform(least, lambda x, i: F.least(x, *[F.get(least, i + step * k) for k in range(1, 5)]))

    least = _once(_once(ranked, smallest(1)), smallest(5))  # of 5, then of 25 words
    whole = F.slice(least, 1, F.greatest(F.size(words) - WINDOW_WORDS - CHOICE + 2, F.lit(0)))
    chosen = F.transform(F.array_distinct(whole), lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int"))

    def window(first: Column) -> Column:
        own = [F.get(words, first + i) for i in range(WINDOW_WORDS)]
        return F.struct(first.alias("first"), (first + WINDOW_WORDS - 1).alias("last"), F.xxhash64(*own).alias("h1"), F.xxhash64(*own[::-9]).alias("h2"), F.lit(False).alias("lines"))

    return _once(F.transform(chosen, window), _joined)


def _joined(windows: Column) -> Column:
    """Word windows with neighbours of the same words joined into one.

    A few words repeated over and over make every one of their places start the same window. Such
    neighbours overlap, and they are covered together or not at all.
    """
    starts = F.filter(F.transform(windows, lambda w, i: F.when((i == 0) | (F.get(windows, i - 1)["h1"] != w["h1"]), i)), lambda i: i.isNotNull())

    def joined(starts: Column) -> Column:
        def run(first: Column, i: Column) -> Column:
            own, end = F.get(windows, first), F.coalesce(F.get(starts, i + 1), F.size(windows))
            return F.struct(own["first"].alias("first"), F.get(windows, end - 1)["last"].alias("last"), own["h1"].alias("h1"), own["h2"].alias("h2"), own["lines"].alias("lines"))

        return F.transform(starts, run)

    return _once(starts, joined)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with later occurrences of repeated passages cut out of ``text``.

    One row per input row, with its columns and ``removed_lines`` (replacing a column of
    that name), the number of lines that the cuts touch; a line cut at two places counts
    twice. Documents come in the order of ``doc_id``, null last. Lines end at ``\\n``, and
    texts are compared word by word, whatever blanks separate the words. A document of fewer
    than three lines that are not blank, and of fewer than 50 words, repeats only documents of
    the same lines. Null and blank texts stay as they are; a text that is covered as a whole
    keeps at most blanks. Rows equal in ``doc_id`` and ``text`` count as one document.
    """
    columns = [c for c in documents.columns if c != "removed_lines"]
    marked = documents.select(*columns, F.xxhash64("text").alias("_text_hash"))
    lines = F.transform(F.split("text", "\n"), lambda line: F.transform(F.filter(F.split(line, " "), lambda word: word != ""), lambda word: F.xxhash64(word)))
    windows = _once(F.filter(lines, lambda line: F.size(line) > 0), lambda x: F.concat(_line_windows(x), _once(F.flatten(x), _word_windows)))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_text_hash", F.col("w.first").alias("first"))
    found = (
        marked.select("doc_id", "_text_hash", F.explode(windows).alias("w"))
        .select(place.alias("place"), "w.last", "w.lines", "w.h1", "w.h2")
        .repartition("h1", "h2")  # one shuffle serves the grouping and the join
    )
    # all columns are part of the minimum: only equal shuffles are shared
    every = F.min(F.struct("place", "last", "lines")).alias("least")
    repeated = found.groupBy("h1", "h2").agg(every, F.count("*").alias("n")).filter("n > 1").select("h1", "h2", F.col("least.place").alias("earliest"))
    elsewhere = ~(F.col("place.doc_id").eqNullSafe(F.col("earliest.doc_id")) & (F.col("place._text_hash") == F.col("earliest._text_hash")))
    covered = (F.col("place") > F.col("earliest")) & (F.col("lines") | elsewhere)
    later = found.join(repeated, ["h1", "h2"]).filter(covered).select("place.doc_id", "place._text_hash", "place.first", "last").distinct()

    document = Window.partitionBy("doc_id", "_text_hash").orderBy("first")
    reach = F.max("last").over(document.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        later.withColumn("new", F.when(F.col("first") <= reach + 1, 0).otherwise(1))
        .withColumn("run", F.sum("new").over(document))
        .groupBy("doc_id", "_text_hash", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"))
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("_runs"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    cut = F.when(F.col("_runs").isNotNull(), _cut(F.col("text"), F.col("_runs")))
    found = marked.join(runs, same, "left").withColumn("_cut", cut)
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.col("_cut.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(c) for c in columns], F.coalesce("_cut.lines", F.lit(0)).cast("long").alias("removed_lines"))


def _cut(text: Column, runs: Column) -> Column:
    """``text`` without the runs of words, each with the blanks before it, and the number of ``lines`` touched."""
    words = F.regexp_extract_all(text, F.lit(r"[ \n]*+[^ \n]++|[ \n]++$"), F.lit(0))

    def numbers(first: Column, end: Column) -> Column:
        return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<int>"))

    def cut(words: Column) -> Column:
        def joined(places: Column) -> Column:
            return F.array_join(F.transform(places, lambda i: F.get(words, i)), "")

        before = F.transform(runs, lambda run, i: numbers(F.when(i == 0, 0).otherwise(F.get(runs, i - 1)["last"] + 1), run["first"]))
        kept = joined(F.concat(F.flatten(before), numbers(F.element_at(runs, -1)["last"] + 1, F.size(words))))
        # the blanks before a run's first word belong to the line before
        inner = joined(F.flatten(F.transform(runs, lambda run: numbers(run["first"] + 1, run["last"] + 1))))
        touched = F.size(runs) + F.length(inner) - F.length(F.replace(inner, F.lit("\n"), F.lit("")))
        return F.struct(F.when(F.get(runs, F.lit(0))["first"] == 0, F.regexp_replace(kept, r"^[ \n]+", "")).otherwise(kept).alias("text"), touched.alias("lines"))

    return _once(words, cut)
