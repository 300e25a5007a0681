"""Mix document sources to target weights, by the words each source gives.

Documents get a random but repeatable key from a hash. Within a source they are
sorted by it and taken in that order until the source's words reach its budget;
budgets above the source's size start over from its first document. The sums along
that order are computed in two steps, so no task ever sorts a whole source: words
are summed per range of keys, and only the range in which the budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_DOCUMENTS = 20_000
"""Documents per key range: about so many rows of each source are sorted in one task."""


def word_count(text: str = "text") -> Column:
    """Words between whitespace; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: sources in code point order, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one short row per source
    cycle = F.create_map(*chain.from_iterable((F.lit(i), F.lit(float(w))) for i, w in enumerate(weights)))
    return documents.select("source").distinct().withColumn("weight", cycle[(place - 1) % len(weights)])


def _targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Share ``total`` words by weight; what a source cannot take goes to the others by their weights."""
    most = F.col("source_size") * F.lit(float(max_epochs))
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * level >= most
        open_weight, used, now = sources.agg(F.sum(F.when(~capped, F.col("weight"))), F.sum(F.when(capped, most)), F.count(F.when(capped, 1))).first()
        if now == full or not open_weight:
            break
        level, full = (total - (used or 0.0)) / open_weight, now
    wanted = F.col("weight") * level if open_weight else F.when(F.col("weight") > 0, most).otherwise(0.0)
    return sources.withColumn("target", F.least(wanted, most))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``weights`` has ``source``
    and ``weight`` (a missing or null weight is zero). The mix has ``share`` times the
    words of all documents, and no source gives more than ``max_epochs`` times its own.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (words due from the
    source) and ``taken`` to every input row, replacing columns of these names. A document
    taken twice has ``taken`` twice its size; the one at which the budget ends is taken in
    part. Null is a source like any other. Rows equal in ``doc_id`` and ``text`` are taken
    alike. Reruns give the same result.
    """
    # 62 bits of hash, never negative
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    columns = [c for c in documents.columns if c not in ("size", "source_size", "target", "taken")]
    marked = documents.select(*columns, word_count().alias("size"), key.alias("_key"))
    sizes = stored(marked.select("source", "size", "_key"), "source-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("_key").alias("_documents"))
    given = weights.groupBy(F.col("source").alias("_of")).agg(F.max("weight").alias("weight"))
    sources = sources.join(given, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of").fillna(0.0, ["weight"])
    sources = stored(sources, "source-totals")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = _targets(sources, total * share, max_epochs)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumns({"_epochs": epochs, "_due": budget - epochs * F.col("source_size")})
    targets = stored(targets.select(F.col("source").alias("_of"), "source_size", "target", "_documents", "_epochs", "_due"), "source-targets")

    own = F.col("source").eqNullSafe(F.col("_of"))
    ranges = (F.col("_documents") / RANGE_DOCUMENTS).cast("long") + 1
    number = F.shiftright(F.shiftright("_key", 31) * ranges, 31)
    ranged = sizes.join(targets.filter("_due > 0"), own).withColumn("_range", number)
    sums = ranged.groupBy("_of", "_range").agg(F.sum("size").alias("words"), F.max("_due").alias("due"))
    until = F.sum("words").over(Window.partitionBy("_of").orderBy("_range"))
    last = sums.withColumn("until", until).filter("until >= due and until - words < due")
    last = last.select(F.col("_of").alias("_in"), F.col("_range").alias("_last"), (F.col("due") - F.col("until") + F.col("words")).alias("rest"))
    inside = ranged.join(last, F.col("_of").eqNullSafe(F.col("_in")) & (F.col("_range") == F.col("_last")))
    keys = inside.groupBy("_in", "_key").agg(F.sum("size").alias("words"), F.count("size").alias("rows"), F.max("rest").alias("rest"))
    until = F.sum("words").over(Window.partitionBy("_in").orderBy("_key"))
    end = keys.withColumn("until", until).filter("until >= rest and until - words < rest")
    end = end.select("_in", F.col("_key").alias("_end"), F.floor((F.col("rest") - F.col("until") + F.col("words")) / F.col("rows")).alias("_part"))
    cuts = stored(targets.join(end, F.col("_of").eqNullSafe(F.col("_in")), "left").drop("_in"), "source-cuts")

    more = F.when(F.col("_key") < F.col("_end"), F.col("size")).when(F.col("_key") == F.col("_end"), F.col("_part")).otherwise(0)
    taken = F.col("_epochs") * F.col("size") + more
    return marked.join(cuts, own).select(*columns, "size", "source_size", "target", taken.cast("long").alias("taken"))
