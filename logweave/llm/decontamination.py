"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

Every run of ``window`` consecutive words of a benchmark item is a window (a shorter
item is one window). A document can contain a window only if it contains every
shingle of the window, so one shingle is enough to find candidates: the rarest one
in the documents. A document's shingle that equals a window's rarest one fixes where
the window would lie; it must fit into the document, and then all its words are
compared.

The windows of a benchmark of up to ``BROADCAST_BYTES`` go to every task, and no document
is shuffled. Those of a larger one stay distributed: documents send only shingles that pass
a filter of bounded size, and are joined with the windows by shuffles. Either way the
documents are read a fixed number of times, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored
from logweave.llm.words import Words, distinct, shingles, text_blocks, words_of

SHINGLE_WORDS = 5
BROADCAST_BYTES = 16 << 20
"""Most benchmark text whose windows go to every task: with their index they take near ten times as many bytes."""
FILTER_BITS = 28
"""The filter of a larger benchmark's shingles has two to the power of this many bits, or 32 MB."""
SEGMENT_BITS = 20
"""Each group that builds the filter makes two to the power of this many bits of it."""
PIECE_BYTES = 1 << 20
"""Text cut into windows or candidates at a time: each word comes back some fifteen times."""


@dataclass
class _Windows:
    """Windows of some items: ``sizes`` words from ``starts`` in the items' word ``hashes``."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    names: list[str | None]

    def shingle(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the windows that have a shingle at ``offset``, and that shingle's hash."""
        at, values = [], []
        for width in np.unique(np.minimum(self.sizes, SHINGLE_WORDS)).tolist():
            fits = np.flatnonzero((np.minimum(self.sizes, SHINGLE_WORDS) == width) & (offset + width <= self.sizes))
            made, _ = shingles(self.hashes, np.array([0, len(self.hashes)]), width)
            at.append(fits)
            values.append(made[self.starts[fits] + offset])
        return np.concatenate(at), np.concatenate(values)


@dataclass
class _Index:
    """Each window's rarest shingle, sorted: ``keys``, with window number and offset in it."""

    windows: _Windows
    keys: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


def _windows(rows: list, window: int) -> _Windows:
    words = words_of(pa.array([row["text"] for row in rows], pa.string()))
    counts = words.counts()
    made = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
    items = np.repeat(np.arange(len(rows)), made)
    within = np.arange(len(items)) - np.repeat(np.cumsum(made) - made, made)
    starts = words.firsts[items] + within
    return _Windows(words.hashes(), starts, np.minimum(counts[items], window), items, [row["item"] for row in rows])


def _document_shingles(hashes: np.ndarray, firsts: np.ndarray, widths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hash, index of the first word) of every shingle of the given widths."""
    counts = np.diff(firsts)
    for width in widths:
        values, shingle_firsts = shingles(hashes, firsts, width)
        at = np.arange(len(values)) + np.repeat(firsts[:-1] - shingle_firsts[:-1], np.diff(shingle_firsts))
        full = np.repeat(counts >= width, np.diff(shingle_firsts))
        yield values[full], at[full]


def _indexed(documents: DataFrame, windows: _Windows) -> _Index:
    """Choose every window's shingle that is rarest among all shingles of the documents."""
    offsets = range(int(windows.sizes.max()) - min(SHINGLE_WORDS, int(windows.sizes.max())) + 1)
    choices = [windows.shingle(offset) for offset in offsets]
    known = distinct(np.concatenate([values for _, values in choices]))
    widths = np.unique(np.minimum(windows.sizes, SHINGLE_WORDS)).tolist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known  # at most SHINGLE_WORDS + 1 values for each word of the benchmark
        seen = np.zeros(len(table), dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch):
                words = words_of(block.column("text"))
                for values, _ in _document_shingles(words.hashes(), words.firsts, widths):
                    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
                    seen += np.bincount(at[table[at] == values], minlength=len(table))
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"shingle": held, "seen": seen[held]})

    counted = documents.select("text").mapInArrow(count, "shingle long, seen long").groupBy("shingle").agg(F.sum("seen").alias("seen")).toPandas()
    seen = np.zeros(len(known), dtype=np.int64)
    seen[counted["shingle"].to_numpy(np.int64)] = counted["seen"].to_numpy(np.int64)
    best = np.full(len(windows.starts), np.iinfo(np.int64).max)
    keys, chosen = np.zeros(len(best), np.uint64), np.zeros(len(best), np.int64)
    for offset, (numbers, values) in zip(offsets, choices):
        often = seen[np.searchsorted(known, values)]
        better = often < best[numbers]
        best[numbers[better]], keys[numbers[better]], chosen[numbers[better]] = often[better], values[better], offset
    order = np.argsort(keys, kind="stable")
    return _Index(windows, keys[order], order, chosen[order])


def _occurrences(index: _Index, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, window number) of every window that occurs in the documents."""
    windows, found = index.windows, []
    widths = np.unique(np.minimum(windows.sizes, SHINGLE_WORDS)).tolist()
    for values, at in _document_shingles(hashes, firsts, widths):
        low = np.searchsorted(index.keys, values)
        hit = np.flatnonzero(index.keys[np.minimum(low, len(index.keys) - 1)] == values)
        low, at = low[hit], at[hit]
        many = np.searchsorted(index.keys, values[hit], "right") - low
        entry = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
        at = np.repeat(at, many)
        text = np.searchsorted(firsts, at, "right") - 1
        number, start = index.numbers[entry], at - index.offsets[entry]
        size = windows.sizes[number]
        fits = (start >= firsts[text]) & (start + size <= firsts[text + 1])
        number, start, size = number[fits], start[fits], size[fits]
        for step in range(int(size.max()) if len(size) else 0):
            there = np.minimum(step, size - 1)
            same = hashes[start + there] == windows.hashes[windows.starts[number] + there]
            number, start, size = number[same], start[same], size[same]
        found.append((start, number))
    starts, numbers = zip(*found)
    return np.concatenate(starts), np.concatenate(numbers)


def _search(documents: DataFrame, index: _Index | None, names: list[str]) -> DataFrame:
    """Count words and add the findings to the columns _words, _spans and _items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "_text"):
                words = words_of(block.column("_text"))
                spans, items = block.column("_spans").to_pylist(), block.column("_items").to_pylist()
                if index:
                    _add_found(index, words, spans, items)
                columns = [*(block.column(c) for c in names), pa.array(words.counts(), pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, [*names, "_words", "_spans", "_items"])

    return documents.mapInArrow(search, documents.select(*names, "_words", "_spans", "_items").schema)


def _add_found(index: _Index, words: Words, spans: list[list[list[int]]], items: list[list[str]]) -> None:
    """Add the windows that occur in each text to its spans and item names."""
    windows = index.windows
    start, number = _occurrences(index, words.hashes(), words.firsts)
    text = np.searchsorted(words.firsts, start, "right") - 1
    order = np.argsort(text, kind="stable")
    texts, cuts = np.unique(text[order], return_index=True)
    for i, own in zip(texts.tolist(), np.split(order, cuts[1:])):
        first = start[own] - words.firsts[i]
        spans[i] = _merged([*spans[i], *zip(first.tolist(), (first + windows.sizes[number[own]]).tolist())])
        names = {windows.names[k] for k in set(windows.items[number[own]].tolist())}
        items[i] = sorted({*items[i], *names} - {None})


def _merged(spans: list[list[int]]) -> list[list[int]]:
    """Spans that touch or overlap joined into one, in order."""
    out: list[list[int]] = []
    for first, end in sorted(map(tuple, spans)):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def _runs(starts: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """List offsets of runs of the given sizes, and the numbers in them: each run counts up from its start."""
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    return pa.array(offsets, pa.int32()), np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def _short(hashes: np.ndarray) -> np.ndarray:
    """Half of every word's hash: enough to compare words of windows that share a shingle."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _window_table(items: DataFrame, window: int) -> DataFrame:
    """``item``, ``window`` (a hash of its words), ``words`` and ``shingles`` of every window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, most=PIECE_BYTES):
                made = _windows(block.to_pylist(), window)
                word_offsets, at = _runs(made.starts, made.sizes)
                widths = np.minimum(made.sizes, SHINGLE_WORDS)
                counts = made.sizes - widths + 1
                shingle_offsets, first = _runs(made.starts, counts)
                values = np.zeros(len(first), np.uint64)
                for width in np.unique(widths).tolist():
                    own = np.repeat(widths == width, counts)
                    values[own] = shingles(made.hashes, np.array([0, len(made.hashes)]), width)[0][first[own]]
                columns = {
                    "item": pa.array([made.names[i] for i in made.items.tolist()], pa.string()),
                    "words": pa.ListArray.from_arrays(word_offsets, pa.array(_short(made.hashes)[at])),
                    "shingles": pa.ListArray.from_arrays(shingle_offsets, pa.array(values.view(np.int64))),
                }
                yield pa.RecordBatch.from_pydict(columns)

    # equal words have equal shingles; hashing both tells windows apart by more bits of every word
    return items.mapInArrow(cut, "item string, words array<int>, shingles array<long>").withColumn("window", F.xxhash64("words", "shingles"))


def _filter(hashes: DataFrame) -> np.ndarray:
    """Bits of which every hash in column ``shingle`` sets two; built in segments, 32 MB in all."""
    mask = (1 << FILTER_BITS) - 1
    slots = F.array(F.col("shingle").bitwiseAND(mask), F.shiftrightunsigned("shingle", 64 - FILTER_BITS))
    bits = hashes.select(F.explode(slots).alias("slot")).distinct()

    def segment(key: tuple, rows: pa.Table) -> pa.Table:
        held = np.zeros(1 << SEGMENT_BITS, np.uint8)
        held[rows["slot"].to_numpy() & (len(held) - 1)] = 1
        return pa.table({"segment": [key[0].as_py()], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    made = bits.groupBy(F.shiftright("slot", SEGMENT_BITS).alias("segment")).applyInArrow(segment, "segment long, bits binary")
    out = np.zeros((1 << FILTER_BITS - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for row in made.toLocalIterator():
        out[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _passing(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be among those the filter was built from."""

    def held(slots: np.ndarray) -> np.ndarray:
        return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    first = np.flatnonzero(held(values & np.uint64((1 << FILTER_BITS) - 1)))
    return first[held(values[first] >> np.uint64(64 - FILTER_BITS))]


def _rarest_shingles(documents: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """``window``, ``words``, and ``shingle`` and ``offset`` of the window's rarest shingle in the documents.

    Windows with a shingle that no document has are left out: they occur nowhere.
    """
    offers = windows.select("window", F.posexplode("shingles").alias("offset", "shingle"))
    wanted = _filter(offers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "_text"):
                words = words_of(block.column("_text"))
                for values, _ in _document_shingles(words.hashes(), words.firsts, widths):
                    found, seen = np.unique(values[_passing(wanted, values)], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"shingle": found.view(np.int64), "seen": seen})

    seen = documents.select("_text").mapInArrow(count, "shingle long, seen long").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    rated = offers.join(seen, "shingle", "left").groupBy("window").agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "offset", "shingle")).alias("rarest"))
    return rated.filter("rarest.seen > 0").join(windows, "window").select("window", "words", "rarest.shingle", "rarest.offset")


def _search_by_shuffle(table: DataFrame, items: DataFrame, window: int, names: list[str]) -> DataFrame:
    """What ``_search`` gives, for windows too many to send to every task.

    A text is known by two checksums, so copies are searched for as one text. A document
    sends each shingle that may be some window's rarest, with the words around it.
    """
    owned = stored(_window_table(items, window), "benchmark-windows")
    windows = owned.select("window", "words", "shingles").dropDuplicates(["window"])
    widths = sorted(r[0] for r in owned.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect())
    keys = stored(_rarest_shingles(table, windows, widths), "benchmark-shingles")
    wanted = _filter(keys)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "_text", PIECE_BYTES):
                words = words_of(block.column("_text"))
                hashes, firsts = words.hashes(), words.firsts
                for values, at in _document_shingles(hashes, firsts, widths):
                    held = _passing(wanted, values)
                    values, at = values[held], at[held]
                    text = np.searchsorted(firsts, at, "right") - 1
                    low, high = np.maximum(firsts[text], at - window), np.minimum(firsts[text + 1], at + window)
                    offsets, around = _runs(low, high - low)
                    columns = {
                        "_sum": block.column("_sum").take(pa.array(text)),
                        "_check": block.column("_check").take(pa.array(text)),
                        "shingle": values.view(np.int64),
                        "place": at - firsts[text],
                        "before": at - low,
                        "around": pa.ListArray.from_arrays(offsets, pa.array(_short(hashes)[around])),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    text = ["_sum", "_check"]
    known = table.withColumns({"_sum": F.xxhash64("_text"), "_check": F.crc32("_text")})
    sent = known.select(*text, "_text").mapInArrow(candidates, "_sum long, _check long, shingle long, place long, before long, around array<int>")
    start = F.col("before") - F.col("offset")
    same = F.when(start >= 0, F.slice("around", (start + 1).cast("int"), F.size("words")) == F.col("words"))
    first = F.col("place") - F.col("offset")
    hits = sent.join(keys, "shingle").filter(same).select(*text, "window", first.alias("first"), (first + F.size("words")).alias("end"))
    hits = stored(hits.distinct(), "benchmark-hits")

    earlier = Window.partitionBy(*text).orderBy("first", "end")
    apart = F.col("first") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    ranges = hits.select(*text, "first", "end").distinct().withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    ranges = ranges.withColumn("span", F.sum("apart").over(earlier)).groupBy(*text, "span").agg(F.array(F.min("first"), F.max("end")).alias("range"))
    spans = ranges.groupBy(*text).agg(F.array_sort(F.collect_list("range")).alias("_found"))
    owners = owned.select("window", "item").filter("item is not null").distinct()
    held = hits.select(*text, "window").distinct().join(owners, "window").groupBy(*text).agg(F.array_sort(F.collect_set("item")).alias("_named"))
    found = stored(spans.join(held, text, "left"), "benchmark-overlap")
    counted = _search(known, None, [*names, *text]).join(found, text, "left")
    return counted.select(*names, "_words", F.coalesce("_found", "_spans").alias("_spans"), F.coalesce("_named", "_items").alias("_items"))


def _marked(documents: DataFrame, benchmark: DataFrame, window: int, keep: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """The kept columns under neutral names, with _words, _spans and _items."""
    names = [f"_keep{i}" for i in range(len(keep))]
    if "text" in keep:
        names[keep.index("text")] = "_text"
    sent = names if "text" in keep else [*names, "_text"]
    table = documents.select(*[F.col(f"`{c}`").alias(n) for c, n in zip([*keep, "text"], sent)]).select(
        "*",
        F.lit(0).cast("long").alias("_words"),
        F.array().cast("array<array<bigint>>").alias("_spans"),
        F.array().cast("array<string>").alias("_items"),
    )
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("text is not null")
    items = stored(items.distinct(), "benchmark-items")
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > BROADCAST_BYTES:
        return _search_by_shuffle(table, items, window, names), names
    windows = _windows(items.collect(), window)
    return _search(table, _indexed(documents, windows) if len(windows.starts) else None, names), names


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How much of every document repeats benchmark items.

    Returns the ``keep`` columns of every input row with ``n_words``, ``spans`` (the
    words covered by occurring windows, as ``[first, end)`` pairs of word numbers from
    zero, merged), ``n_hit`` (words in them) and ``items`` (ids, as sorted text, of the
    items with an occurring window).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z.
    Null texts have no words; items without words have no windows; an item without an
    id hits words but is not listed; items that share an id are listed once.
    """
    table, names = _marked(documents, benchmark, window, keep)
    covered = F.aggregate("_spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return table.select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)],
        F.col("_words").alias("n_words"),
        F.col("_spans").alias("spans"),
        covered.alias("n_hit"),
        F.col("_items").alias("items"),
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no window of any benchmark item occurs, with their columns."""
    columns = tuple(documents.columns)
    table, names = _marked(documents, benchmark, window, columns)
    return table.filter(F.size("_spans") == 0).select(*[F.col(n).alias(c) for c, n in zip(columns, names)])
