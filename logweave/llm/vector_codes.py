"""Compress vectors to a few bytes: every part of a vector is replaced by the number of its codebook entry.

A codebook of each part is fitted in rounds: all parts go to their nearest entry, and every
entry moves to the mean of its parts. Nearest entries are found with few distances. Each
part's distances to fixed pivots are worked out once and stored. By the triangle inequality
a part is at least as far from an entry as their distances to any pivot differ, so a round
measures only the distances from the entries to the pivots, tries entries in the order of
that lower bound, and stops at the first bound above the best distance found. What is tried
is measured exactly in whole numbers, so the bounds save time and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored
from logweave.llm.vectors import is_usable, matrix, whole

PIVOTS = 8
LIMIT = 1 << 26
"""Largest component after scaling; squares of differences then add up within 64 bits."""
BLOCK = 2048
"""Parts compared with all entries at a time."""
TRIED = 8
"""Entries measured at a time, in the order of their lower bounds."""


@dataclass
class Codebook:
    """The entries of one part position and its pivots, as rows of whole numbers."""

    entries: np.ndarray
    pivots: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between every row of ``a`` and every row of ``b``."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


def _to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to every pivot, rounded down (or up by less than one, which the bounds allow for)."""
    return np.sqrt(_squares(points, pivots).astype(np.float64)).astype(np.int64)


def _spread(entries: np.ndarray, count: int) -> np.ndarray:
    """Pivots far from each other: the first entry, then always the one farthest from all chosen before."""
    chosen = [0]
    gap = _squares(entries, entries[:1])[:, 0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _squares(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def _nearest(points: np.ndarray, to_pivots: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest entry, the lower one on ties, and the squared distance to it."""
    entries, of_entries = book.entries, _to_pivots(book.entries, book.pivots)
    best, chosen = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    for first in range(0, len(points), BLOCK):
        rows = np.arange(first, min(first + BLOCK, len(points)))
        bounds = np.zeros((len(rows), len(entries)), np.int64)
        for p in range(of_entries.shape[1]):
            np.maximum(bounds, np.abs(to_pivots[rows, p, None] - of_entries[None, :, p]), out=bounds)
        # rounding may widen a difference by two at most
        order = np.sort((np.maximum(bounds - 2, 0) << 16) | np.arange(len(entries)), axis=1)
        for place in range(0, len(entries), TRIED):
            bound = order[:, place] >> 16
            still = bound * bound <= best[rows]
            rows, order = rows[still], order[still]
            if not len(rows):
                break
            tried = order[:, place : place + TRIED] & 0xFFFF
            gaps = entries[tried] - points[rows, None]
            distances = np.einsum("nkd,nkd->nk", gaps, gaps)
            least = distances.min(axis=1)
            entry = np.where(distances == least[:, None], tried, len(entries)).min(axis=1)
            better = (least < best[rows]) | ((least == best[rows]) & (entry < chosen[rows]))
            best[rows[better]], chosen[rows[better]] = least[better], entry[better]
    return chosen, best


def _assigned(batch: pa.RecordBatch, books: list[Codebook]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every part position the parts of a batch, their entries and squared distances."""
    points, near = (np.split(matrix(batch.column(c), batch.num_rows), len(books), axis=1) for c in ("components", "near"))
    for book, part, to_pivots in zip(books, points, near):
        yield part, *_nearest(part, to_pivots, book)


def _refined(table: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """The codebooks after one round; entries without parts stay."""
    width = books[0].entries.shape[1]
    axes = [f"x{i}" for i in range(width)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book.entries), width + 1), np.int64) for book in books]
        for batch in batches:
            for total, (part, entry, _) in zip(totals, _assigned(batch, books)):
                np.add.at(total, entry, np.column_stack([np.ones(len(part), np.int64), part]))
        for number, total in enumerate(totals):
            held = np.flatnonzero(total[:, 0])
            columns = [np.full(len(held), number), held, *total[held].T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "n", *axes])

    schema = ", ".join(f"{c} long" for c in ["part", "entry", "n", *axes])
    sums = table.mapInArrow(gather, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *axes]])
    entries = [book.entries.copy() for book in books]
    for row in sums.collect():  # a row per entry of the codebooks
        entries[row["part"]][row["entry"]] = [row[c] // row["n"] for c in axes]
    return [Codebook(own, book.pivots) for own, book in zip(entries, books)]


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, list[list[list[int]]]]:
    """Codes of all usable vectors, and the codebook of every part position.

    ``vectors`` has ``vec_id`` and ``embedding``. The first result has its other columns but for
    ``embedding``, with ``codes`` (one entry number per part, from zero) and ``error`` (the squared
    distances between parts and their entries, summed), replacing columns of these names. A
    codebook is a list of entries, each a list of whole numbers.

    Components become ``floor(scale * x)``, at most ``LIMIT`` on either side. Codebooks start as the
    parts of the vectors with the smallest ids, and at most ``entries`` of them: fewer vectors give
    fewer entries. Vectors that are null, empty, or hold a null or a number that is not finite are
    left out, and so are those of another length than the vector of the smallest id. Repeated rows
    count as often as they stand there. Without any usable vector both results are empty.
    """
    if not 0 < entries <= 1 << 16:
        raise ValueError(f"entries must lie between 1 and {1 << 16}, got {entries}")
    others = [c for c in vectors.columns if c not in ("embedding", "codes", "error")]
    names = [f"kept{i}" for i in range(len(others))]  # no column of the caller clashes with those added here
    kept = [F.col(f"`{c}`").alias(name) for c, name in zip(others, names)]
    usable = vectors.filter(is_usable("embedding")).select("vec_id", whole("embedding", scale, LIMIT).alias("components"), *kept)
    size = usable.agg(F.min_by(F.size("components"), F.struct("vec_id", "components"))).first()[0]

    def named(coded: DataFrame) -> DataFrame:
        return coded.select(*[F.col(name).alias(c) for c, name in zip(others, names)], "codes", "error")

    if size is None:
        return named(usable.select(*names, F.col("components").alias("codes"), F.lit(0).cast("long").alias("error"))), [[] for _ in range(parts)]
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    usable = usable.filter(F.size("components") == size)
    first = usable.orderBy("vec_id", "components").limit(entries).select("components").collect()
    usable = usable.drop("vec_id")
    starts = np.split(np.array([row[0] for row in first], np.int64), parts, axis=1)
    books = [Codebook(start, _spread(start, PIVOTS)) for start in starts]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.split(matrix(batch.column("components"), batch.num_rows), parts, axis=1)
            near = np.concatenate([_to_pivots(part, book.pivots) for part, book in zip(points, books)], axis=1)
            width = near.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, width), pa.int32()), pa.array(near.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "near"])

    table = stored(usable.mapInArrow(measure, usable.withColumn("near", F.col("components")).schema), "vector-parts")
    for _ in range(rounds):
        books = _refined(table, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(entry, error) for _, entry, error in _assigned(batch, books)]
            codes = np.column_stack([entry for entry, _ in found])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts), pa.int32()), pa.array(codes.ravel(), pa.int32()))
            error = pa.array(sum(error for _, error in found), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), lists, error], [*names, "codes", "error"])

    schema = table.select(*names, F.col("components").alias("codes"), F.lit(0).cast("long").alias("error")).schema
    return named(table.mapInArrow(encode, schema)), [book.entries.tolist() for book in books]


def as_hex(codes: Column | str) -> Column:
    """Codes as text, two hexadecimal digits each; for codebooks of at most 256 entries."""
    return F.array_join(F.transform(codes, lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
