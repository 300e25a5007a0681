"""Near-duplicate documents by SimHash fingerprints, compared through pivot distances.

A fingerprint has 64 bits; bit i is set when it is set in more than half of the
hashes of a text's word shingles. Documents are linked when their fingerprints
differ in few bits. Equal fingerprints are one class from the start, so thousands
of copies cost as much as one text.

Every class stores its distances to fixed pivot fingerprints. Two fingerprints at
distance d differ by at most d in every such distance (triangle inequality), so a
pair whose largest coordinate difference exceeds the limit is discarded; only
survivors have their bits compared. Pairs are formed by joining on one pivot
distance, within groups that agree in enough blocks of bits: d changed bits leave
all but d blocks as they were. No pair within the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.storage import stored

HASH_SEED = 42
PIVOTS = tuple(sum(1 << bit for bit in range(64) if bit >> k & 1) for k in range(6)) + (
    0,
    sum(1 << bit for bit in range(64) if bit.bit_count() % 2),
)
"""Reference fingerprints, 32 bits from each other: eight distances fit into one long."""


def _fingerprint(text: bytes, words: int) -> int:
    """SimHash of the runs of ``words`` words, with A-Z as a-z; zero without any word."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    starts = np.concatenate(([0], np.cumsum(lengths)))
    width = min(words, len(parts))
    cuts = map(slice, starts[: len(parts) - width + 1].tolist(), (starts[width:] - 1).tolist())
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED))
    values = np.fromiter(hashes, np.uint64, len(parts) - width + 1)
    ones = np.zeros(64, dtype=np.int64)
    for block in np.array_split(values, len(values) // 65_536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(values), bitorder="little").tobytes(), "little", signed=True)


def simhash_fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (a long holding 64 bits) of every whole text.

    Words are what whitespace separates. A text with fewer words than a shingle is
    one shingle; a null text, or one without words, has the fingerprint zero.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
            found = (_fingerprint(text.as_py(), words) for text in texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(fingerprints, f"doc_id {kind}, fingerprint long")


def _long(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one column ``fingerprint`` without repeats or nulls.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept) for kept in combinations(range(blocks), 2)]
    own = F.col("fingerprint")
    coordinates = reduce(Column.bitwiseOR, [F.shiftleft(_distance(own, _long(p)).cast("long"), 8 * i) for i, p in enumerate(PIVOTS)])
    parts = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), own.bitwiseAND(_long(m)).alias("part")) for i, m in enumerate(masks)]))
    table = fingerprints.select(own, coordinates.alias("coordinates"), parts.alias("p")).select("fingerprint", "coordinates", "p.*")
    first = F.col("coordinates").bitwiseAND(F.lit(255))
    right = table.select(F.col("fingerprint").alias("b"), F.col("coordinates").alias("of_b"), "mask", "part", first.alias("near"))
    left = table.select(
        F.col("fingerprint").alias("a"), F.col("coordinates").alias("of_a"), "mask", "part", F.explode(F.sequence(first, first + max_bits)).alias("near")
    )

    def coordinate(name: str, i: int) -> Column:
        return F.shiftrightunsigned(name, 8 * i).bitwiseAND(F.lit(255))

    close = reduce(Column.__and__, [F.abs(coordinate("of_a", i) - coordinate("of_b", i)) <= max_bits for i in range(len(PIVOTS))])
    once = (coordinate("of_a", 0) < coordinate("of_b", 0)) | (F.col("a") < F.col("b"))
    pairs = left.join(right, ["mask", "part", "near"]).filter(once & close & (_distance(F.col("a"), F.col("b")) <= max_bits))
    return pairs.select("a", "b").distinct()


def near_duplicates(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document, one row per input row.

    Documents belong to one component when a chain of links joins them, a link
    being fingerprints that differ in at most ``max_bits`` bits. ``component_id`` is
    the smallest ``doc_id`` of the component (null only when all its ids are null).
    Texts without words all have the fingerprint zero and are linked like any other.
    """
    marked = stored(simhash_fingerprints(documents, words), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    linked = classes.join(roots, classes.fingerprint == roots.node)
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = linked.join(smallest, "root").select("fingerprint", "component_id")
    alone = classes.join(merged, "fingerprint", "left_anti").select("fingerprint", F.col("first_id").alias("component_id"))
    return marked.join(merged.union(alone), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest ``doc_id``.

    Columns stay as they are. Of rows equal in ``doc_id`` and ``text`` one stays; those that share
    only a ``doc_id`` are different documents. Rows without a ``doc_id`` cannot be told apart and all stay.
    """
    text_hash = F.xxhash64("text")
    identity = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_hash.alias("text_hash")))
    marked = stored(near_duplicates(documents.select(identity.alias("doc_id"), "text"), words, max_bits), "near-duplicates")

    def same(rows: DataFrame) -> Column:
        return (documents["doc_id"] == rows["id.doc_id"]) & (F.xxhash64(documents["text"]) == rows["id.text_hash"])

    extra = marked.filter("doc_id <> component_id").select(F.col("doc_id").alias("id")).distinct()
    kept = documents.join(extra, same(extra), "left_anti")
    repeated = marked.groupBy(F.col("doc_id").alias("id")).count().filter("count > 1 and id is not null").select("id")
    repeated = stored(repeated, "repeated-documents")
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same(repeated), "left_anti").union(single)
