"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the smallest ``SIZE`` distinct hashes among a text's runs of five
words, in order. Fingerprints of parts merge into the fingerprint of the whole, and two
of them estimate how alike their texts are, how much of one is in the other, and how
many distinct shingles a text has. With 128 hashes, resemblance is off by about 0.04.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.llm.words import distinct, shingles, text_blocks, words_of

SIZE = 128
SHINGLE_WORDS = 5
HASH_BITS = 48


def _sketches(texts: pa.Array) -> pa.Array:
    """Every text's smallest distinct shingle hashes."""
    made = []
    for block in text_blocks(pa.record_batch([texts], ["text"])):
        words = words_of(block.column("text"))
        hashes, firsts = shingles(words.hashes(), words.firsts, SHINGLE_WORDS)
        text = np.repeat(np.arange(block.num_rows, dtype=np.uint64), np.diff(firsts))
        # a block has fewer than 2 ** 16 texts, so text number and hash fit into 64 bits
        keys = distinct((text << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
        bounds = np.searchsorted(keys, np.arange(block.num_rows, dtype=np.uint64) << np.uint64(HASH_BITS))
        counts = np.diff(np.append(bounds, len(keys)))
        smallest = np.arange(len(keys)) - np.repeat(bounds, counts) < SIZE
        values = (keys[smallest] & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(np.minimum(counts, SIZE)))).astype(np.int32)
        made.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)))
    return pa.concat_arrays(made) if made else pa.array([], pa.list_(pa.int64()))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column, an array of longs.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z. A text of
    fewer than five words is one shingle; a null text, or one without words, has none.
    """
    return F.arrow_udf(_sketches, "array<long>")(text)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts or corpora together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of distinct shingles that both have, of those that either has. Two empty texts: 1."""
    whole = merged(a, b)
    both = F.size(F.array_intersect(whole, F.array_intersect(a, b)))
    return F.when(F.size(whole) == 0, 1.0).otherwise(both / F.size(whole))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    estimate = (SIZE - 1) * float(1 << HASH_BITS) / F.element_at(a, -1)
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise(estimate)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s distinct shingles that ``b`` has too, between 0 and 1. An empty ``a``: 1."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal text, twelve digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), HASH_BITS // 4, "0")), "")
