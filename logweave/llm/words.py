"""Words of many texts at once: numpy passes over the bytes of an Arrow column.

A text's words are its longest runs of word bytes. Every word gets a 64-bit hash
without a Python loop over words: with ``p(i) = MULTIPLIER ** i`` (modulo 2**64),
the running sum of ``byte * p(i)`` over a word, divided by ``p(start)``, depends
on the word's bytes only. All results are reproducible across machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_JOIN = np.uint64(0xD6E8FEB86659FD93)

BLOCK_BYTES = 4 << 20

def word_bytes(*inside: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values belong to words, from inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in inside:
        table[first : last + 1] = True
    return table


LETTERS_DIGITS = word_bytes((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
"""ASCII letters and digits and every non-ASCII character."""

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hash values so that every bit depends on every input bit."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    v ^= v >> np.uint64(33)
    return v


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, dtype=np.uint64)
    table[:1] = 1
    return np.cumprod(table, dtype=np.uint64)


@dataclass
class Words:
    """The words of a block of texts; word ``i`` spans bytes ``starts[i]:ends[i]`` of the block."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    """Index of each text's first word, and one past the last word at the end."""
    sums: np.ndarray
    inverse: np.ndarray

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Hash of every word, or of its first bytes only."""
        ends = self.ends if first_bytes is None else np.minimum(self.ends, self.starts + first_bytes)
        return mixed((self.sums[ends] - self.sums[self.starts]) * self.inverse)

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def words_of(texts: pa.Array, is_word: np.ndarray = LETTERS_DIGITS) -> Words:
    """Split texts into words, with A-Z taken as a-z. Nulls have no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8)[bounds[0] : bounds[-1]] if values else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    if len(data):
        edge[1:-1] |= inside[1:] != inside[:-1]
    cuts = np.flatnonzero(edge)
    left = cuts[:-1]
    held = inside[left] if len(left) else np.zeros(0, dtype=bool)
    starts, ends = left[held], cuts[1:][held]
    folded = _FOLD[data].astype(np.uint64)
    folded += np.uint64(1)
    folded *= _powers(MULTIPLIER, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(folded, out=sums[1:])
    return Words(starts, ends, np.searchsorted(starts, bounds), sums, _powers(_INVERSE, len(data) + 1)[starts])


def shingles(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and each text's first shingle (one past the end last).

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    counts = np.diff(firsts)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    shingle_firsts = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(shingle_firsts[-1]) + np.repeat(firsts[:-1] - shingle_firsts[:-1], made)
    joined = hashes[at]
    short = np.repeat(counts < width, made)
    last = np.repeat(firsts[1:] - 1, made)
    for step in range(1, width):
        following = joined * _JOIN + hashes[np.minimum(at + step, last)]
        joined = np.where(short & (at + step > last), joined, following) if short.any() else following
    return mixed(joined), shingle_firsts


def text_blocks(batch: pa.RecordBatch, column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts together stay near ``most`` bytes, so memory stays bounded.

    A longer text makes a slice of its own; no text is cut. A slice has at most
    ``most / 128`` rows.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    blocks = np.cumsum(sizes + 128, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
