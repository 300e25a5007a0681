"""How expected every document is under an n-gram model of all the others.

The model is stupid backoff: a word's score is the share of its history's occurrences that
it follows, or, where the two never meet, ``backoff`` times its score with a shorter
history. Counts come from the whole corpus, less the document's own, so that no document
vouches for itself.

The count table is partitioned by n-gram hash. Documents are handled in cells of a few
thousand: a cell sends each partition the sorted distinct n-grams it has there, with their
counts, as one row; the partition adds up all cells' counts and answers every row with the
totals in the same order; the cell looks its n-grams up and sums per document. A frequent
n-gram is thus one entry per cell, however often it occurs. The shuffled texts serve both
the counting and the scoring.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import distinct, mixed, text_blocks, words_of

ORDER = 3
BACKOFF = 0.4
CELL_BYTES = 8 << 20
"""Text per cell and per partition of the count table: what one task holds at a time."""
SPARE_BITS = 20
"""Bits of an n-gram's hash beyond those that number all n-grams: one in a million is taken for another."""
NOTHING = np.uint64(0)
"""The n-gram of no words; it occurs once for every word."""


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, so that leading zeros compress away in the shuffle."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _grams(texts: pa.ChunkedArray, order: int, unused: np.uint64) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For every word the hashes of the 0 to ``order`` words ending with it, its place in the text, and words per text.

    Where a text has fewer words up to there, the hash is ``NOTHING``. The last ``unused`` bits of hashes are zero.
    """
    hashes, counts = [], []
    for block in text_blocks(pa.record_batch([texts.combine_chunks()], ["text"])) if len(texts) else []:
        words = words_of(block.column("text"))
        hashes.append(words.hashes())
        counts.append(words.counts())
    words, counts = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((hashes, np.uint64), (counts, np.int64)))
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = [np.full(len(words), NOTHING), words]
    for n in range(2, order + 1):
        longer = np.full(len(words), NOTHING)
        longer[1:] = mixed(grams[-1][:-1] * np.uint64(3) + words[1:] + np.uint64(n))
        longer[place < n - 1] = NOTHING
        grams.append(longer)
    return [gram >> unused << unused for gram in grams], place, counts


def _occurring(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order and how often each occurs."""
    values = np.sort(np.concatenate([grams[0], *(g[g != NOTHING] for g in grams[1:])]))
    known = distinct(values)
    return known, np.diff(np.append(np.searchsorted(values, known), len(values)))


def _repeats(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For every entry, how many entries have the same text and number."""
    keys = (text << 40) | at
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(sizes, sizes)
    return out


def language_model_scores(documents: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """``doc_id``, ``n_words``, ``score`` and ``word_score`` of every document, one row per input row.

    ``score`` is the sum of the natural logarithms of the words' backoff scores, and
    ``word_score`` their mean: the higher, the more usual the text. Words are runs of
    letters, digits and non-ASCII characters, with A-Z as a-z. A word that no other document
    has counts as seen once, after all backoffs. A text without words, or null, has score 0
    and no ``word_score``. Copies vouch for each other.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = parts = size // CELL_BYTES + 1
    unused = np.uint64(max(0, 64 - SPARE_BITS - (size * order).bit_length()))
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(cells)).alias("cell"), "doc_id", "text")

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        known, often = _occurring(_grams(rows["text"], order, unused)[0])
        # parts are ranges of hashes, so each one's n-grams lie together
        part = ((known >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        held, starts = np.unique(part, return_index=True)
        split = [*zip(starts, [*starts[1:], len(known)])]
        steps = [_packed(np.diff(known[a:b] >> unused, prepend=NOTHING)) for a, b in split]
        return pa.table({"part": held, "cell": [key[0].as_py()] * len(held), "steps": steps, "counts": [_packed(often[a:b]) for a, b in split]})

    def total(key: tuple, rows: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpacked(x.as_py()), dtype=np.uint64) for x in rows["steps"]]
        counts = np.concatenate([_unpacked(x.as_py()) for x in rows["counts"]])
        every = np.concatenate(grams)
        by_gram = np.argsort(every)
        ordered = every[by_gram]
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        sums = np.add.reduceat(counts[by_gram], starts)
        totals = np.empty(len(every), np.uint64)
        totals[by_gram] = np.repeat(sums, np.diff(np.append(starts, len(every))))
        pieces = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
        return pa.table({"cell": rows["cell"], "part": rows["part"], "totals": [_packed(x) for x in pieces]})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        grams, place, counts = _grams(rows["text"], order, unused)
        text = np.repeat(np.arange(len(counts)), counts)
        known, _ = _occurring(grams)
        answers = answers.sort_by("part")
        totals = np.concatenate([_unpacked(x.as_py()) for x in answers["totals"]] or [np.zeros(0, np.uint64)]).astype(np.int64)
        others = []
        for gram in grams:
            at = np.searchsorted(known, gram)
            others.append(totals[at] - _repeats(text, at))
        logs, open_ = np.zeros(len(text)), np.ones(len(text), dtype=bool)
        for n in range(order, 0, -1):
            before = others[0] if n == 1 else np.append(0, others[n - 1][:-1])
            met = open_ & (place >= n - 1) & ((others[n] > 0) | (n == 1))
            logs[met] += np.log(np.maximum(others[n][met], 1) / np.maximum(before[met], 1))
            open_ &= ~met
            logs[open_ & (place >= n - 1)] += np.log(backoff)
        sums = np.bincount(text, logs, minlength=len(counts))
        return pa.table({"doc_id": rows["doc_id"], "n_words": counts, "score": sums})

    counted = texts.groupBy("cell").applyInArrow(count, "part long, cell long, steps binary, counts binary")
    totals = counted.groupBy("part").applyInArrow(total, "cell long, part long, totals binary")
    scored = texts.groupBy("cell").cogroup(totals.groupBy("cell")).applyInArrow(score, f"doc_id {kind}, n_words long, score double")
    return scored.withColumn("word_score", F.when(F.col("n_words") > 0, F.col("score") / F.col("n_words")))
