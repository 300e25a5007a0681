"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

A text's features say which words, word beginnings, word pairs and pairs with one
word between it contains; how often does not matter. The regression is fitted by
FTRL-proximal: every coordinate has its own learning rate, and the L1 penalty
leaves few weights other than zero, so the model is a short list that every task
holds. Word beginnings catch inflected forms that no labelled text contained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import distinct, mixed, text_blocks, words_of

STEM_BYTES = (4, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights other than zero, by feature index below ``2 ** bits``, and the intercept."""

    bits: int
    intercept: float
    indices: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, dtype=np.float64)
        table[self.indices] = self.weights
        return table


def _features(texts: pa.Array, bits: int, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature index) of every distinct feature, ordered by text.

    With ``weights``, features whose weight is zero are left out.
    """
    words = words_of(texts)
    hashes = words.hashes()
    row = np.repeat(np.arange(len(texts), dtype=np.int64), words.counts())
    kinds = [(hashes, row)]
    kinds += [(words.hashes(n) + np.uint64(n), row) for n in STEM_BYTES]
    for kind, gap in enumerate((1, 2), 11):
        same = row[gap:] == row[:-gap]
        pair = hashes[:-gap][same] * np.uint64(3) + hashes[gap:][same] + np.uint64(kind)
        kinds.append((pair, row[gap:][same]))
    keys = []
    for values, rows in kinds:
        index = (mixed(values) >> np.uint64(64 - bits)).astype(np.int64)
        if weights is not None:
            held = weights[index] != 0
            index, rows = index[held], rows[held]
        keys.append((rows << bits) | index)
    found = distinct(np.concatenate(keys))
    return found >> bits, found & ((1 << bits) - 1)


def _ftrl(texts: list[np.ndarray], labels: np.ndarray, size: int, alpha: float, beta: float, l1: float, l2: float, epochs: int) -> np.ndarray:
    """FTRL-proximal over texts given as feature indices; the last coordinate is the intercept."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[size] = 0

    def weights(at):
        over = np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -np.sign(z[at]) * over / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for features, label in zip(texts, labels):
            at = np.append(features, size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            root = np.sqrt(n[at] + gradient**2)
            z[at] += gradient - (root - np.sqrt(n[at])) / alpha * w
            n[at] = root**2
    return weights(np.arange(size + 1))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    bits: int = 20,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 5.0,
    l2: float = 0.0,
    epochs: int = 3,
) -> ToxicityModel:
    """Fit the regression on at most ``max_texts`` labelled texts.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1). Labelled documents beyond ``max_texts`` are left out by the
    hash of their id, so a rerun picks the same ones. Null labels and null ids are
    not used, of several labels for one id the largest counts, and a null text is
    an empty one. Without any labelled text the model scores every text 0.5.
    """
    sample = (
        labels.filter("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_texts)
    )
    chosen = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")  # max_texts rows of two numbers at most
        .select("text", "_toxic", F.xxhash64("doc_id", "text").alias("_order"))
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            for block in text_blocks(batch):
                row, feature = _features(block.column("text"), bits)
                texts += np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, block.num_rows)))
                marks.append(block.column("_toxic").to_numpy())
        marks = np.concatenate(marks) if marks else np.zeros(0)
        weights = _ftrl(texts, marks, 1 << bits, alpha, beta, l1, l2, epochs)
        held = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"index": pa.array(held, pa.int64()), "weight": pa.array(weights[held], pa.float64())})

    fitted = chosen.repartition(1).sortWithinPartitions("_order").mapInArrow(train, "index long, weight double").toPandas()
    indices, weights = fitted["index"].to_numpy(np.int64), fitted["weight"].to_numpy(np.float64)
    last = indices == 1 << bits
    return ToxicityModel(bits, float(weights[last].sum()), indices[~last], weights[~last])


def _scored(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """The kept columns under neutral names, with _score."""
    names = ["_text" if c == "text" else f"_keep{i}" for i, c in enumerate(keep)]
    sent = documents.select(*[F.col(f"`{c}`").alias(n) for c, n in zip([*keep, "text"], names if "text" in keep else [*names, "_text"])])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for batch in batches:
            for block in text_blocks(batch, "_text"):
                row, feature = _features(block.column("_text"), model.bits, weights)
                total = np.bincount(row, weights[feature], minlength=block.num_rows) + model.intercept
                chance = pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))
                yield pa.RecordBatch.from_arrays([*(block.column(n) for n in names), chance], [*names, "_score"])

    return sent.mapInArrow(score, sent.select(*names, F.lit(0.0).alias("_score")).schema), names


def toxicity_scores(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every document and its ``score`` between 0 and 1.

    One row per input row, whole texts. A null or empty text has no features and
    gets the score of the intercept.
    """
    scored, names = _scored(documents, model, keep)
    return scored.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], F.col("_score").alias("score"))


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns."""
    columns = tuple(documents.columns)
    scored, names = _scored(documents, model, columns)
    return scored.filter(F.col("_score") < threshold).select(*[F.col(n).alias(c) for c, n in zip(columns, names)])


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by the checksum of its id: never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
