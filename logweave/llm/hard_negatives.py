"""Hard negatives for training retrieval models: rows of another label that score almost as high as a positive.

Scores are inner products of whole numbers. Every anchor is compared with all rows in blocks
that lie in memory by dimension. An anchor reads the dimensions in the order of its own
largest components. After each few, the smallest and largest values that the remaining ones
can still add bound every row's score; rows whose bounds miss what is looked for leave the
candidates, and only the few left are summed to the end. Bounds never exclude a row that
belongs to the result, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored
from logweave.llm.vectors import is_usable, matrix, whole

BLOCK_ROWS = 8192
"""Rows, and anchors, that one task holds at a time, about."""
Search = Callable[[pa.Table, pa.Table], pa.Table]
LIMIT = 1 << 21
"""Largest component after scaling; scores of up to 2,048 dimensions are then exact as floating-point numbers."""
STEP = 8
"""Dimensions read between two looks at the bounds."""


@dataclass
class _Block:
    """Rows of one label side by side, each dimension in a row of its own."""

    ids: np.ndarray
    columns: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


@dataclass
class _Scan:
    """Partial scores of the rows still in question; the rest of the dimensions adds ``low`` to ``high``."""

    rows: np.ndarray
    scores: np.ndarray
    low: float
    high: float

    def keep(self, wanted: np.ndarray) -> None:
        if not wanted.all():
            self.rows, self.scores = self.rows[wanted], self.scores[wanted]


def _sorted(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors in the order of ids; of rows that share an id the first by label and vector counts."""
    rows = rows.sort_by([("vec_id", "ascending"), ("label", "ascending"), ("tie", "ascending")])
    ids = rows["vec_id"].to_numpy()
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
    rows = rows.take(first)
    return ids[first], rows["label"].to_numpy(), matrix(rows["components"], len(first)).astype(np.float64)


def _block(ids: np.ndarray, vectors: np.ndarray) -> _Block:
    return _Block(ids, np.ascontiguousarray(vectors.T), vectors.min(axis=0), vectors.max(axis=0))


def _scan(anchor: np.ndarray, block: _Block, shrink: Callable[[_Scan], None]) -> _Scan:
    """Scores of the rows that ``shrink`` leaves; it is called after every ``STEP`` dimensions."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * block.lowest, anchor * block.highest])[:, order]
    low = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
    high = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
    scan = _Scan(np.arange(len(block.ids)), np.zeros(len(block.ids)), low[0], high[0])
    for first in range(0, len(order), STEP):
        read = order[first : first + STEP]
        columns = block.columns[read]
        scan.scores = scan.scores + anchor[read] @ (columns if len(scan.rows) == len(block.ids) else columns[:, scan.rows])
        end = min(first + STEP, len(order))
        scan.low, scan.high = low[end], high[end]
        shrink(scan)
        if not len(scan.rows):
            break
    return scan


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, the smaller id first on ties."""
    return np.lexsort((ids, -scores))[:count]


def _positives(count: int) -> Search:
    """The ``count`` best rows of each anchor's own label within one block."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, vectors = _sorted(rows)
        blocks = {label: _block(ids[labels == label], vectors[labels == label]) for label in np.unique(labels).tolist()}
        found = []
        for anchor_id, label, anchor in zip(*_sorted(anchors)):
            if label not in blocks:
                continue
            block = blocks[label]

            def shrink(scan: _Scan) -> None:
                if len(scan.rows) > count + 1:  # one of them may be the anchor
                    least = np.partition(scan.scores, len(scan.scores) - count - 1)[len(scan.scores) - count - 1]
                    scan.keep(scan.scores + scan.high >= least + scan.low)

            scan = _scan(anchor, block, shrink)
            scan.keep(block.ids[scan.rows] != anchor_id)
            best = _best(block.ids[scan.rows], scan.scores, count)
            found += [(anchor_id, i, s) for i, s in zip(block.ids[scan.rows[best]].tolist(), scan.scores[best].tolist())]
        anchor_ids, positives, scores = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"anchor_id": anchor_ids, "positive_id": positives, "positive_score": scores})

    return search


def _negatives(count: int, low: int, high: int) -> Search:
    """For every positive of each anchor, the ``count`` best rows of other labels within one block and the score window."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, vectors = _sorted(rows)
        block = _block(ids, vectors) if len(ids) else None
        goals = dict(zip(anchors["vec_id"].to_pylist(), anchors["positives"].to_pylist()))
        found = []
        for anchor_id, label, anchor in zip(*_sorted(anchors)) if block else ():
            positives = goals[anchor_id]
            # whole scores s with low * p <= 100 * s <= high * p
            windows = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in positives]
            windows_open = [w for w in windows if w[0] <= w[1]]
            other = labels != label

            def shrink(scan: _Scan) -> None:
                if len(scan.rows) == len(ids):
                    scan.keep(other)
                wanted = np.zeros(len(scan.rows), dtype=bool)
                for least, most in dict.fromkeys(windows_open):
                    # rows that are surely inside push out those surely below the best of them
                    inside = scan.scores[(scan.scores + scan.low >= least) & (scan.scores + scan.high <= most)]
                    if len(inside) >= count:
                        least = max(least, np.partition(inside, len(inside) - count)[len(inside) - count] + scan.low)
                    wanted |= (scan.scores + scan.high >= least) & (scan.scores + scan.low <= most)
                scan.keep(wanted)

            scan = _scan(anchor, block, shrink)
            for positive, (least, most) in zip(positives, windows):
                inside = np.flatnonzero((scan.scores >= least) & (scan.scores <= most))
                best = inside[_best(ids[scan.rows[inside]], scan.scores[inside], count)]
                found += [(anchor_id, *positive.values(), i, s) for i, s in zip(ids[scan.rows[best]].tolist(), scan.scores[best].tolist())]
        columns = np.array(found, np.int64).reshape(-1, 5).T
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], columns)))

    return search


def _searched(rows: DataFrame, anchors: DataFrame, search: Search, schema: str) -> DataFrame:
    """``search`` over every block of anchors with every block of rows, each pair of blocks in a task of its own."""

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long"))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    n_rows, n_anchors = (table.count() // BLOCK_ROWS + 1 for table in (rows, anchors))
    left = rows.withColumn("row_block", own(n_rows)).withColumn("anchor_block", every(n_anchors))
    right = anchors.withColumn("anchor_block", own(n_anchors)).withColumn("row_block", every(n_rows))
    pair = ["row_block", "anchor_block"]
    return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(search, schema)


def mine_hard_negatives(
    vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels whose score is close to the positive's.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Anchors are the rows whose id is
    divisible by ``every``. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores. A negative's score lies between ``low`` and ``high`` percent of the
    positive's. Ties go to the smaller id. Components become ``floor(scale * x)``, at most
    ``LIMIT`` on either side.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Rows without an id or label, and vectors that are null, empty, or hold
    a null or a number that is not finite, take no part, nor do vectors of another length than that of the
    smallest id. Of rows that share an id the one with the smallest label counts.

    Anchors and rows meet in pairs of blocks of bounded size, so memory does not grow with the
    table. The work grows with the product of anchors and rows, as every anchor is held against
    all of them.
    """
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable("embedding"))
    table = usable.select("vec_id", F.col("label").cast("long").alias("label"), whole("embedding", scale, LIMIT).alias("components"))
    table = stored(table.withColumn("tie", F.xxhash64("components")), "vectors")
    size = table.agg(F.min_by(F.size("components"), F.struct("vec_id", "label", "tie"))).first()[0] or 0
    table = table.filter(F.size("components") == size)
    anchors = table.filter(F.col("vec_id") % every == 0)

    near = _searched(table, anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
    goals = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    aimed = stored(anchors.join(goals, "vec_id"), "anchors")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _searched(table, aimed, _negatives(negatives, low, high), schema)
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(hardest)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
