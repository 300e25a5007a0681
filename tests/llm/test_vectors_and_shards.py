"""Vector codes, hard negatives and shards against brute force, on small tables with odd rows.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import hard_negatives, sharding
from logweave.llm.hard_negatives import mine_hard_negatives
from logweave.llm.sharding import shard_of, shard_records, write_shards
from logweave.llm.vector_codes import as_hex, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, components string, kept0 string"


def _vectors(count: int, size: int = 8, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    # a coarse grid: many ties between distances and between scores
    rows = [(i, [rng.randrange(-3, 4) / 4 for _ in range(size)], rng.randrange(3), "c", None) for i in range(0, 3 * count, 3)]
    odd = [None, [], [float("nan")] * size, [1.0] * (size - 1) + [None], [float("inf")] + [0.0] * (size - 1), [1.0] * (size + 4)]
    rows += [(5000 + i, vector, 1, None, "k") for i, vector in enumerate(odd)]
    return [*rows, (6000, [0.5] * size, None, None, None), (6001, [3.0e38] * size, 2, None, None)]


def _usable(rows: list[tuple], size: int, scale: int, limit: int) -> list[tuple]:
    kept = [r for r in rows if r[1] and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [max(-limit, min(limit, math.floor(scale * x))) for x in r[1]], r[2]) for r in kept]


def test_codes_match_brute_force(spark):
    rows = _vectors(300)
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=20, rounds=3, scale=10)
    points = sorted(_usable(rows, 8, 10, 1 << 26))

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), number) for number, entry in enumerate(book))

    want_books = [[p[1][at : at + 4] for p in points[:20]] for at in (0, 4)]
    for _ in range(3):
        for k, book in enumerate(want_books):
            groups = {}
            for _, vector, _ in points:
                part = vector[4 * k : 4 * k + 4]
                groups.setdefault(nearest(part, book)[1], []).append(part)
            want_books[k] = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else entry for i, entry in enumerate(book)]
    assert books == want_books
    assert coded.columns == ["vec_id", "label", "components", "kept0", "codes", "error"]
    got = {r.vec_id: r for r in coded.withColumn("text", as_hex("codes")).collect()}
    assert sorted(got) == [p[0] for p in points]
    for vec_id, vector, label in points:
        found = [nearest(vector[at : at + 4], book) for at, book in zip((0, 4), want_books)]
        row = got[vec_id]
        assert (row.codes, row.error, row.label) == ([n for _, n in found], sum(d for d, _ in found), label)
        assert row.text == "".join(f"{n:02x}" for _, n in found)


def test_codes_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], 0, "c", None)] * 3, SCHEMA)
    coded, books = compress_vectors(few, parts=2)
    assert books == [[[1024]] * 3, [[2048]] * 3] and [tuple(r) for r in coded.select("codes", "error").collect()] == [([0, 0], 0)] * 3
    coded, books = compress_vectors(few.limit(0), parts=2)
    assert books == [[], []] and coded.columns[-2:] == ["codes", "error"] and coded.count() == 0
    with pytest.raises(ValueError):
        compress_vectors(few, parts=3)


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rows = _vectors(200, size=24)
    frame = spark.createDataFrame([*rows, *rows[:20]], SCHEMA)
    points = [p for p in _usable(rows, 24, 16, 1 << 21) if p[2] is not None]
    want = set()
    for anchor, vector, label in points:
        if anchor % 6:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, other, own in points if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:4]:
            near = [(i, -s) for s, i, own in scored if own != label and -50 * minus <= -100 * s <= -90 * minus]
            want |= {(anchor, positive, place + 1, i, -minus, s) for place, (i, s) in enumerate(near[:2])}
    got = mine_hard_negatives(frame, every=6, positives=4, negatives=2, low=50, high=90, scale=16).collect()
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want
    assert mine_hard_negatives(frame.limit(0)).count() == 0


def test_shards_follow_weights_and_move_few_records(spark):
    keys = spark.range(20_000).select(F.col("id").alias("doc_id"))
    placed = keys.select(
        shard_of("doc_id", [1, 2, 1]).alias("before"), shard_of("doc_id", [1, 2, 1, 1]).alias("grown"), shard_of("doc_id", [1, 0, 1]).alias("less")
    ).collect()
    counts = Counter(r.before for r in placed)
    assert all(abs(counts[s] - share) < 400 for s, share in enumerate((5000, 10_000, 5000)))
    assert all(r.grown in (r.before, 3) for r in placed) and abs(sum(r.grown == 3 for r in placed) - 4000) < 400
    assert all(r.less == r.before for r in placed if r.before != 1) and {r.less for r in placed} == {0, 2}
    with pytest.raises(ValueError):
        shard_of("doc_id", [0.0])


def test_slots_have_no_gaps(spark, monkeypatch, scratch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 50)
    rows = [(i, f"text {i}", "x", "y") for i in range(700)] + [(7, "text", "x", None)] * 300 + [(None, None, None, None)] * 5
    frame = spark.createDataFrame(rows, "doc_id long, text string, slot string, cell string")
    placed = shard_records(frame, [1.0] * 3)
    got = placed.collect()
    assert placed.columns == ["doc_id", "text", "cell", "shard", "slot"]
    assert Counter((r.doc_id, r.text, r.cell) for r in got) == Counter((r[0], r[1], r[3]) for r in rows)
    for shard in range(3):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert sorted(map(str, shard_records(frame.repartition(5), [1.0] * 3).collect())) == sorted(map(str, got))
    assert shard_records(frame.limit(0), [1.0]).count() == 0
    write_shards(frame, f"{scratch}/shards", [1.0] * 3)
    assert spark.read.parquet(f"{scratch}/shards").groupBy("shard").count().count() == 3
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)
