"""Operators held against slow versions of their definitions, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import decontamination, lm_scoring
from logweave.llm.decontamination import benchmark_overlap
from logweave.llm.fingerprints import HASH_BITS, SIZE, fingerprint, resemblance
from logweave.llm.lm_scoring import language_model_scores
from logweave.llm.mixing import cycled_weights, mix_sources
from logweave.llm.pii import find_personal_data
from logweave.llm.simhash import one_of_each_group


def _texts(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [(i, " ".join(rng.choice("abcdefg") for _ in range(rng.randrange(12)))) for i in range(count)]
    return [*texts, (900, texts[3][1]), (901, None), (902, "Ä b, A b! ä B"), (903, "only " * 5)]


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_scores(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "CELL_BYTES", 200)  # several cells and parts
    rows = _texts(60, 1)
    words = {i: re.findall(r"\w+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for i, text in rows}

    def grams(own):
        return Counter(tuple(own[i : i + n]) for n in range(order + 1) for i in range(len(own) - n + (n > 0)))

    every = sum((grams(own) for own in words.values()), Counter())
    got = {r.doc_id: r for r in language_model_scores(spark.createDataFrame(rows, "doc_id long, text string"), order=order).collect()}
    assert len(got) == len(rows)
    for doc_id, own in words.items():
        others = every - grams(own)
        total = 0.0
        for i, word in enumerate(own):
            for n in range(min(order, i + 1), 0, -1):
                seen = others[tuple(own[i - n + 1 : i + 1])]
                if seen or n == 1:
                    total += math.log(max(seen, 1) / max(others[tuple(own[i - n + 1 : i])], 1))
                    break
                total += math.log(0.4)
        assert got[doc_id].n_words == len(own) and math.isclose(got[doc_id].score, total, abs_tol=1e-9), (doc_id, own)


def test_mix_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(40), rng.choice(["a", "b", "c", "d", None])) for i in range(300)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = sorted((s for s in sizes if s), key=str) + [None]
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    left, targets, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            targets |= share
            break
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(frame, cycled_weights(frame, (3, 1, 2)), share=1.5, max_epochs=2).collect()
    taken = Counter()
    for r in got:
        assert math.isclose(r.target, targets[r.source]) and r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)


def test_fingerprints_hold_the_smallest_hashes(spark):
    rows = [(" ".join(f"w{i}" for i in range(first, first + size)),) for first, size in ((0, 400), (100, 400), (0, 7), (3, 3))]
    parts = [(" ".join(f"w{i}" for i in range(at, at + 5)),) for at in range(496)]

    def sketches(texts):
        return [r[0] for r in spark.createDataFrame(texts, "text string").coalesce(1).select(fingerprint("text")).collect()]

    hashes = [own[0] for own in sketches(parts)]  # a text of five words is one shingle
    assert all(0 <= x < 1 << HASH_BITS for x in hashes)
    want = [sorted(hashes[first : first + size - 4])[:SIZE] for first, size in ((0, 400), (100, 400), (0, 7))]
    assert sketches(rows)[:3] == want
    both = sorted({*want[0], *want[1]})[:SIZE]
    pair = spark.createDataFrame([(want[0], want[1])], "a array<long>, b array<long>").select(resemblance(F.col("a"), F.col("b"))).first()[0]
    assert pair == len({*want[0]} & {*want[1]} & {*both}) / SIZE


@pytest.mark.parametrize("max_bits, min_texts", [(1.0, 1), (1.6, 2)])
def test_words_that_give_personal_data_away(spark, max_bits, min_texts):
    rng = random.Random(4)
    values = [f"p{i}@mail.example" for i in range(8)]  # made up
    rows = []
    for i in range(80):
        own = [f"w{min(int(rng.expovariate(0.08)), 60)}" for _ in range(rng.randrange(3, 14))]
        for value in rng.sample(values, rng.choice([0, 0, 1, 2])):
            own.insert(rng.randrange(len(own) + 1), value)
        rows.append((i, " ".join(own)))
    rows += [(0, rows[0][1]), (90, None), (91, ""), (92, f"{values[0]} " + "far " * 500 + "Zebulon"), (None, rows[5][1])]

    def parts(text, pattern):
        return {m.group().lower() for m in re.finditer(pattern, text or "")}

    mail, word = r"[\w.]+@[\w.]+", r"[A-Za-z0-9]+"
    held = [(parts(text, mail), parts(text, word)) for _, text in rows]
    said, together = Counter(w for _, own in held for w in own), Counter((v, w) for found, own in held for v in found for w in own)
    want = []
    for (doc_id, text), (found, own) in zip(rows, held):
        telling = {w for w in own for v in found if together[v, w] >= min_texts and -math.log2(together[v, w] / said[w]) <= max_bits}
        spans = [(m.start(), m.end(), "email") for m in re.finditer(mail, text or "")]
        outside = re.sub(mail, lambda m: " " * len(m[0]), text or "")
        spans += [(m.start(), m.end(), "word") for m in re.finditer(word, outside) if m[0].lower() in telling]
        want.append((str(doc_id), sorted(spans)))
    assert any(kind == "word" for _, spans in want for *_, kind in spans)
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), max_bits, min_texts).collect()
    assert sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in got) == sorted(want)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400])
def test_benchmark_items_sent_to_tasks_or_joined(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    items = [(f"i{i}", " ".join(rng.choice("abcd") for _ in range(rng.choice([3, 8, 10, 14])))) for i in range(40)]
    items += [items[0]] * 30 + [("i1", "x y z"), (None, "only here"), ("i2", None), ("i3", "")]
    texts = [(i, " ".join(rng.choice("abcd") for _ in range(rng.randrange(60)))) for i in range(60)]
    texts += [(70, None), (71, ""), (72, "X, y z! only here"), (73, items[5][1])]
    got = {r.doc_id: r for r in benchmark_overlap(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")).collect()}
    for doc_id, text in texts:
        words = re.findall(r"\w+", (text or "").lower())
        hit, names = set(), set()
        for name, item in items:
            own = re.findall(r"\w+", item or "")
            size = min(10, len(own))
            for first in range(len(own) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[first : first + size]:
                        hit |= set(range(at, at + size))
                        names |= {name} - {None}
        assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id]["items"]) == (len(words), len(hit), sorted(names)), text


def test_texts_that_share_an_id_are_told_apart(spark):
    texts = [(3, "a b c d"), (5, "other words stand here"), (5, "a b c d"), (5, "other words stand here"), (8, "other words stand here"), (None, "a b c d")]
    kept = one_of_each_group(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [texts[0], texts[1], texts[5]]))
