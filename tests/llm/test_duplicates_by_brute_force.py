"""Repeated passages, SimHash fingerprints and toxicity held against plain versions or held-out labels."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from logweave.llm.line_dedup import remove_repeated_lines
from logweave.llm.simhash import simhash_fingerprints
from logweave.llm.toxicity import fit_toxicity, held_out, toxicity_scores


def test_repeated_windows_of_lines(spark):
    rng = random.Random(7)
    texts = [(i, "\n".join(rng.choice(["a b", "c", "d  e f", "", "g"]) for _ in range(rng.randrange(9)))) for i in range(80)]
    rng.shuffle(texts)
    seen, want = set(), {}
    for doc_id, text in sorted(texts):
        lines = [tuple(line.split()) for line in text.split("\n") if line.split()]
        covered = set()
        for first in range(max(len(lines) - 2, min(len(lines), 1))):
            own = tuple(lines[first : first + 3])
            if own in seen:
                covered |= set(range(first, first + 3))
            seen.add(own)
        want[doc_id] = [word for i, line in enumerate(lines) if i not in covered for word in line]
    got = remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.split() for r in got} == want


def test_shared_runs_of_words(spark):
    """No run of 50 words stays that an earlier text has; nothing goes that lies in no shared run of 26."""
    rng = random.Random(8)
    passages = [[f"p{k}x{i}" for i in range(rng.choice([20, 25, 26, 49, 50, 51, 90]))] for k in range(25)]
    texts = []
    for doc in range(60):
        words = []
        for k in rng.sample(range(25), rng.randrange(4)):
            cut = rng.choice([0, 0, rng.randrange(20)])
            words += [f"o{doc}x{len(words)}x{i}" for i in range(rng.randrange(1, 40))] + passages[k][cut:]
        texts.append((doc, "".join(word + rng.choice([" "] * 30 + ["\n"]) for word in words)))
    got = {r.doc_id: set(r.text.split()) for r in remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    earlier, removed = {26: set(), 50: set()}, 0
    for doc_id, text in texts:  # no word stands twice in a text
        words = text.split()
        runs = {size: [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] for size in earlier}
        shared = {word for run in runs[26] if run in earlier[26] for word in run}
        assert set(words) - got[doc_id] <= shared
        assert not any(run in earlier[50] and set(run) <= got[doc_id] for run in runs[50])
        removed += len(set(words) - got[doc_id])
        for size, found in runs.items():
            earlier[size] |= set(found)
    assert removed > 500


def test_fingerprints_bit_by_bit(spark):
    rng = random.Random(9)
    texts = [(i, rng.choice([" ", "\t", "\r\n"]).join(rng.choice(["Ab", "ab", "ÄB", "c d", "e"]) for _ in range(i))) for i in range(40)]
    got = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in simhash_fingerprints(spark.createDataFrame([*texts, (99, None)], "doc_id long, text string")).collect()}
    assert got.pop(99) == 0
    for doc_id, text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\r\n", " ").split(" ") if text else []
        parts = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(part.encode(), seed=42) for part in parts]
        assert got[doc_id] == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)), text


def test_toxicity_of_held_out_documents(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(documents, labels.filter(~held_out()))
    unseen = toxicity_scores(documents, model).join(labels.filter(held_out()), "doc_id").filter("toxic is not null")
    found = F.col("score") >= 0.5
    right, said, toxic = unseen.agg(F.count_if(found & (F.col("toxic") == 1)), F.count_if(found), F.count_if(F.col("toxic") == 1)).first()
    assert toxic > 0 and right >= 0.95 * said
    assert right >= 0.85 * toxic  # texts with one or two toxic words among hundreds score just below a half
