"""The corpus pipeline and every operator on small, odd and empty tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm.chat import format_conversations
from logweave.llm.decontamination import benchmark_overlap, without_benchmark_passages
from logweave.llm.fingerprints import fingerprint
from logweave.llm.language import identify_languages
from logweave.llm.line_dedup import remove_repeated_lines
from logweave.llm.pii import find_personal_data
from logweave.llm.simhash import near_duplicates, one_of_each_group
from logweave.llm.toxicity import fit_toxicity, toxicity_scores, without_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, fingerprint string, _text string"
ITEM = "which of the nine moons turns around the blue planet once in every twelve days"


def _write(spark, folder, documents, labels, benchmark):
    rows = [(i, text, "en", source, len(text or ""), None, "x", None, "y") for i, text, source in documents]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_clean_documents_and_drops_the_planted(spark, scratch):
    rng = random.Random(5)

    def text(n=120):
        return " ".join(f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(n))

    clean = [(i, text(), "abc"[i % 3]) for i in range(300)]
    toxic = [(1000 + i, text(60) + " you vile worthless fool " + text(20), "a") for i in range(150)]
    copies = [(2000 + i, clean[i][1], "b") for i in range(20)]
    leaks = [(3000 + i, text(40) + " " + ITEM + " " + text(40), "c") for i in range(5)]
    odd = [(4000, None, None), (4001, "", "a"), (4002, " ".join(["long"] * 50_000), None)]
    labels = [(i, 1, 0) for i, *_ in clean] + [(i, 0, 1) for i, *_ in toxic]
    _write(spark, scratch, clean + toxic + copies + leaks + odd, labels, [(1, ITEM), (2, None)])

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "source mix":
            assert docs.columns == columns, name
    clean_ids = {i for i, *_ in clean}
    assert clean_ids <= kept["toxicity"] and not kept["toxicity"] & {i for i, *_ in toxic}
    assert clean_ids <= kept["near-duplicates"] and not kept["near-duplicates"] & {i for i, *_ in copies}
    assert clean_ids <= kept["benchmark decontamination"] and not kept["benchmark decontamination"] & {i for i, *_ in leaks}
    assert docs.count() == docs.select("doc_id").distinct().count() > 0


def test_pipeline_on_empty_tables(spark, scratch):
    _write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_operators_on_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a few words", "en", "s", 11, None, None, None, None)], SCHEMA)
    model = fit_toxicity(nothing, labels)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    empty = [
        remove_repeated_lines(nothing),
        find_personal_data(nothing),
        near_duplicates(nothing),
        one_of_each_group(nothing),
        benchmark_overlap(nothing, items),
        without_benchmark_passages(nothing, items),
        toxicity_scores(nothing, model),
        without_toxic(nothing, model),
        nothing.select(fingerprint("text")),
        identify_languages(pages, some),
        format_conversations(turns),
    ]
    assert [frame.count() for frame in empty] == [0] * len(empty)
    assert toxicity_scores(some, model).first().score == 0.5
    assert without_benchmark_passages(some, items).collect() == some.collect()


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "a b c d", "en", "s", 7, "q", "z", "f", "t")] * 3 + [(None, None, None, None, None, None, None, None, None)] * 2
    documents = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(1, "x y")], "item_id long, text string")
    model = fit_toxicity(documents, spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, toxic int"))
    want = Counter(map(tuple, documents.collect()))
    for kept in (without_benchmark_passages(documents, items), without_toxic(documents, model, 1.1), remove_repeated_lines(documents).drop("removed_lines")):
        assert kept.columns == documents.columns and Counter(map(tuple, kept.collect())) == want
    assert one_of_each_group(documents).filter(F.col("doc_id") == 1).count() == 1
