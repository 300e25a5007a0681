"""Prepare a training corpus: filter, de-duplicate, decontaminate and mix the documents of a folder of tables.

Each stage gets what the one before kept and returns documents with their columns; the last
one adds how many words of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontamination import without_benchmark_passages
from logweave.llm.line_dedup import remove_repeated_lines
from logweave.llm.mixing import cycled_weights, mix_sources
from logweave.llm.simhash import one_of_each_group
from logweave.llm.storage import stored
from logweave.llm.toxicity import fit_toxicity, held_out, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    return without_toxic(docs, fit_toxicity(docs, labels))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those with nothing else go."""
    cut = remove_repeated_lines(docs)
    changed = F.col("removed_lines") > 0
    kept = cut.filter(~changed | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return one_of_each_group(docs, words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark item."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix; ``taken`` says how many of their words it takes, repeats counted."""
    return mix_sources(docs, cycled_weights(docs, (3, 1, 2)), share=1.5, max_epochs=2).filter("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing and rereading every stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
