"""Ready-to-run jobs over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontamination import benchmark_overlap
from logweave.llm.language import identify_languages
from logweave.llm.line_dedup import remove_repeated_lines
from logweave.llm.lm_scoring import language_model_scores
from logweave.llm.mixing import cycled_weights, mix_sources
from logweave.llm.pii import PATTERNS, find_personal_data
from logweave.llm.sharding import shard_of, shard_records
from logweave.llm.simhash import near_duplicates
from logweave.llm.storage import stored
from logweave.llm.toxicity import fit_toxicity, held_out, toxicity_scores
from logweave.llm.vector_codes import as_hex, compress_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document, sources weighing 3, 1 and 2 in turn."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(documents, cycled_weights(documents, (3, 1, 2)), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expected every document is under an n-gram model of all the others."""
    return language_model_scores(_table(spark, tables_dir, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and the words that give it away: counts per kind and all spans as text."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x.kind != "word")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    return identify_languages(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of all ids is held out from fitting, to measure it."""
    documents = _table(spark, tables_dir, "documents")
    model = fit_toxicity(documents, _table(spark, tables_dir, "labels").filter(~held_out()))
    scores = toxicity_scores(documents, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ in two bits or fewer."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"), words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors per vector and per label and a digest of the codebooks."""
    coded, codebooks = compress_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded, "vector-codes")
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for entry in book for x in entry).encode()).hexdigest()
    # written first, so that Spark knows its size and sends it to all tasks only when it is small
    errors = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    joined = coded.join(errors, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", as_hex("codes").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among eight, its slot there, and its shard among nine."""
    documents = _table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    narrow = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_records(narrow, [1.0] * 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", [1.0] * 9).alias("grown_shard"))
