"""Languages of web pages, from their text and from what surrounds it.

Four kinds of evidence meet in one posterior per page (Bayes' rule, in logarithms):
how likely the page's visible text is under each language, by its letter triples; the
language that the markup declares; the suffix of the address; and a prior for the host.
Nothing is taken on trust: how far declarations and suffixes agree with a language is
counted over all pages, weighted by what their texts say. Host priors are counted alike
and smoothed step by step: a host leans on its domain, a domain on its suffix, a suffix
on all pages, so a host with few pages says little of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored
from logweave.llm.words import text_blocks

TRIPLE_BITS = 16
SMOOTHING = 5.0
"""How many pages of evidence the next wider level counts for."""
MOST_TRIPLES = 200
"""Neighbouring letters are not independent: a longer text weighs as much as this many triples."""

# Every alternative stops at the next tag of its kind or takes all the rest, so a page of unclosed tags is read in linear time.
HIDDEN = re.compile(
    r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<(head|nav)\b[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*>|<[^<>]*+>|&\w++;",
    re.S | re.I,
)


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hashed triple of bytes) of the letters in each text, with other characters as one blank."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    folded = pc.replace_substring_regex(lowered, r"[^\pL]+", " ").cast(pa.large_binary())
    _, offsets, values = folded.buffers()
    bounds = np.frombuffer(offsets, np.int64)[folded.offset : folded.offset + len(folded) + 1]
    data = np.frombuffer(values, np.uint8)[bounds[0] : bounds[-1]].astype(np.uint32) if values else np.zeros(0, np.uint32)
    row = np.repeat(np.arange(len(folded)), np.diff(bounds))
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else np.zeros(0, np.uint32)
    inside = row[:-2] == row[2:]
    return row[2:][inside], ((code * np.uint32(2654435761)) >> np.uint32(32 - TRIPLE_BITS))[inside]


def fit_letter_model(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of every letter triple in each, from all texts with a ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in text_blocks(batch):
                row, triple = _triples(block.column("text"))
                lang = block.column("lang").dictionary_encode()
                of_row = lang.indices.to_numpy(zero_copy_only=False)[row]
                for i, name in enumerate(lang.dictionary.to_pylist()):
                    seen[name] = seen.get(name, 0) + np.bincount(triple[of_row == i], minlength=1 << TRIPLE_BITS)
        for name, table in seen.items():
            held = np.flatnonzero(table)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(held), "triple": held, "seen": table[held]})

    known = documents.select("text", "lang").filter("lang is not null and text is not null")
    counts = known.mapInArrow(count, "lang string, triple long, seen long").groupBy("lang", "triple").agg(F.sum("seen").alias("seen"))
    rows = counts.toPandas()  # at most 2 ** TRIPLE_BITS rows for each language
    names = sorted(set(rows["lang"]))
    table = np.full((len(names), 1 << TRIPLE_BITS), 0.1)
    table[np.searchsorted(names, rows["lang"].to_numpy(dtype=str)), rows["triple"].to_numpy(np.int64)] += rows["seen"].to_numpy(float)
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def _text_evidence(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """``page_id``, ``url``, the declared language and each language's log-likelihood of the visible text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "html"):
                texts = pa.array([HIDDEN.sub(" ", page or "") for page in block.column("html").to_pylist()], pa.string())
                row, triple = _triples(texts)
                counts = np.bincount(row, minlength=block.num_rows)
                weight = np.minimum(counts, MOST_TRIPLES) / np.maximum(counts, 1)
                sums = np.stack([np.bincount(row, own[triple], minlength=block.num_rows) * weight for own in model], axis=1)
                likely = pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * len(model), pa.array(sums.ravel()))
                yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("page_id", "url", "declared")), likely], ["page_id", "url", "declared", "likely"])

    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    sent = pages.select("page_id", "url", declared.alias("declared"), "html")
    kind = sent.select("page_id", "url", "declared", F.lit(None).cast("array<double>").alias("likely")).schema
    return sent.mapInArrow(score, kind)


def _posterior(logs: Column) -> Column:
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """``page_id``, ``lang``, ``confidence``, ``text_lang`` and ``declared`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``documents`` gives texts of known
    ``lang``. ``text_lang`` is what the visible text alone suggests (null without any), ``declared`` the markup's
    language ('' without one). What a host, its domain or a declaration says of a page comes from
    other pages only. A page without text or address is judged by the evidence left.
    Pages come back one row each, repeated rows too. Without any text of known language,
    ``lang`` is null.
    """
    names, model = fit_letter_model(documents)
    if not names:
        null = F.lit(None).cast("string")
        return pages.select("page_id", null.alias("lang"), F.lit(0.0).alias("confidence"), null.alias("text_lang"), F.lit("").alias("declared"))
    n = len(names)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))
    seen = _text_evidence(pages, model).withColumns({"host": host, "text": _posterior(F.col("likely"))})
    seen = seen.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})
    seen = stored(seen, "page-evidence")

    def totals(*by: str) -> DataFrame:
        """Per group, how many pages speak each language, as far as their texts tell."""
        sums = [F.sum(F.col("text")[i]) for i in range(n)]
        return seen.groupBy(*by).agg(F.array(*sums).alias("own"))

    def shares(own: Column, wider: Column) -> Column:
        """Shares of the languages among a group's other pages, drawn towards those of the wider group."""
        others = F.zip_with(own, "text", lambda every, page: F.greatest(every - page, F.lit(0.0)))
        mass = F.aggregate(own, F.lit(0.0), lambda a, b: a + b) - 1 + SMOOTHING  # the page's own shares add up to 1
        return F.zip_with(others, wider, lambda count, share: (count + share * SMOOTHING) / mass)

    overall = F.array(*[F.lit(x or 0.0) for x in totals().first()["own"]])
    suffixes = totals("suffix").withColumnRenamed("own", "of_suffix")
    domains = totals("suffix", "domain").withColumnRenamed("own", "of_domain").join(suffixes, "suffix")
    hosts = totals("domain", "host").withColumnRenamed("own", "of_host").join(domains, "domain")
    hosts = hosts.select("host", "of_host", "of_domain", "of_suffix")
    declared = totals("declared").withColumnRenamed("own", "of_declared")

    known = seen.join(hosts, "host").join(declared, "declared")
    known = known.withColumn("everywhere", shares(overall, F.array(*[F.lit(1 / n)] * n)))
    prior = shares(F.col("of_host"), shares(F.col("of_domain"), shares(F.col("of_suffix"), F.col("everywhere"))))
    claim = F.zip_with(shares(F.col("of_declared"), F.col("everywhere")), "everywhere", lambda own, wider: own / wider)
    known = known.withColumns({"prior": prior, "claim": claim})
    logs = F.transform(
        F.arrays_zip("likely", "prior", "claim"), lambda x: x["likely"] + F.log(x["prior"]) + F.log(x["claim"])
    )
    fused = known.withColumn("fused", _posterior(logs))
    named = F.array(*map(F.lit, names))

    def best(chances: str) -> Column:
        return named[F.array_position(chances, F.array_max(chances)).cast("int") - 1]

    by_text = F.when(F.array_min("likely") < 0, best("text"))
    return fused.select("page_id", best("fused").alias("lang"), F.array_max("fused").alias("confidence"), by_text.alias("text_lang"), "declared")
