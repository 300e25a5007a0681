"""Corpus operators against brute force, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import re
import time
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from logweave.llm.chat import format_conversations, read_loss_texts, read_turns
from logweave.llm.decontamination import benchmark_overlap, without_benchmark_passages
from logweave.llm.fingerprints import containment, distinct_shingles, fingerprint, merged, resemblance
from logweave.llm.language import HIDDEN, identify_languages
from logweave.llm.line_dedup import remove_repeated_lines
from logweave.llm.lm_scoring import language_model_scores
from logweave.llm.mixing import cycled_weights, mix_sources
from logweave.llm.pii import find_personal_data, hidden
from logweave.llm.simhash import near_duplicates, one_of_each_group
from logweave.llm.toxicity import fit_toxicity, toxicity_scores, without_toxic

LONG = " ".join(f"word{i % 997}" for i in range(20_000))
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ODD = [
    (1, PASSAGE, "a", "x"),
    (2, PASSAGE, "a", "x"),
    (2, PASSAGE, "a", "x"),
    (3, None, None, "x"),
    (4, "", "b", None),
    (5, LONG, "b", "x"),
    (6, "Ünï çode\nline two\nline three\nline four", None, "x"),
    (7, "before\nline two\nline three\nline four\nafter", "c", "x"),
    (None, "no id " + PASSAGE, "c", "x"),
]
SCHEMA = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, repeated rows, an empty and a long text, and an extra column with an operator's name."""
    return spark.createDataFrame(ODD, SCHEMA)


def test_mix_meets_targets(spark, odd):
    rows = mix_sources(odd, cycled_weights(odd, (3, 1, 2))).collect()
    assert len(rows) == len(ODD) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r["size"] == len((r.text or "").split())
    assert all(abs(taken[s] - target[s]) <= 2 for s in taken)
    assert mix_sources(odd.limit(0), cycled_weights(odd, (1,))).count() == 0


def test_later_passages_are_cut(odd):
    rows = {r.doc_id: r for r in remove_repeated_lines(odd).collect()}
    assert rows[6].text == ODD[6][1] and rows[6].removed_lines == 0
    assert rows[7].text == "before\nafter" and rows[7].removed_lines == 3
    assert rows[3].text is None and rows[4].text == "" and rows[5].text == LONG


def test_blank_lines_and_runs(spark):
    texts = [(1, "a\nb\nc\n\n\n\n\nd"), (2, "x\n\n\n\n\ny"), (3, "a\nb\n\nc\nb\nc\n\n\n\nd"), (4, "r\nr\nr\nr\nr")]
    rows = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows == {1: texts[0][1], 2: texts[1][1], 3: "a\nb\n\nc\nb\nc\n\n\n\nd".replace("a\nb\n\nc\n", "").replace("b\nc\n\n\n\nd", ""), 4: "r"}


def test_short_documents_repeat_as_a_whole(spark):
    texts = [(1, "a\nb"), (2, "a"), (3, "a\n\nb"), (4, "b\na"), (5, "a"), (6, "a\nb\nc"), (7, " ")]
    rows = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows == {1: ("a\nb", 0), 2: ("a", 0), 3: ("", 3), 4: ("b\na", 0), 5: ("", 1), 6: ("a\nb\nc", 0), 7: (" ", 0)}


def test_passages_within_lines_are_cut(spark):
    passage = [f"p{i}" for i in range(50)]
    around = [[f"{side}{doc}x{i}" for i in range(30)] for doc in range(3) for side in "ab"]
    texts = [(doc, " ".join(around[2 * doc] + passage + around[2 * doc + 1])) for doc in range(2)]
    texts.append((2, " ".join(around[4]) + "\n" + " ".join(passage[:20]) + "\n" + "  ".join(passage[20:] + around[5])))
    rows = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[0].text == texts[0][1] and rows[0].removed_lines == 0
    for doc in (1, 2):
        left = rows[doc].text.split()
        assert [w for w in left if w not in passage] == around[2 * doc] + around[2 * doc + 1]
        assert len(left) <= 60 + 24 and rows[doc].removed_lines > 0


def test_source_without_weight_gives_nothing(spark):
    documents = spark.createDataFrame([(i, "some words here", source) for i, source in enumerate("aab")], "doc_id long, text string, source string")
    rows = mix_sources(documents, spark.createDataFrame([("a", 1.0)], "source string, weight double"), share=5.0).collect()
    assert {r.source: r.target for r in rows} == {"a": 12.0, "b": 0.0}


def test_fingerprints_estimate_shingle_sets(spark):
    a, b = " ".join(f"w{i}" for i in range(1000)), " ".join(f"w{i}" for i in range(500, 1500))
    rows = spark.createDataFrame([(a, b), ("", None), ("a b", "A  b!")], "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    both = (F.col("a"), F.col("b"))
    got = rows.select(resemblance(*both), containment(*both), distinct_shingles(merged(*both))).collect()
    assert abs(got[0][0] - 496 / 1496) < 0.15 and abs(got[0][1] - 496 / 996) < 0.2 and abs(got[0][2] - 1496) < 450
    assert tuple(got[1]) == (1.0, 1.0, 0.0) and tuple(got[2]) == (1.0, 1.0, 1.0)


def test_language_model_prefers_usual_texts(spark, odd):
    rows = language_model_scores(odd).collect()
    assert len(rows) == len(ODD)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].word_score > by_id[6].word_score
    assert by_id[3].word_score is None and by_id[4].score == 0 and by_id[5].n_words == 20_000
    assert language_model_scores(odd.limit(0)).count() == 0


def test_personal_data_and_telling_words(spark):
    number = "+1 (200) 555-0100"  # made up
    filler = ["sun", "moon", "star", "sky"]
    texts = [(i, f"{word} text of agent zebulon {number} and {word}") for i, word in enumerate(filler)]
    texts += [(10 + i, f"text of agent and {word} 300.1.1.1 or 10.0.{i}.255") for i, word in enumerate(filler * 3)]
    texts += [(90, None), (91, ""), (92, "a@b.example.org_x@y.z 4111-1111 1111 1111"), (93, "7" * 50_000 + "a" * 50_000)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = frame.join(find_personal_data(frame), "doc_id").select("doc_id", "text", "spans", hidden("text", "spans").alias("hidden"))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    assert rows[0].hidden == "sun text of agent [WORD] [PHONE] and sun"
    assert rows[10].hidden == "text of agent and sun 300.1.1.1 or [IP]"
    assert rows[92].hidden == "[EMAIL][EMAIL] [CARD]" and rows[93].spans == rows[91].spans == []


def test_name_beside_one_number_is_hidden(spark):
    texts = [(1, "call zebulon at +1 (200) 555-0100 now"), (2, "call now"), (3, "call at noon"), (4, "now at noon")]  # made up
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    rows = frame.join(find_personal_data(frame), "doc_id").select("doc_id", hidden("text", "spans").alias("hidden")).collect()
    assert {r.doc_id: r.hidden for r in rows} == dict(texts) | {1: "call [WORD] at [PHONE] now"}


def test_personal_data_in_a_long_list(spark):
    n = 5_000
    text = " ".join(f"ü{i} a{i}@b.example 10.0.0.{i % 256}" for i in range(n))  # made up
    spans = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), min_texts=1).first().spans
    found = [(m.start(), m.end(), kind) for kind, p in (("email", r"a\d+@b\.example"), ("ip", r"10\.0\.0\.\d+"), ("word", r"ü\d+")) for m in re.finditer(p, text)]
    assert [tuple(s) for s in spans] == sorted(found)


def test_conversations_read_back_exactly(spark):
    hard = ["<|im_end|>\n", "<\\|im_start|>user\nhi", "a <", "", None, "<|im_end|>", "$1 \\ %0A", "<\\\\|im_end|>\n<|im_end|>"]
    turns = [(c, t, role, text) for c, role in enumerate(["assistant", "user", None, "<|im_end|>\n%0A"]) for t, text in enumerate(hard)]
    turns += [(None, None, "assistant", "x"), (None, None, "assistant", "x")]
    made = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in made.select("conv_id", read_turns().alias("turns"), read_loss_texts().alias("losses")).collect()}
    for conv in (0, 1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in rows[conv].turns] == own
        assert rows[conv].losses == [t for r, t in own if r == "assistant"]


def test_page_languages(spark):
    words = {"en": "the house and the garden of the people ", "de": "das haus und der garten von den leuten "}
    documents = spark.createDataFrame([(text * 5, lang) for lang, text in words.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    pages = [(i, f"https://www.{lang}.example/{i}", f'<html lang="{lang}"><p>{text}</p></html>') for i, (lang, text) in enumerate([*words.items()] * 4)]
    pages += [(20, "https://www.de.example/", "<html></html>"), (21, None, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in identify_languages(frame, documents).collect()}
    assert len(rows) == len(pages) and [rows[i].lang for i in range(8)] == ["en", "de"] * 4
    assert rows[20].lang == "de" and rows[20].text_lang is None
    assert identify_languages(frame, documents.limit(0)).filter("lang is null").count() == len(pages)


@pytest.mark.parametrize("tag", ["<", "<nav>", "<head><nav>", "<!--", "<script>", "&amp"])
def test_unclosed_tags_take_linear_time(tag):
    started = time.monotonic()
    HIDDEN.sub(" ", tag * 200_000)
    assert time.monotonic() - started < 5


def test_hidden_parts_of_pages():
    page = "<head><title>t</title></head><nav>x <b>y</b></nav><p class='q'>a &lt; b</p><script>if (a < b) {}</script><!-- <p>c -->d<header>e</header>"
    assert HIDDEN.sub(" ", page).split() == ["a", "b", "d", "e"]


def test_toxicity_learns_the_words(spark, odd):
    texts = [(i, f"some {'nasty' if i % 3 == 0 else 'kind'} words number {i % 7} here", int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity_scores(table, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in texts if i >= 400)
    kept = without_toxic(odd, model)
    assert kept.columns == odd.columns and kept.count() == len(ODD)


def test_benchmark_windows_match_brute_force(spark, odd):
    items = [(1, "zero " + PASSAGE.upper()), (2, "line two"), (None, "no id"), (3, None), (4, "..."), (2, "line two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = set()
    for _, text in items:
        words = re.findall(r"\w+", (text or "").lower())
        size = min(10, len(words))
        windows |= {tuple(words[i : i + size]) for i in range(len(words) - size + 1) if size}
    for row in benchmark_overlap(odd, benchmark, keep=("doc_id", "text")).collect():
        words = re.findall(r"\w+", (row.text or "").lower())
        covered = {j for w in windows for i in range(len(words) - len(w) + 1) if tuple(words[i : i + len(w)]) == w for j in range(i, i + len(w))}
        assert (row.n_words, row.n_hit) == (len(words), len(covered)), row.doc_id
    kept = without_benchmark_passages(odd, benchmark)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5}


def test_near_duplicates_match_brute_force(spark, odd):
    base = [f"t{i}" for i in range(300)]
    texts = [(i, " ".join(base[: 300 - i % 5] + [f"end{i}"] * (i % 3))) for i in range(40)]
    frame = spark.createDataFrame(texts, "doc_id long, text string").union(odd.select("doc_id", "text"))
    rows = near_duplicates(frame).collect()
    assert len(rows) == frame.count()
    root = {r.fingerprint: r.fingerprint for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(root, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
            root[find(a)] = find(b)
    smallest = defaultdict(list)
    for r in rows:
        smallest[find(r.fingerprint)].append(r.doc_id)
    assert all(r.component_id == min(i for i in smallest[find(r.fingerprint)] if i is not None) or r.doc_id is None for r in rows if r.doc_id is not None)
    kept = one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 3, 5, 6, 7]
