"""Find personal data in documents, and the words that would give it away.

Addresses, card and phone numbers are found by pattern. Hiding them is not always enough:
a word that nearly always comes with one phone number still tells whose it is, be it at the
other end of the text. For every word of a document with a protected value, the corpus shows
in what share of the documents with the word that value stands too; the information still
missing to name the value is the negative binary logarithm of that share. Words that leave
too few bits missing are hidden as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored

PIECE = 256
"""Matches placed at a time."""
OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Possessive repeats and the lookbehinds change no match; they keep the search linear in long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where lambdas inside refer to it again and again."""
    return F.transform(F.array(value), use)[0]


def _located(text: Column, pattern: str, matches: Column) -> Column:
    """``start``, ``end`` and ``value`` of every match, from the lengths of the text between them.

    Lengths are summed in short pieces first, so that time grows with the number of matches, not its square.
    """
    between = F.split(text, pattern)
    zipped = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("value")))
    kind = "struct<start:int,end:int,value:string>"
    empty = F.array().cast(f"array<{kind}>")

    def placed(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add(done, x):
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + x.gap
        return F.concat(done, F.array(placed(start, start + F.length(x.value), x.value)))

    def join(done, piece):
        moved = F.transform(piece, lambda x: placed(x.start + done["end"], x.end + done["end"], x.value))
        return F.struct((done["end"] + F.element_at(piece, -1)["end"]).alias("end"), F.concat(done["pieces"], F.array(moved)).alias("pieces"))

    def whole(every):
        pieces = F.transform(F.sequence(F.lit(1), F.size(every), F.lit(PIECE)), lambda i: F.aggregate(F.slice(every, i, PIECE), empty, add))
        begin = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{kind}>>").alias("pieces"))
        return F.aggregate(pieces, begin, join, lambda done: F.flatten(done["pieces"]))

    return F.when(F.size(matches) > 0, _once(zipped, whole)).otherwise(empty)


def _with_base_spans(documents: DataFrame) -> DataFrame:
    """Add ``base``: start, place of the kind in PATTERNS, end, kind and value of every match that is valid."""
    text = F.coalesce("text", F.lit(""))
    found = documents.withColumns({f"_{kind}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()})
    found = found.withColumns({f"_{kind}": _located(text, pattern, F.col(f"_{kind}")) for kind, pattern in PATTERNS.items()})

    def checked(place: int, kind: str) -> Column:
        kept = F.filter(f"_{kind}", lambda x: _valid(kind, x.value))
        return F.transform(kept, lambda x: F.struct(x.start.alias("start"), F.lit(place).alias("place"), x.end.alias("end"), F.lit(kind).alias("kind"), x.value.alias("value")))

    every = F.concat(*[checked(place, kind) for place, kind in enumerate(PATTERNS)])
    return found.withColumn("base", F.array_sort(every)).drop(*[f"_{kind}" for kind in PATTERNS])


def _outside(words: DataFrame, found: DataFrame) -> DataFrame:
    """The places of words that no protected value of their document overlaps."""
    values = found.select("row", F.explode("base").alias("b")).select("row", "b.start", "b.end", F.lit(True).alias("is_value"))
    document = Window.partitionBy("row")
    reach = F.max(F.when(F.col("is_value"), F.col("end"))).over(document.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.min(F.when(F.col("is_value"), F.col("start"))).over(document.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = words.select("row", "start", "end", F.lit(False).alias("is_value")).union(values).withColumns({"reach": reach, "following": following})
    free = (F.coalesce("reach", F.lit(0)) <= F.col("start")) & (F.col("following").isNull() | (F.col("following") >= F.col("end")))
    return placed.filter(~F.col("is_value") & free).select("row", "start", "end")


def _revealing_words(found: DataFrame, documents: DataFrame, max_bits: float, min_texts: int) -> DataFrame:
    """``row`` and ``words``: the places of all words that give away a value of their document."""
    values = found.select("row", F.explode(F.array_distinct(F.transform("base", lambda x: F.lower(x.value)))).alias("value"))
    # values that stand in the same documents are given away by the same words, so they are judged as one
    standing = values.groupBy("value").agg(F.count("row").alias("held"), F.bit_xor(F.xxhash64("row")).alias("values"))
    standing = values.join(standing, "value").select("row", "held", "values").distinct()
    texts = documents.select(F.explode(F.array_distinct(F.split(F.lower("text"), OTHER))).alias("word"))
    said = texts.groupBy(F.xxhash64("word").alias("word")).agg(F.count("word").alias("said"))
    own = found.select("row", F.explode(F.array_distinct("words.word")).alias("word"))
    # a value in too few documents for a word's share cannot be given away by it
    share = 2.0**-max_bits
    pairs = own.join(said, "word").join(standing, "row").filter(F.col("held") >= F.col("said") * share)
    pairs = stored(pairs.select("row", "word", "values", "said"), "words-with-personal-data")
    together = pairs.groupBy("values", "word", "said").agg(F.count("row").alias("together"))
    telling = together.filter((F.col("together") >= F.col("said") * share) & (F.col("together") >= min_texts))
    telling = pairs.join(telling.select("values", "word"), ["values", "word"]).select("row", "word").distinct()
    places = found.select("row", F.explode("words").alias("w")).select("row", "w.*").join(telling, ["row", "word"])
    span = F.struct("start", F.lit(len(PATTERNS)).alias("place"), "end", F.lit("word").alias("kind"))
    return _outside(places, found).groupBy("row").agg(F.collect_list(span).alias("words"))


def find_personal_data(documents: DataFrame, max_bits: float = 1.0, min_texts: int = 1) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, one row per input row.

    A span has ``start``, ``end`` (code points, end exclusive) and ``kind``: email, ip, card,
    phone, or word for a word of which at most ``max_bits`` of information are missing to name
    a protected value of the same document, judged by at least ``min_texts`` documents that
    have both. Such a word is hidden wherever it stands in a document with the value. Spans
    come by start, then in that order of kinds; spans of one kind do not overlap, those of two
    kinds may. Null texts are empty. Rows equal in ``text`` get the same spans.
    """
    marked = _with_base_spans(documents.select("doc_id", "text"))
    placed = _located(F.col("text"), WORD, F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    words = F.transform(placed, lambda x: F.struct(x.start.alias("start"), x.end.alias("end"), F.xxhash64(F.lower(x.value)).alias("word")))
    # the number of a row tells repeated ids and texts apart; it is fixed once written
    found = marked.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", F.when(F.size("base") > 0, words).alias("words"))
    found = stored(found, "personal-data")
    telling = _revealing_words(found.filter(F.size("base") > 0), documents, max_bits, min_texts)
    base = F.transform("base", lambda x: F.struct(x.start.alias("start"), x.place.alias("place"), x.end.alias("end"), x.kind.alias("kind")))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    every = F.array_sort(F.concat(base, F.coalesce("telling", none)))
    spans = F.transform(every, lambda x: F.struct(x.start.alias("start"), x.end.alias("end"), x.kind.alias("kind")))
    joined = found.select("row", "doc_id", "base").join(telling.withColumnRenamed("words", "telling"), "row", "left")
    return joined.select("doc_id", spans.alias("spans"))


def hidden(text: Column | str, spans: Column | str) -> Column:
    """The text with every span replaced by its kind, such as ``[PHONE]``; of overlapping spans the first counts."""
    column = F.col(text) if isinstance(text, str) else text
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done, x):
        label = F.concat(F.lit("["), F.upper(x.kind), F.lit("]"))
        gap = F.substring(column, done["at"] + 1, x.start - done["at"])
        return F.when(x.start < done["at"], done).otherwise(F.struct(x.end.alias("at"), F.concat(done.parts, F.array(gap, label)).alias("parts")))

    return F.aggregate(spans, begin, add, lambda done: F.concat(F.array_join(done.parts, ""), F.substring(column, done["at"] + 1, F.lit(2**31 - 1))))
