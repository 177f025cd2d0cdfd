"""Passages that an earlier document holds word for word, found with FM-indexes and cut out.

Asking an index of every shard about every document would square with the corpus.  So a document
first learns whom to ask, from tables of hashes:

1. Each window of `LENGTH` words is marked by the least hash among its runs of `GRAM` words.  Equal
   windows have equal marks, and neighbouring windows mostly share one, so marks are few.  Texts
   without a mark that another text has too are done.
2. What lies under shared marks is cut into stretches, and each of its windows gets a hash.  The
   smallest document with the same hash is the source to ask.

Sources form shards of bounded size.  A shard's words become an FM-index: a wavelet matrix over the
Burrows-Wheeler transform.  Streamed documents are matched against it from their ends backwards; each
match is taken as far as it reaches, and intervals of at least `LENGTH` words are reported.

Equal texts are one text until the end, so groups of copies cost nothing.  A shard that many documents
ask is built several times and the questions are dealt over its copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import saved, table
from .decontaminate import FMIndex

LENGTH = 50
GRAM = 10
#: Words of sources in one index, and stretches that one copy of it answers, on average.
SHARD_WORDS = 400_000
QUESTIONS = 4000
FACTOR = 0x9E3779B97F4A7C15
SEPARATOR, UNKNOWN = 1, 2


def _words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


@lru_cache(maxsize=2)
def _powers(factor: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, factor, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` words; there are none in shorter texts."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    bits = len(words).bit_length()
    sums = np.append(np.uint64(0), np.cumsum(own * _powers(FACTOR, bits)[: len(words)]))
    return (sums[size:] - sums[:-size]) * _powers(pow(FACTOR, -1, 2**64), bits)[: len(words) - size + 1]


def window_marks(words: list[bytes], length: int, gram: int = GRAM) -> np.ndarray:
    """The mark of every window of `length` words."""
    if len(words) < length:
        return np.empty(0, np.int64)
    gram = min(gram, length)
    least, width, wanted = run_hashes(words, gram), 1, length - gram + 1
    while width < wanted:
        # The least of two overlapping stretches; they grow to the wanted width.
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least.view(np.int64)


def _runs(chosen: np.ndarray) -> np.ndarray:
    """First and last-plus-one place of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], chosen, [False]]))).reshape(-1, 2)


def marks_column(text: Column, length: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(window_marks(_words(t), length)) for t in texts])

    return of(text)


def stretches_column(text: Column, marks: Column, length: int) -> Column:
    """The parts of a text that windows with the given marks cover: first word and words."""

    @F.pandas_udf("array<struct<start: bigint, words: string>>")
    def of(texts: pd.Series, marks: pd.Series) -> pd.Series:
        found = []
        for text, wanted in zip(texts, marks):
            words = _words(text)
            runs = _runs(np.isin(window_marks(words, length), wanted))
            found.append([{"start": a, "words": b" ".join(words[a : b + length - 1]).decode()} for a, b in runs.tolist()])
        return pd.Series(found)

    return of(text, marks)


def hashes_column(words: Column, length: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([run_hashes(_words(t), length).view(np.int64) for t in texts])

    return of(words)


class Shard:
    """An FM-index over the words of some texts, answering for many texts at once."""

    def __init__(self, texts: Iterator[list[bytes]]):
        self.numbers: dict[bytes, int] = {}
        symbols = []
        for words in texts:
            symbols += [self.numbers.setdefault(w, len(self.numbers) + UNKNOWN + 1) for w in words]
            symbols.append(SEPARATOR)
        self.index = FMIndex(np.array(symbols, np.int64))

    def matches(self, texts: list[list[bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, start, end) of intervals of at least `length` words that the shard holds.

        Together they cover every window of `length` words that occurs in it.
        """
        get, index = self.numbers.get, self.index
        symbols = np.array([get(w, UNKNOWN) for words in texts for w in words], np.int64)
        base = np.cumsum([0, *map(len, texts)])[:-1]
        lane = np.arange(len(texts))
        end = np.array([len(words) for words in texts], np.int64)
        start, low, high = end.copy(), np.zeros(len(lane), np.int64), np.full(len(lane), index.size, np.int64)
        found = []
        while True:
            # A match that ends too early for a whole window has nothing more to say.
            open_ = end >= length
            lane, start, end, low, high = lane[open_], start[open_], end[open_], low[open_], high[open_]
            if not len(lane):
                break
            symbol = symbols[base[lane] + start - 1]
            next_low = index.first[symbol] + index.ranks(symbol, low)
            next_high = index.first[symbol] + index.ranks(symbol, high)
            longer = (next_high > next_low) & (symbol != UNKNOWN)
            start = start - longer
            low, high = np.where(longer, next_low, low), np.where(longer, next_high, high)
            over = ~longer | (start == 0)
            whole = over & (end - start >= length)
            found.append(np.stack([lane[whole], start[whole], end[whole]]))
            # The next window to judge begins one word before a reported match, or ends one word earlier.
            end = np.where(whole, np.where(start == 0, 0, start + length - 1), np.where(over, end - 1, end))
            start, low, high = np.where(over, end, start), np.where(over, 0, low), np.where(over, index.size, high)
        return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, np.int64),) * 3


def _spans_found(stretches: DataFrame, length: int) -> DataFrame:
    """(doc_id, digest, spans): intervals of words that a document with a smaller id holds, as flat lists."""
    hashes = stretches.select("stretch", "doc_id", F.posexplode(hashes_column(F.col("words"), length)).alias("place", "hash"))
    firsts = hashes.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    shards = stretches.agg(F.sum(F.length("words")) / (6 * SHARD_WORDS)).first()[0] or 0
    shard = F.pmod(F.xxhash64("source"), F.lit(int(shards) + 1)).alias("shard")
    asked = saved(
        hashes.join(firsts, "hash").where("doc_id > source").groupBy("stretch", "source").agg(F.collect_list("place").alias("places")),
        "questions",
    )
    questions = asked.groupBy("stretch", shard).agg(F.flatten(F.collect_list("places")).alias("places"))
    copies = questions.groupBy("shard").agg(F.ceil(F.count("*") / QUESTIONS).alias("copies"))
    sources = (
        asked.select("source", shard).distinct().join(copies, "shard")
        .join(stretches.select(F.col("doc_id").alias("source"), F.col("words").alias("source_words")), "source")
        .select("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)).alias("copy"), "source_words")
    )
    streamed = (
        questions.join(copies, "shard").join(stretches, "stretch")
        .select("shard", F.pmod(F.xxhash64("stretch"), "copies").alias("copy"), "doc_id", "digest", "start", "words", "places")
    )

    def search(texts: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        rows: dict[tuple[bytes, ...], list[tuple[int, int]]] = {}
        for at, (words, places) in enumerate(zip(map(_words, asking["words"]), asking["places"])):
            chosen = np.zeros(len(words), bool)
            chosen[places] = True
            for a, b in _runs(chosen).tolist():
                # Documents that ask for the same words share one search.
                rows.setdefault(tuple(words[a : b + length - 1]), []).append((at, a))
        if not rows:
            return pd.DataFrame(columns=["doc_id", "digest", "spans"], dtype=object)
        lanes, starts, ends = Shard(map(_words, texts["source_words"])).matches(list(rows), length)
        places = list(rows.values())
        times = [len(places[lane]) for lane in lanes.tolist()]
        starts, ends = np.repeat(starts, times), np.repeat(ends, times)
        row, offset = np.array([place for lane in lanes.tolist() for place in places[lane]], np.int64).reshape(-1, 2).T
        offset = offset + asking["start"].to_numpy()[row]
        spans = pd.Series(np.stack([starts + offset, ends + offset], axis=1).tolist(), dtype=object)
        return pd.DataFrame({"doc_id": asking["doc_id"].to_numpy()[row], "digest": asking["digest"].to_numpy()[row], "spans": spans})

    found = sources.groupBy("shard", "copy").cogroup(streamed.groupBy("shard", "copy"))
    return (
        found.applyInPandas(search, "doc_id bigint, digest binary, spans array<bigint>")
        .groupBy("doc_id", "digest").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _without(text: Column, spans: Column, copy: Column) -> Column:
    @F.pandas_udf("struct<n_words: bigint, n_removed: bigint, rest: string>")
    def of(texts: pd.Series, spans: pd.Series, copies: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own, copy in zip(texts, spans, copies):
            words = _words(text)
            gone = np.full(len(words), bool(copy))
            for a, b in np.reshape(own if own is not None else [], (-1, 2)).astype(int):
                gone[a:b] = True
            rest = words if not gone.any() else [words[i] for i in np.flatnonzero(~gone)]
            rows.append((len(words), int(gone.sum()), b" ".join(rest).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "rest"])

    return of(text, spans, copy)


def remove_repeated_passages(docs: DataFrame, found: str = "found", length: int = LENGTH) -> DataFrame:
    """`docs` (doc_id, text) with a column `found`: number of words, words removed, and the rest joined by spaces.

    A word goes if a window of `length` words around it also stands in a document with a smaller
    doc_id.  Words are what white space parts.  Null and empty texts have none.  Rows without doc_id
    neither lose words nor take them from others; rows that share a doc_id don't take from each other.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    known = docs.where("doc_id IS NOT NULL").select("doc_id", digest, "text")
    marked = saved(known.select("doc_id", "digest", marks_column(F.col("text"), length).alias("marks")).where(F.size("marks") > 0), "marks")
    texts = saved(marked.groupBy("digest").agg(F.min(F.struct("doc_id", "marks")).alias("first")).select("digest", "first.*"), "texts")

    marks = texts.select("doc_id", "digest", F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").agg(F.count("*").alias("texts")).where("texts > 1").select("mark")
    suspects = marks.join(shared, "mark").groupBy("doc_id", "digest").agg(F.collect_list("mark").alias("marks"))
    cut = known.join(suspects, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])
    stretches = saved(
        cut.select("doc_id", "digest", F.explode(stretches_column(F.col("text"), F.col("marks"), length)).alias("part"))
        .select(F.monotonically_increasing_id().alias("stretch"), "doc_id", "digest", "part.*"),
        "stretches",
    )
    copies = (
        marked.join(texts.select("digest", F.col("doc_id").alias("first_id")), "digest")
        .where("doc_id > first_id").select("doc_id", "digest", F.lit(True).alias("copy")).distinct()
    )
    verdicts = saved(_spans_found(stretches, length).join(copies, ["doc_id", "digest"], "full"), "repeats")
    own = [F.col(name).alias(f"_{name}") for name in ("doc_id", "digest")]
    joined = docs.withColumn("_text_digest", digest).join(
        verdicts.select(*own, F.col("spans").alias("_spans"), F.col("copy").alias("_copy")),
        (F.col("doc_id") == F.col("_doc_id")) & (F.col("_text_digest") == F.col("_digest")), "left",
    )
    result = _without(F.col("text"), F.col("_spans"), F.coalesce("_copy", F.lit(False)))
    return joined.withColumn(found, result).select(*docs.columns, found)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document an earlier one holds, and a digest of what is left."""
    found = remove_repeated_passages(table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "found.n_words", "found.n_removed", F.sha2("found.rest", 256).alias("kept_sha256"))
