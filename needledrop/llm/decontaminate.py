"""Benchmark decontamination with an FM-index per shard of the corpus.

A shard is a run of whole documents within one task.  Its words are numbered by the
benchmark's vocabulary and only stretches that could hold a phrase are indexed:
suffix array, Burrows-Wheeler transform, a wavelet matrix for ranks, and every
`SAMPLE`-th text position.  All phrases are searched backwards at once, their
occurrences located by walking to a sampled position, and overlapping spans merged.

Documents never leave their task.  The benchmark is read in blocks of bounded size;
a benchmark of several blocks is searched block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .common import ALNUM, alnum_words, table

WINDOW = 10
SAMPLE = 16
SHARD_WORDS = 200_000
BLOCK_PHRASES = 200_000


class FMIndex:
    """Full-text index over an array of symbols >= 1."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64), 0)
        n = len(text)
        order = np.argsort(text, kind="stable")
        rank = np.cumsum(np.append(0, np.diff(text[order]) != 0))[np.argsort(order, kind="stable")]
        step = 1
        while rank.max() < n - 1:
            tail = np.zeros(n, np.int64)
            tail[: n - step] = rank[step:] + 1
            key = rank * (n + 1) + tail
            order = np.argsort(key, kind="stable")
            fresh = np.empty(n, np.int64)
            fresh[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
            rank, step = fresh, 2 * step
        last = text[order - 1]
        self.size = n
        self.first = np.searchsorted(text[order], np.arange(int(text.max()) + 2))
        marked = order % SAMPLE == 0
        self.marked, self.samples = np.append(0, np.cumsum(marked)), order[marked]
        self.levels = []
        for level in range(int(text.max()).bit_length() - 1, -1, -1):
            bits = (last >> level) & 1
            ones = np.append(0, np.cumsum(bits)).astype(np.int32)
            self.levels.append((level, ones, n - int(ones[-1])))
            last = np.concatenate([last[bits == 0], last[bits == 1]])

    def ranks(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        starts = np.zeros(len(ends), np.int64)
        for level, ones, zeros in self.levels:
            high = (symbols >> level) & 1 == 1
            starts = np.where(high, zeros + ones[starts], starts - ones[starts])
            ends = np.where(high, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def _symbols_at(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rows), np.int64)
        for level, ones, zeros in self.levels:
            high = ones[rows + 1] > ones[rows]
            found |= high.astype(np.int64) << level
            rows = np.where(high, zeros + ones[rows], rows - ones[rows])
        return found

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases (one per row, equal lengths) by backward search: (phrase number, text position) of each occurrence."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for place in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[which, place]
            known = symbols < len(self.first) - 1
            which, low, high, symbols = which[known], low[known], high[known], symbols[known]
            low = self.first[symbols] + self.ranks(symbols, low)
            high = self.first[symbols] + self.ranks(symbols, high)
            alive = high > low
            which, low, high = which[alive], low[alive], high[alive]
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, todo, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(todo):
            hit = self.marked[rows + 1] > self.marked[rows]
            places[todo[hit]] = self.samples[self.marked[rows[hit]]] + steps
            todo, rows = todo[~hit], rows[~hit]
            symbols = self._symbols_at(rows)
            rows, steps = self.first[symbols] + self.ranks(symbols, rows), steps + 1
        return places


@dataclass
class Phrases:
    """A block of distinct phrases: word numbers from 2 on, phrases by length, and the items that hold each."""

    numbers: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[tuple[str, ...]]]]
    shortest: int


def _block(items: dict[tuple[bytes, ...], set[str]]) -> Phrases:
    numbers: dict[bytes, int] = {}
    by_length: dict[int, tuple[list, list]] = {}
    for phrase, names in items.items():
        rows, held = by_length.setdefault(len(phrase), ([], []))
        rows.append([numbers.setdefault(w, len(numbers) + 2) for w in phrase])
        held.append(tuple(sorted(names)))
    return Phrases(numbers, {n: (np.array(r, np.int64), h) for n, (r, h) in by_length.items()}, min(by_length))


def phrase_blocks(benchmark: DataFrame, window: int = WINDOW, most: int = BLOCK_PHRASES) -> Iterator[Phrases]:
    """Blocks of at most `most` windows of the benchmark's texts; rows without item_id or words have none."""
    items: dict[tuple[bytes, ...], set[str]] = {}
    for row in benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = alnum_words(row["text"])
        for at in range(max(1, len(words) - window + 1) if words else 0):
            items.setdefault(tuple(words[at : at + window]), set()).add(row["item_id"])
            if len(items) >= most:
                yield _block(items)
                items = {}
    if items:
        yield _block(items)


def find_phrases(documents: list[list[bytes]], phrases: Phrases) -> list[tuple[np.ndarray, set[str]]]:
    """Per document: a mask of the words inside any phrase, and the items whose phrases occur."""
    get = phrases.numbers.get
    symbols = np.array([s for words in documents for s in (*[get(w, 1) for w in words], 1)], np.int64)
    ends = np.cumsum([len(words) + 1 for words in documents])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], symbols > 1, [False]])))
    starts, stops = edges[::2], edges[1::2]
    long = stops - starts >= phrases.shortest
    # Each stretch of known words is kept with the unknown word after it, which parts it from the next.
    width = (stops - starts + 1)[long]
    places = np.repeat(starts[long] - np.cumsum(width) + width, width) + np.arange(width.sum())
    change = np.zeros(len(symbols) + 1, np.int64)
    held: list[set[str]] = [set() for _ in documents]
    if len(places):
        index = FMIndex(symbols[places])
        for length, (rows, names) in phrases.by_length.items():
            which, at = index.search(rows)
            at = places[at]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            pairs = np.unique(np.searchsorted(ends, at, side="right") * len(rows) + which)
            for pair in pairs.tolist():
                held[pair // len(rows)].update(names[pair % len(rows)])
    mask = np.cumsum(change)[:-1] > 0
    return [(mask[end - len(words) - 1 : end - 1], items) for words, end, items in zip(documents, ends, held)]


def _shards(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for text in texts:
        shard.append(alnum_words(text))
        size += len(shard[-1])
        if size >= SHARD_WORDS:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _spans(mask: np.ndarray) -> np.ndarray:
    """Merged spans as a flat list of first word, word after the last, and so on."""
    return np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))


def _search(phrases: Phrases):
    @F.pandas_udf("struct<n_words: bigint, spans: array<bigint>, items: array<string>, rest: string>")
    def search(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows, at = [], 0
        for shard in _shards(texts):
            for words, (mask, found) in zip(shard, find_phrases(shard, phrases)):
                for start, end in np.reshape(spans.iloc[at], (-1, 2)).astype(int):
                    mask[start:end] = True
                merged = _spans(mask)
                rest = cut_spans(texts.iloc[at], merged) if len(merged) else None
                rows.append((len(words), merged, sorted(found.union(items.iloc[at])), rest))
                at += 1
        return pd.DataFrame(rows, columns=["n_words", "spans", "items", "rest"])

    return search


@F.pandas_udf(LongType())
def _word_count(texts: pd.Series) -> pd.Series:
    return pd.Series([len(alnum_words(t)) for t in texts], dtype="int64")


def cut_spans(text: str, spans: np.ndarray) -> str:
    """The text without the words in `spans` and what stands between them; a space joins the rest."""
    raw = text.encode()
    inside = np.frombuffer(raw.translate(ALNUM), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    kept, done = [], 0
    for start, end in np.reshape(spans, (-1, 2)).astype(int):
        kept.append(raw[done : edges[2 * start]])
        done = int(edges[2 * end - 1])
    return b" ".join(part.strip() for part in (*kept, raw[done:]) if part.strip()).decode()


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, found: str) -> DataFrame:
    """`docs` with a column `found`: number of words, spans of words inside benchmark phrases, sorted item ids,
    and the text without these spans if there are any.

    Null and empty texts have no words.  An item of fewer than `WINDOW` words is one phrase.
    """
    text, blank = F.col("text"), F.array()
    result: Column | None = None
    for phrases in phrase_blocks(benchmark):
        spans, items = (result["spans"], result["items"]) if result is not None else (
            blank.cast("array<bigint>"), blank.cast("array<string>"))
        docs = docs.withColumn(found, _search(phrases)(text, spans, items))
        result = F.col(found)
    if result is None:
        empty = [_word_count(text).alias("n_words"), blank.cast("array<bigint>").alias("spans"), blank.cast("array<string>").alias("items"), F.lit(None).cast("string").alias("rest")]
        docs = docs.withColumn(found, F.struct(*empty))
    return docs


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with every benchmark passage cut out of its text and n_chars set anew where that happened.

    A document of which nothing is left goes.
    """
    name = "_benchmark_words"
    hit = F.size(f"{name}.spans") > 0
    cut = find_benchmark_words(docs, benchmark, name).withColumn(
        "text", F.when(hit, F.col(f"{name}.rest")).otherwise(F.col("text"))
    )
    return (
        cut.withColumn("n_chars", F.when(hit, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
        .where(~hit | (F.col("text") != ""))
        .select(docs.columns)
    )


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in benchmark phrases, and the items they come from."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = find_benchmark_words(docs, table(spark, base, "benchmark"), "found")
    n_hit = F.aggregate(
        F.transform("found.spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("bigint"), lambda a, x: a + x
    )
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
