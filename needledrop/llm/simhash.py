"""Near-duplicate documents by SimHash fingerprints compared at the points of a covering code.

Fingerprints within `MAX_BITS` differing bits are linked.  Each 64-bit
fingerprint is cut into three bands; of the three pairs of bands, at least one
holds no more than two thirds of the differences.  In each pair the anchors are
pairs of words of the binary Golay code, which covers every 23-bit word within
three bits by exactly one code word.  A fingerprint lives at its own anchor and
visits every other anchor that lies within that radius plus the pair's share of
the threshold, so two linked fingerprints always meet at some anchor.

Equal fingerprints are one row before any comparison, so large groups of copies
cost nothing.  Anchors spread the rest over 2^24 places per pair of bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import saved, space_words, table

SHINGLE = 4
MAX_BITS = 4
#: First bit and width of each band; none is wider than the code's 23 bits.
BANDS = ((0, 22), (22, 21), (43, 21))
RADIUS = 3
#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the Golay code.
GOLAY = 0b101011100011


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; no words give zero."""
    words = space_words(text)
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= size:
        return digest(joined, 42)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts[: 1 - size].tolist(), ends[size - 1 :].tolist())], np.uint64
    )
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of `hashes`."""
    octets = hashes.view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    result = 0
    for place in range(8):
        ones = np.bincount(octets[:, place], minlength=256) @ bits
        for bit in np.flatnonzero(2 * ones > len(hashes)).tolist():
            result |= 1 << (8 * place + bit)
    return result


def fingerprint_column(text: Column, size: int = SHINGLE) -> Column:
    @F.pandas_udf("bigint")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders modulo the generator polynomial: zero for code words."""
    left = words.astype(np.int64).copy()
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GOLAY << (bit - 11))
    return left


@lru_cache(maxsize=None)
def _patterns(weight: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns of `weight` ordered by syndrome, and where each syndrome's patterns begin."""
    grown = np.array([0], np.int64)
    for _ in range(weight):
        grown = np.unique((grown[:, None] | (1 << np.arange(23, dtype=np.int64))[None, :]).ravel())
    grown = grown[np.bitwise_count(grown) == weight]
    found = _syndromes(grown)
    order = np.argsort(found, kind="stable")
    return grown[order], np.searchsorted(found[order], np.arange(2049))


def code_words_near(words: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, code word, bits beyond the covering radius) for all code words within radius + `reach`."""
    rows, codes, beyond = [], [], []
    syndromes = _syndromes(words)
    for weight in range(RADIUS + reach + 1):
        patterns, starts = _patterns(weight)
        first, count = starts[syndromes], starts[syndromes + 1] - starts[syndromes]
        row = np.repeat(np.arange(len(words)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        rows.append(row)
        codes.append(words[row] ^ patterns[place])
        beyond.append(np.full(len(row), max(0, weight - RADIUS)))
    return np.concatenate(rows), np.concatenate(codes), np.concatenate(beyond)


def anchors(prints: np.ndarray, max_bits: int = MAX_BITS) -> pd.DataFrame:
    """Every anchor of every fingerprint: columns anchor, print and home."""
    reach = 2 * max_bits // 3
    tables = []
    for pair, (one, two) in enumerate(((0, 1), (1, 2), (0, 2))):
        near = []
        for start, width in (BANDS[one], BANDS[two]):
            words = ((prints >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.int64)
            near.append(pd.DataFrame(dict(zip(("row", "code", "beyond"), code_words_near(words, reach)))))
        met = near[0].merge(near[1], on="row")
        extra = met.beyond_x + met.beyond_y
        met, extra = met[extra <= reach], extra[extra <= reach]
        tables.append(
            pd.DataFrame(
                {
                    "anchor": (pair << 46) + met.code_x * (1 << 23) + met.code_y,
                    "print": prints[met.row].view(np.int64),
                    "home": extra == 0,
                }
            )
        )
    return pd.concat(tables)


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (x, y), x < y, of the distinct values in column `print` that differ in at most `max_bits` bits."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            for at in range(0, len(values), 2000):
                yield anchors(values[at : at + 2000], max_bits)

    placed = prints.mapInPandas(place, "anchor bigint, print bigint, home boolean")
    # A fingerprint has over a hundred anchors, which size estimates don't see: never gather them for a broadcast.
    visitors = placed.select("anchor", F.col("print").alias("y")).hint("merge")
    return (
        placed.where("home")
        .select("anchor", F.col("print").alias("x"))
        .join(visitors, "anchor")
        .where((F.col("x") != F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits))
        .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links.  Null and
    empty texts share fingerprint zero.  A row without doc_id keeps it null and
    gets its group's id, which is null if no row of the group has one.

    Joins of tables with a row per document or fingerprint are merged: such columns
    pack so well that the planner, judging by file size, would gather them on the driver.
    """
    marked = saved(docs.select("doc_id", fingerprint_column(F.col("text"), size).alias("print")), "prints")
    firsts = saved(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    groups = connected_components(linked_prints(firsts.select("print"), max_bits), "x", "y")
    labelled = firsts.hint("merge").join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.hint("merge").join(ids, "component").select("print", "component_id")
    return marked.hint("merge").join(named, "print")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one document of each group: the one with the smallest doc_id.

    doc_id tells documents apart, so of rows that repeat it one stays.  Rows
    without doc_id can't be told apart and stay.
    """
    groups = near_duplicate_groups(docs, size, max_bits)
    keep = groups.where("doc_id = component_id").select("doc_id").distinct()
    first = docs.hint("merge").join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return first.unionByName(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
