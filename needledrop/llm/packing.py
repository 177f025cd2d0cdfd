"""Packing documents into training sequences next to their lexical neighbours.

A document longer than the window first gives whole windows of its own.  What is
left of every document goes to one of many shards of bounded size, by content:
documents are sorted by a few of their telling ids, drawn so that two documents
draw the same ones the more often, the more of their BM25 weight they share, and
neighbours in that order form a shard.  Close documents thus mostly meet, however
many shards there are; distant ones may not.  Each shard holds an inverted index with BM25 weights over token ids; a seed document asks it
for its closest unused neighbours, which fill the window greedily.  The last one
is cut to fit and its rest stays available, so only the last sequence of a shard
is short.  Document frequencies are those of the whole corpus.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import saved, table

WINDOW = 1024
END = 0
SHARD_ROWS = 2000
#: Tasks that pack; each takes its shards one after the other.
MOST_PARTS = 10_000
#: Room for fewer ids than this stays empty rather than taking a sliver of a document.
MIN_PIECE = 8
K1, B = 1.2, 0.75

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id string, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of token bytes and ranks, with the added tokens of the JSON file beside it."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _slow_encoding(ranks_file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")


def token_ids(text: str | None, ranks_file: str) -> np.ndarray:
    """The ids of a text; null has none."""
    try:
        return encoding(ranks_file).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        # White space that runs over hundreds of thousands of characters exhausts the splitter's stack.
        return np.array(_slow_encoding(ranks_file).encode(text, add_special_tokens=False).ids, np.uint32)


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _tokenized(docs: DataFrame, ranks_file: str, window: int) -> DataFrame:
    """Per document: a number, its count of ids with the end, the ids in whole windows and the rest."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, number = encoding(ranks_file), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = []
                for text in part["text"]:
                    ids = np.append(token_ids(text, ranks_file), np.uint32(END))
                    cut = len(ids) // window * window
                    rows.append((number, len(ids), ids[:cut].astype("<u2" if codec.n_vocab <= 65536 else "<u4").tobytes(),
                                 ids[cut:].astype("<u2" if codec.n_vocab <= 65536 else "<u4").tobytes()))
                    number += 1 + cut // window
                frame = pd.DataFrame(rows, columns=["number", "doc_tokens", "body", "rest"])
                frame.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield frame

    return docs.mapInPandas(encode, "doc_id string, number bigint, doc_tokens bigint, body binary, rest binary")


def _whole_windows(tokens: DataFrame, window: int, width: int) -> DataFrame:
    """The pieces that fill a sequence on their own; even sequence ids."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [
                    (r.doc_id, start, window, ids[start : start + window].tobytes(), r.doc_tokens,
                     2 * (r.number + start // window), 0)
                    for r in batch.iloc[at : at + 500].itertuples()
                    for ids in [np.frombuffer(r.body, f"<u{width}").astype("<u4")]
                    for start in range(0, len(ids), window)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return tokens.where("length(body) > 0").select("doc_id", "number", "doc_tokens", "body").mapInPandas(split, PIECES)


def _document_frequencies(rests: DataFrame, vocabulary: int, width: int) -> np.ndarray:
    """In how many rests each id occurs: as many numbers as the vocabulary has."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for rest in batch["rest"]:
                total[np.unique(np.frombuffer(rest, f"<u{width}"))] += 1
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    found = rests.select("rest").mapInPandas(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros(vocabulary)
    result[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return result


def content_key(document: np.ndarray, weights: np.ndarray, draws: np.ndarray) -> int:
    """The first three ids of a document by its draws, which are smaller for ids of more BM25 weight, as one number."""
    ids, often = np.unique(document, return_counts=True)
    weight = np.maximum(weights[ids] * often / (often + K1), 1e-9)
    first = ids[np.argsort(draws[ids] / weight**2, kind="stable")[:3]].tolist()
    return sum(i << shift for i, shift in zip(first, (42, 21, 0)))


def _with_keys(rests: DataFrame, weights: np.ndarray, width: int) -> DataFrame:
    draws = np.random.default_rng(1).exponential(size=len(weights))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(key=[content_key(np.frombuffer(r, f"<u{width}"), weights, draws) for r in batch["rest"]])

    kind = rests.schema["doc_id"].dataType.simpleString()
    return rests.mapInPandas(add, f"doc_id {kind}, number bigint, doc_tokens bigint, rest binary, key bigint")


def _shards(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Consecutive rows in frames of `rows`; the last ones have between half and one and a half times as many, if there are enough."""
    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        while len(waiting) >= 2 * rows:
            yield waiting.iloc[:rows].reset_index(drop=True)
            waiting = waiting.iloc[rows:].reset_index(drop=True)
    if waiting is not None and len(waiting):
        cut = len(waiting) // 2 if 2 * len(waiting) > 3 * rows else len(waiting)
        yield waiting.iloc[:cut].reset_index(drop=True)
        if cut < len(waiting):
            yield waiting.iloc[cut:].reset_index(drop=True)


class ShardIndex:
    """Inverted index: for each id, the documents that hold it and its BM25 weight there."""

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray):
        lengths = np.array([len(d) for d in documents], float)
        counted = [np.unique(d, return_counts=True) for d in documents]
        self.terms = [ids for ids, _ in counted]
        ids = np.concatenate(self.terms)
        owner = np.repeat(np.arange(len(documents)), [len(t) for t in self.terms])
        often = np.concatenate([n for _, n in counted]).astype(float)
        score = weights[ids] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[owner] / lengths.mean()))
        order = np.argsort(ids, kind="stable")
        self.owner, self.score = owner[order], score[order]
        self.starts = np.searchsorted(ids[order], np.arange(len(weights) + 1))

    def scores(self, document: int) -> np.ndarray:
        """BM25 score of every document of the shard for the ids of one of them."""
        terms = self.terms[document]
        first, count = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.owner[places], self.score[places], minlength=len(self.terms))

    def forget(self, used: np.ndarray) -> None:
        """Drop the entries of the documents marked in `used`; the scores of the others stay exactly the same."""
        kept = ~used[self.owner]
        self.starts = np.concatenate([[0], np.cumsum(kept)])[self.starts]
        self.owner, self.score = self.owner[kept], self.score[kept]


def fill_windows(documents: list[np.ndarray], weights: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that cover every document exactly once."""
    index, pieces = ShardIndex(documents, weights), []
    left, done = np.array([len(d) for d in documents]), np.zeros(len(documents), int)
    sequence, indexed = 0, len(documents)
    for seed in np.argsort(-left, kind="stable").tolist():
        if not left[seed]:
            continue
        if 4 * (waiting := np.count_nonzero(left)) < 3 * indexed:
            index.forget(left == 0)
            indexed = waiting
        room, scores = window, index.scores(seed)

        def take(document: int, length: int) -> None:
            pieces.append((document, int(done[document]), length, sequence, window - room))
            done[document] += length
            left[document] -= length

        length = int(left[seed])
        take(seed, length)
        room -= length
        while room >= MIN_PIECE:
            open_ = np.flatnonzero(left)
            if not len(open_):
                break
            fitting = open_[left[open_] <= room]
            choice = fitting if len(fitting) else open_
            best = int(choice[np.argmax(scores[choice])])
            length = min(room, int(left[best]))
            take(best, length)
            room -= length
        sequence += 1
    return pieces


def pack_documents(docs: DataFrame, ranks_file: str, window: int = WINDOW, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pieces of all `docs` (doc_id, text) in sequences of at most `window` ids.

    Columns: doc_id, start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the
    sequence.  A null or empty text is one end id.  Rows that repeat are packed
    each for itself, and an empty table gives an empty one.
    """
    codec = encoding(ranks_file)
    vocabulary, width = codec.n_vocab, 2 if codec.n_vocab <= 65536 else 4
    # Where some ids are null, pandas would turn the others into floating-point numbers.
    kind, docs = docs.schema["doc_id"].dataType, docs.select(F.col("doc_id").cast("string"), "text")
    tokens = saved(_tokenized(docs, ranks_file, window), "tokens")
    rests = tokens.where("length(rest) > 0").select("doc_id", "number", "doc_tokens", "rest")
    frequency, total = _document_frequencies(rests, vocabulary, width), rests.count()
    weights = np.log(1 + (total - frequency + 0.5) / (frequency + 0.5))
    # An id that only one document has leads to no neighbour.
    keyed = saved(_with_keys(rests, np.where(frequency > 1, weights, 0), width), "keyed-rests")
    parts = min(MOST_PARTS, max(1, round(total / shard_rows)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = TaskContext.get().partitionId() << 40
        for group in _shards(batches, shard_rows):
            rests = [np.frombuffer(r, f"<u{width}") for r in group["rest"]]
            pieces = pd.DataFrame(fill_windows(rests, weights, window), columns=["row", "begin", "length", "sequence", "offset"])
            whole = group["doc_tokens"].to_numpy()[pieces.row]
            yield pd.DataFrame(
                {
                    "doc_id": group["doc_id"].to_numpy()[pieces.row],
                    "start": whole // window * window + pieces.begin,
                    "length": pieces.length,
                    "ids": [rests[r][b : b + n].astype("<u4").tobytes() for r, b, n in zip(pieces.row, pieces.begin, pieces.length)],
                    "doc_tokens": whole,
                    "sequence_id": 2 * (sequences + pieces.sequence) + 1,
                    "offset": pieces.offset,
                }
            )
            sequences += int(pieces.sequence.max()) + 1

    # The number splits documents with equal keys, such as copies, among several tasks.
    sorted_rests = keyed.repartitionByRange(parts, "key", "number").sortWithinPartitions("key", "number")
    shared = sorted_rests.select("doc_id", "doc_tokens", "rest").mapInPandas(pack, PIECES)
    return _whole_windows(tokens, window, width).unionByName(shared).withColumn("doc_id", F.col("doc_id").cast(kind))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every id of every document went, with a checksum of each piece."""
    pieces = pack_documents(table(spark, base, "documents"), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
