"""Corpus scoring with a gated recurrent language model, next to a unigram baseline.

Word counts cover every training text.  The most frequent words form the network's
vocabulary, in classes of equal size: the output softmax first picks the class,
then the word in it.  All other words are the last class, within which they keep
their smoothed unigram shares, so the model gives every possible text a probability.

Training is truncated backpropagation in numpy.  Each task trains a copy of the
network on its own texts, a tenth of them first and then the rest, and the copies
are averaged after each part; all training texts are read once.  Scoring carries
the state across windows, so a document's likelihood depends on all that precedes.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import saved, space_words, table

CLASSES = 32
CLASS_WORDS = 32
HIDDEN = 16
STEPS = 16
LANES = 320
#: Training updates the weights after every window, so it takes fewer lanes, and long texts in pieces of this many words.
TRAINING_LANES, PIECE = 128, 400
RATE = 0.08
#: Words whose counts every task holds; the counts of rarer ones are joined.
COMMON_WORDS = 200_000

#: Rows of a block when choosing a class, and a word within a class.  Blocks are multiplied one by one: numpy does small
#: products on the calling thread, where large ones would start threads that compete with the other tasks of the executor.
CLASS_BLOCK, WORD_BLOCK = 512, 32

END, RARE = b"", (CLASSES - 1) * CLASS_WORDS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    # Numpy's tanh takes a third of the time of a division by 1 + exp(-x).
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _blocks(group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in blocks of `size` rows of one group, filled up with -1, and the group of each block."""
    order, counts = np.argsort(group.astype(np.int8), kind="stable"), np.bincount(group)
    blocks = -(-counts // size)
    shift = (np.cumsum(blocks) - blocks) * size - (np.cumsum(counts) - counts)
    rows = np.full(blocks.sum() * size, -1)
    rows[np.arange(len(group)) + np.repeat(shift, counts)] = order
    return rows.reshape(-1, size), np.repeat(np.arange(len(counts)), blocks)


def _chances(states, matrices, biases, group, chosen, size: int, learn: bool):
    """Log softmax of each row's state @ matrix + bias at its chosen column; a row's group names its matrix and bias.

    With `learn`, also the gradients of their sum: of the matrices, the biases and the states."""
    rows, owner = _blocks(group, size)
    used, own, matrix = rows >= 0, states.take(rows, 0, mode="wrap"), matrices[owner]
    # One column per row, so that sums and maxima run along whole vectors.
    x = matrix.swapaxes(1, 2) @ own.swapaxes(1, 2)
    x += biases[owner][:, :, None]
    x -= x.max(1, keepdims=True)
    place = np.arange(len(rows))[:, None], chosen[rows], np.arange(size)
    score = x[place]
    np.exp(x, out=x)
    total = x.sum(1)
    found, slopes = np.empty(len(states), "f4"), None
    found[rows[used]] = (score - np.log(total))[used]
    if learn:
        x *= np.where(used, -1 / total, 0)[:, None]
        x[place] += used
        slopes = np.zeros_like(matrices), np.zeros_like(biases), np.empty_like(states)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        slopes[0][owner[first]] = np.add.reduceat(own.swapaxes(1, 2) @ x.swapaxes(1, 2), first)
        slopes[1][owner[first]] = np.add.reduceat(x.sum(2), first)
        slopes[2][rows[used]] = (x.swapaxes(1, 2) @ matrix.swapaxes(1, 2))[used]
    return found, slopes


class GatedNetwork:
    """One gated recurrent layer; weights by name in `w`."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def fresh(cls, frequency: np.ndarray) -> GatedNetwork:
        """Small random weights; the biases start at the word frequencies."""
        draw = np.random.default_rng(1)
        share = np.append(frequency + 1, np.full(CLASS_WORDS - 1, 1e-3)).reshape(CLASSES, CLASS_WORDS)
        share /= share.sum()
        shapes = {"input": (RARE + 1, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN),
                  "class": (HIDDEN, CLASSES), "word": (CLASSES, HIDDEN, CLASS_WORDS)}
        weights = {k: (draw.standard_normal(s) * 0.1).astype("f4") for k, s in shapes.items()}
        weights["class_bias"] = np.log(share.sum(1)).astype("f4")
        weights["word_bias"] = np.log(share / share.sum(1, keepdims=True)).astype("f4")
        return cls(weights)

    def run(self, words: np.ndarray, starts: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States after each step of (steps, lanes) input words; the state is cleared where a text starts."""
        outputs = np.empty((*words.shape, HIDDEN), "f4")
        before, fresh, carried = np.empty_like(outputs), np.empty_like(outputs), np.empty_like(outputs)
        gates = np.empty((*words.shape, 2 * HIDDEN), "f4")
        given, going = self.w["input"].take(words, 0), (~starts[:, :, None]).astype("f4")
        for t in range(len(words)):
            np.multiply(state, going[t], out=before[t])
            moved = before[t] @ self.w["state"]
            carried[t] = moved[:, 2 * HIDDEN :]
            gates[t] = _sigmoid(given[t, :, : 2 * HIDDEN] + moved[:, : 2 * HIDDEN])
            keep, reset = gates[t, :, :HIDDEN], gates[t, :, HIDDEN:]
            np.tanh(given[t, :, 2 * HIDDEN :] + reset * carried[t], out=fresh[t])
            state = np.add(fresh[t], keep * (before[t] - fresh[t]), out=outputs[t])
        return outputs, (before, gates[:, :, :HIDDEN], gates[:, :, HIDDEN:], fresh, carried, going)

    def log_chances(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None):
        """Natural log probability of each target word; with `slopes`, also gradients, and those of the states."""
        classes, words = np.divmod(targets, CLASS_WORDS)
        learn, back = slopes is not None, None
        found, own = _chances(
            states, self.w["class"][None], self.w["class_bias"][None], np.zeros_like(classes), classes, CLASS_BLOCK, learn
        )
        # The last class has a single slot, so the class says it all.
        several = np.flatnonzero(classes < CLASSES - 1)
        in_class, within = _chances(
            states[several], self.w["word"], self.w["word_bias"], classes[several], words[several], WORD_BLOCK, learn
        )
        found[several] += in_class
        if learn:
            (slopes["class"],), (slopes["class_bias"],), back = own
            slopes["word"], slopes["word_bias"], more = within
            back[several] += more
        return found, back

    def slopes(self, words, starts, targets, valid, state) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the log likelihood over one window, and the state after it."""
        outputs, (before, keep, reset, fresh, carried, going) = self.run(words, starts, state)
        slopes: dict[str, np.ndarray] = {}
        back = np.zeros_like(outputs)
        _, back[valid] = self.log_chances(outputs[valid], targets[valid], slopes)
        # What a change of the state after a step does to the sums inside its update gate, reset gate and new state.
        to_new = (1 - keep) * (1 - fresh**2)
        effect = np.concatenate([(before - fresh) * keep * (1 - keep), to_new * carried * reset * (1 - reset), to_new * reset], 2)
        effect = effect.reshape(*words.shape, 3, HIDDEN)
        through, later = np.empty((*words.shape, 3 * HIDDEN), "f4"), np.zeros_like(state)
        weights = np.ascontiguousarray(self.w["state"].T)
        for t in range(len(words) - 1, -1, -1):
            back[t] += later
            np.multiply(effect[t], back[t][:, None], out=through[t].reshape(-1, 3, HIDDEN))
            later = (back[t] * keep[t] + through[t] @ weights) * going[t]
        slopes["state"] = (before.swapaxes(1, 2) @ through).sum(0)
        inputs = through
        inputs[:, :, 2 * HIDDEN :] = back * to_new
        flat = words.ravel()
        order = np.argsort(flat, kind="stable")
        seen, begin = np.unique(flat[order], return_index=True)
        slopes["input"] = (seen, np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], begin))
        return slopes, outputs[-1]

    def train(self, texts: list[np.ndarray], squares: dict[str, np.ndarray]) -> None:
        """One pass over the texts with rates that shrink for weights that have moved much."""
        pieces = [text[at : at + PIECE] for text in texts for at in range(0, len(text), PIECE)]
        targets, words, starts, valid, _ = lanes(pieces, TRAINING_LANES)
        state = np.zeros((targets.shape[1], HIDDEN), "f4")
        for at in range(0, len(targets), STEPS):
            part = slice(at, at + STEPS), slice(0, int(valid[at].sum()))
            slopes, state = self.slopes(words[part], starts[part], targets[part], valid[part], state[part[1]])
            size = np.float32(valid[part].sum())
            for name, slope in slopes.items():
                rows, slope = slope if name == "input" else (slice(None), slope)
                slope = slope / size
                squares[name][rows] += slope**2
                self.w[name][rows] += RATE * slope / np.sqrt(squares[name][rows] + 1e-8)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole text."""
        targets, words, starts, valid, owner = lanes(texts)
        state, total = np.zeros((targets.shape[1], HIDDEN), "f4"), np.zeros(len(texts))
        for at in range(0, len(targets), STEPS):
            part = slice(at, at + STEPS), slice(0, int(valid[at].sum()))
            outputs, _ = self.run(words[part], starts[part], state[part[1]])
            state, real = outputs[-1], valid[part]
            found, _ = self.log_chances(outputs[real], targets[part][real])
            total += np.bincount(owner[part][real], found, minlength=len(texts))
        return total


def lanes(texts: list[np.ndarray], most: int = LANES) -> tuple[np.ndarray, ...]:
    """Texts laid end to end in parallel lanes: targets, inputs, starts, whether a place is used, and by which text.

    Longer lanes come first, so those still in use are always the first ones.
    """
    sizes = [len(t) for t in texts]
    width = max(1, min(most, len(texts), 4 * sum(sizes) // max(sizes)))
    filled, places = [(0, lane) for lane in range(width)], []
    for text in np.argsort(-np.array(sizes), kind="stable").tolist():
        used, lane = heapq.heappop(filled)
        places.append((text, used, lane))
        heapq.heappush(filled, (used + sizes[text], lane))
    shape = (max(filled)[0], width)
    column = {lane: i for i, (_, lane) in enumerate(sorted(filled, reverse=True))}
    targets, words = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
    starts, owner = np.zeros(shape, bool), np.full(shape, -1, np.int32)
    for text, used, lane in places:
        lane = column[lane]
        span = slice(used, used + sizes[text])
        targets[span, lane], owner[span, lane] = texts[text], text
        words[used + 1 : used + sizes[text], lane] = texts[text][:-1]
        starts[used, lane] = True
    return targets, words, starts, owner >= 0, owner


def tokens_of(text: str | None) -> list[bytes]:
    """Lower-cased words and the end, which stands for itself as an empty word."""
    return [*space_words(text), END]


def _parts(texts: Iterable[tuple], most: int = 2_000_000) -> Iterator[list[tuple]]:
    """Consecutive texts in parts of about `most` words; each text is a tuple that starts with its word slots.

    The longest text sets the number of steps, so large parts keep more lanes busy."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text[0])
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_hash(word: bytes) -> int:
    """Words are joined by 64-bit hashes: a corpus of 100 million distinct words has a collision once in thousands."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def count_words(texts: DataFrame) -> DataFrame:
    """(hash, word, n) over column `text`; counts are summed within each task before they move."""

    def frame(found: Counter) -> pd.DataFrame:
        return pd.DataFrame({"hash": [word_hash(w) for w in found], "word": list(found), "n": list(found.values())}).astype(
            {"hash": "int64", "n": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(tokens_of(text))
                if len(found) > 500_000:
                    yield frame(found)
                    found = Counter()
        yield frame(found)

    partial = texts.select("text").mapInPandas(count, "hash bigint, word binary, n bigint")
    return partial.groupBy("hash").agg(F.first("word").alias("word"), F.sum("n").alias("n"))


def slots_of(words: list[bytes], slots: dict[bytes, int]) -> np.ndarray:
    return np.array([slots.get(w, RARE) for w in words], np.int32)


def train_network(texts: DataFrame, slots: dict[bytes, int], frequency: np.ndarray) -> GatedNetwork:
    """The average of networks that each task trains on its own texts."""
    network = GatedNetwork.fresh(frequency)
    early = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    for part in (texts.where(early), texts.where(~early)):
        start = network.w

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, words = GatedNetwork({k: v.copy() for k, v in start.items()}), 0
            squares = {k: np.full_like(v, 1e-6) for k, v in start.items()}
            for part in _parts((slots_of(tokens_of(text), slots),) for batch in batches for text in batch["text"]):
                own.train([ids for ids, in part], squares)
                words += sum(len(ids) for ids, in part)
            if words:
                flat = np.concatenate([own.w[k].ravel() for k in sorted(own.w)]) * np.float64(words)
                pieces = np.array_split(flat, 64)
                yield pd.DataFrame({"piece": range(64), "total": [p.tobytes() for p in pieces], "words": words})

        def add(key: tuple, copies: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(t) for t in copies["total"]) / copies["words"].sum()
            return pd.DataFrame({"piece": [key[0]], "mean": [total.astype("f4").tobytes()]})

        copies = part.select("text").mapInPandas(train, "piece int, total binary, words bigint")
        # Sums of a few copies first, so that no task receives them all.
        means = copies.groupBy("piece").applyInPandas(add, "piece int, mean binary").toPandas().sort_values("piece")
        if len(means):
            flat, network, at = np.concatenate([np.frombuffer(m, "f4") for m in means["mean"]]), GatedNetwork({}), 0
            for name in sorted(start):
                network.w[name] = flat[at : at + start[name].size].reshape(start[name].shape)
                at += start[name].size
    return network


def common_words(counts: DataFrame) -> pd.DataFrame:
    """The most frequent of the counted words, at most `COMMON_WORDS`, by falling count.

    Counts in narrow bands show where to cut, so only these words reach the driver."""
    banded = counts.withColumn("band", F.floor(F.log2("n") * 64))
    bands = banded.groupBy("band").agg(F.count("*").alias("words")).toPandas().sort_values("band", ascending=False)
    kept = bands["band"][bands["words"].cumsum() <= COMMON_WORDS]
    least = int(kept.min()) if len(kept) else 1 << 20
    return banded.where(F.col("band") >= least).drop("band").toPandas().sort_values(["n", "word"], ascending=[False, True])


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs` (doc_id, text).

    The rows where `learn` holds are learned from.  Null and empty texts are one end
    token; repeated rows are scored each for itself.  Scores are log10 probabilities.
    """
    # Where some ids are null, pandas would turn the others into floating-point numbers.
    marked = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(learn, F.lit(True)).alias("learn"))
    training = marked.where("learn")
    counts = saved(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = common_words(counts)
    known = dict(zip(map(bytes, common["word"]), common["n"].tolist()))
    # The end takes the first slot, which is also what the network sees before a text.
    ranked = [END, *[w for w in known if w != END][: RARE - 1]]
    slots = {w: i for i, w in enumerate(ranked)}
    frequency = np.zeros(RARE + 1)
    frequency[: len(ranked)] = [known.get(w, 0) for w in ranked]
    frequency[RARE] = total - frequency.sum()
    network = train_network(training, slots, frequency)
    base_all = math.log10(total + distinct + 1)
    # Smoothed counts of all words outside the network's vocabulary, and one for all unseen ones.
    rare_all = math.log10(frequency[RARE] + max(0, distinct - len(ranked)) + 1)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, learn, text in zip(batch["doc_id"], batch["learn"], batch["text"]):
                words = tokens_of(text)
                ids, seen = slots_of(words, slots), [known.get(w, 0) for w in words]
                logs, rare = np.log10(np.array(seen, float) + 1), ids == RARE
                unsure = [word_hash(w) for w, n in zip(words, seen) if not n]
                yield (ids, doc_id, learn, len(words), len(words) - len(unsure), float(logs.sum()) - len(words) * base_all,
                       float(logs[rare].sum()) - int(rare.sum()) * rare_all, unsure)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 40
        names = ["ids", "doc_id", "learn", "n_tokens", "n_known", "base_score", "score", "unsure"]
        for part in _parts(read(batches)):
            frame = pd.DataFrame(part, columns=names)
            frame["score"] += network.score(frame.pop("ids").tolist()) / math.log(10)
            frame.insert(2, "number", range(number, number + len(part)))
            number += len(part)
            yield frame

    scored = saved(
        marked.mapInPandas(score, "doc_id string, learn boolean, number bigint, n_tokens bigint, n_known bigint, "
                                  "base_score double, score double, unsure array<bigint>"), "scores")
    more = (
        scored.select("number", F.explode("unsure").alias("hash"))
        .join(counts.select("hash", "n"), "hash")
        .groupBy("number")
        .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    )
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.drop("unsure").join(more, "number", "left").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType),
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"),
        (F.col("score") + gain).alias("score"),
    )


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every document; one in seven, by a checksum of doc_id, is held out from learning."""
    return score_texts(table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
