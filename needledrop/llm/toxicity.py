"""Toxicity by a weighted finite-state grammar over clauses.

Words are first read as classes: insult, threat, target, negation, reported
speech.  Small transducers then read the classes of one clause: one tells whether
an attack has a target, one whether it stands in the reach of a negation, one
whether somebody else is being quoted.  Their composition turns each attack into
a pattern such as "insult, targeted, negated", and a weight per pattern gives the
score of the text, so "you are an idiot" and "nobody called you an idiot" differ.

Insults beyond the short built-in lists are learned from labelled texts: a word,
or a stem with several endings, enters the lexicon if it stands in more toxic
texts than chance explains.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .common import space_words, table

#: Labelled texts that lexicon and weights are fitted on at most.
TRAINING_TEXTS = 20_000
#: Letters of a stem; longer words are still learned whole.
STEM_LETTERS = range(3, 13)

# Words of the built-in grammar, in English, German, French and Spanish.
INSULTS = "idiot idiots moron stupid scum trash loser losers pathetic worthless disgusting clown dumb trottel dummkopf abschaum connard imbécile ordure imbécil basura escoria"
THREATS = "kill hurt destroy beat shoot stab töten schlagen vernichten tuer frapper détruire matar golpear destruir"
TARGETS = "you your youre he she they him her them du dich ihr sie er tu toi vous il elle ils tú usted él ella ellos"
NEGATIONS = "not no never nobody isnt arent dont nicht kein keine nie ne pas jamais aucun nunca jamás nadie"
REPORTS = "said says called wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió"

#: A-Z in lower case, ends of clauses as "." and all other ASCII punctuation as space; apostrophes vanish later.
_CLAUSES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 or b == 39
    else 46 if chr(b) in ".!?;:,|\n" else 32
    for b in range(256)
)

# Each transducer maps (state, class) to (next state, mark put on an attack).  Classes:
# I insult, T threat, Y target, N negation, R reported speech, O any other word.
_REACH = 4


def _switch(trigger: str, on: str, off: str, lasting: bool) -> dict[tuple[int, str], tuple[int, str]]:
    """After `trigger`, attacks are marked `on`: to the end of the clause, or within the next few words."""
    arcs = {}
    for state, kind in product(range(_REACH + 1), "ITYNRO"):
        left = _REACH if kind == trigger else state if lasting else max(0, state - 1)
        arcs[state, kind] = (left, on if state else off)
    return arcs


TRANSDUCERS = (
    _switch("Y", "targeted", "open", lasting=True),
    _switch("N", "negated", "plain", lasting=False),
    _switch("R", "reported", "direct", lasting=True),
)
PATTERNS = tuple(product("IT", ("targeted", "open"), ("negated", "plain"), ("reported", "direct")))


def compose(machines) -> dict:
    """One transducer that moves all `machines` at once and joins their marks."""
    arcs, todo, seen = {}, [(0,) * len(machines)], set()
    while todo:
        state = todo.pop()
        if state in seen:
            continue
        seen.add(state)
        for kind in "ITYNRO":
            steps = [machine[part, kind] for machine, part in zip(machines, state)]
            following = tuple(step[0] for step in steps)
            mark = PATTERNS.index((kind, *[step[1] for step in steps])) if kind in "IT" else None
            arcs[state, kind] = (following, mark)
            todo.append(following)
    return arcs


def clause_words(text: str | None) -> list[bytes]:
    """Words of the text in order, with b"." between clauses."""
    return text.encode().translate(_CLAUSES, b"'").replace(b".", b" . ").split() if text else []


class Lexicon(dict):
    """Class of every word, found by the longest known stem and then remembered."""

    def __init__(self, stems: set[bytes], words: set[bytes], remembered: int = 150_000):
        self.stems, self.remembered = stems, remembered
        self.longest = max(map(len, stems), default=0)
        self.known = {w: "I" for w in words}
        for kind, listed in (("I", INSULTS), ("T", THREATS), ("Y", TARGETS), ("N", NEGATIONS), ("R", REPORTS)):
            self.known |= {w.encode(): kind for w in listed.split()}
        self.known[b"."] = "."

    def __missing__(self, word: bytes) -> str:
        kind = self.known.get(word)
        if kind is None:
            kind = "I" if any(word[:n] in self.stems for n in range(3, min(len(word), self.longest) + 1)) else "O"
        if len(self) > self.remembered:
            self.clear()
        self[word] = kind
        return kind


def pattern_counts(text: str | None, lexicon: Lexicon, grammar: dict) -> np.ndarray:
    """How often each pattern of `PATTERNS` is matched in the clauses of the text."""
    counts = np.zeros(len(PATTERNS))
    kinds = "".join(map(lexicon.__getitem__, clause_words(text)))
    if "I" in kinds or "T" in kinds:
        for clause in kinds.split("."):
            if "I" not in clause and "T" not in clause:
                continue
            # A target may follow its attack ("idiot, you"), so it is read ahead of the clause.
            state = (0,) * len(TRANSDUCERS)
            for kind in ("Y" if "Y" in clause else "") + clause:
                state, mark = grammar[state, kind]
                if mark is not None:
                    counts[mark] += 1
    return counts


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word start: in how many toxic and other texts it occurs; "$" ends a whole word."""
    found = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w.decode() for w in clause_words(text)} - {"."}
            starts = {w[:n] for w in words for n in STEM_LETTERS if n <= len(w)} | {w + "$" for w in words}
            found[toxic].update(starts)
        if len(found[0]) + len(found[1]) > 100_000:
            yield _as_frame(found)
            found = {0: Counter(), 1: Counter()}
    yield _as_frame(found)


def _as_frame(found: dict[int, Counter]) -> pd.DataFrame:
    return pd.DataFrame(
        [(s, int(found[1][s]), int(found[0][s])) for s in found[0].keys() | found[1].keys()],
        columns=["start", "toxic", "other"],
    ).astype({"toxic": "int64", "other": "int64"})


def learn_lexicon(training: DataFrame) -> tuple[set[bytes], set[bytes]]:
    """(stems, whole words) that toxic texts of `training` (text, toxic) use more than chance explains."""
    totals = training.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in totals}
    if len(n) < 2:
        return set(), set()
    share = n[1] / (n[0] + n[1])
    counts = (
        training.mapInPandas(_stem_counts, "start string, toxic bigint, other bigint")
        .groupBy("start")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .checkpoint()
    )
    # Chance of so many toxic texts among those with the word, by Chernoff's bound; one accident in all words is allowed.
    part = F.col("toxic") / (F.col("toxic") + F.col("other"))
    surprise = F.col("toxic") * F.log(part / share) + F.when(
        F.col("other") > 0, F.col("other") * F.log((1 - part) / (1 - share))
    ).otherwise(0.0)
    telling = counts.where((part > 0.8) & (surprise > math.log(max(2, counts.count()))))
    rows = telling.orderBy(F.desc("toxic"), "start").limit(100_000).collect()
    reach, endings = {r["start"]: r["toxic"] for r in rows}, defaultdict(int)
    for start, toxic in reach.items():
        endings[start[:-1]] = max(endings[start[:-1]], toxic)
    # A start that goes on in one way only is part of a longer stem or of a whole word.
    stems = {s for s, toxic in reach.items() if s[-1] != "$" and endings[s] < 0.9 * toxic}
    words = {s[:-1] for s in reach if s[-1] == "$"}
    return {s.encode() for s in stems}, {w.encode() for w in words if not any(w[:n] in stems for n in STEM_LETTERS)}


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Bias and pattern weights: logistic regression drawn towards what the patterns mean."""
    prior = np.array([-3.0] + [4.0 - 3.0 * (p[2] == "negated") - 2.0 * (p[3] == "reported") for p in PATTERNS])
    x = np.hstack([np.ones((len(features), 1)), np.minimum(features, 3.0)])
    weights = prior.copy()
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - chance) - (weights - prior)
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.eye(len(prior))
        step = np.linalg.solve(bend, slope)
        weights = weights + step / max(1.0, np.abs(step).max())
    return weights


@F.pandas_udf(LongType())
def _first_passage(texts: pd.Series) -> pd.Series:
    """The smallest hash of a text's four-word passages, which most near copies share."""
    found = []
    for text in texts:
        words = space_words(text)
        passages = (b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)))
        found.append(min(map(xxhash.xxh64_intdigest, passages)) >> 1)
    return pd.Series(found, dtype="int64")


def train_toxicity(labelled: DataFrame, most: int = TRAINING_TEXTS) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and weights from `labelled` (text, toxic 0 or 1); at most about `most` rows are used.

    Of near copies one is learned from, as the words of a copied text would all seem
    telling.  Rows with any other label are left out.  Without rows of both labels the
    built-in word lists and the weights' starting values hold.
    """
    usable = labelled.where("toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = usable.count()
    if rows > most:
        usable = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * most / rows))
    usable = usable.withColumn("copies", _first_passage("text")).dropDuplicates(["copies"]).drop("copies").checkpoint()
    stems, words = learn_lexicon(usable)
    lexicon, grammar = Lexicon(stems, words), compose(TRANSDUCERS)

    @F.pandas_udf("array<double>")
    def patterns(texts: pd.Series) -> pd.Series:
        return pd.Series([pattern_counts(t, lexicon, grammar) for t in texts])

    seen = usable.select("toxic", patterns("text").alias("found")).groupBy("toxic", "found").count().toPandas()
    if not len(seen):
        return lexicon, fit_weights(np.zeros((0, len(PATTERNS))), np.zeros(0))
    again = np.repeat(np.arange(len(seen)), seen["count"])
    return lexicon, fit_weights(np.vstack(seen["found"])[again], seen["toxic"].to_numpy()[again])


def toxicity_score(text: Column, model: tuple[Lexicon, np.ndarray]) -> Column:
    """Chance from 0 to 1 that the whole text is toxic; null and empty texts get the score of a text without attacks."""
    lexicon, weights = model
    fresh = Lexicon(lexicon.stems, set(w for w, kind in lexicon.known.items() if kind == "I"))
    grammar = compose(TRANSDUCERS)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([pattern_counts(t, fresh, grammar) for t in texts]).reshape(len(texts), len(PATTERNS))
            total = weights[0] + np.minimum(found, 3.0) @ weights[1:]
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(text)


def _remainder(doc_id: Column, by: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % by


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the labelled documents that may be learned from: four of five, by a checksum of doc_id.

    A doc_id labelled more than once counts once, as toxic if any of its labels says so.
    """
    known = labels.where(_remainder(F.col("doc_id"), 5) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the rows that score one half or more."""
    model = train_toxicity(labelled_documents(docs, labels))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document; held-out documents were not learned from."""
    docs = table(spark, base, "documents")
    model = train_toxicity(labelled_documents(docs, table(spark, base, "labels")))
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(_remainder(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
