"""Collocations: phrases whose words occur together far more often than apart.

Every word of a text opens one window of `LONGEST` words, padded where its piece of text ends.
Only these windows are counted.  Each occurrence of a phrase is the beginning of exactly one window,
so sums over leading words, the shorter ones by a ROLLUP, count all other phrases.

Windows are counted once per batch of texts, then per language.  A part of a frequent phrase is at
least as frequent, so everything below `LEAST` is dropped right after counting and the joins that
follow see only frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import saved, table

LONGEST = 3
LEAST = 10
#: A phrase goes if a longer one that holds it has at least this share of its occurrences, in percent.
ABSORBED = 50
PER_LANG = 2000
#: Bytes of text that are counted at a time.
BATCH_BYTES = 12_000_000
#: Ends a piece: no phrase reaches over it.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z, turns breaks into line feeds and tabs into spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 10 if b in BREAKS else 32 if b == 9 else b for b in range(256))


def count_windows(text: bytes, size: int = LONGEST) -> tuple[pa.Array, np.ndarray]:
    """Distinct windows of `size` words, joined by spaces and in order, and how often each occurs.

    There is one window per word; beyond the end of a piece its words are empty.
    """
    stop, nothing = pa.scalar(b"\n", pa.binary()), pa.scalar(b"", pa.binary())
    tokens = [w for w in text.translate(PLAIN).replace(b"\n", b" \n ").split(b" ") if w]
    coded = pa.array([*tokens, b"\n"], pa.binary()).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    names = coded.dictionary.take(order)
    codes = np.argsort(order.to_numpy())[coded.indices.to_numpy()]
    end = pc.index(names, stop).as_py()
    columns = [codes]
    for place in range(1, size):
        shifted = np.append(codes[place:], np.full(place, end))
        columns.append(np.where(columns[-1] == end, end, shifted))
    columns = [column[codes != end] for column in columns]
    key = columns[0]
    for column in columns[1:]:
        # Renumbered after each column, keys stay below the number of words.
        _, first, key, counts = np.unique(key * len(names) + column, return_index=True, return_inverse=True, return_counts=True)
    names = pc.if_else(pc.equal(names, stop), nothing, names)
    parts = [names.take(pa.array(column[first])) for column in columns]
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())), counts


def _batch_counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    texts: dict[str, list[bytes]] = {}
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, own in texts.items():
            windows, counts = count_windows(b"\n".join(own), size)
            langs = pa.array([lang]).take(pa.array(np.zeros(len(windows), np.int64)))
            yield pa.RecordBatch.from_arrays([langs, windows.cast(pa.string()), pa.array(counts)], ["lang", "words", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text)
            held += len(text)
            if held >= BATCH_BYTES:
                yield from counted()
                texts, held = {}, 0
    yield from counted()


def phrase_counts(docs: DataFrame, size: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, n_words, phrase, n) of every phrase of up to `size` words that occurs `least` times in its language.

    n_words is the phrase's length; the row with n_words = 0 counts all words of the language, however few.
    A null lang counts as `und`.
    """
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = texts.mapInArrow(lambda batches: _batch_counts(batches, size), "lang string, words string, n bigint")
    # Batches are counted already, so rows are dealt out as they come: in order, which packs well.
    # Windows that differ in their last word only stay together, so one shuffle serves the two longest lengths.
    start = F.substring_index("words", " ", size - 1)
    dealt = counted.repartition(F.col("lang"), start).withColumn("leading", start)
    total = F.sum("n").alias("n")
    longest, leading = (dealt.groupBy("lang", "leading", *more).agg(total) for more in (["words"], []))

    def frequent(rows: DataFrame, words: str, length: int) -> DataFrame:
        # Padded windows repeat the count of a shorter phrase.  One condition on the sum: a filter on
        # the words alone would move below the exchange, which then served only these rows.
        kept = rows.where(F.when(F.col("n") >= least, ~F.col(words).endswith(" ")))
        return kept.select("lang", F.lit(length).alias("n_words"), F.col(words).alias("phrase"), "n")

    columns = [f"w{i}" for i in range(1, size - 1)]
    words = [F.substring_index(F.substring_index("leading", " ", i), " ", -1).alias(name) for i, name in enumerate(columns, 1)]
    rolled = leading.select("lang", "n", *words).rollup("lang", *columns).agg(total, F.grouping_id().alias("left_out"))
    # The rollup leaves out columns from the right: of its bits, the lowest ones are set.
    length = (F.lit(size - 2) - F.bit_count("left_out")).alias("n_words")
    shorter = rolled.select("lang", length, F.array(*columns).cast("array<string>").alias("w"), "n").where(
        "n_words = 0 OR (n_words > 0 AND element_at(w, n_words) != '' AND n >= %d)" % least
    )
    return frequent(longest, "words", size).unionByName(frequent(leading, "leading", size - 1)).unionByName(
        shorter.select("lang", "n_words", F.array_join("w", " ").alias("phrase"), "n")
    )


def collocations(
    docs: DataFrame, size: int = LONGEST, least: int = LEAST, absorbed: int = ABSORBED, per_lang: int = PER_LANG
) -> DataFrame:
    """The `per_lang` tightest phrases of two to `size` words in each language of `docs` (lang, text).

    A phrase of frequency a, cut into parts of frequencies l and r, scores
    floor(10^6 a^2 / (l r)); its weakest cut counts, of equal ones the first.  Phrases that mostly
    occur inside a longer one are left out.  Ties go by a, then by the bytes of the phrase.
    Null and empty texts have no words; repeated rows count each time.
    Exact for counts of up to 15 digits.
    """
    counts = saved(phrase_counts(docs, size, least), "phrase-counts")
    known = counts.where("n_words > 0").select("lang", "phrase", "n")
    phrases = counts.where("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.expr("slice(words, 1, k)"), " ").alias("head"),
        F.array_join(F.expr("slice(words, k + 1, size(words) - k)"), " ").alias("rest"),
    )
    for part, name in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = {name: f"cast({name} as decimal(15,0))" for name in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000BD) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).select(
        "lang", "a",
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, size(words) - 1), m ->"
                " transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"
            )
        ).alias("phrase"),
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))
    )

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("n_words = 0").select("lang", F.col("n").alias("total"))
    return (
        free.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= per_lang)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    )


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Collocations of each language of the table `documents`."""
    return collocations(table(spark, base, "documents").select("lang", "text"))
