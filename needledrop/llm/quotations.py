"""Conversations from messages that quote each other.

Lines that start with ">" are quotations, one level per sign.  Most replies quote all of a
message, down to some level.  So a message is known by hashes of its passages, one for each
level that a reply may stop at, and a reply points to the latest earlier message with the hash of
what it quotes.

What remains are quotations of a part.  They are cut into sentences, which survive new line breaks
and are compared by the hash of their words.  A quoted sentence points to the latest earlier message
that has it one level higher up; of these messages, the one that wrote most of the quoted text is
replied to.

Replies form trees, as each has one earlier parent.  Every message looks up the ancestor of its
ancestor until it stands at the first message, so the distance doubles with each round.
Conversations carry the own words of their messages only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import alnum_words, saved

#: Ranges of message ids in which a hash is searched.
RANGES = 1000

_MARKS = re.compile(r"(?:>[ \t]?)+")
_SENTENCE = re.compile(r"(?<=[.!?])\s+")


def quote_levels(text: str | None) -> list[tuple[int, str]]:
    """(level, passage) in order: neighbouring lines of one level are one passage; own text has level 0."""
    passages: list[tuple[int, list[str]]] = []
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        level, rest = (marks[0].count(">"), line[marks.end():]) if marks else (0, line)
        if not passages or passages[-1][0] != level:
            passages.append((level, []))
        passages[-1][1].append(rest)
    return [(level, "\n".join(lines)) for level, lines in passages]


def own_text(text: str | None) -> str:
    """The message without quotations."""
    return "\n".join(p.strip() for level, p in quote_levels(text) if level == 0 and p.strip())


def _hash(words: bytes) -> int:
    return xxhash.xxh64_intdigest(words) - (1 << 63)


def sentences(text: str | None) -> Iterator[tuple[int, int, int]]:
    """(level, hash, characters in words) of every sentence with a word."""
    for level, passage in quote_levels(text):
        for sentence in _SENTENCE.split(passage):
            if words := alnum_words(sentence):
                yield level, _hash(b" ".join(words)), sum(map(len, words))


def whole_hashes(text: str | None) -> tuple[list[int], int | None, int]:
    """How replies may quote this message, what it quotes itself, and the characters in the words of its nearest quotation.

    There is one hash for each level that has words, of all passages down to it.  White
    space and punctuation do not count, nor do passages that a reply leaves out."""
    worded = [(level, words) for level, passage in quote_levels(text) if (words := alnum_words(passage))]

    def digest(passages: list[tuple[int, list[bytes]]]) -> int:
        parts, last = [], None
        for level, words in passages:
            if level != last:
                parts.append(b">%d" % level)
            parts += words
            last = level
        return _hash(b" ".join(parts))

    held = [digest([p for p in worded if p[0] <= depth]) for depth in sorted({level for level, _ in worded})]
    quoted = [(level - 1, words) for level, words in worded if level]
    nearest = min((level for level, _ in quoted), default=0)
    chars = sum(len(w) for level, words in quoted if level == nearest for w in words)
    return held, digest(quoted) if quoted else None, chars


def _id_ranges(messages: DataFrame) -> Bucketizer:
    """Splits message ids into ranges with about equally many messages."""
    steps = [i / RANGES for i in range(1, RANGES)]
    edges = messages.agg(F.percentile_approx("message_id", steps, 10 * RANGES)).first()[0]
    inner = sorted({float(e) for e in edges or [0]})
    return Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol="_id", outputCol="part")


def _latest_before(events: DataFrame, ranges: Bucketizer) -> DataFrame:
    """(message_id, parent_id): for each asking row of `events` (hash, depth, message_id, asks) the latest earlier message that holds its hash.

    Each hash is searched in ranges of ids, and the latest message of each range is handed
    on to the later ones, so a text that everybody writes is spread over many tasks.
    """
    held = F.when(~F.col("asks"), F.col("message_id"))
    events = ranges.transform(events.withColumn("_id", F.col("message_id").cast("double"))).drop("_id")
    inside = Window.partitionBy("hash", "depth", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy("hash", "depth").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.groupBy("hash", "depth", "part").agg(F.max(held).alias("latest")).select(
        "hash", "depth", "part", F.max("latest").over(parts).alias("before"))
    return (
        events.withColumn("near", F.max(held).over(inside)).where("asks").join(earlier, ["hash", "depth", "part"])
        .select("message_id", F.coalesce("near", "before").alias("parent_id")).where("parent_id IS NOT NULL").distinct()
    )


def _parsed(messages: DataFrame) -> DataFrame:
    """(message_id, own, held, quoted, chars), from one pass over the texts."""

    @F.pandas_udf("own string, held array<bigint>, quoted bigint, chars bigint")
    def parse(texts: pd.Series) -> pd.DataFrame:
        rows = [(own_text(t), *whole_hashes(t)) for t in texts]
        return pd.DataFrame(rows, columns=["own", "held", "quoted", "chars"], dtype="object").astype({"quoted": "Int64", "chars": "int64"})

    return saved(messages.select("message_id", parse("text").alias("p")).select("message_id", "p.*"), "messages")


def _whole_quotations(parsed: DataFrame, ranges: Bucketizer) -> DataFrame:
    """(message_id, parent_id, quoted_chars) of messages that quote all of an earlier one."""
    depth, known = F.lit(0).alias("depth"), parsed.where("message_id IS NOT NULL")
    asking = known.where("quoted IS NOT NULL")
    events = known.select(F.explode("held").alias("hash"), depth, "message_id", F.lit(False).alias("asks")).unionByName(
        asking.select(F.col("quoted").alias("hash"), depth, "message_id", F.lit(True).alias("asks")))
    chars = asking.groupBy("message_id").agg(F.max("chars").alias("quoted_chars"))
    latest = _latest_before(events, ranges).groupBy("message_id").agg(F.max("parent_id").alias("parent_id"))
    return latest.join(chars, "message_id")


def _partial_quotations(messages: DataFrame, asking: DataFrame, ranges: Bucketizer) -> DataFrame:
    """(message_id, parent_id, quoted_chars) of the messages in `asking` (message_id) that quote sentences of an earlier one."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *s) for i, text in zip(batch["message_id"], batch["text"]) for s in sentences(text)]
            yield pd.DataFrame(rows, columns=["message_id", "level", "hash", "chars"])

    every = messages.where("message_id IS NOT NULL").select("message_id", "text").mapInPandas(
        read, "message_id bigint, level int, hash bigint, chars int")
    quoted = saved(every.where("level > 0").join(asking, "message_id", "left_semi"), "quoted")
    # Sentences that nobody quotes go no further.
    found = saved(every.join(quoted.select("hash").distinct(), "hash", "left_semi"), "sentences").groupBy("message_id", "level", "hash").agg(
        F.sum("chars").alias("chars"))
    quoted = quoted.groupBy("message_id", "level", "hash").agg(F.sum("chars").alias("chars"))
    holders = found.select("hash", F.col("level").alias("depth"), "message_id", F.lit(False).alias("asks"))
    above = quoted.select("hash", (F.col("level") - 1).alias("depth"), "message_id", F.lit(True).alias("asks"))
    writers = quoted.where("level > 1").select("hash", F.lit(0).alias("depth"), "message_id", F.lit(True).alias("asks"))
    theirs = found.select(F.col("message_id").alias("parent_id"), F.col("level").alias("depth"), "hash")
    shared = (
        _latest_before(holders.unionByName(above).unionByName(writers), ranges).join(quoted, "message_id").join(theirs, ["parent_id", "hash"])
        .where("depth = 0 OR depth = level - 1")
    )
    wrote = F.col("depth") == 0
    levels = shared.groupBy("message_id", "parent_id", "level").agg(
        F.sum(F.when(wrote, F.col("chars"))).alias("quoted_chars"), F.sum(F.when(~wrote, F.col("chars"))).alias("context"))
    # The least deep level that the candidate wrote, and what it quoted itself.
    votes = levels.groupBy("message_id", "parent_id").agg(
        F.max(F.when(F.col("quoted_chars").isNotNull(), F.struct((-F.col("level")).alias("height"), "quoted_chars"))).alias("own"),
        F.coalesce(F.sum("context"), F.lit(0)).alias("context"),
    ).where("own IS NOT NULL")
    best = F.max(F.struct("own.height", "own.quoted_chars", "context", "parent_id")).alias("best")
    return votes.groupBy("message_id").agg(best).select("message_id", "best.parent_id", "best.quoted_chars")


def _links(messages: DataFrame, parsed: DataFrame) -> DataFrame:
    ranges = _id_ranges(parsed)
    whole = saved(_whole_quotations(parsed, ranges), "replies")
    asking = saved(parsed.where("message_id IS NOT NULL AND quoted IS NOT NULL").select("message_id").join(whole, "message_id", "left_anti").distinct(), "asking")
    return whole if asking.isEmpty() else whole.unionByName(_partial_quotations(messages, asking, ranges))


def link_quotations(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id, quoted_chars) for every message of `messages` (message_id, text) that quotes an earlier one.

    Ids grow with time.  A message that quotes all of an earlier one, down to some level, replies to
    the latest such message.  For the others, direct quotations decide; deeper levels count only if no direct
    one is found.  Of equal candidates the one that quoted more of the deeper levels
    itself is replied to, and then the latest.
    """
    return _links(messages, _parsed(messages))


def first_messages(links: DataFrame) -> DataFrame:
    """(message_id, parent_id, first_id) for `links` (message_id, parent_id), in which every parent is earlier.

    Rows that stand at a first message leave the search, so a message with
    very many replies is looked up once for each of them."""
    current = links.select("message_id", "parent_id", F.col("parent_id").alias("first_id"), F.lit(False).alias("settled")).checkpoint()
    while not current.where("NOT settled").isEmpty():
        higher = current.select(F.col("message_id").alias("first_id"), F.col("first_id").alias("higher"))
        moved = current.where("NOT settled").join(higher, "first_id", "left").select(
            "message_id", "parent_id", F.coalesce("higher", "first_id").alias("first_id"), F.col("higher").isNull().alias("settled"))
        current = current.where("settled").unionByName(moved).checkpoint()
    return current.drop("settled")


def build_conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, message_id, parent_id, text) for every row of `messages`, in reply order.

    A conversation is named by its first message.  A message comes after all that it
    replies to; long conversations may span several files.  Messages without id stand
    alone, without a conversation.  A message that only quotes has an empty text.
    """
    parsed = _parsed(messages)
    return (
        parsed.select("message_id", F.col("own").alias("text"))
        .join(first_messages(_links(messages, parsed)), "message_id", "left")
        .select(F.coalesce("first_id", "message_id").alias("conversation_id"), "message_id", "parent_id", "text")
        .repartitionByRange("conversation_id", "message_id")
        .sortWithinPartitions("conversation_id", "message_id")
    )
