"""WARC archives of web pages: writing with revisit records, and reading by boundary chains.

Archives are written by Spark's text writer and gzipped: the blank line that ends a
record is its line separator.  For reading, files are split at every record magic,
wherever it stands; one that isn't compressed is read by as many tasks as it has
blocks.  Each piece is a candidate record that
names the offset of its successor.  Pointer jumping from the start of the file tells
which candidates lie on the chain; magic inside a payload does not, and its piece is
given back to the record around it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .common import saved, table

MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
MIN_SHARED = 100


def write_archive(pages: DataFrame, path: str, min_shared: int = MIN_SHARED) -> None:
    """Write `pages` (page_id, url, html) as WARC files below `path`.

    Of equal payloads of at least `min_shared` bytes, the page with the smallest id is
    stored and the others refer to it.  Rows that repeat this smallest id are stored
    too.  A null payload is empty; pages without id get an empty one.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    shared = (
        page.where(F.octet_length("payload") >= min_shared)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1 AND first_id IS NOT NULL")
    )
    joined = page.join(shared.select("digest", "first_id"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    payload = F.when(revisit, "").otherwise(F.col("payload"))
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", ""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit(BLANK),
    )
    joined.select(F.concat(head, payload).alias("value")).write.option("lineSep", BLANK).option("compression", "gzip").text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two magics, with its file, block and order."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"),
        "value",
    )


def chained(size: np.ndarray, record: np.ndarray) -> np.ndarray:
    """For each piece of one file, the number of the record that it belongs to; -1 before the first.

    `size` is the pieces' length in bytes, `record` the length that each one's header
    declares, without magic, or -1 if there is none.  Every magic precedes a piece.
    """
    ends = np.cumsum(size + len(MAGIC))
    starts = ends - size
    n = len(size)
    target = starts + record + len(BLANK) + len(MAGIC)
    place = np.searchsorted(starts, target)
    jump = np.where((record >= 0) & (place < n) & (starts[np.minimum(place, n - 1)] == target), place, n)
    jump = np.append(jump, n)
    reached = np.zeros(n + 1, bool)
    # The text before the first magic is empty in a sound file, so the chain starts at the next piece.
    reached[min(1, n)] = size[0] == 0
    for _ in range(n.bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    reached[0] = False
    return np.maximum.accumulate(np.where(reached[:n], np.arange(n), -1))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, record_type, digest, refers_to, payload_bytes and payload_digest as found.

    `digest` is what the header says; the last two are measured on the stored payload.
    """
    head = F.substring_index("value", BLANK, 1)

    def field(pattern: str):
        return F.nullif(F.regexp_extract("head", r"\r\n" + pattern, 1), F.lit(""))

    # Lengths are in bytes, so payloads are cut as binary.
    measured = _pieces(spark, path).withColumn("head", F.concat(F.lit("\r\n"), head)).select(
        "file", "block", "nth",
        F.octet_length("value").cast("bigint").alias("size"),
        (F.octet_length("head") + 2).cast("bigint").alias("head_size"),
        field(r"Content-Length: (\d{1,18})").cast("bigint").alias("length"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(r"WARC-Record-ID: <urn:page:(-?\d{1,19})>").cast("bigint").alias("page_id"),
        field(r"WARC-Refers-To: <urn:page:(-?\d{1,19})>").cast("bigint").alias("refers_to"),
        field(r"WARC-Payload-Digest: sha256:(\w+)").alias("digest"),
        F.col("value").cast("binary").alias("raw"),
    )
    inside = F.expr("substring(raw, cast(head_size + 1 as int), cast(coalesce(length, 0) as int))")
    candidates = saved(measured.withColumn("payload_digest", F.sha2(inside, 256)).drop("raw"), "candidates")

    def follow(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["block", "nth"], ignore_index=True)
        declared = np.where(pieces["length"].isna(), -1, pieces["head_size"] + pieces["length"].fillna(0)).astype(np.int64)
        owner = chained(pieces["size"].to_numpy(), declared)
        return pd.DataFrame({"file": pieces["file"], "nth": pieces["nth"], "owner": pieces["nth"].to_numpy()[owner]})[owner >= 0]

    # A file's candidates are a few numbers each, and archive files are of bounded size.
    owners = candidates.select("file", "block", "nth", "size", "head_size", "length").groupBy("file").applyInPandas(
        follow, "file string, nth bigint, owner bigint"
    )
    owners = saved(owners, "chains")
    records = candidates.join(owners.where("owner = nth").select("file", "nth"), ["file", "nth"])
    broken = owners.where("owner != nth").select("file", "owner").distinct()
    if not broken.isEmpty():
        texts = (
            _pieces(spark, path)
            .join(owners.join(broken, ["file", "owner"]), ["file", "nth"])
            .groupBy("file", F.col("owner").alias("nth"))
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "nth", "value"))), lambda x: x["value"]), MAGIC).cast("binary").alias("raw"))
        )
        whole = records.join(texts, ["file", "nth"]).select("file", "nth", F.sha2(inside, 256).alias("joined_digest"))
        records = records.join(whole, ["file", "nth"], "left").withColumn(
            "payload_digest", F.coalesce("joined_digest", "payload_digest")
        )
    return records.select(
        "page_id", "record_type", "digest", "refers_to", F.col("length").alias("payload_bytes"), "payload_digest"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """`records` with the size and digest of the full payload, which revisits take from the record they refer to."""
    stored = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("digest"), F.col("payload_bytes").alias("full_bytes")
    ).distinct()
    responses = records.where("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    revisits = records.where("record_type = 'revisit'").join(stored, ["refers_to", "digest"], "left").select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
    return responses.unionByName(revisits)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as it comes back from a freshly written archive."""
    path = scratch_path(spark, "warc")
    write_archive(table(spark, base, "pages"), path)
    return resolve_revisits(read_archive(spark, path))
