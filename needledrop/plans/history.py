"""The stored content-version history of review pages, merged run by run.

The store under ``root`` keeps a log of fetches (url, digest, time) and each page
content once; every run adds a segment with what is new.  Versions follow from the
whole log, so batches may arrive in any order.  Readers switch to the new versions
only when every write has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import frontier as FR
from ..sources import warehouse_store as store

LOG, TEXTS, VERSIONS = "fetch_log", "page_texts", "versions"


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """Versions with their html; None if nothing was stored yet."""
    segments = store.current_segments(spark, root)
    if not segments:
        return None
    versions = store.read_table(spark, segments[-1:], VERSIONS)
    return FR.with_text(versions, store.read_table(spark, segments, TEXTS))


def update_history(spark: SparkSession, root: str, fetches: DataFrame) -> DataFrame:
    """Merge ``fetches`` (url, review_scrape_ts, html) into the stored history."""
    segments, folder = store.current_segments(spark, root), store.new_segment(root)
    texts = FR.page_texts(fetches)
    if segments:
        known = store.read_table(spark, segments, TEXTS).select("url", "h")
        texts = texts.join(known, ["url", "h"], "left_anti")
    store.write_segment({TEXTS: texts}, folder)
    segments = [*segments, folder]
    texts = store.read_table(spark, segments, TEXTS)
    store.write_segment({LOG: FR.fetch_log(fetches, texts)}, folder)
    log = store.read_table(spark, segments, LOG).distinct()
    store.write_segment({VERSIONS: FR.content_versions(log, texts)}, folder)
    store.publish(spark, root, segments)
    return read_history(spark, root)
