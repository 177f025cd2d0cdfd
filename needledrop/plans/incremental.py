"""Changing a published warehouse: keyed appends, batch appends and upserts.

* ``append_rows``  -- insert keyed rows into one table; conflicts raise, are
  ignored, or are reported while the other rows go in.
* ``append_batch`` -- load a later batch of snapshots as a new segment: only new
  reviews go in, keys already loaded are reported as conflicts, per table.
* ``merge_refetched`` -- upsert: reviews whose current snapshot is newer than the
  loaded one get their rows replaced; rejected refetches keep the old rows.  Only the
  parts of the warehouse that hold such reviews are written anew.

Conflict detection is a ``left_semi`` / ``left_anti`` join on the key, so no
side is collected; AQE picks broadcast or sort-merge from measured sizes.
"""

from __future__ import annotations

import functools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reviews import current_pages, records_from_snapshots, typed_records
from ..operators.warehouse import TABLE_KEYS, TABLE_NAMES, build_tables, in_parts, part_of, review_url_of
from ..sources import warehouse_store as store
from .build import SOURCES, read_warehouse, source_stamps
from .staging import stage

#: Keys that a warning names; all of them are returned.
NAMED_KEYS = 20


class KeyConflictError(ValueError):
    """An insert in 'raise' mode met keys that already exist."""


def append_rows(spark: SparkSession, target_path: str, rows: DataFrame, key: list[str], mode: str = "warn"):
    """Insert ``rows`` into the Parquet table at ``target_path``.

    A row conflicts when its key is in the table, or when an earlier row of the batch has
    it.  mode 'raise': fail without writing if there is a conflict; 'ignore': insert the
    other rows; 'warn': the same, and log how many rows conflict and the first of their
    keys.  Returns all conflicting rows (empty DataFrame when there are none)."""
    if mode not in ("raise", "ignore", "warn"):
        raise ValueError(f"unknown conflict mode {mode!r}")
    target = spark.read.parquet(target_path).select(*key)
    staged = stage(rows.withColumn("_row", F.monotonically_increasing_id()))
    firsts = staged.groupBy(*key).agg(F.min("_row").alias("_row"))
    fresh = stage(firsts.join(target, key, "left_anti").select("_row"))
    conflicts = staged.join(fresh, "_row", "left_anti").select(*rows.columns)
    if mode != "ignore" and (found := conflicts.count()):
        named = conflicts.select(*key).distinct().orderBy(*key).limit(NAMED_KEYS).collect()
        listed = "; ".join(", ".join(map(str, row)) for row in named)
        message = f"{found} rows conflict with existing keys ({', '.join(key)}): {listed}"
        if mode == "raise":
            raise KeyConflictError(message)
        logging.getLogger(__name__).warning(message)
    staged.join(fresh, "_row", "left_semi").select(*rows.columns).write.mode("append").parquet(target_path)
    return conflicts


@dataclass
class LoadResult:
    segments: list[str]
    conflicts: DataFrame
    quarantine: DataFrame


def append_batch(spark: SparkSession, root: str, snapshots: DataFrame, overrides: DataFrame) -> LoadResult:
    """Append the reviews of a later batch that are not loaded yet, as one segment."""
    segments, layout = store.current_segments(spark, root), store.current_layout(spark, root)
    existing = read_warehouse(spark, root, ["reviews", "artists"])
    loaded = existing["reviews"].select("review_url")
    records = stage(records_from_snapshots(snapshots, overrides))
    accepted = records.where(F.col("accepted"))
    loaded = loaded.withColumnRenamed("review_url", "url")
    refused = build_tables(accepted.join(loaded, "url", "left_semi"))
    refused["artists"] = build_tables(accepted)["artists"].join(existing["artists"], "artist_id", "left_semi")
    conflicts = functools.reduce(DataFrame.unionByName, [
        refused[name].select(F.lit(name).alias("table_name"), F.concat_ws(", ", *key).alias("key")).distinct()
        for name, key in TABLE_KEYS.items()
    ])
    fresh = stage(accepted.join(loaded, "url", "left_anti"))
    tables = build_tables(fresh)
    tables["artists"] = tables["artists"].join(existing["artists"].select("artist_id"), "artist_id", "left_anti")
    tables[SOURCES] = source_stamps(fresh)
    folder = store.new_segment(root)
    store.write_segment(in_parts(tables, layout.parts), folder)
    quarantine = records.where(~F.col("accepted")).select("url", "review_scrape_ts", "errors")
    quarantine.write.parquet(f"{folder}/_quarantine")
    conflicts.write.parquet(f"{folder}/_conflicts")
    store.publish(spark, root, segments + [folder], layout)
    return LoadResult(segments + [folder], spark.read.parquet(f"{folder}/_conflicts"), quarantine)


def merge_refetched(spark: SparkSession, root: str, snapshots: DataFrame, overrides: DataFrame) -> LoadResult:
    """Replace the rows of every review whose current snapshot is newer than the one it
    was loaded from, and add reviews not loaded before.

    The parts that hold these reviews are written into a new segment, which takes their
    place when it is published; the files of all other parts are neither read nor written.
    A merge that changes nothing publishes nothing."""
    segments, layout = store.current_segments(spark, root), store.current_layout(spark, root)
    sources = read_warehouse(spark, root, [SOURCES])[SOURCES].withColumnRenamed("review_url", "url")
    newer = F.col("source_ts").isNull() | (F.col("review_scrape_ts") > F.col("source_ts"))
    candidates = current_pages(snapshots).join(sources, "url", "left").where(newer).drop("source_ts")
    records = stage(typed_records(candidates, overrides))
    accepted = records.where(F.col("accepted"))
    changed = [r["part"] for r in accepted.select(part_of("url", layout.parts).alias("part")).distinct().collect()]
    folder = store.new_segment(root)
    quarantine = f"{folder}/_quarantine"
    records.where(~F.col("accepted")).select("url", "review_scrape_ts", "errors").write.parquet(quarantine)
    if changed:
        existing = read_warehouse(spark, root, TABLE_NAMES + [SOURCES], only=changed)
        fresh = build_tables(accepted)
        fresh[SOURCES] = source_stamps(accepted)
        replaced = accepted.select(F.col("url").alias("_url"))
        merged = {"artists": fresh.pop("artists").join(existing.pop("artists").select("artist_id"), "artist_id", "left_anti")}
        for name, rows in fresh.items():
            kept = existing[name].withColumn("_url", review_url_of(name)).join(replaced, "_url", "left_anti").drop("_url")
            merged[name] = kept.unionByName(rows)
        store.write_segment(in_parts(merged, layout.parts), folder)
        layout = layout.replacing(segments, changed)
        segments = [*segments, folder]
        store.publish(spark, root, segments, layout)
    empty = spark.createDataFrame([], "table_name string, key string")
    return LoadResult(segments, empty, spark.read.parquet(quarantine))
