"""Jobs that load stored pages, change an existing warehouse, or compare two.

Where a job takes a ``cutoff``, the archive's fetches before it form the first load;
the rest arrive later as an append, a merge, a keyed insert or a new build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.differences import build_differences
from ..operators.warehouse import TABLE_SCHEMAS, artists_table
from ..operators.reviews import records_from_snapshots
from ..session import scratch_path
from ..sources import archive, jsonio
from ..sources import warehouse_store as store
from .build import SOURCES, BuildResult, build_warehouse, load_summary, read_warehouse, signal_failures
from .crawl_jobs import ingest_snapshots
from .incremental import append_batch, append_rows, merge_refetched

CUTOFF = "2026-11-01 00:00:00"


def _split(spark: SparkSession, base: str, cutoff: str):
    snaps = archive.snapshots(spark, base)
    before = F.col("review_scrape_ts") < F.lit(cutoff).cast("timestamp_ntz")
    return snaps.where(before), snaps.where(~before)


def incremental_warehouse_load(spark: SparkSession, base: str, cutoff: str = CUTOFF) -> DataFrame:
    """Load fetches before ``cutoff``, then append the later batch; reviews with
    the batch (1 or 2) that loaded them."""
    first, second = _split(spark, base, cutoff)
    overrides = archive.body_overrides(spark, base)
    root = scratch_path(spark, "warehouse")
    built = build_warehouse(spark, first, overrides, None, root)
    appended = append_batch(spark, root, second, overrides)
    parts = []
    for i, seg in enumerate(appended.segments, start=1):
        rows = store.read_parts(spark, [seg], "reviews", TABLE_SCHEMAS["reviews"], store.Layout())
        parts.append(rows.withColumn("loaded_in", F.lit(i)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    assert built.segment == appended.segments[0]
    return out


def merge_refetched_reviews(spark: SparkSession, base: str, cutoff: str = CUTOFF) -> DataFrame:
    """Load fetches before ``cutoff``, then upsert from all fetches; reviews with
    the fetch time of the snapshot each row came from."""
    first, _ = _split(spark, base, cutoff)
    overrides = archive.body_overrides(spark, base)
    root = scratch_path(spark, "warehouse")
    build_warehouse(spark, first, overrides, None, root, parts=8)
    merge_refetched(spark, root, archive.snapshots(spark, base), overrides)
    tables = read_warehouse(spark, root, ["reviews", SOURCES])
    return tables["reviews"].join(tables[SOURCES], "review_url", "left").select(
        "review_url", "is_standard_review", "pub_date", "body", "source_ts"
    )


def append_rows_on_conflict(spark: SparkSession, base: str, mode: str = "warn", cutoff: str = CUTOFF) -> DataFrame:
    """Insert the artists of all fetches into the artists table of the early
    fetches; conflicting ids keep the target row."""
    first, _ = _split(spark, base, cutoff)
    overrides = archive.body_overrides(spark, base)
    target = artists_table(records_from_snapshots(first, overrides)).withColumn("origin", F.lit("target"))
    batch = artists_table(records_from_snapshots(archive.snapshots(spark, base), overrides)).withColumn(
        "origin", F.lit("batch")
    )
    path = scratch_path(spark, "artists")
    target.write.parquet(path)
    append_rows(spark, path, batch, ["artist_id"], mode)
    return spark.read.parquet(path).select("artist_id", "name", "artist_url", "origin")


def compare_stored_builds(spark: SparkSession, old_root: str, new_root: str) -> DataFrame:
    """What differs between the warehouse sets published under two folders."""
    return build_differences(*[read_warehouse(spark, root) for root in (old_root, new_root)])


def compare_warehouse_builds(spark: SparkSession, base: str, cutoff: str = CUTOFF) -> DataFrame:
    """Build from the fetches before ``cutoff`` and from all fetches; list what the second build changes."""
    first, _ = _split(spark, base, cutoff)
    roots = []
    for pages in (first, archive.snapshots(spark, base)):
        roots.append(scratch_path(spark, "warehouse"))
        build_warehouse(spark, pages, archive.body_overrides(spark, base), None, roots[-1])
    return compare_stored_builds(spark, *roots)


def build_from_stored(
    spark: SparkSession, stored: str, overrides: DataFrame, rules: DataFrame | None, out_root: str, strict: bool = False
) -> BuildResult:
    """Build the warehouse from a folder of stored snapshot files, or from one named file."""
    pages = jsonio.read_snapshots(spark, stored).withColumnRenamed("review_scrape_ts_utc", "review_scrape_ts")
    return build_warehouse(spark, pages.drop("source_file"), overrides, rules, out_root, strict)


def load_stored_snapshots(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Store the crawl's current pages, build and audit the warehouse from the files, and sum up each table.

    Rules that do not pass are logged as an error; with ``strict`` they raise AuditFailedError."""
    crawl = scratch_path(spark, "crawl")
    ingest_snapshots(spark, base, crawl)
    result = build_from_stored(
        spark, f"{crawl}/snapshots", archive.body_overrides(spark, base), archive.audit_rules(spark, base),
        scratch_path(spark, "warehouse"),
    )
    signal_failures(result.audit, strict)
    return load_summary(result)
