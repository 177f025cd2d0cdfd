"""Crawl and snapshot-store jobs over the archive under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import frontier as FR
from ..operators.pages import site_content
from ..operators.reviews import current_snapshots, parse_records
from ..session import scratch_path
from .history import update_history
from ..sources import archive, jsonio


# -- listing pages --------------------------------------------------------------------

def extract_listing_links(spark: SparkSession, base: str) -> DataFrame:
    return FR.listing_links(FR.listing_fetches(archive.listing_pages(spark, base)))


def flag_last_listing_pages(spark: SparkSession, base: str) -> DataFrame:
    return FR.listing_fetches(archive.listing_pages(spark, base)).select("page_no", "fetch_ts", "is_last")


def listing_page_range(spark: SparkSession, base: str, start: int = 1, end: int | None = None) -> DataFrame:
    pages = archive.listing_pages(spark, base)
    return FR.page_range(pages, FR.listing_fetches(pages), start, end)


def crawl_manifests(spark: SparkSession, base: str, out: str, start: int = 1, end: int | None = None,
                    append: bool = False) -> dict[str, DataFrame]:
    """Write one JSON manifest record per kept page plus the refetch list and the
    report of loaded pages without links; returns the three DataFrames."""
    pages = archive.listing_pages(spark, base)
    chosen = FR.chosen_listing_fetches(pages)
    manifests, empty = FR.manifests_from_chosen(chosen, start, end)
    refetch = FR.pages_without_ready_fetch(pages, chosen)
    jsonio.write_manifests(manifests, f"{out}/manifests", append=append)
    refetch.write.mode("overwrite").parquet(f"{out}/refetch")
    empty.write.mode("overwrite").parquet(f"{out}/no_links")
    return {
        "manifests": jsonio.read_manifests(spark, f"{out}/manifests").select(
            "page", F.col("page_scrape_ts_utc").alias("page_scrape_ts"), "urls"
        ),
        "refetch": spark.read.parquet(f"{out}/refetch"),
        "no_links": spark.read.parquet(f"{out}/no_links"),
    }


def crawl_listing_manifests(spark: SparkSession, base: str) -> DataFrame:
    return crawl_manifests(spark, base, scratch_path(spark, "manifests"))["manifests"]


def listing_shift_duplicates(spark: SparkSession, base: str) -> DataFrame:
    chosen = FR.chosen_listing_fetches(archive.listing_pages(spark, base))
    manifests, _ = FR.manifests_from_chosen(chosen)
    return FR.shifted_links(manifests)


# -- review fetches -------------------------------------------------------------------

def latest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return FR.latest_by_key(archive.snapshots(spark, base))


def snapshot_retry_queue(spark: SparkSession, base: str) -> DataFrame:
    return FR.retry_queue(FR.fetch_status(archive.snapshots(spark, base)))


def review_url_frontier(spark: SparkSession, base: str) -> DataFrame:
    return FR.url_frontier(archive.manifests(spark, base), archive.snapshots(spark, base))


def ingest_snapshots(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Store the latest finished fetch of each URL, cut to #site-content, as gzip
    JSON records, and the retry list of URLs without a finished fetch.  Rerunning
    into the same folder replaces the set with identical content."""
    snaps = archive.snapshots(spark, base)
    current = current_snapshots(snaps).select(
        "url", "review_scrape_ts", site_content(F.col("html")).alias("content")
    )
    jsonio.write_snapshots(current.withColumnRenamed("content", "html"), f"{out}/snapshots")
    FR.retry_queue(FR.fetch_status(snaps)).write.mode("overwrite").parquet(f"{out}/retry")
    stored = jsonio.read_snapshots(spark, f"{out}/snapshots")
    return {
        "snapshots": stored.select(
            "url",
            C.snapshot_key("url").alias("snapshot_key"),
            F.col("review_scrape_ts_utc").alias("review_scrape_ts"),
            F.col("html").alias("content"),
        ),
        "retry": spark.read.parquet(f"{out}/retry"),
    }


def ingest_review_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return ingest_snapshots(spark, base, scratch_path(spark, "snapshots"))["snapshots"]


def duplicate_snapshot_report(spark: SparkSession, base: str) -> DataFrame:
    return FR.duplicate_report(archive.snapshots(spark, base))


def snapshot_version_history(spark: SparkSession, base: str, cutoff: str = "2026-11-01 00:00:00") -> DataFrame:
    """Build the stored history from fetches before ``cutoff``, then merge the
    later fetches into it; returns the merged history."""
    snaps = archive.snapshots(spark, base)
    before = F.col("review_scrape_ts") < F.lit(cutoff).cast("timestamp_ntz")
    root = scratch_path(spark, "history")
    update_history(spark, root, snaps.where(before))
    return update_history(spark, root, snaps.where(~before))


def crawl_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct URLs and their snapshot rows at each crawl stage."""
    snaps = archive.snapshots(spark, base)
    listed = archive.manifests(spark, base).select(F.explode("urls").alias("url")).distinct().withColumn(
        "listed", F.lit(True)
    )
    status = FR.fetch_status(snaps).select("url", F.col("attempts").alias("rows"), "any_ready")
    checked = parse_records(current_snapshots(snaps), archive.body_overrides(spark, base)).select("url", "accepted")
    per_url = listed.join(status, "url", "full").join(checked, "url", "left")
    listed_c = F.coalesce(F.col("listed"), F.lit(False))
    fetched = F.col("rows").isNotNull()
    stages = {
        "listed": listed_c,
        "fetched": fetched,
        "ready": F.coalesce(F.col("any_ready"), F.lit(False)),
        "accepted": F.coalesce(F.col("accepted"), F.lit(False)),
        "rejected": F.coalesce(~F.col("accepted"), F.lit(False)),
        "listed_not_fetched": listed_c & ~fetched,
        "fetched_not_listed": fetched & ~listed_c,
    }
    aggs = []
    for name, cond in stages.items():
        aggs.append(F.count_if(cond).cast("bigint").alias(f"{name}__urls"))
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).cast("bigint").alias(f"{name}__rows"))
    wide = per_url.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__urls`, `{n}__rows`" for n in stages)
    return wide.selectExpr(f"stack({len(stages)}, {stack}) as (stage, urls, rows)")


# -- content changes ------------------------------------------------------------------

def _iso(ts):
    return F.when(
        F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def review_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Field-level differences between consecutive content versions of a page."""
    versions = update_history(spark, scratch_path(spark, "page-history"), archive.snapshots(spark, base))
    parsed = parse_records(
        versions.select("url", F.col("valid_from").alias("review_scrape_ts"), "html", "version"),
        archive.body_overrides(spark, base),
        carry=("version",),
    )
    parse_ok = ~F.exists("errors", lambda e: e.isin("missing_element", "bad_number", "bad_date"))
    values = parsed.select(
        "url",
        "version",
        F.col("review_scrape_ts").alias("valid_from"),
        parse_ok.alias("ok"),
        F.array_join(F.transform("artists", lambda a: a["name"]), ", ").alias("artists"),
        F.array_join("authors", ", ").alias("authors"),
        F.array_join(F.coalesce(F.col("genres"), F.array().cast("array<string>")), ", ").alias("genres"),
        F.array_join(F.transform("tombstones", lambda t: t["title"]), ", ").alias("titles"),
        F.array_join(F.transform("tombstones", lambda t: C.score_text(t["score"])), ", ").alias("scores"),
        _iso(F.col("pub_date")).alias("pub_date"),
        F.col("body"),
    )
    fields = ["artists", "authors", "genres", "titles", "scores", "pub_date", "body"]
    w = Window.partitionBy("url").orderBy("version")
    paired = values.select(
        "url", "valid_from", "ok", F.lag("ok").over(w).alias("prev_ok"),
        *[F.col(f) for f in fields], *[F.lag(f).over(w).alias(f"old_{f}") for f in fields],
    ).where(F.col("ok") & F.col("prev_ok"))
    changes = F.filter(
        F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"old_{f}").alias("old_value"), F.col(f).alias("new_value"))
            for f in fields
        ]),
        lambda s: ~s["old_value"].eqNullSafe(s["new_value"]),
    )
    return paired.select("url", F.col("valid_from").alias("changed_at"), F.explode(changes).alias("c")).select(
        "url", "changed_at", "c.field", "c.old_value", "c.new_value"
    )


# -- JSON round trips -----------------------------------------------------------------

def manifest_json_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    folder = scratch_path(spark, "manifest-json")
    jsonio.write_manifests(archive.manifests(spark, base), folder)
    return jsonio.read_manifests(spark, folder).select("page", "page_scrape_ts_utc", "urls")


def snapshot_json_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    folder = scratch_path(spark, "snapshot-json")
    jsonio.write_snapshots(archive.snapshots(spark, base), folder)
    return jsonio.read_snapshots(spark, folder)
