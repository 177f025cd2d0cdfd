"""Crawl-frontier operators over stored listing and review fetches.

Pages are parsed map-side and only narrow results (flags, link lists, a
SHA-256 digest standing in for the document) are shuffled.  Per-URL and
per-page reductions are partial aggregates, so the one review URL that is
fetched over and over collapses inside each map task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from .pages import latest_ready, parse_listing_pages, review_ready


def digest(col="html"):
    """Content identity of a page (SHA-256 of its text)."""
    return F.sha2(C.col_(col), 256)


# -- listing pages ------------------------------------------------------------------

def listing_fetches(listing_pages: DataFrame) -> DataFrame:
    """Distinct loaded listing fetches with last-page flag and links.

    Parsing happens before de-duplication so the shuffle carries a digest and
    the link list instead of whole documents."""
    parsed = parse_listing_pages(
        listing_pages.select("page_no", "fetch_ts", "page_url", "html", digest().alias("html_sha"))
    )
    return (
        parsed.where(F.col("listing.loaded"))
        .select(
            "page_no",
            "fetch_ts",
            "page_url",
            "html_sha",
            F.col("listing.is_last").alias("is_last"),
            F.col("listing.links").alias("links"),
        )
        .dropDuplicates(["page_no", "fetch_ts", "page_url", "html_sha"])
    )


def listing_links(fetches: DataFrame) -> DataFrame:
    """One row per link of each fetch; a fetch without links gives one NULL row."""
    return fetches.select("page_no", "fetch_ts", F.posexplode_outer("links").alias("position", "url")).select(
        "page_no", "fetch_ts", F.col("position").cast("int").alias("position"), "url"
    )


def chosen_listing_fetches(listing_pages: DataFrame) -> DataFrame:
    """Per page_no, its latest loaded fetch (ties: greatest html)."""
    parsed = parse_listing_pages(listing_pages.select("page_no", "fetch_ts", "html", F.col("html").alias("doc")))
    ready = parsed.select(
        "page_no", "fetch_ts", "doc", F.col("listing.loaded").alias("ready"),
        F.col("listing.is_last").alias("is_last"), F.col("listing.links").alias("links"),
    )
    return latest_ready(ready, "page_no", "fetch_ts", ["doc", "is_last", "links"]).drop("doc")


def pages_without_ready_fetch(listing_pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Page numbers that need refetching: none of their fetches loaded."""
    return listing_pages.select("page_no").distinct().join(chosen.select("page_no"), "page_no", "left_anti")


def last_page(chosen: DataFrame) -> int | None:
    """Smallest page number whose chosen fetch marks the end of the listing."""
    row = chosen.where(F.col("is_last")).agg(F.min("page_no").alias("p")).first()
    return None if row is None else row["p"]


def page_window(df: DataFrame, start: int, stop: int | None, col: str = "page_no") -> DataFrame:
    if start < 1:
        raise ValueError("start page must be at least 1")
    cond = F.col(col) >= start
    if stop is not None:
        cond = cond & (F.col(col) <= stop)
    return df.where(cond)


def manifests_from_chosen(chosen: DataFrame, start: int = 1, end: int | None = None):
    """Manifest rows of the kept pages and the kept pages that have no links."""
    flagged = last_page(chosen)
    stop = min(x for x in (end, flagged) if x is not None) if (end is not None or flagged is not None) else None
    kept = page_window(chosen, start, stop)
    manifests = kept.where(F.size("links") > 0).select(
        F.col("page_no").alias("page"), F.col("fetch_ts").alias("page_scrape_ts"), F.col("links").alias("urls")
    )
    empty = kept.where(F.size("links") == 0).select("page_no", "fetch_ts")
    return manifests, empty


def page_range(listing_pages: DataFrame, loaded_fetches: DataFrame, start: int = 1, end: int | None = None) -> DataFrame:
    """Pages to crawl from ``start`` through ``end`` or the first last page."""
    if start < 1:
        raise ValueError("start page must be at least 1")
    row = loaded_fetches.where(F.col("is_last")).agg(F.min("page_no").alias("p")).first()
    flagged = None if row is None else row["p"]
    bounds = [x for x in (end, flagged) if x is not None]
    stop = min(bounds) if bounds else None
    pages = page_window(listing_pages.select("page_no").distinct(), start, stop)
    is_last = F.lit(False) if flagged is None else (F.col("page_no") == F.lit(flagged))
    return pages.select(
        "page_no",
        F.concat(F.lit(C.LISTING_URL_PREFIX), F.col("page_no").cast("string")).alias("listing_url"),
        is_last.alias("is_last"),
    )


def shifted_links(manifests: DataFrame) -> DataFrame:
    """Links found on two or more distinct pages of the chosen fetches."""
    links = manifests.select("page", F.explode("urls").alias("url"))
    return (
        links.groupBy("url")
        .agg(
            F.array_sort(F.collect_set("page")).alias("pages"),
            F.count("*").alias("occurrences"),
        )
        .withColumn("page_count", F.size("pages").cast("bigint"))
        .where(F.col("page_count") >= 2)
        .select("url", "pages", "page_count", "occurrences")
    )


# -- review fetches ------------------------------------------------------------------

def fetch_status(snapshots: DataFrame) -> DataFrame:
    """Per URL: fetch count, any ready fetch, latest fetch time (narrow shuffle)."""
    flagged = snapshots.select("url", "review_scrape_ts", review_ready(F.col("html")).alias("ready"))
    return flagged.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.max("ready").alias("any_ready"),
        F.max("review_scrape_ts").alias("last_attempt_ts"),
    )


def retry_queue(status: DataFrame) -> DataFrame:
    return status.where(~F.col("any_ready")).select("url", "attempts", "last_attempt_ts")


def latest_by_key(snapshots: DataFrame) -> DataFrame:
    """Last-write-wins state of a snapshot folder keyed by file name."""
    keyed = snapshots.select(C.snapshot_key("url").alias("snapshot_key"), "url", "review_scrape_ts", "html")
    latest = keyed.groupBy("snapshot_key").agg(
        F.max(F.struct("review_scrape_ts", "html", "url")).alias("w"), F.count("*").alias("fetches")
    )
    chosen = latest.select(
        "snapshot_key", "w.url", "w.review_scrape_ts", "w.html", "fetches"
    )
    return chosen.withColumn("ready", review_ready(F.col("html"))).select(
        "snapshot_key", "url", "review_scrape_ts", "html", "ready", "fetches"
    )


def url_frontier(manifests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Listed URLs without a ready snapshot under the same file name."""
    listed = manifests.select("page", F.explode("urls").alias("url")).groupBy("url").agg(
        F.min("page").alias("first_page")
    ).withColumn("snapshot_key", C.snapshot_key("url"))
    ready_rows = snapshots.select("url", "html").where(review_ready(F.col("html")))
    stored = ready_rows.select(C.snapshot_key("url").alias("snapshot_key")).distinct()
    return listed.join(stored, "snapshot_key", "left_anti").select(
        "url",
        F.concat(F.lit(C.SITE_ROOT), F.col("url")).alias("absolute_url"),
        "snapshot_key",
        "first_page",
    )


def duplicate_report(snapshots: DataFrame) -> DataFrame:
    """Per URL fetched twice or more: repeats, refetches and changed content.

    Documents are compared by digest.  Every step is a partial aggregation with
    fixed-size buffers (per fetch, per timestamp, per URL, and a distinct count
    of ready digests), so the most-fetched URL never accumulates a list."""
    rows = snapshots.select(
        "url", "review_scrape_ts", digest().alias("h"), review_ready(F.col("html")).alias("ready")
    )
    per_row = rows.groupBy("url", "review_scrape_ts", "h").agg(
        F.count("*").alias("n"), F.max("ready").alias("ready")
    )
    per_ts = per_row.groupBy("url", "review_scrape_ts").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(F.col("ready"), F.col("n")).otherwise(0)).alias("ready_rows"),
    )
    per_url = per_ts.groupBy("url").agg(
        F.sum("n").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("ready_rows").alias("ready_rows"),
        F.count_if(F.col("distinct_rows") >= 2).cast("bigint").alias("same_ts_conflicts"),
        F.min("review_scrape_ts").alias("first_ts"),
        F.max("review_scrape_ts").alias("last_ts"),
    )
    versions = per_row.where(F.col("ready")).select("url", "h").distinct().groupBy("url").agg(
        F.count("*").alias("versions")
    )
    return per_url.where(F.col("rows") >= 2).join(versions, "url", "left").select(
        "url",
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("ready_rows").cast("bigint"),
        F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"),
        "same_ts_conflicts",
        "first_ts",
        "last_ts",
    )


def page_texts(fetches: DataFrame) -> DataFrame:
    """Each content of a page that finished loading, once: (url, h, html), h being its digest."""
    texts = fetches.select("url", digest().alias("h"), "html").dropDuplicates(["url", "h"])
    return texts.where(review_ready(F.col("html")))


def fetch_log(fetches: DataFrame, texts: DataFrame) -> DataFrame:
    """When which content was fetched: distinct (url, h, review_scrape_ts) of finished pages."""
    log = fetches.select("url", digest().alias("h"), "review_scrape_ts").distinct()
    return log.join(texts.select("url", "h"), ["url", "h"], "left_semi")


def content_versions(log: DataFrame, texts: DataFrame) -> DataFrame:
    """Runs of equal content per URL, as (url, version, valid_from, valid_to, is_current, h).

    Fetches are ordered by time, those of one moment by html.  Runs are found within a
    day of a URL and joined up over one row per day, so a URL that is fetched all the
    time is spread over its days.  Only contents fetched at the same moment are compared
    as text; everything else moves digests."""
    at = "review_scrape_ts"
    moments = log.groupBy("url", at).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    by_text = Window.partitionBy("url", at).orderBy("html")
    tied = (
        log.join(moments, ["url", at], "left_semi")
        .join(texts, ["url", "h"])
        .select("url", "h", at, F.row_number().over(by_text).alias("place"))
    )
    rows = log.join(tied, ["url", "h", at], "left").withColumn("day", F.to_date(at))
    in_day, by_day = Window.partitionBy("url", "day").orderBy(at, "place"), Window.partitionBy("url").orderBy("day")
    ends = rows.groupBy("url", "day").agg(F.max_by("h", F.struct(at, "place")).alias("end"))
    ends = ends.select("url", "day", F.lag("end").over(by_day).alias("day_before"))
    starts = (
        rows.withColumn("before", F.lag("h").over(in_day))
        .join(ends, ["url", "day"])
        .where(~F.coalesce("before", "day_before").eqNullSafe(F.col("h")))
    )
    days = starts.groupBy("url", "day").agg(F.count("*").alias("n"), F.min(at).alias("first"))
    days = days.select(
        "url",
        "day",
        (F.sum("n").over(by_day) - F.col("n")).alias("earlier"),
        F.lead("first").over(by_day).alias("next_day"),
    )
    valid_to = F.coalesce(F.lead(at).over(in_day), F.col("next_day"))
    return starts.join(days, ["url", "day"]).select(
        "url",
        (F.col("earlier") + F.row_number().over(in_day)).cast("int").alias("version"),
        F.col(at).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "h",
    )


def with_text(versions: DataFrame, texts: DataFrame) -> DataFrame:
    """Versions with their html in place of the digest."""
    return versions.join(texts, ["url", "h"]).select(
        "url", "version", "valid_from", "valid_to", "is_current", "html"
    )


def version_history(fetches: DataFrame) -> DataFrame:
    """Content versions of each URL over ``fetches`` (url, review_scrape_ts, html)."""
    texts = page_texts(fetches)
    return with_text(content_versions(fetch_log(fetches, texts), texts), texts)
