"""Reference SQL (DuckDB dialect) stating what some jobs return, over the archive
tables registered as views under their own names.  The test suite compares the
Spark jobs against it; only jobs whose result plain SQL can state appear here."""

# manifest_json_roundtrip: the JSON round trip returns the manifests unchanged.
MANIFEST_JSON_ROUNDTRIP = """
SELECT page, page_scrape_ts AS page_scrape_ts_utc, urls
FROM listing_manifests
"""

QUERIES = {
    "manifest_json_roundtrip": MANIFEST_JSON_ROUNDTRIP,
}
