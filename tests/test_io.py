import datetime as dt
import glob

from needledrop.sources import jsonio


def test_manifest_round_trip_replace_and_append(spark, scratch):
    rows = [(3, dt.datetime(2026, 6, 1, 1, 2, 3, 456789), ["/r/b/", "/r/a/", "/r/b/"]), (4, dt.datetime(2026, 6, 2), [])]
    df = spark.createDataFrame(rows, "page bigint, page_scrape_ts timestamp_ntz, urls array<string>")
    folder = f"{scratch}/m"
    jsonio.write_manifests(df, folder)
    back = sorted(jsonio.read_manifests(spark, folder).collect(), key=lambda r: r["page"])
    assert [(r["page"], r["page_scrape_ts_utc"], r["urls"]) for r in back] == rows
    jsonio.write_manifests(df, folder, append=True)
    assert jsonio.read_manifests(spark, folder).count() == 4
    jsonio.write_manifests(df, folder)
    assert jsonio.read_manifests(spark, folder).count() == 2


def test_snapshot_round_trip_with_lineage(spark, scratch):
    long_html = "<p>" + "ü漢字 " * 20000 + "</p>"
    rows = [("/r/1/", dt.datetime(2026, 9, 1, 0, 0, 0, 1), long_html), ("/r/1/", dt.datetime(2026, 9, 1, 0, 0, 0, 1), long_html),
            ("/r/2/", dt.datetime(2026, 9, 2), "<html>é</html>")]
    df = spark.createDataFrame(rows, "url string, review_scrape_ts timestamp_ntz, html string").repartition(2)
    folder = f"{scratch}/s"
    jsonio.write_snapshots(df, folder)
    back = jsonio.read_snapshots(spark, folder)
    got = sorted((r["url"], r["review_scrape_ts_utc"], r["html"]) for r in back.collect())
    assert got == sorted(rows)
    files = sorted(glob.glob(f"{folder}/*.json.gz"))
    assert files
    one = jsonio.read_snapshots(spark, files[0])
    assert {r["source_file"] for r in one.collect()} <= {f"file:{files[0]}", files[0]}
