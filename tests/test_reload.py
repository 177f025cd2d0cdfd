"""Later runs of one session see new pages, publishing never loses the old set, and texts are read strictly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from needledrop.functions import columns as C
from needledrop.operators.analytics import genre_top_terms
from needledrop.operators.warehouse import artist_id_collisions
from needledrop.plans.warehouse import ReviewWarehouse
from needledrop.sources import warehouse_store as store
from pagegen import review_page

SNAPSHOTS = "url string, review_scrape_ts timestamp_ntz, html string"
OVERRIDES = "title string, artist string, body string"


def test_pages_that_arrive_between_runs_are_seen(spark, scratch):
    folder, none = f"{scratch}/snapshots", spark.createDataFrame([], OVERRIDES)
    for run in (1, 2):
        page = [(f"/reviews/albums/{run}/", dt.datetime(2026, 9, run), review_page())]
        spark.createDataFrame(page, SNAPSHOTS).write.mode("append").parquet(folder)
        warehouse = ReviewWarehouse.from_snapshots(spark.read.parquet(folder), none)
        assert warehouse.table("reviews").count() == run
        assert warehouse.validation.count() == run


def test_a_publish_that_fails_leaves_the_old_set(spark, scratch, monkeypatch):
    store.publish(spark, scratch, ["one"])

    def broken(*args, **kwargs):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr("pyspark.sql.readwriter.DataFrameWriter.json", broken)
        with pytest.raises(OSError):
            store.publish(spark, scratch, ["two"])
    assert store.current_segments(spark, scratch) == ["one"]
    store.publish(spark, scratch, ["one", "two"])
    assert store.current_segments(spark, scratch) == ["one", "two"]
    assert store.current_segments(spark, f"{scratch}/never-published") == []


def test_numbers_dates_and_scores(spark):
    row = spark.range(1).select(
        *[C.number(F.lit(t)) for t in ("8.0", " 7 ", "8.0d", "0x1", "n/a")],
        C.parse_pub_date(F.lit("2021-01-05\n")),
        *[C.score_text(F.lit(x)) for x in (8.0, 0.0005, 7.25)],
    ).first()
    assert list(row) == [8.0, 7.0, None, None, None, None, "8.0", "0.0005", "7.25"]


def test_terms_are_cut_before_they_are_lower_cased(spark):
    reviews = spark.createDataFrame([("u", "İstanbul Nights")], "review_url string, body string")
    genres = spark.createDataFrame([("u", "Rock")], "review_url string, genre string")
    assert {r.term for r in genre_top_terms(reviews, genres).collect()} == {"İstanbul".lower(), "nights"}


def test_collisions_include_artists_without_a_link(spark):
    pages = [(f"/r/{i}/", dt.datetime(2026, 9, 1), review_page(artists=((name, None),))) for i, name in enumerate(("Guest Choir", "guest choir"))]
    warehouse = ReviewWarehouse.from_snapshots(spark.createDataFrame(pages, SNAPSHOTS), spark.createDataFrame([], OVERRIDES))
    assert [r.variants for r in artist_id_collisions(warehouse.records).collect()] == [2]
