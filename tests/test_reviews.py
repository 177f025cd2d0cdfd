import datetime as dt
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from needledrop.functions import columns as C
from needledrop.operators import reviews as R
from needledrop.operators import views as V
from needledrop.operators import warehouse as W
from needledrop.operators.pages import PAGES_AT_ONCE, _each_page, _few_pages
from needledrop.plans.warehouse import ReviewWarehouse

from pagegen import PREAMBLE, card, review_page

TS = dt.datetime(2026, 9, 1, 12, 0)
OVERRIDE = ("Odd One", "Quiet Person", "replacement body")  # invented override pair


def snapshots(spark, pages):
    rows = [(url, TS, html) for url, html in pages.items()]
    return spark.createDataFrame(rows, "url string, review_scrape_ts timestamp_ntz, html string")


def overrides(spark):
    return spark.createDataFrame([OVERRIDE], "title string, artist string, body string")


def records(spark, pages):
    return R.records_from_snapshots(snapshots(spark, pages), overrides(spark)).collect()


def by_url(rows):
    return {r["url"]: r for r in rows}


def test_minimal_page(spark):
    page = review_page(cards=[card(badge="Best new music", labels=("North", "North"))])
    r = records(spark, {"/r/1/": page})[0]
    assert r["accepted"] and r["errors"] == []
    assert [(a["name"], a["url"]) for a in r["artists"]] == [("Tide", "/artists/12-tide/"), ("Guest Choir", None)]
    t = r["tombstones"][0]
    assert (t["title"], t["score"], t["labels"], t["release_years"]) == ("Low Water", 8.4, ["North"], [2020])
    assert t["best_new_music"] is True and t["best_new_reissue"] is False
    assert r["body"] == "It's \"good\".\n\nSecond."
    assert r["paragraphs"] == 2
    wh = ReviewWarehouse(R.records_from_snapshots(snapshots(spark, {"/r/1/": page}), overrides(spark)))
    ids = sorted(x["artist_id"] for x in wh.table("artist_review_map").collect())
    assert ids == ["12-tide", "various-guest-choir"]
    assert wh.table("reviews").collect()[0]["is_standard_review"] is True


@pytest.mark.parametrize(
    "text,expected",
    [(" • 1994/2014", [1994, 2014]), (" • 2014/2014", [2014]), (" •", None), (" • 1999/abc", None)],
)
def test_release_years(spark, text, expected):
    got = spark.range(1).select(C.release_years(F.lit(text)).alias("y")).first()["y"]
    assert got == expected


def test_standard_rule_by_release_year(spark):
    pages = {
        f"/r/{y}/": review_page(cards=[card(years=f" • {y}" if y else " •")])
        for y in (2019, 2020, 2025, None)
    }
    flags = {r["url"]: r["is_standard_review"] for r in
             W.reviews_table(R.records_from_snapshots(snapshots(spark, pages), overrides(spark)))
             .withColumnRenamed("review_url", "url").collect()}
    assert flags == {"/r/2019/": False, "/r/2020/": True, "/r/2025/": True, "/r/None/": True}


def test_sunday_reviews(spark):
    pages = {
        "/sun/": review_page(pub="2021-01-03T06:00:00", abstract=PREAMBLE + " again."),
        "/mon/": review_page(pub="2021-01-04T06:00:00", abstract=PREAMBLE + " again."),
    }
    rs = by_url(records(spark, pages))
    assert rs["/sun/"]["is_sunday_review"] is True
    assert rs["/mon/"]["is_sunday_review"] is False


def test_badge_masking_and_reissue(spark):
    pages = {
        "/a/": review_page(pub="2003-01-14T23:59:59", cards=[card(badge="Best New Music")]),
        "/b/": review_page(pub="2003-01-15T00:00:00", cards=[card(badge="Best New Music")]),
        "/c/": review_page(pub="2008-06-01T00:00:00", cards=[card(badge="Best New REISSUE", years=" • 2008")]),
    }
    rec = R.records_from_snapshots(snapshots(spark, pages), overrides(spark))
    tomb = {r["review_url"]: r for r in W.tombstones_table(rec).collect()}
    assert tomb["/a/"]["best_new_music"] is None
    assert tomb["/b/"]["best_new_music"] is True
    assert tomb["/c/"]["best_new_reissue"] is None
    std = {r["review_url"]: r["is_standard_review"] for r in W.reviews_table(rec).collect()}
    assert std["/c/"] is False


def test_validation_codes(spark):
    pages = {
        "/s0/": review_page(cards=[card(score="0")]),
        "/s10/": review_page(cards=[card(score="10")]),
        "/s101/": review_page(cards=[card(score="10.1")]),
        "/sna/": review_page(cards=[card(score="n/a")]),
        "/early/": review_page(pub="1998-12-31T10:00:00"),
        "/noauth/": review_page(authors=()),
        "/offset/": review_page(pub="2021-01-05T06:00:00+00:00"),
        "/dateonly/": review_page(pub="2021-01-05"),
        "/empty/": review_page(paragraphs=()),
        "/override/": review_page(paragraphs=(), artists=(("Quiet Person", None),), cards=[card("Odd One")]),
        "/nogenre/": review_page(genres=None),
        "/badartist/": review_page(artists=(("X", "/bands/x/"),)),
        "/notitle/": review_page(cards=[card(title="  ")]),
        "/nospan/": review_page(cards=[card(years_tag=False)]),
        "/noabstract/": review_page(abstract=None),
        "/emptywidget/": review_page(cards=[], multi=True),
    }
    rs = by_url(records(spark, pages))
    errors = {u: r["errors"] for u, r in rs.items()}
    assert errors["/s0/"] == [] and errors["/s10/"] == []
    assert errors["/s101/"] == ["score_range"]
    assert errors["/sna/"] == ["bad_number"]
    assert errors["/early/"] == ["early_date"]
    assert errors["/noauth/"] == ["no_authors"]
    assert errors["/offset/"] == ["bad_date"]
    assert errors["/dateonly/"] == [] and rs["/dateonly/"]["pub_date"] == dt.datetime(2021, 1, 5)
    assert errors["/empty/"] == ["empty_body"]
    assert errors["/override/"] == [] and rs["/override/"]["body"] == "replacement body"
    assert rs["/override/"]["overridden"] is True
    assert errors["/nogenre/"] == []
    assert errors["/badartist/"] == ["bad_artist"]
    assert errors["/notitle/"] == ["bad_title"]
    assert errors["/nospan/"] == ["missing_element"]
    assert errors["/noabstract/"] == ["missing_element"]
    assert "no_tombstones" in errors["/emptywidget/"]
    nested = {r["url"]: r for r in R.nested_reviews(R.records_from_snapshots(snapshots(spark, pages), overrides(spark))).collect()}
    assert nested["/sna/"]["parse_error"] == "bad_number" and nested["/sna/"]["artists"] is None
    assert nested["/nogenre/"]["genres"] == []


def test_artist_id_strips_a_character_set(spark):
    row = spark.range(1).select(
        C.artist_id(F.lit("Tide"), F.lit("/artists/tide/")).alias("a"),
        C.artist_id(F.lit("Big Band"), F.lit(None).cast("string")).alias("b"),
    ).first()
    assert (row["a"], row["b"]) == ("de", "various-big-band")


def test_flat_views(spark):
    pages = {
        "/multi/": review_page(
            multi=True,
            cards=[card("A", "7.0", labels=("Same",), years=" • 2001"), card("B", "9.5", labels=("Same",), years=" • 1999/2001")],
            genres=None,
        ),
    }
    wh = ReviewWarehouse(R.records_from_snapshots(snapshots(spark, pages), overrides(spark)))
    flat = wh.reviews_flat.collect()[0]
    assert flat["labels"] == "Same, Same"
    assert flat["title"] == "A, B"
    assert flat["score"] == "7.0, 9.5"
    assert flat["release_year"] == "2001, 1999, 2001"
    assert flat["genres"] is None
    assert flat["best_new_music"] == "0, 0"
    assert flat["artists"] == "Guest Choir, Tide" and flat["artist_count"] == 2
    assert flat["is_standard_review"] is False
    assert wh.standard_reviews_flat.count() == 0


def test_paragraph_count(spark):
    bodies = ["a", "a\n\nb", "a\n\n\nb", "a\n\n\n\nb", "\n\n"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(C.paragraph_count("body")).collect()]
    assert got == [1, 2, 2, 3, 2]


def test_unicode_trim(spark):
    got = spark.range(1).select(C.utrim(F.lit("   x y 　\n")).alias("t")).first()["t"]
    assert got == "x y"


def test_artist_id_with_true_prefix_removal(spark):
    row = spark.range(1).select(
        C.artist_id(F.lit("Tide"), F.lit("/artists/tide/"), strip_prefix=True).alias("a"),
        C.artist_id(F.lit("Tide"), F.lit("/artists/12-tide/"), strip_prefix=True).alias("b"),
    ).first()
    assert (row["a"], row["b"]) == ("tide", "12-tide")


def test_flat_view_from_records_equals_view_over_tables(spark, data_dir):
    wh = ReviewWarehouse.from_archive(spark, f"{data_dir}/sf0.01")
    from_records = sorted(tuple(r) for r in V.reviews_flat_from_records(wh.records, wh.table("artists")).collect())
    over_tables = sorted(tuple(r) for r in V.reviews_flat(wh.tables).collect())
    assert from_records == over_tables


def test_pages_are_parsed_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"html": [str(i) for i in range(1000)]})
    slices = list(_few_pages([batch, batch.slice(0, 0)]))
    assert max(s.num_rows for s in slices) <= PAGES_AT_ONCE
    assert [h for s in slices for h in s.column("html").to_pylist()] == batch.column("html").to_pylist()


def test_batches_of_pages_become_text_a_few_at_a_time():
    taken = []

    class Batch(list):
        def slice(self, at, n):
            taken.append(min(n, len(self) - at))
            return pa.array(self[at : at + n], pa.string())

    pages = Batch([*map(str, range(1000)), None])
    assert _each_page(lambda page: page and page * 2, pages, pa.string()).to_pylist() == [p and p * 2 for p in pages]
    assert sum(taken) == 1001 and max(taken) <= PAGES_AT_ONCE
    assert len(_each_page(len, Batch(), pa.int64())) == 0


def test_trimming_does_not_search_the_text_between(spark):
    spaces = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
    gap = " " * 300_000
    texts = [f"{spaces}a{gap}b{spaces}", f"a{spaces}b", spaces, "", "\u200ba\u180e", None]
    started = time.monotonic()
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", C.utrim("t")).collect()
    assert [v for _, v in sorted(map(tuple, found))] == [t and t.strip() for t in texts]
    # A pattern for trailing space starts anew at each space of the gap, which takes minutes.
    assert time.monotonic() - started < 30
