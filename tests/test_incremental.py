import datetime as dt

import pytest
from pyspark.sql import functions as F

from needledrop.operators.warehouse import part_of
from needledrop.plans.audits import audit_published
from needledrop.plans.build import build_warehouse, read_warehouse
from needledrop.plans.incremental import KeyConflictError, append_batch, append_rows, merge_refetched
from needledrop.sources import warehouse_store as store

from pagegen import card, review_page

store_tables = ("reviews", "artists", "tombstones", "artist_review_map", "author_review_map", "genre_review_map",
                "tombstone_label_map", "tombstone_release_year_map")
T1, T2 = dt.datetime(2026, 9, 1), dt.datetime(2026, 11, 5)


def snaps(spark, rows):
    return spark.createDataFrame(rows, "url string, review_scrape_ts timestamp_ntz, html string")


def no_overrides(spark):
    return spark.createDataFrame([], "title string, artist string, body string")


def test_append_rows_modes(spark, scratch):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    for mode, expect in (("ignore", {("a", 1), ("b", 2), ("c", 30)}), ("warn", {("a", 1), ("b", 2), ("c", 30)})):
        path = f"{scratch}/{mode}"
        target.write.parquet(path)
        conflicts = append_rows(spark, path, batch, ["k"], mode)
        assert {tuple(r) for r in spark.read.parquet(path).collect()} == expect
        assert [r["k"] for r in conflicts.collect()] == ["b"]
    path = f"{scratch}/raise"
    target.write.parquet(path)
    with pytest.raises(KeyConflictError):
        append_rows(spark, path, batch, ["k"], "raise")
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {("a", 1), ("b", 2)}


def tables(spark, root, names=("reviews", "tombstones", "artist_review_map", "tombstone_label_map")):
    t = read_warehouse(spark, root, list(names))
    return {n: sorted(tuple(r) for r in df.collect()) for n, df in t.items()}


def test_append_batch_inserts_new_reviews_and_reports_conflicts(spark, scratch):
    first = snaps(spark, [("/r/a/", T1, review_page())])
    second = snaps(spark, [("/r/a/", T2, review_page(abstract="New.")), ("/r/b/", T2, review_page(cards=[card("B")]))])
    root = f"{scratch}/wh"
    build_warehouse(spark, first, no_overrides(spark), None, root)
    res = append_batch(spark, root, second, no_overrides(spark))
    conflicts = {(r["table_name"], r["key"]) for r in res.conflicts.collect()}
    assert {k for t, k in conflicts if t == "reviews"} == {"/r/a/"}
    assert ("tombstones", "/r/a/-0") in conflicts
    assert {t for t, _ in conflicts} == set(store_tables)
    assert not any("/r/b/" in k for _, k in conflicts)
    reviews = {r["review_url"] for r in read_warehouse(spark, root, ["reviews"])["reviews"].collect()}
    assert reviews == {"/r/a/", "/r/b/"}
    assert len(res.segments) == 2


def test_merge_equals_full_build_and_is_idempotent(spark, scratch):
    early = [("/r/a/", T1, review_page(cards=[card("Old", labels=("L1", "L2"))])), ("/r/b/", T1, review_page())]
    late = [("/r/a/", T2, review_page(cards=[card("New", labels=("L3",))])), ("/r/c/", T2, review_page())]
    root, full = f"{scratch}/m", f"{scratch}/full"
    build_warehouse(spark, snaps(spark, early), no_overrides(spark), None, root)
    merge_refetched(spark, root, snaps(spark, early + late), no_overrides(spark))
    build_warehouse(spark, snaps(spark, early + late), no_overrides(spark), None, full)
    merged = tables(spark, root)
    assert merged == tables(spark, full)
    merge_refetched(spark, root, snaps(spark, early + late), no_overrides(spark))
    assert tables(spark, root) == merged


def test_merge_leaves_the_files_of_other_parts_alone(spark, scratch):
    urls = [f"/r/{i}/" for i in range(12)]
    parts = {r["url"]: r["part"] for r in spark.createDataFrame([(u,) for u in urls], "url string").select("url", part_of("url", 4).alias("part")).collect()}
    root, full = f"{scratch}/parts", f"{scratch}/whole"
    early = [(u, T1, review_page(cards=[card("Old", labels=("L",))])) for u in urls]
    late = [(urls[0], T2, review_page(cards=[card("New"), card("Two")])), ("/r/new/", T2, review_page())]
    first = build_warehouse(spark, snaps(spark, early), no_overrides(spark), None, root, parts=4).segment
    res = merge_refetched(spark, root, snaps(spark, early + late), no_overrides(spark))
    build_warehouse(spark, snaps(spark, early + late), no_overrides(spark), None, full)
    assert tables(spark, root, store_tables) == tables(spark, full, store_tables)
    read = read_warehouse(spark, root, ["reviews"])["reviews"].select(F.input_file_name().alias("f")).distinct().collect()
    files = [r["f"].rsplit("part=", 1)[1].split("/")[0] for r in read if first in r["f"]]
    new_part = spark.range(1).select(part_of(F.lit("/r/new/"), 4)).first()[0]
    assert set(map(int, files)) == set(parts.values()) - {parts[urls[0]], new_part}
    # Merging the same pages again publishes nothing.
    again = merge_refetched(spark, root, snaps(spark, early + late), no_overrides(spark))
    assert again.segments == res.segments == store.current_segments(spark, root)


def test_rejected_refetch_keeps_old_rows(spark, scratch):
    early = [("/r/a/", T1, review_page())]
    late = [("/r/a/", T2, review_page(cards=[card(score="n/a")]))]
    root = f"{scratch}/q"
    build_warehouse(spark, snaps(spark, early), no_overrides(spark), None, root)
    res = merge_refetched(spark, root, snaps(spark, early + late), no_overrides(spark))
    assert [r["url"] for r in res.quarantine.collect()] == ["/r/a/"]
    scores = [r["score"] for r in read_warehouse(spark, root, ["tombstones"])["tombstones"].collect()]
    assert scores == [8.4]


def test_strict_build_names_the_rejected_page_and_publishes_nothing(spark, scratch):
    from needledrop.plans.build import RejectedPageError

    rows = [("/r/ok/", T1, review_page()), ("/r/bad/", T1, review_page(cards=[card(score="11")]))]
    root = f"{scratch}/strict"
    with pytest.raises(RejectedPageError, match="/r/bad/"):
        build_warehouse(spark, snaps(spark, rows), no_overrides(spark), None, root, strict=True)
    assert store.current_segments(spark, root) == []
    lenient = build_warehouse(spark, snaps(spark, rows), no_overrides(spark), None, root)
    assert [r["review_url"] for r in lenient.warehouse.table("reviews").collect()] == ["/r/ok/"]
    quarantined = spark.read.parquet(f"{lenient.segment}/_quarantine").collect()
    assert [(r["url"], r["errors"]) for r in quarantined] == [("/r/bad/", ["score_range"])]


def test_rebuild_gives_identical_tables(spark, scratch):
    rows = [("/r/a/", T1, review_page()), ("/r/b/", T2, review_page(cards=[card("B", labels=("X", "Y"))]))]
    a, b = f"{scratch}/a", f"{scratch}/b"
    build_warehouse(spark, snaps(spark, rows), no_overrides(spark), None, a)
    build_warehouse(spark, snaps(spark, rows), no_overrides(spark), None, b)
    names = ("reviews", "artists", "tombstones", "artist_review_map", "author_review_map", "genre_review_map",
             "tombstone_label_map", "tombstone_release_year_map")
    assert tables(spark, a, names) == tables(spark, b, names)


def test_repeated_keys_inside_a_batch_go_in_once(spark, scratch):
    path = f"{scratch}/repeated"
    spark.createDataFrame([("a", 1)], "k string, v int").write.parquet(path)
    batch = spark.createDataFrame([("b", 2), ("b", 2), ("b", 3)], "k string, v int").coalesce(1)
    with pytest.raises(KeyConflictError):
        append_rows(spark, path, batch, ["k"], "raise")
    assert spark.read.parquet(path).count() == 1
    assert append_rows(spark, path, batch, ["k"], "warn").count() == 2
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {("a", 1), ("b", 2)}


def test_audit_counts_each_segment_once(spark, scratch):
    """After an append and a merge, earlier segments are judged by their stored counts."""
    root = f"{scratch}/audited"
    rules = [
        {"table_name": "tombstone_label_map", "column_name": "label", "rule": "unique"},
        {"table_name": "artist_review_map", "column_name": "artist_id", "rule": "relationships", "parent_table": "artists", "parent_column": "artist_id"},
        {"table_name": "reviews_flat", "column_name": "title", "rule": "unique"},
        {"table_name": "standard_reviews_flat", "column_name": "genres", "rule": "not_null"},
        {"table_name": "reviews", "column_name": "nothing", "rule": "not_null"},
    ]

    def violations():
        return [r["violations"] for r in sorted(audit_published(spark, root, rules).collect(), key=lambda r: rules.index(
            next(x for x in rules if x["table_name"] == r["table_name"])))]

    def page(title, label):
        return review_page(cards=[card(title, labels=(label,))])

    early = [("/r/a/", T1, page("One", "L1")), ("/r/b/", T1, page("Two", "L2"))]
    build_warehouse(spark, snaps(spark, early), no_overrides(spark), None, root, parts=8)
    assert violations() == [0, 0, 0, 0, None]
    append_batch(spark, root, snaps(spark, [("/r/c/", T1, page("One", "L2"))]), no_overrides(spark))
    assert violations() == [1, 0, 1, 0, None]
    merge_refetched(spark, root, snaps(spark, [("/r/b/", T2, page("Three", "L3"))]), no_overrides(spark))
    assert violations() == [0, 0, 1, 0, None]
    counts = spark.read.json(f"{root}/{store.COUNTS}").collect()
    assert sorted(r["segment"] for r in counts) == sorted(store.current_segments(spark, root))
