import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from needledrop.functions import columns as C
from needledrop.operators import frontier as FR

from pagegen import listing_page, review_page

T0 = dt.datetime(2026, 9, 1)


def listings(spark, rows):
    return spark.createDataFrame(
        [(p, T0 + dt.timedelta(hours=h), f"https://www.sleevenotes.example/reviews/albums/?page={p}", html) for p, h, html in rows],
        "page_no bigint, fetch_ts timestamp_ntz, page_url string, html string",
    )


def test_manifests_range_and_links(spark):
    rows = [
        (1, 0, listing_page(["/r/a/", "/r/b/", "/r/a/"])),
        (1, 1, listing_page([], loaded=False)),  # a later failed fetch does not replace the loaded one
        (2, 0, listing_page(["/r/b/", "/r/c/"])),
        (3, 0, listing_page([])),
        (4, 0, listing_page(["/r/d/"], last=True)),
        (9, 0, listing_page(["/r/z/"])),
        (5, 0, listing_page([], loaded=False)),
    ]
    chosen = FR.chosen_listing_fetches(listings(spark, rows))
    manifests, empty = FR.manifests_from_chosen(chosen)
    got = {r["page"]: r["urls"] for r in manifests.collect()}
    assert got == {1: ["/r/a/", "/r/b/", "/r/a/"], 2: ["/r/b/", "/r/c/"], 4: ["/r/d/"]}
    assert [r["page_no"] for r in empty.collect()] == [3]
    refetch = [r["page_no"] for r in FR.pages_without_ready_fetch(listings(spark, rows), chosen).collect()]
    assert refetch == [5]
    shifted = {r["url"]: (r["pages"], r["occurrences"]) for r in FR.shifted_links(manifests).collect()}
    assert shifted == {"/r/b/": ([1, 2], 2)}
    pages = listings(spark, rows)
    rng = {r["page_no"]: r["is_last"] for r in FR.page_range(pages, FR.listing_fetches(pages), 2).collect()}
    assert rng == {2: False, 3: False, 4: True}
    links = FR.listing_links(FR.listing_fetches(pages)).where("page_no = 3").collect()
    assert [(r["position"], r["url"]) for r in links] == [(None, None)]


def test_snapshot_key(spark):
    got = spark.range(1).select(C.snapshot_key(F.lit("/reviews/albums/1-a/")).alias("k")).first()["k"]
    assert got == "reviews__albums__1-a.json.gz"


def snaps(spark, rows):
    return spark.createDataFrame(rows, "url string, review_scrape_ts timestamp_ntz, html string")


def test_frontier_law_and_retry_queue(spark):
    manifests = spark.createDataFrame(
        [(1, T0, ["/r/a/", "/r/b/"]), (2, T0, ["/r/b/", "/r/c/"])], "page bigint, page_scrape_ts timestamp_ntz, urls array<string>"
    )
    partial = snaps(spark, [("/r/a/", T0, review_page()), ("/r/b/", T0, review_page(ready=False))])
    front = {r["url"]: r for r in FR.url_frontier(manifests, partial).collect()}
    assert set(front) == {"/r/b/", "/r/c/"}
    assert front["/r/b/"]["first_page"] == 1
    assert front["/r/c/"]["absolute_url"] == "https://www.sleevenotes.example/r/c/"
    everything = snaps(spark, [(u, T0, review_page()) for u in ("/r/a/", "/r/b/", "/r/c/")])
    assert FR.url_frontier(manifests, everything).count() == 0
    retry = FR.retry_queue(FR.fetch_status(partial.unionByName(partial))).collect()
    assert [(r["url"], r["attempts"]) for r in retry] == [("/r/b/", 2)]


def test_latest_and_duplicate_report_against_brute_force(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    a, b = review_page(), review_page(abstract="Changed.")
    rows = [
        ("/r/x/", t1, a), ("/r/x/", t1, a), ("/r/x/", t2, b), ("/r/x/", t2, a),
        ("/r/y/", t1, review_page(ready=False)), ("/r/y/", t2, review_page(ready=False)),
        ("/r/z/", t1, a),
    ]
    latest = {r["url"]: r for r in FR.latest_by_key(snaps(spark, rows)).collect()}
    assert latest["/r/x/"]["html"] == max(a, b) and latest["/r/x/"]["fetches"] == 4
    assert latest["/r/y/"]["ready"] is False
    report = {r["url"]: r for r in FR.duplicate_report(snaps(spark, rows)).collect()}
    assert set(report) == {"/r/x/", "/r/y/"}
    x = report["/r/x/"]
    # brute force over the rows of /r/x/
    xr = [r for r in rows if r[0] == "/r/x/"]
    by_ts = defaultdict(set)
    for _, ts, h in set(xr):
        by_ts[ts].add(h)
    assert (x["rows"], x["distinct_rows"], x["ready_rows"], x["versions"]) == (4, len(set(xr)), 4, 2)
    assert x["same_ts_conflicts"] == sum(1 for v in by_ts.values() if len(v) > 1)


def test_version_history_runs(spark):
    a, b = review_page(), review_page(abstract="Changed.")
    days = [a, a, b, b, a]
    rows = [("/r/v/", T0 + dt.timedelta(days=i), h) for i, h in enumerate(days)]
    hist = sorted(FR.version_history(snaps(spark, rows)).collect(), key=lambda r: r["version"])
    assert [r["version"] for r in hist] == [1, 2, 3]
    assert [r["valid_from"] for r in hist] == [T0, T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=4)]
    assert hist[0]["valid_to"] == hist[1]["valid_from"] and hist[2]["valid_to"] is None
    assert [r["is_current"] for r in hist] == [False, False, True]


def test_history_merge_equals_one_pass(spark, scratch):
    from needledrop.plans.history import update_history

    a, b = review_page(), review_page(abstract="Changed.")
    seq = [a, a, b, a, a, b, b]
    rows = [("/r/h/", T0 + dt.timedelta(days=i), h) for i, h in enumerate(seq)]
    rows += [("/r/k/", T0 + dt.timedelta(days=i), a) for i in range(3)]
    one_pass = sorted(tuple(r) for r in FR.version_history(snaps(spark, rows)).collect())
    root = f"{scratch}/hist"
    update_history(spark, root, snaps(spark, rows[:4]))
    merged = update_history(spark, root, snaps(spark, rows[4:]))
    assert sorted(tuple(r) for r in merged.collect()) == one_pass


def test_late_fetches_split_a_stored_version(spark, scratch):
    from needledrop.plans.history import update_history

    a, b = review_page(), review_page(abstract="Other.")
    day = dt.datetime(2026, 9, 1)
    fetches = [("/r/a/", day, a), ("/r/a/", day + dt.timedelta(days=2), a), ("/r/a/", day + dt.timedelta(days=1), b)]
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0]):
        root = f"{scratch}/{''.join(map(str, order))}"
        for i in order:
            history = update_history(spark, root, snaps(spark, [fetches[i]]))
        assert [r["html"] for r in history.orderBy("version").collect()] == [a, b, a]


def test_author_affinity_by_hand(spark):
    from needledrop.operators.analytics import author_genre_affinity

    tables = {
        "reviews": spark.createDataFrame([("1",), ("2",), ("3",), ("4",)], "review_url string"),
        "author_review_map": spark.createDataFrame([("1", "Ann"), ("2", "Ann"), ("3", "Bo")], "review_url string, author string"),
        "genre_review_map": spark.createDataFrame([("1", "Jazz"), ("3", "Rock"), ("4", "Rock")], "review_url string, genre string"),
    }
    got = {(r["author"], r["genre"]): tuple(r)[2:] for r in author_genre_affinity(tables).collect()}
    assert got == {("Ann", "Jazz"): (1, 0.5, 0.25, 2.0), ("Ann", "Rock"): (0, 0.0, 0.5, 0.0),
                   ("Bo", "Jazz"): (0, 0.0, 0.25, 0.0), ("Bo", "Rock"): (1, 1.0, 0.5, 2.0)}
