"""Mentions, score histories, author effects, build comparison and loads from stored files."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from needledrop.operators import analytics as A
from needledrop.operators.critics import author_adjusted_scores
from needledrop.operators.differences import build_differences
from needledrop.operators.mentions import _by_rarest_part, artist_mentions
from needledrop.operators.warehouse import TABLE_NAMES
from needledrop.plans import build, load_jobs
from needledrop.plans.warehouse import ReviewWarehouse
from needledrop.sources import jsonio
from pagegen import card, review_page

SNAPSHOTS = "url string, review_scrape_ts timestamp_ntz, html string"
OVERRIDES = "title string, artist string, body string"
RULES = "table_name string, column_name string, rule string, parent_table string, parent_column string"


def test_names_of_common_words_wait_under_a_pair_of_them(spark):
    names = spark.createDataFrame([(f"{a} {b}",) for a in ("Red", "Blue") for b in ("Sun", "Moon")] + [("Red",)], "name string")
    assert all(r.part == r.name for r in _by_rarest_part(names).collect() if " " in r.name)


def test_parts_of_bodies_are_never_broadcast(spark):
    reviews = spark.createDataFrame([("/a/", "As Red Sun did.")], "review_url string, body string")
    artists = spark.createDataFrame([("1", "Red Sun")], "artist_id string, name string")
    credits = spark.createDataFrame([], "review_url string, artist_id string")
    plan = artist_mentions(reviews, artists, credits)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=merge)" in plan or "leftHint=(strategy=merge)" in plan


def test_mentions_match_a_scan_of_every_position(spark):
    names = ["Tide", "The Tide", "!!!", "A\\E(b", "Ōkami", "aa aa", "’68", "Tide", ""]
    bodies = ["The Tide, Tides and Tide2 by Tide", "!!!! wow!!! no", "A\\E(b A\\E(bc", "Ōkami’s aa aa aa aaa", "’68 '68", "", None]
    artists = [(f"id{i}", n) for i, n in enumerate(names)]
    credits = [("r0", "id7"), ("r4", "id0")]
    plain = str.maketrans("’", "'")

    def occurrences(text, name):
        def outside(i):
            return not (0 <= i < len(text) and (text[i].isalpha() or text[i].isdecimal()))
        return sum(text.startswith(name, i) and outside(i - 1) and outside(i + len(name)) for i in range(len(text)))

    expected = set()
    for (i, body), name in itertools.product(enumerate(bodies), {n.translate(plain) for n in names} - {""}):
        ids = tuple(sorted(a for a, n in artists if n.translate(plain) == name))
        n = occurrences(body or "", name)
        if n and not any((f"r{i}", a) in credits for a in ids):
            expected.add((f"r{i}", name, ids, n))
    found = artist_mentions(
        spark.createDataFrame([(f"r{i}", b) for i, b in enumerate(bodies)], "review_url string, body string"),
        spark.createDataFrame(artists, "artist_id string, name string"),
        spark.createDataFrame(credits, "review_url string, artist_id string"),
    )
    assert {(r.review_url, r.name, tuple(r.artist_ids), r.mentions) for r in found.collect()} == expected
    assert len(expected) >= 6


def test_score_history_numbers_an_artist_across_days(spark):
    day = dt.datetime(2020, 1, 1)
    reviews = [("b", day, "B", 7.0), ("a", day, "A", 6.0), ("c", day.replace(hour=5), "C", 9.0), ("d", day.replace(month=3), "D", 5.0)]
    flat = spark.createDataFrame(reviews, "review_url string, pub_date timestamp_ntz, title string, score double")
    credits = spark.createDataFrame([(u, "x") for u in "abcda"] + [("d", "y")], "review_url string, artist_id string")
    rows = {(r.artist_id, r.release_no): (r.title, r.previous_score, r.change) for r in A.artist_score_history(flat, credits).collect()}
    assert rows == {
        ("x", 1): ("A", None, None), ("x", 2): ("B", 6.0, 1.0), ("x", 3): ("C", 7.0, 2.0), ("x", 4): ("D", 9.0, -4.0),
        ("y", 1): ("D", None, None),
    }


def test_author_effects_solve_the_least_squares_problem(spark):
    rng = random.Random(3)
    reviews = [(f"r{i}", round(rng.uniform(3, 10), 1)) for i in range(60)]
    wrote = [(u, f"w{rng.randrange(6)}") for u, _ in reviews]
    credits = [(u, f"x{k}") for u, _ in reviews for k in {0, rng.randrange(15)}]
    scores = dict(reviews)
    seen = [(scores[u], w, x) for u, w in wrote for v, x in credits if u == v]
    mean = np.mean([s for s, _, _ in seen])
    effects = {e: i for i, e in enumerate(sorted({e for _, *es in seen for e in es}))}
    design = np.zeros((len(seen), len(effects)))
    for row, (_, *es) in enumerate(seen):
        design[row, [effects[e] for e in es]] = 1
    exact = np.linalg.solve(design.T @ design + np.eye(len(effects)), design.T @ np.array([s - mean for s, _, _ in seen]))
    found = author_adjusted_scores(
        spark.createDataFrame(reviews, "review_url string, score double"),
        spark.createDataFrame(wrote, "review_url string, author string"),
        spark.createDataFrame(credits, "review_url string, artist_id string"),
    ).collect()
    assert {r.author for r in found} == {w for _, w in wrote}
    for r in found:
        own = [scores[u] for u, w in wrote if w == r.author]
        assert (r.reviews, r.avg_score) == (len(own), pytest.approx(np.mean(own)))
        assert r.adjusted_score == pytest.approx(mean + exact[effects[r.author]], abs=1e-4)


def test_author_effects_of_no_reviews(spark):
    found = author_adjusted_scores(
        spark.createDataFrame([], "review_url string, score double"),
        spark.createDataFrame([], "review_url string, author string"),
        spark.createDataFrame([], "review_url string, artist_id string"),
    )
    assert found.collect() == []


def pages(spark, *rows):
    return spark.createDataFrame([(f"/reviews/albums/{u}/", dt.datetime(2026, 9, day), html) for u, day, html in rows], SNAPSHOTS)


def test_differences_name_the_changed_columns(spark):
    none = spark.createDataFrame([], OVERRIDES)
    first = [("1", 1, review_page()), ("2", 1, review_page(genres=("Jazz",)))]
    later = [("1", 2, review_page(cards=[card(score="3.0")], paragraphs=("New.",), genres=("Rock", "Folk"))), ("2", 1, first[1][2])]
    old, new = [ReviewWarehouse.from_snapshots(pages(spark, *rows), none).tables for rows in (first, later)]
    url = "/reviews/albums/1/"
    found = {tuple(map(str, r)) for r in build_differences(old, new).collect()}
    assert found == {
        ("reviews", url, "None", "changed", "['body']"),
        ("tombstones", f"{url}-0", "None", "changed", "['score']"),
        ("genre_review_map", url, "Folk", "added", "[]"),
    }
    assert ("genre_review_map", url, "Folk", "removed", "[]") in {tuple(map(str, r)) for r in build_differences(new, old).collect()}
    assert build_differences(new, new).count() == 0


def test_a_load_from_stored_files_equals_the_direct_build(spark, scratch, data_dir):
    base = f"{data_dir}/sf0.001"
    from needledrop.plans.crawl_jobs import ingest_snapshots
    from needledrop.sources import archive

    overrides = archive.body_overrides(spark, base)
    ingest_snapshots(spark, base, f"{scratch}/crawl")
    stored = f"{scratch}/crawl/snapshots"
    loaded = load_jobs.build_from_stored(spark, stored, overrides, None, f"{scratch}/one").warehouse.tables
    direct = ReviewWarehouse.from_archive(spark, base).tables
    assert direct["reviews"].count() > 0
    for name in TABLE_NAMES:
        assert loaded[name].exceptAll(direct[name]).count() == 0 == direct[name].exceptAll(loaded[name]).count()
    jsonio.write_snapshots(pages(spark, ("late", 3, review_page())), stored, append=True)
    again = load_jobs.build_from_stored(spark, stored, overrides, None, f"{scratch}/two").warehouse.tables
    assert again["reviews"].count() == direct["reviews"].count() + 1


def test_load_summary_counts_failed_and_unknown_rules(spark, scratch):
    rules = [("reviews", "review_url", "unique", None, None), ("reviews", "nothing", "unique", None, None), ("gone", "x", "not_null", None, None)]
    result = build.build_warehouse(
        spark, pages(spark, ("1", 1, review_page())), spark.createDataFrame([], OVERRIDES), spark.createDataFrame(rules, RULES), scratch
    )
    found = {r.table_name: tuple(r)[1:] for r in build.load_summary(result).collect()}
    assert len(found) == 11
    assert found["reviews"] == (1, 2, 1, False)
    assert found["gone"] == (None, 1, 1, False)
    assert found["standard_reviews_flat"] == (1, 0, 0, True)
