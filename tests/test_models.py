import datetime as dt

from pyspark.sql import functions as F

from needledrop.operators import models
from needledrop.plans.warehouse import ReviewWarehouse


def test_genre_model_beats_the_majority_class_on_held_out_reviews(spark, data_dir):
    wh = ReviewWarehouse.from_archive(spark, f"{data_dir}/sf0.1")
    reviews, genres = wh.table("reviews"), wh.table("genre_review_map")
    urls = genres.select("review_url").distinct()
    held = urls.where(F.xxhash64("review_url") % 5 == 0)
    train = genres.join(held, "review_url", "left_anti")
    labelled = reviews.join(train, "review_url").select("review_url", "body", "genre")
    indexer, model = models.genre_model(labelled)
    test = reviews.join(held, "review_url").select("review_url", "body")
    top1 = models.rank_genres(model.transform(test), indexer.labels, 1)
    truth = genres.join(held, "review_url")
    hits = top1.join(truth, ["review_url", "genre"], "left_semi").count()
    total = held.count()
    majority = truth.groupBy("genre").count().agg(F.max("count")).first()[0]
    assert total > 0
    assert hits / total >= majority / total


def test_reissue_scores_cover_every_unmarked_single_release(spark, data_dir):
    wh = ReviewWarehouse.from_archive(spark, f"{data_dir}/sf0.01")
    scores = models.score_unmarked_reissues(wh.records)
    feats = models.reissue_features(wh.records)
    assert scores.count() == feats.where("label = 0").count()
    assert scores.where((F.col("reissue_score") < 0) | (F.col("reissue_score") > 1)).count() == 0


def test_reissues_are_found_by_a_model_that_has_not_seen_them(spark):
    """Made-up reviews: half of the reissues carry the badge."""
    from needledrop.operators.reviews import records_from_snapshots

    from pagegen import card, review_page

    rows = []
    for i in range(60):
        reissue, badge = i % 2 == 0, i % 4 == 0
        years = "• 1971/2020" if reissue else "• 2020"
        one = card(f"T{i}", years=years, badge="Best new reissue" if badge else None)
        rows.append((f"/r/{i}/", dt.datetime(2026, 9, 1), review_page(cards=[one])))
    snapshots = spark.createDataFrame(rows, "url string, review_scrape_ts timestamp_ntz, html string")
    overrides = spark.createDataFrame([], "title string, artist string, body string")
    scores = models.score_unmarked_reissues(records_from_snapshots(snapshots, overrides)).collect()
    missed = [r["reissue_score"] for r in scores if r["release_years"] == 2]
    others = [r["reissue_score"] for r in scores if r["release_years"] == 1]
    assert len(missed) == 15 and len(others) == 30
    assert min(missed) > max(others)


def test_training_vectors_do_not_name_their_values(spark):
    rows = [(1.0, 2.0, 0.0, 3.0, "an old record again", 1.0), (1.0, 0.0, 0.0, 3.0, "a new record", 0.0)]
    features = spark.createDataFrame(rows, "n_years double, lag double, span double, words double, body string, label double")
    _, inputs = models.reissue_inputs(features)
    assert inputs.schema["features"].metadata == {"ml_attr": {"num_attrs": 4 + (1 << 18)}}
    assert inputs.first().features.size == 4 + (1 << 18)
