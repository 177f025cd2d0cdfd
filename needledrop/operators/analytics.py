"""Analytic queries over the warehouse tables and flat views.

Aggregations are grouped on the narrowest keys first (per review, per card) and
joined afterwards, so wide text columns never enter a shuffle, and every
aggregate is partial (map-side) before its exchange.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C


def _card_scores(tombstones: DataFrame) -> DataFrame:
    """Per review: sum and number of card scores (each card once)."""
    return tombstones.groupBy("review_url").agg(
        F.sum("score").alias("score_sum"), F.count("score").alias("score_n")
    )


def genre_year_scores(standard_flat: DataFrame, genre_map: DataFrame) -> DataFrame:
    flat = standard_flat.select("review_url", "pub_date", "score", "best_new_music")
    genres = genre_map.select("review_url", "genre").distinct()
    rows = flat.join(genres, "review_url", "left")
    return rows.groupBy("genre", F.year("pub_date").alias("pub_year")).agg(
        F.count_distinct("review_url").alias("reviews"),
        F.avg("score").alias("avg_score"),
        (
            F.count_if(F.col("best_new_music"))
            / F.nullif(F.count("best_new_music"), F.lit(0))
        ).alias("bnm_share"),
    )


def author_activity(tables: dict[str, DataFrame]) -> DataFrame:
    authors = tables["author_review_map"].select("review_url", "author").distinct()
    reviews = tables["reviews"].select("review_url", "is_standard_review", "pub_date")
    scores = _card_scores(tables["tombstones"])
    rows = authors.join(reviews, "review_url", "inner").join(scores, "review_url", "left")
    return rows.groupBy("author").agg(
        F.count_distinct("review_url").alias("reviews"),
        F.count_if(F.col("is_standard_review")).cast("bigint").alias("standard_reviews"),
        (F.sum("score_sum") / F.nullif(F.sum("score_n"), F.lit(0))).alias("avg_score"),
        F.min("pub_date").alias("first_pub"),
        F.max("pub_date").alias("last_pub"),
    )


def label_scores(tables: dict[str, DataFrame]) -> DataFrame:
    labels = tables["tombstone_label_map"].select("review_tombstone_id", "label").distinct()
    cards = tables["tombstones"].select("review_tombstone_id", "review_url", "score", "best_new_music")
    rows = labels.join(cards, "review_tombstone_id", "inner")
    return rows.groupBy("label").agg(
        F.count_distinct("review_tombstone_id").alias("releases"),
        F.count_distinct("review_url").alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.coalesce(F.col("best_new_music"), F.lit(False))).cast("bigint").alias("bnm_releases"),
    )


def artist_review_scores(tables: dict[str, DataFrame]) -> DataFrame:
    pairs = tables["artist_review_map"].select("review_url", "artist_id").distinct()
    cards = tables["tombstones"].select("review_url", "review_tombstone_id", "score", "title")
    # Highest score first, then the smallest card id: the minimum of (-score, id).
    best_card = F.struct((-F.col("score")).alias("neg"), "review_tombstone_id", "title")
    per_review = cards.where(F.col("score").isNotNull()).groupBy("review_url").agg(
        F.sum("score").alias("score_sum"),
        F.count("score").alias("score_n"),
        F.min(best_card).alias("best"),
    )
    agg = pairs.join(per_review, "review_url", "inner").groupBy("artist_id").agg(
        F.count_distinct("review_url").alias("reviews"),
        (F.sum("score_sum") / F.nullif(F.sum("score_n"), F.lit(0))).alias("avg_score"),
        F.min("best").alias("best"),
    )
    artists = tables["artists"].select("artist_id", "name")
    return agg.join(artists, "artist_id", "inner").select(
        "artist_id",
        "name",
        "reviews",
        "avg_score",
        (-F.col("best.neg")).alias("max_score"),
        F.col("best.title").alias("best_title"),
    )


def score_histogram(tombstones: DataFrame) -> DataFrame:
    hist = tombstones.where(F.col("score").isNotNull()).groupBy("score").agg(
        F.count("*").alias("cards"),
        F.count_if(F.coalesce(F.col("best_new_music"), F.lit(False))).cast("bigint").alias("bnm_cards"),
    )
    # The histogram has one row per distinct score (bounded by the score scale),
    # so a single ordered window over it is small.
    running = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    return hist.select(
        "score",
        "cards",
        "bnm_cards",
        (F.sum("cards").over(running) / F.sum("cards").over(total)).alias("cumulative_share"),
    )


def best_new_music_by_year(tables: dict[str, DataFrame]) -> DataFrame:
    badges = tables["tombstones"].groupBy("review_url").agg(
        F.max(F.coalesce(F.col("best_new_music"), F.lit(False))).alias("bnm"),
        F.max(F.coalesce(F.col("best_new_reissue"), F.lit(False))).alias("bnr"),
    )
    rows = tables["reviews"].select("review_url", "pub_date").join(badges, "review_url", "left")
    return rows.groupBy(F.year("pub_date").alias("pub_year")).agg(
        F.count("*").alias("reviews"),
        F.count_if(F.coalesce(F.col("bnm"), F.lit(False))).cast("bigint").alias("bnm_reviews"),
        F.count_if(F.coalesce(F.col("bnr"), F.lit(False))).cast("bigint").alias("bnr_reviews"),
    ).withColumn("bnm_share", F.col("bnm_reviews") / F.col("reviews"))


def release_lag_distribution(tables: dict[str, DataFrame]) -> DataFrame:
    first_year = tables["tombstone_release_year_map"].groupBy("review_tombstone_id").agg(
        F.min("release_year").alias("first_year")
    )
    cards = tables["tombstones"].select("review_tombstone_id", "review_url")
    reviews = tables["reviews"].select("review_url", "pub_date", "is_standard_review")
    rows = first_year.join(cards, "review_tombstone_id").join(reviews, "review_url")
    return rows.groupBy((F.year("pub_date") - F.col("first_year")).cast("int").alias("lag_years")).agg(
        F.count("*").alias("cards"),
        F.count_if(F.col("is_standard_review")).cast("bigint").alias("standard_cards"),
    )


def top_reviews_per_year(standard_flat: DataFrame, k: int = 10) -> DataFrame:
    """rank = 1 + rows of the year with a strictly higher score; ties kept.

    Ranks are computed on the (year, score) histogram, which is bounded by the
    score scale, and joined back to the rows; no task ever holds a whole year."""
    rows = standard_flat.select(
        F.year("pub_date").alias("pub_year"), "review_url", "title", "artists", "score"
    )
    hist = rows.groupBy("pub_year", "score").agg(F.count("*").alias("n"))
    higher = Window.partitionBy("pub_year").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        "pub_year", "score", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    return rows.join(ranks, ["pub_year", "score"], "inner").select(
        "pub_year", "rank", "review_url", "title", "artists", "score"
    )


def multi_release_summary(tombstones: DataFrame) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("picker_index", "title")))
    return (
        tombstones.groupBy("review_url")
        .agg(
            F.count("*").alias("cards"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.avg("score").alias("avg_score"),
            F.array_join(F.transform(ordered, lambda s: s["title"]), " | ").alias("titles"),
        )
        .where(F.col("cards") >= 2)
    )


def reissue_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    cards = tables["tombstones"]
    single = cards.groupBy("review_url").agg(
        F.count("*").alias("n"),
        F.first("review_tombstone_id").alias("review_tombstone_id"),
        F.first("title").alias("title"),
        F.first("best_new_reissue").alias("bnr"),
    ).where((F.col("n") == 1) & ~F.coalesce(F.col("bnr"), F.lit(False)))
    years = tables["tombstone_release_year_map"].groupBy("review_tombstone_id").agg(
        F.array_sort(F.collect_set("release_year")).alias("release_years")
    )
    reviews = tables["reviews"].select("review_url", F.year("pub_date").alias("pub_year"))
    rows = single.join(years, "review_tombstone_id").join(reviews, "review_url")
    reason = F.when(F.size("release_years") >= 2, F.lit("multiple_years")).when(
        F.get(F.col("release_years"), 0) < F.col("pub_year") - 1, F.lit("old_release")
    )
    return rows.select("review_url", "title", "pub_year", "release_years", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def body_length_by_year(reviews: DataFrame) -> DataFrame:
    words = reviews.select(F.year("pub_date").alias("pub_year"), C.word_count("body").cast("bigint").alias("words"))
    return words.groupBy("pub_year").agg(
        F.count("*").alias("reviews"),
        F.avg("words").alias("avg_words"),
        F.max("words").alias("max_words"),
        F.sum("words").alias("total_words"),
    )


def genre_top_terms(reviews: DataFrame, genre_map: DataFrame, k: int = 20) -> DataFrame:
    """Per genre, the terms used by most reviews (ties by term), rank <= k.

    Terms are de-duplicated per review before the join, then counted per
    (genre, term) with partial aggregation; the ranking window sees one row per
    genre and term, a set bounded by the vocabulary rather than the corpus."""
    terms = reviews.select(
        "review_url",
        F.explode(F.array_distinct(F.transform(F.regexp_extract_all("body", F.lit(r"\p{L}{4,}"), 0), F.lower))).alias("term"),
    )
    counts = terms.join(genre_map.select("review_url", "genre").distinct(), "review_url").groupBy(
        "genre", "term"
    ).agg(F.count("*").alias("reviews"))
    w = Window.partitionBy("genre").orderBy(F.col("reviews").desc(), F.col("term"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "genre", "rank", "term", "reviews"
    )


def genre_author_rollup(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts and mean card score per (genre, author), per genre and overall.

    Each level de-duplicates its own (group, review) pairs before summing, so a
    review with two authors is counted once in its genre subtotal."""
    pairs = (
        tables["genre_review_map"].select("genre", "review_url").distinct()
        .join(tables["author_review_map"].select("review_url", "author"), "review_url")
    )
    scores = _card_scores(tables["tombstones"])

    def level(cols, lvl):
        grouped = pairs.select(*cols, "review_url").distinct().join(scores, "review_url", "left")
        out = grouped.groupBy(*cols).agg(
            F.count("*").alias("reviews"),
            (F.sum("score_sum") / F.nullif(F.sum("score_n"), F.lit(0))).alias("avg_score"),
        )
        for c in ("genre", "author"):
            if c not in cols:
                out = out.withColumn(c, F.lit(None).cast("string"))
        return out.select("genre", "author", F.lit(lvl).alias("level"), "reviews", "avg_score")

    return level(["genre", "author"], 2).unionByName(level(["genre"], 1)).unionByName(level([], 0))


def approx_distinct_artists_by_genre(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    pairs = tables["genre_review_map"].select("genre", "review_url").join(
        tables["artist_review_map"].select("review_url", "artist_id"), "review_url"
    )
    return pairs.groupBy("genre").agg(
        F.approx_count_distinct("artist_id", rsd).cast("double").alias("distinct_artists")
    )


def approx_score_quantiles_by_year(tables: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    rows = tables["tombstones"].select("review_url", "score").join(
        tables["reviews"].select("review_url", F.year("pub_date").alias("pub_year")), "review_url"
    )
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("pub_year").agg(q.alias("q")).select(
        "pub_year", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def label_year_trends(tables: dict[str, DataFrame]) -> DataFrame:
    """Per record label and publication year: cards, reviews, mean card score and
    best-new-music cards, to follow labels over time."""
    labels = tables["tombstone_label_map"].select("review_tombstone_id", "label").distinct()
    cards = tables["tombstones"].select("review_tombstone_id", "review_url", "score", "best_new_music")
    years = tables["reviews"].select("review_url", F.year("pub_date").alias("pub_year"))
    rows = labels.join(cards, "review_tombstone_id").join(years, "review_url")
    return rows.groupBy("label", "pub_year").agg(
        F.count("*").alias("cards"),
        F.count_distinct("review_url").alias("reviews"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.coalesce(F.col("best_new_music"), F.lit(False))).cast("bigint").alias("bnm_cards"),
    )


def author_genre_affinity(tables: dict[str, DataFrame]) -> DataFrame:
    """Per author and genre: the genre's share of the author's reviews against its share of all.

    Every author has a row for every genre.  The genres and their shares
    are few, so each author gets them as a literal list."""
    authors = tables["author_review_map"].select("review_url", "author").distinct()
    genres = tables["genre_review_map"].select("review_url", "genre").distinct()
    total = tables["reviews"].select(F.count_distinct("review_url")).first()[0]
    shares = [(r["genre"], r["count"] / total) for r in genres.groupBy("genre").count().collect()]
    kinds = F.from_json(F.lit(json.dumps([{"genre": g, "share": s} for g, s in shares])), "array<struct<genre:string,share:double>>")
    each = authors.groupBy("author").agg(F.count("*").alias("all_reviews")).select("author", "all_reviews", F.inline(kinds))
    covered = authors.join(genres, "review_url").groupBy("author", "genre").agg(F.count("*").alias("n"))
    reviews = F.coalesce("n", F.lit(0))
    return each.join(covered, ["author", "genre"], "left").select(
        "author",
        "genre",
        reviews.alias("reviews"),
        (reviews / F.col("all_reviews")).alias("author_share"),
        F.col("share").alias("overall_share"),
        (reviews / F.col("all_reviews") / F.col("share")).alias("affinity"),
    )


def artist_score_history(standard_flat: DataFrame, credits: DataFrame) -> DataFrame:
    """Each artist's standard reviews in order of publication, with the change in score.

    Reviews are ordered within an artist's days, and the days are then strung
    together, so no task holds all reviews of a popular artist."""
    rows = credits.select("review_url", "artist_id").distinct().join(
        standard_flat.select("review_url", "pub_date", "title", "score"), "review_url"
    ).withColumn("day", F.to_date("pub_date"))
    days = rows.groupBy("artist_id", "day").agg(
        F.count("*").alias("n"), F.max_by("score", F.struct("pub_date", "review_url")).alias("last_score")
    )
    by_day = Window.partitionBy("artist_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "artist_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.lag("last_score").over(by_day).alias("score_before"),
    )
    in_day = Window.partitionBy("artist_id", "day").orderBy("pub_date", "review_url")
    number = F.row_number().over(in_day)
    previous = F.when(number == 1, F.col("score_before")).otherwise(F.lag("score").over(in_day))
    return rows.join(days, ["artist_id", "day"]).select(
        "artist_id", (F.col("before") + number).cast("int").alias("release_no"), "review_url", "pub_date", "title",
        "score", previous.alias("previous_score"), (F.col("score") - previous).alias("change"),
    )
