"""Flat analytic views over the warehouse tables.

Each one-to-many child is aggregated to one row per review before it is joined,
so the joins never fan out; all aggregates are grouped by ``review_url`` and
therefore share one hash partitioning, which lets the planner join them without
further exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from .reviews import with_standard


def _sorted_values(value, *order):
    """Collect ``value`` per group, sorted by ``order`` then the value (code point)."""
    if not order:
        return F.array_sort(F.collect_list(value))
    collected = F.array_sort(F.collect_list(F.struct(*order, F.col(value).alias("_v"))))
    return F.filter(F.transform(collected, lambda s: s["_v"]), lambda v: v.isNotNull())


def reviews_flat(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per review with at least one tombstone; lists joined with ', '."""
    reviews = tables["reviews"]
    tomb = tables["tombstones"]

    artist_group = (
        tables["artist_review_map"]
        .join(tables["artists"].select("artist_id", "name"), "artist_id", "inner")
        .groupBy("review_url")
        .agg(C.joined(_sorted_values("name")).alias("artists"), F.count("*").alias("artist_count"))
    )
    author_group = tables["author_review_map"].groupBy("review_url").agg(
        C.joined(_sorted_values("author")).alias("authors")
    )
    genre_group = tables["genre_review_map"].groupBy("review_url").agg(
        C.joined(_sorted_values("genre")).alias("genres")
    )
    label_group = (
        tomb.select("review_tombstone_id", "review_url", "picker_index")
        .join(tables["tombstone_label_map"], "review_tombstone_id", "inner")
        .groupBy("review_url")
        .agg(C.joined(_sorted_values("label", "picker_index")).alias("labels"))
    )
    year_group = (
        tomb.select("review_tombstone_id", "review_url", "picker_index")
        .join(tables["tombstone_release_year_map"], "review_tombstone_id", "inner")
        .groupBy("review_url")
        .agg(
            C.joined(F.transform(_sorted_values("release_year", "picker_index"), lambda y: y.cast("string"))).alias(
                "release_year"
            )
        )
    )

    def per_card(value):
        return C.joined(_sorted_values(value, "picker_index"))

    tomb_group = (
        tomb.select(
            "review_url",
            "picker_index",
            "title",
            C.score_text("score").alias("score_s"),
            F.col("best_new_music").cast("int").cast("string").alias("bnm_s"),
            F.col("best_new_reissue").cast("int").cast("string").alias("bnr_s"),
        )
        .groupBy("review_url")
        .agg(
            per_card("title").alias("title"),
            per_card("score_s").alias("score"),
            per_card("bnm_s").alias("best_new_music"),
            per_card("bnr_s").alias("best_new_reissue"),
        )
    )
    flat = (
        reviews.join(tomb_group, "review_url", "inner")
        .join(artist_group, "review_url", "left")
        .join(author_group, "review_url", "left")
        .join(genre_group, "review_url", "left")
        .join(label_group, "review_url", "left")
        .join(year_group, "review_url", "left")
    )
    return flat.select(
        "review_url",
        "is_standard_review",
        F.col("artist_count").cast("bigint").alias("artist_count"),
        "artists",
        "title",
        "score",
        "best_new_music",
        "best_new_reissue",
        "authors",
        "genres",
        "labels",
        "pub_date",
        "release_year",
        "body",
    )


def standard_reviews_flat(flat: DataFrame) -> DataFrame:
    """Standard reviews only, with score, best-new-music flag and year as scalars.

    A standard review has exactly one card, so its strings hold one value each.
    ``try_cast`` is used because the planner may evaluate the casts below the
    filter (on inferred join-key predicates), where multi-card strings exist."""
    return flat.where(F.col("is_standard_review")).select(
        "review_url",
        "artist_count",
        "artists",
        "title",
        F.col("score").try_cast("double").alias("score"),
        F.when(F.col("best_new_music") == "1", F.lit(True))
        .when(F.col("best_new_music") == "0", F.lit(False))
        .alias("best_new_music"),
        "authors",
        "genres",
        "labels",
        "pub_date",
        F.col("release_year").try_cast("int").alias("release_year"),
        "body",
    )


def reviews_flat_from_records(records: DataFrame, artists: DataFrame) -> DataFrame:
    """``reviews_flat`` computed from accepted review records.

    Each record already holds its cards, labels, years, authors and genres as
    arrays, so those strings are built row by row with no shuffle; only the
    artist names (first-seen name per id, from the ``artists`` table) need one
    join and one per-review aggregation.  Gives the same rows as
    ``reviews_flat`` over tables built from the same records."""
    rec = with_standard(records.where(F.col("accepted") & (F.size("tombstones") > 0)))
    tomb = F.col("tombstones")
    pub = F.col("pub_date")

    def flag_text(field, since):
        return F.filter(
            F.transform(tomb, lambda t: C.mask_before(t[field], pub, since).cast("int").cast("string")),
            lambda v: v.isNotNull(),
        )

    labels = F.flatten(F.transform(tomb, lambda t: F.array_sort(F.coalesce(t["labels"], F.array().cast("array<string>")))))
    years = F.flatten(
        F.transform(tomb, lambda t: F.array_sort(F.coalesce(t["release_years"], F.array().cast("array<int>"))))
    )
    flat = rec.select(
        F.col("url").alias("review_url"),
        "is_standard_review",
        C.joined(F.filter(F.transform(tomb, lambda t: t["title"]), lambda v: v.isNotNull())).alias("title"),
        C.joined(F.filter(F.transform(tomb, lambda t: C.score_text(t["score"])), lambda v: v.isNotNull())).alias("score"),
        C.joined(flag_text("best_new_music", C.BNM_SINCE)).alias("best_new_music"),
        C.joined(flag_text("best_new_reissue", C.BNR_SINCE)).alias("best_new_reissue"),
        C.joined(F.array_sort("authors")).alias("authors"),
        C.joined(F.array_sort("genres")).alias("genres"),
        C.joined(labels).alias("labels"),
        "pub_date",
        C.joined(F.transform(years, lambda y: y.cast("string"))).alias("release_year"),
        "body",
    )
    credits = rec.select(
        F.col("url").alias("review_url"),
        F.explode(F.transform("artists", lambda a: C.artist_id(a["name"], a["url"]))).alias("artist_id"),
    )
    artist_group = (
        credits.join(artists.select("artist_id", "name"), "artist_id", "inner")
        .groupBy("review_url")
        .agg(C.joined(_sorted_values("name")).alias("artists"), F.count("*").alias("artist_count"))
    )
    return flat.join(artist_group, "review_url", "left").select(
        "review_url",
        "is_standard_review",
        F.col("artist_count").cast("bigint").alias("artist_count"),
        "artists",
        "title",
        "score",
        "best_new_music",
        "best_new_reissue",
        "authors",
        "genres",
        "labels",
        "pub_date",
        "release_year",
        "body",
    )
