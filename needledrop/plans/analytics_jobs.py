"""Analytic jobs over the warehouse built from the archive under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics as A
from ..operators import critics, mentions
from .warehouse import ReviewWarehouse


def _wh(spark: SparkSession, base: str) -> ReviewWarehouse:
    return ReviewWarehouse.from_archive(spark, base)


def genre_year_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean score and best-new-music share of standard reviews per genre and year."""
    wh = _wh(spark, base)
    return A.genre_year_scores(wh.standard_reviews_flat, wh.table("genre_review_map"))


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    return A.author_activity(_wh(spark, base).tables)


def label_scores(spark: SparkSession, base: str) -> DataFrame:
    return A.label_scores(_wh(spark, base).tables)


def artist_review_scores(spark: SparkSession, base: str) -> DataFrame:
    return A.artist_review_scores(_wh(spark, base).tables)


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    return A.score_histogram(_wh(spark, base).table("tombstones"))


def best_new_music_by_year(spark: SparkSession, base: str) -> DataFrame:
    return A.best_new_music_by_year(_wh(spark, base).tables)


def release_lag_distribution(spark: SparkSession, base: str) -> DataFrame:
    return A.release_lag_distribution(_wh(spark, base).tables)


def top_reviews_per_year(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return A.top_reviews_per_year(_wh(spark, base).standard_reviews_flat, k)


def multi_release_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.multi_release_summary(_wh(spark, base).table("tombstones"))


def reissue_candidates(spark: SparkSession, base: str) -> DataFrame:
    return A.reissue_candidates(_wh(spark, base).tables)


def body_length_by_year(spark: SparkSession, base: str) -> DataFrame:
    return A.body_length_by_year(_wh(spark, base).table("reviews"))


def genre_top_terms(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    wh = _wh(spark, base)
    return A.genre_top_terms(wh.table("reviews"), wh.table("genre_review_map"), k)


def genre_author_rollup(spark: SparkSession, base: str) -> DataFrame:
    return A.genre_author_rollup(_wh(spark, base).tables)


def approx_distinct_artists_by_genre(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_distinct_artists_by_genre(_wh(spark, base).tables)


def approx_score_quantiles_by_year(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_score_quantiles_by_year(_wh(spark, base).tables)


def label_year_trends(spark: SparkSession, base: str) -> DataFrame:
    return A.label_year_trends(_wh(spark, base).tables)


def author_genre_affinity(spark: SparkSession, base: str) -> DataFrame:
    return A.author_genre_affinity(_wh(spark, base).tables)


def artist_score_history(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.artist_score_history(wh.standard_reviews_flat, wh.table("artist_review_map"))


def author_adjusted_scores(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return critics.author_adjusted_scores(
        wh.standard_reviews_flat, wh.table("author_review_map"), wh.table("artist_review_map")
    )


def artist_mentions(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return mentions.artist_mentions(wh.table("reviews"), wh.table("artists"), wh.table("artist_review_map"))
