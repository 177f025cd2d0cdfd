"""Normalisation of accepted review records into the eight warehouse tables.

Every table is a projection or explode of the per-review record, so the only
shuffle here is the ``artists`` de-duplication, which uses a partial (map-side)
``min`` over a struct: a popular artist credited on many reviews is reduced to
one candidate per map task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from .reviews import with_standard

TABLE_SCHEMAS = {
    "reviews": "review_url string, is_standard_review boolean, pub_date timestamp_ntz, body string",
    "artists": "artist_id string, name string, artist_url string",
    "tombstones": (
        "review_tombstone_id string, review_url string, picker_index int, title string, "
        "score double, best_new_music boolean, best_new_reissue boolean"
    ),
    "artist_review_map": "review_url string, artist_id string",
    "author_review_map": "review_url string, author string",
    "genre_review_map": "review_url string, genre string",
    "tombstone_label_map": "review_tombstone_id string, label string",
    "tombstone_release_year_map": "review_tombstone_id string, release_year int",
}
TABLE_KEYS = {
    "reviews": ["review_url"],
    "artists": ["artist_id"],
    "tombstones": ["review_tombstone_id"],
    "artist_review_map": ["review_url", "artist_id"],
    "author_review_map": ["review_url", "author"],
    "genre_review_map": ["review_url", "genre"],
    "tombstone_label_map": ["review_tombstone_id", "label"],
    "tombstone_release_year_map": ["review_tombstone_id", "release_year"],
}
TABLE_NAMES = list(TABLE_SCHEMAS)
# Tables keyed through a card id rather than the review URL.
CARD_TABLES = ("tombstone_label_map", "tombstone_release_year_map")


def part_of(url, parts: int):
    """The part of the warehouse that holds a review's rows."""
    return F.pmod(F.xxhash64(url), F.lit(parts)).cast("int")


def review_url_of(name: str):
    """The review URL of a row in table ``name``; a card id is that URL, '-' and an index."""
    return F.regexp_extract("review_tombstone_id", r"^(.*)-\d+$", 1) if name in CARD_TABLES else F.col("review_url")


def in_parts(tables: dict[str, DataFrame], parts: int) -> dict[str, DataFrame]:
    """Tables with the column ``part``, so that all rows of a review are stored side by side.

    Artists belong to many reviews and stay whole."""

    def split(name: str, df: DataFrame) -> DataFrame:
        if name == "artists":
            return df
        df = df.withColumn("part", part_of(review_url_of(name), parts))
        # Otherwise every task would write a file for every part.
        return df if parts == 1 else df.hint("rebalance", "part")

    return {name: split(name, df) for name, df in tables.items()}


def accepted(records: DataFrame) -> DataFrame:
    return records.where(F.col("accepted"))


def artist_rows(records: DataFrame) -> DataFrame:
    """One row per review and kept artist position with id and validity."""
    return records.select("url", F.posexplode("artists").alias("position", "a")).select(
        "url",
        F.col("position").cast("int").alias("position"),
        F.col("a.name").alias("name"),
        F.col("a.url").alias("artist_url"),
        C.artist_id(F.col("a.name"), F.col("a.url")).alias("artist_id"),
        C.valid_artist(F.col("a.name"), F.col("a.url")).alias("valid"),
    )


def card_rows(records: DataFrame) -> DataFrame:
    """One row per review and card, with the review's publication time."""
    return records.select("url", "pub_date", F.posexplode("tombstones").alias("picker_index", "t")).select(
        "url",
        "pub_date",
        F.col("picker_index").cast("int").alias("picker_index"),
        C.tombstone_id(F.col("url"), F.col("picker_index")).alias("review_tombstone_id"),
        "t",
    )


def reviews_table(records: DataFrame) -> DataFrame:
    return with_standard(accepted(records)).select(
        F.col("url").alias("review_url"), "is_standard_review", "pub_date", "body"
    )


def artists_table(records: DataFrame) -> DataFrame:
    return first_artists(artist_rows(accepted(records)))


def first_artists(credits: DataFrame) -> DataFrame:
    """One row per artist id; the candidate with the lowest (url, position) wins."""
    first = F.min(F.struct("url", "position", "name", "artist_url")).alias("first")
    return (
        credits
        .groupBy("artist_id")
        .agg(first)
        .select("artist_id", F.col("first.name").alias("name"), F.col("first.artist_url").alias("artist_url"))
    )


def artist_id_collisions(records: DataFrame) -> DataFrame:
    """Artist ids carried by more than one (name, link) pair across accepted reviews."""
    rows = artist_rows(accepted(records))
    return (
        rows.groupBy("artist_id")
        .agg(F.count_distinct(F.struct("name", "artist_url")).alias("variants"), F.count("*").alias("credits"))
        .where(F.col("variants") > 1)
    )


def tombstones_table(records: DataFrame) -> DataFrame:
    return card_rows(accepted(records)).select(
        "review_tombstone_id",
        F.col("url").alias("review_url"),
        "picker_index",
        F.col("t.title").alias("title"),
        F.col("t.score").alias("score"),
        C.mask_before(F.col("t.best_new_music"), F.col("pub_date"), C.BNM_SINCE).alias("best_new_music"),
        C.mask_before(F.col("t.best_new_reissue"), F.col("pub_date"), C.BNR_SINCE).alias("best_new_reissue"),
    )


def artist_review_map(records: DataFrame) -> DataFrame:
    return artist_rows(accepted(records)).select(F.col("url").alias("review_url"), "artist_id")


def genre_review_map(records: DataFrame) -> DataFrame:
    return accepted(records).select(F.col("url").alias("review_url"), F.explode("genres").alias("genre"))


def author_review_map(records: DataFrame) -> DataFrame:
    return accepted(records).select(F.col("url").alias("review_url"), F.explode("authors").alias("author"))


def tombstone_label_map(records: DataFrame) -> DataFrame:
    return card_rows(accepted(records)).select("review_tombstone_id", F.explode("t.labels").alias("label"))


def tombstone_release_year_map(records: DataFrame) -> DataFrame:
    return card_rows(accepted(records)).select(
        "review_tombstone_id", F.explode("t.release_years").alias("release_year")
    )


BUILDERS = {
    "reviews": reviews_table,
    "artists": artists_table,
    "tombstones": tombstones_table,
    "artist_review_map": artist_review_map,
    "author_review_map": author_review_map,
    "genre_review_map": genre_review_map,
    "tombstone_label_map": tombstone_label_map,
    "tombstone_release_year_map": tombstone_release_year_map,
}


def build_tables(records: DataFrame) -> dict[str, DataFrame]:
    """The eight tables, cast to their declared schemas."""
    return {name: conform(fn(records), name) for name, fn in BUILDERS.items()}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and order columns to the declared schema of table ``name``."""
    fields = [f.strip().split(" ", 1) for f in TABLE_SCHEMAS[name].split(",")]
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])
