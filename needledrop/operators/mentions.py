"""Artists that a review names in its text without being credited on it.

A name can only occur in a body that holds every token and every pair of
neighbouring words of it, so each name waits under its rarest part and meets just
the bodies with that part.  The exact count then runs over those bodies that hold
the name at all, one pattern per name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C

_WORD = r"[\p{L}\p{Nd}]"
# A run of letters and digits, or any other single character.
_TOKEN = rf"{_WORD}+|[^\p{{L}}\p{{Nd}}]"
# Two whole words with one character between them; the lookahead lets pairs overlap.
_PAIR = rf"(?<!{_WORD})(?=({_WORD}+[^\p{{L}}\p{{Nd}}]{_WORD}+))"


def _parts(text: str) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    return F.array_distinct(F.concat(tokens, F.regexp_extract_all(text, F.lit(_PAIR), F.lit(1))))


def _occurrences(text: Column, name: Column) -> Column:
    """Positions where `name` stands between non-word characters; they may overlap."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_count(text, F.concat(F.lit(rf"(?<!{_WORD})(?="), quoted, F.lit(rf"(?!{_WORD}))")))


def _by_rarest_part(names: DataFrame) -> DataFrame:
    parts = names.select("name", F.explode(_parts("name")).alias("part"))
    common = parts.groupBy("part").agg(F.count("*").alias("sharing"))
    rank = F.struct("sharing", -F.length("part"), "part")
    return parts.join(common, "part").groupBy("name").agg(F.min_by("part", rank).alias("part"))


def artist_mentions(reviews: DataFrame, artists: DataFrame, credits: DataFrame) -> DataFrame:
    """(review_url, name, artist_ids, mentions) for every name in a body whose review credits no artist of that name.

    `reviews` has review_url and body, `artists` artist_id and name, `credits`
    review_url and artist_id.  Reviews without a body and empty names give no rows.
    """
    named = artists.select("artist_id", C.plain_characters("name").alias("name")).where(F.length("name") > 0)
    names = named.groupBy("name").agg(F.array_sort(F.collect_set("artist_id")).alias("artist_ids"))
    # Bodies have far more parts than their size suggests, so these are never gathered for a broadcast.
    waiting = (
        reviews.select("review_url", F.explode(_parts("body")).alias("part")).hint("merge")
        .join(_by_rarest_part(names), "part")
        .groupBy("review_url")
        .agg(F.collect_list("name").alias("names"))
    )
    held = F.filter("names", lambda n: F.contains(F.col("body"), n))
    counted = F.transform(held, lambda n: F.struct(n.alias("name"), _occurrences(F.col("body"), n).alias("mentions")))
    found = (
        waiting.join(reviews.select("review_url", "body"), "review_url")
        .select("review_url", F.inline(F.filter(counted, lambda c: c["mentions"] > 0)))
    )
    credited = credits.join(named, "artist_id").select("review_url", "name")
    return (
        found.join(credited, ["review_url", "name"], "left_anti")
        .join(names, "name")
        .select("review_url", "name", "artist_ids", F.col("mentions").cast("bigint").alias("mentions"))
    )
