"""Near-duplicate review bodies: an exact join of word 5-gram sets by their rarest shingles.

Two sets that share a given part of their shingles also share one among the first few
of each, in any order that both follow.  Shingles are ordered by how many bodies hold
them, so these first ones are rare and few bodies meet.  Shingles of a single body come first
and can never match; they are counted, not moved.  Bodies with identical shingle sets are
collapsed before, and every pair that meets is verified with the Jaccard index, so no
pair at or above the threshold is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.staging import stage

SHINGLE_WORDS = 5


def shingle_sets(reviews: DataFrame, url: str = "review_url", body: str = "body") -> DataFrame:
    """(url, shingles): distinct hashed 5-word shingles of bodies with >= 5 words."""
    words = F.regexp_extract_all(F.lower(F.col(body)), F.lit(r"(?U)[^\s\x{1C}-\x{1F}]+"), 0)
    rows = reviews.select(F.col(url).alias("url"), words.alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    shingles = F.transform(
        F.sequence(F.lit(1), F.size("words") - SHINGLE_WORDS + 1),
        lambda i: F.xxhash64(F.array_join(F.slice("words", i, SHINGLE_WORDS), " ")),
    )
    return rows.select("url", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b, similarity) with a < b for all pairs of ``sets`` (set_id, shingles) with a Jaccard index >= threshold."""
    # Sizes are compared with a little slack, so that rounding never drops a pair.
    slack = 1e-9
    exploded = sets.select("set_id", F.size("shingles").alias("size"), F.explode("shingles").alias("h"))
    shared = exploded.groupBy("h").agg(F.count("*").alias("holders")).where("holders > 1")
    common = exploded.join(shared, "h").groupBy("set_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("holders", "h"))).alias("found")
    )
    # `rest` counts the shingles from this one on; a match in the first ones leaves at least threshold * size.
    firsts = common.select("set_id", "size", F.size("found").alias("n"), F.posexplode("found").alias("i", "s")).select(
        "set_id", "size", F.col("s.h").alias("h"), (F.col("n") - F.col("i")).alias("rest")
    ).where(F.col("rest") >= threshold * F.col("size") - slack)
    left, right = firsts.alias("l"), firsts.alias("r")
    needed = (F.col("l.size") + F.col("r.size")) * (threshold / (1 + threshold)) - slack
    candidates = (
        left.join(right, (F.col("l.h") == F.col("r.h")) & (F.col("l.set_id") < F.col("r.set_id")))
        .where(F.least("l.rest", "r.rest") >= needed)
        .select(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b"))
        .distinct()
    )
    sa = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    sb = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        candidates.join(sa, "a").join(sb, "b")
        .select("a", "b", (both / (F.size("sa") + F.size("sb") - both)).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def near_duplicates(reviews: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs (url_a < url_b) of bodies whose shingle Jaccard index >= threshold."""
    set_key = F.sha2(F.array_join(F.transform("shingles", lambda h: h.cast("string")), ","), 256)
    sets = stage(shingle_sets(reviews).withColumn("set_id", set_key))
    # One entry per distinct shingle set (a verified duplicate group).
    uniq = stage(sets.groupBy("set_id").agg(F.first("shingles").alias("shingles")))
    scored = similar_sets(uniq, threshold)
    # Expand set pairs to review pairs, and add pairs of reviews sharing one set.
    members = sets.select("set_id", "url")
    across = (
        scored.join(members.withColumnRenamed("set_id", "a").withColumnRenamed("url", "ua"), "a")
        .join(members.withColumnRenamed("set_id", "b").withColumnRenamed("url", "ub"), "b")
        .select(F.least("ua", "ub").alias("url_a"), F.greatest("ua", "ub").alias("url_b"), "similarity")
    )
    within = (
        members.alias("x")
        .join(members.alias("y"), "set_id")
        .where(F.col("x.url") < F.col("y.url"))
        .select(F.col("x.url").alias("url_a"), F.col("y.url").alias("url_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within)
