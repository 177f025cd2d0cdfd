"""How generous an author is once the artists they review are allowed for.

A score is taken as the overall mean plus an effect of the author plus an effect of
the artist, with the squares of all effects held small.  Artist effects follow
from author effects, which leaves one linear system over authors.  Conjugate
gradients solve it; each step is two grouped sums over (author, artist) totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def author_effects(observations: DataFrame, tolerance: float = 1e-5) -> tuple[float, DataFrame]:
    """The mean score and (author, effect) from rows of (author, artist_id, score).

    No effect is further than `tolerance` from the exact one: the system's smallest
    eigenvalue is at least 1, so the remaining residual bounds the error.
    """
    totals = observations.groupBy("author", "artist_id").agg(F.count("*").alias("n"), F.sum("score").alias("total")).checkpoint()
    mean = totals.agg(F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).first()[0] or 0.0
    excess = F.col("total") - F.lit(mean) * F.col("n")
    artists = totals.groupBy("artist_id").agg(
        (F.sum("n") + 1).alias("weight"), F.sum(excess).alias("artist_excess")
    )
    cells = totals.join(artists, "artist_id").select(
        "author", "artist_id", "n", (F.col("n") / F.col("weight")).alias("share"),
        (excess - F.col("n") * F.col("artist_excess") / F.col("weight")).alias("own_excess"),
    ).checkpoint()
    state = cells.groupBy("author").agg(
        (F.sum("n") + 1).cast("double").alias("weight"), F.sum("own_excess").alias("residual")
    ).select("author", "weight", F.lit(0.0).alias("effect"), "residual", (F.col("residual") / F.col("weight")).alias("direction"))
    norms = (F.sum(F.col("residual") ** 2), F.sum(F.col("residual") ** 2 / F.col("weight")))
    state = state.checkpoint()
    squared, scaled = state.agg(*norms).first()
    while squared and squared > tolerance**2:
        by_artist = cells.join(state, "author").groupBy("artist_id").agg(F.sum(F.col("share") * F.col("direction")).alias("pull"))
        by_author = cells.join(by_artist, "artist_id").groupBy("author").agg(F.sum(F.col("n") * F.col("pull")).alias("shared"))
        image = F.col("weight") * F.col("direction") - F.col("shared")
        moved = state.join(by_author, "author").withColumn("image", image).checkpoint()
        step = scaled / moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = moved.select(
            "author", "weight", "direction", (F.col("effect") + step * F.col("direction")).alias("effect"),
            (F.col("residual") - step * F.col("image")).alias("residual"),
        )
        before = scaled
        squared, scaled = moved.agg(*norms).first()
        state = moved.withColumn(
            "direction", F.col("residual") / F.col("weight") + F.lit(scaled / before) * F.col("direction")
        )
    return mean, state.select("author", "effect")


def author_adjusted_scores(standard: DataFrame, authors: DataFrame, credits: DataFrame) -> DataFrame:
    """Per author: standard reviews, their mean score, and the score expected of them for an average artist."""
    written = standard.select("review_url", "score").join(authors.select("review_url", "author").distinct(), "review_url")
    observations = written.join(credits.select("review_url", "artist_id").distinct(), "review_url")
    mean, effects = author_effects(observations)
    own = written.groupBy("author").agg(F.count("*").alias("reviews"), F.avg("score").alias("avg_score"))
    return own.join(effects, "author").select(
        "author", "reviews", "avg_score", (F.lit(mean) + F.col("effect")).alias("adjusted_score")
    )
