"""Learned suggestions with Spark ML: missing genres and unmarked reissues.

Both models train and score as distributed Spark ML pipelines over features
built with native expressions; nothing is collected to the driver except the
fitted coefficients.  The genre model hashes terms into 2**14 features: its
training aggregates are dense (labels x features), so the feature space is
kept small enough for modest executor and driver heaps.
"""

from __future__ import annotations

import functools

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..plans.staging import stage

TERM_PATTERN = r"\p{L}{3,}"
FOLDS = 3


def _tokens(col: str = "body"):
    return RegexTokenizer(inputCol=col, outputCol="tokens", pattern=TERM_PATTERN, gaps=False, toLowercase=True)


def genre_model(labelled: DataFrame, num_features: int = 1 << 14, smoothing: float = 1.0):
    """Multinomial naive Bayes over body term counts; one training row per
    (review, genre), so a review with two genres teaches both.  Returns the
    label indexer and the fitted text model."""
    indexer = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="skip").fit(labelled)
    pipeline = Pipeline(
        stages=[
            _tokens(),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return indexer, pipeline.fit(indexer.transform(labelled))


def suggest_genres(reviews: DataFrame, genre_map: DataFrame, top: int = 3) -> DataFrame:
    """For reviews without genres: the ``top`` most probable genres."""
    with_genre = genre_map.select("review_url").distinct()
    labelled = reviews.join(genre_map, "review_url").select("review_url", "body", "genre")
    unlabelled = reviews.join(with_genre, "review_url", "left_anti").select("review_url", "body")
    indexer, model = genre_model(labelled)
    return rank_genres(model.transform(unlabelled), indexer.labels, top)


def rank_genres(scored: DataFrame, genres: list[str], top: int) -> DataFrame:
    probs = scored.select("review_url", vector_to_array("probability").alias("p"))
    ranked = probs.select(
        "review_url",
        F.posexplode(
            F.slice(F.array_sort(F.transform("p", lambda v, i: F.struct((-v).alias("neg"), i.alias("i")))), 1, top)
        ).alias("pos", "s"),
    )
    names = F.array(*[F.lit(g) for g in genres])
    return ranked.select(
        "review_url",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.element_at(names, F.col("s.i") + 1).alias("genre"),
        (-F.col("s.neg")).alias("probability"),
    )


def reissue_features(records: DataFrame) -> DataFrame:
    """Single-release accepted reviews with numeric and text features; label is
    the page's own reissue badge (read before any date masking)."""
    card = F.get(F.col("tombstones"), 0)
    years = card["release_years"]
    single = records.where(F.col("accepted") & (F.size("tombstones") == 1))
    pub_year = F.year("pub_date")
    return single.select(
        F.col("url").alias("review_url"),
        card["title"].alias("title"),
        "pub_date",
        pub_year.alias("pub_year"),
        F.coalesce(F.size(years), F.lit(0)).cast("double").alias("n_years"),
        F.coalesce(pub_year - F.array_min(years), F.lit(0)).cast("double").alias("lag"),
        F.coalesce(F.array_max(years) - F.array_min(years), F.lit(0)).cast("double").alias("span"),
        C.word_count("body").cast("double").alias("words"),
        "body",
        F.coalesce(card["best_new_reissue"], F.lit(False)).cast("double").alias("label"),
    )


def reissue_inputs(features: DataFrame, num_features: int = 1 << 18) -> tuple[PipelineModel, DataFrame]:
    """The fitted steps that turn reviews into vectors, and ``features`` as (label, features).

    The assembler names each of the vector's values in the column's metadata, which every
    task of every training step would carry along.  So the vectors are stored under a column
    that only states their size."""
    numbers = ["n_years", "lag", "span", "words"]
    steps = Pipeline(
        stages=[
            _tokens(),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="tfidf"),
            VectorAssembler(inputCols=[*numbers, "tfidf"], outputCol="features"),
        ]
    ).fit(features)
    size = {"ml_attr": {"num_attrs": len(numbers) + num_features}}
    return steps, stage(steps.transform(features).select("label", F.col("features").alias("features", metadata=size)))


def reissue_model(features: DataFrame, num_features: int = 1 << 18) -> PipelineModel:
    steps, inputs = reissue_inputs(features, num_features)
    return PipelineModel([steps, LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0).fit(inputs)])


def score_unmarked_reissues(records: DataFrame) -> DataFrame:
    """Probability that a single-release review without a reissue badge covers a reissue.

    Each review is scored by a model that has not seen it.  Reviews from before the badge
    existed are scored too, but are no examples of releases that did not earn it."""
    features = stage(reissue_features(records).withColumn("fold", F.pmod(F.xxhash64("review_url"), F.lit(FOLDS))))
    telling = features.where((F.col("label") == 1.0) | (F.col("pub_date") >= F.lit(C.BNR_SINCE).cast("timestamp_ntz")))
    unmarked = features.where(F.col("label") == 0.0)
    scored = functools.reduce(DataFrame.unionByName, [
        reissue_model(telling.where(F.col("fold") != fold)).transform(unmarked.where(F.col("fold") == fold))
        for fold in range(FOLDS)
    ])
    return scored.select(
        "review_url",
        "title",
        "pub_year",
        F.col("n_years").cast("int").alias("release_years"),
        F.col("lag").cast("int").alias("years_since_release"),
        vector_to_array("probability")[1].alias("reissue_score"),
    )
