"""Quality rules: plain limits on word statistics, then robust multivariate outliers.

The statistics of a text are transformed to a short vector.  For every language
and source the minimum-covariance-determinant estimate describes the densest
`CORE` share of the vectors: starting from medians and from plain moments, each
step keeps the rows closest to the present centre and measures them again, which
can only shrink the determinant; the start with the smaller one wins.  A text is
rejected if its Mahalanobis distance from that estimate is beyond `CUTOFF`.

Everything is Spark expressions and partial aggregates over narrow rows: the
busiest source is no heavier for one task than any other.  Cells with too few
rows use the estimate of their language, or else that of all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import saved, table

MIN_WORDS = 50
MAX_REPEATED = 0.5
CORE = 0.75
STEPS = 4
MIN_CELL = 200
#: Squared distance; for four normal values about one in 100 million lies beyond it.
CUTOFF = 43.0
#: Added to the number of lines, and ten times to that of words, under the repeated shares: one repeated line of five says little.
#: A square root of hits / (tries + n) then has a sampling error of at most 1 / (4 sqrt(n)) for texts of every size;
#: words repeat about ten at a time, hence the factor.
UNITS, UNIT_WORDS = 9, 10
#: Smallest standard deviation of each value: its sampling error in the shortest texts that pass the limits.
#: Fifty words vary by about half of their mean length, 0.55 / sqrt(50), and have at least 150 characters, 1 / (2 sqrt(150)).
FLOORS = {"v_length": 0.08, "v_symbols": 0.04, "v_lines": 1 / 12, "v_repeats": 1 / 12}
VALUES = tuple(FLOORS)
#: A covariance of the closest three quarters is too small by this factor if four values are normal.
CORRECTION = 1.6

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, whatever the optimizer does with projections."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window which occurs twice or more.

    The windows are sorted with their positions, so equal ones are neighbours.
    """
    windows = F.when(
        F.size(words) >= 3,
        _let(
            words,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.size(w) - 2),
                lambda i: F.struct(
                    F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)).alias("h"), i.alias("at")
                ),
            ),
        ),
    )

    def same(s, i, step):
        return F.coalesce(F.get(s, i + step)["h"] == F.get(s, i)["h"], F.lit(False))

    places = _let(
        F.sort_array(windows),
        lambda s: F.sort_array(
            F.transform(F.filter(s, lambda x, i: (same(s, i, 1)) | ((i > 0) & same(s, i, -1))), lambda x: x["at"])
        ),
    )
    covered = _let(
        places,
        lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
            F.lit(0),
            lambda total, x: total + x,
        ),
    )
    return F.coalesce(covered, F.lit(0)).cast("bigint")


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over the whole text; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.regexp_replace(line, _SPACE, "")) > 0)
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.regexp_replace(whole, _SPACE, "")).cast("bigint"),
        "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).cast("bigint"),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": repeated_words(words),
    }


def _vector() -> dict[str, Column]:
    def share(part: str, whole: str, more: int = 0) -> Column:
        return F.sqrt(F.col(part) / F.greatest(F.col(whole) + more, F.lit(1)))

    return {
        "v_length": F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        "v_symbols": share("n_symbols", "word_chars"),
        "v_lines": share("n_dup_lines", "n_lines", UNITS),
        "v_repeats": share("n_repeat_words", "n_words", UNITS * UNIT_WORDS),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution in the Cholesky factor l_ij."""
    solved: list[Column] = []
    for i, value in enumerate(VALUES):
        rest = reduce(lambda left, j: left - F.col(f"l_{i}{j}") * solved[j], range(i), F.col(value) - F.col(f"m_{i}"))
        solved.append(rest / F.col(f"l_{i}{i}"))
    return reduce(lambda a, b: a + b, [z * z for z in solved])


def _factor(moments: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of the covariance c_ij, with the floors on its diagonal, and the log determinant."""
    for i, value in enumerate(VALUES):
        for j in range(i + 1):
            left = F.col(f"c_{i}{j}")
            if i == j:
                left = left + FLOORS[value] ** 2
            for k in range(j):
                left = left - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
            entry = F.sqrt(F.greatest(left, F.lit(1e-12))) if i == j else left / F.col(f"l_{j}{j}")
            moments = moments.withColumn(f"l_{i}{j}", entry)
    log_det = reduce(lambda a, b: a + b, [F.log(f"l_{i}{i}") for i in range(len(VALUES))])
    kept = [c for c in moments.columns if not c.startswith("c_")]
    return moments.select(*kept, log_det.alias("log_det"))


def _moments(rows: DataFrame, scale: float) -> DataFrame:
    parts = [F.count("*").alias("n")]
    for i, a in enumerate(VALUES):
        parts.append(F.avg(a).alias(f"m_{i}"))
        parts += [(F.covar_pop(a, b) * scale).alias(f"c_{i}{j}") for j, b in enumerate(VALUES[: i + 1])]
    return rows.groupBy("cell", "start").agg(*parts)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """One row per cell: centre m_i, Cholesky factor l_ij and number of rows.

    `rows` has `cell` and the values.  The distance that bounds the closest share is
    an approximate quantile, as exact ones would gather a whole cell in one task.
    """
    medians = rows.groupBy("cell").agg(
        *[F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(v) for v in VALUES]
    )
    plain = []
    for i, v in enumerate(VALUES):
        plain.append(F.col(v)[1].alias(f"m_{i}"))
        plain += [(F.lit(0.0) if j < i else ((F.col(v)[2] - F.col(v)[0]) / 1.349) ** 2).alias(f"c_{i}{j}") for j in range(i + 1)]
    first = _factor(medians.select("cell", F.lit(0).alias("start"), F.lit(0).cast("bigint").alias("n"), *plain))
    second = _factor(_moments(rows.withColumn("start", F.lit(1)), 1.0))
    fits = first.unionByName(second).checkpoint()
    for _ in range(STEPS):
        measured = rows.join(fits, "cell").select("cell", "start", *VALUES, _distance().alias("distance"))
        bounds = measured.groupBy("cell", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("bound"))
        core = measured.join(bounds, ["cell", "start"]).where("distance <= bound")
        fits = _factor(_moments(core, CORRECTION)).checkpoint()
    sizes = rows.groupBy("cell").agg(F.count("*").alias("cell_rows"))
    best = fits.groupBy("cell").agg(F.min_by(F.struct(*[c for c in fits.columns if c != "cell"]), "log_det").alias("fit"))
    return best.join(sizes, "cell").select("cell", "cell_rows", "fit.*")


def judge_quality(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns `carry` of `docs`, the statistics, base_failed and kept, for every row.

    `docs` needs text, lang and source; a null language or source is a value of
    its own.  Columns of `carry` named like a result come out as the result.
    An empty table gives an empty table.
    """
    counts = text_statistics(F.col("text"))
    carry = [c for c in carry if c not in (*counts, "base_failed", "kept")]
    # Carried columns travel in one struct, so their names can't clash with those used here.
    inner = docs.select(F.struct(*carry).alias("row"), F.to_json(F.struct("lang")).alias("cell_lang"),
                        F.to_json(F.struct("lang", "source")).alias("cell_both"),
                        *[c.alias(n) for n, c in counts.items()])
    measured = saved(inner, "text-statistics").withColumns(_vector()).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
    )
    fit_rows = measured.where("NOT base_failed").select(
        F.explode(F.array(F.lit("all"), "cell_lang", "cell_both")).alias("cell"), *VALUES
    )
    fits = robust_estimates(fit_rows).where((F.col("cell_rows") >= MIN_CELL) | (F.col("cell") == "all")).checkpoint()
    fit = F.struct(*[c for c in fits.columns if c != "cell"])
    cells = measured.select("cell_lang", "cell_both").distinct()
    for name, key in (("fit_both", F.col("cell_both")), ("fit_lang", F.col("cell_lang")), ("fit_all", F.lit("all"))):
        one = fits.select(F.col("cell").alias(f"{name}_cell"), fit.alias(name))
        cells = cells.join(one, key == F.col(f"{name}_cell"), "left").drop(f"{name}_cell")
    chosen = cells.select("cell_both", F.coalesce("fit_both", "fit_lang", "fit_all").alias("fit"))
    # Cells in which every row fails the limits have no estimate and need none.
    rated = measured.join(chosen, "cell_both", "left").select(*measured.columns, "fit.*")
    return rated.select(
        "row.*", *counts, "base_failed",
        (~F.col("base_failed") & (F.coalesce(_distance(), F.lit(0.0)) <= CUTOFF)).alias("kept"),
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """`docs` without the rows that fail a limit or are outliers."""
    return judge_quality(docs.withColumn("_all", F.struct(*docs.columns)), ["_all"]).where("kept").select("_all.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict for every document."""
    judged = judge_quality(table(spark, base, "documents"), ["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
