"""URL filter: host and path rules, and gradient-boosted trees for the URLs that no rule decides.

The trees see lexical features only and learn from the URLs that rules do decide, so
they carry the rules' taste over to hosts and paths that nobody has listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

#: Verdict by "host/path": a rule fits its host and all subdomains if the path starts with its own.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: URLs that the trees are fitted on at most.
TRAINING_URLS = 20_000

FEATURES = ("f_length", "f_depth", "f_digits", "f_entropy", "f_parameters", "f_host_parts", "f_hyphens", "f_suffix_rows", "f_suffix_blocked")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for null and for texts without "://"."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    text = F.concat("host", "path")
    size = F.greatest(F.length(text), F.lit(1)).cast("double")

    def share(char: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, char))) / size

    entropy = F.aggregate(
        F.filter(F.array_distinct(F.split(text, "")), lambda c: c != ""),
        F.lit(0.0),
        lambda total, c: total - share(c) * F.log2(share(c)),
    )
    whole = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "f_length": F.length(whole).cast("double"),
        "f_depth": (F.length("path") - F.length(F.replace("path", F.lit("/")))).cast("double"),
        "f_digits": F.length(F.regexp_replace(text, "[^0-9]+", "")) / size,
        "f_entropy": entropy,
        "f_parameters": F.regexp_count(whole, F.lit(r"[?&][^=&#]+=")).cast("double"),
        "f_host_parts": F.size(F.split("host", r"\.")).cast("double"),
        "f_hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, most: int = TRAINING_URLS) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of `pages` (page_id, url).

    `score` is the trees' chance that the URL is to be blocked.  If the rules decide no
    URL, or all the same way, there is nothing to learn: the others get that one
    verdict, or "allow".
    """
    rules = RULES if rules is None else rules
    host, path = url_parts(F.col("url"))
    verdict = reduce(lambda rest, r: F.when(F.col("rule") == r, rules[r]).otherwise(rest), rules, F.lit(None).cast("string"))
    parted = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parted.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("by_rule", verdict)
    decided = ruled.where("rule IS NOT NULL").groupBy("by_rule").agg(F.approx_count_distinct("url").alias("urls"))
    totals = {r["by_rule"]: r["urls"] for r in decided.collect()}
    if len(totals) < 2:
        return ruled.select("page_id", "host", "path", "rule", F.lit(next(iter(totals), "allow")).alias("verdict"),
                            F.lit(None).cast("double").alias("score"))
    lexical = _lexical(ruled).withColumn("label", (F.col("by_rule") == "block").cast("double"))
    # Suffixes are counted over all decided URLs; one that none of these has gets the mean of the others.
    suffixes = lexical.where("label IS NOT NULL").groupBy("suffix").agg(
        F.log10(F.count("*") + 1.0).alias("f_suffix_rows"), F.avg("label").alias("f_suffix_blocked")
    ).checkpoint()
    means = suffixes.agg(F.avg("f_suffix_rows"), F.avg("f_suffix_blocked")).first()
    known = lexical.join(suffixes, "suffix", "left").fillna(dict(zip(("f_suffix_rows", "f_suffix_blocked"), means)))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    # Up to half of the sample for each verdict, so that neither is missing; repeated URLs count once.
    part = F.when(F.col("label") == 1, most / 2 / totals["block"]).otherwise(most / 2 / totals["allow"])
    training = rows.where(F.col("label").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < 1_000_000 * part)).dropDuplicates(["url"])
    # How often rules block says nothing about other URLs, so both verdicts weigh the same.
    weight = F.when(F.col("label") == 1, 1 / totals["block"]).otherwise(1 / totals["allow"]) * sum(totals.values())
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=1, weightCol="weight").fit(
        training.select("features", "label", weight.alias("weight")).checkpoint()
    )
    judged = trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the URL of every page is allowed."""
    return judge_urls(table(spark, base, "pages"))
