"""From fetched review pages to one typed, validated record per review URL.

``records_from_snapshots`` parses every fetch once (the only Python step), keeps
the fetch that counts for each URL and finishes its fields with native
expressions: trimming, typing, de-duplication, body overrides, the Sunday and
standard flags and the validation codes.  All warehouse tables and extract
views are projections of this record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from .pages import latest_ready, parse_review_fetches, parse_review_pages, review_ready

SUNDAY_PREAMBLE = "Every Sunday, we revisit a landmark album from the past"

ERROR_CODES = (
    "bad_artist",
    "bad_date",
    "bad_number",
    "bad_title",
    "early_date",
    "empty_body",
    "missing_element",
    "no_artists",
    "no_authors",
    "no_tombstones",
    "score_range",
)
# Codes after which the record cannot be built at all.
PARSE_ERROR_CODES = ("bad_date", "bad_number", "missing_element")

RECORD_COLUMNS = [
    "url",
    "review_scrape_ts",
    "artists",
    "genres",
    "authors",
    "pub_text",
    "pub_date",
    "abstract",
    "is_sunday_review",
    "extracted_body",
    "paragraphs",
    "body",
    "overridden",
    "multi",
    "tombstones",
    "errors",
    "accepted",
]


def with_ready(snapshots: DataFrame) -> DataFrame:
    """Add ``ready``: the fetch holds #site-content with a .review-body inside."""
    return snapshots.withColumn("ready", review_ready(F.col("html")))


def spread_for_python(fetches: DataFrame) -> DataFrame:
    """Deal fetches evenly over the shuffle partitions before pages are parsed.

    Parsing costs far more than moving a page, and the time in the key spreads the
    most-fetched URL as well."""
    parts = int(fetches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fetches.repartition(parts, "url", "review_scrape_ts")


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """The fetch that counts for each URL: its latest ready row, ties broken by the
    greatest html.  URLs with no ready fetch drop out (they belong to the retry list)."""
    flagged = with_ready(spread_for_python(snapshots.select("url", "review_scrape_ts", "html")))
    return latest_ready(flagged, "url", "review_scrape_ts", ["html"])


def current_pages(snapshots: DataFrame) -> DataFrame:
    """The raw fields of each URL's current fetch, as (url, review_scrape_ts, raw).

    Pages move once, dealt out by URL and time.  There, fetches of one moment are
    numbered by their html, then each is parsed; from then on only fields move, and the
    number stands for the html where times are equal."""
    fetches = spread_for_python(snapshots.select("url", "review_scrape_ts", "html"))
    moment = Window.partitionBy("url", "review_scrape_ts").orderBy("html")
    parsed = parse_review_fetches(fetches.withColumn("place", F.row_number().over(moment)))
    return latest_ready(parsed.withColumn("ready", F.lit(True)), "url", "review_scrape_ts", ["place", "raw"]).drop("place")


def _cards(raw_cards: Column) -> Column:
    def card(c):
        badge = F.lower(c["badge"])
        return F.struct(
            C.utrim(c["title"]).alias("title"),
            C.release_years(c["years"]).alias("release_years"),
            C.number(c["score"]).alias("score"),
            F.array_distinct(F.transform(c["labels"], C.utrim)).alias("labels"),
            F.when(c["badge"].isNull(), F.lit(False)).otherwise(~badge.contains("reissue")).alias("best_new_music"),
            F.when(c["badge"].isNull(), F.lit(False)).otherwise(badge.contains("reissue")).alias("best_new_reissue"),
        )

    return F.transform(raw_cards, card)


def _errors(raw: Column) -> Column:
    cards = raw["cards"]
    artists = F.col("artists")
    tomb = F.col("tombstones")
    checks = {
        "missing_element": raw["artists"].isNull()
        | raw["authors"].isNull()
        | ~raw["has_time"]
        | raw["abstract"].isNull()
        | raw["paragraphs"].isNull()
        | cards.isNull()
        | F.exists(
            cards,
            lambda c: c["title"].isNull() | c["score"].isNull() | c["labels"].isNull() | c["years"].isNull(),
        ),
        "bad_number": F.exists(
            cards,
            lambda c: (c["score"].isNotNull() & C.number(c["score"]).isNull())
            | C.years_bad(c["years"]),
        ),
        "bad_date": raw["has_time"] & F.col("pub_date").isNull(),
        "early_date": F.col("pub_date") < F.lit(C.EARLIEST_PUB_DATE).cast("timestamp_ntz"),
        "no_artists": F.coalesce(F.size(artists), F.lit(0)) <= 0,
        "bad_artist": F.exists(artists, lambda a: ~C.valid_artist(a["name"], a["url"])),
        "no_authors": F.coalesce(F.size(F.col("authors")), F.lit(0)) <= 0,
        "no_tombstones": raw["multi"] & (F.coalesce(F.size(cards), F.lit(0)) <= 0),
        "bad_title": F.exists(tomb, lambda t: t["title"] == ""),
        "score_range": F.exists(tomb, lambda t: ~t["score"].between(0.0, 10.0)),
        "empty_body": F.col("body") == "",
    }
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks.items()]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def standard_flag(record_cols: dict | None = None) -> Column:
    """Ordinary review: not Sunday, one card, no reissue badge (read before masking),
    and release years NULL or a single year no earlier than publication year - 1."""
    tomb = F.col("tombstones")
    first = F.get(tomb, 0)
    years = first["release_years"]
    return (
        F.when(F.col("is_sunday_review"), F.lit(False))
        .when(F.size(tomb) > 1, F.lit(False))
        .when(first["best_new_reissue"], F.lit(False))
        .when(years.isNull(), F.lit(True))
        .when(F.size(years) > 1, F.lit(False))
        .otherwise(F.get(years, 0) >= F.year("pub_date") - 1)
    )


def parse_records(
    current: DataFrame, overrides: DataFrame, preamble: str = SUNDAY_PREAMBLE, carry: tuple = ()
) -> DataFrame:
    """One typed record per input page, with validation codes.

    ``current`` has url, review_scrape_ts and html (plus any ``carry`` columns,
    which pass through unchanged).  ``overrides`` has title, artist and body; the
    planner broadcasts it only when its measured size is small.
    """
    return typed_records(parse_review_pages(current.select("url", "review_scrape_ts", "html", *carry)), overrides, preamble, carry)


def typed_records(
    parsed: DataFrame, overrides: DataFrame, preamble: str = SUNDAY_PREAMBLE, carry: tuple = ()
) -> DataFrame:
    """``parse_records`` for pages whose raw fields are at hand in the column ``raw``."""
    raw = F.col("raw")
    typed = parsed.select(
        "url",
        "review_scrape_ts",
        *carry,
        "raw",
        F.array_distinct(
            F.transform(raw["artists"], lambda a: F.struct(C.utrim(a["name"]).alias("name"), a["href"].alias("url")))
        ).alias("artists"),
        F.array_distinct(F.transform(raw["genres"], C.utrim)).alias("genres"),
        F.array_distinct(F.transform(raw["authors"], C.utrim)).alias("authors"),
        raw["pub_text"].alias("pub_text"),
        C.parse_pub_date(raw["pub_text"]).alias("pub_date"),
        C.utrim(raw["abstract"]).alias("abstract"),
        F.when(
            raw["paragraphs"].isNotNull(),
            F.array_join(F.transform(raw["paragraphs"], C.plain_quotes), "\n\n"),
        ).alias("extracted_body"),
        F.size(raw["paragraphs"]).alias("paragraphs_raw"),
        F.coalesce(raw["multi"], F.lit(False)).alias("multi"),
        _cards(raw["cards"]).alias("tombstones"),
    )
    typed = typed.withColumn(
        "is_sunday_review",
        F.when(
            F.col("pub_date").isNotNull() & F.col("abstract").isNotNull(),
            (F.dayofweek("pub_date") == 1) & F.col("abstract").startswith(preamble),
        ),
    ).withColumn("paragraphs", F.when(F.col("extracted_body").isNotNull(), F.col("paragraphs_raw")))

    ov = overrides.select(
        F.col("title").alias("_ov_title"), F.col("artist").alias("_ov_artist"), F.col("body").alias("_ov_body")
    ).dropDuplicates(["_ov_title", "_ov_artist"])
    keyed = typed.withColumn("_first_title", F.get(F.col("tombstones"), 0)["title"]).withColumn(
        "_first_artist", F.get(F.col("artists"), 0)["name"]
    )
    joined = keyed.join(
        ov,
        (keyed["_first_title"] == ov["_ov_title"]) & (keyed["_first_artist"] == ov["_ov_artist"]),
        "left",
    )
    overridable = F.col("extracted_body").isNotNull() & F.col("_ov_body").isNotNull()
    with_body = joined.withColumn("overridden", F.coalesce(overridable, F.lit(False))).withColumn(
        "body", F.when(overridable, F.col("_ov_body")).otherwise(F.col("extracted_body"))
    )
    checked = with_body.withColumn("errors", _errors(F.col("raw")))
    return checked.withColumn("accepted", F.size("errors") == 0).select(*RECORD_COLUMNS, *carry)


def records_from_snapshots(snapshots: DataFrame, overrides: DataFrame) -> DataFrame:
    return typed_records(current_pages(snapshots), overrides)


def with_standard(records: DataFrame) -> DataFrame:
    return records.withColumn("is_standard_review", standard_flag())


def nested_reviews(records: DataFrame) -> DataFrame:
    """The nested review record; every field NULL when the page cannot be parsed."""
    parse_error = F.array_join(
        F.filter("errors", lambda e: e.isin(*PARSE_ERROR_CODES)), ","
    )
    failed = parse_error != ""

    def field(c):
        return F.when(~failed, c)

    tomb_type = F.transform(
        "tombstones",
        lambda t: F.struct(
            t["title"].alias("title"),
            t["release_years"].alias("release_years"),
            t["score"].alias("score"),
            t["labels"].alias("labels"),
            t["best_new_music"].alias("best_new_music"),
            t["best_new_reissue"].alias("best_new_reissue"),
        ),
    )
    return records.select(
        "url",
        field(F.col("artists")).alias("artists"),
        field(F.col("body")).alias("body"),
        field(F.col("is_sunday_review")).alias("is_sunday_review"),
        field(F.coalesce(F.col("genres"), F.array().cast("array<string>"))).alias("genres"),
        field(F.col("pub_date")).alias("pub_date"),
        field(F.col("authors")).alias("authors"),
        field(tomb_type).alias("tombstones"),
        F.when(failed, parse_error).alias("parse_error"),
    )
