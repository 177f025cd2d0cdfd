"""Jobs over the review archive, each taking a session and the archive folder.

Every job reads the archive tables under ``base`` and returns a DataFrame; jobs
that persist results write below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extract as X
from ..operators import quality
from ..operators.reviews import nested_reviews
from ..operators.warehouse import TABLE_KEYS, artist_id_collisions, conform
from ..session import scratch_path
from ..sources import archive
from .build import build_warehouse, signal_failures
from .warehouse import ReviewWarehouse


def _records(spark: SparkSession, base: str) -> DataFrame:
    return ReviewWarehouse.from_archive(spark, base).records


def _warehouse(spark: SparkSession, base: str) -> ReviewWarehouse:
    return ReviewWarehouse.from_archive(spark, base)


# -- extraction -------------------------------------------------------------------

def parse_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The nested review record of every current page, or its parse error."""
    return nested_reviews(_records(spark, base))


def extract_artists(spark: SparkSession, base: str) -> DataFrame:
    return X.artists(_records(spark, base))


def extract_genres(spark: SparkSession, base: str) -> DataFrame:
    return X.genres(_records(spark, base))


def extract_authors(spark: SparkSession, base: str) -> DataFrame:
    return X.authors(_records(spark, base))


def extract_pub_dates(spark: SparkSession, base: str) -> DataFrame:
    return X.pub_dates(_records(spark, base))


def extract_review_bodies(spark: SparkSession, base: str) -> DataFrame:
    return X.bodies(_records(spark, base))


def extract_tombstones(spark: SparkSession, base: str) -> DataFrame:
    return X.tombstones(_records(spark, base))


def detect_sunday_reviews(spark: SparkSession, base: str) -> DataFrame:
    return X.sunday_flags(_records(spark, base))


def classify_standard_reviews(spark: SparkSession, base: str) -> DataFrame:
    return X.standard_flags(_records(spark, base))


def apply_body_overrides(spark: SparkSession, base: str) -> DataFrame:
    return X.body_overrides_applied(_records(spark, base))


def validate_reviews(spark: SparkSession, base: str) -> DataFrame:
    return X.validation(_records(spark, base))


# -- warehouse tables -------------------------------------------------------------

def _table(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return _warehouse(spark, base).table(name)

    job.__name__ = f"normalize_{name}"
    job.__doc__ = f"The {name} table of the warehouse."
    return job


normalize_reviews = _table("reviews")
normalize_artists = _table("artists")
normalize_tombstones = _table("tombstones")
normalize_artist_review_map = _table("artist_review_map")
normalize_genre_review_map = _table("genre_review_map")
normalize_author_review_map = _table("author_review_map")
normalize_tombstone_label_map = _table("tombstone_label_map")
normalize_tombstone_release_year_map = _table("tombstone_release_year_map")


def artist_id_collisions_report(spark: SparkSession, base: str) -> DataFrame:
    """Artist ids that several (name, link) pairs map to."""
    return artist_id_collisions(_records(spark, base))


def publish_reviews_flat(spark: SparkSession, base: str) -> DataFrame:
    """Flat review rows, also registered as the view ``reviews_flat``."""
    _warehouse(spark, base).reviews_flat.createOrReplaceTempView("reviews_flat")
    return spark.table("reviews_flat")


def publish_standard_reviews_flat(spark: SparkSession, base: str) -> DataFrame:
    """Flat rows of standard reviews, also registered as ``standard_reviews_flat``."""
    _warehouse(spark, base).standard_reviews_flat.createOrReplaceTempView("standard_reviews_flat")
    return spark.table("standard_reviews_flat")


def paragraph_counts(spark: SparkSession, base: str) -> DataFrame:
    return X.paragraph_counts(_warehouse(spark, base).table("reviews"))


# -- quality --------------------------------------------------------------------------

def composite_key_violations(spark: SparkSession, base: str) -> DataFrame:
    tables = _warehouse(spark, base).tables
    parts = [quality.key_violations(tables[name], name, key) for name, key in TABLE_KEYS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def spot_check_reviews(spark: SparkSession, base: str) -> DataFrame:
    return quality.spot_check(_warehouse(spark, base).table("reviews"), archive.spot_checks(spark, base))


def audit_warehouse(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Audit report of a fresh build: one row per declared rule.

    The report is written with the build.  Rules that do not pass are logged as an
    error; with ``strict`` they raise AuditFailedError."""
    result = build_warehouse(
        spark,
        archive.snapshots(spark, base),
        archive.body_overrides(spark, base),
        archive.audit_rules(spark, base),
        scratch_path(spark, "warehouse"),
    )
    signal_failures(result.audit, strict)
    return result.audit


def load_review_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Parse, validate, normalise and publish a warehouse set without auditing it;
    returns its reviews table."""
    result = build_warehouse(
        spark,
        archive.snapshots(spark, base),
        archive.body_overrides(spark, base),
        None,
        scratch_path(spark, "warehouse"),
    )
    return conform(result.warehouse.table("reviews"), "reviews")


def build_review_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Build, publish and audit a warehouse set; returns its reviews table."""
    result = build_warehouse(
        spark,
        archive.snapshots(spark, base),
        archive.body_overrides(spark, base),
        archive.audit_rules(spark, base),
        scratch_path(spark, "warehouse"),
    )
    return conform(result.warehouse.table("reviews"), "reviews")
