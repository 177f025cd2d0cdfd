"""The archive's input tables, one Parquet data set each under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_TABLES = (
    "review_snapshots",
    "listing_pages",
    "listing_manifests",
    "body_overrides",
    "spot_checks",
    "audit_rules",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; columns and filters applied later are pushed
    into the scan by the planner."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "review_snapshots")


def listing_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_pages")


def manifests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_manifests")


def body_overrides(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "body_overrides")


def spot_checks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spot_checks")


def audit_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "audit_rules")
