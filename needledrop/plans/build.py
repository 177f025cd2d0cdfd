"""The warehouse build: scan, parse, validate, normalise, write as one set, audit.

    scan snapshots -> pick current fetch per URL -> parse once (staged)
        -> quarantine rejected pages (or fail in strict mode)
        -> write the eight typed tables into a new segment folder
        -> publish the segment -> audit tables and views -> write the report
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.warehouse import TABLE_NAMES, TABLE_SCHEMAS, in_parts
from ..sources import warehouse_store as store
from .audits import audit_published
from .staging import stage
from .warehouse import ReviewWarehouse


class RejectedPageError(ValueError):
    """Strict load found a page that fails validation."""


class AuditFailedError(ValueError):
    """An audit found rules that do not pass."""


SOURCES = "_sources"
QUARANTINE = "_quarantine"
STORED_SCHEMAS = {**TABLE_SCHEMAS, SOURCES: "review_url string, source_ts timestamp_ntz"}


def read_warehouse(
    spark: SparkSession, root: str, names: list[str] = TABLE_NAMES, only: list[int] | None = None
) -> dict[str, DataFrame]:
    """The published tables below ``root``; with ``only``, the rows of these parts (artists are always whole)."""
    return store.read_set(spark, root, names, STORED_SCHEMAS, ("artists",), only)


@dataclass
class BuildResult:
    root: str
    segment: str
    warehouse: ReviewWarehouse
    audit: DataFrame | None
    relations: dict[str, DataFrame]


def audit_rules_list(rules: DataFrame) -> list[dict]:
    """The distinct rule rows of the (small, fixed) audit configuration."""
    cols = ["table_name", "column_name", "rule", "parent_table", "parent_column"]
    return [r.asDict() for r in rules.select(*cols).distinct().orderBy(*cols).collect()]


def ensure_all_accepted(records: DataFrame) -> None:
    bad = records.where(~F.col("accepted")).select("url", "errors").limit(1).collect()
    if bad:
        raise RejectedPageError(f"page {bad[0]['url']} rejected: {', '.join(bad[0]['errors'])}")


def build_warehouse(
    spark: SparkSession,
    snapshots: DataFrame,
    overrides: DataFrame,
    rules: DataFrame | None,
    out_root: str,
    strict: bool = False,
    parts: int = 1,
) -> BuildResult:
    """Build and publish a warehouse set, and audit it if there are ``rules``.

    Later merges rewrite whole parts, so with ``parts`` their cost follows what changes:
    choose it so that a part of the reviews table holds about a gigabyte."""
    wh = ReviewWarehouse.from_snapshots(snapshots, overrides)
    if strict:
        ensure_all_accepted(wh.records)
    folder = store.new_segment(out_root)
    stored = in_parts({**wh.tables, SOURCES: source_stamps(wh.records)}, parts)
    store.write_segment({**stored, QUARANTINE: wh.quarantine}, folder)
    store.publish(spark, out_root, [folder], store.Layout(parts))
    written = ReviewWarehouse.from_tables(read_warehouse(spark, out_root))
    report = None
    if rules is not None:
        report = stage(audit_published(spark, out_root, audit_rules_list(rules)))
        report.write.parquet(f"{folder}/_audit")
    return BuildResult(out_root, folder, written, report, written.relations())


def source_stamps(records: DataFrame) -> DataFrame:
    """Fetch time of the snapshot each loaded review came from."""
    return records.where(F.col("accepted")).select(
        F.col("url").alias("review_url"), F.col("review_scrape_ts").alias("source_ts")
    )


def audit_failed(report: DataFrame) -> bool:
    """True when any rule did not pass (the signal a scheduler should act on)."""
    return report.where(~F.col("passed")).limit(1).count() > 0


def signal_failures(report: DataFrame, strict: bool) -> None:
    """Log the rules that did not pass, or raise when ``strict``."""
    failed = report.where(~F.col("passed")).select("table_name", "column_name", "rule", "violations").collect()
    if failed:
        message = "audit failed: " + "; ".join(f"{r.rule} {r.table_name}.{r.column_name} ({r.violations})" for r in failed)
        if strict:
            raise AuditFailedError(message)
        logging.getLogger(__name__).error(message)


def load_summary(result: BuildResult) -> DataFrame:
    """Per table and view of an audited build: rows, declared rules and rules that do not pass.

    Names that only the rules mention are listed too, without a row count."""
    sizes = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count", F.lit(0).alias("rules"), F.lit(0).alias("failed"))
        for name, df in result.relations.items()
    ]
    rules = result.audit.select(
        "table_name", F.lit(None).cast("bigint").alias("row_count"), F.lit(1).alias("rules"), (~F.col("passed")).cast("int").alias("failed")
    )
    return reduce(DataFrame.unionByName, sizes, rules).groupBy("table_name").agg(
        F.max("row_count").alias("row_count"), F.sum("rules").alias("rules"), F.sum("failed").alias("failed_rules")
    ).withColumn("passed", F.col("failed_rules") == 0)
