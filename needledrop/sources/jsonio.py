"""JSON record files: URL manifests and gzip-compressed page snapshots.

Both are written many records per file by Spark's JSON writer and read back
with an explicit schema, so no schema inference pass scans the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "page_scrape_ts_utc timestamp_ntz, page bigint, urls array<string>"
SNAPSHOT_SCHEMA = "url string, review_scrape_ts_utc timestamp_ntz, html string"
# ISO 8601 without offset, microseconds kept.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_manifests(manifests: DataFrame, folder: str, append: bool = False) -> None:
    """Write manifests (page, page_scrape_ts, urls) as JSON records."""
    out = manifests.select(
        F.col("page_scrape_ts").alias("page_scrape_ts_utc"), F.col("page").cast("bigint"), "urls"
    )
    out.write.mode("append" if append else "overwrite").option("timestampNTZFormat", TS_FORMAT).json(folder)


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.json`` manifest file below ``folder``."""
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .option("timestampNTZFormat", TS_FORMAT)
        .option("pathGlobFilter", "*.json")
        .json(folder)
    )


def write_snapshots(snapshots: DataFrame, folder: str, append: bool = False) -> None:
    """Write fetched pages (url, review_scrape_ts, html) as gzip JSON records."""
    out = snapshots.select("url", F.col("review_scrape_ts").alias("review_scrape_ts_utc"), "html")
    (
        out.write.mode("append" if append else "overwrite")
        .option("compression", "gzip")
        .option("timestampNTZFormat", TS_FORMAT)
        .json(folder)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot records from a folder of ``*.json.gz`` files or one named file,
    recording the file each record came from."""
    reader = spark.read.schema(SNAPSHOT_SCHEMA).option("timestampNTZFormat", TS_FORMAT)
    if not path.endswith(".gz"):
        reader = reader.option("pathGlobFilter", "*.json.gz")
    return reader.json(path).select("url", "review_scrape_ts_utc", "html", F.col("_metadata.file_path").alias("source_file"))
