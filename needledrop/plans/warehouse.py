"""The review warehouse: parsed records, the eight tables and the two flat views.

``ReviewWarehouse`` holds one staged DataFrame of typed review records (one HTML
parse per current snapshot) and derives everything else from it lazily, so a
job that needs several tables parses each page once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reviews as R
from ..operators import views as V
from ..operators import warehouse as W
from ..sources import archive
from .staging import stage


class ReviewWarehouse:
    def __init__(self, records: DataFrame, tables: dict[str, DataFrame] | None = None):
        self.records = records
        self._tables = tables

    @classmethod
    def from_snapshots(cls, snapshots: DataFrame, overrides: DataFrame, staged: bool = True) -> "ReviewWarehouse":
        records = R.records_from_snapshots(snapshots, overrides)
        return cls(stage(records) if staged else records)

    @classmethod
    def from_archive(cls, spark: SparkSession, base: str, staged: bool = True) -> "ReviewWarehouse":
        return cls.from_snapshots(archive.snapshots(spark, base), archive.body_overrides(spark, base), staged)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "ReviewWarehouse":
        """Wrap already written tables (for the views and analytics)."""
        return cls(None, tables)

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        return self._tables if self._tables is not None else W.build_tables(self.records)

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    @cached_property
    def reviews_flat(self) -> DataFrame:
        if self.records is not None:
            # Built from the parsed records: no per-child shuffles.
            return V.reviews_flat_from_records(self.records, self.table("artists"))
        return V.reviews_flat(self.tables)

    @cached_property
    def standard_reviews_flat(self) -> DataFrame:
        return V.standard_reviews_flat(self.reviews_flat)

    def relations(self) -> dict[str, DataFrame]:
        """Tables and views by name, as the audit addresses them."""
        return {
            **self.tables,
            "reviews_flat": self.reviews_flat,
            "standard_reviews_flat": self.standard_reviews_flat,
        }

    def register_views(self) -> None:
        """Publish every table and view as a temporary view for SQL users."""
        for name, df in self.relations().items():
            df.createOrReplaceTempView(name)

    @cached_property
    def validation(self) -> DataFrame:
        return self.records.select("url", "accepted", "errors")

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.records.where(~F.col("accepted")).select("url", "review_scrape_ts", "errors")
