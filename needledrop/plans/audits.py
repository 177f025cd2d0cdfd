"""Audits of a published warehouse that read each segment once.

The values of the audited columns are counted per segment and part, and the counts are
stored beside the segment.  After an append or a merge, an audit reads the new segment
and the stored counts of the others, leaving out the parts that were replaced.
"""

from __future__ import annotations

import functools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.warehouse import TABLE_NAMES, TABLE_SCHEMAS, part_of, review_url_of
from ..sources import warehouse_store as store
from .warehouse import ReviewWarehouse

#: The part of rows that belong to no single review.
WHOLE = -1


def _placed(name: str, df: DataFrame, parts: int) -> DataFrame:
    """Rows of a table or view with the part that they are stored in."""
    return df.withColumn(store.PART, F.lit(WHOLE) if name == "artists" else part_of(review_url_of(name), parts))


def audit_published(spark: SparkSession, root: str, rules: list[dict]) -> DataFrame:
    """Violations per rule over the published tables and the flat views."""
    published = ReviewWarehouse.from_tables(store.read_set(spark, root, TABLE_NAMES, TABLE_SCHEMAS, ("artists",)))
    segments, layout = store.current_segments(spark, root), store.current_layout(spark, root)
    asked = quality.audited_columns(rules)
    described = json.dumps(asked, sort_keys=True)
    counted = store.stored_counts(spark, root, described)
    columns = {name: df.columns for name, df in published.relations().items()}
    if not any(column in columns.get(table, []) for table, names in asked.items() for column in names):
        return quality.judge_counts(None, columns, rules, spark)
    for segment in segments:
        if segment in counted:
            continue
        own = {name: store.read_parts(spark, [segment], name, TABLE_SCHEMAS[name], layout) for name in TABLE_NAMES if name != "artists"}
        # Reviews may credit artists that an older segment holds.
        views = ReviewWarehouse.from_tables({**own, "artists": published.table("artists")}).relations()
        rows = {**views, "artists": store.read_table(spark, [segment], "artists", TABLE_SCHEMAS["artists"])}
        placed = {name: _placed(name, df, layout.parts) for name, df in rows.items()}
        counted[segment] = store.add_counts(spark, root, segment, described, quality.value_counts(placed, asked, by=(store.PART,)))

    def valid(segment: str) -> DataFrame:
        counts = spark.read.parquet(counted[segment])
        return counts.where(~F.col(store.PART).isin(layout.replaced.get(segment, [])))

    return quality.judge_counts(functools.reduce(DataFrame.unionByName, map(valid, segments)), columns, rules, spark)
