"""What differs between two builds of the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .warehouse import TABLE_KEYS


def table_differences(old: DataFrame, new: DataFrame, table: str, key: list[str]) -> DataFrame:
    """One row per key that only one side has, or whose other columns differ.

    Both sides meet in one grouping by key, which treats null keys as equal.  Texts
    travel as digests, so long bodies stay where they are.
    """
    texts = {name for name, kind in old.dtypes if kind == "string"}
    others = sorted(set(old.columns) - set(key))

    def side(df: DataFrame, is_new: bool) -> DataFrame:
        values = [(F.sha2(c, 256) if c in texts else F.col(c)).alias(c) for c in others]
        return df.select(*key, F.lit(is_new).alias("is_new"), *values)

    pairs = side(old, False).unionByName(side(new, True)).groupBy(*key).agg(
        F.min("is_new").alias("only_new"),
        (~F.max("is_new")).alias("only_old"),
        *[F.max(F.when(~F.col("is_new"), F.col(c))).alias(f"old_{c}") for c in others],
        *[F.max(F.when(F.col("is_new"), F.col(c))).alias(f"new_{c}") for c in others],
    )
    changed = F.array_compact(F.array(
        *[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in others]
    ).cast("array<string>"))
    one_sided = F.col("only_new") | F.col("only_old")
    return pairs.select(
        F.lit(table).alias("table_name"),
        F.col(key[0]).cast("string").alias("row_key"),
        (F.col(key[1]) if len(key) > 1 else F.lit(None)).cast("string").alias("item"),
        F.when(F.col("only_new"), "added").when(F.col("only_old"), "removed").otherwise("changed").alias("change"),
        F.when(one_sided, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def build_differences(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Differences of all eight tables of two builds."""
    parts = [table_differences(old[name], new[name], name, key) for name, key in TABLE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)
