"""Helpers that the corpus operators share: table reading, saved results, byte-level words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path

#: Lower-cases A-Z and turns every other ASCII character that is neither a letter nor a digit into a space.
ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once below the checkpoint folder and read it back.

    Everything that follows reads the stored rows, so a lost executor never
    recomputes the work before them and values such as generated ids stay fixed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased; null has none."""
    return text.encode().lower().split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode().translate(ALNUM).split() if text else []
