"""Materialising intermediate results that several outputs reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_path


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back.

    Several outputs of one job then share the rows.  Each call has a folder of its
    own, so a later run never meets an earlier run's rows, and a lost executor
    loses nothing that was computed.
    """
    path = scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
