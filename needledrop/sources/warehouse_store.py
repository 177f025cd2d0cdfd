"""Writing and reading warehouse sets: typed tables published together.

A published version is a list of *segments*; each segment is a folder holding
one Parquet data set per table.  A build writes one segment, an append adds a
segment, and a merge writes a segment with the parts that it changes.  Only after
every write of a segment succeeded is the new list added to ``<root>/_current`` as a
numbered one-record file.  Readers take the highest number, so they see either the
previous complete set or the new one, and a failed write leaves the published set
untouched.

A table with a column ``part`` is stored in one folder per part.  The published list
names the parts of older segments that newer ones replace; readers skip these folders,
and the files of all other parts stay as they are.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

POINTER = "_current"
POINTER_SCHEMA = "number bigint, segments string, layout string"
COUNTS = "_counted"
COUNTS_SCHEMA = "segment string, asked string, folder string"
PART = "part"


@dataclass
class Layout:
    """Into how many parts a set's tables are split, and the parts of each segment that no longer count."""

    parts: int = 1
    replaced: dict[str, list[int]] = field(default_factory=dict)

    def replacing(self, segments: list[str], parts: list[int]) -> Layout:
        """The layout after newer rows took the place of `parts` in `segments`."""
        return Layout(self.parts, {s: sorted({*self.replaced.get(s, []), *parts}) for s in segments})


def new_segment(root: str) -> str:
    return f"{root.rstrip('/')}/seg-{uuid.uuid4().hex[:16]}"


def write_segment(tables: dict[str, DataFrame], folder: str, parallel: int = 16) -> str:
    """Write each table to ``<folder>/<name>`` as Parquet; returns the folder.

    The writes are submitted from a small thread pool so Spark runs them as
    concurrent jobs over the shared (cached) input; any failure is raised
    after all submitted writes finish, before anything is published."""

    def write(name: str, df: DataFrame) -> None:
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(PART) if PART in df.columns else writer).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = [pool.submit(write, name, df) for name, df in tables.items()]
        for f in futures:
            f.result()
    return folder


def publish(spark: SparkSession, root: str, segments: list[str], layout: Layout | None = None) -> None:
    """Point readers at ``segments`` by adding one small file; no file is replaced."""
    number = max((r["number"] for r in _pointers(spark, root)), default=0) + 1
    described = json.dumps(vars(layout or Layout()))
    spark.createDataFrame([(number, json.dumps(segments), described)], POINTER_SCHEMA).coalesce(1).write.mode("append").json(
        f"{root.rstrip('/')}/{POINTER}"
    )


def _notes(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All one-record files of a folder; none if nothing was ever written.  Any other read error is raised."""
    try:
        return spark.read.schema(schema).json(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _pointers(spark: SparkSession, root: str) -> list[Row]:
    return _notes(spark, f"{root.rstrip('/')}/{POINTER}", POINTER_SCHEMA)


def add_counts(spark: SparkSession, root: str, segment: str, asked: str, counts: DataFrame) -> str:
    """Write the value counts of a segment for the columns described by ``asked``; they are found once complete."""
    folder = f"{segment}/_counts-{uuid.uuid4().hex[:16]}"
    counts.write.parquet(folder)
    spark.createDataFrame([(segment, asked, folder)], COUNTS_SCHEMA).coalesce(1).write.mode("append").json(
        f"{root.rstrip('/')}/{COUNTS}"
    )
    return folder


def stored_counts(spark: SparkSession, root: str, asked: str) -> dict[str, str]:
    """Folders with the value counts for ``asked``, by segment."""
    notes = _notes(spark, f"{root.rstrip('/')}/{COUNTS}", COUNTS_SCHEMA)
    return {r["segment"]: r["folder"] for r in notes if r["asked"] == asked}


def current_segments(spark: SparkSession, root: str) -> list[str]:
    rows = _pointers(spark, root)
    return json.loads(max(rows, key=lambda r: r["number"])["segments"]) if rows else []


def current_layout(spark: SparkSession, root: str) -> Layout:
    rows = _pointers(spark, root)
    described = max(rows, key=lambda r: r["number"])["layout"] if rows else None
    return Layout(**json.loads(described)) if described else Layout()


def read_table(spark: SparkSession, segments: list[str], name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*[f"{s}/{name}" for s in segments])


def read_parts(
    spark: SparkSession, segments: list[str], name: str, schema: str, layout: Layout, only: list[int] | None = None
) -> DataFrame:
    """A table stored in parts: all that count, or those of ``only``.  Spark lists just their folders."""

    def of_segment(segment: str) -> DataFrame:
        rows = spark.read.schema(f"{schema}, {PART} int").parquet(f"{segment}/{name}")
        if gone := layout.replaced.get(segment):
            rows = rows.where(~rows[PART].isin(gone))
        return (rows if only is None else rows.where(rows[PART].isin(only))).drop(PART)

    return reduce(DataFrame.unionByName, map(of_segment, segments))


def read_set(
    spark: SparkSession, root: str, names, schemas: dict[str, str], whole: tuple[str, ...] = (), only: list[int] | None = None
) -> dict[str, DataFrame]:
    """The published tables ``names``; those in ``whole`` are not stored in parts."""
    segments, layout = current_segments(spark, root), current_layout(spark, root)
    if not segments:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return {
        name: read_table(spark, segments, name, schemas[name]) if name in whole
        else read_parts(spark, segments, name, schemas[name], layout, only)
        for name in names
    }
