"""Page-level operators: readiness flags, current-snapshot selection and the one
HTML parsing pass that turns a page into raw fields.

The parse runs as ``mapInArrow`` over Arrow record batches, so executors parse
pages in parallel without per-row serialisation; everything after it is native.
Callers select the columns they need first, because Catalyst cannot push
projections or filters through the Python boundary.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import pages as page_fields
from ..functions.dom import has_element_within

REVIEW_RAW_DDL = (
    "artists array<struct<name:string,href:string>>, genres array<string>, "
    "authors array<string>, has_time boolean, pub_text string, abstract string, "
    "paragraphs array<string>, multi boolean, "
    "cards array<struct<title:string,score:string,labels:array<string>,years:string,badge:string>>"
)
LISTING_RAW_DDL = "loaded boolean, is_last boolean, links array<string>"

_REVIEW_ARROW = pa.struct(
    [
        ("artists", pa.list_(pa.struct([("name", pa.string()), ("href", pa.string())]))),
        ("genres", pa.list_(pa.string())),
        ("authors", pa.list_(pa.string())),
        ("has_time", pa.bool_()),
        ("pub_text", pa.string()),
        ("abstract", pa.string()),
        ("paragraphs", pa.list_(pa.string())),
        ("multi", pa.bool_()),
        (
            "cards",
            pa.list_(
                pa.struct(
                    [
                        ("title", pa.string()),
                        ("score", pa.string()),
                        ("labels", pa.list_(pa.string())),
                        ("years", pa.string()),
                        ("badge", pa.string()),
                    ]
                )
            ),
        ),
    ]
)
_LISTING_ARROW = pa.struct([("loaded", pa.bool_()), ("is_last", pa.bool_()), ("links", pa.list_(pa.string()))])


#: Pages that a task holds parsed at one time.
PAGES_AT_ONCE = 256


def _each_page(fn, html: pa.Array, kind: pa.DataType) -> pa.Array:
    """``fn`` of every page.  Pages become Python text a few at a time, as a batch may hold 10,000 of them."""
    parts = [
        pa.array([fn(h) for h in html.slice(at, PAGES_AT_ONCE).to_pylist()], kind)
        for at in range(0, len(html), PAGES_AT_ONCE)
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


@F.arrow_udf(T.BooleanType())
def review_ready(html: pa.Array) -> pa.Array:
    """A fetch finished loading: an element with id site-content holds one with
    class token review-body."""
    return _each_page(lambda h: has_element_within(h, "site-content", "review-body"), html, pa.bool_())


@F.arrow_udf(T.BooleanType())
def listing_loaded(html: pa.Array) -> pa.Array:
    """A listing fetch loaded: the document has an element with id site-content."""
    return _each_page(lambda h: has_element_within(h, "site-content", None), html, pa.bool_())


@F.arrow_udf(T.StringType())
def site_content(html: pa.Array) -> pa.Array:
    """Outer HTML of the first div#site-content (the stored part of a page)."""
    return _each_page(page_fields.site_content_html, html, pa.string())


def _few_pages(batches):
    """The batches in slices: trees and fields take several times the room of their pages."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(at, PAGES_AT_ONCE)


def _parse_batches(batches, keep: list[str], html_col: str, out_col: str, fn, arrow_type):
    for batch in _few_pages(batches):
        parsed = [fn(h) for h in batch.column(html_col).to_pylist()]
        arrays = [batch.column(c) for c in keep] + [pa.array(parsed, type=arrow_type)]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + [out_col])


def _map_parse(df: DataFrame, html_col: str, out_col: str, fn, arrow_type, ddl: str) -> DataFrame:
    keep = [c for c in df.columns if c != html_col]
    fields = [f for f in df.schema.fields if f.name != html_col]
    schema = T.StructType(fields + [T.StructField(out_col, T._parse_datatype_string(f"struct<{ddl}>"), True)])
    func = functools.partial(
        _parse_batches, keep=keep, html_col=html_col, out_col=out_col, fn=fn, arrow_type=arrow_type
    )
    return df.mapInArrow(func, schema)


def parse_review_pages(df: DataFrame, html_col: str = "html", out_col: str = "raw") -> DataFrame:
    """Replace ``html`` by a struct of raw review fields (NULL without site-content)."""
    return _map_parse(df, html_col, out_col, page_fields.review_fields, _REVIEW_ARROW, REVIEW_RAW_DDL)


def parse_review_fetches(
    df: DataFrame, html_col: str = "html", out_col: str = "raw", ready_col: str | None = None
) -> DataFrame:
    """Like ``parse_review_pages``, for the fetches that finished loading; the others go.

    With ``ready_col`` the others stay, without fields, and that column tells them apart.
    One tree per page answers both questions, so nothing needs to look at the page again."""
    keep = [f for f in df.schema.fields if f.name != html_col]
    names = [f.name for f in keep]

    def parse(batches):
        for batch in _few_pages(batches):
            parsed = [page_fields.ready_review_fields(h) for h in batch.column(html_col).to_pylist()]
            ready = pa.array([fields is not None for fields in parsed], pa.bool_())
            # A page may be ready without having any of the fields.
            fields = pa.array([fields or None for fields in parsed], type=_REVIEW_ARROW)
            columns = [batch.column(n) for n in names] + [fields]
            if ready_col:
                yield pa.RecordBatch.from_arrays([*columns, ready], names=[*names, out_col, ready_col])
            else:
                yield pa.RecordBatch.from_arrays(columns, names=[*names, out_col]).filter(ready)

    added = [T.StructField(out_col, T._parse_datatype_string(f"struct<{REVIEW_RAW_DDL}>"), True)]
    if ready_col:
        added.append(T.StructField(ready_col, T.BooleanType(), True))
    return df.mapInArrow(parse, T.StructType([*keep, *added]))


def parse_listing_pages(df: DataFrame, html_col: str = "html", out_col: str = "listing") -> DataFrame:
    """Replace ``html`` by loaded flag, last-page marker and review links."""
    return _map_parse(df, html_col, out_col, page_fields.listing_fields, _LISTING_ARROW, LISTING_RAW_DDL)


def latest_ready(df: DataFrame, key: str, ts: str, payload: list[str], ready: str = "ready") -> DataFrame:
    """Per ``key``, the ready row with the greatest ``ts`` (ties: greatest payload in
    code-point order).  ``max`` over a struct is a declarative aggregate, so each
    map task keeps one candidate per key before the shuffle; a key that holds a
    large share of the rows collapses map-side instead of landing on one reducer."""
    best = F.max(F.when(F.col(ready), F.struct(F.col(ts).alias("ts"), *[F.col(c) for c in payload])))
    return (
        df.groupBy(key)
        .agg(best.alias("best"))
        .where(F.col("best").isNotNull())
        .select(key, F.col("best.ts").alias(ts), *[F.col(f"best.{c}").alias(c) for c in payload])
    )
