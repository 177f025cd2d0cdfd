"""Native column expressions used across the pipeline (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Cut-over instants of the two badges: before them a badge value is unknown.
BNM_SINCE = "2003-01-15 00:00:00"
BNR_SINCE = "2009-01-08 00:00:00"
EARLIEST_PUB_DATE = "1999-01-01 00:00:00"
SITE_ROOT = "https://www.sleevenotes.example"
LISTING_URL_PREFIX = SITE_ROOT + "/reviews/albums/?page="

# Accepted publication-time text: ISO date, optionally with HH:MM[:SS[.fraction]].
_ISO_NAIVE_RE = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Strip Unicode white space from both ends; the text between them is not searched."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def plain_characters(c) -> Column:
    """Map NBSP to a space and curly quotes to ASCII quotes."""
    return F.translate(col_(c), " ‘’“”", " ''\"\"")


def plain_quotes(c) -> Column:
    """Trim, then map NBSP to a space and curly quotes to ASCII quotes."""
    return plain_characters(utrim(c))


def word_count(c) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.coalesce(F.regexp_count(col_(c), F.lit(r"(?U)[^\s\x{1C}-\x{1F}]+")), F.lit(0))


def paragraph_count(body) -> Column:
    """Non-overlapping occurrences of two newlines, plus one."""
    return (F.regexp_count(col_(body), F.lit("\n\n")) + 1).cast("int")


def artist_id(name, url, strip_prefix: bool = False) -> Column:
    """Derived artist id: the URL with the leading characters ``/artis`` stripped as a
    set (so ``/artists/tide/`` gives ``de``) and the trailing slashes removed;
    without a URL, ``various-`` + the lower-cased name with spaces as hyphens.

    ``strip_prefix=True`` removes the literal ``/artists/`` prefix instead, which
    keeps slugs that start with those letters intact; the default matches the
    ids already stored in existing warehouses."""
    url = col_(url)
    leading = r"^/artists/" if strip_prefix else r"^[/artis]+"
    from_url = F.regexp_replace(F.regexp_replace(url, leading, ""), r"/+$", "")
    from_name = F.concat(F.lit("various-"), F.lower(F.replace(col_(name), F.lit(" "), F.lit("-"))))
    return F.when(url.isNull(), from_name).otherwise(from_url)


def valid_artist(name, url) -> Column:
    url = col_(url)
    url_ok = url.isNull() | (url.startswith("/artists/") & url.endswith("/"))
    return (F.coalesce(F.length(col_(name)), F.lit(0)) > 0) & url_ok


def tombstone_id(url, index) -> Column:
    return F.concat(col_(url), F.lit("-"), col_(index).cast("string"))


def snapshot_key(url) -> Column:
    """File name a review snapshot is stored under: '/' -> '__', outer '_' removed."""
    replaced = F.replace(col_(url), F.lit("/"), F.lit("__"))
    return F.concat(F.regexp_replace(replaced, r"^_+|_+$", ""), F.lit(".json.gz"))


def parse_pub_date(text) -> Column:
    """Naive ISO date-time, or NULL for anything else (offsets included)."""
    text = col_(text)
    return F.when(text.rlike(_ISO_NAIVE_RE), (text).try_cast("timestamp_ntz"))


def _year_span(text) -> tuple[Column, Column]:
    cleaned = utrim(F.replace(col_(text), F.lit("•"), F.lit("")))
    parts = F.transform(
        F.split(cleaned, "/"),
        lambda p: (F.element_at(F.split(utrim(p), r"(?U)\s+"), -1)).try_cast("int"),
    )
    return cleaned, parts


def release_years(text) -> Column:
    """Years of a meta-year span: drop '•', trim, blank gives NULL; split on '/', take
    each part's last word as an int, keep first occurrences.  A part that is not a
    number makes the whole list NULL (``years_bad`` reports it)."""
    cleaned, parts = _year_span(text)
    return (
        F.when(cleaned == "", F.lit(None))
        .when(F.exists(parts, lambda y: y.isNull()), F.lit(None))
        .otherwise(F.array_distinct(parts))
    )


def years_bad(text) -> Column:
    """True when a non-blank year span holds a part that is not a number."""
    cleaned, parts = _year_span(text)
    return F.coalesce((cleaned != "") & F.exists(parts, lambda y: y.isNull()), F.lit(False))


def mask_before(flag, pub_date, since: str) -> Column:
    """The flag from ``since`` on; NULL before it (and when the date is unknown)."""
    return F.when(col_(pub_date) >= F.lit(since).cast("timestamp_ntz"), col_(flag))


def joined(values, sep: str = ", ") -> Column:
    """array_join that yields NULL for an empty or NULL list."""
    values = col_(values)
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def score_text(score) -> Column:
    """A double as text with at least one fractional digit ('8.0', '10.0', '0.0005')."""
    plain = col_(score).cast("string")
    digits = col_(score).cast("decimal(38,20)").cast("string")
    return F.when(plain.contains("E"), F.regexp_replace(digits, r"(\.\d+?)0+$", "$1")).otherwise(plain)


def number(text) -> Column:
    """A decimal number with white space around it; NULL for any other text, '8.0d' included."""
    trimmed = utrim(text)
    return F.when(trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), trimmed.try_cast("double"))
