"""Per-page field selection: the only per-row Python in the pipeline.

Each function takes one fetched document and returns the raw strings and
presence flags that the selectors find.  Trimming, typing, de-duplication and
validation happen afterwards in native Spark expressions
(``needledrop.functions.columns`` and ``needledrop.operators``).
"""

from __future__ import annotations

from bisect import bisect_left

from .dom import Node, Outline, parse_html

SITE_CONTENT = "site-content"
REVIEW_READY_CLASS = "review-body"


def _content_root(doc: Node) -> Node | None:
    return doc.find("div", id_=SITE_CONTENT)


def review_fields(html: str | None) -> dict | None:
    """Raw fields of a review page, selected inside its first ``div#site-content``.

    Returns None when the page has no such div.  Lists are None when their
    container is missing; strings are None when their element is missing.
    """
    return _fields(parse_html(html))


def ready_review_fields(html: str | None) -> dict | None:
    """``review_fields`` of a page that finished loading, ``{}`` if it has none; None for other pages."""
    if not html or SITE_CONTENT not in html or REVIEW_READY_CLASS not in html:
        return None
    doc = parse_html(html)
    ready = any(part.find((), cls=REVIEW_READY_CLASS) for part in doc.find_all((), id_=SITE_CONTENT))
    return (_fields(doc) or {}) if ready else None


def _fields(doc: Node) -> dict | None:
    top = _content_root(doc)
    if top is None:
        return None
    page = Outline(top)
    artists = page.inside("li", page.first("ul.artist-list"))
    published = page.first("time.pub-date")
    several = page.first("div.multi-tombstone-widget") is not None
    cards = page.inside("div.single-album-tombstone", page.first("ul.review-tombstones") if several else 0)
    if not several:
        cards = cards[:1] or None
    return {
        "artists": None if artists is None else [
            {"name": page.text(entry), "href": page.attribute("href", page.first("a", entry))} for entry in artists
        ],
        "genres": page.texts(page.inside("li", page.first("ul.genre-list"))),
        "authors": page.texts(page.inside("a.authors-detail__display-name", page.first("ul.authors-detail"))),
        "has_time": published is not None,
        "pub_text": page.attribute("datetime", published),
        "abstract": page.text(page.first("div.review-detail__abstract")),
        "paragraphs": page.texts(_body(page)),
        "multi": several,
        "cards": None if cards is None else [_card_fields(page, card) for card in cards],
    }


def _body(page: Outline) -> list[int] | None:
    """Paragraphs of the review text; a horizontal rule sets trailing notes apart."""
    contents = page.first("div.contents", page.first("div.review-detail__text"))
    paragraphs, rule = page.inside("p", contents), page.first("hr", contents)
    return paragraphs if rule is None else paragraphs[: bisect_left(paragraphs, rule)]


def _card_fields(page: Outline, card: int) -> dict:
    return {
        "title": page.text(page.first("h1.single-album-tombstone__review-title", card)),
        "score": page.text(page.first("span.score", card)),
        "labels": page.texts(page.inside("li", page.first("ul.labels-list", card))),
        "years": page.text(page.first("span.single-album-tombstone__meta-year", card)),
        "badge": page.text(page.first("p.bnm-txt", card)),
    }


def listing_fields(html: str | None) -> dict:
    """Listing page: loaded flag, last-page marker and review links in order."""
    doc = parse_html(html)
    loaded = doc.find((), id_=SITE_CONTENT) is not None
    links = [a.get("href") for a in doc.find_all("a", "review__link") if a.get("href") is not None]
    return {
        "loaded": loaded,
        "is_last": doc.find("div", "end-infinite") is not None,
        "links": links,
    }


def site_content_html(html: str | None) -> str | None:
    """Outer HTML of the first ``div#site-content``, re-serialised from the tree."""
    root = _content_root(parse_html(html))
    return None if root is None else root.outer_html()
