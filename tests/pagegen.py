"""Builders for invented review and listing pages (all names and texts are made up)."""

from __future__ import annotations

PREAMBLE = "Every Sunday, we revisit a landmark album from the past"


def card(title="Low Water", score="8.4", badge=None, labels=("North",), years=" • 2020",
         title_tag=True, score_tag=True, labels_tag=True, years_tag=True):
    parts = ['<div class="single-album-tombstone">']
    if title_tag:
        parts.append(f'<h1 class="single-album-tombstone__review-title">{title}</h1>')
    if score_tag:
        parts.append(f'<div class="score-circle"><span class="score">{score}</span></div>')
    if badge is not None:
        parts.append(f'<p class="bnm-txt">{badge}</p>')
    if labels_tag:
        parts.append('<ul class="labels-list">' + "".join(f"<li>{x}</li>" for x in labels) + "</ul>")
    if years_tag:
        parts.append(f'<span class="single-album-tombstone__meta-year">{years}</span>')
    parts.append("</div>")
    return "".join(parts)


def review_page(
    artists=(("Tide", "/artists/12-tide/"), ("Guest Choir", None)),
    cards=None,
    multi=False,
    authors=("A. Writer",),
    genres=("Rock",),
    pub="2021-01-05T06:00:00",
    abstract="A debut.",
    paragraphs=("It’s&nbsp;“good”.", "Second."),
    after_rule=("Footer.",),
    body=True,
    ready=True,
    site_content=True,
):
    cards = cards if cards is not None else [card()]
    artist_html = ""
    if artists is not None:
        items = "".join(
            f'<li><a href="{href}">{name}</a></li>' if href else f"<li>{name}</li>" for name, href in artists
        )
        artist_html = f'<ul class="artist-list">{items}</ul>'
    if multi:
        tomb = (f'<div class="multi-tombstone-widget"><div class="widget-header">{artist_html}</div>'
                '<ul class="review-tombstones">' + "".join(f"<li>{c}</li>" for c in cards) + "</ul></div>")
    else:
        tomb = cards[0].replace('<div class="single-album-tombstone">',
                                '<div class="single-album-tombstone">' + artist_html, 1) if cards else artist_html
        tomb += "".join(cards[1:])
    meta = ""
    if authors is not None:
        meta += '<ul class="authors-detail">' + "".join(
            f'<li><a class="authors-detail__display-name" href="/staff/x/">{a}</a></li>' for a in authors
        ) + "</ul>"
    if genres is not None:
        meta += '<ul class="genre-list">' + "".join(f"<li>{g}</li>" for g in genres) + "</ul>"
    if pub is not None:
        meta += f'<time class="pub-date" datetime="{pub}">date</time>'
    abstract_html = f'<div class="review-detail__abstract"><p>{abstract}</p></div>' if abstract is not None else ""
    if body:
        paras = "".join(f"<p>{p}</p>" for p in paragraphs)
        tail = ("<hr>" + "".join(f'<p class="footnote">{p}</p>' for p in after_rule)) if after_rule else ""
        body_html = f'<div class="review-detail__text"><div class="contents">{paras}{tail}</div></div>'
    else:
        body_html = ""
    content = f'<div class="article-meta">{meta}</div>{abstract_html}'
    if ready:
        content += f'<div class="review-body">{body_html}</div>'
    else:
        content = '<div class="article-skeleton"><p>Loading…</p></div>'
        tomb = ""
    inner = f'<div id="site-content">{tomb}{content}</div>' if site_content else "<div>gone</div>"
    return (
        '<!DOCTYPE html><html><head><title>t</title></head><body>'
        '<nav><a class="review__link-more" href="/best/">Best</a></nav>'
        f"{inner}<footer><p>© 2026</p></footer></body></html>"
    )


def listing_page(links, last=False, loaded=True):
    anchors = "".join(
        f'<div class="card"><a class="review__link" href="{u}">x</a></div>' if u else '<a class="review__link">x</a>'
        for u in links
    )
    end = '<div class="end-infinite"></div>' if last else ""
    inner = f'<div id="site-content">{anchors}{end}</div>' if loaded else ""
    return f'<html><body><a class="review__link-more" href="/more/">m</a>{inner}</body></html>'
