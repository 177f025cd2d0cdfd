from needledrop.functions import dom, pages
from needledrop.functions.dom import has_element_within, parse_html

from pagegen import card, review_page


def tags(node):
    return [e.tag for e in node.elems]


def test_implied_end_tags_and_void_elements():
    doc = parse_html("<div><p>a<p>b<ul><li>x<li>y</ul><hr><img src=x>t</div>")
    div = doc.elems[0]
    assert tags(div) == ["p", "p", "ul", "hr", "img"]
    assert tags(div.elems[2]) == ["li", "li"]
    assert div.elems[4].elems == []


def test_stray_end_p_makes_empty_paragraph_and_unknown_end_is_ignored():
    doc = parse_html("<div>x</p></span>y</div>")
    div = doc.elems[0]
    assert tags(div) == ["p"]
    assert div.text() == "xy"


def test_entities_attributes_and_class_tokens():
    doc = parse_html('<span class="score big" data-x=\'a&amp;b\'>8&nbsp;1</span><span class="score-box">d</span>')
    first = doc.find("span", "score")
    assert first.text() == "8 1"
    assert first.get("data-x") == "a&b"
    assert doc.find("span", "big") is first
    assert [n.text() for n in doc.find_all("span", "score")] == ["8 1"]


def test_script_text_is_raw_and_excluded_from_text():
    doc = parse_html("<div><script>if (a<b) { x = '</p>'; }</script><p>t</p></div>")
    div = doc.elems[0]
    assert tags(div) == ["script", "p"]
    assert div.text() == "t"


def test_outer_html_reparses_to_the_same_tree():
    html = review_page()
    root = parse_html(html).find("div", id_="site-content")
    again = parse_html(root.outer_html()).find("div", id_="site-content")

    def shape(n):
        return (n.tag, n.attrs, [c if isinstance(c, str) else shape(c) for c in n.children])

    assert shape(root) == shape(again)


def test_readiness():
    assert has_element_within(review_page(), "site-content", "review-body")
    assert not has_element_within(review_page(ready=False), "site-content", "review-body")
    # review-body outside #site-content does not count
    assert not has_element_within('<div class="review-body"></div><div id="site-content"></div>', "site-content", "review-body")


def test_readiness_is_known_before_the_end_of_the_page(monkeypatch):
    seen, start = [], dom._TreeBuilder.start
    monkeypatch.setattr(dom._TreeBuilder, "start", lambda self, tag, attrs: seen.append(tag) or start(self, tag, attrs))
    page = '<div id="site-content"><div class="review-body">' + "<p>text</p>" * 1000
    assert has_element_within(page, "site-content", "review-body")
    assert len(seen) == 2
    # The second link closes the first, and the block inside moves out of it.
    moved = '<a id="site-content"><div class="review-body"><a>'
    assert not has_element_within(moved, "site-content", "review-body")
    assert has_element_within(moved[:-3], "site-content", "review-body")


def test_review_fields_of_the_minimal_page():
    f = pages.review_fields(review_page())
    assert f["artists"] == [{"name": "Tide", "href": "/artists/12-tide/"}, {"name": "Guest Choir", "href": None}]
    assert f["paragraphs"] == ["It’s “good”.", "Second."]
    assert f["cards"][0]["years"] == " • 2020"
    assert f["multi"] is False


def test_multi_release_cards_only_inside_the_list():
    page = review_page(cards=[card("A"), card("B")], multi=True)
    assert [c["title"] for c in pages.review_fields(page)["cards"]] == ["A", "B"]
    two_without_widget = review_page(cards=[card("A"), card("B")], multi=False)
    assert [c["title"] for c in pages.review_fields(two_without_widget)["cards"]] == ["A"]


def test_listing_fields():
    from pagegen import listing_page

    f = pages.listing_fields(listing_page(["/r/1/", None, "/r/2/", "/r/1/"], last=True))
    assert f == {"loaded": True, "is_last": True, "links": ["/r/1/", "/r/2/", "/r/1/"]}
    assert pages.listing_fields(listing_page(["/r/1/"], loaded=False))["loaded"] is False


def test_inline_end_tags_do_not_close_blocks():
    doc = parse_html('<div id="a"><span><div id="b">x</span><p>y</p></div></span></div><p>z</p>')
    inner = doc.find("div", id_="b")
    assert inner.text() == "xy"
    assert tags(doc) == ["div", "p"]
    assert tags(parse_html("<h1>a<i>b</h2><p>c</p>")) == ["h1", "p"]


def test_names_without_semicolon_in_attributes():
    doc = parse_html('<a href="?a=1&copy=2&amp;b&notit;&#38;c&copy">&copy=2</a>')
    assert doc.elems[0].get("href") == "?a=1&copy=2&b&notit;&c©"
    assert doc.text() == "©=2"


def test_deeply_nested_pages():
    html = '<div id="site-content">' + "<div>" * 5000 + "x" + "</div>" * 5001
    assert pages.site_content_html(html) == html
    assert pages.review_fields(html)["cards"] is None


def test_notes_after_a_rule_are_no_paragraphs():
    html = '<div id="site-content"><div class="review-detail__text"><div class="contents"><p>a<p>b<hr><p>c</div></div></div>'
    assert pages.review_fields(html)["paragraphs"] == ["a", "b"]


def test_a_link_closes_the_open_link():
    name = '<a class="authors-detail__display-name">'
    page = review_page(authors=("Ann",)).replace("Ann</a>", f"Ann{name}Bo</a>")
    assert pages.review_fields(page)["authors"] == ["Ann", "Bo"]
    doc = parse_html("<div><a href=1>x<p>y<a href=2>z</a></p></a></div>")
    assert [(a.get("href"), a.text()) for a in doc.find_all("a")] == [("1", "x"), ("1", "y"), ("2", "z")]
    assert [p.text() for p in doc.find_all("p")] == ["yz"]
    assert parse_html("<a>x<table><td><a>y</a></table></a>").find("a").text() == "xy"


def test_text_only_elements_hold_no_elements():
    for tag in ("textarea", "iframe", "xmp", "noembed", "noframes", "title"):
        page = review_page(paragraphs=("One.", f"<{tag}><hr><p>no</{tag}>Two.", "Three."), after_rule=())
        assert len(pages.review_fields(page)["paragraphs"]) == 3
        root = parse_html(page)
        assert parse_html(root.elems[0].outer_html()).text() == root.elems[0].text()
    assert parse_html("<textarea>a &amp; b</textarea>").text() == "a & b"
    assert parse_html("<iframe>a &amp; b</iframe>").text() == "a &amp; b"


def test_empty_comments():
    for comment in ("<!-->", "<!--->", "<!---->", "<!-- > -->", "<!-- x --!>"):
        assert parse_html(f"{comment}<p>kept</p><!-- gone -->").text() == "kept"
    assert parse_html("<!-- open <p>gone").text() == ""
