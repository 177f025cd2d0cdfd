"""A small HTML tree and selector helper used inside Arrow-batched UDFs.

Pages are tokenised with one compiled regular expression (comments, doctype,
start and end tags; text and attribute values are entity-decoded with
``html.unescape``) and assembled into a tree with the HTML5 rules that matter
for saved pages: void elements take no children, an open ``<p>`` closes when a block
starts, ``<li>`` closes an open ``<li>``, a stray ``</p>`` yields an empty
paragraph, and end tags that match nothing in their scope are ignored: that of an
inline element never closes a block.  A link closes the link that is still open, and
elements such as ``<textarea>`` hold text only.  Selectors match a tag name and a whole class
token and return matches in document order.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from html import escape, unescape
from html.entities import html5

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> (HTML5 "in body" insertion mode).
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav "
        "ol p pre section summary table ul li dd dt"
    ).split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that bound the search for an open <p> or <li> to close.
P_SCOPE = frozenset("applet caption html table td th marquee object template button".split())
BLOCK_SCOPE = P_SCOPE - {"button"}
LI_SCOPE = P_SCOPE | {"ol", "ul"}
HIDDEN_TEXT = frozenset(("script", "style"))
# Elements whose content is text up to their own end tag: as it stands, or with character references.
RAW_TEXT = HIDDEN_TEXT | frozenset("iframe noembed noframes xmp".split())
TEXT_ONLY = RAW_TEXT | {"textarea", "title"}
# Elements whose end tag closes them across any open inline elements.
BLOCKS = CLOSES_P | P_SCOPE | frozenset("body head li listing".split())
# Elements that the end tag of an inline element does not reach past.
SPECIAL = BLOCKS | VOID | TEXT_ONLY | frozenset(
    "colgroup frame frameset noscript plaintext select tbody tfoot thead tr".split()
)
# Elements in which a new <li> leaves the open one outside alone.
LI_BARRIERS = SPECIAL - {"li", "address", "div", "p"}

NO_CLASSES: frozenset = frozenset()


class Node:
    __slots__ = ("tag", "attrs", "children", "elems", "cls", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.elems: list = []
        value = attrs.get("class")
        self.cls = frozenset(value.split()) if value else NO_CLASSES
        self.parent = parent

    # -- text and attributes -------------------------------------------------
    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in HIDDEN_TEXT or node is self:
                stack.extend(reversed(node.children))
        return "".join(out)

    def get(self, name: str):
        return self.attrs.get(name)

    def classes(self) -> frozenset:
        return self.cls

    # -- selection ----------------------------------------------------------
    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = self.elems[::-1]
        while stack:
            node = stack.pop()
            yield node
            if node.elems:
                stack.extend(node.elems[::-1])

    def find_all(self, tags, cls: str | None = None, id_: str | None = None):
        if isinstance(tags, str):
            tags = (tags,)
        for node in self.iter():
            if tags and node.tag not in tags:
                continue
            if cls is not None and cls not in node.cls:
                continue
            if id_ is not None and node.attrs.get("id") != id_:
                continue
            yield node

    def find(self, tags, cls: str | None = None, id_: str | None = None) -> "Node | None":
        return next(self.find_all(tags, cls, id_), None)

    # -- serialisation --------------------------------------------------------
    def outer_html(self) -> str:
        out: list[str] = []
        todo: list = [self]
        while todo:
            item = todo.pop()
            if isinstance(item, str):
                out.append(item)
                continue
            attrs = "".join(f' {k}="{escape(v, quote=True)}"' for k, v in item.attrs.items())
            out.append(f"<{item.tag}{attrs}>")
            if item.tag in VOID:
                continue
            todo.append(f"</{item.tag}>")
            for child in reversed(item.children):
                plain = isinstance(child, str) and item.tag not in RAW_TEXT
                todo.append(escape(child, quote=False) if plain else child)
        return "".join(out)


class Outline:
    """The elements of a subtree by ``tag`` and ``tag.class``, gathered in one walk.

    Elements are numbered in document order, the top one being 0, so the elements
    inside another are those of a range of numbers.  A search inside ``None``, an
    element that was not found, gives ``None``.
    """

    def __init__(self, top: Node):
        self.nodes = [top, *top.iter()]
        self.places: dict[str, list[int]] = defaultdict(list)
        number = {}
        for place, node in enumerate(self.nodes):
            number[node] = place
            self.places[node.tag].append(place)
            for token in node.cls:
                self.places[f"{node.tag}.{token}"].append(place)
        self.last = list(range(len(self.nodes)))
        for place in range(len(self.nodes) - 1, -1, -1):
            if inner := self.nodes[place].elems:
                self.last[place] = self.last[number[inner[-1]]]

    def inside(self, kind: str, holder: int | None = 0) -> list[int] | None:
        if holder is None:
            return None
        places = self.places.get(kind, [])
        return places[bisect_right(places, holder) : bisect_right(places, self.last[holder])]

    def first(self, kind: str, holder: int | None = 0) -> int | None:
        return next(iter(self.inside(kind, holder) or ()), None)

    def text(self, place: int | None) -> str | None:
        return None if place is None else self.nodes[place].text()

    def texts(self, places: list[int] | None) -> list[str] | None:
        return None if places is None else [self.nodes[p].text() for p in places]

    def attribute(self, name: str, place: int | None) -> str | None:
        return None if place is None else self.nodes[place].attrs.get(name)


_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|$))"
    r"|<![^>]*>?"
    r"|<\?[^>]*>?"
    r"|<(/?)([A-Za-z][^\t\n\f\r />]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S,
)
_ATTR = re.compile(
    r"([^\t\n\f\r />\"'=][^\t\n\f\r />\"'=]*)"
    r"(?:[\t\n\f\r ]*=[\t\n\f\r ]*(?:\"([^\"]*)\"|'([^']*)'|([^\t\n\f\r >]*)))?"
)

# In attribute values, a name without semicolon counts only if neither "=" nor a letter or digit follows.
_REFERENCE = re.compile(r"&(?:#\w+;?|([A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=]))))")


def _attribute_value(text: str) -> str:
    """The value with its character references decoded, so that ``?a=1&copy=2`` stays as it is."""
    if "&" not in text:
        return text
    return _REFERENCE.sub(lambda m: m[0] if m[1] and m[1] not in html5 else unescape(m[0]), text)


def _attrs(text: str) -> dict:
    """Attributes by name, not to be changed: elements with the same short text share them."""
    return _short_attrs(text) if len(text) < 80 else _read_attrs(text)


def _read_attrs(text: str) -> dict:
    out: dict = {}
    if not text or text.isspace():
        return out
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name in out:
            continue
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4)
        out[name] = "" if value is None else _attribute_value(value)
    return out


# Pages repeat few start tags many times.
_short_attrs = lru_cache(maxsize=2048)(_read_attrs)


class _TreeBuilder:
    def __init__(self):
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _in_scope(self, tag: str, scope: frozenset) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.stack[i].tag
            if name == tag:
                return i
            if name in scope:
                return -1
        return -1

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _end_open_link(self) -> None:
        """Close an open ``<a>``.  A block inside it moves out, and a copy of the link
        keeps what the block holds so far."""
        i = self._in_scope("a", BLOCK_SCOPE)
        if i < 0:
            return
        link = self.stack[i]
        at = next((k for k in range(i + 1, len(self.stack)) if self.stack[k].tag in SPECIAL), None)
        if at is None:
            self._close_to(i)
            return
        block, copy = self.stack[at], Node("a", link.attrs, self.stack[at])
        for held in (block.parent.children, block.parent.elems):
            held.remove(block)
        copy.children, copy.elems = block.children, block.elems
        for child in copy.elems:
            child.parent = copy
        block.children, block.elems, block.parent = [copy], [copy], link.parent
        link.parent.children.append(block)
        link.parent.elems.append(block)
        del self.stack[i:at]

    def start(self, tag: str, attrs: dict) -> Node:
        if tag in CLOSES_P:
            i = self._in_scope("p", P_SCOPE)
            if i > 0:
                self._close_to(i)
        if tag == "li":
            i = self._in_scope("li", LI_BARRIERS)
            if i > 0:
                self._close_to(i)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        if tag == "a":
            self._end_open_link()
        parent = self.stack[-1]
        node = Node(tag, attrs, parent)
        parent.children.append(node)
        parent.elems.append(node)
        if tag not in VOID:
            self.stack.append(node)
        return node

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and self._in_scope("p", P_SCOPE) < 0):
            self.start(tag, {})
            if tag == "br":
                return
        if tag in HEADINGS:
            i = max(self._in_scope(h, BLOCK_SCOPE) for h in HEADINGS)
        else:
            scope = {"p": P_SCOPE, "li": LI_SCOPE}.get(tag, BLOCK_SCOPE if tag in BLOCKS else SPECIAL)
            i = self._in_scope(tag, scope)
        if i > 0:
            self._close_to(i)

    def text(self, data: str) -> None:
        if not data:
            return
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data
        else:
            parent.children.append(data)

    def feed(self, html: str, enough: Callable[[Node], bool] | None = None) -> None:
        """Add the elements and texts of ``html``, up to the first element that is ``enough``."""
        pos = 0
        n = len(html)
        while pos < n:
            m = _TOKEN.search(html, pos)
            if m is None:
                break
            if m.start() > pos:
                chunk = html[pos:m.start()]
                self.text(unescape(chunk) if "&" in chunk else chunk)
            pos = m.end()
            tag = m.group(2)
            if tag is None:
                continue
            tag = tag.lower()
            if m.group(1):
                self.end(tag)
                continue
            node = self.start(tag, _attrs(m.group(3)))
            if enough and enough(node):
                return
            if tag in TEXT_ONLY:
                close = re.compile(rf"</{tag}[\t\n\f\r />]", re.I).search(html, pos)
                stop = close.start() if close else n
                content = html[pos:stop]
                self.text(content if tag in RAW_TEXT else unescape(content))
                self.end(tag)
                if close is None:
                    return
                gt = html.find(">", close.end() - 1)
                pos = n if gt < 0 else gt + 1
        if pos < n:
            tail = html[pos:]
            self.text(unescape(tail) if "&" in tail else tail)


def parse_html(html: str | None) -> Node:
    """Parse a document (or fragment) into a tree rooted at a ``#document`` node."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
    return builder.root


def has_element_within(html: str | None, outer_id: str, inner_class: str | None) -> bool:
    """True when an element with id ``outer_id`` exists and, if ``inner_class`` is
    given, contains an element carrying that class token."""
    if not html or outer_id not in html or (inner_class and inner_class not in html):
        return False

    def settles(node: Node) -> bool:
        """Whatever follows, ``node`` stays where it is.  Only an open link can still let go of what it holds."""
        if inner_class is None:
            return node.attrs.get("id") == outer_id
        if inner_class not in node.cls:
            return False
        inside = False
        while node := node.parent:
            if node.tag == "a":
                return False
            inside = inside or node.attrs.get("id") == outer_id
        return inside

    builder = _TreeBuilder()
    builder.feed(html, settles)
    return any(
        inner_class is None or outer.find((), cls=inner_class) for outer in builder.root.find_all((), id_=outer_id)
    )
