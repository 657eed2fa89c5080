"""HTML parse of captured portal pages, run inside tasks.

Captured pages are HTML, not XML (unclosed ``<br>``, ``<td>`` and ``<tr>``
are common), so Spark's xpath functions cannot read them.  This module
builds a light element tree with the standard library's ``html.parser``,
closing implied end tags the way browsers do for the elements portals use,
and offers three extractors, one per page kind:

* :func:`search_page`  - summary links in document order and the Next test.
* :func:`table_values` - first-wins map from header label to cell text.
* :func:`comments`     - the four raw fields of every comment element.

Only raw values leave this module; every rule that can be written as a
Spark expression (stripping, 'None' markers, cutoffs) stays in Spark.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p>.
_CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog dir div dl fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre "
        "section table ul"
    ).split()
)
# End tags of these close nothing beyond the table they are in.
_TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())
# A stray end tag of a block closes nothing beyond these.
_CELLS = frozenset(("caption", "table", "td", "th"))
# A stray end tag of an inline element closes no block either.
_BLOCKS = _CLOSES_P | _TABLE_PARTS | frozenset(("body", "dd", "dt", "li"))
_HIDDEN = frozenset(("script", "style"))
_ASCII_WS = re.compile(r"[ \t\n\f\r]+")


class Node:
    """An element.  It does not refer to the one around it, so a tree's memory is
    free as soon as its page is done, not when cycles are next collected."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def classes(self):
        cls = self.attrs.get("class")
        return _ASCII_WS.split(cls.strip(" \t\n\f\r")) if cls else []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def _pop_to(self, tags, boundary):
        """Close the nearest open element in ``tags`` unless an element in
        ``boundary`` is met first."""
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                del self.stack[i:]
                return
            if t in boundary:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_P:
            self._pop_to(("p",), ("button", "table", "td", "th", "html", "body"))
        if tag == "li":
            self._pop_to(("li",), ("ul", "ol", "table"))
        elif tag in ("td", "th"):
            self._pop_to(("td", "th"), ("tr", "table"))
        elif tag == "tr":
            self._pop_to(("tr",), ("table", "tbody", "thead", "tfoot"))
        elif tag in ("tbody", "thead", "tfoot"):
            self._pop_to(("tbody", "thead", "tfoot"), ("table",))
        elif tag in ("dd", "dt"):
            self._pop_to(("dd", "dt"), ("dl",))
        elif tag == "option":
            self._pop_to(("option",), ("select",))
        elif tag == "a":
            # A link left open outside a block or cell still holds all of it.
            self._pop_to(("a",), _BLOCKS)
        node = Node(tag, {k: v for k, v in reversed(attrs)})
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
            return
        if tag in ("table", "html", "body"):
            boundary = ()
        elif tag in _TABLE_PARTS:
            boundary = ("table",)
        else:
            boundary = _CELLS if tag in _BLOCKS else _BLOCKS
        self._pop_to((tag,), boundary)

    def parse_marked_section(self, i, report=1):
        """``<![...]>`` has no meaning in HTML; browsers read it as a comment."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def iter_elements(node: Node):
    """Descendant elements of ``node`` in document order (pre-order)."""
    stack = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while stack:
        n = stack.pop()
        yield n
        kids = [c for c in n.children if isinstance(c, Node)]
        stack.extend(reversed(kids))


def text(node: Node) -> str:
    """Visible text: tags removed, entities decoded, <br> as a newline,
    no-break space as a space, script and style contents skipped."""
    out = []
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            out.append(n)
        elif n.tag == "br":
            out.append("\n")
        elif n.tag not in _HIDDEN:
            stack.extend(reversed(n.children))
    return "".join(out).replace("\xa0", " ")


def collapsed_text(node: Node) -> str:
    return " ".join(text(node).split())


def _resolved(page_url: str | None, href: str) -> str:
    """``href`` against the page URL, or as it is if it is no valid URL."""
    try:
        return urljoin(page_url, href) if page_url else href
    except ValueError:
        return href


def search_page(page_url: str | None, html: str):
    """Links of ``a`` elements with class token 'summaryLink', resolved against
    the page URL (NULL without href), and whether the first Next candidate is
    enabled."""
    root = parse(html)
    links = []
    next_node = None
    for n in iter_elements(root):
        if n.tag != "a":
            continue
        if "summaryLink" in n.classes():
            href = n.attrs.get("href")
            if href is None:
                links.append(None)
            else:
                href = href.strip(" \t\n\f\r")
                links.append(_resolved(page_url, href))
        if next_node is None:
            label = n.attrs.get("aria-label")
            if (label is not None and "Next" in label) or collapsed_text(n) == "Next":
                next_node = n
    has_next = next_node is not None and "disabled" not in (next_node.attrs.get("class") or "").lower()
    return links, has_next


def table_values(html: str) -> dict:
    """For every header label, the stripped text of the first ``td`` following
    its first ``th`` as a sibling; '' or no cell gives None."""
    root = parse(html)
    values = {}
    around = {id(c): n for n in (root, *iter_elements(root)) for c in n.children if isinstance(c, Node)}
    for n in iter_elements(root):
        if n.tag != "th":
            continue
        label = collapsed_text(n)
        if label in values:
            continue
        value = None
        sibs = around[id(n)].children
        for sib in sibs[sibs.index(n) + 1 :]:
            if isinstance(sib, Node) and sib.tag == "td":
                value = text(sib).strip() or None
                break
        values[label] = value
    return values


_DATE_LABEL = "Comment submitted date:"


def comments(html: str) -> list:
    """(text, address, stance, date) of every element with class token
    'comment', in document order; each the stripped visible text of the first
    matching descendant, None when absent."""
    root = parse(html)
    out = []
    for n in iter_elements(root):
        if "comment" not in n.classes():
            continue
        found = {}
        for d in iter_elements(n):
            cls = d.classes()
            for token in ("comment-text", "consultationAddress", "consultationStance"):
                if token not in found and token in cls:
                    found[token] = text(d).strip()
            if "date" not in found and d.tag == "h3":
                t = text(d)
                if _DATE_LABEL in t:
                    found["date"] = t.strip()
        out.append(
            (
                found.get("comment-text"),
                found.get("consultationAddress"),
                found.get("consultationStance"),
                found.get("date"),
            )
        )
    return out
