"""A small, tolerant HTML tree for use inside Spark tasks.

Stored pages are parsed once per row with the standard library's html.parser;
the walkers below only collect text pieces (descriptions, labels, counts, price
candidates). Every rule applied to those pieces is a Spark expression elsewhere.
"""

from __future__ import annotations

import functools
import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have children or an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Node:
    """An element; `page` lists all elements of its page in document order, its descendants at `first` up to `last`."""

    __slots__ = ("tag", "attrs", "names", "children", "parent", "start", "end", "page", "first", "last")

    def __init__(self, tag, attrs, names, parent, start, page):
        self.tag = tag
        self.attrs = attrs
        self.names = names
        self.children = []
        self.parent = parent
        self.start = start
        self.end = self.last = None
        self.page = page
        page.append(self)
        self.first = len(page)

    # -- attributes
    def get(self, name, default=None):
        return self.attrs.get(name, default)

    def classes(self):
        return self.names

    def has_class(self, name):
        return name in self.names

    # -- traversal
    def iter(self):
        """Descendant elements in document order (not self)."""
        return iter(self.page[self.first:self.last])

    def find_all(self, pred):
        return [n for n in self.iter() if pred(n)]

    def find(self, pred):
        for n in self.iter():
            if pred(n):
                return n
        return None

    def strings(self):
        """Text nodes under this element, in order."""
        out = []
        stack = self.children[::-1]
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                out.append(c)
            else:
                stack.extend(c.children[::-1])
        return out

    def text_content(self):
        """All text, concatenated as written."""
        return "".join(self.strings())

    def text(self, sep=" "):
        """Text nodes each trimmed, empty ones dropped, joined by `sep`."""
        return sep.join(s for s in (x.strip() for x in self.strings()) if s)


class _Tree:
    """Elements as they open and close."""

    def __init__(self):
        self.page = []
        self.root = Node("#root", {}, [], None, 0, self.page)
        self.stack = [self.root]

    def open(self, tag, attrs, names, start, end, leaf):
        parent = self.stack[-1]
        node = Node(tag, attrs, names, parent, start, self.page)
        parent.children.append(node)
        if leaf:
            node.end, node.last = end, node.first
        else:
            self.stack.append(node)

    def close(self, tag, end):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                for n in stack[i:]:
                    n.end, n.last = end, len(self.page)
                del stack[i:]
                return

    def text(self, data):
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)

    def comment(self):
        self.stack[-1].children.append("")  # text after a comment is a text node of its own

    def finish(self, end):
        for n in self.stack:
            n.end, n.last = end, len(self.page)
        return self.root


def _attributes(attrs):
    found = {k: (v if v is not None else "") for k, v in attrs}
    return found, (found.get("class") or "").split()


class _TolerantParser(HTMLParser):
    """Fills a tree from any markup."""

    def __init__(self, source):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0, *(m.end() for m in re.finditer("\n", source))]
        self.tree = _Tree()

    def _offset(self):
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs, leaf=False):
        start = self._offset()
        self.tree.open(tag, *_attributes(attrs), start, start + len(self.get_starttag_text() or ""), leaf or tag in VOID)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs, leaf=True)

    def handle_endtag(self, tag):
        close = self.source.find(">", self._offset())
        self.tree.close(tag, close + 1 if close >= 0 else len(self.source))

    def handle_comment(self, data):
        self.tree.comment()

    def handle_data(self, data):
        self.tree.text(data)


#: Markup as most pages write it, with the text that follows: an end tag, a start tag, a comment or the document type.
_MARKUP = re.compile(
    r"""<(?:/([a-zA-Z][a-zA-Z0-9]*)>"""
    r"""|([a-zA-Z][a-zA-Z0-9]*(?:[ \t\n\r\f]+[^\s"'<>/=]+(?:="[^"]*"|='[^']*'|=[^\s"'<>/=`]+)?)*+[ \t\n\r\f]*+/?)>"""
    r"""|(!--(?!-?>)(?:[^-]|-(?!-))*+-->)"""
    r"""|![dD][oO][cC][tT][yY][pP][eE][^<>]*>)([^<]*)"""
)
#: Ends of the elements whose content is no markup.
_RAW_END = {tag: re.compile(rf"</\s*{tag}\s*>", re.I) for tag in HTMLParser.CDATA_CONTENT_ELEMENTS}


class _TagReader(HTMLParser):
    def handle_starttag(self, tag, attrs):
        self.read = (tag, *_attributes(attrs), tag in VOID)

    def handle_startendtag(self, tag, attrs):
        self.read = (tag, *_attributes(attrs), True)


@functools.lru_cache(maxsize=10_000)
def _start_tag(source):
    """Name, attributes, classes and whether nothing can be inside, of a start tag; pages repeat most of theirs."""
    reader = _TagReader()
    reader.feed(f"<{source}>")
    return reader.read


def _regular_tree(html: str):
    """The tree of a page whose markup is all of the usual forms; None for any other page."""
    tree, at, n = _Tree(), html.find("<"), len(html)
    at = n if at < 0 else at
    if at:
        tree.text(unescape(html[:at]))
    while at < n:
        m = _MARKUP.match(html, at)
        if m is None:
            return None
        closed, opened, comment, text = m.groups()
        end = m.start(4)
        if closed:
            tree.close(closed.lower(), end)
        elif opened:
            tag, attrs, names, leaf = _start_tag(opened)
            tree.open(tag, attrs, names, at, end, leaf)
            if tag in _RAW_END:
                raw = _RAW_END[tag].search(html, end)
                if leaf or raw is None:
                    return None
                if raw.start() > end:
                    tree.text(html[end:raw.start()])
                tree.close(tag, raw.end())
                at = html.find("<", raw.end())
                at = n if at < 0 else at
                if at > raw.end():
                    tree.text(unescape(html[raw.end():at]))
                continue
        elif comment:
            tree.comment()
        if text:
            tree.text(unescape(text) if "&" in text else text)
        at = m.end()
    return tree.finish(n)


def _tolerant_tree(html: str) -> Node:
    b = _TolerantParser(html)
    try:
        b.feed(html)
        b.close()
    except Exception:
        pass
    return b.tree.finish(len(html))


def parse(html: str) -> Node:
    """Parse a page into a tree; malformed markup never raises."""
    return _regular_tree(html or "") or _tolerant_tree(html or "")


def tag_is(name):
    return lambda n: n.tag == name


def has_class(name, tag=None):
    return lambda n: (tag is None or n.tag == tag) and n.has_class(name)


def class_contains(part, tag=None):
    return lambda n: (tag is None or n.tag == tag) and part in (n.get("class") or "")


def attr_is(attr, value, tag=None):
    return lambda n: (tag is None or n.tag == tag) and n.get(attr) == value


def _has_ancestors(node: Node, root: Node, preds) -> bool:
    """True when `preds` (outermost first) match ancestors of `node` below or at `root`, in order."""
    need = list(preds)
    cur = node.parent
    while need and cur is not None:
        if need[-1](cur):
            need.pop()
        if cur is root:
            break
        cur = cur.parent
    return not need


def select_chain(root: Node, *preds, nodes=None) -> list:
    """Elements matching a descendant chain of predicates (like 'a b c'), in page order.

    `nodes` may pass root's descendants already listed, to walk a subtree once.
    """
    nodes = list(root.iter()) if nodes is None else nodes
    last, outer = preds[-1], preds[:-1]
    return [n for n in nodes if last(n) and (not outer or _has_ancestors(n, root, outer))]


def first_text(root: Node, *preds, sep=" ", nodes=None):
    nodes = list(root.iter()) if nodes is None else nodes
    last, outer = preds[-1], preds[:-1]
    for n in nodes:
        if last(n) and (not outer or _has_ancestors(n, root, outer)):
            return n.text(sep)
    return None


# ------------------------------------------------------------------ profile pages

def profile_page_parts(html: str) -> dict:
    """Text pieces of a stored profile page; see operators.extract for the rules on them."""
    root = parse(html)
    desc = root.find(lambda n: n.get("id") == "perfume-description-content")
    rv = root.find(lambda n: n.get("itemprop") == "ratingValue")
    rc = root.find(lambda n: n.get("itemprop") == "ratingCount")
    tiers = []
    for cont in root.find_all(has_class("pyramid-level-container", "div"))[:3]:
        labels = [s.text_content().strip() for s in cont.find_all(class_contains("pyramid-note-label", "span"))]
        tiers.append([x for x in labels if x])
    accords = None
    h6 = root.find(lambda n: n.tag == "h6" and "main accords" in n.text_content().lower())
    if h6 is not None and h6.parent is not None:
        sibs = h6.parent.children
        idx = next(i for i, c in enumerate(sibs) if c is h6)
        div = next((c for c in sibs[idx + 1:] if isinstance(c, Node) and c.tag == "div"), None)
        if div is not None:
            accords = [s.text_content().strip() for s in div.find_all(has_class("truncate", "span"))]
    perfumers = []
    for a in root.find_all(lambda n: n.tag == "a" and (n.get("href") or "").startswith("/noses/")):
        span = a.find(tag_is("span"))
        perfumers.append((span if span is not None else a).text_content().strip())
    widgets = []
    for w in root.find_all(has_class("tw-rating-card")):
        lab = w.find(has_class("tw-rating-card-label"))
        blocks = []
        for b in w.find_all(lambda n: n.tag == "div" and n.has_class("flex-col") and n.has_class("items-center")):
            labels = [c.text_content().strip().lower() for c in b.children if isinstance(c, Node) and c.tag == "span"]
            cnt = b.find(has_class("tabular-nums", "span"))
            blocks.append({"labels": labels, "count": cnt.text_content() if cnt is not None else None})
        widgets.append({"label": lab.text_content() if lab is not None else None, "blocks": blocks})
    return {
        "description": desc.text_content() if desc is not None else None,
        "page_text": root.text_content(),
        "rating_value": rv.text_content().strip() if rv is not None else None,
        "rating_count": rc.text_content().strip() if rc is not None else None,
        "tiers": tiers,
        "accords": accords,
        "perfumers": perfumers,
        "widgets": widgets,
    }


# ------------------------------------------------------------------ search pages

RECIPE = attr_is("data-cy", "price-recipe", "div")
SECONDARY = attr_is("data-cy", "secondary-offer-recipe", "div")
PRICE, OFFSCREEN = has_class("a-price", "span"), has_class("a-offscreen", "span")


def _title(card, nodes):
    h2 = next((n for n in nodes if n.tag == "h2"), None)
    return h2.text() if h2 is not None else None


def _price_candidates(card, nodes):
    secondary = next((n for n in nodes if SECONDARY(n)), None)
    shown = [first_text(card, RECIPE, PRICE, OFFSCREEN, nodes=nodes)]
    if secondary is None:
        shown.append(first_text(card, PRICE, OFFSCREEN, nodes=nodes))
    others = [] if secondary is None else [n.text() for n in secondary.find_all(has_class("a-color-base", "span"))]
    return [x for x in shown if x is not None] + others + [n.text() for n in nodes if OFFSCREEN(n)]


def _first_a_price(card, nodes):
    price = next((n for n in nodes if n.has_class("a-price")), None)
    return price.text() if price is not None else None


def _size_badges(card, nodes):
    spans = [n for n in nodes if n.tag == "span"]
    found = [n for n in spans if n.has_class("s-background-color-platinum")] + [n for n in spans if "size-badge" in (n.get("class") or "")]
    return [n.text() for n in found + select_chain(card, attr_is("data-cy", "title-recipe", "div"), tag_is("span"), nodes=spans)]


def _title_raw(card, nodes):
    return first_text(card, tag_is("h2"), tag_is("span"), sep="", nodes=nodes)


def _stars(card, nodes):
    for chain in (
        (lambda n: n.tag == "i" and n.has_class("a-icon-star-small"), has_class("a-icon-alt", "span")),
        (has_class("a-icon-alt", "span"),),
        (lambda n: n.tag == "i" and "a-star" in (n.get("class") or ""), tag_is("span")),
    ):
        text = first_text(card, *chain, sep="", nodes=nodes)
        if text is not None:
            return [text]
    return []


def _reviews(card, nodes):
    return [first_text(card, *chain, sep="", nodes=nodes) for chain in (
        (lambda n: n.tag == "a" and "#customerReviews" in (n.get("href") or ""), has_class("a-size-base", "span")),
        (lambda n: n.tag == "span" and n.has_class("a-size-base") and n.has_class("s-underline-text"),),
        (lambda n: n.tag == "a" and n.has_class("a-link-normal"), has_class("a-size-base", "span")),
    )]


#: How each text piece of a card is read from the card's element and the elements in it.
CARD_PIECES = {
    "title": _title,
    "card_text": lambda card, nodes: card.text(),
    "price_candidates": _price_candidates,
    "first_a_price": _first_a_price,
    "size_badges": _size_badges,
    "title_raw": _title_raw,
    "stars": _stars,
    "reviews": _reviews,
}


def search_page_cards(html: str, max_cards: int = 60, pieces: list | None = None) -> list:
    """Text pieces (all, or those named) of the first `max_cards` result cards of a stored search page."""
    pieces = ["card_html", *CARD_PIECES] if pieces is None else pieces
    out = []
    for card in parse(html).find_all(lambda n: n.get("data-component-type") == "s-search-result")[:max_cards]:
        nodes = list(card.iter())
        own = {p: html[card.start:card.end] if p == "card_html" else CARD_PIECES[p](card, nodes) for p in pieces}
        out.append({"position": len(out), **own})
    return out
