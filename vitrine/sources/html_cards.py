"""Product cards of one search-result page, parsed with the standard library.

This is plain Python that runs inside Spark tasks (see
:mod:`vitrine.sources.pages`). It builds a light element tree that tolerates
real-world HTML: void elements never hold children, an end tag closes every
element opened after its match, an unmatched end tag is ignored, and an
element left open closes at its parent's end. Entities are decoded.

Most markup is plain: end tags, and start tags whose attributes stand in double
quotes. One expression reads it; all other markup goes to the standard parser.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

CARD_CLASS = "ui-search-result__wrapper"
NEXT_CLASS = "andes-pagination__button--next"
DISABLED_CLASS = "andes-pagination__button--disabled"
FRACTION = "andes-money-amount__fraction"

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A plain tag and the text after it: name of an end tag, or name and attributes of a
# start tag. Elements whose content isn't markup are left to the standard parser.
PLAIN_TAG = re.compile(
    r'<(?:/([a-zA-Z][a-zA-Z0-9-]*)'
    r'|(?!(?i:script|style|textarea|title|iframe|xmp|noembed|noframes|noscript|plaintext)[ >])'
    r'([a-zA-Z][a-zA-Z0-9-]*)((?: [a-zA-Z][a-zA-Z0-9_:-]*="[^"]*")*))>([^<]*)'
)
ATTRIBUTE = re.compile(r' ([^ =]+)="([^"]*)"')

# Card fields read from a text node: alternatives of (tag or None, class),
# tried in order; the first non-empty text wins.
TEXT_FIELDS = {
    "name": (("h2", "poly-component__title"), ("a", "poly-component__title"), ("h2", "ui-search-item__title")),
    "brand": ((None, "poly-component__brand"), ("span", "ui-search-item__brand-discoverability")),
    "seller": (("span", "poly-component__seller"),),
}

# Money fields: a fraction element inside a container of this class; the
# last alternative takes any money amount that is not the previous price.
OLD_PRICE = ("andes-money-amount--previous",)
NEW_PRICE = ("andes-money-amount--current", "poly-price__current", None)
AMOUNT = "andes-money-amount"
PREVIOUS = "andes-money-amount--previous"

LABEL = ("span", "poly-phrase-label")
LINKS = (("a", "poly-component__title"), ("a", "ui-search-link"))


class Element:
    """One element: its tag, class tokens, link target, children and parent."""

    __slots__ = ("tag", "classes", "href", "children", "parent")

    def __init__(self, tag: str, classes: frozenset, href: str | None, parent: Element | None):
        self.tag = tag
        self.classes = classes
        self.href = href
        self.children: list = []
        self.parent = parent

    def iter(self):
        """This element and its descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def first_text(self) -> str | None:
        for c in self.children:
            if isinstance(c, str):
                return c
        return None

    def texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]

    def matches(self, tag: str | None, cls: str) -> bool:
        return cls in self.classes and (tag is None or self.tag == tag)


def _class_and_link(attrs: list) -> tuple[frozenset, str | None]:
    """Class tokens and link target among an element's attributes; the first of a name counts."""
    cls = href = None
    for key, value in attrs:
        if key == "class" and cls is None:
            cls = value
        elif key == "href" and href is None:
            href = value if value is not None else ""
    return frozenset(cls.split()) if cls else frozenset(), href


def _plain_attributes(text: str) -> tuple[frozenset, str | None]:
    return _class_and_link([(key.lower(), unescape(value)) for key, value in ATTRIBUTE.findall(text)])


# The same classes come again and again, links don't.
_repeated_attributes = lru_cache(maxsize=1024)(_plain_attributes)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", frozenset(), None, None)
        self.stack = [self.root]

    def read(self, html: str) -> None:
        """Read a whole page."""
        at, size, plain_tag = 0, len(html), PLAIN_TAG.match
        while at < size:
            plain = plain_tag(html, at)
            if plain:
                closed, tag, attrs, text = plain.groups()
                if closed:
                    self.handle_endtag(closed.lower())
                else:
                    self.open_element(tag.lower(), *(_plain_attributes if "href" in attrs else _repeated_attributes)(attrs))
                at = plain.end()
            elif html[at] == "<":
                at, text = self._read_other(html, at), ""
            else:
                end = html.find("<", at)
                end = size if end < 0 else end
                text, at = html[at:end], end
            if text:
                self.handle_data(unescape(text) if "&" in text else text)
        self.close()

    def _read_other(self, html: str, at: int) -> int:
        """Let the standard parser read on until it waits for nothing; where that is."""
        end = html.find(">", at) + 1 or len(html)
        if html[at + 1 : at + 2].isalpha() and any(html.count(quote, at, end) % 2 for quote in "\"'"):
            end = len(html)  # a quote left open may reach anywhere
        while at < len(html):
            self.feed(html[at:end])
            at = end
            if not self.rawdata and self.cdata_elem is None:
                break
            # What it waits for may be far, so each step is as long as all before.
            end = html.find(">", at + len(self.rawdata)) + 1 or len(html)
        return at

    def open_element(self, tag: str, classes: frozenset, href: str | None) -> None:
        node = Element(tag, classes, href, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self.open_element(tag, *_class_and_link(attrs))

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, *_class_and_link(attrs), self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if data:
            children = self.stack[-1].children
            if children and isinstance(children[-1], str):
                children[-1] += data
            else:
                children.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.read(html)
    return builder.root


def _first_text(nodes: list[Element], alternatives) -> str | None:
    for tag, cls in alternatives:
        for node in nodes:
            if node.matches(tag, cls):
                text = node.first_text()
                if text:
                    return text
                break
    return None


def _inside(node: Element, card: Element, test) -> bool:
    """Whether an ancestor of ``node`` within the card passes ``test``."""
    p = node.parent
    while p is not None:
        if test(p):
            return True
        if p is card:
            return False
        p = p.parent
    return False


def _container_test(container: str | None):
    """Test for a price container; None means any amount but the previous one."""
    if container is None:
        def test(p: Element) -> bool:
            return AMOUNT in p.classes and PREVIOUS not in p.classes
    else:
        def test(p: Element) -> bool:
            return container in p.classes
    return test


def _price(card: Element, nodes: list[Element], containers) -> str | None:
    fractions = [n for n in nodes if FRACTION in n.classes]
    for container in containers:
        test = _container_test(container)
        for node in fractions:
            if _inside(node, card, test):
                text = node.first_text()
                if text:
                    return text
                break
    return None


def _url(nodes: list[Element]) -> str | None:
    for tag, cls in LINKS:
        for node in nodes:
            if node.matches(tag, cls):
                href = node.href
                if href:
                    return href
                break
    return None


def card_fields(card: Element) -> dict:
    """The eight raw fields of one card (text, or None)."""
    nodes = [n for n in card.iter() if n is not card]
    labels = [t for n in nodes if n.matches(*LABEL) for t in n.texts()]
    out = {field: _first_text(nodes, alts) for field, alts in TEXT_FIELDS.items()}
    out["reviews_rating_number"] = labels[0] if labels else None
    out["sales_bucket"] = labels[-1] if labels else None
    out["old_money"] = _price(card, nodes, OLD_PRICE)
    out["new_money"] = _price(card, nodes, NEW_PRICE)
    out["url"] = _url(nodes)
    return out


def parse_page(html: str | None) -> tuple[bool, list[dict]]:
    """``(has_next, cards)`` of one page; a missing page has neither."""
    if html is None:
        return False, []
    root = parse_html(html)
    cards, has_next = [], False
    for node in root.iter():
        if CARD_CLASS in node.classes:
            cards.append(card_fields(node))
        if node.tag == "li" and NEXT_CLASS in node.classes and DISABLED_CLASS not in node.classes:
            has_next = True
    return has_next, cards
