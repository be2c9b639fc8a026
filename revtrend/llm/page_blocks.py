"""The blocks of text of an HTML page, with what its markup says about them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

#: Elements that end a block of text where they begin and end. All others stand inside a line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Their content is no text to read.
UNREAD_TAGS = frozenset("script style head title noscript template svg math iframe object canvas audio video select textarea button datalist".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A new one ends the one before it.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
MAIN_TAGS = frozenset(["article", "main"])
SIDE_TAGS = frozenset(["nav", "aside", "footer", "menu", "dialog", "search"])
#: Words in a class, id or role that mark what surrounds an article.
SIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|side-?bar|aside|footer|masthead|comments?|respond|"
    r"repl(?:y|ies)|disqus|cookies?|consent|gdpr|notices?|alerts?|popup|modal|newsletter|subscri\w*|shar(?:e|ing)\w*|social|related|recommended|"
    r"widgets?|login|signup|search|toolbar|pag(?:er|ination)|copyright|legal|complementary|contentinfo)(?![a-z])"
)
MAIN_WORDS = re.compile(r"(?:^|[^a-z])(?:article|main|content|post|entry|story|body)(?![a-z])")
SENTENCE_END = re.compile(r"[.!?…。！？][\"'»”’)]*$")


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    depth: int
    side: bool  # marked as not belonging to the article
    wraps: bool  # that mark is void if the article turns out to lie inside
    main: bool
    holds_main: bool = False
    holds_main_word: bool = False
    chars: int = 0


class PageParser(HTMLParser):
    """Collects ``blocks``: the element each lies in, its text and its characters inside links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0, False, False, False)]
        self.open = [0]
        self.unread: list[str] = []
        self.parts: list[str] = []
        self.in_link, self.link_chars = False, 0
        self.blocks: list[tuple[int, str, int]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1], text, self.link_chars))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread:
            if tag in UNREAD_TAGS and tag == self.unread[-1]:
                self.unread.append(tag)
            elif tag == "body":
                self.unread = []  # a head that was never closed
            return
        if tag in UNREAD_TAGS:
            self.unread.append(tag)
            if tag not in ("script", "style", "template"):
                self.parts.append(" ")
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCK_TAGS:
            self.end_block()
            if tag in VOID_TAGS:
                return
            if tag in SELF_CLOSING:
                self.leave(SELF_CLOSING[tag], within={"table", "ul", "ol", "dl", "div", "section", "article"} - {tag})
            self.push(tag, attrs)

    def push(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = " ".join(re.sub(r"([a-z])([A-Z])", r"\1-\2", v) for k, v in attrs if k in ("class", "id", "role") and v).lower().replace("_", "-")
        hidden = any(k == "hidden" or k == "style" and v and re.search(r"display\s*:\s*none", v) for k, v in attrs)
        inside = any(self.elements[i].main for i in self.open)
        worded = bool(named) and bool(SIDE_WORDS.search(named))
        side = tag in SIDE_TAGS or hidden or (tag == "header" and not inside) or tag == "form" or worded
        main = not side and (tag in MAIN_TAGS or bool(named) and bool(MAIN_WORDS.search(named)))
        if main or tag == "h1":
            for i in self.open:
                self.elements[i].holds_main |= tag in MAIN_TAGS or tag == "h1"
                self.elements[i].holds_main_word = True
        wraps = side and not hidden and tag not in SIDE_TAGS and tag != "header"
        self.elements.append(Element(tag, self.open[-1], len(self.open), side, wraps, main))
        self.open.append(len(self.elements) - 1)

    def leave(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element among ``tags`` and all inside it, but none beyond one of ``within``."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]].tag
            if tag in tags:
                del self.open[at:]
                return
            if tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag == self.unread[-1]:
                self.unread.pop()
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            self.leave({tag})
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)
            if self.in_link:
                self.link_chars += len(data)


@dataclass
class Page:
    """The blocks of a page in order, one row of each array per block."""

    texts: list[str]
    features: np.ndarray
    marks: np.ndarray  # 1 inside an article, -1 inside what surrounds one, 0 unknown
    parents: list[int]
    elements: list[Element]


FEATURES = ["one", "in article", "beside article", "log words", "link share", "sentence", "heading"]


def parse_page(html: str) -> Page:
    """The text blocks of ``html``, which may be cut off or badly nested."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    for element, text, _ in parser.blocks:
        parser.elements[element].chars += len(text)
    for e in reversed(parser.elements[1:]):
        parser.elements[e.parent].chars += e.chars
    marks, half = [0] * len(parser.elements), parser.elements[0].chars / 2
    for i, e in enumerate(parser.elements[1:], 1):
        holds_article = e.holds_main or e.holds_main_word and e.chars > half
        beside = e.side and not (e.wraps and holds_article)
        marks[i] = -1 if beside or marks[e.parent] < 0 else 1 if e.main else marks[e.parent]
    texts = [text for _, text, _ in parser.blocks]
    at = [element for element, _, _ in parser.blocks]
    mark = np.array([marks[i] for i in at], dtype=np.int8)
    own = [
        [1, marks[i] > 0, marks[i] < 0, np.log1p(text.count(" ") + 1), min(1, links / len(text)), SENTENCE_END.search(text) is not None, parser.elements[i].tag in HEADINGS]
        for i, text, links in parser.blocks
    ]
    return Page(texts, np.array(own, dtype=float).reshape(-1, len(FEATURES)), mark, at, parser.elements)


def steps_between(elements: list[Element], a: int, b: int) -> int:
    """Elements to leave and enter on the way from one element to another."""
    steps = 0
    while a != b:
        if elements[a].depth >= elements[b].depth:
            a = elements[a].parent
        else:
            b = elements[b].parent
        steps += 1
    return steps
