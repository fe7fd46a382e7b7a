"""Parse possibly malformed HTML into lines, one per text block, each with its tag count."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, all of which break a line. Containers group other blocks; boilerplate
# elements hold page furniture rather than the main content.
CONTAINER_TAGS = frozenset("html body main article section div center td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_OTHER_BLOCK_TAGS = frozenset(
    "p br hr pre blockquote address figure figcaption details summary hgroup fieldset legend "
    "ul ol li dl dt dd table caption thead tbody tfoot tr th".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
# Void elements, and elements whose content is not part of the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea label".split()
)
# Maps a start tag to the open blocks it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager "
    "header masthead banner footer contentinfo copyright legal "
    "sidebar aside complementary related recommended share sharing social "
    "notice alert cookie cookies consent gdpr popup modal dialog "
    "ad ads advert adverts advertisement advertising promo sponsor sponsored "
    "search login signup subscribe newsletter comment comments reply replies discussion "
    "disqus kommentar kommentare commentaires comentarios werbung publicite publicidad".split()
)
# Words that describe an element's position or layout rather than its purpose.
_LAYOUT_WORDS = frozenset(
    "site page main top bottom left right bar box list area wrap wrapper container section block "
    "widget links posts thread form slot unit buttons item body content user reader".split()
)
# Multipliers for the ratios within an element whose name is clearly boilerplate (`cookie-bar`),
# or only hints at it because it also contains unrelated words (`cookie-recipe`).
_NAMED_WEIGHT, _HINTED_WEIGHT = 0.005, 0.25
# A header inside an article may contain a teaser as well as bylines.
_ARTICLE_HEADER_WEIGHT = 0.5
# Classes such as `has-sidebar` and `tag-social` are modifiers and do not name the element's role.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_].*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines [`first`, `end`), with properties derived from its markup."""

    tag: str
    classes: str = ""
    parent: Element | None = None
    first: int = 0
    end: int = 0
    weight: float = 1
    unseen: bool = False
    link: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, with the number of tags since the previous line and of link characters."""

    text: str
    tags: int
    link_chars: int
    block: Element


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and block elements in document order. The first block is the root."""
    parser = _LineParser()
    # Browsers treat `<![...>` as a comment, but some versions of HTMLParser fail on it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._block = Element("html")
        self.blocks = [self._block]
        self.lines: list[Line] = []
        self._open = [self._block]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        if tag in _BLOCK_TAGS and tag != "br":
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_innermost()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open[-1].link:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        enclosing = self._open[-1]
        element = Element(
            tag, attributes.get("class", ""), self._block, len(self.lines)
        )
        element.link = enclosing.link or tag == "a" and "href" in attributes
        element.unseen = (
            enclosing.unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS:
            self._block = element
            self.blocks.append(element)
            element.weight = 0 if tag in _BOILERPLATE_TAGS else _weight(attributes)
            if tag == "header" and self._open_tags["article"]:
                element.weight = _ARTICLE_HEADER_WEIGHT
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._block:
            if not element.unseen:
                self._end_line()
            element.end = len(self.lines)
            self._block = element.parent

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._tags, min(self._link_chars, len(text)), self._block)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _weight(attributes: dict[str, str]) -> float:
    weight = 1
    for key in attributes.keys() & {"class", "id", "role"}:
        for name in attributes[key].split():
            words = {
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _DESCRIPTIVE_NAME_PATTERN.sub("", name)
                )
            }
            if words & _BOILERPLATE_WORDS:
                other_words = words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
                weight = min(weight, _HINTED_WEIGHT if other_words else _NAMED_WEIGHT)
    return weight


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
