"""Parse an HTML page into text blocks and scored candidate containers for its main content."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture
    q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist dialog iframe noembed noframes noscript object script select
    style svg template textarea title video""".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav search".split())
_IMPLIED_TAGS = frozenset("html head body".split())
# Open elements that a start tag implicitly closes, innermost first, after any open paragraph.
_IMPLIED_END_TAGS = {"li": ["li"], "dd": ["dd", "dt"], "dt": ["dd", "dt"]}
_IMPLIED_END_TAGS |= {"td": ["td", "th"], "th": ["td", "th"], "tr": ["td", "th", "tr"]}

# Keywords matched against class names, ids and ARIA roles.
_ADVERT_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog discussion footer gdpr header masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo rail recommended related
    replies reply search share sharing side sidebar signup social sponsor subscribe toolbar topbar
    widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Class names that describe a state or a topic rather than the element, such as "has-sidebar".
_MODIFIER_PATTERN = re.compile(
    r"^(?:has|is|no|with|tag|category|author)[-_]|[-_](?:with|and|has)[-_]"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER_PATTERN = re.compile(r"\d+")
# Truncate character references: eight digits exceed Unicode, and int() rejects thousands of digits.
_CODE_POINT_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A container's own text counts in full and each nested level decays by this factor, so the
# innermost container around the article wins. Bonuses let an ancestor with the title outscore it.
_DECAY = 0.6
_TAG_BONUS = {"article": 2.0, "main": 1.5}
_NAME_BONUS = 1.3
_TITLE_BONUS = 2.5

# Minimum link count and link density for an element to be classified as a menu.
_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.8


class Outline(NamedTuple):
    """A page's text blocks in reading order, without boilerplate such as menus, ads and comments.

    Each container is (path, first block index, block count, score). A path lists the tag and
    classes of each element from the body down, with numbers masked. Paths are hashed, and the best
    container's path is also provided as a readable selector.
    """

    blocks: list[str]
    containers: list[tuple[int, int, int, float]]
    best_path: int | None
    best_selector: str | None


@dataclass(eq=False)
class _Element:
    tag: str
    step: str
    parent: "_Element | None" = None
    first: int = 0
    stop: int = 0
    named: bool = False
    bonus: float = 1.0
    furniture: bool = False
    landmark: bool = False
    titled: bool = False
    links: int = 0
    linked_chars: int = 0
    plain_chars: int = 0
    chars_with_furniture: int = 0
    mass: float = 0.0
    path: int = 0

    def is_container(self) -> bool:
        is_paragraph = (
            self.tag == "div" and not self.named and self.stop - self.first <= 1
        )
        return (self.tag in _CONTAINER_TAGS or "-" in self.tag) and not is_paragraph


class _OpenTag(NamedTuple):
    tag: str
    element: _Element
    block_at: int
    unread: bool
    linked: bool


class _OutlineParser(HTMLParser):
    """Collect text blocks and block-level elements, implicitly closing unclosed tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("body", "body")]
        self.blocks: list[tuple[str, _Element]] = []
        self._stack = [_OpenTag("body", self.elements[0], 0, False, False)]
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._linked_chars = 0
        self._seen_article = False

    def read(self, html: str) -> None:
        # Drop a truncated final tag: it is not text, and the parser would retry it at every "<".
        if truncated_tag := _TAG_START_PATTERN.search(html, html.rfind(">") + 1):
            html = html[: truncated_tag.start()]
        self.feed(_CODE_POINT_PATTERN.sub(r"&#\1", html))
        self.close()
        self._close_from(1)
        self._end_block()
        self.elements[0].stop = len(self.blocks)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The standard parser fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].unread:
                self._end_block()
            return
        if tag == "a":
            self.handle_endtag("a")
        attributes = {name: value or "" for name, value in attrs}
        classes = [
            name
            for name in attributes.get("class", "").split()
            if not _MODIFIER_PATTERN.search(name)
        ]
        names = " ".join(
            [*classes, attributes.get("id", ""), attributes.get("role", "")]
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if is_block:
            for tag_to_close in ["p", *_IMPLIED_END_TAGS.get(tag, ())]:
                if self._stack[self._stack[-1].block_at].tag == tag_to_close:
                    self._close_from(self._stack[-1].block_at)
        _, element, block_index, is_skipped, in_link = self._stack[-1]
        is_skipped = is_skipped or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        is_skipped = is_skipped or (
            not is_block and not words.isdisjoint(_ADVERT_WORDS)
        )
        if is_block and not is_skipped:
            self._end_block()
            element = self._add_element(tag, classes, words, element)
        is_link = tag == "a" and "href" in attributes
        element.links += is_link
        block_index = block_index if tag in _INLINE_TAGS else len(self._stack)
        self._open_at[tag].append(len(self._stack))
        self._stack.append(
            _OpenTag(tag, element, block_index, is_skipped, in_link or is_link)
        )

    def handle_endtag(self, tag: str) -> None:
        depths = self._open_at[tag]
        if depths and (
            tag not in _INLINE_TAGS or depths[-1] > self._stack[-1].block_at
        ):
            self._close_from(depths[-1])
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._text.append(data)
            self._linked_chars += len(data.strip()) if self._stack[-1].linked else 0

    def _add_element(
        self, tag: str, classes: list[str], words: set[str], parent: _Element
    ) -> _Element:
        step = ".".join(
            [tag, *sorted({_NUMBER_PATTERN.sub("#", name.lower()) for name in classes})]
        )
        element = _Element(tag, step, parent, len(self.blocks), named=bool(words))
        is_content = not words.isdisjoint(_CONTENT_WORDS)
        boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        in_article = self._open_at["article"] or self._open_at["main"]
        if in_article or (is_content and "main" not in words):
            # Here a header holds the article's title, not the site's.
            boilerplate_hints.discard("header")
        element.furniture = bool(boilerplate_hints)
        element.bonus = _TAG_BONUS.get(tag, _NAME_BONUS if is_content else 1.0)
        element.landmark = tag == "main" or (
            tag == "article" and not self._seen_article
        )
        self._seen_article |= tag == "article"
        self.elements.append(element)
        return element

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1].element
            if element is not self._stack[-2].element:
                self._end_block()
                element.stop = len(self.blocks)
            self._open_at[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if not self._text:
            return
        # bytes.split() only splits on ASCII whitespace, so non-breaking spaces are preserved.
        text = b" ".join("".join(self._text).encode().split()).decode()
        if text.strip():
            element = self._stack[-1].element
            linked_chars = min(self._linked_chars, len(text))
            element.linked_chars += linked_chars
            element.plain_chars += len(text) - linked_chars
            element.titled |= element.tag == "h1" and not linked_chars
            self.blocks.append((text, element))
        self._text, self._linked_chars = [], 0


def outline(html: str) -> Outline:
    """Parse a page into an :class:`Outline` in linear time, regardless of nesting depth."""
    parser = _OutlineParser()
    parser.read(html)
    _roll_up_text_counts(parser.elements)
    scores = {}
    for element in parser.elements:
        parent = element.parent or element
        element.path = xxh64_intdigest(element.step.encode(), parent.path) >> 1
        element.furniture |= parent.furniture
        if element.is_container() and not element.furniture:
            scores[element] = (
                element.mass * element.bonus * (_TITLE_BONUS if element.titled else 1)
            )
    best = max(scores, key=scores.get)
    blocks = [text for text, element in parser.blocks if not element.furniture]
    offsets = [
        0,
        *accumulate(int(not element.furniture) for _, element in parser.blocks),
    ]
    containers = [
        (
            element.path,
            offsets[element.first],
            offsets[element.stop] - offsets[element.first],
            score,
        )
        for element, score in scores.items()
    ]
    path_and_selector = (
        (best.path, _build_selector(best)) if scores[best] else (None, None)
    )
    return Outline(blocks, containers, *path_and_selector)


def _roll_up_text_counts(elements: list[_Element]) -> None:
    """Aggregate text counts bottom-up, classifying boilerplate (``furniture``) in the same pass."""
    page_chars = sum(element.plain_chars for element in elements)
    has_landmark = any(element.landmark or element.titled for element in elements)
    for element in elements:
        element.mass = element.chars_with_furniture = element.plain_chars
    for element in reversed(elements[1:]):
        parent = element.parent
        total_chars = element.linked_chars + element.plain_chars
        element.landmark |= element.titled
        # A form or a "sidebar-layout" that wraps the whole page is not boilerplate, nor is a titled
        # article with "comments-open".
        threshold = 0.5 if element.landmark else 1.0 if has_landmark else 0.9
        if (
            element.chars_with_furniture > threshold * page_chars
            and element.tag in _CONTAINER_TAGS
        ):
            element.furniture &= element.stop - element.first <= 1
        element.furniture &= not (element.titled and element.tag in _TAG_BONUS)
        if (
            element.tag != "p"
            and element.links >= _MENU_MIN_LINKS
            and not element.landmark
        ):
            element.furniture |= (
                element.linked_chars >= _MENU_LINK_DENSITY * total_chars
            )
        parent.landmark |= element.landmark
        parent.chars_with_furniture += element.chars_with_furniture
        if not element.furniture:
            parent.titled |= element.titled
            parent.links += element.links
            parent.linked_chars += element.linked_chars
            parent.plain_chars += element.plain_chars
            parent.mass += element.mass * (_DECAY if element.is_container() else 1)


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )


def _build_selector(element: _Element | None) -> str:
    steps = []
    while element:
        steps.append(element.step)
        element = element.parent
    return " > ".join(reversed(steps))
