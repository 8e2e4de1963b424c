"""Lenient HTML parsing that splits a page into text blocks inside nested containers."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby

import xxhash

from gustline.llm.clutter import (
    HEADING_TAGS,
    INLINE_TAGS,
    ElementFeatures,
    extract_element_features,
)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags whose content is not markup, and is never main text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main section td".split()
)
# Maps a start tag to the open tags it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# A clutter element may be a page wrapper if it has at least this many times the text outside it.
_WRAPPER_DOMINANCE = 4
# Minimum link count and maximum average words per link for a run of links, separated only by
# punctuation, to count as a menu.
_MENU_LINKS, _MENU_WORDS_PER_LINK = 2, 4

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
_WORD = re.compile(r"\w+")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None = field(repr=False)
    looks: ElementFeatures = ElementFeatures()
    # The nearest enclosing container, or the element itself if it is one; None inside clutter.
    container: Element | None = field(default=None, repr=False)
    # A container's DOM path, normalized to match across pages that share a template: the last
    # step, and the hash of all steps.
    step: str = ""
    path: int = 0
    # The non-link character count and content markers of the element's subtree.
    chars: int = 0
    marks: frozenset[str] = frozenset()


@dataclass(slots=True)
class TextBlock:
    """A run of text between block-level tags, with whitespace collapsed."""

    text: str
    element: Element
    linked_chars: int
    # The number of links if the block has no words outside links, otherwise 0.
    bare_links: int

    @property
    def plain_chars(self) -> int:
        return max(len(self.text) - self.linked_chars, 0)


def parse_page(page: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the non-clutter containers and text blocks in document order. Runs in linear time."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            parser.add_text(page[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.open(tag, attributes)
        elif tag == "script" or not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, pos)
            pos = end_tag.end() if end_tag else len(page)
    parser.add_text(page[pos:])
    parser.end_block()
    containers = _assign_containers(
        parser.elements, _find_page_wrappers(parser.elements, parser.blocks)
    )
    return containers, _drop_menus([b for b in parser.blocks if b.element.container])


def _find_page_wrappers(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Find elements that look like clutter but wrap the page content, such as a page-wide form."""
    for block in blocks:
        block.element.chars += block.plain_chars
    # Aggregate characters and markers by nearest clutter element, or by the root outside clutter.
    root = elements[0]
    regions = {root: root}
    region_chars = {root: root.chars}
    region_marks = {root: set()}
    for element in elements[1:]:
        region = regions[element] = (
            element if element.looks.clutter else regions[element.parent]
        )
        region_chars[region] = region_chars.get(region, 0) + element.chars
        region_marks.setdefault(region, set()).update(element.marks)
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        if element.marks:
            element.parent.marks |= element.marks

    wrappers = {root}
    chars = region_chars[root]
    marks = region_marks[root]
    for element in list(region_chars)[1:]:
        is_dominant = (
            2 * element.chars > root.chars
            and element.chars >= _WRAPPER_DOMINANCE * chars
        )
        is_outermost = regions[element.parent] in wrappers
        if (
            is_dominant
            and is_outermost
            and element.looks.may_wrap(element.marks, marks)
        ):
            wrappers.add(element)
            chars = chars + region_chars[element]
            marks = marks | region_marks[element]
    return wrappers


def _assign_containers(
    elements: list[Element], wrappers: set[Element]
) -> list[Element]:
    """Set each non-clutter element's container and each container's path; return the containers."""
    root = elements[0].container = elements[0]
    # In an article's header, keep only the headings and assign them to the enclosing container.
    containers, header_containers = [root], {}
    for element in elements[1:]:
        parent, features = element.parent, element.looks
        enclosing = parent.container or header_containers.get(parent)
        if features.clutter and element not in wrappers:
            in_article = parent.looks.in_article or "content" in parent.looks.marks
            if features.clutter == "header" and in_article:
                header_containers[element] = enclosing
        elif parent in header_containers and element.tag not in HEADING_TAGS:
            header_containers[element] = enclosing
        elif enclosing and element.tag in CONTAINER_TAGS:
            # Sections within a container are parts of the same text, so ignore their labels.
            use_label = features.label and (
                element.tag != "section" or enclosing is root
            )
            element.step = (
                f"{element.tag}.{features.label}" if use_label else element.tag
            )
            element.path = (
                xxhash.xxh3_64_intdigest(element.step.encode(), enclosing.path) >> 1
            )
            element.container = element
            containers.append(element)
        else:
            element.container = enclosing
    return containers


def _drop_menus(blocks: list[TextBlock]) -> list[TextBlock]:
    content_blocks = []
    for _, group in groupby(blocks, lambda block: block.bare_links > 0):
        group = list(group)
        num_links = sum(block.bare_links for block in group)
        word_counts = (len(_WORD.findall(block.text)) for block in group)
        if (
            num_links < _MENU_LINKS
            or sum(word_counts) > _MENU_WORDS_PER_LINK * num_links
        ):
            content_blocks += group
    return content_blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self.elements = [Element("body", None)]
        self._current = self._holder = self.elements[0]
        self._open: dict[str, int] = {}
        self._parts: list[str] = []
        self._linked = 0
        self._links = 0
        self._has_words = False
        self._link_is_new = False
        # Cache per page, since most start tags repeat with the same parent features.
        self._looks_of = cache(extract_element_features)

    def add_text(self, text: str) -> None:
        element = self._current
        if element.looks.hidden:
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
        if not self._parts:
            self._holder = element
        self._parts.append(text)
        if not element.looks.in_link:
            self._has_words = self._has_words or bool(_WORD.search(text))
        elif text.strip():
            self._linked += len(text.strip())
            self._links, self._link_is_new = self._links + self._link_is_new, False

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            bare_links = (
                0 if self._has_words or self._holder.looks.in_text_only else self._links
            )
            self.blocks.append(TextBlock(text, self._holder, self._linked, bare_links))
        self._parts, self._linked, self._links, self._has_words = [], 0, 0, False

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
            return
        if tag in ("html", "head", "body"):
            return
        if tag not in INLINE_TAGS:
            self.end_block()
            self._close_implied(tag)
        if tag not in VOID_TAGS and not (
            tag in ("svg", "path") and attributes.endswith("/")
        ):
            features = self._looks_of(tag, attributes, self._current.looks)
            self._current = Element(tag, self._current, features, marks=features.marks)
            self.elements.append(self._current)
            self._open[tag] = self._open.get(tag, 0) + 1
            self._link_is_new |= tag == "a"

    def close(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            tag = self._current.tag
        if tag not in INLINE_TAGS:
            self.end_block()
        elif self._current.tag not in INLINE_TAGS:
            return
        if self._open.get(tag):
            while self._pop() != tag and (
                tag not in INLINE_TAGS or self._current.tag in INLINE_TAGS
            ):
                continue

    def _close_implied(self, tag: str) -> None:
        for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            if self._open.get(implied_tag):
                while self._current.tag in INLINE_TAGS:
                    self._pop()
                if self._current.tag == implied_tag:
                    self._pop()

    def _pop(self) -> str:
        closed = self._current
        self._open[closed.tag] -= 1
        self._current = closed.parent
        return closed.tag
