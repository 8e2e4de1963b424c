"""Classify HTML elements as content or boilerplate by tag, ARIA role, class and id."""

from __future__ import annotations

import re
from collections.abc import Set
from typing import NamedTuple

# Tags that neither end a block nor contain one.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Boilerplate indicators: tags, ARIA roles, and words in the class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsense advert advertisement adverts breadcrumb breadcrumbs footer masthead nav navbar "
    "newsletter pager pagination popup promo sidebar signup sponsored subscribe toolbar "
    "widget".split()
)
# Ambiguous words that can indicate boilerplate or the topic of the text, as in `related-work`.
TOPIC_WORDS = frozenset(
    "advertising alert banner consent cookie cookies gdpr header login menu modal navigation "
    "notice recommended related share sharing social sponsor".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
LAYOUT_WORDS = frozenset(
    "columns container grid layout page row site wrap wrapper".split()
)
# Neutral words that describe an element's position or shape rather than its purpose.
FILLER_WORDS = frozenset(
    "area articles bar block bottom box button buttons icons inline item items left link links "
    "list media panel posts right section slot stories tools top".split()
)

_BOILERPLATE_HINT_WORDS = BOILERPLATE_WORDS | TOPIC_WORDS
_STRUCTURAL_WORDS = (
    _BOILERPLATE_HINT_WORDS | CONTENT_WORDS | LAYOUT_WORDS | FILLER_WORDS
)
# Modifier classes such as `has-sidebar` or `tag-social` do not identify an element's purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_MARKS_BY_TAG = dict(
    article="article", main="article", h1="headline", h2="heading", p="paragraph"
)
# These are used for a layout that has a sidebar as often as for the sidebar itself.
_SIDEBAR_POSITION_WORDS = ({"sidebar", "left"}, {"sidebar", "right"})
_TEXT_ONLY_TAGS = HEADING_TAGS | {"blockquote", "code", "pre"}
_TEXT_CONTENT_TAGS = HEADING_TAGS | INLINE_TAGS | {"article", "p", "section"}
_HEADER_TAGS = HEADING_TAGS | {"th", "thead", "tr"}

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS = re.compile(r"\d+")
_LETTERS = re.compile(r"[a-z]+")


class ElementFeatures(NamedTuple):
    """Features parsed from an element's start tag or inherited from its ancestors."""

    # The first class or id, plus the first that indicates content, with numbers masked as "#".
    label: str = ""
    # Boilerplate reason: comments, header, form, tag (or role), or name. Empty if not boilerplate.
    clutter: str = ""
    # Structural markers: any of article, headline, heading, paragraph, content and layout.
    marks: frozenset[str] = frozenset()
    hidden: bool = False
    in_link: bool = False
    in_article: bool = False
    in_content: bool = False
    in_code: bool = False
    # Inside a heading, blockquote, code block or data table, where bare links are not navigation.
    in_text_only: bool = False

    def may_wrap(self, inside_marks: Set[str], outside_marks: Set[str]) -> bool:
        """Return whether this boilerplate, holding most of the page text, may be a page wrapper."""
        has_content_outside = (
            "article" in outside_marks or {"headline", "paragraph"} <= outside_marks
        )
        if has_content_outside or self.clutter == "comments":
            return False
        if self.clutter in ("header", "tag"):
            return "article" in inside_marks and "paragraph" not in outside_marks
        is_wrapper = "layout" in self.marks or self.clutter == "form"
        has_content = not inside_marks.isdisjoint({"article", "content", "headline"})
        if "paragraph" in outside_marks:
            return "headline" in inside_marks or (
                is_wrapper and (has_content or "heading" in inside_marks)
            )
        return is_wrapper or has_content


def extract_element_features(
    tag: str, attributes: str, parent: ElementFeatures
) -> ElementFeatures:
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = attrs.get("class", "").split()
    role = attrs.get("role", "")
    names = [
        n
        for n in classes + attrs.get("id", "").split()
        if not n.startswith(_MODIFIER_PREFIXES)
    ]
    words_by_name = {name: set(_LETTERS.findall(name)) for name in names}
    in_code = parent.in_code or tag in ("code", "pre")

    def is_reliable_signal(name: str) -> bool:
        """Return whether a class or id is a reliable signal for boilerplate detection.

        Within content, one matching word in a longer name is not enough, unless it is an
        unambiguous boilerplate word in a block element's class.
        """
        is_block_class = name in classes and tag not in INLINE_TAGS and tag != "article"
        is_unambiguous = is_block_class and bool(
            words_by_name[name] & BOILERPLATE_WORDS
        )
        outside_content = not parent.in_content and tag not in _TEXT_CONTENT_TAGS
        return not in_code and (
            outside_content
            or is_unambiguous
            or words_by_name[name] <= _STRUCTURAL_WORDS
        )

    hints = {
        word
        for name in filter(is_reliable_signal, names)
        for word in words_by_name[name] & _BOILERPLATE_HINT_WORDS
    }
    boilerplate_reason = _classify_boilerplate(
        tag, role, hints - {"header"} if tag in _HEADER_TAGS else hints
    )
    content_names = [
        name for name, words in words_by_name.items() if words & CONTENT_WORDS
    ]
    marks = {
        _MARKS_BY_TAG.get("main" if role == "main" else tag),
        "content" if content_names and not boilerplate_reason else None,
        (
            "layout"
            if any(
                words & LAYOUT_WORDS or words in _SIDEBAR_POSITION_WORDS
                for words in words_by_name.values()
            )
            else None
        ),
    }
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    )
    is_data_table = tag == "table" and parent.in_content
    return ElementFeatures(
        label=_DIGITS.sub("#", ".".join(dict.fromkeys(names[:1] + content_names[:1]))),
        clutter=boilerplate_reason,
        marks=frozenset(marks - {None}),
        hidden=parent.hidden
        or hidden
        or (bool(boilerplate_reason) and tag in INLINE_TAGS),
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        in_article=parent.in_article or "article" in marks,
        in_content=parent.in_content or "article" in marks or "content" in marks,
        in_code=in_code,
        in_text_only=parent.in_text_only or tag in _TEXT_ONLY_TAGS or is_data_table,
    )


def _classify_boilerplate(tag: str, role: str, hints: Set[str]) -> str:
    if hints & COMMENT_WORDS:
        return "comments"
    if tag == "header" or hints == {"header"}:
        return "header"
    if tag == "form":
        return "form"
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return "tag"
    return "name" if hints else ""
