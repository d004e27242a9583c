"""Tokenise a web page into a sequence of block-level elements and text blocks.

Each token is a 63-bit hash that includes the DOM path from the root, so the same tag or sentence
produces different tokens at different positions in the layout.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_BREAK_TAGS = frozenset(
    "area base body br col embed head hr html input link meta param track".split()
)
_CONTAINER_TAGS = frozenset("article div main td".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies dialog footer menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes that describe an element's context or topic, such as has-sidebar or tag-social.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level HTML element.

    ``container`` is the enclosing article if there is one, otherwise the nearest container
    element. It may be the element itself.
    """

    token: int = 0
    tag: str = ""
    label: str = ""
    parent: Element | None = None
    container: Element | None = None
    is_furniture: bool = False
    child_labels: dict[str, int] = field(default_factory=dict)

    def open_child(self, tag: str, attributes: str) -> Element:
        label, is_boilerplate, is_header = _parse_tag(tag, attributes)
        self.child_labels[label] = sibling_index = self.child_labels.get(label, 0) + 1
        # Disambiguate unnamed div and td elements by their sibling index.
        segment = f"{label}[{sibling_index}]" if label in ("div", "td") else label
        is_site_header = is_header and self.container.tag not in ("article", "main")
        is_boilerplate |= is_site_header or (self.is_furniture and tag != "main")
        child = Element(
            _hash_path(f"<{segment}", self),
            tag,
            label,
            self,
            self.container,
            is_boilerplate,
        )
        is_container = tag in _CONTAINER_TAGS or label.startswith("section.")
        if is_container and self.container.tag != "article":
            child.container = child
        return child


class Block(NamedTuple):
    """A contiguous block of text. ``linked`` is the number of characters inside hyperlinks."""

    token: int
    parent: Element
    text: str
    linked: int


Page = list[Element | Block]


def tokenise(html: str) -> Page:
    """Return the root, then all elements and text blocks in document order.

    Malformed markup is tolerated.
    """
    current = root = Element()
    root.container = root
    page, open_tags = [root], Counter()
    text_parts, link_chars, in_link, position = [], 0, False, 0

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_parts).split()):
            page.append(
                Block(
                    _hash_path(f" {text}", current),
                    current,
                    text,
                    min(link_chars, len(text)),
                )
            )
        text_parts.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current
        tag, current = current.tag, current.parent
        open_tags[tag] -= 1
        return tag

    for match in _MARKUP.finditer(html):
        if match.start() > position:
            text_parts.append(unescape(html[position : match.start()]))
            link_chars += in_link * len(text_parts[-1])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE_TAGS:
            in_link = "href" in attributes.lower() if tag == "a" else in_link
            continue
        if text_parts:
            flush_block()
        if is_end_tag:
            in_link = False
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag not in _BREAK_TAGS and not attributes.endswith("/"):
            while current.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                current.tag, ()
            ):
                close_element()
            current = current.open_child(tag, attributes)
            open_tags[tag] += 1
            page.append(current)
    text_parts.append(unescape(html[position:]))
    flush_block()
    return page


def _hash_path(segment: str, parent: Element) -> int:
    return xxh3_64_intdigest(segment.encode(), parent.token) >> 1


@lru_cache(maxsize=4096)
def _parse_tag(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Parse a start tag into ``(label, is_boilerplate, is_header)``."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _MODIFIER.sub("", names))
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    # Strip numeric ids, as in post-4711, because they vary between pages.
    label = ".".join([tag, *re.sub(r"[-_]\d+|\d{3,}", "", names).split()[:1]])
    return label, is_boilerplate, tag == "header" or not words.isdisjoint(_HEADER_WORDS)
