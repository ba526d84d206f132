"""Parse HTML into leaf blocks: runs of visible text between block-level tags, each with its position in the DOM."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Tags that do not split a text block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label link mark meta nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)

# Inline tags with clickable text.
CONTROL_TAGS = frozenset({"a", "button", "label"})

# Block-level tags without content.
VOID_TAGS = frozenset({"area", "base", "col", "embed", "frame", "hr", "param", "track"})

# Open elements that each start tag implicitly closes. All other block-level tags close only <p> or <head>.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z) | [!?][^>]*+>?
      | (script|style|title|noscript|template|textarea|select|iframe|svg)(?=[\s/>])[^>]*+
        (?:(?<=/)>|>?(.*?)(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with its raw attribute string."""

    tag: str
    attributes: str
    parent: Element | None


@dataclass(slots=True)
class Block:
    """Text directly inside ``element``, with the approximate number of characters in links or buttons."""

    text: str
    element: Element
    linked_chars: int


@dataclass(slots=True)
class Page:
    """A parsed page: elements and blocks in document order, plus the attributes and anchor text of every link."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    links: list[tuple[str, list[str]]] = field(default_factory=list)


def plain_text(raw: str) -> str:
    """Decode HTML character references, then collapse and trim whitespace."""
    if "&" in raw:
        raw = html.unescape(
            _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw)
        )
    return " ".join(raw.split())


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a mapping from lowercase name to raw value."""
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def parse_page(markup: str) -> Page:
    """Parse any string as HTML in linear time, implicitly closing unclosed elements and tolerating unmatched end tags.

    Comments, scripts, styles and other content that is not rendered as text produce no blocks.
    """
    current = Element("", "", None)
    page = Page(elements=[current])
    open_counts = Counter()
    text_parts = []
    linked_chars = 0
    control_parts = None
    tokens = iter([*_MARKUP.split(markup), None, None, "/", "html", ""])
    for text, hidden_tag, hidden_text, is_end_tag, tag, attributes in zip(
        *[tokens] * 6
    ):
        if text:
            text_parts.append(text)
            if control_parts is not None:
                control_parts.append(text)
                linked_chars += len(text.strip())
        if tag is None:
            if hidden_text and not page.title and hidden_tag.lower() == "title":
                page.title = plain_text(hidden_text)
        elif (tag := tag.lower()) in CONTROL_TAGS:
            control_parts = None if is_end_tag else []
            if tag == "a" and not is_end_tag:
                page.links.append((attributes, control_parts))
        elif tag == "br":
            text_parts.append(" ")
        elif tag not in INLINE_TAGS:
            if text_parts and (visible_text := plain_text("".join(text_parts))):
                page.blocks.append(
                    Block(visible_text, current, min(linked_chars, len(visible_text)))
                )
                control_parts = None
            text_parts, linked_chars = [], 0
            if is_end_tag:
                remaining = open_counts[tag] - 1
                while open_counts[tag] > remaining >= 0:
                    open_counts[current.tag] -= 1
                    current = current.parent
            elif tag not in VOID_TAGS:
                while current.tag in IMPLIED_END_TAGS.get(tag, ("p", "head")):
                    open_counts[current.tag] -= 1
                    current = current.parent
                current = Element(tag, attributes, current)
                open_counts[tag] += 1
                page.elements.append(current)
    return page
