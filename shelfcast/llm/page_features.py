"""Feature extraction for the block labeller: ancestor tags, layout hints and language-independent text statistics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from functools import lru_cache

from shelfcast.llm.crf import Chain
from shelfcast.llm.html_blocks import Block, Element, Page, parse_attributes

CONTENT = "content"

# Keywords in tags, ids, classes and roles that indicate an element's purpose. Their weights are learned.
ROLE_WORDS = {
    CONTENT: "article body content entry main post prose story text",
    "menu": "breadcrumb crumb menu menubar nav navbar navigation pager pagination skip tab toc toolbar",
    "header": "brand hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad adsense advert advertisement advertising banner promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comment": "comment discussion disqus replies reply respond response",
    "social": "follow share sharing social",
    "hidden": "hidden",
}

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Tags of text elements, as opposed to layout containers.
TEXT_TAGS = HEADINGS | {"blockquote", "dd", "dl", "dt", "li", "ol", "p", "pre", "ul"}

_ROLE_BY_WORD = {
    word + suffix: role
    for role, words in ROLE_WORDS.items()
    for word in words.split()
    for suffix in ("", "s")
}
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = tuple('.!?…。！？"”»')
_MAX_TREE_DISTANCE = 4


@lru_cache(maxsize=4096)
def roles(tag: str, attributes: str) -> frozenset[str]:
    """Infer an element's roles from its own markup, ignoring page-wide classes and modifiers like ``has-sidebar``."""
    if tag in ("html", "body"):
        return frozenset()
    parsed_attrs = parse_attributes(attributes)
    names = " ".join(
        [
            tag,
            *(
                parsed_attrs.get(name, "")
                for name in ("id", "class", "role", "itemprop")
            ),
        ]
    )
    matched_roles = {
        _ROLE_BY_WORD.get(word.lower())
        for word in _NAME_WORD.findall(_MODIFIER.sub("", names))
    } - {None}
    if "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", ""):
        matched_roles.add("hidden")
    return frozenset(matched_roles - {CONTENT} or matched_roles)


def _compute_content_weights(
    page: Page, exempt: Collection[Element] = ()
) -> dict[Element | None, float]:
    """Propagate content weights down the tree, with a small boost for content and a large penalty for boilerplate."""
    weights = {None: 1.0}
    for element in page.elements:
        element_roles = roles(element.tag, element.attributes)
        is_content_header = element_roles == {"header"} and weights[element.parent] > 1
        factor = (
            1.5
            if CONTENT in element_roles
            else (
                1.0
                if not element_roles or is_content_header or element in exempt
                else 0.02
            )
        )
        weights[element] = weights[element.parent] * factor
    return weights


def _find_headline(page: Page) -> int | None:
    """Return the headline's block index, if any: a heading that matches the title, or else the most prominent one."""
    weights = _compute_content_weights(page)

    def score_heading(index: int) -> tuple[int, float]:
        block = page.blocks[index]
        matches_title = page.title and (
            block.text in page.title or page.title in block.text
        )
        tag_weight = {"h1": 1.0, "h2": 0.1}.get(block.element.tag, 0.0) * (
            block.linked_chars < len(block.text)
        )
        prominence = tag_weight * weights[block.element]
        return min(len(block.text), len(page.title)) if matches_title else 0, (
            prominence if prominence > 0.02 else 0
        )

    heading_indices = (
        index
        for index, block in enumerate(page.blocks)
        if block.element.tag in HEADINGS
    )
    best_index = max(heading_indices, key=score_heading, default=None)
    return (
        best_index
        if best_index is not None and any(score_heading(best_index))
        else None
    )


def _get_ancestors(element: Element | None) -> set[Element]:
    ancestors = set()
    while element is not None:
        ancestors.add(element)
        element = element.parent
    return ancestors


def _find_densest_container(
    page: Page, container_of: dict[Element, Element], headline_index: int | None
) -> Element:
    """Return the container with the most non-link text, favouring one near the headline and outside boilerplate."""
    headline_container = (
        container_of[page.blocks[headline_index].element]
        if headline_index is not None
        else None
    )
    weights = _compute_content_weights(page, _get_ancestors(headline_container))
    n_chars = Counter()
    for index, block in enumerate(page.blocks):
        proximity = (
            1
            if headline_index is None
            else 0.2 if index <= headline_index else 1 + 4 / (index - headline_index)
        )
        n_chars[container_of[block.element]] += (
            len(block.text) - block.linked_chars
        ) * proximity
    return max(
        n_chars,
        key=lambda node: n_chars[node]
        * weights[node]
        * (4 if headline_container in (node, node.parent or node) else 1),
    )


def _tree_relation(previous: Element | None, element: Element) -> str:
    """Encode the tree distance between two adjacent blocks as the steps from each to their lowest common ancestor."""
    if previous is None:
        return "first"
    if previous.parent is element.parent:
        same_markup = (previous.tag, previous.attributes) == (
            element.tag,
            element.attributes,
        )
        return (
            "alike"
            if same_markup
            else f"siblings:{previous.tag in TEXT_TAGS}:{element.tag in TEXT_TAGS}"
        )
    steps_up = {}
    while previous is not None and len(steps_up) < _MAX_TREE_DISTANCE:
        steps_up[previous], previous = len(steps_up), previous.parent
    for steps_down in range(_MAX_TREE_DISTANCE):
        if element in steps_up:
            return f"up:{steps_up[element]}:down:{steps_down}"
        element = element.parent or element
    return "far"


def _text_features(block: Block) -> list[str]:
    text = block.text
    length_bin = min((len(text) // 8).bit_length(), 7)
    link_density_bin = -(-4 * block.linked_chars // len(text))
    features = [
        "block",
        f"length:{length_bin}",
        f"linked:{link_density_bin}",
        f"sentence:{text.endswith(_SENTENCE_END)}",
    ]
    return [*features, "copyright"] if "©" in text else features


def build_feature_chain(page: Page) -> Chain:
    """Extract the features of every block in a page, and each block's relation to the previous one.

    The *core* is the page's densest container, and the *story* is the lowest common ancestor of the core and the
    headline. The story's ancestors are only layout wrappers, so their tags and roles get separate features from those
    of elements that contain nothing but a menu or a comment.
    """
    if not page.blocks:
        return Chain([], [])
    container_of: dict[Element, Element] = {}
    for element in page.elements:
        is_text_element = element.tag in TEXT_TAGS and roles(
            element.tag, element.attributes
        ) <= {CONTENT}
        container_of[element] = (
            container_of[element.parent] if is_text_element else element
        )
    headline_index = _find_headline(page)
    core = _find_densest_container(page, container_of, headline_index)
    core_ancestors = _get_ancestors(core)
    story = (
        page.blocks[headline_index].element
        if headline_index is not None
        else core.parent or core
    )
    while story not in core_ancestors:
        story = story.parent
    wrappers = _get_ancestors(story)
    regions = {
        "beside-core": core.parent,
        "story" if story.tag != "body" else "page": story,
        "core": core,
    }

    inherited: dict[Element | None, frozenset[str]] = {None: frozenset()}
    for element in page.elements:
        kind = "wrapper" if element in wrappers else "within"
        element_roles = roles(element.tag, element.attributes)
        element_features = (
            [f"{kind}:{element.tag}"] if len(inherited[element.parent]) < 64 else []
        )
        element_features += [f"{kind}-role:{role}" for role in element_roles]
        if kind == "within" and element_roles - {CONTENT}:
            element_features.append("clutter")
        element_features += [
            name for name, region in regions.items() if element is region
        ]
        if (element.parent, element.tag, element.attributes) == (
            core.parent,
            core.tag,
            core.attributes,
        ):
            element_features.append(
                f"like-core:{element is core or element.tag == 'section' or bool(element.attributes)}"
            )
        inherited[element] = inherited[element.parent].union(element_features)

    features, relations, previous = [], [], None
    for index, block in enumerate(page.blocks):
        element = block.element
        headline_offset = (
            "none"
            if headline_index is None
            else min(max(index - headline_index, -1), 2)
        )
        is_core_text = container_of[element] is core
        is_boilerplate = "clutter" in inherited[element]
        context = f"core-text:{is_core_text}:clutter:{is_boilerplate}"
        element_roles = [
            f"headline:{headline_offset}",
            f"linked-core:{is_core_text}:{2 * block.linked_chars > len(block.text)}",
        ]
        element_roles += [
            context,
            f"{context}:{element.tag}",
            f"{context}:part:{element.tag in TEXT_TAGS}",
        ]
        features.append(
            [*_text_features(block), *element_roles, *sorted(inherited[element])]
        )
        relations.append(_tree_relation(previous, element))
        previous = element
    return Chain(features, relations)
