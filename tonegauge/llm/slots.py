"""Task-local tokenization and main content extraction for a single page.

A slot is a container element. Its weight is the length of the prose it directly contains: text
outside links and outside elements marked as boilerplate, such as menus, ads or comments.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Set
from itertools import accumulate
from typing import NamedTuple

from tonegauge.llm.equivalence import PART_RATIO
from tonegauge.llm.markup import Block, Element, Page, parse_page, hash_token

# Weight multiplier for prose inside a declared article, applied again in the headline's slot.
# Prose under an element whose name suggests boilerplate is divided by the same factor.
_BOOST = 4
# A page overrides its host's main slot if another slot has at least this many times its weight.
_OVERRIDE_FACTOR = 50
_LIST_TAGS = ("ul", "ol")


class PageTemplate(NamedTuple):
    """Extraction hints from a host's template, applied to each of its pages."""

    main_role: int | None = None
    fixed_texts: Set[int] = frozenset()
    record_roles: Set[int] = frozenset()
    content_roles: Set[int] = frozenset()


def extract_page_tokens(html: str) -> tuple[int, int, list[tuple]]:
    """Return the page's content hash, layout hash and distinct tokens.

    A token identifies an element or a text in a given role. Each includes its parent, slot, depth,
    kind, count, weight and paragraph prose length. For containers, the last two are totals over
    the whole slot.
    """
    page = _parse_and_mark_boilerplate(html)
    weights: Counter[int] = Counter()
    paragraph_chars: Counter[int] = Counter()
    for block, weight in zip(page.blocks, _block_weights(page.blocks)):
        for token in (block.token, block.element.slot.role):
            weights[token] += weight
            paragraph_chars[token] += _paragraph_prose_length(block)

    tokens = []
    counts = Counter(element.role for element in page.elements)
    for role, element in {element.role: element for element in page.elements}.items():
        parent_role = element.parent.role if element.parent else None
        kind = "container" if element.slot is element else "flow"
        position = (parent_role, element.slot.role, element.depth)
        tokens.append(
            (role, *position, kind, counts[role], weights[role], paragraph_chars[role])
        )
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    counts = Counter(block.token for block in blocks)
    for token, element in {block.token: block.element for block in blocks}.items():
        position = (element.role, element.slot.role, element.depth + 1)
        tokens.append(
            (
                token,
                *position,
                "text",
                counts[token],
                weights[token],
                paragraph_chars[token],
            )
        )
    return hash_token(str(list(counts.items())), 0), _hash_layout(page), tokens


def hash_page_layout(html: str) -> int:
    """Return a hash of the page layout that is independent of article text and comments."""
    return _hash_layout(_parse_and_mark_boilerplate(html))


def extract_page_text(html: str, template: PageTemplate = PageTemplate()) -> str:
    """Extract the text of the page's headline and content slots, excluding template boilerplate."""
    page = _parse_and_mark_boilerplate(html, template.record_roles)
    blocks = [
        block
        for block in page.blocks
        if not block.element.is_furniture and block.token not in template.fixed_texts
    ]
    if not blocks:
        return ""
    weights: Counter[int] = Counter()
    for block, weight in zip(blocks, _block_weights(blocks)):
        weights[block.element.slot.role] += weight
    main_role, max_weight = weights.most_common(1)[0]
    if weights[template.main_role] * _OVERRIDE_FACTOR > max_weight:
        main_role = template.main_role

    slots = [element for element in page.elements if element.role == main_role]
    content_elements = _select_content_elements(
        page, [*slots, *_find_continuation_slots(blocks, slots[0], weights, template)]
    )
    content_blocks = [block for block in blocks if block.element in content_elements]
    if not any(map(_is_headline, content_blocks)):
        preceding_blocks = [
            block for block in blocks if block.element.end <= slots[0].first
        ]
        content_blocks = (
            list(filter(_is_headline, preceding_blocks))[-1:] + content_blocks
        )
    return "\n".join(block.text for block in content_blocks)


def _hash_layout(page: Page) -> int:
    """Hash the page structure: the headline's ancestor containers and their siblings.

    Falls back to the first prose block if there is no headline. Boilerplate and elements nested in
    the article's slot are excluded because they vary between pages with the same layout.
    """
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    lead_block = next(filter(_is_headline, blocks), None) or next(
        filter(_prose_length, blocks), None
    )
    if lead_block is None:
        return 0
    slot = lead_block.element.slot
    has_body = any(
        block.element.slot is slot and not _is_headline(block) for block in blocks
    )
    ancestors, element = set() if has_body else {slot}, slot
    while element := element.parent:
        ancestors.add(element)
    layout_roles = {
        element.role
        for element in page.elements[1:]
        if element.slot is element
        and element.parent.slot in ancestors
        and not element.is_furniture
    }
    return hash_token(str(sorted(layout_roles)), slot.role)


def _parse_and_mark_boilerplate(
    html: str, record_roles: Set[int] = frozenset()
) -> Page:
    """Parse a page and propagate boilerplate flags to all descendants of flagged elements.

    If every headline is inside boilerplate, the flag is cleared on wrappers that contain a headline
    and most of the prose, such as a form around the whole page.
    """
    page = parse_page(html)
    flagged = {element for element in page.elements if element.is_furniture}

    def propagate_flags() -> None:
        for element in page.elements[1:]:
            is_flagged = element in flagged or element.role in record_roles
            element.is_furniture = is_flagged or element.parent.is_furniture

    propagate_flags()
    headlines = [block.element for block in page.blocks if _is_headline(block)]
    if headlines and all(element.is_furniture for element in headlines):
        prose_cumsum = [0, *accumulate(_prose_length(block) for block in page.blocks)]
        headline_cumsum = [0, *accumulate(map(_is_headline, page.blocks))]
        flagged -= {
            element
            for element in flagged
            if headline_cumsum[element.end] > headline_cumsum[element.first]
            and 2 * (prose_cumsum[element.end] - prose_cumsum[element.first])
            > prose_cumsum[-1]
            and element.tag not in ("header", "nav")
        }
        propagate_flags()
    return page


def _find_continuation_slots(
    blocks: list[Block],
    main_slot: Element,
    weights: Counter[int],
    template: PageTemplate,
) -> set[Element]:
    """Find additional slots that contain part of the article.

    These are the template's content slots, plus slots in the same declared main content that have
    paragraphs or a significant share of the prose. Returns an empty set inside an ``<article>``
    element, which is extracted in full.
    """

    def is_continuation(slot: Element, block: Block) -> bool:
        in_same_content = main_slot.article and (slot.article, slot.doubts) == (
            main_slot.article,
            main_slot.doubts,
        )
        is_prose = (
            _paragraph_prose_length(block)
            or PART_RATIO * weights[slot.role] >= weights[main_slot.role]
        )
        return slot.role in template.content_roles or bool(in_same_content and is_prose)

    if main_slot.article and main_slot.article.tag == "article":
        return set()
    return {
        block.element.slot
        for block in blocks
        if is_continuation(block.element.slot, block)
    }


def _select_content_elements(page: Page, slots: list[Element]) -> set[Element]:
    """Return the elements in ``slots`` or their enclosing articles, excluding menus.

    A menu is a group that is mostly links and either has a name suggesting boilerplate, or appears
    before or after all the prose in a slot that is not an ``<article>`` element.
    """
    prose_cumsum = [
        0,
        *accumulate(
            0 if b.element.is_furniture else _prose_length(b) for b in page.blocks
        ),
    ]
    link_cumsum = [0, *accumulate(block.link_chars for block in page.blocks)]

    def is_menu(element: Element, root: Element) -> bool:
        first, end = element.first, element.end
        if link_cumsum[end] - link_cumsum[first] <= 2 * (
            prose_cumsum[end] - prose_cumsum[first]
        ):
            return False
        if element.doubts > element.parent.doubts:
            return True
        is_group = (
            element.slot is element and element.tag != "td" or element.tag in _LIST_TAGS
        )
        is_within_prose = (
            prose_cumsum[root.first] < prose_cumsum[first]
            and prose_cumsum[end] < prose_cumsum[root.end]
        )
        return is_group and root.tag != "article" and not is_within_prose

    roots = [
        s.article if s.article and s.article.tag == "article" else s for s in slots
    ]
    root_by_element = dict(zip(slots, roots)) | dict(zip(roots, roots))
    for element in page.elements:
        if (root := root_by_element.get(element.parent)) and not is_menu(element, root):
            root_by_element[element] = root
    return set(root_by_element)


def _block_weights(blocks: list[Block]) -> Iterator[int]:
    headline_slots = {block.element.slot for block in blocks if _is_headline(block)}
    for block in blocks:
        element = block.element
        boost = _BOOST ** (
            (element.article is not None) + (element.slot in headline_slots)
        )
        penalty = _BOOST if element.doubts else 1
        yield 0 if element.is_furniture else -(-_prose_length(block) * boost // penalty)


def _prose_length(block: Block) -> int:
    return max(0, len(block.text) - block.link_chars)


def _paragraph_prose_length(block: Block) -> int:
    """Return the prose length, or 0 for boilerplate and bare container text such as an ad."""
    element = block.element
    return (
        0 if element.is_furniture or element.slot is element else _prose_length(block)
    )


def _is_headline(block: Block) -> bool:
    return block.element.tag == "h1"
