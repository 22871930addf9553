"""Nesting one host's equivalence classes into its template, inside a task.

The tokens that one piece of a template writes occur equally often on every page, so they share an
occurrence vector (Arasu and Garcia-Molina, 2003). Only a host's frequent tokens come here. Their
number is bounded by the size of its mean page, and does not grow with the number of pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

# A slot that occurs several times on a page, as reader comments do, weighs this much less.
_REPEAT_DISCOUNT = 4
# A line among the paragraphs must be on this many pages, and missing from none, to be fixed.
_MIN_PAGES_PER_LINE = 8
# The main slot may have this many times the prose of another that is still a part of the article.
PART_RATIO = 4


class Token(NamedTuple):
    """A frequent token with its totals over the host. ``vector`` is a hash of its vector."""

    token: int
    parent: int | None
    slot: int
    depth: int
    kind: str
    vector: int
    pages: int
    occurrences: int
    weight: int
    paragraph_prose: int


def build_template(tokens: list[Token]) -> dict:
    """The template's nested ``classes``, fixed texts, content slots and lists of records.

    A class is valid where its tokens hang together in the tree: each is in the class of its parent
    if the two share a vector, and otherwise starts a class nested in its parent's, together with
    the siblings that share its vector. Tokens that merely coincide are thereby split. A text is
    fixed only if it shares the vector of its own element or slot, so a line that many articles
    repeat is not. Nor is a text on just the pages that share such a line: these are copies of one
    article, whose subheadings would otherwise pass for a piece of the template.
    """
    tokens = sorted(tokens, key=lambda token: (token.depth, token.token))
    by_id = {token.token: token for token in tokens}
    class_of: dict[int | None, int | None] = {None: None}
    started: dict[tuple, int] = {}
    members: dict[int, list[Token]] = defaultdict(list)
    for token in by_id.values():
        if token.parent in by_id and by_id[token.parent].vector == token.vector:
            class_of[token.token] = class_of[token.parent]
        else:
            class_of[token.token] = started.setdefault(
                (token.parent, token.vector), token.token
            )
        members[class_of[token.token]].append(token)
    valid = {
        top: found
        for top, found in members.items()
        if any(token.kind != "text" for token in found)
    }

    def is_fixed(text: Token) -> bool:
        with_slot = (
            text.vector == by_id[text.slot].vector and text.pages >= _MIN_PAGES_PER_LINE
        )
        return with_slot or class_of[text.token] == class_of[text.parent]

    texts, slots = (
        [t for t in tokens if t.kind == kind] for kind in ("text", "container")
    )
    of_copies = {text.vector for text in texts if not is_fixed(text)} - {
        tokens[0].vector
    }
    main, fixed = _find_main_slot(
        slots, [t for t in texts if is_fixed(t) and t.vector not in of_copies]
    )
    return {
        "classes": [
            {
                "class_id": top,
                "nested_in": class_of[by_id[top].parent],
                "pages": by_id[top].pages,
                "occurrences": by_id[top].occurrences,
                "tokens": [token.token for token in found],
            }
            for top, found in valid.items()
        ],
        "main_role": main.token if main else None,
        "fixed_texts": sorted(token.token for token in fixed),
        "record_roles": _find_record_roles(valid, by_id, main) if main else [],
        "content_roles": _find_content_roles(slots, fixed, main) if main else [],
    }


def _find_main_slot(
    slots: list[Token], fixed: list[Token]
) -> tuple[Token | None, list[Token]]:
    """The slot with the most varying prose, and the fixed texts that can be trusted.

    Where hardly any prose varies, the pages are copies of one another and reveal no template.
    """
    varying = Counter({slot.token: slot.weight for slot in slots})
    for token in fixed:
        varying[token.slot] -= token.weight
    if 10 * varying.total() <= sum(slot.weight for slot in slots):
        return None, []

    def worth(slot: Token) -> float:
        return varying[slot.token] / (
            _REPEAT_DISCOUNT if _repeats_within_page(slot) else 1
        )

    return max(slots, key=worth), fixed


def _find_content_roles(
    slots: list[Token], fixed: list[Token], main: Token
) -> list[int]:
    """The slots beside the main one with a fair share of varying paragraphs."""
    varying = Counter({slot.token: slot.paragraph_prose for slot in slots})
    for token in fixed:
        varying[token.slot] -= token.paragraph_prose
    return [
        slot.token
        for slot in slots
        if slot.parent == main.parent
        and not _repeats_within_page(slot)
        and PART_RATIO * varying[slot.token] >= varying[main.token] > 0
    ]


def _find_record_roles(
    classes: dict[int, list[Token]], by_id: dict[int, Token], main: Token
) -> list[int]:
    """The containers of repeated records with several fields, such as comments or teasers.

    Records that outweigh the rest of the page are the article's own sections, and are left alone.
    """
    around_main, role = set(), main.token
    while role is not None:
        around_main.add(role)
        role = by_id[role].parent
    return [
        top
        for top, found in classes.items()
        if by_id[top].kind == "container"
        and _repeats_within_page(by_id[top])
        and top not in around_main
        and sum(token.kind == "container" for token in found) > 1
        and sum(token.weight for token in found) < main.weight
    ]


def _repeats_within_page(token: Token) -> bool:
    return 4 * token.occurrences > 5 * token.pages
