"""A forgiving reader that turns one HTML page into elements and text blocks, inside a task."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

# Elements by their part in the HTML standard. Containers lay a page out; flow elements hold prose.
CONTAINERS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
FLOW = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
    "legend li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_IMPLIED = frozenset(("html", "head", "body"))
# The open elements that a start tag ends.
_ENDED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# The tags, ARIA roles and words of class names with which authors mark what is not the article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alertdialog breadcrumb breadcrumbs comment comments "
    "complementary contentinfo footer masthead menubar nav navbar newsletter pagination popup "
    "promo sidebar sponsored widget".split()
)
# These name furniture too, but are also what articles are about: "share-price", "related-work".
_AMBIGUOUS_WORDS = frozenset(
    "alert banner consent cookie cookies copyright dialog menu modal navigation notice related "
    "replies reply search share social sponsor subscribe".split()
)
# These only say where a part of a page is or what form it has.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box btn button buttons container content form icons "
    "inline inner item left link links list main page panel post posts primary reader right "
    "section site slot stories tools top user wrap wrapper".split()
)
# A class name that starts with one of these describes a page, and does not name a part of it.
_MODIFIERS = frozenset("category has is no tag with without".split())

_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)"
    r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I) for tag in _RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_DIGITS = re.compile(r"\d+")
# A decimal reference with more digits than Python agrees to convert.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{600,};?")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t-\r][\t-\r ]*| [\t-\r ]+")


class TagTraits(NamedTuple):
    """What a start tag says about its element."""

    name: str
    is_furniture: bool
    is_doubtful: bool
    is_header: bool
    is_article: bool


@dataclass(slots=True, eq=False)
class Element:
    """An element. Its ``role`` hashes its path, and its blocks are ``first`` up to ``end``.

    ``slot`` is the nearest container around or at it, and ``article`` the nearest element that
    declares itself the article or the main content. ``doubts`` counts the elements around or at it
    whose names might mean furniture.
    """

    tag: str
    parent: Element | None
    role: int
    first: int
    end: int = 0
    depth: int = 0
    doubts: int = 0
    slot: Element | None = None
    article: Element | None = None
    is_furniture: bool = False


class Block(NamedTuple):
    """A run of text between block boundaries. Its ``token`` hashes its role and its text."""

    element: Element
    text: str
    link_chars: int
    token: int


class Page(NamedTuple):
    """Elements in the order of their start tags, the root first, and blocks in page order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Read any text as HTML, in linear time. Missing end tags are implied, stray ones ignored."""
    reader, at = _PageParser(), 0
    while found := _TAG.search(html, at):
        if found.start() > at:
            reader.text(html[at : found.start()])
        at = found.end()
        slash, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if slash:
            reader.end(tag)
        elif tag not in _RAW_TEXT_END:
            reader.start(tag, attributes)
        elif not attributes.endswith("/"):
            closing = _RAW_TEXT_END[tag].search(html, at)
            at = closing.end() if closing else len(html)
    reader.text(html[at:])
    return reader.finish()


def hash_token(text: str, role: int) -> int:
    """A 63-bit hash of a text in a role."""
    return xxhash.xxh3_64_intdigest(text.encode(), role) >> 1


def _split_name(name: str) -> set[str]:
    parts = [part.lower() for part in _NAME_WORD.findall(name) if not part.isdigit()]
    # Letters mixed with digits are a generated name, in which a word is only an accident.
    if not parts or parts[0] in _MODIFIERS or (name.isalnum() and _DIGITS.search(name)):
        return set()
    return set(parts)


def _classify_tag(tag: str, attributes: str) -> TagTraits:
    """What the tag and its names say. A heading's id is only its anchor, and says nothing.

    A name marks furniture if it has no word of any other topic, or if it is a class with a word
    that can mean nothing else. Any other name with a furniture word merely raises a doubt.
    """
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    keys = ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
    names = [
        (key, name) for key in keys if key in values for name in values[key].split()
    ]
    words, is_named, is_doubtful = set(), False, False
    for key, name in names:
        own = _split_name(name)
        if telling := (own & _BOILERPLATE_WORDS) | (own & _AMBIGUOUS_WORDS):
            is_certain = key != "id" and not telling <= _AMBIGUOUS_WORDS
            is_named |= is_certain or own - telling <= _LAYOUT_WORDS
            is_doubtful = True
        words |= own
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(values.get("style", "")))
    )
    return TagTraits(
        re.sub(r"[-_]\d+", "", names[0][1]) if names else "",
        hidden or tag in _BOILERPLATE_TAGS or is_named,
        is_doubtful,
        tag == "header" or "header" in words,
        tag in ("article", "main") or values.get("role") in ("article", "main"),
    )


class _PageParser:
    """Keeps the open elements. Of inline ones, only those that are furniture matter."""

    def __init__(self) -> None:
        root = Element("", None, 0, 0)
        root.slot = root
        self.page = Page([root], [])
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[Element, str]] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Open inline furniture: its tag, how many of that tag are open, and the element around it.
        self._muted_by = ""
        self._muted_depth = 0
        self._muted_in = root

    def text(self, raw: str) -> None:
        if not self._muted_depth:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw)) if "&" in raw else raw
            )
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in CONTAINERS or tag in FLOW or tag == "template":
            self._flush()
            ended = _ENDED_BY.get(tag, _HEADINGS if tag in FLOW else ())
            while (top := self._open[-1].tag) == "p" or top in ended:
                self._close()
            self._push(tag, _classify_tag(tag, attributes))
        elif tag in ("br", "hr"):
            self._flush()
        elif tag in _VOID or tag in _IMPLIED or attributes.endswith(('"/', "'/", " /")):
            return
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_by
        elif _classify_tag(tag, attributes).is_furniture and not self._open_tags["pre"]:
            self._muted_by, self._muted_depth, self._muted_in = tag, 1, self._open[-1]
        elif tag == "a":
            self._in_link = True

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._flush()
            while self._close().tag != tag:
                pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_by
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self._flush()

    def finish(self) -> Page:
        self._flush()
        while self._open:
            self._close()
        return self.page

    def _push(self, tag: str, traits: TagTraits) -> None:
        parent = self._open[-1]
        step = f"{tag}.{traits.name}"
        is_container = tag in CONTAINERS and not (
            parent.article and tag in ("section", "header")
        )
        if is_container and not traits.name:
            # Only their order tells apart containers without a name.
            self._siblings[parent, tag] += 1
            step += str(self._siblings[parent, tag])
        element = Element(
            tag, parent, hash_token(f"<{step}", parent.role), len(self.page.blocks)
        )
        element.depth, element.doubts = (
            len(self._open),
            parent.doubts + traits.is_doubtful,
        )
        element.slot = element if is_container else parent.slot
        element.article = element if traits.is_article else parent.article
        element.is_furniture = traits.is_furniture or (
            traits.is_header and not parent.article
        )
        self.page.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self) -> Element:
        element = self._open.pop()
        element.end = len(self.page.blocks)
        self._open_tags[element.tag] -= 1
        self._in_link = False
        if self._muted_depth and element is self._muted_in:
            self._muted_depth = 0
        return element

    def _flush(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces)
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if text and not text.isspace():
            text, element = text.strip(" "), self._open[-1]
            self.page.blocks.append(
                Block(element, text, self._link_chars, hash_token(text, element.role))
            )
        self._pieces, self._link_chars = [], 0
