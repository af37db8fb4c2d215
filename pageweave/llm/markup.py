"""Parse a web page into text blocks and an outline of their enclosing elements."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Outline node roles: a generic container, a part of a text, or a semantic element.
BOX, PART, SECTION, ARTICLE, MAIN = range(5)
# Boilerplate scores: no signal, a partial name match, a tag or full name match, or a menu tag.
TRUSTED, SUSPECT, FURNITURE, MENU = range(4)

# Elements whose content is not page text.
_SKIPPED_TAGS = set(
    "script style title textarea noscript template iframe svg select".split()
)
# Void elements have no content or end tag; `br` and `hr` also end a block.
_BREAK_TAGS = {"br", "hr"}
_VOID_TAGS = _BREAK_TAGS | set(
    "area base col embed img input link meta source track wbr".split()
)
# Boilerplate elements: menus, headers, footers, sidebars and forms.
_MENU_TAGS = {"nav", "menu", "button"}
_BOILERPLATE_TAGS = _MENU_TAGS | {"header", "footer", "aside", "form", "dialog"}
# Container elements mapped to their roles, followed by the full set of block-level elements.
_TAG_ROLES = dict.fromkeys([*_BOILERPLATE_TAGS, "div", "center"], BOX) | dict.fromkeys(
    ["td", "details"], PART
)
_TAG_ROLES |= {"section": SECTION, "article": ARTICLE, "main": MAIN}
_BLOCK_TAGS = set(_TAG_ROLES) | set(
    "html body p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption address "
    "summary table caption thead tbody tfoot tr th fieldset legend".split()
)
# Elements implicitly closed by the next start tag of the same type.
_AUTO_CLOSING_TAGS = set("li dt dd td th tr".split())
# Elements inside which class names are only used for syntax highlighting.
_CODE_TAGS = {"pre", "code", "kbd", "samp"}

_TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Keywords in class names, IDs and roles that indicate boilerplate, or only describe layout.
_COMMENT_WORDS = {"comment", "comments", "replies"}
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs masthead footer contentinfo sidebar complementary "
    "related share social cookie cookies consent notice newsletter subscribe popup modal dialog "
    "pagination".split()
)
_LAYOUT_WORDS = set(
    "top bottom left right side main site page post posts article articles stories content user "
    "reader area bar block body box button buttons container form inline item link links list "
    "section signup slot text thread unit widget wrap wrapper".split()
)


class Node(NamedTuple):
    """An outline element. `doubt` is its boilerplate score; `style` hashes its classes (0 if none)."""

    parent: int
    role: int
    doubt: int
    style: int


class Block(NamedTuple):
    """The text between two block boundaries, with its enclosing `element` and outline `node`."""

    text: str
    element: str
    node: int
    is_link: bool


class Page(NamedTuple):
    """A page's `blocks` and `nodes`, both in document order. Node 0 is the root."""

    blocks: list[Block]
    nodes: list[Node]


class _OpenElement(NamedTuple):
    element: str
    node: int
    is_hidden: bool
    is_code: bool


def _name_boilerplate_score(name: str, telling: set[str] = _BOILERPLATE_WORDS) -> int:
    """Score a class, ID or role: `share-buttons` is boilerplate, `share-price` only suspect."""
    words = set(re.findall("[a-z]+", name))
    if words.isdisjoint(_BOILERPLATE_WORDS):
        return TRUSTED
    return FURNITURE if words - _LAYOUT_WORDS <= telling else SUSPECT


def _element_boilerplate_score(element: str, attributes: dict[str, str]) -> int:
    names = f"{attributes.get('class', '')} {attributes.get('role', '')}".split()
    # Section and heading IDs are usually generated from their titles.
    has_title_id = element == "section" or element[1:].isdigit()
    id_keywords = _COMMENT_WORDS if has_title_id else _BOILERPLATE_WORDS
    return max(
        [
            _name_boilerplate_score(attributes.get("id", ""), id_keywords),
            *map(_name_boilerplate_score, names),
        ]
    )


def _parse_attributes(element: str, text: str) -> dict[str, str]:
    """Parse attributes as lowercase, ignoring `html` and `body`, which describe the whole page."""
    matches = (
        () if element in ("html", "body") else _ATTRIBUTE_PATTERN.findall(text.lower())
    )
    return {name: value.strip("\"'") for name, value in matches}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


class _PageParser:
    """Track the open elements of a page, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        self.page = Page([], [Node(0, BOX, TRUSTED, 0)])
        self._stack = [_OpenElement("", 0, False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def text(self, raw: str) -> None:
        if raw and not self._stack[-1].is_hidden:
            self._pieces.append(html.unescape(raw))
            self._link_chars += self._in_link and len(self._pieces[-1])

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element, node, _, _ = self._stack[-1]
            self.page.blocks.append(
                Block(text, element, node, 2 * self._link_chars > len(text))
            )
        self._pieces, self._link_chars = [], 0

    def start(self, element: str, attribute_text: str) -> None:
        self._in_link |= element == "a"
        is_block = element in _BLOCK_TAGS
        if is_block or element in _BREAK_TAGS:
            self.end_block()
        is_tracked = is_block or element in _CODE_TAGS or self._open[element]
        if element in _VOID_TAGS or not (is_tracked or attribute_text):
            return
        if is_block and self._stack[-1].element == "p":
            self.end("p")
        if element in _AUTO_CLOSING_TAGS and self._stack[-1].element == element:
            self.end(element)
        attributes = _parse_attributes(element, attribute_text)
        parent = self._stack[-1]
        node = self._node(element, attributes, parent)
        has_hidden_attr = _is_hidden(attributes)
        if is_tracked or has_hidden_attr or node != parent.node:
            in_code = parent.is_code and (not is_block or self._open["pre"] > 0)
            is_hidden = has_hidden_attr or parent.is_hidden
            is_code = in_code or element in _CODE_TAGS
            self._stack.append(_OpenElement(element, node, is_hidden, is_code))
            self._open[element] += 1

    def _node(
        self, element: str, attributes: dict[str, str], parent: _OpenElement
    ) -> int:
        """Return the element's node index, adding a node for containers and possible boilerplate."""
        role = MAIN if attributes.get("role") == "main" else _TAG_ROLES.get(element)
        # Class names and IDs are not a useful signal inside code or on inline spans of a paragraph.
        is_standalone = element in _BLOCK_TAGS or (
            parent.element in _TAG_ROLES and all(map(str.isspace, self._pieces))
        )
        should_score = attributes and is_standalone and not parent.is_code
        score = (
            _element_boilerplate_score(element, attributes) if should_score else TRUSTED
        )
        if element == "header" and any(
            map(self._open.get, ("article", "main", "section"))
        ):
            role = None
        elif element in _BOILERPLATE_TAGS:
            score = MENU if element in _MENU_TAGS else FURNITURE
        elif role == ARTICLE and self._open["article"]:
            # Treat a nested article as a comment on the outer one.
            score = FURNITURE
        if role is None and score == TRUSTED:
            return parent.node
        class_hash = zlib.crc32(attributes.get("class", "").encode()) >> 1
        self.page.nodes.append(
            Node(parent.node, PART if role is None else role, score, class_hash)
        )
        return len(self.page.nodes) - 1

    def end(self, element: str) -> None:
        self._in_link &= element != "a" and element not in _BLOCK_TAGS
        if element in _BLOCK_TAGS:
            self.end_block()
        remaining_open = max(self._open[element] - 1, 0)
        while self._open[element] > remaining_open:
            if self._stack[-1].node != self._stack[-2].node:
                self.end_block()
            self._open[self._stack.pop().element] -= 1


def parse_page(source: str) -> Page:
    """Parse HTML into blocks and an outline, decoding entities and collapsing whitespace."""
    parser, position = _PageParser(), 0
    while tag := _TAG_PATTERN.search(source, position):
        parser.text(source[position : tag.start()])
        position = tag.end()
        is_end_tag, element, attribute_text = tag.groups()
        if not element:
            continue
        element = element.lower()
        if is_end_tag:
            parser.end(element)
        elif element not in _SKIPPED_TAGS:
            parser.start(element, attribute_text)
        elif not attribute_text.endswith("/"):
            end_tag = re.compile(rf"</{element}\b[^>]*>?", re.IGNORECASE).search(
                source, position
            )
            position = end_tag.end() if end_tag else len(source)
    parser.text(source[position:])
    parser.end_block()
    return parser.page
