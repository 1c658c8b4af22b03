"""Parse raw HTML into a tree of the elements that a browser would display.

The builder inserts implied tags, ignores unmatched end tags, and drops content that is never
displayed. Work per tag is bounded, even for badly nested pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

from parcelscope.llm.html_style import SelectorMatchState, StyleSheet

# Tags grouped by their role in the HTML standard and its default style sheet.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
PREFORMATTED = frozenset("listing plaintext pre textarea xmp".split())
BLOCKS = (HEADINGS | LISTS) | frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p plaintext pre search section
    summary table xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe noembed noframes noscript rp script style template
    title video""".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_RAW_TEXT_TAGS = tuple(
    "iframe noembed noframes noscript plaintext script style xmp".split()
)
_ESCAPABLE_RAW_TEXT_TAGS = ("textarea", "title")
_IMPLIED_TAGS = frozenset("body colgroup head html".split())
_FOREIGN_TAGS = ("math", "svg")
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | _NON_RENDERED_TAGS | {"button", "caption", "object"}
_STRUCTURAL_TAGS = _SCOPE | BLOCKS
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_CLOSED_BY_START_TAG = {
    "li": ({"li"}, _SCOPE | LISTS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | (BLOCKS - HEADINGS))),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "a": ({"a"}, _STRUCTURAL_TAGS),
}
# Same for end tags. Unlisted tags close their own element, with structural tags as boundaries.
_CLOSED_BY_END_TAG = {
    **{
        tag: ({tag}, _TABLE_SCOPE)
        for tag in _STRUCTURAL_TAGS | _TABLE_PARTS | {"select", *_FOREIGN_TAGS}
    },
    **{tag: ({tag}, ()) for tag in _NON_RENDERED_TAGS},
    **dict.fromkeys(HEADINGS, (HEADINGS, _TABLE_SCOPE)),
    "li": ({"li"}, _TABLE_SCOPE | LISTS),
}
_INHERIT_KEYWORDS = ("inherit", "unset")

# A tag or comment truncated by the end of the page must not be treated as text.
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
# No code point has this many digits, and Python's int conversion raises on thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Element:
    """A displayed element, with its text nodes and child elements in document order.

    Attributes:
        is_plain: Whether the element leaves the inherited visibility of its text unchanged.
        is_ended: Whether its end tag was seen while a nested block was still open.
    """

    tag: str
    attributes: dict[str, str | None]
    children: list[Element | str] = field(default_factory=list)
    is_block: bool = False
    is_visible: bool = True
    white_space: str = "normal"
    list_style: str | None = None
    ancestry: SelectorMatchState = SelectorMatchState()
    is_plain: bool = True
    is_ended: bool = False


def parse(html: str) -> tuple[str, Element]:
    """Parse a page and return its title and the root of its displayed element tree."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    html = _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
    builder = _TreeBuilder(StyleSheet(html))
    # Treat marked sections as comments, as browsers do; some HTMLParser versions raise on them.
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!_["))
    if builder.cdata_elem:
        builder.handle_data(builder.rawdata)
    elif not _MARKUP_START.match(builder.rawdata):
        builder.close()
    title = "".join(part for part in builder.title or () if isinstance(part, str))
    return " ".join(title.split()), builder.root


class _TreeBuilder(HTMLParser):
    """Builds the element tree, tracking the stack of open elements and each tag's stack indices."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS + _ESCAPABLE_RAW_TEXT_TAGS

    def __init__(self, style_sheet: StyleSheet) -> None:
        super().__init__()
        self.root = Element("body", {})
        self.title: list[Element | str] | None = None
        self._sheet = style_sheet
        self._stack = [self.root]
        self._places: dict[str, list[int]] = {}
        self._outermost: dict[str, dict[str, str | None]] = {"html": {}, "body": {}}
        self._style_root()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in self._outermost and attrs and not self._outermost[tag]:
            self._outermost[tag] = dict(reversed(attrs))
            self._style_root()
        if tag in _IMPLIED_TAGS or (
            tag in _TABLE_PARTS and not self._enter_table_part(tag)
        ):
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in _CLOSED_BY_START_TAG:
            self._close(*_CLOSED_BY_START_TAG[tag])
        self._open(tag, dict(reversed(attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _NON_RENDERED_TAGS or (
            tag not in _VOID_TAGS and self._innermost(_FOREIGN_TAGS)
        ):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == self._stack[-1].tag and tag not in _IMPLIED_TAGS:
            self._pop_to(len(self._stack) - 1)
        elif tag == "br":
            self._open(tag, {})
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif (
            not self._close(*_CLOSED_BY_END_TAG.get(tag, ({tag}, _STRUCTURAL_TAGS)))
            and tag == "p"
        ):
            self._open(tag, {})
            self._close({tag}, ())

    def handle_data(self, data: str) -> None:
        parent = self._stack[-1]
        if parent.is_visible and not _is_collapsed_details(parent):
            is_escaped = self.cdata_elem in _ESCAPABLE_RAW_TEXT_TAGS
            parent.children.append(unescape(data) if is_escaped else data)

    def _style_root(self) -> None:
        """Match selectors against `html` and `body`.

        These are never treated as hidden, since pages only hide them while loading.
        """
        self.root.ancestry = SelectorMatchState()
        for tag, attributes in self._outermost.items():
            _, self.root.ancestry = self._sheet.style(
                tag, attributes, self.root.ancestry
            )

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element such as `b`.

        A nested block stays open, unless the formatting element affects its visibility.
        """
        index = self._innermost({tag})
        if index <= self._innermost(_SCOPE):
            return
        if self._stack[index].is_plain and index < self._innermost(BLOCKS):
            self._stack[index].is_ended = True
        else:
            self._pop_to(index)

    def _enter_table_part(self, tag: str) -> bool:
        """Close and open the elements implied by a table part. Return False outside a table."""
        table_index = self._innermost(_TABLE_SCOPE)
        if not table_index:
            return False
        parent_tags = (
            {"tr"} if tag in CELLS else ROW_GROUPS if tag == "tr" else _TABLE_SCOPE
        )
        if self._innermost(parent_tags) < table_index:
            self.handle_starttag("tr" if tag in CELLS else "tbody", [])
        self._pop_to(self._innermost(parent_tags) + 1)
        return True

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        element = Element(tag, attributes, [], tag in BLOCKS, parent.is_visible)
        style, element.ancestry = self._sheet.style(tag, attributes, parent.ancestry)
        element.white_space = "pre" if tag in PREFORMATTED else parent.white_space
        element.list_style = style.get("list-style")
        if style.get("visibility", "inherit") not in _INHERIT_KEYWORDS:
            element.is_visible = style["visibility"] not in ("hidden", "collapse")
        if style.get("white-space", "inherit") not in _INHERIT_KEYWORDS:
            element.white_space = style["white-space"]
        display = style.get("display", "")
        if display.startswith(("inline", "block", "flex", "grid")):
            element.is_block = not display.startswith("inline")

        is_default_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        is_excluded = (
            tag in _NON_RENDERED_TAGS
            or display == "none"
            or (is_default_hidden and not display)
        )
        element.is_plain = not is_excluded and element.is_visible == parent.is_visible
        if tag == "title" and self.title is None and not self._innermost(_FOREIGN_TAGS):
            self.title, element.is_visible = element.children, True
        elif not is_excluded and (
            tag == "summary" or not _is_collapsed_details(parent)
        ):
            parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._places.setdefault(tag, []).append(len(self._stack))
            self._stack.append(element)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the stack index of the innermost open element with one of `tags`, or 0 if none."""
        return max(
            [self._places[tag][-1] for tag in self._places.keys() & tags], default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        index = self._innermost(tags)
        if not index or index < self._innermost(boundary_tags):
            return False
        self._pop_to(index)
        return True

    def _pop_to(self, size: int) -> None:
        while len(self._stack) > size or self._stack[-1].is_ended:
            tag = self._stack.pop().tag
            self._places[tag].pop()
            if not self._places[tag]:
                del self._places[tag]


def _is_collapsed_details(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
