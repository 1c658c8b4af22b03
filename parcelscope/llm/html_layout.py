"""Render a tree of displayed HTML elements as plain text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Container, Generator
from dataclasses import dataclass
from string import ascii_lowercase
from typing import TypeVar

from parcelscope.llm.html_tree import (
    CELLS,
    HEADINGS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
)

# Block elements that browsers give a vertical margin, rendered here as a blank line.
_MARGIN_TAGS = (
    HEADINGS | LISTS | frozenset("blockquote dl figure hr p pre table".split())
)
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_INDENT = "  "
_LABELLED_INPUTS = frozenset(
    "button email number reset search submit tel text url".split()
)
_SPACES = re.compile(r"  +")
_LEADING_NUMBER = re.compile(r"\s*([-+]?[0-9]{1,9})")
# Maps each CSS list style to the equivalent `type` attribute of an ordered list.
_LIST_TYPES = {
    "decimal": "1",
    "lower-alpha": "a",
    "lower-latin": "a",
    "upper-alpha": "A",
    "upper-latin": "A",
    "lower-roman": "i",
    "upper-roman": "I",
}
_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_MAX_ROMAN = 3999
_BULLETS = ("circle", "disc", "square")
_PRESERVE_WHITESPACE_VALUES = ("break-spaces", "pre", "pre-wrap")
_COLUMN_GAP = 2
# Cells are aligned up to these widths. Wider text overflows, which keeps padding bounded.
_MAX_COLUMN_WIDTH = 80
_MAX_TABLE_WIDTH = 1000

_Result = TypeVar("_Result")
# A generator that yields a subtask per child element instead of recursing, and resumes after it.
_LayoutTask = Generator["_Work[None]", None, _Result]


def render_text(root: Element) -> str:
    """Render a tree as unwrapped text, with one line per block and blank lines for margins."""
    buffer = _LineBuffer()
    stack = [buffer.add_children(root)]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()
    return "\n".join(buffer.finish())


def _render_lines(element: Element) -> _LayoutTask[list[str]]:
    buffer = _LineBuffer()
    yield from buffer.add_children(element)
    return buffer.finish()


class _ListMarkers:
    """Tracks the item counter of a list and formats each item's marker."""

    def __init__(self, list_element: Element) -> None:
        is_reversed = list_element.tag == "ol" and "reversed" in list_element.attributes
        self._holder = list_element
        self._step = -1 if is_reversed else 1
        self._next = _parse_int_attribute(
            list_element,
            "start",
            len(_children(list_element, {"li"})) if is_reversed else 1,
        )

    def mark(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        style = item.list_style or self._holder.list_style
        if style == "none":
            return ""
        if style in _BULLETS or (self._holder.tag != "ol" and style not in _LIST_TYPES):
            return "- "
        type_attr = item.attributes.get("type") or self._holder.attributes.get("type")
        return f"{_format_list_number(number, _LIST_TYPES.get(style) or type_attr or '1')}. "


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals per `list_type`, falling back to digits."""
    formatted, remaining = "", number
    if list_type in ("a", "A"):
        while remaining > 0:
            remaining, letter_index = divmod(remaining - 1, len(ascii_lowercase))
            formatted = ascii_lowercase[letter_index] + formatted
    elif list_type in ("i", "I") and 0 < number <= _MAX_ROMAN:
        for numeral, value in _ROMAN.items():
            count, remaining = divmod(remaining, value)
            formatted += numeral * count
    return (formatted.upper() if list_type.isupper() else formatted) or str(number)


class _LineBuffer:
    """Accumulates output lines.

    Margins and list markers are deferred until the next text, so empty blocks produce no output.
    """

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._wants_gap = False
        self._prefixes: list[str] = []
        self._lists: list[_ListMarkers] = []

    def finish(self) -> list[str]:
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def add_children(self, element: Element) -> _LayoutTask[None]:
        for index, child in enumerate(element.children):
            if isinstance(child, Element):
                yield self._add_element(child)
            elif element.white_space in _PRESERVE_WHITESPACE_VALUES:
                is_block_start = index == 0 and element.tag in PREFORMATTED
                self._add_verbatim(
                    child.removeprefix("\n") if is_block_start else child
                )
            elif element.white_space == "pre-line":
                self._add_lines(child)
            else:
                self._add_text(child)

    def _add_element(self, element: Element) -> _LayoutTask[None]:
        tag = element.tag
        has_margin = tag in _MARGIN_TAGS and not (tag in LISTS and self._lists)
        if element.is_block:
            self._end_block(has_margin)
        if tag == "br":
            self._break_line()
        elif tag == "table":
            self._add_table((yield from _render_table(element)))
        elif tag in LISTS:
            self._lists.append(_ListMarkers(element))
            yield from self.add_children(element)
            self._lists.pop()
        elif tag in ("input", "select"):
            value = yield from _control_display_value(element)
            self._add_text(f" {value} ")
        elif element.is_block and (tag == "li" or tag in _INDENTED_TAGS):
            self._prefixes.append(self._marker(element) if tag == "li" else _INDENT)
            yield from self.add_children(element)
            self._end_line()
            self._prefixes.pop()
        else:
            yield from self.add_children(element)
        if element.is_block:
            self._end_block(has_margin)

    def _marker(self, item: Element) -> str:
        return (self._lists[-1] if self._lists else _ListMarkers(item)).mark(item)

    def _add_table(self, lines: list[str]) -> None:
        """Append table lines in bulk, except the first and last, which may adjoin other text."""
        if len(lines) > 2:
            self._add_verbatim(f"{lines[0]}\n")
            indent = "".join(self._prefixes)
            middle_lines = lines[1:-1]
            lines = lines[-1:]
            self._lines += _indent_lines(middle_lines, indent)
        self._add_verbatim("\n".join(lines))

    def _add_lines(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self._break_line()
            self._add_text(line)

    def _add_text(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        if "  " in text:
            text = _SPACES.sub(" ", text)
        if not self._pieces or self._pieces[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def _add_verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self._break_line()
            if line:
                self._pieces.append(line)

    def _break_line(self) -> None:
        if self._pieces:
            self._end_line()
        elif self._lines:
            self._lines.append("")

    def _end_block(self, has_margin: bool) -> None:
        self._end_line()
        self._wants_gap |= has_margin

    def _end_line(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces).replace("\N{SOFT HYPHEN}", "")
        text = text.replace("\N{NO-BREAK SPACE}", " ").rstrip(" ")
        self._pieces.clear()
        if not text:
            self._wants_gap = True
            return
        if self._wants_gap and self._lines and self._lines[-1]:
            self._lines.append("")
        self._lines.append("".join(self._prefixes) + text)
        self._prefixes = [" " * len(prefix) for prefix in self._prefixes]
        self._wants_gap = False


def _control_display_value(control: Element) -> _LayoutTask[str]:
    """Return the text that a form control displays in its initial state."""
    if control.tag == "input":
        input_type = (control.attributes.get("type") or "text").lower()
        is_displayed = control.is_visible and input_type in _LABELLED_INPUTS
        return (control.attributes.get("value") or "") if is_displayed else ""
    parents = [control, *_children(control, {"optgroup"})]
    options = [option for parent in parents for option in _children(parent, {"option"})]
    selected = [
        option for option in options if "selected" in option.attributes
    ] or options[:1]
    lines = []
    for option in selected:
        lines += yield from _render_lines(option)
    return " ".join(lines)


@dataclass(frozen=True)
class _Cell:
    column: int
    span: int
    lines: list[str]


def _render_table(table: Element) -> _LayoutTask[list[str]]:
    """Render any content outside the cells, then the caption, then the rows in aligned columns."""
    groups = _children(table, ROW_GROUPS)
    groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group.tag))
    containers = [
        table,
        *groups,
        *(row for group in groups for row in _children(group, {"tr"})),
    ]
    misplaced = [
        child
        for part in containers
        for child in part.children
        if not _is_table_part(child)
    ]
    lines, rows = [], []
    for part in (Element("div", {}, misplaced), *_children(table, {"caption"})):
        lines += yield from _render_lines(part)

    for group in groups:
        rows += yield from _place_cells(group)
    offsets = _column_starts([cell for cells in rows for cell in cells])
    for cells in rows:
        lines += _render_row([cell for cell in cells if cell.lines], offsets)
    return lines


def _render_row(cells: list[_Cell], offsets: dict[int, int]) -> list[str]:
    """Render cells side by side, followed by the remaining lines of the tallest cell."""
    if not cells:
        return []
    *others, tallest = sorted(cells, key=lambda cell: len(cell.lines))
    shared_lines = [[] for _ in others[-1].lines] if others else []
    for cell in cells:
        for parts, text in zip(shared_lines, cell.lines):
            parts.append((offsets[cell.column], text))
    extra_lines = _indent_lines(
        tallest.lines[len(shared_lines) :], " " * offsets[tallest.column]
    )
    return [*map(_join_aligned, shared_lines), *extra_lines]


def _indent_lines(lines: list[str], indent: str) -> list[str]:
    return [line and indent + line for line in lines] if indent else lines


def _place_cells(group: Element) -> _LayoutTask[list[list[_Cell]]]:
    """Assign each row's cells to columns, skipping columns occupied by a rowspan from above."""
    rows, occupied = [], {}
    for row_index, row in enumerate(_children(group, {"tr"})):
        column, cells = 0, []
        for cell in _children(row, CELLS):
            while column in occupied and occupied[column][0] > row_index:
                column = occupied[column][1]
            span = max(_parse_int_attribute(cell, "colspan", 1), 1)
            occupied[column] = (
                row_index + _parse_int_attribute(cell, "rowspan", 1),
                column + span,
            )
            cells.append(_Cell(column, span, (yield from _render_lines(cell))))
            column += span
        rows.append(cells)
    return rows


def _column_starts(cells: list[_Cell]) -> dict[int, int]:
    """Compute each column's start offset, leaving room for every cell that ends before it."""
    cells_by_end: dict[int, list[_Cell]] = {cell.column: [] for cell in cells}
    last_column = max(cells_by_end, default=0)
    for cell in cells:
        if cell.lines and cell.column + cell.span <= last_column:
            cells_by_end.setdefault(cell.column + cell.span, []).append(cell)
    offsets, position = {}, 0
    for column in sorted(cells_by_end):
        for cell in cells_by_end[column]:
            width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            position = max(position, offsets[cell.column] + width + _COLUMN_GAP)
        offsets[column] = min(position, _MAX_TABLE_WIDTH)
    return offsets


def _join_aligned(parts: list[tuple[int, str]]) -> str:
    padded_parts, position = [], 0
    for offset, text in parts:
        padding = max(offset - position, _COLUMN_GAP if padded_parts else 0)
        padded_parts.append(" " * padding + text)
        position += padding + _display_width(text)
    return "".join(padded_parts).rstrip(" ")


def _display_width(text: str) -> int:
    """Return the terminal width: wide East Asian characters count as 2, combining ones as 0."""
    if text.isascii():
        return len(text)
    n_wide = sum(unicodedata.east_asian_width(character) in "WF" for character in text)
    return (
        len(text)
        + n_wide
        - sum(unicodedata.combining(character) > 0 for character in text)
    )


def _children(parent: Element, tags: Container[str]) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _is_table_part(child: Element | str) -> bool:
    return isinstance(child, Element) and child.tag in (
        "caption",
        "tr",
        *CELLS,
        *ROW_GROUPS,
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _LEADING_NUMBER.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default
