"""Extract all visible text from HTML pages, approximating browser layout."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Set
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from propensa.llm.frames import sanitize_utf8, with_struct_fields
from propensa.llm.html_styles import StyleSheet
from propensa.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    Element,
    decoded,
    parse_html,
)

# Browser style sheet defaults: hidden elements, margins, lists and preserved whitespace.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_MARGIN_TAGS = HEADING_TAGS | frozenset(
    "blockquote dir dl figure hr listing menu ol p pre table ul xmp".split()
)
_LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_BLOCK_DISPLAY_TAGS = BLOCK_TAGS | {"caption", "legend", "option"}
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
# Elements rendered as inline blocks.
_INLINE_BLOCK_TAGS = frozenset({"button", "input", "select", "text", "textarea"})
# Input types whose value is not rendered as text.
_NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)
# Layout mode for each CSS "display" value. Other values fall back to block or inline layout.
_DISPLAY_MODES = {
    "none": "none",
    "contents": "inline",
    "table": "table",
    "table-row": "row",
    "table-cell": "cell",
}
# Display modes separated from surrounding text by a space or a line break, respectively.
_SPACED = ("box", "cell")
_ON_OWN_LINES = ("block", "row", "table")
# Roman numerals for 1-9, indexed by digit. Higher decimal places substitute the i/v/x symbols.
_ROMAN_DIGITS = ["", *"i ii iii iv v vi vii viii ix".split()]

_WHITESPACE = re.compile(r"[ \t\n\f\r]+")
_COLUMN_GAP = 2
# Maximum colspan allowed by the HTML standard.
_MAX_CELL_SPAN = 1000
# Table alignment budget in characters: a fixed allowance plus an amount per character of text.
_FREE_PADDING, _PADDING_PER_CHARACTER = 2**16, 32
# Beyond this depth, visibility rules still apply but indentation and column layout are skipped.
_MAX_LAYOUT_DEPTH = 200


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying :func:`render_html` to the full ``html``, with no shuffle.

    Null HTML yields null text, and a page with no visible content yields an empty string. Malformed
    markup is repaired as in a browser. An existing ``text`` column is replaced; all other columns
    are preserved, including nulls and duplicate rows. Empty input produces empty output.

    Two limits keep padding proportional to page size without adding or dropping words. Elements
    nested more than 200 levels deep get no indentation, list markers or columns. Tables that would
    exceed both 97% padding and 64,000 characters get narrower columns, which wide cells overflow.
    """

    @arrow_udf("text string")
    def render(html_batch: pa.Array) -> pa.Array:
        texts = [
            render_html(html.as_py()) if html.is_valid else None for html in html_batch
        ]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])

    return with_struct_fields(pages, render(sanitize_utf8("html")), ["text"])


def render_html(html: str) -> str:
    """Return the visible text of an HTML page.

    Block elements get their own lines, surrounded by blank lines if they have margins. List items
    get bullets or numbers and a hanging indent, and table cells are padded into columns. Visibility
    is determined by tags, the ``hidden`` attribute, inline styles and embedded style sheets.
    """
    root, sheets = parse_html(html.removeprefix("\ufeff").replace("\0", ""))
    writer = _LineWriter()
    writer.add_element(root, *_resolve_style(root, _Style(StyleSheet(sheets))))
    return "\n".join(writer.finish())


class _Style(NamedTuple):
    """Inherited style. ``items`` is the display mode a flex or grid container gives its children."""

    sheet: StyleSheet
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    items: str | None = None
    depth: int = 0


def _resolve_style(element: Element, style: _Style) -> tuple[str, _Style]:
    """Return an element's display mode and computed style."""
    tag = element.tag
    attributes = element.attributes
    properties = style.sheet.values(element)
    display = (
        "block"
        if tag in _BLOCK_DISPLAY_TAGS
        else "box" if tag in _INLINE_BLOCK_TAGS else "inline"
    )
    visible = style.visible
    preformatted = style.preformatted or tag in _PREFORMATTED_TAGS
    item_display = None
    if css_display := properties.get("display"):
        inline_mode = "box" if tag in _INLINE_BLOCK_TAGS else "inline"
        display = _DISPLAY_MODES.get(
            css_display, inline_mode if css_display.startswith("inline") else "block"
        )
        if css_display.endswith(("flex", "grid")):
            is_vertical = "grid" in css_display or "column" in properties.get(
                "flex-direction", ""
            )
            item_display = "block" if is_vertical else "box"
    elif "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
        display = "none"
    if "white-space" in properties:
        preformatted = properties["white-space"].startswith(("pre", "break-spaces"))
    if properties.get("visibility") in ("visible", "hidden", "collapse"):
        visible = properties["visibility"] == "visible"
    if tag in _HIDDEN_TAGS:
        display = "none"
    elif style.items and display in ("inline", *_SPACED):
        display = style.items
    computed_style = _Style(
        style.sheet, visible, preformatted, style.in_list, item_display, style.depth + 1
    )
    return display, computed_style


def _get_visible_content(element: Element, style: _Style) -> list[Element | str]:
    """Return the nodes to render: a closed ``details``' summary, an input's value, or the children."""
    tag, attributes = element.tag, element.attributes
    if tag == "details" and "open" not in attributes:
        return [
            summary
            for summary, _ in _iter_visible_children(element, {"summary"}, style)
        ][:1]
    if (
        tag == "input"
        and attributes.get("type", "").lower() not in _NON_TEXT_INPUT_TYPES
    ):
        return [decoded(attributes.get("value") or attributes.get("placeholder", ""))]
    return element.children


def _iter_visible_children(
    parent: Element, tags: Set[str], style: _Style
) -> Iterator[tuple[Element, _Style]]:
    for child in parent.children:
        if not isinstance(child, str) and child.tag in tags:
            display, child_style = _resolve_style(child, style)
            if display != "none":
                yield child, child_style


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


class _ListNumbering:
    """Generates item markers for an ordered list."""

    def __init__(self, element: Element, style: _Style) -> None:
        self._step = -1 if "reversed" in element.attributes else 1
        default_start = (
            len(list(_iter_visible_children(element, {"li"}, style)))
            if self._step < 0
            else 1
        )
        self._next = _parse_int_attribute(element, "start", default_start)
        self._kind = element.attributes.get("type")

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next, label = number + self._step, str(number)
        if self._kind in ("a", "A") and number > 0:
            label = _to_alphabetic(number)
        elif self._kind in ("i", "I") and 0 < number < 4000:
            label = _to_roman(number)
        return f"{label.upper() if self._kind in ('A', 'I') else label}. "


def _to_alphabetic(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_to_alphabetic(quotient) if quotient else "") + chr(ord("a") + remainder)


def _to_roman(number: int) -> str:
    translations = (
        str.maketrans("ivx", symbols) for symbols in ("m  ", "cdm", "xlc", "ivx")
    )
    return "".join(
        _ROMAN_DIGITS[int(digit)].translate(next(translations))
        for digit in f"{number:04}"
    )


class _LineWriter:
    """Buffers output lines, deferring blank lines and spaces until more text is written."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._margins: list[str] = []
        self._blank_due = self._space_due = False
        self._numbering: _ListNumbering | None = None

    def finish(self) -> list[str]:
        self._end_block(margin=False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def add_children(self, parent: Element, style: _Style) -> None:
        children = _get_visible_content(parent, style)
        for child in children:
            if isinstance(child, str):
                self._add_text(
                    child,
                    style,
                    child is children[0] and parent.tag in _PREFORMATTED_TAGS,
                )
            else:
                self.add_element(child, *_resolve_style(child, style))

    def add_element(self, element: Element, display: str, style: _Style) -> None:
        tag = element.tag
        if display == "none":
            return
        margin = tag in _MARGIN_TAGS and not (style.in_list and tag in _LIST_TAGS)
        self._set_apart(display, margin)
        if tag == "br":
            self._end_line()
        elif style.depth > _MAX_LAYOUT_DEPTH:
            self._add_without_layout(element, style)
        elif tag == "table":
            self._add_lines(_render_table(element, style))
        elif display == "table" and (rows := _get_css_table_rows(element, style)):
            self._add_lines(_align_rows(rows))
        elif tag in _LIST_TAGS:
            outer_numbering = self._numbering
            self._numbering = _ListNumbering(element, style) if tag == "ol" else None
            self.add_children(element, style._replace(in_list=True))
            self._numbering = outer_numbering
        elif display == "block" and (tag == "li" or tag in _INDENTED_TAGS):
            self._margins.append(self._marker(element) if tag == "li" else "  ")
            self.add_children(element, style)
            self._margins.pop()
        else:
            self.add_children(element, style)
        self._set_apart(display, margin)

    def _add_without_layout(self, parent: Element, style: _Style) -> None:
        """Render a subtree of any depth iteratively, with spaces and line breaks but no margins."""
        stack = [(iter(_get_visible_content(parent, style)), "inline", style)]
        while stack:
            children, display, style = stack[-1]
            if (child := next(children, None)) is None:
                self._set_apart(display)
                stack.pop()
            elif isinstance(child, str):
                self._add_text(child, style)
            elif (resolved := _resolve_style(child, style))[0] != "none":
                breaks_line = child.tag in CELL_TAGS or child.tag == "br"
                display = "block" if breaks_line else resolved[0]
                style = resolved[1]
                self._set_apart(display)
                stack.append((iter(_get_visible_content(child, style)), display, style))

    def _set_apart(self, display: str, margin: bool = False) -> None:
        if display in _ON_OWN_LINES:
            self._end_block(margin)
        self._space_due |= display in _SPACED

    def _marker(self, item: Element) -> str:
        return self._numbering.marker(item) if self._numbering else "* "

    def _add_text(
        self, text: str, style: _Style, strip_leading_newline: bool = False
    ) -> None:
        if style.visible and style.preformatted:
            text = re.sub(r"\r\n?", "\n", text)
            self._add_lines(
                (text.removeprefix("\n") if strip_leading_newline else text).split("\n")
            )
        elif style.visible:
            self._add_flowing(text)

    def _add_flowing(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _WHITESPACE.sub(" ", text)
        self._space_due |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space_due = text.endswith(" ")

    def _add_lines(self, lines: list[str]) -> None:
        for line_index, line in enumerate(lines):
            if line_index:
                self._end_line()
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if not self._line:
            if self._blank_due and self._lines and self._lines[-1]:
                self._lines.append("")
            # Write a list marker once, then indent the item's remaining lines by its width.
            self._line, self._margins = self._margins, [
                " " * len(m) for m in self._margins
            ]
        elif self._space_due:
            self._line.append(" ")
        self._line.append(text)
        self._blank_due = self._space_due = False

    def _end_line(self) -> None:
        line = "".join(self._line).replace("\N{NO-BREAK SPACE}", " ").rstrip()
        if line or self._lines:
            self._lines.append(line)
        self._line = []

    def _end_block(self, margin: bool) -> None:
        if self._line:
            self._end_line()
        self._blank_due |= margin


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_lines(element: Element, style: _Style) -> list[str]:
    writer = _LineWriter()
    writer.add_children(element, style)
    return writer.finish()


def _width(line: str) -> int:
    """Return the terminal display width, counting wide characters as 2 and combining ones as 0."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _iter_table_rows(table: Element, style: _Style) -> Iterator[list[_Cell]]:
    """Yield each row's cells with their column positions, skipping columns occupied by rowspans."""
    groups = (
        child
        for tag in ("thead", "tbody", "tfoot")
        for child in _iter_visible_children(table, {tag}, style)
    )
    for group, group_style in groups:
        rowspan_ends: dict[int, int] = {}
        for row_index, (row, row_style) in enumerate(
            _iter_visible_children(group, {"tr"}, group_style)
        ):
            cells, column = [], 0
            for cell, cell_style in _iter_visible_children(row, CELL_TAGS, row_style):
                while rowspan_ends.get(column, 0) > row_index:
                    column += 1
                span = max(
                    min(
                        _parse_int_attribute(cell, "colspan", 1),
                        _MAX_CELL_SPAN - column,
                    ),
                    1,
                )
                spanned_columns = range(column, min(column + span, _MAX_CELL_SPAN))
                rowspan_ends |= dict.fromkeys(
                    spanned_columns,
                    row_index + _parse_int_attribute(cell, "rowspan", 1),
                )
                cells.append(_Cell(column, span, _render_lines(cell, cell_style)))
                column += span
            yield cells


def _get_css_table_rows(table: Element, style: _Style) -> list[list[_Cell]]:
    """Return the rows of a ``display: table`` element, or ``[]`` if it has non-table content."""

    def get_table_children(
        parent: Element, style: _Style, display: str
    ) -> list[tuple[Element, _Style]]:
        matches = []
        for child in parent.children:
            if isinstance(child, str):
                child_display = "inline" if child.strip() else "none"
                child_style = style
            else:
                child_display, child_style = _resolve_style(child, style)
            if child_display not in ("none", display):
                return []
            matches += [(child, child_style)] * (child_display == display)
        return matches

    rows = [
        get_table_children(*row, "cell")
        for row in get_table_children(table, style, "row")
    ]
    if not all(rows):
        return []
    return [
        [_Cell(column, 1, _render_lines(*cell)) for column, cell in enumerate(row)]
        for row in rows
    ]


def _render_table(table: Element, style: _Style) -> list[str]:
    captions = [
        line
        for child in _iter_visible_children(table, {"caption"}, style)
        for line in _render_lines(*child)
    ]
    return captions + _align_rows(list(_iter_table_rows(table, style)))


def _compute_column_offsets(rows: list[list[_Cell]]) -> list[int]:
    """Return column start offsets, sizing columns to their widest cell within the padding budget."""
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, lines in cells:
        required_width = max(map(_width, lines)) + _COLUMN_GAP
        widths[column + span - 1] += max(
            required_width - sum(widths[column : column + span]), 0
        )

    text_length = sum(
        len(line) - line.count(" ") for cell in cells for line in cell.lines
    )
    extents = [
        (row[-1].column, max(len(cell.lines) for cell in row)) for row in rows if row
    ]
    while True:
        offsets = list(accumulate(widths, initial=0))
        area = sum(offsets[column] * height for column, height in extents)
        if area <= _FREE_PADDING + _PADDING_PER_CHARACTER * text_length:
            return offsets
        width_limit = max(widths) // 2
        widths = [min(width, width_limit) for width in widths]


def _align_rows(rows: list[list[_Cell]]) -> list[str]:
    rows = [[cell for cell in row if cell.lines] for row in rows]
    offsets = _compute_column_offsets(rows)
    aligned_lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for column, _, lines in row:
            for i, line in enumerate(lines):
                padding = max(
                    offsets[column] - line_widths[i],
                    _COLUMN_GAP if line_widths[i] else 0,
                )
                line_parts[i].append(" " * padding + line)
                line_widths[i] += padding + _width(line)
        aligned_lines += ["".join(line).rstrip() for line in line_parts]
    return aligned_lines
