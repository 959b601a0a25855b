"""Extract visible text from HTML with browser-like layout of blocks, lists and aligned tables."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlift.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse_html,
)
from ledgerlift.llm.tasks import Columns, select_id_and_text, map_texts

# Cap padding at these widths so one oversized cell cannot inflate a table. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400

_CELL_GAP = 2
_TAG_INDENTS = {"blockquote": "  ", "dd": "  "}
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")

# Roman numeral symbols and their values, in descending order.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


def extract_text(pages: DataFrame) -> DataFrame:
    """Map each (page_id, html) row to a (page_id, text) row without a shuffle.

    Null or empty HTML yields an empty string, and malformed markup is repaired as in a browser.
    Pages of any length or depth are rendered in full. Inline styles apply; style sheets do not.
    Duplicate rows and null ids pass through, and other columns are ignored.
    """

    def render_batch(chunk: pa.RecordBatch) -> Columns:
        texts = [render_visible_text(html) for html in chunk["text"].to_pylist()]
        return {"page_id": chunk["page_id"], "text": texts}

    html_df = select_id_and_text(pages, "page_id", text="html")
    return map_texts(html_df, render_batch, "page_id bigint, text string")


def render_visible_text(html: str) -> str:
    """Render HTML as plain text.

    Paragraphs, headings, lists and tables are separated by a blank line, other blocks by a newline.
    """
    return "\n".join(_TextFlow().lines_of(parse_html(html)))


@dataclass(slots=True)
class _Cell:
    column: int
    end_column: int
    lines: list[str]
    align: str


class _ListNumbering:
    """Generates ordered list markers from ``start``, ``reversed``, ``type`` and per-item overrides."""

    def __init__(self, ordered_list: Element):
        self._type = ordered_list.attributes.get("type") or "1"
        self._step = -1 if "reversed" in ordered_list.attributes else 1
        num_items = sum(
            getattr(child, "tag", "") == "li" and child.is_displayed
            for child in ordered_list.children
        )
        self._next = _parse_int_attribute(
            ordered_list, "start", num_items if self._step < 0 else 1
        )

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{_format_numeral(number, item.attributes.get('type') or self._type)}. "


class _TextFlow:
    """Renders one layout box as lines, buffering inline text until a line break or block boundary."""

    def __init__(
        self,
        visible: bool = True,
        preformatted: bool = False,
        in_list_item: bool = False,
    ):
        self._visible = visible
        self._preformatted = preformatted
        self._in_item = in_list_item
        self._lines: list[str] = []
        self._inline: list[str] = []
        self._wants_blank = False
        self._numbering: _ListNumbering | None = None

    def lines_of(self, element: Element) -> list[str]:
        self._write_children(element)
        self._end_line()
        non_empty_indices = [i for i, line in enumerate(self._lines) if line]
        return (
            self._lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )

    def _write_children(self, element: Element) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ][:1]
        parent_visible = self._visible
        self._visible = _is_visible(element, parent_visible)
        for child in children:
            self._write(child)
        self._visible = parent_visible

    def _write(self, node: Element | str) -> None:
        if isinstance(node, str):
            self._inline.append(node if self._visible else " ")
        elif not node.is_displayed:
            return
        elif node.tag == "br":
            self._end_line(even_if_empty=True)
        elif _is_block(node):
            needs_blank_line = node.tag in SPACED_BLOCK_TAGS and not (
                self._in_item and node.tag in LIST_TAGS
            )
            self._separate(needs_blank_line)
            self._write_block(node)
            self._separate(needs_blank_line)
        else:
            self._write_children(node)

    def _write_block(self, block: Element) -> None:
        if block.tag == "table":
            self._add(_align_table_rows(self._rows_of(block)))
        elif block.tag in LIST_TAGS:
            parent_numbering = self._numbering
            self._numbering = _ListNumbering(block) if block.tag == "ol" else None
            self._write_children(block)
            self._numbering = parent_numbering
        elif block.tag == "li":
            self._add_box(
                block, self._numbering.marker(block) if self._numbering else "* "
            )
        elif block.tag in _TAG_INDENTS or _is_preformatted(block):
            self._add_box(block, _TAG_INDENTS.get(block.tag, ""))
        else:
            self._write_children(block)

    def _add_box(self, element: Element, marker: str) -> None:
        flow = _TextFlow(
            self._visible,
            self._preformatted or _is_preformatted(element),
            element.tag == "li",
        )
        prefixes = marker, " " * len(marker)
        self._add(
            [
                line and prefixes[i > 0] + line
                for i, line in enumerate(flow.lines_of(element))
            ]
        )

    def _rows_of(self, table: Element) -> list[list[_Cell]]:
        """Return each row's non-empty cells with column positions, accounting for rowspan and colspan."""
        rows: list[list[_Cell]] = []
        row_spans: dict[int, tuple[int, int]] = {}
        for row, row_visible in self._table_parts(table, {"tr"}, self._visible):
            column, cells = 0, []
            for cell, visible in self._table_parts(row, CELL_TAGS, row_visible):
                while column in row_spans and row_spans[column][1] > len(rows):
                    column = row_spans[column][0]
                end_column = column + max(_parse_int_attribute(cell, "colspan", 1), 1)
                row_spans[column] = end_column, len(rows) + _parse_int_attribute(
                    cell, "rowspan", 1
                )
                align = (
                    cell.style.get("text-align") or cell.attributes.get("align") or ""
                )
                cells.append(
                    _Cell(
                        column,
                        end_column,
                        _TextFlow(visible).lines_of(cell),
                        align.lower(),
                    )
                )
                column = end_column
            rows.append([cell for cell in cells if cell.lines])
        return rows

    def _table_parts(
        self, parent: Element, tags: frozenset[str] | set[str], visible: bool
    ) -> Iterator[tuple[Element, bool]]:
        """Yield the rows or cells of ``parent``, writing captions and misplaced content above the table."""
        visible = _is_visible(parent, visible)
        for child in parent.children:
            if isinstance(child, str) or child.tag not in {
                *tags,
                *ROW_GROUP_TAGS,
                "form",
            }:
                if visible:
                    self._write(child)
            elif child.is_displayed and child.tag in tags:
                yield child, visible
            elif child.is_displayed:
                yield from self._table_parts(child, tags, visible)
        self._end_line()

    def _separate(self, blank_line: bool) -> None:
        self._end_line()
        self._wants_blank |= blank_line

    def _end_line(self, even_if_empty: bool = False) -> None:
        text, self._inline = "".join(self._inline), []
        if not self._preformatted:
            text = _WHITESPACE_PATTERN.sub(" ", text).strip(" ")
        if text or even_if_empty:
            self._add([line.replace("\xa0", " ").rstrip() for line in text.split("\n")])

    def _add(self, lines: list[str]) -> None:
        if lines:
            if self._wants_blank and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines += lines
            self._wants_blank = False


def _is_block(element: Element) -> bool:
    if "display" in element.style and element.tag != "table":
        return element.style["display"] in _BLOCK_DISPLAYS
    return element.tag in _LINE_BREAK_TAGS or element.tag in PREFORMATTED_TAGS


def _is_preformatted(element: Element) -> bool:
    return element.tag in PREFORMATTED_TAGS or element.style.get(
        "white-space", ""
    ).startswith("pre")


def _is_visible(element: Element, parent_visible: bool) -> bool:
    """Resolve CSS ``visibility``. Unlike ``display: none``, a descendant can override a hidden value."""
    visibility = element.style.get("visibility")
    return visibility == "visible" or (
        parent_visible and visibility not in ("hidden", "collapse")
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _format_numeral(number: int, list_type: str) -> str:
    """Format a number as letters (type a/A) or Roman numerals (i/I), using digits if out of range."""
    numeral = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            numeral = chr(ord("a") + letter_index) + numeral
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.upper() if list_type.isupper() else numeral) or str(number)


def _align_table_rows(rows: list[list[_Cell]]) -> list[str]:
    column_offsets = _column_starts([cell for row in rows for cell in row])
    lines = []
    for row in rows:
        line_parts, line_ends = defaultdict(list), defaultdict(lambda: -_CELL_GAP)
        for cell in row:
            cell_width = (
                column_offsets[cell.end_column]
                - column_offsets[cell.column]
                - _CELL_GAP
            )
            for line_index, text in enumerate(cell.lines):
                padding = max(cell_width - _display_width(text), 0)
                indent = {"right": padding, "center": padding // 2}.get(cell.align, 0)
                start = max(
                    column_offsets[cell.column] + indent,
                    line_ends[line_index] + _CELL_GAP,
                )
                line_parts[line_index].append(
                    " " * (start - max(line_ends[line_index], 0)) + text
                )
                line_ends[line_index] = start + _display_width(text)
        lines += ["".join(parts).rstrip() for parts in line_parts.values()]
    return lines


def _column_starts(cells: list[_Cell]) -> dict[int, int]:
    """Return the smallest offset for each column boundary that fits all preceding cells."""
    cells_by_end_column = defaultdict(list)
    for cell in cells:
        cells_by_end_column[cell.end_column].append(cell)
    column_offsets, offset = {}, 0
    for boundary in sorted({*cells_by_end_column, *(cell.column for cell in cells)}):
        for cell in cells_by_end_column[boundary]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, column_offsets[cell.column] + width + _CELL_GAP)
        column_offsets[boundary] = min(offset, MAX_TABLE_WIDTH)
    return column_offsets


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = [char for char in text if not unicodedata.combining(char)]
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
