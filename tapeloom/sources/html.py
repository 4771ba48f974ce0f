"""Parse HTML tables into arrays of cells.

Spark has no HTML reader, so a Python UDF extracts the cells from each page. It tolerates the
malformed markup in report pages: mixed-case tags, unquoted attributes, missing end tags and
truncated input. Cell selection, validation and casting run in Spark.
"""

import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tapeloom.functions import ColumnOrName, as_column
from tapeloom.functions.text import WHITESPACE
from tapeloom.sources.bodies import read_each

# A page's grids are stored as a single value, and a small page can expand to any size through
# rowspan and colspan. Pages whose grids would exceed this limit are reported instead.
MAX_GRID_BYTES = 256 * 2**20
_BYTES_PER_CELL = 64

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
# Matches text and the markup after it: a comment, script, tag, declaration or truncated tag.
_TOKEN_RE = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z!?]|/.))*+)
    (?: <!--.*?(?:-->|\Z)
      | <(?P<raw>script|style)\b[^>]*>(?P<raw_text>.*?)(?:</(?P=raw)\s*>|\Z)
      | <(?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?P<closed>>?)
      | <[^>]*>?
      | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)\s*=\s*("[^"]*"|'[^']*'|\S*)""")
_SPAN_RE = re.compile(r"""["']?\s*\+?0*([1-9][0-9]*)""")
_WHITESPACE_RE = re.compile(f"[{WHITESPACE}]+")

_ROW_END_TAGS = {
    "/tr",
    "thead",
    "/thead",
    "tbody",
    "/tbody",
    "tfoot",
    "/tfoot",
    "caption",
}
_CELL_END_TAGS = {"td", "/td", "th", "/th", "tr", "/table", *_ROW_END_TAGS}

# A raw cell: (is_header, text, attributes).
_Cell = tuple[bool, str | None, str]
_Table = list[list[_Cell]]
_Grid = list[tuple[bool, list[str | None]]]

_GRID_TYPE = pa.list_(
    pa.struct({"is_header": pa.bool_(), "cells": pa.list_(pa.string())})
)
_RAW_TABLE_TYPE = pa.list_(
    pa.list_(pa.struct({"is_header": pa.bool_(), "text": pa.string()}))
)


def _build_cell(tag: str, attributes: str, text_parts: list[str]) -> _Cell:
    text = _WHITESPACE_RE.sub(" ", unescape("".join(text_parts))).strip(" ")
    return tag == "th", text or None, attributes


def _parse_tables(page: str) -> Iterator[_Table]:
    """Yield a page's top-level tables. Nested tables are flattened into the parent cell's text."""
    table = row = open_cell = None
    text_parts, nesting_depth = [], 0
    for text, _, raw_text, tag, attributes, closing_bracket in _TOKEN_RE.findall(page):
        tag = tag.lower() if closing_bracket else ""
        if open_cell:
            text_parts += (text, " " if tag == "br" else raw_text)
            if nesting_depth or tag not in _CELL_END_TAGS:
                nesting_depth += (tag == "table") - (tag == "/table")
                continue
            row.append(_build_cell(*open_cell, text_parts))
            open_cell = None
        if tag in ("table", "/table"):
            if table is not None:
                yield table
            table = [] if tag == "table" else None
            row = None
        elif tag in _ROW_END_TAGS:
            row = None
        elif table is not None and tag in ("tr", "td", "th"):
            if tag == "tr" or row is None:
                row = []
                table.append(row)
            if tag != "tr":
                open_cell, text_parts = (tag, attributes), []
    if open_cell:
        row.append(_build_cell(*open_cell, text_parts))
    if table is not None:
        yield table


def _parse_spans(attributes: str) -> tuple[int, int]:
    """Return a cell's rowspan and colspan, defaulting to 1 if missing or not a positive number."""
    values = dict(reversed(_ATTRIBUTE_RE.findall(attributes.lower())))
    matches = (_SPAN_RE.match(values.get(name, "")) for name in ("rowspan", "colspan"))
    rowspan, colspan = (int(Decimal(match[1])) if match else 1 for match in matches)
    return rowspan, colspan


def _expand_spans(table: _Table, max_width: int) -> _Grid | None:
    """Repeat each cell across its rowspan and colspan, and pad short rows with None.

    Return None if the table exceeds ``max_width``, without expanding the oversized span.
    """
    sparse_rows = [{} for _ in table]
    for row_index, row in enumerate(table):
        row_cells, col_index = sparse_rows[row_index], 0
        for _, text, attributes in row:
            while col_index in row_cells:
                col_index += 1
            row_cells[col_index] = text
            rowspan, colspan = _parse_spans(attributes) if attributes else (1, 1)
            if col_index + colspan > max_width:
                return None
            if rowspan * colspan > 1:
                for spanned_row in sparse_rows[row_index : row_index + rowspan]:
                    for spanned_col in range(col_index, col_index + colspan):
                        spanned_row.setdefault(spanned_col, text)
    indices = range(
        max((max(row_cells) + 1 for row_cells in sparse_rows if row_cells), default=0)
    )
    return [
        (
            bool(row) and all(is_header for is_header, _, _ in row),
            list(map(row_cells.get, indices)),
        )
        for row, row_cells in zip(table, sparse_rows)
    ]


def _parse_grids(page: str) -> list[_Grid] | None:
    grids, remaining_bytes = [], MAX_GRID_BYTES
    for table in _parse_tables(page):
        grid = _expand_spans(
            table, remaining_bytes // _BYTES_PER_CELL // max(1, len(table))
        )
        remaining_bytes -= sum(
            _BYTES_PER_CELL + len(text or "")
            for _, cells in grid or ()
            for text in cells
        )
        if grid is None or remaining_bytes < 0:
            return None
        grids.append(grid)
    return grids


def _apply_page_parser(
    parse_fn: Callable[[str], list | None], return_type: pa.DataType, page: ColumnOrName
) -> Column:
    @F.arrow_udf(from_arrow_type(return_type))
    def read_tables(pages: pa.Array) -> pa.Array:
        return read_each(
            lambda body: parse_fn((body or b"").decode(errors="replace")),
            pages,
            return_type,
        )

    # Cast to binary because pages are stored byte for byte and may contain invalid UTF-8.
    return read_tables(as_column(page).cast("binary"))


def extract_table_grids(page: ColumnOrName) -> Column:
    """Extract each table as a rectangular grid: an array of ``(is_header, cells)`` rows.

    A row is a header if every cell it declares is a ``th``. Empty cells are null. Grids are never
    truncated: the result is null if their combined size exceeds :data:`MAX_GRID_BYTES`.
    """
    return _apply_page_parser(_parse_grids, pa.list_(_GRID_TYPE), page)


def extract_first_table_grid(page: ColumnOrName, max_width: int) -> Column:
    """Extract the first table as a grid: empty if there is none, null if it is too wide."""
    return _apply_page_parser(
        lambda text: _expand_spans(next(_parse_tables(text), []), max_width),
        _GRID_TYPE,
        page,
    )


def extract_raw_tables(page: ColumnOrName) -> Column:
    """Extract each table without expanding spans. Rows are arrays of ``(is_header, text)``."""

    def parse_page(text: str) -> list:
        return [
            [[cell[:2] for cell in row] for row in table]
            for table in _parse_tables(text)
        ]

    return _apply_page_parser(parse_page, pa.list_(_RAW_TABLE_TYPE), page)
