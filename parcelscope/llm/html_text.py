"""Extract the visible text of web pages, preserving their layout.

No boilerplate removal is applied: menus and footers are visible, so they are kept. Each page is
rendered within its input partition, without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column

from parcelscope.llm.html_layout import render_text
from parcelscope.llm.html_tree import parse
from parcelscope.llm.tasks import map_texts


def extract_text(html: Column | str) -> Column:
    """Return a struct of a page's `title` and full `text`, both empty for null or empty input.

    Blocks start new lines, paragraphs and headings are separated by blank lines, list items get
    markers and indentation, table cells are aligned in columns, and preformatted text is preserved.
    Scripts, comments and content hidden by attributes or the page's own style sheets are dropped;
    text that is only transparent or tiny is kept. Malformed and truncated markup is parsed as a
    browser would, up to where it ends. There is no limit on page length or nesting depth, and
    duplicate rows produce identical output.
    """
    return map_texts(_render_batch, html, "title string, text string")


def render_page(html: str) -> dict[str, str]:
    """Return the `title` and `text` of a single page, as described in `extract_text`."""
    title, root = parse(html)
    return {"title": title, "text": render_text(root)}


def _render_batch(pages: pa.Array) -> pa.StructArray:
    result_type = pa.struct({"title": pa.string(), "text": pa.string()})
    return pa.array([render_page(html) for html in pages.to_pylist()], result_type)
