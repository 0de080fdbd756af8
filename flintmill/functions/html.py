"""Extract tables, rows, cells and links from stored HTML with Spark's regex functions.

Each function maps markup to an HTML fragment or to text, so pages are parsed in the scan stage, with no
shuffle and no serialization to Python workers. Tag case, quoting style and omitted ``</td>`` or ``</tr>``
tags do not matter. Tables nested in the table being read are not supported.

The patterns use possessive quantifiers to avoid backtracking and stack overflows on long pages.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from flintmill.functions.columns import ColumnOrName
from flintmill.functions.entities import decode_entities
from flintmill.functions.text import find_pattern

_TAG_NAME_END = r"(?=[\s/>])"
_QUOTED_VALUE = r""""[^"]*+"|'[^']*+'"""
_TAG_REST = rf"(?:[^>=]++|=\s*+(?:{_QUOTED_VALUE})?+)*+>"
_ATTRIBUTE_VALUE = rf"(?:{_QUOTED_VALUE}|[^\s>]*+)"
_PRECEDING_ATTRIBUTES = (
    rf"(?:[\s/]*+[^\s/>=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+)*?[\s/]*+"
)

# Tags that implicitly close an element whose end tag is omitted.
_TERMINATING_TAGS = {
    "tbody": "tbody|thead|tfoot|table",
    "tr": "tr|tbody|thead|tfoot|table",
    "td": "td|th|tr|tbody|thead|tfoot|table",
}


def strip_non_rendered_markup(html: ColumnOrName) -> Column:
    """Remove declarations, comments, scripts and styles, which may contain table markup that is not rendered."""
    non_rendered_pattern = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\z)|[!?][^>]*+>)"
    return regexp_replace(html, non_rendered_pattern, "")


def find_table_by_id(markup: ColumnOrName, table_id: str) -> Column:
    """Return the first table whose id matches exactly, or null."""
    id_pattern = f"(?-i:{re.escape(table_id)})"
    attribute_pattern = rf"""{_PRECEDING_ATTRIBUTES}id\s*+=\s*+(?:"{id_pattern}"|'{id_pattern}'|{id_pattern}(?=[\s>]))"""
    return find_pattern(markup, _build_element_pattern("table", attribute_pattern))


def find_first_element(markup: ColumnOrName, tag: str) -> Column:
    """Return the start tag and content of the first ``tag`` element, or null."""
    return find_pattern(markup, _build_element_pattern(tag))


def find_elements(markup: ColumnOrName, tag: str) -> Column:
    """Return the start tag and content of every ``tag`` element, in document order."""
    return regexp_extract_all(markup, lit(_build_element_pattern(tag)), 0)


def extract_table_cells(markup: ColumnOrName) -> Column:
    """Return an array of ``td`` cells for each table row. Header-only rows yield an empty array."""
    return transform(find_elements(markup, "tr"), lambda row: find_elements(row, "td"))


def get_attribute(element: ColumnOrName, name: str) -> Column:
    """Return the decoded value of an attribute in the element's start tag, or null if it is absent."""
    pattern = (
        rf"(?i)\A<[a-z0-9]++{_PRECEDING_ATTRIBUTES}{re.escape(name)}(?=[\s/>=])"
        r"""(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    )
    return decode_entities(
        get(regexp_extract_all(element, lit(pattern), 1), 0), in_attribute=True
    )


def inner_text(markup: ColumnOrName) -> Column:
    """Strip tags and decode entities, preserving whitespace."""
    return decode_entities(regexp_replace(markup, rf"</?[A-Za-z]{_TAG_REST}", ""))


def _build_element_pattern(tag: str, attribute_pattern: str = "") -> str:
    boundary = rf"/?(?:{_TERMINATING_TAGS.get(tag, tag)}){_TAG_NAME_END}"
    content = rf"(?:[^<]++|<(?!{boundary})(?:[a-z]{_TAG_REST})?+)*+"
    return rf"(?i)<{tag}{_TAG_NAME_END}{attribute_pattern}{_TAG_REST}{content}"
