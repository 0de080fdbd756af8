"""URL and site-relative link helpers. These use regexes because ``parse_url`` rejects unescaped text."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, regexp_extract, split, substring_index

from flintmill.functions.columns import ColumnOrName


def resolve_link(page_url: ColumnOrName, link: ColumnOrName) -> Column:
    """Prepend the scheme and host of ``page_url`` to a site-relative link."""
    return concat(
        regexp_extract(page_url, r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0), link
    )


def get_path_segment(link: ColumnOrName, position: int) -> Column:
    """Return the segment of a site-relative link at the 1-based ``position``, or null if the path is too short."""
    return get(split(regexp_extract(link, r"\A/?([^?#]*)", 1), "/"), position - 1)


def get_last_segment(url: ColumnOrName) -> Column:
    """Return the substring after the last slash."""
    return substring_index(url, "/", -1)
