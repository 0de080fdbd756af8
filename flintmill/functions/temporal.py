"""Parse manually entered dates and times in day-first format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    split,
    translate,
    trim,
    try_make_timestamp_ntz,
)

from flintmill.functions.columns import ColumnOrName, let
from flintmill.functions.text import find_pattern

_DATE = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_TIME = r"[0-9]{1,2}(?::[0-9]{1,2}(?::[0-5]?[0-9])?|\.[0-9]{1,2})"


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy``, optionally followed by ``H:m:s``, ``H:m`` or ``H.m``, as a ``timestamp_ntz``.

    Surrounding spaces are ignored. Other formats and invalid dates or times return null. One regex covers
    all formats, because trying each in turn would incur an exception for every failed attempt.
    """

    def build_timestamp(parts: Column) -> Column:
        day, month, year, *time_parts = (get(parts, index) for index in range(6))
        return try_make_timestamp_ntz(
            year, month, day, *(coalesce(part, lit(0)) for part in time_parts)
        )

    matched_text = find_pattern(trim(text), rf"\A{_DATE}(?: {_TIME})?\z")
    return let(
        split(translate(matched_text, " :.", "///"), "/").cast("array<int>"),
        build_timestamp,
    )
