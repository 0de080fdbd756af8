"""Column expressions for trimming, cleaning and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    collate,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from flintmill.functions.columns import ColumnOrName, let


def find_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Return the first regex match, or null. Avoids ``regexp_substr``, which searches twice in a conditional."""
    return let(
        regexp_extract(text, pattern, 0),
        lambda matched_text: when(matched_text != "", matched_text),
    )


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace, including non-breaking spaces. Spark's ``trim`` only strips ASCII spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_label(text: ColumnOrName) -> Column:
    """Extract runs of ASCII letters and digits and join them with single spaces."""
    return _join_matching_runs(text, "A-Za-z0-9", " ")


def clean_text(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and spaces, then lowercase: 'U.S.-China' becomes 'uschina'."""
    return lower(_join_matching_runs(text, "A-Za-z ", ""))


def _join_matching_runs(text: ColumnOrName, char_class: str, separator: str) -> Column:
    """Extract and join matching runs. Replacing via a negated class is ten times slower on Java 17 under load."""
    return array_join(regexp_extract_all(text, lit(f"[{char_class}]+"), 0), separator)


def split_words(text: ColumnOrName) -> Column:
    """Lowercase and tokenize on Unicode whitespace, independent of the system locale."""
    lowercase_text = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast(
        "string"
    )
    return regexp_extract_all(lowercase_text, lit(r"(?U)\S+"), 0)


def split_words_verbatim(text: ColumnOrName) -> Column:
    """Tokenize on ASCII spaces and line breaks, preserving case, punctuation and tabs."""
    single_line = replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))
    return array_remove(split_keeping_empty(single_line, " "), "")


def split_keeping_empty(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, keeping empty tokens so that rejoining them restores the input."""
    pattern = "".join(
        character if character.isalnum() else "\\" + character
        for character in separator
    )
    return split(text, pattern, -1)


def extract_title(name: ColumnOrName) -> Column:
    """Extract the first run of ASCII letters followed by a period ('Mrs' in 'Doe, Mrs. Jane'), or '' if none."""
    return regexp_extract(name, r"(?<![A-Za-z])([A-Za-z]++)\.", 1)
