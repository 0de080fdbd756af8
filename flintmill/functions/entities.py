"""Decode HTML5 character references in the JVM, using the standard library's entity table."""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    concat,
    conv,
    decode,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from flintmill.functions.columns import let

# Legacy entities are recognised without a trailing semicolon.
_LEGACY_ENTITY_PATTERN = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)

# Encode the lookup table as one delimited string; a map of two thousand literals would bloat the query plan.
# Lookups search from the end, where the short, common names are.
_ENTRY, _VALUE = "\x1e", "\x1f"
_ENTITY_LOOKUP = "".join(
    f"{_ENTRY}{name}{_VALUE}{html5[name]}"
    for name in sorted(html5, key=len, reverse=True)
)

# Numeric references from 128 to 159 map to Windows-1252 characters.
_CP1252_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode entities in a single pass. Unknown names are left unchanged; invalid code points become U+FFFD.

    In attributes, a name with no semicolon is not decoded before a letter, digit or '=', as in ``?a=1&copy=2``.
    """

    def decode_text(encoded: Column) -> Column:
        segments = transform(
            split(encoded, "(?=&)"),
            lambda segment: _decode_leading_entity(segment, in_attribute),
        )
        return when(encoded.contains("&"), array_join(segments, "")).otherwise(encoded)

    return let(text, decode_text)


def _decode_leading_entity(segment: Column, in_attribute: bool) -> Column:
    """Decode the entity at the start of a segment, trying the standard form first and then the legacy form."""

    def replace_reference(reference: Column) -> Column:
        decoded_numeric = when(
            reference.startswith("#"), _decode_numeric_entity(reference)
        )
        return concat(
            decoded_numeric.otherwise(_decode_named_entity(reference)),
            substr(segment, length(reference) + 2),
        )

    standard_pattern = "^&(#(?:[0-9]+|[xX][0-9a-fA-F]+);?|[A-Za-z0-9]+;)"
    legacy_pattern = f"^&({_LEGACY_ENTITY_PATTERN})" + (
        "(?![A-Za-z0-9=])" if in_attribute else ""
    )
    candidates = array(
        *(
            regexp_extract(segment, pattern, 1)
            for pattern in (standard_pattern, legacy_pattern)
        )
    )
    return coalesce(
        get(
            array_compact(transform(array_remove(candidates, ""), replace_reference)), 0
        ),
        segment,
    )


def _decode_named_entity(name: Column) -> Column:
    lookup_key = concat(lit(_ENTRY), name, lit(_VALUE))
    suffix = call_function("substring_index", lit(_ENTITY_LOOKUP), lookup_key, lit(-1))
    return let(
        substring_index(suffix, _ENTRY, 1), lambda value: when(value != "", value)
    )


def _decode_numeric_entity(reference: Column) -> Column:
    def decode_code_point(code_point: Column) -> Column:
        # Prepend a byte-order mark for the decoder to consume, so a reference to U+FEFF itself is preserved.
        encoded = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
        return (
            when(
                code_point.between(128, 159),
                substr(lit(_CP1252_CHARACTERS), code_point - 127, lit(1)),
            )
            .when(
                code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF),
                decode(encoded, "UTF-32"),
            )
            .otherwise("\N{REPLACEMENT CHARACTER}")
        )

    digits = regexp_extract(reference, "^#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    decimal_digits = when(
        lower(reference).startswith("#x"), conv(digits, 16, 10)
    ).otherwise(digits)
    return let(decimal_digits.try_cast("int"), decode_code_point)
