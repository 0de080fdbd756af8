"""Parse, validate and serialize JSON string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from flintmill.functions.columns import ColumnOrName, as_column, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"


def decode_json(text: ColumnOrName, schema: StructType) -> Column:
    """Parse JSON with the given schema, returning null unless the entire string is one well-formed object.

    A type mismatch nulls only the affected field. For duplicate keys, the last value is used.
    """
    return let(
        _parse_complete_object(text, schema),
        lambda parsed: parsed.dropFields(_END_SENTINEL),
    )


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the entire string is one well-formed JSON object."""
    return _parse_complete_object(text, StructType()).isNotNull()


def _parse_complete_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a JSON object, returning null if it is truncated or has trailing content.

    ``from_json`` stops at the end of the first object, so the input is wrapped in an array and followed by a
    sentinel, which is only reached if the input is one complete object. The sentinel contains the input's
    hash, so the input cannot spoof it.
    """
    wrapper_schema = ArrayType(
        StructType([*schema, StructField(_END_SENTINEL, LongType())])
    )

    def parse_with_sentinel(raw_json: Column) -> Column:
        sentinel_hash = xxhash64(raw_json)
        wrapped_json = concat(
            lit("["),
            raw_json,
            lit(f',{{"{_END_SENTINEL}":'),
            sentinel_hash.cast("string"),
            lit("}]"),
        )
        return let(
            from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS),
            lambda parsed: when(
                get(parsed, 1)[_END_SENTINEL] == sentinel_hash, parsed[0]
            ),
        )

    return let(as_column(text), parse_with_sentinel)


def extract_envelope_entries(
    body: ColumnOrName, field: str, entry_schema: StructType
) -> Column:
    """Extract the array of objects under ``field`` in an API response, or null for any other value."""
    envelope_schema = StructType().add(field, ArrayType(entry_schema))
    return let(
        decode_json(body, envelope_schema)[field],
        lambda entries: when(forall(entries, lambda entry: entry.isNotNull()), entries),
    )


def encode_json(columns: Sequence[ColumnOrName]) -> Column:
    """Serialize columns to a single-line JSON object, preserving field order and null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def variant_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return let(
        value,
        lambda variant: when(
            schema_of_variant(variant) == "STRING", variant.cast("string")
        ),
    )
