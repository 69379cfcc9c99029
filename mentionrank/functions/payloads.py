"""Parse external JSON payloads with strict syntax validation and lenient type handling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_complete_json(body: Column) -> Column:
    """Check whether the body is a single well-formed JSON value with no trailing content.

    ``from_json`` alone returns partial results for truncated input and ignores trailing text. To
    detect both, parse ``[body, sentinel]`` and check that the second element is the sentinel.
    The sentinel is a hash of the body, so the body cannot spoof it.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(',"'), sentinel, lit('"]'))
    return get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1).eqNullSafe(
        sentinel
    )


def extract_json_value(body: Column, path: str, data_type: str) -> Column:
    """Extract the value at a dot-separated field path, or the whole body if the path is empty."""
    fields = path.split(".") if path else []
    for field in reversed(fields):
        data_type = f"struct<{field}: {data_type}>"
    value = from_json(concat(lit('{"body":'), body, lit("}")), f"body {data_type}")
    for field in ("body", *fields):
        value = value[field]
    return value


def strict_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to an integer or array type, returning null if its JSON type does not match.

    A plain cast would also accept a string such as "12".
    """
    expected_type = "ARRAY" if data_type.startswith("array") else "BIGINT"
    return when(
        schema_of_variant(value).startswith(expected_type), value.try_cast(data_type)
    )


def parse_json_records(body: Column, path: str, fields: str) -> Column:
    """Parse the JSON array at ``path`` into structs with the DDL ``fields``; null if not an array.

    Fields with a mismatched type become null, except string fields, which accept any value as JSON
    text. A non-object element makes Spark return null for the whole array, so such arrays fall back
    to per-element parsing.
    """
    schema = f"struct<{fields}>"
    # The string preserves number formatting; the variant distinguishes objects from strings.
    fallback_records = zip_with(
        extract_json_value(body, path, "array<string>"),
        extract_json_value(body, path, "array<variant>"),
        lambda text, variant: when(
            to_json(variant).startswith("{"), from_json(text, schema)
        ),
    )
    return coalesce(
        extract_json_value(body, path, f"array<{schema}>"), fallback_records
    )
