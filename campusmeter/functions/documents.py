"""Strict JSON parsing that rejects partially valid documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_strict_json(
    text: Column | str,
    schema: str,
    is_malformed: Callable[[Column], Column] | None = None,
) -> Column:
    """Parse the text as the Spark type ``schema``, returning null unless all of it is valid JSON of that type.

    On its own, ``from_json`` returns partial results on a type mismatch, accepts an object as an array
    and ignores trailing content. Wrapping the document in an outer object enforces its type, and a
    sentinel field after it is only reached if the document ends cleanly. The sentinel's key is the
    MD5 hash of the text, so the input cannot forge it, and no additional keys are allowed.

    ``is_malformed`` can reject a document on constraints a schema cannot express, such as array length.
    """
    wrapped = F.concat(
        F.lit('{"document":'), text, F.lit(',"'), F.md5(text), F.lit('":0}')
    )
    parsed = F.from_json(
        wrapped, f"document {schema}, fault string", _STRICT_JSON_OPTIONS
    )
    has_expected_keys = F.json_object_keys(wrapped) == F.array(
        F.lit("document"), F.md5(text)
    )
    # Filter a single-element array so the result can be referenced several times but is parsed only once.
    valid = F.filter(
        F.array(parsed), lambda wrapper: wrapper["fault"].isNull() & has_expected_keys
    )
    if is_malformed:
        valid = F.filter(
            valid, lambda wrapper: ~is_malformed(wrapper["document"]).eqNullSafe(True)
        )
    return F.get(valid, 0)["document"]


def is_non_string(value: Column) -> Column:
    """Check whether a variant is neither a string nor null. Reading the field as a string would accept any type."""
    return ~F.schema_of_variant(value).isin("STRING", "VOID")


def extract_integer_field(text: Column | str, field_name: str) -> Column:
    """Extract a top-level JSON field as a long; null unless it is an integer or digit string that fits in 64 bits."""
    field_json = F.to_json(
        parse_strict_json(text, f"struct<`{field_name}`: variant>")[field_name]
    )
    return F.btrim(
        F.regexp_extract(field_json, r'\A(-?[0-9]+|"[0-9]+")\z', 1), F.lit('"')
    ).try_cast("long")
