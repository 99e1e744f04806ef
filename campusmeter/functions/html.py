"""Extract tables and text from HTML that is not well-formed XML.

Tag and attribute names are case-insensitive, attribute values may be single-quoted, double-quoted or
unquoted, and row and cell end tags are optional. Every regex quantifier is possessive or applies to
a single character, so pages of any length can be matched without deep recursion.
"""

from __future__ import annotations

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote starts an attribute value only after an equals sign; elsewhere it is a literal character.
_ATTRIBUTE_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')?+"""
_REST_OF_TAG = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE})*+>"
_ANY_TAG = rf"</?[A-Za-z]{_REST_OF_TAG}"
_NESTED_TABLE = r"<(?i:table)\b.*?</(?i:table)\s*>"

# The JVM decoder only supports numeric and HTML 4 entities, so newer entities are first mapped to numeric ones.
_HTML5_ENTITIES = json.dumps(
    {
        f"&{name}": "".join(f"&#{ord(character)};" for character in text)
        for name, text in html5.items()
        if name.endswith(";") and name[:-1] not in name2codepoint
    }
)


def _up_to_attribute_pattern(name: str) -> str:
    """Build a regex that matches from the end of a tag name through the attribute ``name``, skipping any others."""
    attribute_pattern = rf"\s(?i:{name})(?![\w-])"
    return rf"(?:(?!{attribute_pattern})[^>=]|{_ATTRIBUTE_VALUE})*+{attribute_pattern}"


def _start_tag_pattern(tag_name: str, classes: tuple[str, ...]) -> str:
    """Build a regex for a start tag whose ``class`` attribute contains one of the given classes."""
    class_pattern = (
        rf"""\s*=\s*(?:["'](?:[^"']*\s)?)?(?:{"|".join(classes)})(?=[\s"'>])"""
    )
    return rf"<{tag_name}\b(?={_up_to_attribute_pattern('class')}{class_pattern}){_REST_OF_TAG}"


def _up_to_tag_pattern(tag_names: str) -> str:
    """Build a regex that matches everything before the next start or end tag in ``tag_names``."""
    return rf"(?:[^<]++|<(?!/?(?i:{tag_names})\b))*+"


def strip_comments_and_scripts(html: Column | str) -> Column:
    """Remove comments and scripts, whose content could be mistaken for markup."""
    return F.regexp_replace(
        html, r"(?s)<!--.*?-->|<(?i:script)\b.*?</(?i:script)\s*>", ""
    )


def text_of(html: Column) -> Column:
    """Strip tags and decode entities in an HTML fragment, without trimming whitespace."""
    stripped = F.regexp_replace(html, _ANY_TAG, "")
    entity_map = F.from_json(F.lit(_HTML5_ENTITIES), "map<string, string>")

    def to_numeric_entity(token: Column) -> Column:
        return F.coalesce(
            F.when(token.startswith("&"), F.try_element_at(entity_map, token)), token
        )

    normalised = F.array_join(
        F.transform(F.split(stripped, "(?=&)|(?<=;)"), to_numeric_entity), ""
    )
    decoded = F.reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        normalised,
    )
    return F.when(html.contains("&"), decoded).otherwise(stripped)


def extract_elements_by_class(html: Column | str, css_class: str) -> Column:
    """Return the inner HTML of each element with the given class, in document order."""
    start_tag = _start_tag_pattern("([A-Za-z][A-Za-z0-9]*+)", (css_class,))
    return F.regexp_extract_all(
        html, F.lit(rf"(?s){start_tag}(?=(.*?)(?:</(?i:\1)\s*>|\z))"), 2
    )


def extract_tables_by_class(html: Column | str, css_class: str) -> Column:
    """Return the inner HTML of each table with the given class, in document order."""
    content = rf"(?:[^<]++|{_NESTED_TABLE}|<(?!/(?i:table)\b))*+"
    return F.regexp_extract_all(
        html,
        F.lit(rf"(?s){_start_tag_pattern('(?i:table)', (css_class,))}(?=({content}))"),
        1,
    )


def extract_rows_by_class(table: Column, *classes: str) -> Column:
    """Return the inner HTML of top-level rows with any of the given classes. Nested tables are flattened to text."""
    parts = F.split(table, r"(?i)(?=<table\b)|</table\s*>")
    flattened = F.transform(
        parts,
        lambda part: F.when(
            part.ilike("<table%"), F.regexp_replace(part, _ANY_TAG, "")
        ).otherwise(part),
    )
    row_pattern = (
        f"{_start_tag_pattern('(?i:tr)', classes)}({_up_to_tag_pattern('tr')})"
    )
    return F.regexp_extract_all(F.array_join(flattened, ""), F.lit(row_pattern), 1)


def cells_of(row: Column | str) -> Column:
    """Return each cell in a row as its start tag followed by its content."""
    return F.regexp_extract_all(
        row, F.lit(rf"<(?i:t[dh])\b{_REST_OF_TAG}{_up_to_tag_pattern('t[dh]')}"), 0
    )


def has_attribute(element: Column, name: str) -> Column:
    """Check whether the element's own start tag has the given attribute."""
    return element.rlike(rf"\A<[A-Za-z]++{_up_to_attribute_pattern(name)}")
