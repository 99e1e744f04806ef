"""String matching, trimming and strict parsing for raw text."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def contains_any(text: Column | str, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings, ignoring case. Return false for null text."""
    lowered = F.lower(text)
    has_match = reduce(
        or_,
        (lowered.contains(substring.lower()) for substring in substrings),
        F.lit(False),
    )
    return F.isnotnull(text) & has_match


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_blanks(text: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs. Null becomes an empty string."""
    return F.btrim(empty_if_null(text), F.lit(" \t"))


def trim_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.regexp_replace(empty_if_null(text), r"(?U)\A\s+|(?<!\s)\s+\z", "")


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a long. Return null for anything else, including signed numbers."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal number as a double. Return null for anything else, including ``NaN`` and ``Infinity``."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE} {_TIME}\z"), text.try_cast("timestamp_ntz"))


def map_code_to_label(code: Column | str, labels: Mapping) -> Column:
    """Look up a code's label in a small static mapping, returning null for unknown codes."""
    if not labels:
        return F.lit(None).cast("string")
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values()))), code
    )
