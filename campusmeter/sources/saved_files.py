"""Helpers for splitting saved text files into numbered lines.

Parsers tag invalid lines with a ``reason`` instead of dropping them, so a job can publish the
valid rows (``get_valid_rows``) and quarantine the rest (``get_rejected_rows``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_END = r"\r?\n"


def filter_by_kind(files_df: DataFrame, kind: str) -> DataFrame:
    return files_df.filter(F.col("kind") == kind)


def explode_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty ``line``. ``line_no`` is 1-based and counts empty lines too."""
    return _explode_with_line_numbers(files_df, F.split("body", LINE_END))


def explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Like ``explode_lines``, but skip ``#`` comments and move the first remaining line to a ``header`` column."""
    lines = F.split("body", LINE_END)
    header_no = F.array_position(F.transform("lines", _is_content_line), True).cast(
        "int"
    )
    with_header_df = (
        files_df.withColumn("lines", lines)
        .withColumn("header_no", header_no)
        .withColumn("header", F.get("lines", F.col("header_no") - 1))
    )
    records_df = _explode_with_line_numbers(with_header_df, F.col("lines")).filter(
        _is_content_line(F.col("line"))
    )
    return records_df.filter("line_no > header_no").drop("lines", "header_no")


def _is_content_line(line: Column) -> Column:
    return (line != "") & ~line.startswith("#")


def _explode_with_line_numbers(files_df: DataFrame, lines: Column) -> DataFrame:
    exploded_df = files_df.select(
        "*", F.posexplode_outer(lines).alias("line_no", "line")
    ).drop("body")
    return exploded_df.filter("line <> ''").withColumn("line_no", F.col("line_no") + 1)


def with_parsed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With a plain projection, each expression would be re-evaluated for every reference in a downstream filter.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have no rejection reason."""
    return parsed_df.filter("reason IS NULL").drop("line", "reason")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines or files with their location and rejection reason."""
    diagnostic_columns = [
        name
        for name in ("file_id", "line_no", "line", "reason")
        if name in parsed_df.columns
    ]
    return parsed_df.filter("reason IS NOT NULL").select(*diagnostic_columns)
