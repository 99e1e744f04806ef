"""Parsers for the newer cluster's three text exports: user rosters, usage minutes and job counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.functions.text import trim_blanks, parse_unsigned_int
from campusmeter.operators.latest import get_last_per_key
from campusmeter.sources.saved_files import (
    explode_lines,
    filter_by_kind,
    explode_data_lines,
    with_parsed_columns,
)

EXPORT_KINDS = ("roster", "usage", "job_counts")
ROSTER_FIELDS = ("username", "email", "full_name", "department")

_MAX_DIGITS = 15


def _extract_records(files_df: DataFrame, kind: str) -> DataFrame:
    """Return the data lines for ``kind``, stripping any leading BOM so a first-line comment is still recognised."""
    return explode_data_lines(
        filter_by_kind(files_df, kind).withColumn(
            "body", F.regexp_replace("body", r"\A\uFEFF", "")
        )
    )


def parse_roster(files_df: DataFrame) -> DataFrame:
    """Parse rosters and deduplicate by quarter and username, keeping the last record by file ID and line number."""
    schema = ", ".join(f"{name} string" for name in ROSTER_FIELDS)
    record = F.from_csv(
        "line", schema, {"escape": '"', "ignoreLeadingWhiteSpace": "true"}
    )
    records_df = (
        _extract_records(files_df, "roster")
        .select("quarter_label", "file_id", "line_no", F.inline(F.array(record)))
        .withColumns({name: trim_blanks(name) for name in ROSTER_FIELDS})
        .filter("username <> ''")
    )
    return get_last_per_key(
        records_df, ["quarter_label", "username"], ["file_id", "line_no"]
    ).drop("file_id", "line_no")


def parse_usage(files_df: DataFrame) -> DataFrame:
    """Return the rows of ``parse_usage_with_totals`` that have a non-empty login."""
    return parse_usage_with_totals(files_df).filter("login <> ''")


def parse_usage_with_totals(files_df: DataFrame) -> DataFrame:
    """Parse each usage line into account, login and minutes. A line with an empty login is an account total.

    A file is pipe-delimited if its header contains a pipe, and comma-delimited otherwise.
    """
    is_pipe_delimited = F.col("header").contains("|")
    fields = F.when(is_pipe_delimited, F.split("line", r"\|")).otherwise(
        F.split("line", ",")
    )
    account, login, minutes = (
        trim_blanks(F.get("fields", position)) for position in range(3)
    )
    fields_df = with_parsed_columns(_extract_records(files_df, "usage"), fields=fields)
    return (
        with_parsed_columns(
            fields_df,
            account=account,
            login=login,
            minutes=parse_unsigned_int(minutes, _MAX_DIGITS),
        )
        .withColumn(
            "reason", F.when(F.isnull("minutes"), "the minutes are not a whole number")
        )
        .select(
            "file_id",
            "line_no",
            "quarter_label",
            "account",
            "login",
            "minutes",
            "line",
            "reason",
        )
    )


def parse_job_counts(files_df: DataFrame) -> DataFrame:
    """Parse whitespace-delimited lines of cluster, ``account``, empty jobs, ``jobs`` and share, one row per line."""
    lines_df = explode_lines(filter_by_kind(files_df, "job_counts")).filter(
        (trim_blanks("line") != "") & ~F.col("line").startswith("#")
    )
    fields_df = with_parsed_columns(
        lines_df, fields=F.regexp_extract_all("line", F.lit(r"[^ \t]+"), 0)
    )
    return (
        with_parsed_columns(
            fields_df,
            account=F.get("fields", 1),
            jobs=parse_unsigned_int(F.get("fields", 3), _MAX_DIGITS),
        )
        .withColumn(
            "reason", F.when(F.isnull("jobs"), "the job count is not a whole number")
        )
        .select(
            "file_id", "line_no", "quarter_label", "account", "jobs", "line", "reason"
        )
    )
