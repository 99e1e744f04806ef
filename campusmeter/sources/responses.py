"""Parsers for saved monitoring system responses and the capacity returns submitted by sites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmeter.functions import html
from campusmeter.functions.documents import is_non_string, parse_strict_json
from campusmeter.functions.text import (
    decimal_number,
    iso_date,
    parse_timestamp,
    parse_unsigned_int,
)
from campusmeter.sources.saved_files import (
    explode_lines,
    filter_by_kind,
    with_parsed_columns,
)

FUNDING_SOURCES = ("national", "home", "co")

# Samples are read as strings: with a numeric type, a single quoted "null" would invalidate the whole file.
# Names are read as variants so that non-string values, such as objects or numbers, can be detected.
_METRICS_SCHEMA = "array<struct<target: variant, datapoints: array<array<string>>>>"
_OUTAGES_SCHEMA = "array<struct<service: variant, outages: array<struct<start: bigint, `end`: bigint, planned: boolean>>>>"
_UPTIMES_SCHEMA = """array<struct<service: variant, national: double, target: double,
                           cells: array<struct<name: variant, uptime: double>>>>"""


def _select_documents(files_df: DataFrame, kind: str, document: Column) -> DataFrame:
    return filter_by_kind(files_df, kind).select(
        "file_id", "saved_at", document.alias("document")
    )


def _parse_named_lists(
    schema: str,
    name_field: str,
    items_field: str,
    is_invalid_item: Callable[[Column], Column],
) -> Column:
    """Parse ``body`` as a JSON array of entries with a name and an item list; null if any entry or item is invalid."""

    def is_invalid_entry(entry: Column) -> Column:
        return (
            entry.isNull()
            | is_non_string(entry[name_field])
            | F.exists(entry[items_field], is_invalid_item)
        )

    parsed = parse_strict_json(
        "body", schema, lambda document: F.exists(document, is_invalid_entry)
    )
    return parsed.cast(schema.replace("variant", "string"))


def parse_metric_documents(files_df: DataFrame) -> DataFrame:
    """Return one row per JSON metric response. ``document`` holds the array of series, or null if malformed."""

    def is_invalid_sample(point: Column) -> Column:
        has_invalid_time = F.isnotnull(F.get(point, 1)) & F.isnull(
            parse_sample_time(point)
        )
        return point.isNull() | (F.array_size(point) != 2) | has_invalid_time

    return _select_documents(
        files_df,
        "metric_json",
        _parse_named_lists(_METRICS_SCHEMA, "target", "datapoints", is_invalid_sample),
    )


def parse_sample_value(point: Column) -> Column:
    """Return the value of a ``[value, epoch seconds]`` pair, or null if it is null or non-numeric."""
    return decimal_number(F.get(point, 0))


def parse_sample_time(point: Column) -> Column:
    """Return the epoch seconds of a ``[value, epoch seconds]`` pair."""
    return F.get(point, 1).try_cast("long")


def parse_metric_json(files_df: DataFrame) -> DataFrame:
    """Return one row per sample, with its series and point positions, plus one row per malformed file."""
    reason = F.when(
        F.isnull("document"), "the body is not a complete JSON list of series"
    )
    return (
        parse_metric_documents(files_df)
        .withColumn("reason", reason)
        .select(
            "file_id",
            "saved_at",
            "reason",
            F.posexplode_outer("document").alias("series_pos", "series"),
        )
        .select("*", "series.*")
        .select("*", F.posexplode_outer("datapoints").alias("point_pos", "point"))
        .filter("point_pos IS NOT NULL OR reason IS NOT NULL")
        .withColumns(
            {
                "epoch_s": parse_sample_time(F.col("point")),
                "value": parse_sample_value(F.col("point")),
            }
        )
        .select(
            "file_id",
            "series_pos",
            "point_pos",
            "target",
            "epoch_s",
            "value",
            "saved_at",
            "reason",
        )
    )


def parse_metric_csv(files_df: DataFrame) -> DataFrame:
    """Parse headerless ``target,time,value`` files into one row per line, dropping samples with an empty value."""
    has_three_fields = F.array_size("fields") == 3
    reason = (
        F.when(~has_three_fields, "the line does not have three fields")
        .when(F.isnull("sampled_at"), "the time is not yyyy-MM-dd HH:mm:ss")
        .when(F.isnull("value"), "the value is not a number")
    )
    target, time, value = (F.get("fields", position) for position in range(3))
    fields_df = with_parsed_columns(
        explode_lines(filter_by_kind(files_df, "metric_csv")),
        fields=F.split("line", ","),
    )
    samples_df = fields_df.filter(~has_three_fields | (value != ""))
    parsed_df = with_parsed_columns(
        samples_df, sampled_at=parse_timestamp(time), value=decimal_number(value)
    )
    return parsed_df.select(
        "file_id",
        "line_no",
        target.alias("target"),
        "sampled_at",
        "value",
        "line",
        reason.alias("reason"),
    )


def parse_capacity_returns(files_df: DataFrame) -> DataFrame:
    """Return one row per ``date,source,cores`` line, after deduplicating files by content hash."""
    returns_df = filter_by_kind(files_df, "capacity_csv").select("file_id", "body")
    first_file_ids_df = returns_df.groupBy(F.sha2("body", 256)).agg(
        F.min("file_id").alias("file_id")
    )
    deduplicated_df = returns_df.join(first_file_ids_df, "file_id", "left_semi")
    reason = (
        F.when(F.array_size("fields") != 3, "the line does not have three fields")
        .when(F.isnull("day"), "the date is not yyyy-MM-dd")
        .when(~F.col("source").isin(*FUNDING_SOURCES), "the funding source is unknown")
        .when(F.isnull("cores"), "the cores are not a whole number")
    )
    day, source, cores = (F.get("fields", position) for position in range(3))
    fields_df = with_parsed_columns(
        explode_lines(deduplicated_df).filter("line_no > 1"),
        fields=F.split("line", ","),
    )
    parsed_df = with_parsed_columns(
        fields_df, day=iso_date(day), source=source, cores=parse_unsigned_int(cores, 9)
    )
    return parsed_df.select(
        "file_id", "line_no", "day", "source", "cores", "line", reason.alias("reason")
    )


def parse_outages(files_df: DataFrame) -> DataFrame:
    """Return one row per outage of a named service. A service with no outages gets one row with null outage columns."""
    return (
        _select_documents(
            files_df,
            "outage_json",
            _parse_named_lists(_OUTAGES_SCHEMA, "service", "outages", F.isnull),
        )
        .select(F.inline_outer("document"))
        .filter("service IS NOT NULL")
        .select("service", F.inline_outer("outages"))
        .withColumnsRenamed({"start": "start_ms", "end": "end_ms"})
    )


def parse_uptime_documents(files_df: DataFrame) -> DataFrame:
    """Return one row per uptime response. ``document`` holds the array of services, or null if malformed."""
    services = _parse_named_lists(
        _UPTIMES_SCHEMA,
        "service",
        "cells",
        lambda cell: cell.isNull() | is_non_string(cell["name"]),
    )
    return _select_documents(files_df, "uptime_json", services)


def parse_availability_documents(files_df: DataFrame) -> DataFrame:
    """Return one row per availability page. ``document`` holds the service state table, or null if it is missing.

    The page's first title has no table, so title k corresponds to table k - 1.
    """
    titles = F.transform(
        html.extract_elements_by_class("page", "dataTitle"), html.text_of
    )
    title_position = F.array_position(
        F.transform(titles, lambda title: title.contains("Service State Breakdowns")),
        True,
    )
    table = F.get(
        html.extract_tables_by_class("page", "data"), (title_position - 2).cast("int")
    )
    return _select_documents(
        files_df.withColumn("page", html.strip_comments_and_scripts("body")),
        "availability_html",
        table,
    )
