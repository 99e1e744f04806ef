"""Tests for all-or-nothing JSON response parsing. Payloads are synthetic; only the first of each kind is valid."""

from __future__ import annotations

from datetime import date

import pytest

from campusmeter.jobs import JOBS
from tests.support import collect_sorted_rows, build_saved_file_rows, write_source

NEW_YEAR_EPOCH = 1514764800
SERIES = f'{{"target": "cell.home1.capacity_768", "datapoints": [[3, {NEW_YEAR_EPOCH}], ["null", {NEW_YEAR_EPOCH + 60}]]}}'
# A two-hour outage from midnight, overlapped for 30 minutes by a one-hour unplanned outage with start and end swapped.
OUTAGES = (
    f'{{"service": "web", "outages": [{{"start": {NEW_YEAR_EPOCH}000, "end": {NEW_YEAR_EPOCH + 7200}000, "planned": true}},'
    f' {{"start": {NEW_YEAR_EPOCH + 9000}000, "end": {NEW_YEAR_EPOCH + 5400}000}}]}}'
)
UPTIME = '{"service": "web", "national": 99.5, "target": 98, "cells": [{"name": "x", "uptime": 97.9}]}'


def build_malformed_responses(entry: str, *invalid_entries: str) -> list[str]:
    """Build payloads that combine a valid entry with trailing content or with an entry that violates the schema."""
    suffixes = (
        ',"x":1',
        ',"closed":true}',
        f',"document":[{entry}]',
        ',"fault":null',
        "}",
        " []",
    )
    schema_violations = [
        f"[{entry}, {invalid_entry}]"
        for invalid_entry in ("null", "7", *invalid_entries)
    ]
    return [f"[{entry}]{suffix}" for suffix in suffixes] + schema_violations


BAD_METRICS = build_malformed_responses(
    SERIES,
    '{"target": "t", "datapoints": [null]}',
    '{"target": "t", "datapoints": [[1, "soon"]]}',
    '{"target": "t", "datapoints": 5}',
    '{"target": {"a": 1}, "datapoints": [[1, 2]]}',
)
BAD_OUTAGES = build_malformed_responses(
    OUTAGES.replace("web", "bad"),
    '{"service": ["s"]}',
    '{"service": "s", "outages": [null]}',
)
BAD_UPTIMES = build_malformed_responses(
    UPTIME,
    '{"service": {}}',
    '{"cells": [null]}',
    '{"cells": [{"name": [1]}]}',
    '{"target": "x"}',
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    files = [
        *build_saved_file_rows("metric_json", f"[{SERIES}]", *BAD_METRICS),
        *build_saved_file_rows(
            "outage_json", f"[{OUTAGES}]", *BAD_OUTAGES, first_id=100
        ),
        *build_saved_file_rows(
            "uptime_json", f"[{UPTIME}]", *BAD_UPTIMES, first_id=200
        ),
    ]
    return write_source(tmp_path_factory.mktemp("responses"), saved_files=files)


@pytest.mark.parametrize(
    ("job", "samples", "listing"),
    [
        (
            "read_metric_json",
            [(1, NEW_YEAR_EPOCH, 3), (1, NEW_YEAR_EPOCH + 60, None)],
            "metric_json_rejects",
        ),
        (
            "stream_metric_merge",
            [(1, NEW_YEAR_EPOCH, 3)],
            "unreadable_metric_deliveries",
        ),
    ],
)
def test_malformed_metrics_yield_no_samples_and_are_quarantined(
    spark, source, store, job, samples, listing
):
    assert (
        collect_sorted_rows(
            JOBS[job](spark, source, store=store.root), "file_id", "epoch_s", "value"
        )
        == samples
    )
    assert collect_sorted_rows(store.read(listing), "file_id") == [
        (file_id,) for file_id in range(2, len(BAD_METRICS) + 2)
    ]


def test_only_valid_response_is_charted(spark, source):
    points = collect_sorted_rows(
        JOBS["capacity_series_json"](spark, source), "file_id", "epoch_s", "value"
    )
    assert points == [(1, NEW_YEAR_EPOCH - 1000, 0), (1, NEW_YEAR_EPOCH, 3)]


def test_overlapping_outages_are_listed_separately_but_not_double_counted(
    spark, source
):
    outages = collect_sorted_rows(
        JOBS["outage_hours"](spark, source),
        "service",
        "planned",
        "outage_date",
        "hours",
    )
    assert outages == [
        ("web", None, date(2018, 1, 1), 1),
        ("web", True, date(2018, 1, 1), 2),
    ]
    monthly_df = JOBS["service_monthly_availability"](spark, source)
    assert collect_sorted_rows(monthly_df, "service") == [("web",)] * 12
    expected_january = (
        "web",
        date(2018, 1, 1),
        9_000_000,
        3_600_000,
        pytest.approx(100 * (1 - 2.5 / 744)),
    )
    assert collect_sorted_rows(monthly_df.filter("availability < 100")) == [
        expected_january
    ]


def test_only_valid_uptime_report_is_summarised(spark, source):
    assert collect_sorted_rows(JOBS["uptime_summary"](spark, source)) == [
        (200, 0, 0, "web", "x", 97.9, 98, 99.5, 97, 97)
    ]
