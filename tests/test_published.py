"""Tests for job side outputs: exports, totals, data quality findings and rejected records."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from campusmeter.plans.cloud.hours import cloud_cohort_usage
from campusmeter.plans.cloud.quarterly import cloud_committee_report
from campusmeter.plans.monitoring.free_capacity import get_look_back_start
from campusmeter.plans.operations.downloads import resolve_date_range, export_slices
from campusmeter.plans.quality.checks import check_freshness
from campusmeter.settings import DEFAULTS, FACULTIES
from campusmeter.sinks.tables import UnknownTableError
from tests.support import read_exported_rows, collect_sorted_rows


def read_exported_json(run, name):
    files = Path(run.store.exports.latest(name).removeprefix("file:")).glob("part-*")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("job", "section", "order"),
    [
        ("cloud_project_hours", "quarter_end", lambda row: -int(row["vcpu_hours"])),
        ("cloud_yearly_vcpus", "year", lambda row: int(row["vcpus"])),
        ("cloud_yearly_hours", "year", lambda row: -int(row["vcpu_hours"])),
        (
            "cloud_yearly_hours_by_cell",
            "year",
            lambda row: (row["project_name"], row["cell_name"]),
        ),
        ("hpc_yearly_users", "year", lambda row: int(row["user_id"])),
        (
            "storage_yearly_statement",
            "year",
            lambda row: (row["faculty"], int(row["collection_id"])),
        ),
    ],
)
def test_period_exports_are_complete_and_sorted(runs, job, section, order):
    run = runs(job)
    for period, count in Counter(row[section] for row in run.rows).items():
        exported_rows = run.exported(job, f"{section}={period}")
        assert len(exported_rows) == count
        assert exported_rows == sorted(exported_rows, key=order)


@pytest.mark.parametrize(
    ("job", "section"),
    [
        ("cloud_committee_report", "section"),
        ("hpc_committee_report", "section"),
        ("storage_quarterly_share", "quarter_label"),
        ("faculty_service_statement", "faculty"),
    ],
)
def test_tsv_sections_contain_all_report_rows(runs, job, section):
    run = runs(job)
    exported_rows = [
        record | {section: name}
        for name in {row[section] for row in run.rows}
        for record in run.exported(job, f"{section}={name}", "\t")
    ]
    assert len(exported_rows) == len(run.rows)
    for row in run.rows:
        assert {
            name: "" if value is None else str(value) for name, value in row.items()
        } in exported_rows


def test_yearly_totals_match_detail_rows(runs):
    run = runs("cloud_yearly_hours")
    for totals in run.exported("cloud_yearly_hours_totals", separator="\t"):
        entries = [row for row in run.rows if row["year"] == int(totals["year"])]
        assert int(totals["entries"]) == len(entries)
        assert int(totals["unknown_entries"]) == sum(
            row["faculties"] == "Unknown" for row in entries
        )
        assert (
            totals["vcpu_hours_text"]
            == f"{sum(row['vcpu_hours'] for row in entries):,}"
        )


def test_faculty_and_excluded_hours_sum_to_total_project_hours(runs):
    run = runs("cloud_quarterly_hours")
    reported_hours = sum(
        row[faculty.lower()] for row in run.rows for faculty in FACULTIES
    )
    excluded_hours = sum(
        row["vcpu_hours"] for row in run.stored("cloud_hours_left_out")
    )
    assert excluded_hours > 0
    assert reported_hours + excluded_hours == sum(
        row["vcpu_hours"] for row in runs("cloud_project_hours").rows
    )


def test_date_range_selects_latest_stored_quarter(spark, runs):
    run = runs("cloud_committee_report", "sample")
    date_range = (date(2016, 1, 1), date(2017, 6, 30))
    report_df = cloud_committee_report(
        spark, run.source, store=run.store.root, newest_between=date_range
    )
    assert Counter(collect_sorted_rows(report_df, "quarter_label")) == {("2017Q2",): 25}
    assert run.store.table("cloud_quarterly_hours").version == 1


def test_storage_shares_sum_to_approximately_100_percent(runs):
    totals = runs("storage_quarterly_share").exported(
        "storage_quarterly_share_totals", separator="\t"
    )
    assert [row["quarter_label"] for row in totals] == [
        "2017Q2",
        "2017Q3",
        "2017Q4",
        "2018Q1",
        "2018Q2",
    ]
    assert all(abs(Decimal(row["percent"]) - 100) < Decimal("0.07") for row in totals)


def test_ledger_export_is_sorted_by_collection_product_and_entry(runs):
    run = runs("storage_ledger_history")
    sort_cols = ("collection_id", "product_code", "entry_id")
    exported_keys = [
        [int(row[name] or -1) for name in sort_cols]
        for row in run.exported("storage_ledger_history")
    ]
    assert exported_keys == sorted(
        [row[name] or -1 for name in sort_cols] for row in run.rows
    )


def test_legacy_cluster_sections_list_faculties_alphabetically(runs):
    section = runs("hpc_quarterly_faculty").exported(
        "hpc_quarterly_faculty", "quarter_label=2018Q1", "\t"
    )
    assert [row["label"] for row in section] == [*FACULTIES, "active_users", "jobs"]


def test_exports_only_roster_users_that_determined_attribution(runs):
    users = runs("hpc_attribute_usage").exported(
        "hpc_attributed_users", "quarter_label=2018Q1"
    )
    expected = [("ada", "MGSE"), ("bo", "FoS"), ("cy", "External"), ("gus", "External")]
    assert [(user["username"], user["faculty"]) for user in users] == expected


def test_known_and_unknown_logins_cover_all_usage_rows(runs):
    run = runs("hpc_user_usage")
    combined_rows = [*run.exported("hpc_user_usage"), *run.stored("hpc_unknown_logins")]
    expected = sorted(
        (row["file_id"], row["line_no"]) for row in runs("hpc_read_usage").rows
    )
    assert (
        sorted((int(row["file_id"]), int(row["line_no"])) for row in combined_rows)
        == expected
    )


def test_quarters_with_missing_exports_are_reported(runs):
    missing = {
        tuple(row.values())
        for row in runs("hpc_committee_report").stored("hpc_missing_exports")
    }
    assert missing == {
        ("2017Q3", "roster"),
        ("2017Q3", "usage"),
        ("2017Q4", "roster"),
        ("2017Q4", "job_counts"),
    }


@pytest.mark.parametrize(
    ("job", "table", "line_numbers"),
    [
        ("cloud_capacity", "cloud_capacity_rejects", [4, 5, 6, 7, 8]),
        ("capacity_series_csv", "capacity_series_rejects", [1, 6, 6, 7, 7]),
        ("hpc_read_usage", "hpc_usage_rejects", [9, 9, 10, 10, 11, 11, 12, 12]),
        ("hpc_job_total", "hpc_job_count_rejects", [6, 7, 8]),
    ],
)
def test_invalid_lines_are_quarantined_with_reason(runs, job, table, line_numbers):
    rejects = runs(job).stored(table)
    assert sorted(row["line_no"] for row in rejects) == line_numbers
    assert all(row["file_id"] and row["line"] and row["reason"] for row in rejects)


def test_rejects_malformed_responses_but_not_empty_ones(runs):
    assert len(runs("read_metric_json").stored("metric_json_rejects")) == 4


def test_summary_counts_match_findings(runs):
    orphans = runs("check_orphans")
    unattributed = runs("hpc_unattributed")
    orphan_count = len({row["project_id"] for row in orphans.rows})
    assert orphans.stored("orphan_project_counts") == [
        {"with_users": 41 - orphan_count, "without_users": orphan_count}
    ]
    counts = {
        row["category"]: row["addresses"]
        for row in unattributed.stored("hpc_unattributed_counts")
    }
    assert counts == Counter(row["category"] for row in unattributed.rows)


def test_harvests_store_findings_without_failing(runs):
    cloud = runs("harvest_cloud")
    storage = runs("harvest_storage")
    assert {
        "domain": "cell",
        "value": "cloud!gone",
        "status": "missing",
    } in cloud.stored("cell_findings")
    assert [row["stale"] for row in cloud.stored("source_freshness")] == [False]
    assert cloud.stored("project_faculty_counts")[0]["candidates"] == len(
        runs("cloud_project_contacts").rows
    )
    assert {row["value"] for row in storage.stored("product_findings")} == {
        "Fast",
        "disk",
        "Old",
    }


def test_stale_source_logs_warning(spark, awkward, caplog):
    findings_df = check_freshness(spark, awkward, last_load=date(2018, 7, 2))
    assert collect_sorted_rows(findings_df.filter("NOT stale"), "table_name") == [
        ("hpc_jobs",)
    ]
    assert "instances has no rows since 2018-07-02" in caplog.text


def test_csv_export_has_single_header_and_is_sorted_by_date(runs):
    run = runs("report_export_csv")
    header, *rows = read_exported_rows(run.store.exports.latest("cloud_used_oneMonth"))
    assert header == ["report_date", *(faculty.lower() for faculty in FACULTIES)]
    assert [row[0] for row in rows] == [
        "2018-04-30",
        *(f"2018-05-{day:02}" for day in range(1, 32)),
    ]
    with pytest.raises(UnknownTableError):
        export_slices(
            run.store, "cloud_unheard_of", {"all": resolve_date_range(DEFAULTS, "all")}
        )


def test_chart_series_are_written_in_date_order(runs):
    all_series = read_exported_json(runs("report_chart_series"), "report_chart_series")
    expected_timestamps = list(range(1467331200000, 1530403200000, 86400000))
    assert len(all_series) == 4 * 13
    assert all(
        [timestamp for timestamp, _ in series["values"]] == expected_timestamps
        for series in all_series
    )


def test_capacity_json_export_includes_anchor_points(runs):
    responses = read_exported_json(runs("capacity_series_json"), "capacity_series_json")
    assert min(responses, key=lambda response: response["file_id"])["series"] == [
        {
            "key": "Home 1",
            "values": [[0, 1498887800], [0, 1520000000], [5, 1520000000]],
        },
        {"key": "Private", "values": [[0, 1519999000]]},
    ]


def test_capacity_csv_export_has_no_header(runs):
    rows = read_exported_rows(
        runs("capacity_series_csv").store.exports.latest("capacity_series_csv")
    )
    assert rows == 2 * [["Home 1", "2018-05-31 06:00:00", "0.0"]] + 2 * [
        ["Private", "2018-07-01 06:00:00", "-2.5"]
    ]


def test_look_back_uses_31_days_for_one_month_and_calendar_months_for_three():
    assert get_look_back_start(DEFAULTS.now, "oneMonth") == datetime(2018, 5, 31, 6)
    assert get_look_back_start(DEFAULTS.now, "threeMonths") == datetime(2018, 4, 1, 6)
    with pytest.raises(ValueError, match="fortnight"):
        get_look_back_start(DEFAULTS.now, "fortnight")


def test_cohort_accepts_explicit_project_ids(spark, awkward):
    cohort = {
        "name_pattern": "^nothing",
        "home_name_contains": [],
        "project_ids": ["p1", "purged"],
    }
    usage_df = cloud_cohort_usage(spark, awkward, **cohort, end=date(2018, 1, 1))
    assert collect_sorted_rows(usage_df, "project_id") == [("p1",), ("purged",)]
