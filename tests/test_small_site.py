"""Tests for report output on a small synthetic site, compared with hand-calculated values."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from typing import NamedTuple

import pytest

from campusmeter.jobs import JOBS
from campusmeter.settings import DEFAULTS
from tests.awkward import DIRECTORY, LOOKUPS
from tests.support import collect_sorted_rows, build_saved_file_rows, write_source

FIVE_DAYS = replace(DEFAULTS, start=date(2018, 1, 1), now=datetime(2018, 1, 6))
LAST_DAY = {"start": date(2018, 1, 5), "end": date(2018, 1, 6)}
DAY = "day(report_date)"

ADA = "ada@unihome.example"
HOME = {"organisation": "Homevale", "personal": False, "quota_instances": 1}
SITE = {
    # a: always running; b: runs three hours; c: guest instance deleted at midnight; d: inactive with no deletion time.
    "instances": [
        ("a", "p", 1, "cloud!private", "home-1", "2017-12-31 12:00", None, True, 2),
        (
            "b",
            "p",
            1,
            "cloud!west",
            None,
            "2018-01-02 09:00",
            "2018-01-02 12:00",
            False,
            4,
        ),
        (
            "c",
            "q",
            1,
            "cloud!home1",
            None,
            "2018-01-03 12:00",
            "2018-01-05 00:00",
            False,
            8,
        ),
        ("d", "gone", 9, None, None, "2018-01-05 18:00", None, False, 1),
    ],
    "projects": [
        HOME
        | dict(
            id="p",
            display_name="Alpha",
            quota_vcpus=4,
            assigned_faculty="FoS",
            extra='{"allocation_id": 1}',
        ),
        dict(
            id="q",
            display_name="Guest",
            assigned_faculty="mse",
            extra='{"allocation_id": 1}, "a": 1',
        ),
        HOME
        | dict(
            id="r", display_name="Rest", quota_vcpus=10, extra='{"allocation_id": "3"}'
        ),
    ],
    "allocation_requests": [
        (
            1,
            None,
            "p",
            "A",
            ADA,
            "",
            "1301",
            "060101",
            None,
            50,
            50,
            0,
            8,
            None,
            None,
            "2018-01-03 10:00",
        ),
        (
            2,
            1,
            "p",
            "A",
            None,
            None,
            "1301",
            None,
            None,
            None,
            None,
            None,
            2,
            None,
            None,
            "2018-01-02 00:00",
        ),
        dict(
            id=3,
            project_id="r",
            contact_email="gus@far.example",
            cores=5,
            modified_time="2017-01-01 10:00",
        ),
    ],
    "user_accounts": [
        (1, "cloud", ADA),
        dict(
            id=2,
            service="hpc",
            email="bo@unihome.example",
            username="zed",
            department="Btany",
        ),
        dict(id=3, service="hpc", department="Choreography"),
    ],
    "hpc_jobs": [(1, 2, "pHome1", "2017-10-01", 90, 5, None)] * 2,
    "storage_collections": [(1, "One"), (2, "Two")],
    "storage_requests": [(1, 1, 2, 7)],
    "storage_ledger": [
        (1, 1, 1, 1, 100, "2018-01-02", "2017-12-01"),
        (2, None, 2, 10, 7, None, "2017-12-01"),
    ],
    "storage_readings": [
        *(
            (1, 1, f"2018-01-0{day}", 100, used)
            for day, used in ((1, 10), (3, 20), (5, 30))
        ),
        (3, 23, "2018-01-02", 5, 6),
        (1, 7, "2018-01-01", 1, 1),
    ],
    "saved_files": [
        *build_saved_file_rows(
            "roster",
            f"username,email,full_name,department\nada,{ADA},Ada,Botany\ngus,gus@far.example",
        ),
        *build_saved_file_rows(
            "usage",
            "\ufeff# a, b\nAccount|Login|Used\nproj1||200\nproj1|ada|120\nproj1|gus|60\nproj1|gus|n/a\n"
            "comp1|zed|30\nproj2|zed|20\nproj2|guest01|10",
            first_id=2,
        ),
        *build_saved_file_rows("job_counts", "# jobs\n c\tproj1 0  7 1%", first_id=3),
        *build_saved_file_rows(
            "metric_csv",
            "t,2018-01-01 00:00:00,\nt,2018-01-01 01:00:00,2.5",
            first_id=4,
        ),
    ],
    "directory_entries": DIRECTORY,
    "site_lookups": LOOKUPS,
}


class JobCase(NamedTuple):
    columns: str
    rows: list[tuple]
    where: str = "true"
    options: dict = {}


def build_daily_rows(*series: list) -> list[tuple]:
    return list(zip(range(1, 6), *series, strict=True))


CASES = {
    "classify_research_codes": JobCase(
        "*", [(1, "060101", "MSE"), (2, "1301", "MGSE"), (3, None, "Unknown")]
    ),
    "faculty_assignment_drift": JobCase("*", [("p", "FoS", "MDHS", 24)]),
    "department_alias_suggestions": JobCase(
        "*", [("btany", 1, "botany", "FoS", 1), ("choreography", 1, None, None, None)]
    ),
    "allocation_daily_changes": JobCase(
        f"{DAY} request_id", [(1, 2), (1, 3), (2, 2), (3, 1)]
    ),
    "cloud_allocation_history": JobCase(
        f"{DAY} projects cores",
        build_daily_rows([1] * 5, [2, 2, 8, 8, 8]),
        "faculty = 'FoS'",
    ),
    "cloud_allocation_links": JobCase("*", [("p", "Alpha", 1), ("r", "Rest", 3)]),
    "cloud_allocated": JobCase(
        f"{DAY} fos unknown", build_daily_rows([0, 0, 4, 4, 4], [10] * 5)
    ),
    "cloud_burst_headroom": JobCase(
        f"{DAY} headroom utilisation",
        build_daily_rows([-2, -2, 2, 2, 2], [None, None, 0.5, 0.5, 0.5]),
        "faculty = 'FoS'",
    ),
    "project_collaboration_groups": JobCase(
        "*", [("gone", "gone", 1, 1), ("p", "p", 2, 1), ("q", "p", 2, 1)]
    ),
    "alive_daily_rules": JobCase(
        f"rule {DAY} vcpus",
        [
            ("held_on_day", 3, 10),
            *(
                ("touches_day", day, vcpus)
                for day, vcpus in ((2, 6), (3, 10), (4, 10), (5, 11))
            ),
            *(("touches_day_lasting", day, 10) for day in (3, 4, 5)),
        ],
        "vcpus <> 2",
    ),
    "alive_period_rules": JobCase(
        "rule projects vcpus",
        [
            ("active_by_end_time", 2, 3),
            ("active_in_period", 1, 2),
            ("changed_or_running", 1, 2),
            ("overlaps_period", 2, 3),
        ],
        "quarter_label = '2018Q2'",
        {"settings": DEFAULTS},
    ),
    "cloud_machines_on_day": JobCase(
        "instance_id touches_day_lasting held_on_day ran_whole_day",
        [
            ("a", True, True, True),
            ("c", True, False, False),
            ("d", False, False, False),
        ],
    ),
    "reconcile_home_counts": JobCase(
        f"{DAY} by_cell by_zone guest_vcpus",
        build_daily_rows([1, 1, 2, 2, 2], [1] * 5, [0, 0, 8, 8, 8]),
    ),
    "cloud_active_users": JobCase(
        f"{DAY} at_home_only in_both others_at_home",
        build_daily_rows([1, 0, 1, 1, 1], [0, 1, 0, 0, 0], [0, 0, 1, 1, 1]),
    ),
    "cloud_top_projects": JobCase(
        f"{DAY} vcpus tenant_name", build_daily_rows([2] * 5, ["Alpha"] * 5)
    ),
    "cloud_private_cell": JobCase(
        f"{DAY} project_id vcpus faculty",
        build_daily_rows(["p"] * 5, [2] * 5, ["FoS"] * 5),
    ),
    "cloud_hours_subtotals": JobCase(
        "year vcpu_hours",
        [(None, 570), (2017, 24), (2018, 546)],
        "level IN ('year', 'total')",
    ),
    "cloud_project_timeline": JobCase(
        "*",
        [
            ("gone", 1, "2018-01-05 18:00:00 - 2018-01-06 00:00:00"),
            ("p", 1, "2018-01-05 00:00:00 - 2018-01-06 00:00:00"),
            ("q", 1, "2018-01-05 00:00:00 - 2018-01-05 00:00:00"),
        ],
        options=LAST_DAY,
    ),
    "cloud_lifetime_listing": JobCase(
        "instance_id vcpu_seconds",
        [("a", 172_800), ("c", 0), ("d", 21_600)],
        options=LAST_DAY,
    ),
    "approx_rolling_active_users": JobCase(
        f"{DAY} users projects",
        build_daily_rows([1, 1, 1, 1, 2], [1, 1, 2, 2, 3]),
        "cell IS NULL",
    ),
    "cloud_quarterly_users": JobCase(
        "quarter_end mgse", [(date(2017, 12, 31), 1)], "mgse + unknown + external > 0"
    ),
    "hpc_read_roster": JobCase(
        "username full_name department", [("ada", "Ada", "Botany"), ("gus", "", "")]
    ),
    "hpc_read_usage": JobCase(
        "line_no minutes", [(4, 120), (5, 60), (7, 30), (8, 20), (9, 10)]
    ),
    "hpc_read_job_counts": JobCase("line_no account jobs", [(2, "proj1", 7)]),
    "hpc_unlisted_logins": JobCase(
        "*", [("guest01", 1, 10, 0, None), ("zed", 1, 50, 20, "bo@unihome.example")]
    ),
    "hpc_roster_unattributed": JobCase("*", [("External", "gus@far.example", 1, 60)]),
    "hpc_reconcile_totals": JobCase(
        "account reported_minutes user_minutes difference unreadable_lines",
        [
            ("comp1", None, 30, None, 0),
            ("proj1", 200, 180, 20, 1),
            ("proj2", None, 30, None, 0),
        ],
    ),
    "hpc_faculty_hours": JobCase(
        "faculty hours string(percent)",
        [
            ("External", 1, "33.33"),
            ("FoS", 2, "50.00"),
            ("MDHS", 0, "4.17"),
            ("MSE", 0, "12.50"),
        ],
        "minutes > 0",
    ),
    "hpc_quarterly_users": JobCase(
        "quarter_label cpu_minutes mem vmem",
        [("2017Q3", 3.0, 10, None), ("2017Q4", 3.0, 10, None)],
    ),
    "read_metric_csv": JobCase(
        "line_no sampled_at value", [(2, datetime(2018, 1, 1, 1), 2.5)]
    ),
    "check_domain": JobCase(
        "value status",
        [
            ("NULL", "new"),
            ("cloud!gone", "missing"),
            ("cloud!private", "new"),
            ("cloud!west", "new"),
        ],
        "domain = 'cell'",
    ),
    "check_categories": JobCase(
        "table_name value row_count",
        [("projects", "mse", 1), ("storage_readings", "7", 1)],
    ),
    "check_repeats": JobCase("*", [("hpc_jobs", date(2017, 10, 1), 1, 90)]),
    "check_lifecycle": JobCase(
        "instance_id finding phantom_vcpu_seconds",
        [("d", "ended_without_time", 21_600)],
    ),
    "check_references": JobCase(
        "*",
        [("instances.project_id", 0, 3, 1, 1, 1, 1)],
        "child = 'instances.project_id'",
    ),
    "check_collection_faculties": JobCase("*", [(2, "Two", "no_request", "")]),
    "profile_tables": JobCase(
        "*", [("instances", "vcpus", 4, 0, 4, 1, 15)], "column_name = 'vcpus'"
    ),
    "profile_categories": JobCase(
        "value row_count percent",
        [("false", 3, 75), ("true", 1, 25)],
        "column_name = 'active'",
    ),
    "storage_used_by_faculty": JobCase(
        f"{DAY} mdhs external",
        build_daily_rows([10, 10, 20, 20, 30], [0, 6, 6, 6, 6]),
        "scope = 'all'",
    ),
    "storage_unused_by_faculty": JobCase(
        f"{DAY} mdhs external",
        build_daily_rows([90, 90, 80, 80, 70], [0, -1, -1, -1, -1]),
        "scope = 'all'",
    ),
    "storage_allocated_by_faculty": JobCase(
        f"{DAY} mdhs unknown",
        build_daily_rows([0, 100, 100, 100, 100], [7] * 5),
        "scope = 'all'",
    ),
    "storage_used_snapshot": JobCase(
        "product used", [("computational", 30), ("market.mediaflux", 6)]
    ),
    "storage_collection_state": JobCase(
        "view_name headroom faculty",
        [("as_of", -1, "External"), ("as_of", 90, "MDHS"), ("on_day", -1, "External")],
        "view_name <> 'history'",
        {"day": date(2018, 1, 2)},
    ),
    "storage_growth_forecast": JobCase(
        "points round(growth_per_day,6) round(forecast_gb,6)", [(3, 5, 485)]
    ),
    "storage_home_totals": JobCase(
        "*", [(date(2017, 12, 31), 100, None, 7, 100, None, None)], "vault IS NOT NULL"
    ),
    "storage_reconcile_ledger": JobCase(
        "collection_id silent_days status",
        [(1, 1, "ok"), (2, None, "never_read"), (3, 4, "not_granted")],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("site"), **SITE)

    def run_case(job: str, case: JobCase) -> list[tuple]:
        settings = (
            {"settings": FIVE_DAYS}
            if "settings" in inspect.signature(JOBS[job]).parameters
            else {}
        )
        return collect_sorted_rows(
            JOBS[job](spark, source, **settings | case.options).filter(case.where),
            *case.columns.split(),
        )

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_case, job, case) for job, case in CASES.items()}


@pytest.mark.parametrize("job", CASES)
def test_report_matches_expected_rows(results, job):
    assert results[job].result() == CASES[job].rows
