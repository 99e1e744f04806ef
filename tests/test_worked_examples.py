"""Report tests on inputs small enough to verify by hand. All people and email addresses are fictional."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from campusmeter.operators import lifetimes
from campusmeter.plans.attribution.organisations import organisation_suggestions
from campusmeter.plans.attribution.people import resolve_people
from campusmeter.plans.attribution.projects import attribute_projects
from campusmeter.plans.cloud.daily import cloud_allocated, largest_projects
from campusmeter.plans.cloud.load import cloud_peak_vcpus, cloud_quota_breaches
from campusmeter.plans.cloud.quarterly import activity_counts
from campusmeter.plans.hpc.newer_cluster import hpc_committee_report
from campusmeter.plans.operations.people_served import people_across_services
from campusmeter.plans.storage.gaps import storage_reading_gaps
from campusmeter.plans.storage.gauges import storage_used, with_owner_faculty
from campusmeter.settings import DEFAULTS
from campusmeter.sources.tables import read_tables
from tests.awkward import DIRECTORY, LOOKUPS
from tests.support import (
    create_dataframe,
    collect_sorted_rows,
    build_saved_file_rows,
    write_source,
)

FIVE_DAYS = replace(DEFAULTS, start=date(2018, 1, 1), now=datetime(2018, 1, 6))
PROJECT = {
    "id": "p",
    "organisation": "Homevale",
    "personal": False,
    "quota_instances": 1,
    "quota_vcpus": 4,
}


def build_instance(vcpus: int, created: str, deleted: str | None = None) -> dict:
    lifecycle = {"created": created, "deleted": deleted, "active": deleted is None}
    return {"id": created, "project_id": "p", "vcpus": vcpus, **lifecycle}


def test_storage_used_sums_tied_readings_and_stops_forward_fill_at_null(
    spark, tmp_path
):
    readings = [
        (1, 1, f"2018-01-0{day}", None, used)
        for day, used in ((1, 10), (3, 4), (3, 5), (5, None))
    ]
    usage_df = storage_used(
        spark, write_source(tmp_path, storage_readings=readings), settings=FIVE_DAYS
    )
    assert [
        computational for _, computational, *_ in collect_sorted_rows(usage_df)
    ] == [10, 10, 9, 9, 0]


def test_owner_faculty_can_use_latest_request_instead_of_matching_id(spark):
    requests_df = create_dataframe(
        spark,
        "storage_requests",
        [(5, 9, 2, 1), (6, 5, 2, 2), (7, 5, 2, 7), (8, 5, 3, 3)],
    )
    collection_df = create_dataframe(spark, "collection_id long", [(5,)])
    assert collect_sorted_rows(
        with_owner_faculty(collection_df, requests_df, DEFAULTS)
    ) == [(5, "ABP")]
    latest_request_settings = replace(DEFAULTS, readings_follow_latest_request=True)
    assert collect_sorted_rows(
        with_owner_faculty(collection_df, requests_df, latest_request_settings)
    ) == [(5, "MDHS")]


def test_peak_vcpus_treats_back_to_back_instances_as_non_overlapping(spark, tmp_path):
    instances = [
        build_instance(8, "2017-12-01", "2018-01-02 09:00"),
        build_instance(9, "2018-01-02 09:00", "2018-01-04 00:00"),
    ]
    peaks_df = cloud_peak_vcpus(
        spark, write_source(tmp_path, instances=instances), settings=FIVE_DAYS
    )
    assert [(vcpus, ts.hour) for *_, vcpus, ts in collect_sorted_rows(peaks_df)] == [
        (8, 0),
        (9, 9),
        (9, 0),
        (0, 0),
        (0, 0),
    ]


def test_quota_breach_spans_load_changes_until_a_day_within_quota(spark, tmp_path):
    instances = [
        build_instance(5, "2017-12-01", "2018-01-02 12:00"),
        build_instance(6, "2018-01-02 09:00", "2018-01-03 12:00"),
        build_instance(7, "2018-01-05 09:00"),
    ]
    source = write_source(tmp_path, instances=instances, projects=[PROJECT])
    breaches_df = cloud_quota_breaches(spark, source, settings=FIVE_DAYS)
    breach_periods = collect_sorted_rows(
        breaches_df, "day(first_day)", "days", "peak_vcpus", "excess_vcpu_days"
    )
    assert breach_periods == [(1, 3, 11, 10), (5, 1, 7, 3)]


def test_largest_projects_can_include_running_instance_from_launch_day(spark, tmp_path):
    source = write_source(
        tmp_path, instances=[build_instance(2, "2018-01-04 09:00")], projects=[PROJECT]
    )
    args = (
        *read_tables(spark, source, "instances", "projects"),
        FIVE_DAYS.days,
        FIVE_DAYS,
    )
    assert collect_sorted_rows(largest_projects(*args), "day(report_date)") == [(5,)]
    from_launch_df = largest_projects(*args, rule=lifetimes.TOUCHES_DAY_LASTING_OR_OPEN)
    assert collect_sorted_rows(from_launch_df, "day(report_date)") == [(4,), (5,)]


def test_allocated_quota_can_exclude_disabled_projects_and_default_null_quotas(
    spark, tmp_path
):
    projects = [
        PROJECT | {"enabled": False},
        PROJECT | {"id": "q", "enabled": True, "quota_vcpus": None},
    ]
    source = write_source(tmp_path, projects=projects)
    strict_settings = replace(
        FIVE_DAYS, disabled_quota_counts=False, missing_quota_vcpus=2
    )
    assert (
        collect_sorted_rows(
            cloud_allocated(spark, source, settings=FIVE_DAYS), "unknown"
        )
        == [(4,)] * 5
    )
    assert (
        collect_sorted_rows(
            cloud_allocated(spark, source, settings=strict_settings), "unknown"
        )
        == [(2,)] * 5
    )


def test_active_project_count_can_include_instances_launched_before_quarter(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        instances=[build_instance(2, "2017-06-01", "2018-01-03")],
        projects=[PROJECT],
    )
    tables = read_tables(spark, source, "instances", "projects", "user_accounts")
    args = (*tables, FIVE_DAYS.quarters.latest(1), FIVE_DAYS)
    count_cols = ("projects_active", "home_projects_active")
    assert collect_sorted_rows(activity_counts(*args), *count_cols) == [(0, 1)]
    assert collect_sorted_rows(
        activity_counts(*args, lifetimes.ACTIVE_IN_PERIOD), *count_cols
    ) == [(1, 1)]


def test_resolve_people_uses_first_faculty_and_only_home_marker_is_case_sensitive(
    spark, tmp_path
):
    ada_email = "ada@unihome.example"
    emails = [
        ada_email.capitalize(),
        ada_email.upper(),
        f"{ada_email} ",
        "cy@student.unihome.example",
        " ",
    ]
    accounts = [(account_id, "cloud", email) for account_id, email in enumerate(emails)]
    source = write_source(
        tmp_path,
        user_accounts=accounts,
        directory_entries=DIRECTORY,
        site_lookups=LOOKUPS,
    )
    assert collect_sorted_rows(resolve_people(spark, source)) == [
        (0, "MGSE", ["MGSE", "MDHS", "FoS"], "Ada First"),
        (1, "External", ["External"], None),
        (2, "Unknown", ["Unknown"], None),
        (3, "Unknown", ["Unknown"], "Cy"),
        (4, "Unknown", ["Unknown"], None),
    ]


def test_project_faculty_attribution_rules(spark, tmp_path):
    # Each case is (chief investigator, contact email, field of research code, expected faculty).
    cases = {
        "code among several": ("ada@unihome.example", "", "1301", "MGSE"),
        "preferred among several": ("ada@unihome.example", "", "060101", "MDHS"),
        "last that is not Other": ("di@unihome.example", "", "1301", "MSE"),
        "outsider is final": (
            "gus@far.example",
            "ada@unihome.example",
            "1301",
            "External",
        ),
        "contact stands in": (None, "di@unihome.example", None, "MSE"),
        "code stands in": ("ed@unihome.example", "", "060401", "MDHS"),
        "nothing to go on": ("", "", "1503", "Unknown"),
    }
    fields = ("chief_investigator", "contact_email", "field_of_research_1")
    source = write_source(
        tmp_path,
        projects=[PROJECT | {"id": name} for name in cases],
        allocation_requests=[
            dict(zip(fields, cases[name]), id=request_id, project_id=name)
            for request_id, name in enumerate(cases)
        ],
        directory_entries=DIRECTORY,
        site_lookups=LOOKUPS,
    )
    attributions = collect_sorted_rows(
        attribute_projects(spark, source), "project_id", "allocated_faculty"
    )
    assert dict(attributions) == {name: case[-1] for name, case in cases.items()}


def test_core_hours_are_truncated_separately_for_faculties_and_total(spark, tmp_path):
    source = write_source(
        tmp_path,
        saved_files=build_saved_file_rows(
            "usage", "Account|Login|Used\ncomp1|ada|90\nproj1|gus|90"
        ),
    )
    hours_df = hpc_committee_report(spark, source).filter(
        "section <> 'projects' AND value > 0"
    )
    assert collect_sorted_rows(hours_df, "label", "value") == [
        ("External", 1),
        ("MSE", 1),
        ("core_hours", 3),
    ]


def test_reading_gaps_exceed_thirty_days_and_include_deallocations_through_gap_end(
    spark, tmp_path
):
    times = [
        "2018-01-01 00:00",
        "2018-01-31 00:00",
        "2018-01-31 00:00",
        "2018-03-02 00:01",
        "2018-07-01 00:00",
    ]
    readings = [
        (1, 1, time, None, used) for time, used in zip(times, (1, 2, 3, None, 9))
    ]
    entries = [
        (100, None),
        (-1, times[1]),
        (-2, "2018-02-10 00:00"),
        (-4, times[3]),
        (8, times[3]),
        (-16, times[4]),
    ]
    ledger = [
        (entry_id, None, 1, 1, size, booked_at)
        for entry_id, (size, booked_at) in enumerate(entries)
    ]
    gaps_df = storage_reading_gaps(
        spark, write_source(tmp_path, storage_readings=readings, storage_ledger=ledger)
    )
    assert [gap[2:] for gap in collect_sorted_rows(gaps_df)] == [
        (datetime(2018, 1, 31), datetime(2018, 3, 2, 0, 1), 5, 99, 101, 6),
        (datetime(2018, 3, 2, 0, 1), None, 0, 101, 101, 0),
    ]


def test_organisation_suggestions_use_email_domain_except_for_guest_projects(
    spark, tmp_path
):
    cases = {
        "a": ("Homevale", "x@unihome.example", "Homevale", False),
        "b": (" Homevale\t", "y@z@UniHome.example ", "Homevale", False),
        "guests": ("Homevale", "x@far.example", "Homevale", False),
        "initials": ("HVU", "z@unihome.example", "Homevale", True),
        "none": (None, "w@unihome.example", "Homevale", True),
        "own": ("Farfield", "y@far.example", "Farfield", False),
        "unknown": ("", "no address", None, False),
    }
    projects = [{"id": name, "organisation": case[0]} for name, case in cases.items()]
    accounts = [
        dict(id=index, email=cases[name][1], default_project=name)
        for index, name in enumerate(cases)
    ]
    suggestions_df = organisation_suggestions(
        spark, write_source(tmp_path, projects=projects, user_accounts=accounts)
    )
    actual = collect_sorted_rows(
        suggestions_df, "project_id", "suggested_organisation", "changes_home"
    )
    assert actual == [(name, *case[2:]) for name, case in cases.items()]


def test_people_are_deduplicated_across_services(spark, store, tmp_path):
    roster = build_saved_file_rows(
        "roster",
        "username,email,full_name,department\nada,ADA@unihome.example,,\nidle,i@far.example,,",
    )
    source = write_source(
        tmp_path / "source",
        user_accounts=[
            (1, "cloud", "Ada@UniHome.example"),
            (2, "hpc", " ada@unihome.example\t"),
        ],
        instances=[
            build_instance(1, "2017-12-31 00:00", "2018-01-02 00:00")
            | {"created_by": 1}
        ],
        hpc_jobs=[(1, 2, None, "2018-03-31")],
        saved_files=[
            *roster,
            *build_saved_file_rows(
                "usage", "Account|Login|Used\nproj1|ada|5", first_id=2
            ),
        ],
        storage_collections=[
            (
                1,
                "One",
                [
                    (293, None, None, " ", "ada@unihome.example"),
                    (1, None, None, "b@c", None),
                ],
            )
        ],
        storage_readings=[(1, 1, "2018-01-05", None, 7), (1, 1, "2018-03-31", None, 0)],
        directory_entries=DIRECTORY,
        site_lookups=LOOKUPS,
    )
    assert collect_sorted_rows(
        people_across_services(spark, source, store=store.root).drop("faculty")
    ) == [
        ("2017Q4", "ada@unihome.example", True, False, False, False),
        ("2018Q1", "ada@unihome.example", True, True, True, True),
    ]
    for table_name in ("people_by_faculty", "people_by_services"):
        assert collect_sorted_rows(
            store.read(table_name), "quarter_label", "people"
        ) == [("2017Q4", 1), ("2018Q1", 1)]
