"""Tests for the query plan properties that reports need in order to scale to very large sources."""

from __future__ import annotations

import os
import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.jobs import JOBS
from campusmeter.operators.joins import fits_broadcast, disable_broadcast, skew_join
from campusmeter.plans.attribution.people import read_with_directory
from campusmeter.plans.cloud import daily, quarterly
from campusmeter.plans.cloud.allocations import get_project_contacts
from campusmeter.plans.storage import gauges
from campusmeter.settings import DEFAULTS
from campusmeter.sources.responses import parse_metric_csv, parse_metric_json
from campusmeter.sources.saved_files import get_valid_rows
from campusmeter.sources.tables import read_table, read_tables
from tests.support import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        "alive_period_rules",
        "approx_rolling_active_users",
        "cloud_allocation_history",
        "cloud_burst_headroom",
        "cloud_hours_subtotals",
        "cloud_peak_vcpus",
        "cloud_quota_breaches",
        "hpc_quarterly_users",
        "organisation_suggestions",
        "resolve_people",
        "service_monthly_availability",
        "storage_collection_state",
        "storage_growth_forecast",
        "storage_home_totals",
        "storage_reading_gaps",
    ],
)
def test_plan_has_no_nested_loop_join_python_udf_or_single_partition(
    spark, awkward, plan_of, job
):
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython|SinglePartition",
        plan_of(JOBS[job](spark, awkward)),
    )


def test_daily_report_uses_column_pruning_and_predicate_pushdown(
    spark, awkward, plan_of
):
    plan = plan_of(
        daily.vcpus_in_use(
            *read_tables(spark, awkward, "instances", "projects"),
            DEFAULTS.days,
            DEFAULTS,
        )
    )
    assert (
        "struct<project_id:string,created:timestamp_ntz,deleted:timestamp_ntz,active:boolean,vcpus:int>"
        in plan
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(deleted,2016-07-01", plan)


def test_shuffle_count_is_independent_of_date_range(spark, awkward, plan_of):
    sources = read_tables(spark, awkward, "instances", "projects")
    calendars = (
        replace(DEFAULTS, start=start).days
        for start in (date(2018, 6, 1), date(2012, 1, 1))
    )
    short_plan, long_plan = (
        plan_of(daily.users_by_location(*sources, days, DEFAULTS), "simple")
        for days in calendars
    )
    assert short_plan.count("Exchange") == long_plan.count("Exchange")


def test_superseded_readings_are_dropped_before_first_shuffle(spark, awkward, plan_of):
    plan = plan_of(
        gauges.latest_state(read_table(spark, awkward, "storage_readings"), ["used"]),
        "simple",
    )
    assert plan.count("Exchange") == 2
    assert re.search("WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])


def test_saved_files_are_parsed_once(spark, awkward, plan_of):
    files_df = read_table(spark, awkward, "saved_files")
    assert plan_of(parse_metric_json(files_df), "simple").count("from_json(") == 1
    assert (
        plan_of(get_valid_rows(parse_metric_csv(files_df)), "simple").count(
            "split(line"
        )
        == 1
    )


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so neither can mask join skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def get_max_partition_share(df: DataFrame, *required_cols: str) -> float:
    partition_counts = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), *map(F.count, required_cols))
        .collect()
    )
    return max(row[1] for row in partition_counts) / sum(
        row[1] for row in partition_counts
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(unaided, how):
    fact_df = unaided.range(3_000, numPartitions=4).selectExpr(
        "int(elt(int(1 + id % 3), 0, NULL, id % 50)) AS key", "id"
    )
    dim_df = unaided.range(60).selectExpr("nullif(id div 2, 7) AS key", "id AS note")
    assert collect_sorted_rows(
        skew_join(fact_df, dim_df, "key", how)
    ) == collect_sorted_rows(fact_df.join(dim_df, "key", how))


def test_broadcast_requires_size_estimate_within_threshold(spark, unaided):
    small_df = spark.range(1_000)
    large_df = spark.range(10**10)
    assert fits_broadcast(small_df, ["id"]) and fits_broadcast(
        small_df.limit(0), ["id"]
    )
    assert not fits_broadcast(large_df, ["id"]) and not fits_broadcast(
        large_df.join(small_df, "id", "left"), ["id"]
    )
    assert not fits_broadcast(unaided.range(1_000), ["id"])


def test_duplicate_readings_for_hot_key_do_not_skew_partitions(unaided):
    readings_df = unaided.range(60_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS collection_id"
    )
    requests_df = unaided.range(1_000).selectExpr(
        "id", "2 AS institution_code", "1 AS faculty_code"
    )
    assert (
        get_max_partition_share(
            gauges.with_owner_faculty(readings_df, requests_df, DEFAULTS), "faculty"
        )
        < 0.15
    )


def test_external_emails_do_not_skew_partitions(unaided, awkward):
    email_expr = (
        "concat(id, if(id % 3 = 0, '@far.example', '@unihome.example')) AS email"
    )
    (directory,) = read_with_directory(unaided, awkward, DEFAULTS)
    resolved_df = directory.resolve(
        unaided.range(60_000, numPartitions=2).selectExpr(email_expr), "email"
    )
    assert get_max_partition_share(resolved_df, "person.faculty") < 0.15


def test_disable_broadcast_still_allows_tables_far_below_threshold(spark):
    small_df = spark.range(1_000)
    medium_df = spark.range(500_000)
    assert fits_broadcast(disable_broadcast(small_df), ["id"])
    assert fits_broadcast(medium_df, ["id"]) and not fits_broadcast(
        disable_broadcast(medium_df), ["id"]
    )


@pytest.fixture(scope="module")
def large_site(spark, awkward):
    """Load the cloud tables and directory with a broadcast threshold just large enough for projects and accounts."""
    session = spark.newSession()
    sizes = (
        os.path.getsize(f"{awkward}/{name}.parquet")
        for name in ("projects", "user_accounts")
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", max(sizes))
    return read_with_directory(session, awkward, DEFAULTS, *quarterly.CLOUD_TABLES)


BROADCAST_BY_OWNER = r"BroadcastHashJoin \[(project_id|created_by|id)#"


def test_quarterly_reports_broadcast_neither_projects_nor_accounts(large_site, plan_of):
    instances_df, projects_df, requests_df, accounts_df, directory = large_site
    for report_df in (
        quarterly.activity_counts(
            instances_df, projects_df, accounts_df, DEFAULTS.quarters, DEFAULTS
        ),
        quarterly.users_by_faculty(
            instances_df, accounts_df, directory, DEFAULTS.quarters, DEFAULTS
        ),
        quarterly.compute_attributed_hours(
            instances_df, projects_df, requests_df, DEFAULTS.quarters, DEFAULTS
        ),
    ):
        assert not re.search(BROADCAST_BY_OWNER, plan_of(report_df, "simple"))


def test_daily_reports_and_contacts_broadcast_neither_projects_nor_requests(
    large_site, plan_of
):
    instances_df, projects_df, requests_df, *_ = large_site
    report_builders = (
        daily.vcpus_in_use,
        daily.users_by_location,
        daily.largest_projects,
        daily.private_cell_load,
    )
    for report_df in (
        *(
            build(instances_df, projects_df, DEFAULTS.days, DEFAULTS)
            for build in report_builders
        ),
        daily.vcpus_granted(projects_df, requests_df, DEFAULTS.days, DEFAULTS),
        get_project_contacts(projects_df, requests_df, DEFAULTS),
    ):
        assert not re.search(BROADCAST_BY_OWNER, plan_of(report_df, "simple"))


def test_project_ids_are_not_shuffled_per_period(large_site, plan_of):
    instances_df, projects_df, requests_df, *_ = large_site
    report_builders = (
        daily.vcpus_in_use,
        daily.users_by_location,
        daily.largest_projects,
    )
    for report_df in (
        *(
            build(instances_df, projects_df, DEFAULTS.days, DEFAULTS)
            for build in report_builders
        ),
        quarterly.compute_attributed_hours(
            instances_df, projects_df, requests_df, DEFAULTS.quarters, DEFAULTS
        ),
    ):
        assert not re.search(
            r"hashpartitioning\(project_id#.*(period|block)#",
            plan_of(report_df, "simple"),
        )
