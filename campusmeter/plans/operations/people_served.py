"""Distinct people served per quarter, deduplicated across accounts and services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.text import trim_blanks
from campusmeter.operators.calendars import Calendar, clip
from campusmeter.operators.lifetimes import ACTIVE_IN_PERIOD, get_active_spans
from campusmeter.operators.presence import explode_masks, merge_masks, spans_to_masks
from campusmeter.operators.shaping import union_all
from campusmeter.plans.attribution.people import read_with_directory
from campusmeter.plans.storage.common import filter_reported_products
from campusmeter.plans.storage.gauges import compute_closing_day_usage
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.cluster_exports import parse_roster, parse_usage
from campusmeter.sources.saved_files import get_valid_rows

SERVICES = ("cloud", "older_cluster", "newer_cluster", "storage")


def _normalise_email(column: str) -> Column:
    """Trim and lowercase an email address for use as a person's key. Blank addresses become null."""
    return F.nullif(F.lower(trim_blanks(column)), F.lit(""))


def _with_quarter_masks(df: DataFrame, period: Column, quarters: Calendar) -> DataFrame:
    return spans_to_masks(
        clip(df.withColumns({"first_period": period, "last_period": period}), quarters),
        quarters,
    )


def _join_account_addresses(
    masks: DataFrame, join_key: str, accounts: DataFrame
) -> DataFrame:
    emails = accounts.select(
        F.col("id").alias(join_key), _normalise_email("email").alias("email")
    )
    return merge_masks(masks, [join_key]).join(emails, join_key)


def _get_active_roster_users(files: DataFrame, quarters: Calendar) -> DataFrame:
    """Return the users on each quarter's roster who have a usage record for that quarter."""
    active_users = (
        get_valid_rows(parse_usage(files))
        .selectExpr("quarter_label", "login AS username")
        .distinct()
    )
    quarter_lookup = quarters.labelled(
        quarters.periods(files.sparkSession).withColumn("number", F.col("period"))
    )
    users = (
        parse_roster(files)
        .join(active_users, active_users.columns, "left_semi")
        .join(F.broadcast(quarter_lookup), "quarter_label")
    )
    return _with_quarter_masks(
        users.withColumn("email", _normalise_email("email")), F.col("number"), quarters
    )


def _get_active_custodians(
    readings: DataFrame, collections: DataFrame, quarters: Calendar, settings: Settings
) -> DataFrame:
    """Return the responsible custodians of collections in use at the start of each quarter's last day."""
    in_use = compute_closing_day_usage(
        filter_reported_products(readings, settings), quarters
    ).filter("used > 0")
    email = F.coalesce(
        _normalise_email("email_address"), _normalise_email("business_email_address")
    ).alias("email")
    custodians = collections.selectExpr("id AS collection_id", "inline(custodians)")
    responsible_custodians = custodians.filter(
        F.col("role_code") == settings.custodian_role
    ).select("collection_id", email)
    masks = merge_masks(
        _with_quarter_masks(in_use, F.col("period"), quarters), ["collection_id"]
    )
    return masks.join(responsible_custodians, "collection_id")


def people_across_services(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the distinct people served by cloud, storage and both clusters in each quarter.

    People are deduplicated by email address, ignoring case and padding. Quarterly headcounts are also saved,
    by faculty and by combination of services.
    """
    table_names = (
        "instances",
        "user_accounts",
        "hpc_jobs",
        "saved_files",
        "storage_readings",
        "storage_collections",
    )
    instances, accounts, jobs, files, readings, collections, directory = (
        read_with_directory(spark, source, settings, *table_names)
    )
    quarters = settings.quarters
    result_store = Store(spark, store)
    instance_masks = spans_to_masks(
        get_active_spans(instances, quarters, ACTIVE_IN_PERIOD), quarters
    )
    user_dfs = [
        _join_account_addresses(instance_masks, "created_by", accounts),
        _join_account_addresses(
            _with_quarter_masks(
                jobs, quarters.grain.period(F.col("job_date")), quarters
            ),
            "user_id",
            accounts,
        ),
        _get_active_roster_users(files, quarters),
        _get_active_custodians(readings, collections, quarters, settings),
    ]
    activity = union_all(
        df.selectExpr("email", "block", f"mask AS {name}")
        for name, df in zip(SERVICES, user_dfs)
    )
    masks = {name: F.coalesce(name, F.lit(0)) for name in SERVICES}
    people = directory.resolve(
        merge_masks(activity.filter("email IS NOT NULL"), ["email"], **masks), "email"
    )
    exploded = explode_masks(
        people.select("email", "person.faculty", "block", *SERVICES), SERVICES
    )
    people_by_quarter = result_store.save(
        "people_across_services", quarters.labelled(exploded)
    )
    headcount = F.count("*").alias("people")
    result_store.save_all(
        people_by_faculty=people_by_quarter.groupBy("quarter_label", "faculty").agg(
            headcount
        ),
        people_by_services=people_by_quarter.groupBy("quarter_label", *SERVICES).agg(
            headcount
        ),
    )
    return people_by_quarter
