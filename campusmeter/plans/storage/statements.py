"""Point-in-time reports on collection storage: committee shares, yearly statements and ledger reconciliation."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE, zero_if_null, total
from campusmeter.functions.text import trim_white_space
from campusmeter.functions.times import timestamp_literal
from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.operators.shaping import with_percent, sum_with_zero_fill
from campusmeter.operators.sweep import deltas_to_levels
from campusmeter.plans.attribution.people import Directory, read_with_directory
from campusmeter.plans.storage.common import (
    FACULTY_CODES,
    GAUGE_KEYS,
    decode_faculty,
    filter_home_requests,
    filter_reported_products,
)
from campusmeter.plans.storage.gauges import (
    latest_state,
    filter_readings_before,
    compute_closing_day_usage,
)
from campusmeter.session import run_concurrently
from campusmeter.settings import DEFAULTS, EXTERNAL, FACULTIES, UNKNOWN, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_tables

STORAGE_TABLES = ("storage_readings", "storage_requests", "storage_collections")

# The committee report covers the five quarters that ended within this 15-month lookback window.
COMMITTEE_LOOK_BACK = timedelta(days=456)


def get_committee_quarters(settings: Settings) -> Calendar:
    return replace(
        settings.quarters,
        first=Grain.QUARTER.number(settings.today - COMMITTEE_LOOK_BACK),
    )


def _responsible_custodians(settings: Settings) -> Column:
    return F.filter(
        "custodians",
        lambda custodian: custodian["role_code"] == settings.custodian_role,
    )


def compute_faculty_shares(
    readings: DataFrame,
    requests: DataFrame,
    collections: DataFrame,
    directory: Directory,
    quarters: Calendar,
) -> DataFrame:
    """Compute each faculty's usage and share as of the start of each quarter's last day.

    A collection is attributed to the faculty on its latest request that has one, with central services
    mapped to External. The fallback is the faculty of its latest responsible custodian.
    """
    settings = directory.settings
    request_faculties = (
        requests.filter(F.col("faculty_code").isin(*FACULTY_CODES))
        .groupBy("collection_id")
        .agg(F.max_by("faculty_code", "id").alias("faculty_code"))
        .select(
            "collection_id",
            decode_faculty(central_services=EXTERNAL).alias("requested_by"),
        )
    )
    latest_custodian = F.try_element_at(_responsible_custodians(settings), F.lit(-1))
    custodians = collections.withColumn("latest", latest_custodian).selectExpr(
        "id AS collection_id", "latest.*"
    )
    resolved_custodians = directory.resolve_either(
        custodians, "email_address", "business_email_address"
    )
    faculty = F.coalesce("requested_by", "person.faculty", F.lit(UNKNOWN))
    attributed_usage = (
        compute_closing_day_usage(
            filter_reported_products(readings, settings), quarters
        )
        .filter("used > 0")
        .join(request_faculties, "collection_id", "left")
        .join(resolved_custodians, "collection_id", "left")
        .select("period", faculty.alias("faculty"), F.col("used").cast(AMOUNT_TYPE))
    )
    totals = sum_with_zero_fill(attributed_usage, quarters, ["used"], faculty=FACULTIES)
    return quarters.labelled(with_percent(totals, ["period"], "used"))


def build_yearly_statements(
    ledger: DataFrame,
    readings: DataFrame,
    requests: DataFrame,
    collections: DataFrame,
    years: Calendar,
    settings: Settings,
) -> DataFrame:
    """Compute granted and used storage per year and home collection, as of the start of 31 December."""
    effective_year = F.greatest(
        F.year(F.date_add(F.col("creation_date").cast("date"), 1)), F.lit(years.first)
    )
    # Entries for unreported products get a null period: they don't affect balances but may still determine the faculty.
    period = F.when(F.col("product_code").isin(settings.product_codes), effective_year)
    home_entries = (
        ledger.filter("collection_id IS NOT NULL")
        .groupBy("collection_id", "application_id", period.alias("period"))
        .agg(F.sum("size_gb").alias("allocated"), F.min("id").alias("first_entry"))
        .join(
            filter_home_requests(requests, settings).selectExpr(
                "id AS application_id", "faculty_code"
            ),
            "application_id",
        )
    )
    faculties = home_entries.groupBy("collection_id").agg(
        F.min_by("faculty_code", "first_entry").alias("faculty_code")
    )
    collection_details = collections.select(
        F.col("id").alias("collection_id"),
        "name",
        F.get(_responsible_custodians(settings), 0).alias("custodian"),
    )
    full_name = F.concat_ws(
        " ",
        trim_white_space("custodian.first_name"),
        trim_white_space("custodian.last_name"),
    )
    return (
        deltas_to_levels(home_entries, ["collection_id"], ["allocated"], years)
        .join(faculties, "collection_id")
        .join(collection_details, "collection_id", "left")
        .join(
            compute_closing_day_usage(readings, years),
            ["collection_id", "period"],
            "left",
        )
        .select(
            F.col("period").alias("year"),
            "collection_id",
            decode_faculty().alias("faculty"),
            trim_white_space("name").alias("collection_name"),
            F.trim(full_name).alias("custodian_name"),
            trim_white_space("custodian.email_address").alias("email_address"),
            trim_white_space("custodian.business_email_address").alias(
                "business_email_address"
            ),
            F.col("allocated").cast(AMOUNT_TYPE),
            zero_if_null("used").cast(AMOUNT_TYPE).alias("used"),
        )
    )


def storage_quarterly_share(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save and export the committee's storage report: each faculty's usage and share in the last five quarters."""
    sources = read_with_directory(spark, source, settings, *STORAGE_TABLES)
    result_store = Store(spark, store)
    shares = result_store.save(
        "storage_quarterly_share",
        compute_faculty_shares(*sources, get_committee_quarters(settings)),
    )
    totals = shares.groupBy("quarter_label").agg(
        F.sum("used").alias("used"), F.sum("percent").alias("percent")
    )
    run_concurrently(
        spark,
        lambda: result_store.exports.tsv(
            "storage_quarterly_share", shares, ["faculty"], by=["quarter_label"]
        ),
        lambda: result_store.exports.tsv(
            "storage_quarterly_share_totals", totals, ["quarter_label"]
        ),
    )
    return shares


def storage_yearly_statement(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    years: int = 4,
) -> DataFrame:
    """Save and export recent years' granted and used storage per home collection, with custodian and faculty."""
    sources = read_tables(spark, source, "storage_ledger", *STORAGE_TABLES)
    result_store = Store(spark, store)
    df = result_store.save(
        "storage_yearly_statement",
        build_yearly_statements(*sources, settings.years.latest(years), settings),
    )
    result_store.exports.csv(
        "storage_yearly_statement", df, ["faculty", "collection_id"], by=["year"]
    )
    return df


def storage_reconcile_ledger(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each gauge's latest reading before today with its ledger balance, and report the reading's age."""
    ledger, readings = read_tables(spark, source, "storage_ledger", "storage_readings")
    balances = (
        filter_reported_products(ledger, settings)
        .filter(F.isnotnull("collection_id"))
        .filter(
            F.isnull("creation_date")
            | (F.col("creation_date") < timestamp_literal(settings.today))
        )
        .groupBy(*GAUGE_KEYS)
        .agg(total("size_gb").cast(AMOUNT_TYPE).alias("granted"))
    )
    measures = ["provisioned", "used"]
    states = latest_state(
        filter_readings_before(
            filter_reported_products(readings, settings), settings.today
        ),
        measures,
    ).select(
        *GAUGE_KEYS,
        *(zero_if_null(name).cast(AMOUNT_TYPE).alias(name) for name in measures),
        F.col("extraction_date").alias("last_read"),
        F.date_diff(F.lit(settings.today), F.col("extraction_date").cast("date")).alias(
            "silent_days"
        ),
    )
    status = (
        F.when(F.isnull("last_read"), "never_read")
        .when(F.isnull("granted"), "not_granted")
        .when(F.col("used") > F.col("granted"), "over_used")
        .when(F.col("provisioned") != F.col("granted"), "mismatch")
        .otherwise("ok")
    )
    return balances.join(states, list(GAUGE_KEYS), "full").withColumn("status", status)
