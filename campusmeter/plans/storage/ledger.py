"""Storage allocation reports. The ledger records grants and releases as signed amounts, so balances are running sums."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE
from campusmeter.operators.calendars import Calendar
from campusmeter.operators.joins import skew_join
from campusmeter.operators.ordered import with_running_totals
from campusmeter.operators.shaping import pad_with_null_rows
from campusmeter.operators.sweep import deltas_to_levels
from campusmeter.plans.storage.common import (
    GAUGE_KEYS,
    SERVICES,
    by_faculty,
    by_family,
    decode_faculty,
    filter_home_requests,
    filter_reported_products,
    with_family,
)
from campusmeter.plans.summaries import Summary
from campusmeter.settings import DEFAULTS, EXTERNAL, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_table, read_tables

ALLOCATED = Summary("storage_allocated")
ALLOCATED_BY_FACULTY = Summary("storage_allocated_by_faculty")


def booking_day(settings: Settings) -> Column:
    """Return the effective date of a ledger entry."""
    return F.coalesce(
        F.col("creation_date").cast("date"), F.lit(settings.undated_grant_day)
    )


def _compute_daily_grants(
    ledger: DataFrame, keys: Sequence[str], days: Calendar, settings: Settings
) -> DataFrame:
    entries = days.from_period(
        filter_reported_products(ledger, settings),
        days.grain.period(booking_day(settings)),
    )
    return with_family(
        entries.groupBy(*keys, "product_code", "period").agg(
            F.sum("size_gb").alias("granted")
        ),
        settings,
    )


def _with_applicant(
    entries: DataFrame, requests: DataFrame, settings: Settings, central_services: str
) -> DataFrame:
    """Add the ``institution_code`` and ``faculty`` of the request that each entry was granted under."""
    applications = requests.selectExpr(
        "id AS application_id", "institution_code", "faculty_code"
    )
    is_external = F.col("institution_code") != settings.home_institution
    faculty = F.when(is_external, EXTERNAL).otherwise(decode_faculty(central_services))
    return skew_join(entries, applications, "application_id").withColumn(
        "faculty", faculty
    )


def balance_by_family(
    ledger: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Compute the end-of-day balance of each product family."""
    balances = deltas_to_levels(
        _compute_daily_grants(ledger, [], days, settings), ["family"], ["granted"], days
    )
    return by_family(balances, "granted", days, settings)


def balance_by_faculty(
    ledger: DataFrame, requests: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Compute the end-of-day balance of each faculty, per product family and overall."""
    grants = _with_applicant(
        _compute_daily_grants(ledger, ["application_id"], days, settings),
        requests,
        settings,
        SERVICES,
    )
    return by_faculty(
        deltas_to_levels(grants, ["family", "faculty"], ["granted"], days),
        "granted",
        days,
        settings,
    )


def storage_allocated(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the daily balance of granted storage per product family."""
    ledger = read_table(spark, source, "storage_ledger")
    return ALLOCATED.refresh(
        Store(spark, store), settings, partial(balance_by_family, ledger)
    )


def storage_allocated_by_faculty(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the daily balance of granted storage by faculty, per product family and overall."""
    ledger, requests = read_tables(spark, source, "storage_ledger", "storage_requests")
    return ALLOCATED_BY_FACULTY.refresh(
        Store(spark, store), settings, partial(balance_by_faculty, ledger, requests)
    )


def storage_home_totals(
    spark: SparkSession,
    source: str,
    *,
    settings: Settings = DEFAULTS,
    quarters: int = 16,
) -> DataFrame:
    """Compute recent quarter-end balances of each family's main product, overall and for home requests.

    Entries take effect at ``last_modified``. A balance with no contributing entries is null, not 0.
    """
    ledger, requests = read_tables(spark, source, "storage_ledger", "storage_requests")
    calendar = settings.quarters.latest(quarters)
    main_products = {
        product.family: product.code
        for product in settings.products
        if product.name == product.family
    }
    entries = ledger.filter(
        F.isnotnull("last_modified")
        & F.col("product_code").isin(*main_products.values())
    )
    applications = filter_home_requests(requests, settings).selectExpr(
        "id AS application_id", "true AS home"
    )
    grants = (
        calendar.from_period(entries, calendar.grain.period(F.col("last_modified")))
        .groupBy("application_id", "product_code", "period")
        .agg(F.sum("size_gb").alias("granted"))
        .join(applications, "application_id", "left")
        .groupBy("product_code", "home", "period")
        .agg(F.sum("granted").alias("granted"))
    )
    effective_grants = grants.withColumn(
        "period", F.explode(F.sequence("period", F.lit(calendar.last)))
    )
    balance_exprs = (
        F.sum(F.when(in_scope & (F.col("product_code") == code), F.col("granted")))
        .cast(AMOUNT_TYPE)
        .alias(prefix + family)
        for prefix, in_scope in (("", F.lit(True)), ("home_", F.col("home")))
        for family, code in main_products.items()
    )
    return calendar.dated(
        pad_with_null_rows(effective_grants, calendar)
        .groupBy("period")
        .agg(*balance_exprs),
        "quarter_end",
    )


def storage_ledger_history(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save and export every grant and release in entry order, with its applicant and running balance."""
    ledger, requests, collections = read_tables(
        spark, source, "storage_ledger", "storage_requests", "storage_collections"
    )
    increments = {"position": F.lit(1), "balance": F.col("size_gb")}
    entries = with_running_totals(
        filter_reported_products(ledger, settings), GAUGE_KEYS, "id", increments
    )
    collection_names = collections.selectExpr(
        "id AS collection_id", "name AS collection_name"
    )
    entries_with_applicant = _with_applicant(
        entries, requests, settings, central_services="US"
    )
    history = skew_join(
        entries_with_applicant, collection_names, "collection_id"
    ).selectExpr(
        "id AS entry_id",
        *GAUGE_KEYS,
        "int(position) AS position",
        "size_gb",
        f"CAST(balance AS {AMOUNT_TYPE}) AS balance",
        "creation_date",
        "last_modified",
        "collection_name",
        "institution_code",
        "faculty",
    )
    result_store = Store(spark, store)
    saved_history = result_store.save("storage_ledger_history", history)
    result_store.exports.csv(
        "storage_ledger_history", saved_history, [*GAUGE_KEYS, "entry_id"]
    )
    return saved_history
