"""Installed and unallocated storage capacity."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE, total
from campusmeter.functions.text import map_code_to_label
from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.operators.shaping import sum_with_zero_fill
from campusmeter.plans.storage.ledger import ALLOCATED, balance_by_family
from campusmeter.plans.summaries import Summary
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_table

CAPACITY = Summary("storage_capacity")
UNALLOCATED = Summary("storage_unallocated")

GB_PER_TB = 1000


def get_installed_capacity(lookups: DataFrame, settings: Settings) -> DataFrame:
    """Return one row with the catalogue's current capacity in GB, with one column per product family."""
    family = map_code_to_label(
        "code", {str(product.code): product.family for product in settings.products}
    )
    sizes = (
        (total(F.when(family == name, F.col("capacity"))) * GB_PER_TB)
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name in settings.families
    )
    return lookups.filter("kind = 'product'").agg(*sizes)


def record_capacity(lookups: DataFrame, store: Store, settings: Settings) -> DataFrame:
    """Upsert today's capacity snapshot and return the full history.

    The catalogue holds only current values, so past days are never recomputed or backfilled.
    """
    today = Calendar.within(Grain.DAY, settings.today, settings.today + timedelta(1))
    snapshot = get_installed_capacity(lookups, settings).select(
        F.lit(settings.today).alias("report_date"), "*"
    )
    table = CAPACITY.table(store)
    table.replace_periods(snapshot, "report_date", today)
    return table.read()


def ungranted(
    capacity: DataFrame, allocated: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Return daily capacity minus the allocated balance, in whole GB. Days missing from either table are all 0."""
    joined = capacity.alias("capacity").join(
        allocated.alias("allocated"), "report_date"
    )
    headroom = joined.select(
        days.grain.period(F.col("report_date")).alias("period"),
        *(
            F.expr(f"bigint(capacity.`{name}` - allocated.`{name}`) AS `{name}`")
            for name in settings.families
        ),
    )
    return days.dated(
        sum_with_zero_fill(headroom, days, settings.families), "report_date"
    )


def storage_capacity(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Record today's installed capacity per product family, building a history that the source does not keep."""
    return record_capacity(
        read_table(spark, source, "site_lookups"), Store(spark, store), settings
    )


def storage_unallocated(
    spark: SparkSession, source: str, *, store: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily unallocated capacity per product family, using the stored capacity history."""
    result_store = Store(spark, store)
    capacity = result_store.read(CAPACITY.name)
    ledger = read_table(spark, source, "storage_ledger")
    allocated = ALLOCATED.refresh(
        result_store, settings, partial(balance_by_family, ledger)
    )
    return UNALLOCATED.refresh(
        result_store, settings, partial(ungranted, capacity, allocated)
    )
