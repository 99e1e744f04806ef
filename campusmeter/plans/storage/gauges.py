"""Used and unused storage. A gauge's latest readings are forward-filled until it is read again."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE
from campusmeter.functions.text import map_code_to_label
from campusmeter.functions.times import timestamp_literal
from campusmeter.operators.calendars import Calendar, explode_periods
from campusmeter.operators.joins import skew_join
from campusmeter.operators.latest import get_latest_rows, sum_latest_rows
from campusmeter.operators.shaping import union_all
from campusmeter.operators.sweep import (
    deltas_to_levels,
    states_to_deltas,
    states_to_spans,
)
from campusmeter.plans.storage.common import (
    GAUGE_KEYS,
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

USED = Summary("storage_used")
USED_BY_FACULTY = Summary("storage_used_by_faculty")
UNUSED = Summary("storage_unused")
UNUSED_BY_FACULTY = Summary("storage_unused_by_faculty")

# Measure expressions per reading. Unused space comes from the reading alone, not the ledger, and may be negative.
MEASURES = {
    "provisioned": "allocated_capacity",
    "used": "used_capacity",
    "unused": "allocated_capacity - used_capacity",
}


def has_gauge_and_timestamp() -> Column:
    """Return a predicate for readings with non-null gauge keys and timestamp."""
    return F.expr(
        "collection_id IS NOT NULL AND product_code IS NOT NULL AND extraction_date IS NOT NULL"
    )


def filter_readings_before(readings: DataFrame, day: date) -> DataFrame:
    return readings.filter(F.col("extraction_date") < timestamp_literal(day))


def with_measures(readings: DataFrame) -> DataFrame:
    """Replace the raw capacity columns with measures. Existing measures are kept, so stored state is valid input."""
    missing = {
        name: F.expr(expr)
        for name, expr in MEASURES.items()
        if name not in readings.columns
    }
    return readings.withColumns(missing).drop("allocated_capacity", "used_capacity")


def latest_state(
    readings: DataFrame, measures: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures over the readings at the latest timestamp, per gauge and any ``extra_keys``."""
    values = {name: F.col(name) for name in measures}
    return sum_latest_rows(
        with_measures(readings).filter(has_gauge_and_timestamp()),
        GAUGE_KEYS,
        "extraction_date",
        values,
        extra_keys,
    )


def compute_closing_day_usage(readings: DataFrame, periods: Calendar) -> DataFrame:
    """Return the storage ``used`` per collection and ``period``, as of the start of the period's last day."""
    effective_period = periods.grain.period(
        F.date_add(F.col("extraction_date").cast("date"), 1)
    )
    states = latest_state(
        periods.from_period(
            filter_readings_before(readings, periods.end), effective_period
        ),
        ["used"],
        ["period"],
    )
    forward_filled = explode_periods(states_to_spans(states, GAUGE_KEYS, periods))
    return forward_filled.groupBy("collection_id", "period").agg(
        F.sum("used").alias("used")
    )


def with_owner_faculty(
    df: DataFrame, requests: DataFrame, settings: Settings
) -> DataFrame:
    """Add the ``faculty`` from the home institution request for each row's collection, defaulting to External."""
    home_requests = filter_home_requests(requests, settings).withColumn(
        "faculty", decode_faculty()
    )
    if settings.readings_follow_latest_request:
        owners = home_requests.groupBy("collection_id").agg(
            F.max_by("faculty", "id").alias("faculty")
        )
    else:
        owners = home_requests.selectExpr("id AS collection_id", "faculty")
    return skew_join(df, owners, "collection_id").fillna({"faculty": EXTERNAL})


def _compute_daily_deltas(
    readings: DataFrame, measures: Sequence[str], days: Calendar, settings: Settings
) -> DataFrame:
    """Compute the change in each gauge's measures for each day with a reading."""
    relevant = filter_readings_before(
        filter_reported_products(readings, settings), days.end
    )
    states = latest_state(
        days.from_period(relevant, days.grain.period(F.col("extraction_date"))),
        measures,
        ["period"],
    )
    return with_family(states_to_deltas(states, GAUGE_KEYS, measures), settings)


def compute_faculty_levels(
    readings: DataFrame,
    requests: DataFrame,
    measures: Sequence[str],
    days: Calendar,
    settings: Settings,
) -> DataFrame:
    """Compute the end-of-day measures per product ``family`` and ``faculty``."""
    deltas = with_owner_faculty(
        _compute_daily_deltas(readings, measures, days, settings), requests, settings
    )
    return deltas_to_levels(deltas, ["family", "faculty"], measures, days)


def level_by_family(
    readings: DataFrame, measure: str, days: Calendar, settings: Settings
) -> DataFrame:
    """Return a measure's end-of-day values, with one column per product family."""
    deltas = _compute_daily_deltas(readings, [measure], days, settings)
    return by_family(
        deltas_to_levels(deltas, ["family"], [measure], days), measure, days, settings
    )


def level_by_faculty(
    readings: DataFrame,
    requests: DataFrame,
    measure: str,
    days: Calendar,
    settings: Settings,
) -> DataFrame:
    """Return a measure's end-of-day values per product family and overall, with one column per faculty."""
    return by_faculty(
        compute_faculty_levels(readings, requests, [measure], days, settings),
        measure,
        days,
        settings,
    )


def storage_used(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report daily storage usage per product family."""
    readings = read_table(spark, source, "storage_readings")
    return USED.refresh(
        Store(spark, store), settings, partial(level_by_family, readings, "used")
    )


def storage_unused(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report daily provisioned but unused storage per product family."""
    readings = read_table(spark, source, "storage_readings")
    return UNUSED.refresh(
        Store(spark, store), settings, partial(level_by_family, readings, "unused")
    )


def storage_used_by_faculty(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report daily storage usage by faculty, for each product family and overall."""
    readings, requests = read_tables(
        spark, source, "storage_readings", "storage_requests"
    )
    report = partial(level_by_faculty, readings, requests, "used")
    return USED_BY_FACULTY.refresh(Store(spark, store), settings, report)


def storage_unused_by_faculty(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report daily provisioned but unused storage by faculty, for each product family and overall."""
    readings, requests = read_tables(
        spark, source, "storage_readings", "storage_requests"
    )
    report = partial(level_by_faculty, readings, requests, "unused")
    return UNUSED_BY_FACULTY.refresh(Store(spark, store), settings, report)


def storage_used_snapshot(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report storage usage per product, rather than per family, as of 00:00 yesterday."""
    yesterday = settings.today - timedelta(1)
    readings = filter_reported_products(
        read_table(spark, source, "storage_readings"), settings
    )
    states = latest_state(
        readings.filter(F.col("extraction_date") <= timestamp_literal(yesterday)),
        ["used"],
    )
    product = map_code_to_label(
        "product_code", {product.code: product.name for product in settings.products}
    )
    return states.groupBy(product.alias("product")).agg(
        F.lit(yesterday).alias("on_date"), F.sum("used").cast(AMOUNT_TYPE).alias("used")
    )


def storage_collection_state(
    spark: SparkSession,
    source: str,
    *,
    settings: Settings = DEFAULTS,
    day: date = date(2016, 2, 6),
) -> DataFrame:
    """Return readings with headroom and faculty in three views: full ``history``, ``on_day`` and ``as_of`` that day."""
    readings, requests = read_tables(
        spark, source, "storage_readings", "storage_requests"
    )
    history = filter_reported_products(readings, settings).filter(
        has_gauge_and_timestamp()
    )
    readings_to_date = filter_readings_before(history, day + timedelta(1))
    views = {
        "history": history,
        "on_day": readings_to_date.filter(
            F.col("extraction_date") >= timestamp_literal(day)
        ),
        "as_of": get_latest_rows(readings_to_date, GAUGE_KEYS, "extraction_date"),
    }
    combined = union_all(
        view.withColumn("view_name", F.lit(name)) for name, view in views.items()
    )
    headroom = F.expr(MEASURES["unused"]).alias("headroom")
    return with_owner_faculty(combined, requests, settings).select(
        "view_name", *readings.columns, headroom, "faculty"
    )
