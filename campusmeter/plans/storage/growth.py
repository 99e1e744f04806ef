"""Storage usage forecasts per collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    subtract_months,
)
from campusmeter.plans.storage.common import GAUGE_KEYS, filter_reported_products
from campusmeter.plans.storage.gauges import (
    has_gauge_and_timestamp,
    filter_readings_before,
)
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sources.tables import read_table

MIN_POINTS = 3


def storage_growth_forecast(
    spark: SparkSession,
    source: str,
    *,
    settings: Settings = DEFAULTS,
    days_ahead: int = 90,
) -> DataFrame:
    """Forecast each gauge's usage by linear regression over the last year, alongside its provisioned capacity.

    Least squares needs only sums, so the fit runs as an aggregation without collecting a gauge's readings in one task.
    """
    readings = filter_reported_products(
        read_table(spark, source, "storage_readings"), settings
    )
    recent_readings = filter_readings_before(readings, settings.today).filter(
        F.col("extraction_date")
        >= timestamp_literal(subtract_months(settings.today, 12))
    )
    seconds_from_today = (
        (F.col("extraction_date") - timestamp_literal(settings.today))
        .cast("decimal(18,6)")
        .cast("double")
    )
    points = (
        recent_readings.filter(has_gauge_and_timestamp() & F.isnotnull("used_capacity"))
        .groupBy(*GAUGE_KEYS, "extraction_date")
        .agg(
            F.sum("used_capacity").alias("used"),
            F.sum("allocated_capacity").alias("provisioned"),
        )
        .withColumn("day", seconds_from_today / SECONDS_PER_DAY)
    )
    # Force a zero slope for constant series, which would otherwise pick up floating-point noise.
    slope = F.when(F.min("used") == F.max("used"), 0.0).otherwise(
        F.regr_slope("used", "day")
    )
    forecast = F.avg(F.col("used").cast("double")) + slope * (days_ahead - F.avg("day"))
    forecasts = points.groupBy(*GAUGE_KEYS).agg(
        F.count("*").alias("points"),
        slope.alias("growth_per_day"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_gb"),
        F.max_by("provisioned", "extraction_date").alias("provisioned"),
    )
    return forecasts.filter(F.col("points") >= MIN_POINTS)
