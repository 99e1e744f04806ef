"""Next quarter's demand for vCPUs, to guide hardware purchases.

Machines that exist today mostly still exist tomorrow, so a faculty's load behaves like a random
walk with drift: the forecast is the last known load plus the past year's average daily growth,
discounted as far as that growth could be chance. The ranges are not assumed but measured, by making
the same forecast from every day of the last two years and seeing how far off it was at each distance.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.operators.shaping import sum_with_zero_fill
from campusmeter.plans.cloud.common import with_assignments
from campusmeter.plans.cloud.daily import faculty_load
from campusmeter.settings import DEFAULTS, FACULTIES, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_tables

TREND_DAYS = 365
BACKTEST_DAYS = 730
_FLUCTUATION_DAYS = 30


def _with_growth(load: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Add the daily ``growth`` over the past year, less the share of it that monthly swings alone could explain."""
    changes = load.withColumns(
        {
            "gain": (F.col("vcpus") - F.lag("vcpus", TREND_DAYS).over(in_order)).cast(
                "double"
            ),
            "swing": F.col("vcpus") - F.lag("vcpus", _FLUCTUATION_DAYS).over(in_order),
        }
    )
    signal = F.pow("gain", 2)
    noise = (
        F.var_pop("swing").over(in_order.rowsBetween(_FLUCTUATION_DAYS - TREND_DAYS, 0))
        * TREND_DAYS
        / _FLUCTUATION_DAYS
    )
    credible = F.greatest(1 - F.try_divide(noise, signal), F.lit(0.0))
    return changes.withColumn("growth", F.col("gain") / TREND_DAYS * credible)


def compute_rolling_forecasts(load: DataFrame, horizon: int) -> DataFrame:
    """From each ``origin`` with a year behind it, the ``forecast`` for each day ``ahead`` and the ``actual`` if known.

    ``load`` has the ``vcpus`` of every ``faculty`` and ``period``, so a window holds one row per day.
    """
    in_order = Window.partitionBy("faculty").orderBy("period")
    origins = _with_growth(load, in_order).select(
        "faculty",
        F.col("period").alias("origin"),
        F.col("vcpus").alias("level"),
        "growth",
        F.collect_list("vcpus")
        .over(in_order.rowsBetween(1, horizon))
        .alias("outcomes"),
    )
    return (
        origins.filter("growth IS NOT NULL")
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .selectExpr(
            "faculty",
            "origin",
            "ahead",
            "level",
            "greatest(level + growth * ahead, 0) AS forecast",
            "get(outcomes, ahead - 1) AS actual",
        )
    )


def with_prediction_intervals(forecasts: DataFrame, coverage: float) -> DataFrame:
    """The latest origin's forecasts, with the range that past errors suggest holds ``coverage`` of outcomes."""
    per_distance = forecasts.groupBy("faculty", "ahead").agg(
        F.max("origin").alias("origin"),
        F.max_by("forecast", "origin").alias("forecast"),
        F.expr("sqrt(avg(pow(actual - forecast, 2)))").alias("typical_error"),
    )
    # Looking further ahead never narrows the range.
    error = F.max("typical_error").over(Window.partitionBy("faculty").orderBy("ahead"))
    forecast = F.col("forecast")
    margin = error * NormalDist().inv_cdf(0.5 + coverage / 2)
    return per_distance.select(
        Grain.DAY.first_day(F.col("origin") + F.col("ahead")).alias("report_date"),
        "faculty",
        F.round(forecast, 1).alias("forecast_vcpus"),
        F.round(F.greatest(forecast - margin, F.lit(0.0)), 1).alias("low_vcpus"),
        F.round(forecast + margin, 1).alias("high_vcpus"),
    )


def compute_backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Per faculty, the mean absolute error of past forecasts beside that of assuming no change."""
    return forecasts.groupBy("faculty").agg(
        F.count("actual").alias("forecasts"),
        F.avg("actual").alias("mean_vcpus"),
        F.expr("avg(abs(actual - forecast))").alias("mean_error"),
        F.expr("avg(abs(actual - level))").alias("no_change_mean_error"),
    )


def cloud_demand_forecast(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    coverage: float = 0.9,
) -> DataFrame:
    """Each faculty's daily vCPU demand, with a range, from today to the end of the next quarter to begin."""
    instances, projects = read_tables(spark, source, "instances", "projects")
    history = Calendar.within(Grain.DAY, settings.history_start, settings.today).latest(
        TREND_DAYS + BACKTEST_DAYS
    )
    next_quarter = Calendar.within(Grain.QUARTER, settings.today, settings.today).first
    horizon = (Grain.QUARTER.begins(next_quarter + 1) - settings.today).days

    results = Store(spark, store)
    held = faculty_load(
        instances, with_assignments(projects, results), history, settings
    )
    load = sum_with_zero_fill(held, history, ["vcpus"], faculty=FACULTIES)
    forecasts = compute_rolling_forecasts(materialise(load), horizon)
    forecast, _ = results.save_all(
        cloud_demand_forecast=with_prediction_intervals(forecasts, coverage),
        cloud_demand_backtest=compute_backtest_errors(forecasts),
    )
    return forecast
