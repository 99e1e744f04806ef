"""Availability, outage and uptime reports for cloud services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusmeter.functions import html
from campusmeter.functions.numbers import total
from campusmeter.functions.times import (
    MILLIS_PER_DAY,
    epoch_seconds,
    subtract_months,
    epoch_to_utc_date,
)
from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.operators.latest import get_last_per_key
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.responses import (
    parse_availability_documents,
    parse_outages,
    parse_uptime_documents,
)
from campusmeter.sources.tables import read_table

# Each service row in the HTML table has these columns, plus a trailing one for time in an undetermined state.
_STATES = ("ok", "warning", "unknown", "critical")
_TABLE_COLUMNS = ("host", "service", *_STATES)


def parse_service_states(pages: DataFrame) -> DataFrame:
    """Parse the percentage of time in each state per page and service.

    The averages row is skipped, and repeated services are deduplicated by keeping the last row.
    """
    rows = html.extract_rows_by_class(F.col("document"), "dataOdd", "dataEven")
    text_columns = {
        name: html.text_of(F.get("cells", position))
        for position, name in enumerate(_TABLE_COLUMNS)
    }
    services = (
        pages.select(
            "file_id",
            F.posexplode(F.transform(rows, html.cells_of)).alias("row_no", "cells"),
        )
        .filter(
            (F.array_size("cells") == len(_TABLE_COLUMNS) + 1)
            & ~html.has_attribute(F.get("cells", 0), "colspan")
        )
        .withColumns(text_columns)
        .withColumns({state: F.substring_index(state, " ", 1) for state in _STATES})
        .drop("cells")
    )
    return get_last_per_key(services, ["file_id", "service"], ["row_no"]).drop("row_no")


def compute_monthly_downtime(outages: DataFrame, months: Calendar) -> DataFrame:
    """Compute total and unplanned downtime per service and month, counting overlapping intervals once.

    Outages are split at UTC midnight and merged per day to avoid processing a whole service in one task.
    """
    preceding_window = (
        Window.partitionBy("service", "day")
        .orderBy("begins")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_non_overlapping_ms(end_column: str) -> Column:
        return F.greatest(
            F.col(end_column)
            - F.greatest("begins", F.max(end_column).over(preceding_window)),
            F.lit(0),
        )

    daily_intervals = _split_outages_by_day(outages, months).withColumns(
        {
            "down_ms": compute_non_overlapping_ms("ends"),
            "unplanned_ms": compute_non_overlapping_ms("unplanned_ends"),
        }
    )
    monthly_downtime = daily_intervals.groupBy(
        "service", months.grain.period(F.date_from_unix_date("day")).alias("affected")
    ).agg(
        F.sum("down_ms").alias("down_ms"), F.sum("unplanned_ms").alias("unplanned_ms")
    )
    period = F.col("period")
    is_affected_month = period == F.col("affected")
    month_length_ms = F.day(months.grain.last_day(period)).cast("long") * MILLIS_PER_DAY
    return (
        months.every_period(monthly_downtime)
        .groupBy("service", "period")
        .agg(
            *(
                total(F.when(is_affected_month, F.col(name))).alias(name)
                for name in ("down_ms", "unplanned_ms")
            )
        )
        .select(
            "service",
            months.grain.first_day(period).alias("month"),
            "down_ms",
            "unplanned_ms",
            (100 * (month_length_ms - F.col("down_ms")) / month_length_ms).alias(
                "availability"
            ),
        )
    )


def _split_outages_by_day(outages: DataFrame, months: Calendar) -> DataFrame:
    """Split outages into daily intervals, keeping the latest end times per service, day and start time.

    A service with no outages in ``months`` keeps one row of nulls.
    """
    range_start_ms, range_end_ms = (
        1000 * epoch_seconds(day) for day in (months.start, months.end)
    )
    # least() and greatest() skip nulls, so an outage with a missing start or end has zero duration.
    clipped = outages.selectExpr(
        "service",
        "planned",
        f"greatest(least(start_ms, end_ms), {range_start_ms}L) AS begins",
        f"least(greatest(start_ms, end_ms, {range_start_ms}L), {range_end_ms}L) AS ends",
    )
    days_expr = f"if(begins < ends, sequence(int(begins div {MILLIS_PER_DAY}), int((ends - 1) div {MILLIS_PER_DAY})), NULL)"
    day_start_ms = F.col("day").cast("long") * MILLIS_PER_DAY
    interval_start = F.when(F.isnotnull("day"), F.greatest("begins", day_start_ms))
    interval_end = F.when(
        F.isnotnull("day"), F.least("ends", day_start_ms + MILLIS_PER_DAY)
    )
    return (
        clipped.withColumn("day", F.explode_outer(F.expr(days_expr)))
        .groupBy("service", "day", interval_start.alias("begins"))
        .agg(
            F.max(interval_end).alias("ends"),
            F.max(F.when(F.expr("planned IS NOT TRUE"), interval_end)).alias(
                "unplanned_ends"
            ),
        )
    )


def extract_availability(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Extract service state percentages from saved HTML reports and record pages without a service table."""
    pages = materialise(
        parse_availability_documents(read_table(spark, source, "saved_files"))
    )
    states, _ = Store(spark, store).save_all(
        service_states=parse_service_states(pages),
        pages_without_service_table=pages.filter("document IS NULL").select("file_id"),
    )
    return states


def outage_hours(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the distinct outages that started in the past year, with their date and duration in hours."""
    range_start_ms, range_end_ms = (
        1000 * epoch_seconds(time)
        for time in (subtract_months(settings.now, 12), settings.now)
    )
    start, end = F.col("start_ms"), F.col("end_ms")
    return (
        parse_outages(read_table(spark, source, "saved_files"))
        .filter(start.between(range_start_ms, range_end_ms) & end.isNotNull())
        .distinct()
        .withColumns(
            {
                "outage_date": epoch_to_utc_date(start, MILLIS_PER_DAY),
                "hours": F.abs(start - end) / 3_600_000,
            }
        )
    )


def service_monthly_availability(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS, months: int = 12
) -> DataFrame:
    """Compute each service's availability for recent complete months from its reported outages."""
    calendar = Calendar.within(
        Grain.MONTH, settings.history_start, settings.today
    ).latest(months)
    return compute_monthly_downtime(
        parse_outages(read_table(spark, source, "saved_files")), calendar
    )


def uptime_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report each cell's uptime with the target, the national figure and whole-percent chart axis minimums."""

    def compute_axis_min(service: Column) -> Column:
        min_percent = F.least(
            service["national"],
            service["target"],
            F.array_min(service["cells"]["uptime"]),
        )
        return F.floor(min_percent).try_cast("int")

    report_floor = F.least(
        F.lit(100), F.array_min(F.transform("document", compute_axis_min))
    )
    return (
        parse_uptime_documents(read_table(spark, source, "saved_files"))
        .withColumn("report_floor", report_floor)
        .select(
            "file_id",
            "report_floor",
            F.posexplode_outer("document").alias("service_pos", "entry"),
        )
        .filter("service_pos IS NOT NULL")
        .withColumn("service_floor", compute_axis_min(F.col("entry")))
        .select("*", F.posexplode_outer("entry.cells").alias("cell_pos", "cell"))
        .selectExpr(
            "file_id",
            "service_pos",
            "coalesce(cell_pos, -1) AS cell_pos",
            "entry.service",
            "cell.name AS cell",
            "cell.uptime",
            "entry.target",
            "entry.national",
            "service_floor",
            "report_floor",
        )
    )
