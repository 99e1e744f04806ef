"""Constants, helpers and the two pivot layouts shared by the storage reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE
from campusmeter.functions.text import map_code_to_label
from campusmeter.operators.calendars import Calendar
from campusmeter.operators.shaping import pivot_totals
from campusmeter.settings import EXTERNAL, UNKNOWN, Settings

# A gauge measures one collection's storage on one product.
GAUGE_KEYS = ("collection_id", "product_code")

SERVICES = "Services"

# Faculties in order of their storage request code, starting at 1. The next code is central services.
_NUMBERED_FACULTIES = (
    "ABP",
    "FBE",
    "FoA",
    "MGSE",
    "MSE",
    "MLS",
    "MDHS",
    "FoS",
    "VAS",
    "VCAMCM",
)
FACULTY_CODES = tuple(range(1, len(_NUMBERED_FACULTIES) + 2))

# Pivot columns of the by-faculty tables.
STORAGE_FACULTIES = (*_NUMBERED_FACULTIES, SERVICES, EXTERNAL, UNKNOWN)

ALL_FAMILIES = "all"


def filter_reported_products(df: DataFrame, settings: Settings) -> DataFrame:
    return df.filter(F.col("product_code").isin(settings.product_codes))


def with_family(df: DataFrame, settings: Settings) -> DataFrame:
    families = {product.code: product.family for product in settings.products}
    return df.withColumn("family", map_code_to_label("product_code", families))


def decode_faculty(central_services: str = SERVICES) -> Column:
    """Map a request's ``faculty_code`` to its faculty label. The central services label varies by report."""
    labels = dict(
        zip(FACULTY_CODES, (*_NUMBERED_FACULTIES, central_services), strict=True)
    )
    return F.coalesce(map_code_to_label("faculty_code", labels), F.lit(UNKNOWN))


def filter_home_requests(requests: DataFrame, settings: Settings) -> DataFrame:
    return requests.filter(F.col("institution_code") == settings.home_institution)


def by_family(
    amounts: DataFrame, measure: str, days: Calendar, settings: Settings
) -> DataFrame:
    """Pivot daily amounts to one row per day, with one column per product family."""
    totals = pivot_totals(
        _cast_amount(amounts, measure), days, "family", settings.families, measure
    )
    return days.dated(totals, "report_date")


def by_faculty(
    amounts: DataFrame, measure: str, days: Calendar, settings: Settings
) -> DataFrame:
    """Pivot daily amounts to one row per day and ``scope`` (one family or all), with one column per faculty."""
    scoped = _cast_amount(amounts, measure).withColumn(
        "scope", F.explode(F.array("family", F.lit(ALL_FAMILIES)))
    )
    scopes = [*settings.families, ALL_FAMILIES]
    return days.dated(
        pivot_totals(scoped, days, "faculty", STORAGE_FACULTIES, measure, scope=scopes),
        "report_date",
    )


def _cast_amount(amounts: DataFrame, measure: str) -> DataFrame:
    return amounts.withColumn(measure, F.col(measure).cast(AMOUNT_TYPE))
