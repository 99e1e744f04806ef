"""Freshness, drift and consistency checks on the source tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE, zero_if_null, total
from campusmeter.functions.times import timestamp_literal, seconds_between
from campusmeter.operators.shaping import union_all
from campusmeter.plans.cloud.common import cell_label
from campusmeter.plans.storage.common import FACULTY_CODES
from campusmeter.settings import DEFAULTS, FACULTIES, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.schemas import CONTROL_COLUMNS, EVENT_TIME_COLUMNS
from campusmeter.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def freshness(name: str, table: DataFrame, since: date) -> DataFrame:
    """Return one row counting a table's rows dated on or after ``since``, flagged ``stale`` if there are none."""
    event_time = F.col(EVENT_TIME_COLUMNS[name]).cast("timestamp_ntz")
    stats = table.agg(
        F.lit(name).alias("table_name"),
        F.count_if(event_time >= timestamp_literal(since)).alias("rows_since"),
        F.max(event_time).alias("latest"),
    )
    return stats.withColumn("stale", F.col("rows_since") == 0)


def record_freshness(
    store: Store, tables: Mapping[str, DataFrame], since: date
) -> DataFrame:
    """Save one ``freshness`` row per table and log a warning for each stale table."""
    findings = store.save(
        "source_freshness",
        union_all(freshness(name, df, since) for name, df in tables.items()),
    )
    for finding in findings.filter("stale").take(len(tables)):
        log.warning(
            "%s has no rows since %s; its latest is from %s",
            finding.table_name,
            since,
            finding.latest,
        )
    return findings


def detect_domain_changes(
    domain: str, actual: DataFrame, expected: DataFrame
) -> DataFrame:
    """Diff two single-column DataFrames: values are ``new`` if only in actual, ``missing`` if only in expected."""
    sides = [
        actual.toDF("value").withColumn("found", F.lit(True)),
        expected.toDF("value").withColumn("found", F.lit(False)),
    ]
    status = F.expr(
        "CASE WHEN bool_and(found) THEN 'new' WHEN NOT bool_or(found) THEN 'missing' END AS status"
    )
    changes = union_all(sides).groupBy("value").agg(status).filter("status IS NOT NULL")
    return changes.select(F.lit(domain).alias("domain"), "*")


def detect_cell_changes(instances: DataFrame, lookups: DataFrame) -> DataFrame:
    """Find new or missing cells. A new home cell would otherwise be counted as external."""
    return detect_domain_changes(
        "cell",
        instances.select(cell_label()),
        lookups.filter("kind = 'known_cell'").select("code"),
    )


def detect_product_changes(lookups: DataFrame) -> DataFrame:
    """Find new or missing storage products. A new product would otherwise go unreported."""
    catalogue = lookups.filter("kind = 'product'").select("label")
    return detect_domain_changes(
        "product", catalogue, lookups.filter("kind = 'known_product'").select("code")
    )


def find_invalid_values(
    name: str, table: DataFrame, column: str, allowed: Sequence
) -> DataFrame:
    """Return the non-null values of a column that are not in ``allowed``, with a row count for each."""
    counts = table.filter(~F.col(column).isin(*allowed)).groupBy(column).count()
    return counts.select(
        F.lit(name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        F.col("count").alias("row_count"),
    )


def repeated_rows(name: str, table: DataFrame) -> DataFrame:
    """Count exact duplicates per month: the ``extra_rows`` beyond each first copy and what they add to the total."""
    duplicates = (
        table.groupBy(*table.columns)
        .agg((F.count("*") - 1).alias("extra"))
        .filter("extra > 0")
    )
    month = F.trunc(F.col(EVENT_TIME_COLUMNS[name]).cast("date"), "month")
    return duplicates.groupBy(
        F.lit(name).alias("table_name"), month.alias("month")
    ).agg(
        F.sum("extra").alias("extra_rows"),
        total(F.col("extra") * F.col(CONTROL_COLUMNS[name]))
        .cast(AMOUNT_TYPE)
        .alias("extra_total"),
    )


def check_freshness(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    last_load: date | None = None,
) -> DataFrame:
    """Flag the source tables that have received no rows since the last load, by default yesterday."""
    tables = dict(
        zip(EVENT_TIME_COLUMNS, read_tables(spark, source, *EVENT_TIME_COLUMNS))
    )
    return record_freshness(
        Store(spark, store), tables, last_load or settings.today - timedelta(1)
    )


def check_domain(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Report cell and product names that are new or missing compared with the expected lists."""
    instances, lookups = read_tables(spark, source, "instances", "site_lookups")
    findings = union_all(
        [detect_cell_changes(instances, lookups), detect_product_changes(lookups)]
    )
    return Store(spark, store).save("domain_findings", findings)


def check_categories(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find category values that have no report column and would be dropped or misclassified."""
    checks = {
        "projects": ("assigned_faculty", FACULTIES),
        "storage_requests": ("faculty_code", FACULTY_CODES),
        "storage_ledger": ("product_code", settings.product_codes),
        "storage_readings": ("product_code", settings.product_codes),
    }
    tables = zip(checks, read_tables(spark, source, *checks))
    findings = union_all(
        find_invalid_values(name, table, *checks[name]) for name, table in tables
    )
    return Store(spark, store).save("category_findings", findings)


def check_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate rows in the two tables without a primary key. The batch reports do not deduplicate them."""
    names = ("storage_readings", "hpc_jobs")
    return union_all(map(repeated_rows, names, read_tables(spark, source, *names)))


def check_lifecycle(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find instances whose deletion time is inconsistent with their active flag or creation time.

    The hours reports charge an inactive instance with no deletion time as if it were still running;
    that charge is reported as ``phantom_vcpu_seconds``.
    """
    rules = {
        "ended_without_time": "deleted IS NULL AND NOT active",
        "active_after_delete": "deleted IS NOT NULL AND active",
        "deleted_before_created": "deleted < created",
    }
    violations = F.array_compact(
        F.array(*(F.when(F.expr(condition), name) for name, condition in rules.items()))
    )
    vcpu_seconds = zero_if_null("vcpus") * F.greatest(
        seconds_between(F.col("created"), timestamp_literal(settings.now)), F.lit(0)
    )
    phantom_seconds = F.when(
        F.col("finding") == "ended_without_time", vcpu_seconds
    ).alias("phantom_vcpu_seconds")
    findings = (
        read_table(spark, source, "instances")
        .filter(" OR ".join(rules.values()))
        .withColumn("finding", F.explode(violations))
        .select(
            F.col("id").alias("instance_id"),
            "finding",
            "project_id",
            "created",
            "deleted",
            phantom_seconds,
        )
    )
    return Store(spark, store).save("lifecycle_findings", findings)
