"""Reports for the older cluster, built from its per-job accounting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import integer_divide
from campusmeter.functions.text import contains_any
from campusmeter.operators.calendars import Calendar, clip, explode_periods
from campusmeter.operators.shaping import (
    build_pivot_columns,
    union_all,
    unpivot_labels,
    sum_with_zero_fill,
)
from campusmeter.plans.attribution.people import (
    Directory,
    read_with_directory,
    with_department_faculty,
)
from campusmeter.settings import DEFAULTS, EXTERNAL, FACULTIES, UNKNOWN, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_tables

_USAGE_EXPRS = ("cpu_seconds / 60 AS cpu_minutes", "mem", "vmem")
_STUDENT_MARKER = "student"


def _filter_accounts_with_email(accounts: DataFrame) -> DataFrame:
    """Return the accounts that have an email address; the rest are service accounts."""
    return accounts.filter("email <> ''").withColumnRenamed("id", "user_id")


def _sum_usage_per_user(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("user_id", "period").agg(
        F.sum("cpu_usage").alias("cpu_seconds"),
        F.sum("mem").alias("mem"),
        F.sum("vmem").alias("vmem"),
    )


def _assign_quarters(jobs: DataFrame, quarters: Calendar) -> DataFrame:
    """Return one row per job and ``period``. Jobs on a quarter's first day also count in the previous quarter."""
    job_date = F.col("job_date")
    grain = quarters.grain
    bounds = {
        "first_period": grain.earliest_period(job_date),
        "last_period": grain.period(job_date),
    }
    return explode_periods(
        clip(
            jobs.filter(job_date.between(quarters.start, quarters.end)).withColumns(
                bounds
            ),
            quarters,
        )
    )


def compute_quarterly_usage(
    jobs: DataFrame, quarters: Calendar, settings: Settings
) -> DataFrame:
    """Sum CPU seconds and memory per ``user_id`` and ``period`` for home and collaborative projects."""
    return _sum_usage_per_user(
        _assign_quarters(
            jobs.filter(contains_any("project_id", *settings.cluster_project_markers)),
            quarters,
        )
    )


def compute_attributed_usage(
    jobs: DataFrame, accounts: DataFrame, directory: Directory, quarters: Calendar
) -> DataFrame:
    """Compute quarterly usage with each user's directory ``faculty``, falling back to the free-text department."""
    users = directory.resolve(
        with_department_faculty(_filter_accounts_with_email(accounts), directory.rules),
        "email",
    )
    faculty = F.coalesce(
        F.nullif("person.faculty", F.lit(UNKNOWN)), "text_faculty"
    ).alias("faculty")
    usage = compute_quarterly_usage(jobs, quarters, directory.settings)
    return usage.join(users.select("user_id", "email", faculty), "user_id")


def compute_faculty_minutes(
    jobs: DataFrame, accounts: DataFrame, directory: Directory, quarters: Calendar
) -> DataFrame:
    """Count ``active_users`` and sum their CPU ``minutes``, truncated per user, by faculty and ``period``."""
    return (
        compute_attributed_usage(jobs, accounts, directory, quarters)
        .groupBy("period", "faculty")
        .agg(
            F.sum(integer_divide(F.col("cpu_seconds"), 60)).alias("minutes"),
            F.count("*").alias("active_users"),
        )
    )


def hpc_yearly_users(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the older cluster's yearly CPU minutes and memory per user across all projects, with name and faculty."""
    jobs, accounts, directory = read_with_directory(
        spark, source, settings, "hpc_jobs", "user_accounts"
    )
    usage = _sum_usage_per_user(
        jobs.filter("job_date IS NOT NULL").withColumn("period", F.year("job_date"))
    )
    enriched_usage = usage.join(
        directory.resolve(_filter_accounts_with_email(accounts), "email"), "user_id"
    ).selectExpr(
        "period AS year",
        "user_id",
        "concat(first_name, ' ', last_name) AS name",
        "email",
        "person.faculty",
        *_USAGE_EXPRS,
    )
    output_store = Store(spark, store)
    listing = output_store.save("hpc_yearly_users", enriched_usage)
    output_store.exports.csv("hpc_yearly_users", listing, ["user_id"], by=["year"])
    return listing


def hpc_quarterly_users(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the older cluster's quarterly CPU minutes and memory per user for home and collaborative projects."""
    jobs, accounts = read_tables(spark, source, "hpc_jobs", "user_accounts")
    usage = compute_quarterly_usage(jobs, settings.quarters, settings).join(
        _filter_accounts_with_email(accounts), "user_id"
    )
    return settings.quarters.labelled(
        usage.selectExpr("period", "user_id", "email", "department", *_USAGE_EXPRS)
    )


def hpc_quarterly_faculty(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the older cluster's committee report: quarterly CPU minutes by faculty, active users and total jobs."""
    jobs, accounts, directory = read_with_directory(
        spark, source, settings, "hpc_jobs", "user_accounts"
    )
    quarters = settings.quarters
    output_store = Store(spark, store)
    count_columns = ["active_users", "jobs"]
    jobs_per_day = jobs.groupBy("job_date").agg(F.count("*").alias("jobs"))
    metrics = union_all(
        [
            compute_faculty_minutes(jobs, accounts, directory, quarters),
            _assign_quarters(jobs_per_day, quarters),
        ]
    )
    pivot_columns = build_pivot_columns("faculty", FACULTIES, "minutes")
    pivoted = sum_with_zero_fill(
        metrics.withColumns(pivot_columns), quarters, [*pivot_columns, *count_columns]
    )
    report = output_store.save("hpc_quarterly_faculty", quarters.labelled(pivoted))
    unpivoted = unpivot_labels(
        report, ["quarter_label"], [*FACULTIES, *count_columns], "label", "value"
    )
    output_store.exports.tsv(
        "hpc_quarterly_faculty",
        unpivoted,
        [F.col("label").isin(count_columns), "label"],
        by=["quarter_label"],
    )
    return report


def hpc_unattributed(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List emails with Unknown or External usage on the older cluster, categorised as student, staff or external."""
    jobs, accounts, directory = read_with_directory(
        spark, source, settings, "hpc_jobs", "user_accounts"
    )
    category = (
        F.when(F.col("faculty") == EXTERNAL, "external")
        .when(F.col("email").contains(_STUDENT_MARKER), "student")
        .otherwise("staff")
    )
    unattributed_usage = compute_attributed_usage(
        jobs, accounts, directory, settings.quarters
    ).filter(F.col("faculty").isin(UNKNOWN, EXTERNAL))
    quarter_counts = unattributed_usage.groupBy(
        category.alias("category"), "email"
    ).agg(F.count_distinct("period").alias("quarters"))
    output_store = Store(spark, store)
    emails = output_store.save("hpc_unattributed", quarter_counts)
    output_store.save(
        "hpc_unattributed_counts",
        emails.groupBy("category").agg(F.count("*").alias("addresses")),
    )
    return emails
