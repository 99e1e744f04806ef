"""Per-faculty usage statements covering all services."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import total
from campusmeter.operators.shaping import union_all, unpivot_labels
from campusmeter.plans.attribution.people import read_with_directory
from campusmeter.plans.cloud.common import with_assignments
from campusmeter.plans.cloud.hours import get_allocated_projects, compute_project_hours
from campusmeter.plans.cloud.quarterly import (
    CLOUD_TABLES,
    pivot_hours_by_faculty,
    users_by_faculty,
)
from campusmeter.plans.hpc.newer_cluster import (
    compute_account_usage,
    compute_faculty_usage,
)
from campusmeter.plans.hpc.older_cluster import compute_faculty_minutes
from campusmeter.plans.storage.statements import (
    STORAGE_TABLES,
    get_committee_quarters,
    compute_faculty_shares,
)
from campusmeter.session import run_concurrently
from campusmeter.settings import DEFAULTS, FACULTIES, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store

_KEY_COLUMNS = ["quarter_label", "faculty"]


def faculty_service_statement(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each faculty's usage of the cloud, storage and both clusters over the last five quarters.

    Each measure reuses the logic of the corresponding committee report, so the two always agree.
    """
    instances, projects, requests, accounts, jobs, files, *storage_dfs, directory = (
        read_with_directory(
            spark,
            source,
            settings,
            *CLOUD_TABLES,
            "hpc_jobs",
            "saved_files",
            *STORAGE_TABLES,
        )
    )
    quarters = get_committee_quarters(settings)
    result_store = Store(spark, store)

    def unpivot_faculties(wide_df: DataFrame, measure: str) -> DataFrame:
        with_period = wide_df.withColumn(
            "period", quarters.grain.period(F.col("quarter_end"))
        )
        return quarters.labelled(
            unpivot_labels(with_period, ["period"], FACULTIES, "faculty", measure)
        )

    allocated_projects = get_allocated_projects(
        with_assignments(projects, result_store), requests, settings
    )
    hours = compute_project_hours(instances, allocated_projects, quarters, settings)
    older_cluster_usage = quarters.labelled(
        compute_faculty_minutes(jobs, accounts, directory, quarters)
    )
    measure_dfs = [
        unpivot_faculties(pivot_hours_by_faculty(hours, quarters), "cloud_hours"),
        unpivot_faculties(
            users_by_faculty(instances, accounts, directory, quarters, settings),
            "cloud_users",
        ),
        compute_faculty_shares(*storage_dfs, directory, quarters).selectExpr(
            *_KEY_COLUMNS, "used AS storage_gb"
        ),
        older_cluster_usage.selectExpr(
            *_KEY_COLUMNS, "minutes AS older_cluster_minutes"
        ),
        compute_faculty_usage(compute_account_usage(files, directory)).selectExpr(
            *_KEY_COLUMNS, "hours AS newer_cluster_hours"
        ),
    ]
    combined = union_all(
        run_concurrently(spark, *(partial(materialise, df) for df in measure_dfs))
    )
    agg_exprs = (
        total(name).cast(dtype).alias(name)
        for name, dtype in combined.dtypes
        if name not in _KEY_COLUMNS
    )
    report_quarters = quarters.labelled(quarters.periods(spark))
    totals = (
        combined.join(report_quarters, "quarter_label", "left_semi")
        .groupBy(*_KEY_COLUMNS)
        .agg(*agg_exprs)
    )

    statements = result_store.save("faculty_service_statement", totals)
    result_store.exports.tsv(
        "faculty_service_statement", statements, ["quarter_label"], by=["faculty"]
    )
    return statements
