"""Reports for the newer cluster, built from its quarterly text exports of accounting data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import integer_divide, total
from campusmeter.operators.joins import skew_join
from campusmeter.operators.shaping import union_all, with_percent
from campusmeter.plans.attribution.people import (
    Directory,
    is_university_address,
    read_with_directory,
    with_department_faculty,
)
from campusmeter.session import run_concurrently
from campusmeter.settings import DEFAULTS, EXTERNAL, FACULTIES, UNKNOWN, Settings
from campusmeter.sinks.parsed import save_parsed
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.cluster_exports import (
    EXPORT_KINDS,
    ROSTER_FIELDS,
    parse_job_counts,
    parse_roster,
    parse_usage,
    parse_usage_with_totals,
)
from campusmeter.sources.saved_files import (
    get_valid_rows,
    filter_by_kind,
    get_rejected_rows,
)
from campusmeter.sources.tables import read_table

_LOGIN_KEYS = ["quarter_label", "login"]
_ACCOUNT_KEYS = ["quarter_label", "account"]


def filter_cluster_exports(files: DataFrame) -> DataFrame:
    """Filter to the cluster's exports and materialise them for reuse by jobs that parse all three kinds."""
    return materialise(files.filter(F.col("kind").isin(*EXPORT_KINDS)))


def with_roster_faculty(roster: DataFrame, directory: Directory) -> DataFrame:
    """Add each user's ``faculty`` and its source, ``decided_by``: address, department or directory."""
    is_external = ~is_university_address("email", directory.settings)
    has_department_match = F.col("text_faculty") != UNKNOWN
    faculty = (
        F.when(is_external, EXTERNAL)
        .when(has_department_match, F.col("text_faculty"))
        .otherwise(F.col("person.faculty"))
    )
    decided_by = (
        F.when(is_external, "address")
        .when(has_department_match, "department")
        .otherwise("directory")
    )
    enriched_roster = directory.resolve(
        with_department_faculty(materialise(roster), directory.rules), "email"
    )
    return materialise(
        enriched_roster.select(
            *roster.columns, faculty.alias("faculty"), decided_by.alias("decided_by")
        )
    )


def attribute_usage(
    usage: DataFrame, users: DataFrame, directory: Directory
) -> DataFrame:
    """Add each usage row's ``faculty`` and its source, ``decided_by``.

    Rules apply in order of precedence: course account, the login's record in ``users`` for that
    quarter, then the override list. Unmatched rows default to External.
    """
    settings = directory.settings
    roster_lookup = users.selectExpr(
        "quarter_label", "username AS login", "faculty", "decided_by"
    )
    is_course = F.col("account").startswith(settings.course_account_prefix)
    overrides = directory.rules.login_override.selectExpr(
        "code AS login", "label AS override"
    )
    override = F.col("override")
    faculty = F.coalesce(
        F.when(is_course, settings.course_faculty), "faculty", override, F.lit(EXTERNAL)
    )
    decided_by = F.coalesce(
        F.when(is_course, "course"),
        "decided_by",
        F.when(override.isNotNull(), "override"),
        F.lit("unlisted"),
    )
    enriched_usage = skew_join(
        skew_join(usage, roster_lookup, _LOGIN_KEYS), overrides, "login"
    )
    return enriched_usage.select(
        *usage.columns, faculty.alias("faculty"), decided_by.alias("decided_by")
    )


def compute_login_usage(files: DataFrame) -> DataFrame:
    """Aggregate ``minutes`` and the ``usage_rows`` count by quarter, account and login."""
    grouped_usage = get_valid_rows(parse_usage(files)).groupBy(*_ACCOUNT_KEYS, "login")
    return grouped_usage.agg(
        F.sum("minutes").alias("minutes"), F.count("*").alias("usage_rows")
    )


def compute_account_usage(files: DataFrame, directory: Directory) -> DataFrame:
    """Aggregate ``minutes`` and the ``usage_rows`` count by quarter, account and faculty."""
    return (
        attribute_usage(
            compute_login_usage(files),
            with_roster_faculty(parse_roster(files), directory),
            directory,
        )
        .groupBy(*_ACCOUNT_KEYS, "faculty")
        .agg(F.sum("minutes").alias("minutes"), F.sum("usage_rows").alias("usage_rows"))
    )


def compute_faculty_usage(account_usage: DataFrame) -> DataFrame:
    """Compute every faculty's ``minutes``, whole ``hours`` and ``usage_rows`` for each quarter with usage."""
    faculty_totals = account_usage.groupBy(
        "quarter_label", F.col("faculty").alias("used_by")
    ).agg(F.sum("minutes").alias("minutes"), F.sum("usage_rows").alias("usage_rows"))
    is_same_faculty = F.col("used_by") == F.col("faculty")
    return (
        faculty_totals.withColumn("faculty", F.explode(F.lit(list(FACULTIES))))
        .groupBy("quarter_label", "faculty")
        .agg(
            *(
                total(F.when(is_same_faculty, F.col(name))).alias(name)
                for name in ("minutes", "usage_rows")
            )
        )
        .withColumn("hours", integer_divide(F.col("minutes"), 60))
    )


def compute_job_totals(
    files: DataFrame, job_counts: DataFrame, account_usage: DataFrame
) -> DataFrame:
    """Sum jobs, overall and for accounts with a home user, for each quarter with a job-count file."""
    account_jobs = job_counts.groupBy(*_ACCOUNT_KEYS).agg(
        F.sum("jobs").alias("jobs"), F.count("reason").alias("rejects")
    )
    home_flags = account_usage.groupBy(*_ACCOUNT_KEYS).agg(
        F.bool_or(F.col("faculty") != EXTERNAL).alias("home")
    )
    exported_quarters = filter_by_kind(files, "job_counts").select("quarter_label")
    return (
        union_all(
            [account_jobs.join(home_flags, _ACCOUNT_KEYS, "left"), exported_quarters]
        )
        .groupBy("quarter_label")
        .agg(
            total("jobs").alias("all_jobs"),
            total(F.when(F.col("home"), F.col("jobs"))).alias("home_jobs"),
            total("rejects").alias("rejected_lines"),
        )
    )


def find_missing_exports(files: DataFrame) -> DataFrame:
    """Return each missing export ``kind`` for quarters that have at least one export."""
    exports_by_quarter = files.filter(F.col("kind").isin(*EXPORT_KINDS)).groupBy(
        "quarter_label"
    )
    missing_kinds = exports_by_quarter.agg(
        F.array_except(F.lit(list(EXPORT_KINDS)), F.collect_set("kind")).alias("kinds")
    )
    return missing_kinds.select("quarter_label", F.explode("kinds").alias("kind"))


def build_committee_sections(
    faculty_usage: DataFrame, job_totals: DataFrame
) -> DataFrame:
    """Build the report sections: hours by faculty, usage rows by faculty, and totals.

    The total is truncated to whole hours after summing minutes, so it may exceed the sum of faculty hours.
    """
    faculty_sections = faculty_usage.selectExpr(
        "quarter_label",
        "stack(2, 'hours', faculty, hours, 'projects', faculty, usage_rows) AS (section, label, value)",
    )
    totals = (
        faculty_usage.groupBy("quarter_label")
        .agg(integer_divide(F.sum("minutes"), 60).alias("core_hours"))
        .join(
            job_totals.selectExpr("quarter_label", "home_jobs AS jobs"),
            "quarter_label",
            "left",
        )
        .unpivot("quarter_label", ["core_hours", "jobs"], "label", "value")
    )
    return union_all([faculty_sections, totals.withColumn("section", F.lit("totals"))])


def hpc_read_roster(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Parse the newer cluster's raw rosters into one clean row per quarter and username."""
    return Store(spark, store).save(
        "hpc_roster", parse_roster(read_table(spark, source, "saved_files"))
    )


def hpc_read_usage(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Parse the newer cluster's usage exports into typed rows, saving rejected lines separately."""
    lines = parse_usage(read_table(spark, source, "saved_files"))
    return save_parsed(Store(spark, store), "hpc_usage", lines)


def hpc_read_job_counts(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Parse the newer cluster's job-count exports into typed rows, saving rejected lines separately."""
    lines = parse_job_counts(read_table(spark, source, "saved_files"))
    return save_parsed(Store(spark, store), "hpc_job_count", lines)


def hpc_unlisted_logins(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the newer cluster's logins missing from their quarter's rosters, with any email from the older cluster.

    ``external_minutes`` is the portion of ``minutes`` that matches neither a course account nor the override
    list. It is reported as External until the login is added to a roster or to the override list.
    """
    files, accounts, directory = read_with_directory(
        spark, source, settings, "saved_files", "user_accounts"
    )
    accounts_by_login = accounts.filter("service = 'hpc' AND email <> ''").groupBy(
        F.col("username").alias("login")
    )
    users = with_roster_faculty(parse_roster(files), directory)
    external_minutes = total(
        F.when(F.col("decided_by") == "unlisted", F.col("minutes"))
    ).alias("external_minutes")
    return (
        attribute_usage(compute_login_usage(files), users, directory)
        .groupBy(*_LOGIN_KEYS)
        .agg(F.sum("minutes").alias("minutes"), external_minutes)
        .join(users.withColumnRenamed("username", "login"), _LOGIN_KEYS, "left_anti")
        .groupBy("login")
        .agg(
            F.count("*").alias("quarters"),
            *(F.sum(name).alias(name) for name in ("minutes", "external_minutes")),
        )
        .join(
            accounts_by_login.agg(F.max_by("email", "id").alias("email")),
            "login",
            "left",
        )
    )


def hpc_roster_unattributed(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the newer cluster's Unknown and External minutes by roster email address."""
    files, directory = read_with_directory(spark, source, settings, "saved_files")
    users = with_roster_faculty(parse_roster(files), directory).filter(
        F.col("faculty").isin(UNKNOWN, EXTERNAL)
    )
    return (
        get_valid_rows(parse_usage(files))
        .filter(~F.col("account").startswith(settings.course_account_prefix))
        .groupBy(*_LOGIN_KEYS)
        .agg(F.sum("minutes").alias("minutes"))
        .join(users.withColumnRenamed("username", "login"), _LOGIN_KEYS)
        .groupBy("faculty", "email")
        .agg(
            F.count_distinct("quarter_label").alias("quarters"),
            F.sum("minutes").alias("minutes"),
        )
    )


def hpc_reconcile_totals(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Reconcile each account's total in a usage export with the per-user lines used by the committee report."""
    lines = parse_usage_with_totals(read_table(spark, source, "saved_files"))
    output_store = Store(spark, store)
    is_total = F.col("login") == ""
    reported_minutes = F.sum(F.when(is_total, F.col("minutes")))
    user_minutes = total(F.when(~is_total, F.col("minutes")))
    reconciliation = lines.groupBy("file_id", "account", "quarter_label").agg(
        reported_minutes.alias("reported_minutes"),
        user_minutes.alias("user_minutes"),
        (reported_minutes - user_minutes).alias("difference"),
        F.count("reason").alias("unreadable_lines"),
    )
    account_totals = output_store.save("hpc_reconcile_totals", reconciliation)
    sum_exprs = (
        total(name).alias(name)
        for name in ("reported_minutes", "user_minutes", "unreadable_lines")
    )
    output_store.save(
        "hpc_quarterly_reported_minutes",
        account_totals.groupBy("quarter_label").agg(*sum_exprs),
    )
    return account_totals


def hpc_attribute_usage(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attribute the newer cluster's usage rows to faculties and export each quarter's attributed users."""
    files, directory = read_with_directory(spark, source, settings, "saved_files")
    output_store = Store(spark, store)
    users = with_roster_faculty(parse_roster(files), directory)
    usage = output_store.save(
        "hpc_attributed_usage",
        attribute_usage(get_valid_rows(parse_usage(files)), users, directory),
    )
    active_logins = (
        usage.filter("decided_by <> 'course'")
        .selectExpr("quarter_label", "login AS username")
        .distinct()
    )
    attributed_users = users.join(
        active_logins, active_logins.columns, "left_semi"
    ).select("quarter_label", *ROSTER_FIELDS, "faculty")
    output_store.exports.csv(
        "hpc_attributed_users", attributed_users, ["username"], by=["quarter_label"]
    )
    return usage


def hpc_user_usage(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich the newer cluster's usage with name, email and directory faculty, saving unknown logins separately."""
    files, directory = read_with_directory(spark, source, settings, "saved_files")
    usage = get_valid_rows(parse_usage(files))
    output_store = Store(spark, store)
    users = directory.resolve(parse_roster(files), "email").selectExpr(
        "quarter_label", "username AS login", "full_name", "email", "person.faculty"
    )
    enriched_usage = output_store.save(
        "hpc_usage_with_users", skew_join(usage, materialise(users), _LOGIN_KEYS)
    )
    listing = enriched_usage.filter("faculty IS NOT NULL").select(
        "file_id", "line_no", *_LOGIN_KEYS, "full_name", "email", "faculty", "minutes"
    )
    run_concurrently(
        spark,
        lambda: output_store.exports.csv(
            "hpc_user_usage", listing, ["file_id", "line_no"]
        ),
        lambda: output_store.save(
            "hpc_unknown_logins",
            enriched_usage.filter("faculty IS NULL").select(*usage.columns),
        ),
    )
    return listing


def hpc_faculty_hours(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each faculty's quarterly minutes, usage rows, whole hours and usage share on the newer cluster."""
    files, directory = read_with_directory(spark, source, settings, "saved_files")
    return with_percent(
        compute_faculty_usage(compute_account_usage(files, directory)),
        ["quarter_label"],
        "minutes",
    )


def hpc_job_total(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the newer cluster's quarterly job totals, overall and for accounts with a home user.

    Rejected lines are saved separately.
    """
    files, directory = read_with_directory(spark, source, settings, "saved_files")
    files = filter_cluster_exports(files)
    job_counts, account_usage = run_concurrently(
        spark,
        lambda: materialise(parse_job_counts(files)),
        lambda: compute_account_usage(files, directory),
    )
    totals, _ = Store(spark, store).save_all(
        hpc_job_total=compute_job_totals(files, job_counts, account_usage),
        hpc_job_count_rejects=get_rejected_rows(job_counts),
    )
    return totals


def hpc_committee_report(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the newer cluster's committee report of hours, project counts and job totals from the raw exports."""
    files, directory = read_with_directory(spark, source, settings, "saved_files")
    files = filter_cluster_exports(files)
    output_store = Store(spark, store)
    account_usage, _ = output_store.save_all(
        hpc_account_usage=compute_account_usage(files, directory),
        hpc_missing_exports=find_missing_exports(files),
    )
    sections = build_committee_sections(
        compute_faculty_usage(account_usage),
        compute_job_totals(files, parse_job_counts(files), account_usage),
    )
    report = output_store.save("hpc_committee_report", sections)
    output_store.exports.tsv(
        "hpc_committee_report", report, ["quarter_label", "label"], by=["section"]
    )
    return report
