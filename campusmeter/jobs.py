"""Registry of jobs by name, used by the CLI and schedulers. Each job takes ``(spark, source)``."""

from campusmeter.plans.attribution import (
    corrections,
    organisations,
    people,
    projects,
    suggestions,
)
from campusmeter.plans.cloud import (
    allocations,
    communities,
    comparisons,
    daily,
    forecast,
    hours,
    load,
    patterns,
    quarterly,
    yearly,
)
from campusmeter.plans.hpc import newer_cluster, older_cluster
from campusmeter.plans.monitoring import availability, free_capacity
from campusmeter.plans.operations import (
    downloads,
    export_folder,
    faculty_statement,
    harvest,
    landing,
    people_served,
    replica,
    restatement,
)
from campusmeter.plans.quality import checks, links, profile
from campusmeter.plans.storage import (
    capacity,
    gaps,
    gauges,
    growth,
    ledger,
    month_ends,
    statements,
)
from campusmeter.streaming import cloud, hpc, metrics, storage

_JOB_FUNCTIONS = (
    people.resolve_people,
    people.classify_departments,
    projects.classify_research_codes,
    projects.attribute_projects,
    projects.faculty_assignment_drift,
    corrections.apply_faculty_corrections,
    suggestions.department_alias_suggestions,
    suggestions.learn_project_faculty,
    organisations.organisation_suggestions,
    allocations.allocation_sync,
    allocations.allocation_daily_changes,
    allocations.cloud_allocation_history,
    allocations.cloud_project_contacts,
    allocations.cloud_find_allocations,
    allocations.cloud_reclaimable_allocations,
    allocations.cloud_allocation_links,
    communities.project_collaboration_groups,
    communities.faculty_propagation,
    comparisons.alive_daily_rules,
    comparisons.alive_period_rules,
    comparisons.cloud_machines_on_day,
    comparisons.reconcile_home_counts,
    daily.cloud_used,
    daily.cloud_allocated,
    daily.cloud_active_users,
    daily.cloud_top_projects,
    daily.cloud_private_cell,
    daily.cloud_capacity,
    forecast.cloud_demand_forecast,
    hours.cloud_project_hours,
    hours.cloud_hours_subtotals,
    hours.cloud_cohort_usage,
    hours.cloud_project_timeline,
    hours.cloud_lifetime_listing,
    load.cloud_burst_headroom,
    load.cloud_peak_vcpus,
    load.cloud_quota_breaches,
    patterns.approx_rolling_active_users,
    patterns.approx_lifetime_quantiles,
    patterns.project_usage_clusters,
    quarterly.cloud_quarterly_activity,
    quarterly.cloud_quarterly_users,
    quarterly.cloud_quarterly_hours,
    quarterly.cloud_committee_report,
    yearly.cloud_yearly_vcpus,
    yearly.cloud_yearly_hours,
    yearly.cloud_yearly_hours_by_cell,
    newer_cluster.hpc_read_roster,
    newer_cluster.hpc_read_usage,
    newer_cluster.hpc_read_job_counts,
    newer_cluster.hpc_unlisted_logins,
    newer_cluster.hpc_roster_unattributed,
    newer_cluster.hpc_reconcile_totals,
    newer_cluster.hpc_attribute_usage,
    newer_cluster.hpc_user_usage,
    newer_cluster.hpc_faculty_hours,
    newer_cluster.hpc_job_total,
    newer_cluster.hpc_committee_report,
    older_cluster.hpc_yearly_users,
    older_cluster.hpc_quarterly_users,
    older_cluster.hpc_quarterly_faculty,
    older_cluster.hpc_unattributed,
    availability.extract_availability,
    availability.outage_hours,
    availability.service_monthly_availability,
    availability.uptime_summary,
    free_capacity.read_metric_json,
    free_capacity.read_metric_csv,
    free_capacity.capacity_series_json,
    free_capacity.capacity_series_csv,
    downloads.report_export_csv,
    downloads.report_chart_series,
    downloads.publish_charts,
    faculty_statement.faculty_service_statement,
    people_served.people_across_services,
    harvest.harvest_cloud,
    harvest.harvest_storage,
    landing.scan_sources,
    export_folder.harvest_exports,
    replica.reconcile_copies,
    replica.replica_sync,
    restatement.restate_cloud_history,
    checks.check_freshness,
    checks.check_domain,
    checks.check_categories,
    checks.check_repeats,
    checks.check_lifecycle,
    links.check_references,
    links.check_collection_faculties,
    links.check_orphans,
    profile.profile_tables,
    profile.profile_categories,
    capacity.storage_capacity,
    capacity.storage_unallocated,
    gauges.storage_used,
    gauges.storage_unused,
    gauges.storage_used_by_faculty,
    gauges.storage_unused_by_faculty,
    gauges.storage_used_snapshot,
    gauges.storage_collection_state,
    month_ends.storage_month_end_state,
    gaps.storage_reading_gaps,
    growth.storage_growth_forecast,
    ledger.storage_allocated,
    ledger.storage_allocated_by_faculty,
    ledger.storage_home_totals,
    ledger.storage_ledger_history,
    statements.storage_quarterly_share,
    statements.storage_yearly_statement,
    statements.storage_reconcile_ledger,
    cloud.stream_cloud_used,
    cloud.stream_launch_silences,
    hpc.stream_hpc_monthly_usage,
    metrics.stream_metric_merge,
    storage.stream_storage_latest,
)

JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
