"""Source table schemas. All timestamps are wall-clock times without a time zone."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

QUOTA_COLUMNS = (
    "quota_instances",
    "quota_vcpus",
    "quota_memory",
    "quota_volume_total",
    "quota_snapshot",
    "quota_volume_count",
)

SCHEMAS = {
    # One row per virtual machine ever launched.
    "instances": """
        id string, project_id string, created_by bigint, cell_name string, availability_zone string,
        created timestamp_ntz, deleted timestamp_ntz, active boolean, vcpus int""",
    # One row per cloud project. `extra` is JSON; `assigned_faculty` is entered manually.
    "projects": """
        id string, display_name string, description string, organisation string, personal boolean, enabled boolean,
        quota_instances bigint, quota_vcpus bigint, quota_memory bigint, quota_volume_total bigint,
        quota_snapshot bigint, quota_volume_count bigint, extra string, assigned_faculty string""",
    # One row per version of a cloud allocation request.
    "allocation_requests": """
        id bigint, parent_request_id bigint, project_id string, project_name string,
        chief_investigator string, contact_email string,
        field_of_research_1 string, field_of_research_2 string, field_of_research_3 string,
        for_percentage_1 int, for_percentage_2 int, for_percentage_3 int,
        cores int, submit_date date, end_date date, modified_time timestamp_ntz""",
    # One row per account on the cloud or the older cluster.
    "user_accounts": """
        id bigint, service string, email string, default_project string,
        username string, first_name string, last_name string, department string""",
    # A snapshot of the staff and student directory; an email address may have several entries.
    "directory_entries": """
        entry_id bigint, mail string, department_numbers array<string>, display_names array<string>""",
    # One row per stored data collection, with its custodians in order of appointment.
    "storage_collections": """
        id bigint, name string,
        custodians array<struct<role_code: int, first_name: string, last_name: string,
                                email_address: string, business_email_address: string>>""",
    # One row per storage request.
    "storage_requests": """
        id bigint, collection_id bigint, institution_code int, faculty_code int""",
    # One row per storage allocation; a deallocation has a negative size.
    "storage_ledger": """
        id bigint, application_id bigint, collection_id bigint, product_code int, size_gb decimal(15,2),
        creation_date timestamp_ntz, last_modified timestamp_ntz""",
    # Irregularly sampled gauge readings per collection and product, with ties and duplicates.
    "storage_readings": """
        collection_id bigint, product_code int, extraction_date timestamp_ntz,
        allocated_capacity decimal(15,2), used_capacity decimal(15,2)""",
    # Accounting records from the older cluster: CPU in seconds, memory in KB.
    "hpc_jobs": """
        job_id bigint, user_id bigint, project_id string, job_date date, cpu_usage bigint, mem bigint, vmem bigint""",
    # One row per saved file: an export from the newer cluster or a monitoring system response.
    "saved_files": """
        file_id bigint, kind string, quarter_label string, saved_at timestamp_ntz, body string""",
    # Classification rules, expected names and the storage catalogue.
    "site_lookups": """
        lookup_id bigint, kind string, code string, label string, capacity decimal(15,2)""",
}

# A reporting replica of `instances`, which may be stale. Only the jobs that reconcile the two need it.
REPLICA_TABLE = "instances_replica"
SCHEMAS[REPLICA_TABLE] = SCHEMAS["instances"]

# The event-time column of each table that grows daily.
EVENT_TIME_COLUMNS = {
    "instances": "created",
    "storage_ledger": "creation_date",
    "storage_readings": "extraction_date",
    "hpc_jobs": "job_date",
}

# For the same tables, the column summed as a control total to reconcile values as well as row counts.
CONTROL_COLUMNS = {
    "instances": "vcpus",
    "storage_ledger": "size_gb",
    "storage_readings": "used_capacity",
    "hpc_jobs": "cpu_usage",
}


class SchemaMismatch(ValueError):
    """Raised when a source table does not match its declared schema."""


@cache
def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def check_schema(
    table: str, actual_schema: StructType, *, allow_extra: bool = True
) -> None:
    """Validate ``actual_schema`` against the declared schema, raising ``SchemaMismatch`` with all differences."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in declared_schema(table):
        expected = field.dataType.simpleString()
        actual = actual_types.pop(field.name, "missing")
        if actual != expected:
            errors.append(f"{field.name} should be {expected} but is {actual}")
    if not allow_extra:
        errors += [f"{name} is not declared" for name in actual_types]
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
