"""Incrementally ingest export files from disk into the store for reporting, loading each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.operators.joins import skew_join
from campusmeter.operators.ranking import get_top_k
from campusmeter.plans.hpc.newer_cluster import hpc_committee_report
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.export_files import list_exports, with_file_contents
from campusmeter.sources.schemas import declared_schema
from campusmeter.sources.tables import with_stored_files

SKIPPED = "skipped_export_files"
# Source file metadata stored alongside each body.
_FILE_METADATA_COLUMNS = ("path", "size", "modified_ns", "repaired")


def load_exports(store: Store, folder: str) -> DataFrame:
    """Append files with new ids to the store's ``saved_files``, tagged with the current ``run`` number.

    The folder listing is loaded into a table, and only the bodies of new files are read. Files are deduplicated
    by id, keeping the first by path. Every file that is not stored exactly as it appears in the
    folder is recorded in ``skipped_export_files`` with a reason. Returns the full ``saved_files`` table.
    """
    table = store.table("saved_files")
    listing = list_exports(store.spark, folder)
    new_files = listing.filter("reason IS NULL")
    if table.version:
        new_files = new_files.join(table.read(), "file_id", "left_anti")
    files = with_file_contents(
        get_top_k(new_files, ["file_id"], [F.asc("path")], 1), folder
    ).filter("body IS NOT NULL")
    inserts = files.select(
        *declared_schema("saved_files").names,
        F.struct(*_FILE_METADATA_COLUMNS).alias("origin"),
    )
    table.append(inserts.withColumn("run", F.lit(table.version + 1)))
    store.save(SKIPPED, _find_skipped_files(listing, table.read()))
    return table.read()


def _find_skipped_files(listing: DataFrame, stored_files: DataFrame) -> DataFrame:
    reason_sql = """CASE WHEN run IS NULL THEN 'the file could not be read'
                       WHEN origin.path <> path THEN 'another file has the same id'
                       WHEN origin.size <> size OR origin.modified_ns <> modified_ns
                           THEN 'the file has changed since it was loaded'
                       WHEN origin.repaired THEN 'bytes that are not UTF-8 were stored as U+FFFD' END AS reason"""
    joined = skew_join(
        listing.filter("reason IS NULL"),
        stored_files.select("file_id", "origin", "run"),
        "file_id",
    )
    return (
        joined.selectExpr("path", reason_sql)
        .union(listing.select("path", "reason"))
        .filter("reason IS NOT NULL")
    )


def harvest_exports(
    spark: SparkSession,
    source: str,
    *,
    folder: str,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest new files from an export folder and write the cluster's committee report from all stored files.

    ``source`` supplies the directory and the rules. Returns each stored file's size and SHA-256.
    """
    result_store = Store(spark, store)
    files = load_exports(result_store, folder)
    hpc_committee_report(
        spark,
        with_stored_files(source, result_store),
        store=result_store.root,
        settings=settings,
    )
    digest_exprs = [
        "bigint(octet_length(body)) AS byte_count",
        "sha2(body, 256) AS body_sha256",
    ]
    return files.selectExpr(
        "file_id", "kind", "quarter_label", "saved_at", *digest_exprs, "run"
    )
