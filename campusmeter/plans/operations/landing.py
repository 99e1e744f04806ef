"""Extract the large source tables so that reports read a landed copy instead of a production database."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE, total
from campusmeter.operators.shaping import union_all
from campusmeter.session import run_concurrently
from campusmeter.sinks.store import Store
from campusmeter.sinks.tables import StagedWrite
from campusmeter.sources.schemas import (
    CONTROL_COLUMNS,
    EVENT_TIME_COLUMNS,
    REPLICA_TABLE,
    SCHEMAS,
)
from campusmeter.sources.tables import get_landing_table_name, read_tables


class IncompleteCopyError(RuntimeError):
    """Raised when a newly written copy does not match its source."""


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and control column sum per large table and month. Undated rows have a null month."""

    def aggregate_by_month(name: str, df: DataFrame) -> DataFrame:
        month = F.trunc(F.col(EVENT_TIME_COLUMNS[name]).cast("date"), "month")
        monthly_totals = df.groupBy(month.alias("month")).agg(
            F.count("*").alias("row_count"),
            total(CONTROL_COLUMNS[name]).cast(AMOUNT_TYPE).alias("total"),
        )
        return monthly_totals.select(F.lit(name).alias("table_name"), "*")

    return union_all(aggregate_by_month(name, tables[name]) for name in CONTROL_COLUMNS)


def compare_totals(source_totals: DataFrame, copy_totals: DataFrame) -> DataFrame:
    """Subtract the copy's row count and total from the source's, for each table and month on either side."""
    signed_totals = [
        source_totals,
        copy_totals.withColumns(
            {name: -F.col(name) for name in ("row_count", "total")}
        ),
    ]
    return (
        union_all(signed_totals)
        .groupBy("table_name", "month")
        .agg(
            F.sum("row_count").alias("rows_missing"),
            F.sum("total").cast(AMOUNT_TYPE).alias("total_missing"),
        )
    )


def scan_sources(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    everything: bool = False,
) -> DataFrame:
    """Copy the large tables unchanged into the store and reconcile their monthly control totals with the source.

    With ``everything`` the other tables are copied too, so any job can use ``landed:STORE`` as its source.
    Returns the copy's control totals. Raises ``IncompleteCopyError`` on a mismatch, e.g. if the source changes
    during the extract. Nothing is published until the totals match, so the previous copy stays in use on failure.
    """
    names = (
        [name for name in SCHEMAS if name != REPLICA_TABLE]
        if everything
        else CONTROL_COLUMNS
    )
    source_dfs = dict(zip(names, read_tables(spark, source, *names, allow_extra=False)))
    landing_store = Store(spark, store)

    def stage_tables(**tables: DataFrame) -> list[StagedWrite]:
        return run_concurrently(
            spark,
            *(
                partial(landing_store.table(name).draft, df)
                for name, df in tables.items()
            ),
        )

    staged_copies = stage_tables(
        **{get_landing_table_name(name): df for name, df in source_dfs.items()}
    )
    source_totals, landed_totals = stage_tables(
        source_control_totals=compute_control_totals(source_dfs),
        landed_control_totals=compute_control_totals(
            {name: copy.rows for name, copy in zip(names, staged_copies)}
        ),
    )
    mismatch = (
        compare_totals(source_totals.rows, landed_totals.rows)
        .filter("rows_missing <> 0 OR total_missing <> 0")
        .first()
    )
    if mismatch:
        raise IncompleteCopyError(
            f"the copy differs from the source, for instance in {mismatch.asDict()}"
        )
    for staged_write in (*staged_copies, source_totals, landed_totals):
        staged_write.publish()
    return landed_totals.rows
