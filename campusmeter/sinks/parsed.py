"""Persist parser output so that valid and rejected rows can be read without reparsing the source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.sinks.store import Store
from campusmeter.sources.saved_files import get_valid_rows, get_rejected_rows


def save_parsed(store: Store, name: str, parsed_df: DataFrame) -> DataFrame:
    """Save all rows as ``NAME_parsed`` and rejected rows as ``NAME_rejects``, and return the valid rows."""
    if "line" in parsed_df.columns:
        parsed_df = parsed_df.withColumn(
            "line", F.when(F.isnotnull("reason"), F.col("line"))
        )
    saved_df = store.save(f"{name}_parsed", parsed_df)
    store.save(f"{name}_rejects", get_rejected_rows(saved_df))
    return get_valid_rows(saved_df)
