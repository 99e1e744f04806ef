"""Small synthetic corpora for the tests."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe, get_sample_source

DOCUMENTS_SCHEMA = "doc_id long, text string"
SAMPLE = "sf0.001"

# Names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = (
    "id",
    "mark",
    "data",
    "part",
    "node",
    "count",
    "word",
    "address",
    "pool",
    "_carried0",
    "_salt",
    "a.b `c`",
)


def lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate seeded random words that rarely repeat, some with non-ASCII characters."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé語", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def build_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with null IDs and texts, empty, blank and very long texts, a duplicate ID and a duplicate row."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n"),
        (None, None),
        (None, generate_text("no id", 90)),
        (None, generate_text("no id either", 90)),
        (904, generate_text("long", 160_000)),
        (905, generate_text("one id", 90)),
        (905, generate_text("two texts", 90)),
        (906, generate_text("twice", 90)),
        (906, generate_text("twice", 90)),
        (907, "nul\0byte \u00a0 \U0001f600 İSTANBUL"),
    ]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that test for name collisions."""
    return with_conflicting_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows).repartition(3), *extra_columns
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching how ``collect_sorted_rows`` orders exact-valued columns."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_sample_tables(sample_name: str = SAMPLE) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{get_sample_source(sample_name)}/{table}.parquet'"
        )
    return connection


def load_sample_documents(sample_name: str = SAMPLE) -> list[tuple[int, str]]:
    return (
        connect_sample_tables(sample_name)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    )
