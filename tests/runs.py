"""Run jobs concurrently and cache the results across tests, so each job runs only once per source."""

from __future__ import annotations

import inspect
from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from campusmeter.jobs import JOBS
from campusmeter.sinks.store import Store
from tests.support import read_exported_rows


class JobRun(NamedTuple):
    source: str
    store: Store
    result: pa.Table

    @property
    def rows(self) -> list[dict]:
        return self.result.to_pylist()

    def stored(self, table: str) -> list[dict]:
        return self.store.read(table).toArrow().to_pylist()

    def exported(
        self, name: str, section: str = "", separator: str = ","
    ) -> list[dict]:
        header, *rows = read_exported_rows(
            self.store.exports.latest(name), section, separator
        )
        return [dict(zip(header, row)) for row in rows if row != header]


class JobRunner(ThreadPoolExecutor):
    def __init__(self, spark: SparkSession, sources: Mapping[str, str]):
        super().__init__(max_workers=6)
        self._spark = spark
        self._sources = sources
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, job: str, source: str) -> Future:
        if (job, source) not in self._started:
            self._started[job, source] = self.submit(
                self._run, job, self._sources[source]
            )
        return self._started[job, source]

    def __call__(self, job: str, source: str = "awkward") -> JobRun:
        return self.start(job, source).result()

    def _run(self, job: str, source: str) -> JobRun:
        store = Store(self._spark)
        options = (
            {"store": store.root}
            if "store" in inspect.signature(JOBS[job]).parameters
            else {}
        )
        return JobRun(
            source, store, JOBS[job](self._spark, source, **options).toArrow()
        )
