"""Pytest fixtures for the Spark session and job runs shared across tests."""

from __future__ import annotations

import pytest

from campusmeter.sinks.store import Store
from tests.awkward import build_edge_case_tables
from tests.runs import JobRunner
from tests.support import create_local_session, get_sample_source, write_source


def pytest_collection_modifyitems(items):
    """Schedule tests that wait on shared job runs last, so other tests execute while the jobs are running."""
    items.sort(key=_uses_runs)


def _uses_runs(test) -> bool:
    return "runs" in test.fixturenames


@pytest.fixture(scope="session", autouse=True)
def start_runs_early(request):
    """Start the job runs specified by the selected tests' ``job`` and ``source`` parameters."""
    for test in filter(_uses_runs, request.session.items):
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if {"job", "source"} <= parameters.keys():
            request.getfixturevalue("runs").start(
                parameters["job"], parameters["source"]
            )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Create a source directory of edge cases: boundary timestamps, ties, nulls and malformed files."""
    return write_source(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def runs(spark, awkward):
    runner = JobRunner(
        spark, {"awkward": awkward, "sample": get_sample_source("sf0.001")}
    )
    yield runner
    runner.shutdown(cancel_futures=True)
