"""Tests for the command-line interface."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest

from campusmeter.cli import main
from campusmeter.jobs import JOBS
from tests.support import read_exported_rows, collect_sorted_rows


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(JOBS)


def test_run_uses_custom_products_from_settings_file(awkward, store, tmp_path):
    settings_path = tmp_path / "site.toml"
    settings_path.write_text(
        'start = 2018-01-01\nproducts = [{code = 7, family = "scratch", name = "scratch"}]'
    )
    path_args = ["--source", awkward, "--store", store.root]
    main(
        [
            "run",
            "storage_allocated",
            *path_args,
            "--settings",
            str(settings_path),
            "--today",
            "2018-01-03",
        ]
    )
    allocated_df = store.read("storage_allocated")
    assert allocated_df.columns == ["report_date", "scratch"]
    assert collect_sorted_rows(allocated_df, "report_date") == [
        (date(2018, 1, 1),),
        (date(2018, 1, 2),),
    ]


def test_run_saves_result_of_read_only_job(awkward, store):
    job_args = ["--with", 'people=["GUS@far.example"]', "--with", "name_contains=[]"]
    main(
        [
            "run",
            "cloud_find_allocations",
            "--source",
            awkward,
            "--store",
            store.root,
            *job_args,
        ]
    )
    rows = collect_sorted_rows(
        store.read("cloud_find_allocations"), "chief_investigator", "contact_email"
    )
    assert rows and all("gus@far.example" in row for row in rows)


def test_validation_error_exits_with_message_instead_of_traceback(awkward, store):
    with pytest.raises(SystemExit, match="needs a start date"):
        main(["harvest", "cloud", "--source", awkward, "--store", store.root])


def test_export_filters_stored_table_by_date(runs, capsys):
    main(
        [
            "export",
            runs("cloud_quarterly_activity").store.root,
            "cloud_quarterly_activity",
            "--on",
            "2017-03-31",
        ]
    )
    assert [row[0] for row in read_exported_rows(capsys.readouterr().out.strip())] == [
        "quarter_end",
        "2017-03-31",
    ]


def test_superseded_lists_folders_without_deleting_them(spark, store, capsys):
    superseded_df = store.save("numbers", spark.range(1))
    store.save("numbers", spark.range(2))
    main(["superseded", store.root])
    (folder,) = capsys.readouterr().out.splitlines()
    assert all(folder in path for path in superseded_df.inputFiles())
    assert collect_sorted_rows(superseded_df) == [(0,)]
