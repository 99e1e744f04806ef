"""Command-line interface: ``harvest`` for the nightly run, ``run`` for a single job, ``list`` to list all jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from campusmeter.jobs import JOBS
from campusmeter.plans.operations.downloads import (
    CHARTED_TABLES,
    DURATIONS,
    resolve_date_range,
    export_charts,
    export_slices,
)
from campusmeter.plans.operations.harvest import COMMANDS, harvest
from campusmeter.session import build_session
from campusmeter.settings import DEFAULTS, MissingStartDateError, Product, Settings
from campusmeter.sinks.store import Store
from campusmeter.sinks.tables import UnknownTableError
from campusmeter.sources.schemas import SchemaMismatch
from campusmeter.streaming.feed import Feed


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("campusmeter").setLevel(logging.INFO)
    try:
        options.action(options)
    except (MissingStartDateError, SchemaMismatch, UnknownTableError) as error:
        raise SystemExit(f"campusmeter: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source",
        required=True,
        help="a folder of NAME.parquet tables, or a jdbc: address",
    )
    common_parser.add_argument(
        "--store", required=True, help="the folder that holds the results"
    )
    common_parser.add_argument(
        "--start", type=date.fromisoformat, help="the first day of daily reports"
    )
    common_parser.add_argument(
        "--today",
        type=date.fromisoformat,
        help="report up to the day before this; default: now",
    )
    common_parser.add_argument(
        "--rebuild-days", type=int, metavar="N", help="recompute the last N stored days"
    )
    common_parser.add_argument(
        "--settings",
        type=Path,
        metavar="FILE",
        help="a TOML file of the site's settings",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many rows of the result to print",
    )

    parser = argparse.ArgumentParser(
        prog="campusmeter", description="Usage accounting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the data folders that a store no longer needs"
    )
    superseded_parser.set_defaults(action=_list_superseded)
    superseded_parser.add_argument("store")

    export_parser = subparsers.add_parser(
        "export", help="export a slice of a stored daily or quarterly table as CSV"
    )
    export_parser.set_defaults(action=_export)
    export_parser.add_argument("store")
    export_parser.add_argument("table")
    export_parser.add_argument(
        "--duration", choices=DURATIONS, default="year", help="how far back from today"
    )
    export_parser.add_argument(
        "--on", type=date.fromisoformat, help="a single day instead"
    )

    charts_parser = subparsers.add_parser(
        "charts", help="publish the chart series of stored summary tables as JSON"
    )
    charts_parser.set_defaults(action=_publish_charts)
    charts_parser.add_argument("store")
    charts_parser.add_argument(
        "tables",
        nargs="*",
        default=CHARTED_TABLES,
        help="default: all that have a chart",
    )
    charts_parser.add_argument(
        "--duration", choices=DURATIONS, default="all", help="how far back from today"
    )
    charts_parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="the last day shown",
    )

    harvest_parser = subparsers.add_parser(
        "harvest", parents=[common_parser], help="bring the stored tables up to date"
    )
    harvest_parser.set_defaults(action=_harvest)
    harvest_parser.add_argument("command", choices=COMMANDS)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.set_defaults(action=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--with",
        dest="parameters",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter, in TOML",
    )
    return parser


def _load_settings(options: argparse.Namespace) -> Settings:
    """Load the defaults for the current time, then apply overrides from the settings file and CLI options, in order."""
    overrides = {"now": datetime.now().replace(microsecond=0), "start": None}
    if options.settings:
        file_config = tomllib.loads(options.settings.read_text(encoding="utf-8"))
        overrides |= {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in file_config.items()
        }
    if "products" in overrides:
        overrides["products"] = tuple(
            Product(**product) for product in overrides["products"]
        )
    overrides |= {
        name: getattr(options, name)
        for name in ("start", "rebuild_days")
        if getattr(options, name) is not None
    }
    settings = replace(DEFAULTS, **overrides)
    return settings.on(options.today) if options.today else settings


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _list_superseded(options: argparse.Namespace) -> None:
    for folder in Store(build_session(), options.store).superseded_folders():
        print(folder)


def _export(options: argparse.Namespace) -> None:
    store = Store(build_session(), options.store)
    name = "on" if options.on else options.duration
    export_slices(
        store,
        options.table,
        {
            name: resolve_date_range(
                DEFAULTS.on(date.today()), options.duration, options.on
            )
        },
    )
    print(store.exports.latest(f"{options.table}_{name}"))


def _publish_charts(options: argparse.Namespace) -> None:
    store = Store(build_session(), options.store)
    export_charts(
        store,
        options.tables,
        *resolve_date_range(DEFAULTS.on(options.today), options.duration),
    )
    print(store.charts.address)


def _harvest(options: argparse.Namespace) -> None:
    settings = _load_settings(options)
    store = Store(build_session(), options.store)
    summary_df = harvest(
        options.command, options.source, store, settings.start, settings.today, settings
    )
    summary_df.show(options.show, truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    """Run a single job. If it has no ``store`` parameter, save its result under the job's name."""
    job = JOBS[options.job]
    settings = _load_settings(options)
    job_params = inspect.signature(job).parameters
    job_kwargs = tomllib.loads("\n".join(options.parameters))
    if "feed" in job_kwargs:
        job_kwargs["feed"] = Feed(**job_kwargs["feed"])
    common_kwargs = {
        name: value
        for name, value in (("store", options.store), ("settings", settings))
        if name in job_params
    }
    result_df = job(build_session(), options.source, **common_kwargs, **job_kwargs)
    if "store" not in job_params:
        result_df = Store(result_df.sparkSession, options.store).save(
            options.job, result_df
        )
    result_df.show(options.show, truncate=60)
