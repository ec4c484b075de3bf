"""Run a growthwatch job. Each job's options are its Python parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from string import Template
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from growthwatch.catalog import Job, discover_jobs
from growthwatch.errors import JobRefused
from growthwatch.metrics import Metric, metric_named
from growthwatch.session import build_session
from growthwatch.settings import Period, Run, exact_threshold
from growthwatch.sources.database import Database
from growthwatch.streaming.live import Pace

OPTION_HELP = {
    "source": "a Parquet folder, catalog:<schema>, workspace:<folder> or a database's .json file; may be repeated",
    "workspace": "the folder that keeps state and results between runs; without it, results go to a new scratch folder",
    "database": "a .json file with the database's url, properties, tables and connections",
    "run_time": "wall-clock time of the run, such as 2026-03-10T00:00; give the same one to retry a run",
    "run_id": "names what the run stores; made from the run time if left out",
    "period": "2026-02, 2025-12..2026-02 or 2026-01-01..2026-01-30; a run takes the month before it if left out",
    "months": "the first and the last month, such as 2025-01..2026-02",
    "threshold": "the growth that alerts, as a ratio",
    "leave_type": "the leave code that ends an employment",
    "metric": "headcount, purchases or sales",
    "rules": "the snapshots to measure growth on: first, previous or both",
    "save": "whose totals to append to the history: none, alerted, known or all",
    "overwrite": "the registry columns that a known client takes from the company list",
    "metrics": "the metrics to work on",
    "delivery": "whole if the source holds every row, or increment if it holds only new ones",
    "buckets": "into how many buckets to divide the rows; by default as many as a shuffle has partitions",
    "tables": "the tables to work on",
    "ranges": "into how many ranges to cut each table; a read with fewer connections joins neighbours",
    "company_id": "the company to look at",
    "up_to": "the last month in which a snapshot is expected",
    "booked_from": "the first booking time of the increment",
    "booked_before": "the booking time at which the increment ends; without it, the increment stays open",
    "written_from": "the first time at which the faulty run may have written",
    "written_before": "a time by which the faulty run had stopped writing",
    "next_run_time": "the time for which the baselines are shown",
    "cutoff": "a company without staff and not marked active still counts if it has a document from this day on",
    "tolerance": "the share by which later months may fall short of a jump",
    "page_size": "the most alerts on a page",
    "places": "how many leaders to keep",
    "percentages": "the thresholds to try, in percent",
    "min_months": "leave out what covers fewer months than this",
    "months_after": "for how many months a jump has to last",
    "spreads": "how many spreads from the median make an outlier",
    "segments": "how many segments to form",
    "days_waited": "the numbers of days after a month's end to report on",
    "max_days_apart": "how far a document's date may lie from its booking",
    "batches": "into about how many batches to divide the waiting files",
    "max_files_per_batch": "the most files in any batch",
    "poll_seconds": "keep running and look for new files this often; without it, stop once caught up",
}


def database_settings(path: str) -> Database:
    """Read a database's settings. `${NAME}` in a property stands for that environment variable."""
    settings = json.loads(Path(path).read_text())
    templates = settings.pop("properties", {})
    try:
        properties = {
            key: Template(value).substitute(os.environ)
            for key, value in templates.items()
        }
    except KeyError as unset:
        raise argparse.ArgumentTypeError(
            f"{path} needs the environment variable {unset}"
        ) from None
    return Database(**settings, properties=properties)


def location(text: str) -> str | Database:
    return database_settings(text) if text.endswith(".json") else text


_PARSERS = {
    Period: Period.parse,
    Decimal: exact_threshold,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Database: database_settings,
    Metric: metric_named,
}
# A parameter of one of these types becomes one option for each of the type's fields.
_OPTION_GROUPS = (Run, Pace)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: Any
) -> None:
    if annotation in _OPTION_GROUPS:
        for member in inspect.signature(annotation).parameters.values():
            _add_option(parser, member, get_type_hints(annotation)[member.name])
        return
    settings: dict[str, Any] = {"help": OPTION_HELP.get(parameter.name, "")}
    if parameter.name == "source":
        annotation, settings["action"] = location, "append"
    elif get_origin(annotation) is Sequence:
        annotation, settings["nargs"] = get_args(annotation)[0], "*"
    elif get_origin(annotation) is UnionType:
        annotation = get_args(annotation)[0]
    if parameter.default is parameter.empty:
        settings["required"] = True
    else:
        settings["default"] = parameter.default
        if parameter.default is not None:
            values = parameter.default if "nargs" in settings else [parameter.default]
            settings["help"] += f" (default: {' '.join(map(str, values))})"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_PARSERS.get(annotation, annotation),
        **settings,
    )


def _job_parameters(job: Job) -> list[tuple[inspect.Parameter, Any]]:
    """The job's parameters after the session, with their types."""
    _, *parameters = inspect.signature(job).parameters.values()
    annotations = get_type_hints(job)
    return [(parameter, annotations[parameter.name]) for parameter in parameters]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="growthwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        for parameter, annotation in _job_parameters(job):
            _add_option(command, parameter, annotation)
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many result rows to show (default: 20)",
        )
    return parser


def job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    """The parsed options as the job's keyword arguments."""
    given = vars(options)
    return {
        parameter.name: (
            annotation(
                **{field.name: given[field.name] for field in fields(annotation)}
            )
            if annotation in _OPTION_GROUPS
            else given[parameter.name]
        )
        for parameter, annotation in _job_parameters(options.job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("growthwatch").setLevel(logging.INFO)
    try:
        arguments = job_arguments(options)
        result = options.job(
            build_session(f"growthwatch {options.job.__name__}"), **arguments
        )
    except JobRefused as problem:
        raise SystemExit(f"growthwatch: {problem}") from None
    if options.output:
        result.write.parquet(options.output)
    elif options.show:
        result.show(options.show, truncate=80)
