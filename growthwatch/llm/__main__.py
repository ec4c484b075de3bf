"""Write one of the training-data reports for a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from growthwatch.errors import JobRefused
from growthwatch.llm import queries
from growthwatch.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="growthwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=report.__doc__, description=report.__doc__
            )
            subparser.set_defaults(report=report)
            _, *parameters = inspect.signature(report).parameters.values()
            for parameter in parameters:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option, required=parameter.default is parameter.empty
                )
            subparser.add_argument(
                "--output",
                required=True,
                help="a new folder for the report, as Parquet",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    report = options.pop("report")
    output_path = options.pop("output")
    try:
        report(
            build_session(f"growthwatch {report.__name__}"), **options
        ).write.parquet(output_path)
    except JobRefused as exc:
        raise SystemExit(f"growthwatch: {exc}") from None


if __name__ == "__main__":
    main()
