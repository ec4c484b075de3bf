from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from growthwatch.catalog import discover_jobs
from growthwatch.cli import build_parser, job_arguments, main
from growthwatch.metrics import HEADCOUNT
from growthwatch.operators.evaluation import BaselineRule
from growthwatch.plans.monitor import SnapshotSavePolicy
from growthwatch.settings import Period, Run
from growthwatch.streaming.live import Pace
from tests.builders import make_company, make_document, make_snapshot
from tests.comparison import collect_sorted_rows


def parse_job_arguments(command):
    return job_arguments(build_parser().parse_args(command.split()))


def test_every_job_has_help_and_is_in_the_readme(capsys):
    parser = build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out
        assert name in parser.format_help() and f"`{name}`" in readme


def test_parses_options_into_job_arguments():
    assert parse_job_arguments(
        "monitor_metric --source a --source b --metric headcount --rules first --save known "
        "--run-time 2026-04-10T08:00 --period 2026-01..2026-02 --threshold 0.5 --leave-type 9 --run-id april"
    ) == {
        "source": ["a", "b"],
        "metric": HEADCOUNT,
        "rules": [BaselineRule.FIRST],
        "save": SnapshotSavePolicy.KNOWN,
        "run": Run(
            datetime(2026, 4, 10, 8),
            Period.parse("2026-01..2026-02"),
            "0.5",
            9,
            "april",
        ),
        "workspace": None,
    }
    assert parse_job_arguments("stream_daily_sales --source a --poll-seconds 30")[
        "pace"
    ] == Pace(poll_seconds=30)


def test_run_time_is_required(capsys):
    with pytest.raises(SystemExit):
        parse_job_arguments("monthly_close --source a")
    assert "--run-time" in capsys.readouterr().err


def test_runs_job_from_command_line(spark, make_books, workspace, tmp_path, capsys):
    source = make_books(
        companies=[make_company(1, "T1")],
        sales_docs=[make_document(1, 110, "2026-03-05")],
        sales_snapshots=[make_snapshot("T1", 100)],
    )
    command = f"sales_alerts --source {source} --workspace {workspace} --run-time 2026-04-10 --threshold"
    main(f"{command} 0.1".split())
    assert "Shop 1" in capsys.readouterr().out
    main(f"{command} 0.1 --output {tmp_path}/result".split())
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "company_id", "growth"
    ) == [(1, 0.1)]
    with pytest.raises(SystemExit, match="new run id"):
        main(f"{command} 0.3".split())
