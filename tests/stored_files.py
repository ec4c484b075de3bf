"""Helpers for inspecting a job's output files without Spark."""

from __future__ import annotations

import csv
from pathlib import Path


def list_part_files(folder: Path | str) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def read_part_files_text(folder: Path | str) -> str:
    return "".join(part.read_bytes().decode() for part in list_part_files(folder))


def read_exported_rows(workspace: str, export_name: str) -> list[dict[str, str]]:
    """Read an export's rows with the standard CSV reader, in part file order."""
    rows = []
    for part in list_part_files(Path(workspace, "exports", export_name)):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def fingerprint(folder: Path | str) -> dict[Path, int]:
    """Map every file under the folder, recursively, to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
