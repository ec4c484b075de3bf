"""Fault injection for crashing jobs at any step on a file system without atomic renames, such as an object store."""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from growthwatch.storage.folders import Folder


class SimulatedCrash(OSError):
    """Raised to simulate a process crash."""


@contextmanager
def dying_after(steps: int, matching: str = "") -> Iterator[None]:
    """Allow `steps` operations that match the regex, then fail the next match and all later operations, even cleanup.

    An operation is `create <file>`, `copy <file>` or `delete <file>`. A rename copies and deletes one file at a time.
    """
    write_bytes, remove_marker = Folder.write_bytes, Folder._remove_marker

    def maybe_crash(operation: str) -> None:
        nonlocal steps
        steps -= bool(re.search(matching, operation))
        if steps < 0:
            raise SimulatedCrash(operation)

    def move_non_atomically(source_folder: Folder, target_folder: Folder) -> None:
        if target_folder.exists():
            raise FileExistsError(target_folder.path)
        source, destination = (
            Path(folder.path.removeprefix("file:"))
            for folder in (source_folder, target_folder)
        )
        for path in [*sorted(source.rglob("*"), reverse=True), source]:
            target_path = destination / path.relative_to(source)
            maybe_crash(f"copy {target_path}")
            (target_path if path.is_dir() else target_path.parent).mkdir(
                parents=True, exist_ok=True
            )
            if path.is_file() and path.suffix != ".crc":
                shutil.copy2(path, target_path)
            maybe_crash(f"delete {path}")
            (Path.rmdir if path.is_dir() else Path.unlink)(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move_to", move_non_atomically)
        patch.setattr(
            Folder,
            "write_bytes",
            lambda file, data: maybe_crash(f"create {file.path}")
            or write_bytes(file, data),
        )
        patch.setattr(
            Folder,
            "_remove_marker",
            lambda file: maybe_crash(f"delete {file.path}") or remove_marker(file),
        )
        yield


@contextmanager
def killed_after(steps: int, matching: str = "") -> Iterator[None]:
    """Inject failures with `dying_after` and assert that the block raises `SimulatedCrash`."""
    with dying_after(steps, matching), pytest.raises(SimulatedCrash):
        yield
