from __future__ import annotations

from contextlib import suppress
from itertools import chain, count, groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from growthwatch.errors import InvalidParameterError, RunConflictError
from growthwatch.storage.folders import Folder
from growthwatch.storage.runs import RunTable
from growthwatch.storage.scratch import materialize, new_scratch_folder
from growthwatch.storage.tables import BatchLog, KeyedTable
from tests.comparison import collect_sorted_rows
from tests.object_store import SimulatedCrash, dying_after, killed_after

SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def folder(spark, workspace):
    return Folder(spark, workspace) / "table"


@pytest.fixture
def pairs(spark):
    return lambda values_sql: spark.sql(
        f"SELECT key, CAST(value AS STRING) AS value FROM VALUES {values_sql} AS t (key, value)"
    )


@pytest.fixture
def failing(spark):
    """Return a two-partition DataFrame in which one task produces rows and the other fails."""
    value_col = F.when(F.col("id") < 3, "fine").otherwise(
        F.raise_error("made-up failure")
    )
    return spark.range(4, numPartitions=2).select(
        F.col("id").cast("int").alias("key"), value_col.alias("value")
    )


def test_replace_archives_previous_contents(folder, pairs, workspace):
    folder.replace(pairs("(1, 'old')"))
    assert collect_sorted_rows(folder.replace(pairs("(2, 'new')"))) == [(2, "new")]
    (archive_path,) = Path(workspace).glob("_superseded/*/table")
    assert collect_sorted_rows(Folder(folder.spark, archive_path).read(SCHEMA)) == [
        (1, "old")
    ]


def test_failed_replace_preserves_data_and_cleans_up(folder, pairs, failing):
    folder.replace(pairs("(1, 'old')"))
    with pytest.raises(Exception, match="made-up failure"):
        folder.replace(failing)
    assert collect_sorted_rows(folder.read(SCHEMA)) == [(1, "old")]
    assert folder.parent.names() == ["table"]


def test_replace_rolls_back_when_staging_move_fails(folder, pairs, monkeypatch):
    folder.replace(pairs("(1, 'old')"))
    original_move_to = Folder.move_to

    def fail_on_staging_move(source, target):
        if source.name.startswith("_staging"):
            raise OSError("made-up outage")
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", fail_on_staging_move)
    with pytest.raises(OSError, match="made-up outage"):
        folder.replace(pairs("(2, 'new')"))
    assert collect_sorted_rows(folder.read(SCHEMA)) == [(1, "old")]


@pytest.mark.parametrize(
    ("moment", "survivor"),
    [
        ("copy .*/_outgoing/", "old"),
        ("copy .*/workspace/table/", "old"),
        ("copy .*/_superseded/", "new"),
    ],
)
@pytest.mark.parametrize("files", [0, 1])
def test_interrupted_replace_recovers_to_old_or_new_version(
    folder, pairs, files, moment, survivor
):
    folder.replace(pairs("(1, 'old'), (2, 'old')"))
    with killed_after(files, moment):
        folder.replace(pairs("(1, 'new'), (2, 'new')"))
    folder.parent.recover_children()
    assert collect_sorted_rows(folder.read(SCHEMA)) == [(1, survivor), (2, survivor)]


def make_version_files(version):
    """Return a version's file contents keyed by relative path. Some paths are shared by all versions."""
    return dict.fromkeys(
        ["_note", version, f"month=1/{version}", f"month={version}/rows"], version
    )


def write_version_files(folder, version):
    for relative_path in make_version_files(version):
        Path(folder.path, relative_path).parent.mkdir(parents=True, exist_ok=True)
        Path(folder.path, relative_path).write_text(version)
    return folder


def read_folder_contents(folder):
    """Return file contents keyed by relative path, or None if the folder is missing or uncommitted."""
    files = [path for path in Path(folder.path).rglob("*") if path.is_file()]
    contents = {str(path.relative_to(folder.path)): path.read_text() for path in files}
    assert folder.is_finished() == (folder.name in folder.parent.names())
    return contents if folder.is_finished() else None


def completes_within_steps(max_steps, action, *args):
    with dying_after(max_steps), suppress(SimulatedCrash):
        action(*args)
        return True
    return False


@pytest.mark.parametrize("earlier", ["old", None])
def test_replace_and_recovery_are_crash_safe_at_every_step(spark, tmp_path, earlier):
    outcomes = []
    for steps in count():
        root = Folder(spark, tmp_path / str(steps))
        folder = (
            write_version_files(root / "table", earlier) if earlier else root / "table"
        )
        is_done = completes_within_steps(
            steps, folder.replace_with, write_version_files(root / "_staged", "new")
        )
        assert any(
            completes_within_steps(recovery_steps, root.recover_children)
            for recovery_steps in range(steps % 4, 99, 4)
        )
        outcomes.append(read_folder_contents(folder))
        folder.replace_with(write_version_files(root / "_retry", "retried"))
        assert read_folder_contents(folder) == make_version_files("retried")
        if is_done:
            break
    assert [outcome for outcome, _ in groupby(outcomes)] == [
        earlier and make_version_files(earlier),
        make_version_files("new"),
    ]


def test_commit_avoids_renames_and_is_crash_safe_at_every_step(spark, tmp_path):
    def commit(folder):
        with folder.committing():
            write_version_files(folder, "own").write_note("last", "own")

    with dying_after(0, "copy"):
        commit(reference_folder := Folder(spark, tmp_path / "undisturbed"))
    for first_attempt_steps in range(3):
        folder = Folder(spark, tmp_path / str(first_attempt_steps))
        for steps in chain([first_attempt_steps], count(1, 3)):
            if completes_within_steps(steps, commit, folder):
                break
            assert not folder.is_finished() and folder.name not in folder.parent.names()
        assert folder.is_finished() and folder.names() == reference_folder.names()


def test_single_writer_lists_table_versions_once(folder, pairs, monkeypatch):
    table = KeyedTable(folder, SCHEMA, ["key"], check_every=2)
    with table.as_only_writer(), monkeypatch.context() as patch:
        patch.setattr(
            Folder, "names", lambda _: pytest.fail("the versions were listed again")
        )
        for batch_id in (1, 2, 3, 4, 1):
            table.upsert(pairs(f"(0, '{batch_id}')"), f"batch-{batch_id}")
    assert collect_sorted_rows(table.read()) == [(0, "4")]


def test_upsert_inserts_updates_and_deletes(folder, pairs):
    table = KeyedTable(folder, SCHEMA, ["key"])
    assert collect_sorted_rows(table.read()) == []
    table.replace(pairs("(1, 'a'), (2, 'b'), (3, 'c')"))
    snapshot_df = table.read()
    table.upsert(
        pairs("(2, NULL), (3, 'gone'), (4, 'd')"),
        "first",
        withdraw=F.col("value") == "gone",
    )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, None), (4, "d")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_replayed_write_is_skipped_after_compaction(folder, pairs):
    table = KeyedTable(folder, SCHEMA, ["key"], check_every=2)
    for batch_id in (1, 2, 3, 1):
        table.upsert(
            pairs(f"(0, '{batch_id}'), ({batch_id}, 'own')"), f"batch-{batch_id}"
        )
    assert collect_sorted_rows(table.read()) == [
        (0, "3"),
        (1, "own"),
        (2, "own"),
        (3, "own"),
    ]
    assert all("-full-" in path for path in table.read().inputFiles())


def test_small_upserts_do_not_compact_large_table(spark, folder, pairs):
    table = KeyedTable(folder, SCHEMA, ["key"], check_every=1)
    table.replace(
        spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"), "opening"
    )
    for label in ("first", "second"):
        table.upsert(pairs("(1, 'a')"), label)
    assert table.labels() == ["opening", "first", "second"]


def test_failed_upsert_leaves_table_readable_and_can_be_retried(folder, pairs, failing):
    table = KeyedTable(folder, SCHEMA, ["key"])
    table.replace(pairs("(1, 'a')"))
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(failing, "next")
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.upsert(pairs("(1, 'b')"), "next")
    assert collect_sorted_rows(table.read()) == [(1, "b")]


def test_orphaned_staging_files_are_ignored(folder, pairs):
    table = RunTable(folder, SCHEMA)
    pairs("(9, 'half written')").write.parquet(
        f"{folder.path}/metric=sales/_staging-abandoned"
    )
    assert not table.has_metric("sales")
    table.add_run("sales", "007", {}, lambda: pairs("(1, 'a')"))
    assert collect_sorted_rows(table.read_metric("sales")) == [("sales", "007", 1, "a")]


def test_uncommitted_rows_are_not_visible(folder, pairs):
    run_table = RunTable(folder / "runs", SCHEMA)
    keyed_table = KeyedTable(folder / "keyed", SCHEMA, ["key"])
    log = BatchLog(folder / "log", SCHEMA)
    for write, read in [
        (
            lambda df: run_table.add_run("sales", "march", {}, lambda: df),
            lambda: run_table.read_metric("sales"),
        ),
        (
            lambda df: run_table.add_runs("other", df.withColumn("run_id", F.lit("a"))),
            lambda: run_table.read_metric("other"),
        ),
        (lambda df: keyed_table.upsert(df, "first"), keyed_table.read),
        (lambda df: log.append(df, "first"), log.read),
    ]:
        with killed_after(0, r"delete .*\.unfinished"):
            write(pairs("(9, 'lost')"))
        assert collect_sorted_rows(read()) == []
        write(pairs("(1, 'kept')"))
        assert collect_sorted_rows(read(), "value") == [("kept",)]


def test_add_run_is_idempotent_and_rejects_conflicting_settings(folder, pairs):
    table = RunTable(folder, SCHEMA)
    table.add_run("sales", "march", {"threshold": 0.2}, lambda: pairs("(1, 'a')"))
    table.add_run(
        "sales",
        "march",
        {"threshold": 0.2},
        lambda: pytest.fail("a retry must not recompute"),
    )
    with pytest.raises(RunConflictError, match="new run id"):
        table.add_run("sales", "march", {"threshold": 0.3}, lambda: pairs("(2, 'b')"))
    assert collect_sorted_rows(table.read_run("sales", "march")) == [("sales", 1, "a")]


def test_batch_log_append_is_idempotent(folder, pairs):
    log = BatchLog(folder, SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    for label in ("one", "two", "one"):
        log.append(pairs("(1, 'a')"), label)
    assert collect_sorted_rows(log.read()) == [(1, "a"), (1, "a")]


def test_scratch_folders_use_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    first = new_scratch_folder(spark)
    second = new_scratch_folder(spark)
    assert Path(first.path).parent == tmp_path and first.path != second.path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidParameterError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialized_rows_are_computed_only_once(spark):
    materialized_df = materialize(
        spark.range(5).select(F.expr("reflect('java.util.UUID', 'randomUUID')"))
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(
        materialized_df.select("*")
    )
