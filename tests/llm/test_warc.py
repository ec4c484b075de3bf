"""Tests for reading and writing WARC files. All pages, URLs and corrupt archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from datetime import datetime, timezone
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from growthwatch.errors import MissingInputError, RunConflictError
from growthwatch.llm import queries, queries_sql, warc
from growthwatch.llm.record_chains import BrokenChainError, jump_pointers
from growthwatch.llm.warc import (
    fetch_records,
    index_captures,
    read_records,
    restore_pages,
    write_archives,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose


def record(block, extra_headers=b"", length=None):
    length = len(block) if length is None else length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%scontent-LENGTH: %d\r\n\r\n%s\r\n\r\n"
        % (extra_headers, length, block)
    )


def read_records_sequentially(folder):
    """Yield the header fields and content block of each record, parsing each file from the start."""
    for path in Path(folder).glob("*.warc"):
        file = io.BytesIO(path.read_bytes())
        while version := file.readline():
            fields = dict(
                line.decode()[:-2].split(": ", 1)
                for line in iter(file.readline, b"\r\n")
            )
            block = file.read(int(fields["Content-Length"]))
            assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            yield fields, block


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        [*rows, (None, "lost", "")], "page_id bigint, url string, html string"
    ).coalesce(3)
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("payload", "digest", "size", "original", "uri", "path")
        }
    )


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


# Includes a nested archive, a fake record that ends exactly where its enclosing record does, and stray magic bytes.
RECORD_LIKE_PAYLOADS = [
    record(b"inner") * 40,
    record(b"ends with its host")[:-4],
    record(b"", length=700),
    record(b"", length=10**17),
    b"WARC/1.1\r\n" * 50 + b"X: WARC/1.1\r\n" * 50,
    gzip.compress(record(b"zipped")) * 3,
    b"",
]


@given(st.dictionaries(st.integers(0, 40), st.integers(1, 6)), st.integers(0, 5))
def test_pointer_jumping_matches_sequential_traversal(lengths, start_offset):
    def walk(offset):
        return (
            [offset, *walk(offset + lengths[offset])] if offset in lengths else [offset]
        )

    offsets = np.array(sorted(lengths), np.int64)
    reached, exits = jump_pointers(
        offsets,
        np.array([pos + lengths[pos] for pos in offsets], np.int64),
        start_offset,
    )
    assert offsets[reached].tolist() == walk(start_offset)[:-1] and exits.tolist() == [
        walk(pos)[-1] for pos in offsets
    ]


@pytest.mark.parametrize("split_bytes", [37, 1 << 20])
def test_ignores_magic_bytes_in_payloads_for_any_split_size(
    spark, tmp_path, split_bytes
):
    folder = tmp_path / "100% of it" / "nested"
    expected = []
    folder.mkdir(parents=True)
    long_header = (
        b"WARC-Concurrent-To: a\r\nWARC-Concurrent-To: b\r\n\t"
        + b"c" * 40_000
        + b"\r\n"
    )
    blocks = [
        *RECORD_LIKE_PAYLOADS,
        b"after a long header",
        *RECORD_LIKE_PAYLOADS[::-1],
    ]
    records = [
        record(block, long_header * block.startswith(b"after")) for block in blocks
    ]
    for name, parts in {
        "a.warc": records,
        "b.warc.gz": [gzip.compress(part, 0) for part in records],
    }.items():
        (folder / name).write_bytes(b"".join(parts))
        expected += zip(
            [name] * len(parts),
            [0, *accumulate(map(len, parts))],
            map(len, parts),
            blocks,
        )
    (folder / "empty.warc").touch()
    (folder / "notes.txt").write_text("not an archive")
    actual = read_records(spark, str(folder.parent), split_bytes=split_bytes).collect()
    assert (
        sorted(
            (Path(row.path).name, row.offset, row.length, row.payload) for row in actual
        )
        == expected
    )
    assert {row.fields.get("warc-concurrent-to") for row in actual} == {
        None,
        "a, b " + "c" * 40_000,
    }


@pytest.mark.parametrize(
    "damage", [record(b"cut off")[:-9], b"rubbish" + record(b"out of reach")]
)
def test_corrupt_file_raises_unless_salvage_is_enabled(spark, tmp_path, damage):
    valid_bytes = record(b"one") + record(b"two")
    (tmp_path / "a.warc").write_bytes(valid_bytes + damage)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record(b"cut off"))[:-1])
    with pytest.raises(
        BrokenChainError, match=f"a.warc has no whole record at byte {len(valid_bytes)}"
    ):
        read_records(spark, str(tmp_path))
    assert collect_sorted_rows(
        read_records(spark, str(tmp_path), salvage=True), "payload"
    ) == [(b"one",), (b"two",)]


def test_round_trips_edge_case_large_and_duplicate_pages(
    spark, tmp_path, like_a_cluster
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(payload.decode() for payload in RECORD_LIKE_PAYLOADS[:5]),
        generate_prose(100_000, 1),
        "\r\n\r\n",
    ]
    rows = [
        (i - 3, f"http://example.invalid/{i}", text) for i, text in enumerate(texts * 2)
    ]
    rows += [rows[4], rows[-1]]
    write_archives(make_pages_df(spark, rows), str(tmp_path / "archives"))
    records_df = read_records(spark, str(tmp_path / "archives"), split_bytes=200_000)
    assert collect_sorted_rows(restore_pages(records_df)) == sorted(
        (page_id, url, html or "") for page_id, url, html in rows
    )
    min_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(rows, key=lambda row: -row[0])
    }
    expected = [
        (page_id, len((html or "").encode()), compute_payload_digest(html), True)
        + (
            ("response", None)
            if min_id_by_html[html or ""] == page_id
            else ("revisit", min_id_by_html[html or ""])
        )
        for page_id, _, html in rows
    ]
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "is_intact",
        "record_type",
        "refers_to",
    ]
    assert collect_sorted_rows(index_captures(records_df), *columns) == sorted(expected)


def test_output_follows_warc_spec_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [
        (1, "http://example.invalid/a b\r\nX: y", "éé"),
        (2, None, "éé"),
        (3, "", "abc"),
        (4, "u", "abc"),
    ]
    folder = str(tmp_path / "archives")
    captured_at = datetime(2026, 3, 10, 9, tzinfo=timezone.utc)
    write_archives(
        make_pages_df(spark, rows), folder, min_revisit_bytes=4, captured_at=captured_at
    )
    written = sorted(
        read_records_sequentially(folder), key=lambda parsed: parsed[0]["WARC-Page-ID"]
    )
    (response, response_block), (revisit, revisit_block), *_ = written
    assert [fields["WARC-Type"] for fields, _ in written] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    assert response_block == revisit_block + "éé".encode() and revisit_block.endswith(
        b"Content-Length: 4\r\n\r\n"
    )
    assert re.fullmatch(
        r"<urn:uuid:\w{8}-\w{4}-3\w{3}-8\w{3}-\w{12}>", response["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == "http://example.invalid/a%20b%0D%0AX:%20y"
    )
    assert (revisit["WARC-Target-URI"], revisit["WARC-Date"]) == (
        "urn:page:2",
        "2026-03-10T09:00:00Z",
    )
    with pytest.raises(RunConflictError):
        write_archives(make_pages_df(spark, rows), folder)


def test_compressed_output_matches_uncompressed_despite_task_retries(
    spark, tmp_path, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        RECORD_LIKE_PAYLOADS[0].decode(),
        generate_prose(50_000, 1),
    ]
    pages_df = make_pages_df(
        spark, [(page_id, "u", text) for page_id, text in enumerate(texts * 2)]
    )
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "100% of it" / "packed"
    captured_at = datetime(2026, 3, 10)
    write_archives(pages_df, str(plain_dir), captured_at=captured_at)
    map_batches = warc.map_batches

    def map_batches_twice(*args):
        map_batches(*args).collect()
        return map_batches(*args)

    with monkeypatch.context() as patch:
        patch.setattr(warc, "FILE_BYTES", 1500)
        patch.setattr(warc, "map_batches", map_batches_twice)
        write_archives(pages_df, str(gzip_dir), captured_at=captured_at, compress=True)
    gzip_files = sorted(gzip_dir.glob("*.warc.gz"))
    plain_files = sorted(plain_dir.glob("*.warc"))
    assert gzip.decompress(b"".join(map(Path.read_bytes, gzip_files))) == b"".join(
        map(Path.read_bytes, plain_files)
    )
    assert len(gzip_files) > len(plain_files) and list(gzip_dir.parent.iterdir()) == [
        gzip_dir
    ]
    restored_df = restore_pages(read_records(spark, str(gzip_dir)))
    assert collect_sorted_rows(restored_df, "page_id", "html") == [
        (page_id, text or "") for page_id, text in enumerate(texts * 2)
    ]
    write_archives(make_pages_df(spark, []), str(tmp_path / "empty"), compress=True)
    assert read_records(spark, str(tmp_path / "empty")).collect() == []


def test_fetches_records_by_offset_ignoring_bytes_between_them(spark, tmp_path):
    locations = [(None, 0, 1), ("nowhere", None, None)]
    blocks = [b"one", RECORD_LIKE_PAYLOADS[0], b""]
    for name, encode in {"a.warc": bytes, "b.warc.gz": gzip.compress}.items():
        parts = [encode(record(block)) for block in blocks]
        (tmp_path / name).write_bytes(b"rubbish".join(parts))
        offsets = accumulate((len(part + b"rubbish") for part in parts), initial=0)
        locations += [
            ((tmp_path / name).as_uri(), offset, len(part))
            for offset, part in zip(offsets, parts)
        ]
    index_df = spark.createDataFrame(
        [*locations, locations[2]], "path string, offset int, length int"
    ).coalesce(2)
    fetched_df = fetch_records(index_df.withColumn("payload", F.lit(0)))
    assert collect_sorted_rows(fetched_df, "payload") == sorted(
        zip([*blocks, *blocks, b"one"])
    )
    assert fetch_records(index_df.limit(0)).collect() == []
    with pytest.raises(PythonException, match="is not one record"):
        fetch_records(
            index_df.filter("path LIKE '%.warc'").withColumn("offset", F.lit(1))
        ).collect()


def test_index_reports_digest_mismatch_and_missing_response(spark, tmp_path):
    digest_header = (
        b"WARC-Payload-Digest: sha1:%s\r\n" % compute_payload_digest("true").encode()
    )
    response = record(b"fake", digest_header + b"WARC-Record-ID: <a>\r\n").replace(
        b"resource", b"response"
    )
    revisit = record(b"", digest_header + b"WARC-Refers-To: <b>\r\n").replace(
        b"resource", b"revisit"
    )
    (tmp_path / "a.warc").write_bytes(response + revisit + record(b"neither"))
    index_df = index_captures(read_records(spark, str(tmp_path / "a.warc")))
    actual = collect_sorted_rows(index_df, "record_type", "payload_bytes", "is_intact")
    assert actual == [("response", 4, False), ("revisit", None, None)]


def test_missing_folder_raises_and_empty_input_yields_empty_index(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_records(spark, str(tmp_path / "archives"))
    write_archives(make_pages_df(spark, []), str(tmp_path / "archives"))
    assert (
        index_captures(read_records(spark, str(tmp_path / "archives"))).collect() == []
    )


def test_archived_pages_matches_sql_on_sample_data(spark, sample_books):
    assert (
        assert_matches_sql(
            queries.archived_pages(spark, sample_books),
            sample_books,
            queries_sql.ARCHIVED_PAGES,
        )
        > 0
    )
