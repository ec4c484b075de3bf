"""Write web archives (WARC 1.1, ISO 28500) with payload deduplication, and read any archive in parallel.

Records are serialized with built-in Spark functions. They are read in splits whose boundaries are
verified by `record_chains`, so one large file can be read by the whole cluster and a payload that
resembles a record is never mistaken for one. Files ending in `.gz` have one gzip member per record.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from growthwatch.errors import MissingInputError, RunConflictError
from growthwatch.llm.arrays import bounded_slices
from growthwatch.llm.record_chains import (
    SPLIT_BYTES,
    BrokenChainError,
    create_file,
    open_file,
    find_verified_records,
)
from growthwatch.llm.tasks import CHUNK_BYTES, as_bytes, map_batches
from growthwatch.operators.joins import lookup
from growthwatch.storage.folders import Folder
from growthwatch.storage.scratch import stored

RESPONSE, REVISIT = "response", "revisit"
# The standard revisit profile for identical payloads, and our custom header field for the page id.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "WARC-Page-ID"
# The file rollover size recommended by the WARC standard.
FILE_BYTES = 10**9

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/[0-9]\.[0-9][0-9]?\r\n")
_LENGTH_FIELD = re.compile(
    rb"\r\n(?i:content-length):[ \t]*([0-9]{1,18})[ \t]*(?=\r\n)"
)
_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
_READ_BYTES = 1 << 14
_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest. Every ten hex digits map to eight Base32 digits."""

    def to_base32hex(digest: Column) -> Column:
        return F.concat(
            *[
                F.lpad(F.conv(digest.substr(pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            ]
        )

    digits = F.transform(F.array(F.sha1(payload)), to_base32hex)[0]
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _target_uri() -> Column:
    """Return the URL with header-breaking whitespace percent-encoded, or a page id URN if it is null or empty."""
    uri = F.nullif(F.col("url"), F.lit(""))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(
        uri, F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))
    )


def _record_id(page_id: str, uri: str, date: str) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's id and task retries produce the same ids."""
    name_hash = F.md5(F.concat_ws(" ", page_id, uri, "digest", F.lit(date)))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header as `first_line`, one line per non-null field, and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _render_records(captures: DataFrame, date: str) -> DataFrame:
    is_revisit = F.col("page_id") != F.col("original.page_id")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    http_head = _format_header("HTTP/1.1 200 OK", http_fields)
    revisit_fields = {
        "WARC-Profile": SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id("original.page_id", "original.uri", date),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": date,
    }
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("page_id", "uri", date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        PAGE_ID_FIELD: F.col("page_id"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_head)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    # The cast preserves the raw bytes, even if they are not valid UTF-8.
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    return captures.select(
        F.concat(_format_header("WARC/1.1", fields), http_head, body)
    )


def _write_plain(records: DataFrame, folder: Folder) -> None:
    records.write.text(folder.path, compression="none", lineSep=_BLANK_LINE.decode())
    for name in folder.names():
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc")


def _write_gzip_members(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write each record as a gzip member, yielding the name of each completed file."""
    members = (
        zlib.compress(record.as_py() + _BLANK_LINE, wbits=31)
        for batch in batches
        for record in batch[0]
    )
    for first_member in members:
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with create_file(f"{folder}/{name}") as file:
            for member in chain([first_member], members):
                if (size := size + file.write(member)) >= file_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _write_compressed(records: DataFrame, folder: Folder) -> None:
    """Stage files and commit only those from accepted task attempts, so that failed or duplicate attempts are safe."""
    with folder.staging() as staging_dir:
        write = partial(
            _write_gzip_members, folder=staging_dir.uri, file_bytes=FILE_BYTES
        )
        files = map_batches(
            records.toDF("record").select(as_bytes("record")), write, "name string"
        ).collect()
        for part_number, (name,) in enumerate(files):
            (staging_dir / name).move_to(folder / f"part-{part_number:05d}.warc.gz")
    folder.write_note("_SUCCESS", "")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = False,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a new folder, with one `.warc` file per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a
    response record, and the others become revisit records that omit the payload. Duplicate detection
    shuffles only digests, and pages are not shuffled if Spark can broadcast the table of duplicates.

    With `compress`, the files are `.warc.gz`, and tasks roll over to a new file after each gigabyte.
    Records are compressed individually, so the files remain splittable and support random access.

    Rows with a null id are dropped, null html is treated as empty, and duplicate rows are all written.
    The folder is published atomically.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise RunConflictError(
            f"{folder} exists already; archives are written to a new folder"
        )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = as_bytes("html")
    # SHA-1 is vulnerable to collision attacks, so the deduplication key includes a second hash.
    dedup_keys = {
        "digest": payload_digest(payload),
        "size": F.length(payload),
        "check": F.xxhash64(payload),
    }
    captures = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint"),
        _target_uri().alias("uri"),
        payload.alias("payload"),
        *[column.alias(name) for name, column in dedup_keys.items()],
    )
    agg_exprs = [
        F.min(F.struct("page_id", "uri")).alias("original"),
        F.max("page_id").alias("last"),
    ]
    payload_groups = (
        captures.where(F.col("size") >= min_revisit_bytes)
        .groupBy(*dedup_keys)
        .agg(*agg_exprs)
    )
    originals = stored(payload_groups.where("last > original.page_id").drop("last"))
    records = _render_records(lookup(captures, originals, list(dedup_keys)), date)
    target.publish(partial(_write_compressed if compress else _write_plain, records))


def _scan_plain_candidates(
    file: pa.NativeFile, begin: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find version lines followed by Content-Length before the next blank line, scanning once for each pattern."""
    data = file.read_at(end - begin + _READ_BYTES, begin)
    starts = np.array(
        [match.start() for match in _VERSION_LINE.finditer(data)], np.int64
    )
    starts = starts[starts < end - begin]
    while (
        len(starts)
        and data.find(_BLANK_LINE, starts[-1]) < 0
        and begin + len(data) < file.size()
    ):
        data += file.read_at(len(data), begin + len(data))
    blank_ends = np.array(
        [*(match.end() for match in re.finditer(_BLANK_LINE, data)), file.size()]
    )
    lengths = np.array(
        [
            *((match.start(), int(match[1])) for match in _LENGTH_FIELD.finditer(data)),
            (file.size(), 0),
        ]
    )
    block_starts = blank_ends[blank_ends.searchsorted(starts, "right")]
    length_fields = lengths[lengths[:, 0].searchsorted(starts)]
    next_offsets = begin + block_starts + length_fields[:, 1] + len(_BLANK_LINE)
    is_candidate = (length_fields[:, 0] < block_starts) & (next_offsets <= file.size())
    return begin + starts[is_candidate], next_offsets[is_candidate]


def _find_gzip_member_end(
    file: pa.NativeFile, data: bytes, begin: int, offset: int
) -> int | None:
    """Return the end offset of the gzip member at `offset`, or None if invalid. `data` buffers the file from `begin`."""
    decompressor = zlib.decompressobj(31)
    while not decompressor.eof:
        chunk = data[offset - begin : offset - begin + _READ_BYTES] or file.read_at(
            _READ_BYTES, offset
        )
        try:
            decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk:
            return None
        offset += len(chunk) - len(decompressor.unused_data)
    return offset


def _scan_gzip_candidates(
    file: pa.NativeFile, begin: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    data = file.read_at(end - begin + 2, begin)
    starts = (begin + match.start() for match in _GZIP_MEMBER.finditer(data))
    members = [
        (start, stop)
        for start in starts
        if (stop := _find_gzip_member_end(file, data, begin, start))
    ]
    return tuple(np.array(members, np.int64).reshape(-1, 2).T.copy())


def _candidates(
    file: pa.NativeFile, path: str, begin: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    return (_scan_gzip_candidates if path.endswith(".gz") else _scan_plain_candidates)(
        file, begin, end
    )


def _parse_record(path: str, offset: int, raw_bytes: bytes) -> tuple:
    record = zlib.decompress(raw_bytes, 31) if path.endswith(".gz") else raw_bytes
    header, _, rest = record.partition(_BLANK_LINE)
    length_match = _LENGTH_FIELD.search(header + b"\r\n")
    if not (
        _VERSION_LINE.match(record)
        and length_match
        and rest[int(length_match[1]) :] == _BLANK_LINE
    ):
        raise BrokenChainError(
            f"what {path} has at byte {offset} is not one record of the length that it declares"
        )
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    http_head = None
    payload = rest[: -len(_BLANK_LINE)]
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, _, payload = payload.partition(_BLANK_LINE)
        http_head = head.decode("latin-1")
    return path, offset, len(raw_bytes), fields, http_head, payload


def _read_splits(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in splits:
        for split in zip(batch["path"], batch["offsets"], batch["successors"]):
            path, offsets, next_offsets = (value.as_py() for value in split)
            with open_file(path) as file:
                data = file.read_at(next_offsets[-1] - offsets[0], offsets[0])
            rows = [
                _parse_record(path, start, data[start - offsets[0] : end - offsets[0]])
                for start, end in zip(offsets, next_offsets)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_RECORDS)


def read_records(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read all records from a `.warc` or `.warc.gz` file, or recursively from a folder of them.

    Each row has the file's `path`, the record's `offset` and `length`, its header `fields` keyed by lowercase
    name, and its content block split into `http_head` and `payload`. A non-HTTP block goes entirely in `payload`.
    A corrupt file raises an error unless `salvage` is set, in which case records before the corruption are returned.
    """
    if not Folder(spark, path).exists():
        raise MissingInputError(f"there are no archives at {path}")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(str(path)).selectExpr(
        "_metadata.file_path AS path", "length AS size"
    )
    splits = find_verified_records(
        files, _candidates, split_bytes=split_bytes, salvage=salvage
    )
    return map_batches(splits, _read_splits, from_arrow_schema(_RECORDS))


def _read_at_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in bounded_slices(batch["length"].to_numpy(), CHUNK_BYTES):
            for path, locations in groupby(
                zip(*batch[chunk].to_pydict().values()), itemgetter(0)
            ):
                with open_file(path) as file:
                    rows = [
                        _parse_record(path, offset, file.read_at(length, offset))
                        for _, offset, length in locations
                    ]
                yield pa.record_batch(list(zip(*rows)), schema=_RECORDS)


def fetch_records(places: DataFrame) -> DataFrame:
    """Fetch records by their indexed `path`, `offset` and `length`, reading only those byte ranges.

    Rows with a null in any of these columns are dropped, duplicates are fetched again, and a range that is
    not a complete record fails the job. To restore a revisit's page, also fetch its response record.
    """
    locations = places.selectExpr(
        "path", "bigint(offset) AS offset", "bigint(length) AS length"
    ).dropna()
    # Set the partition count explicitly: index rows are far smaller than the records, so Spark must not size tasks by them.
    num_partitions = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = locations.repartition(
        num_partitions, "path", F.expr(f"offset div {SPLIT_BYTES}")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("path", "offset"),
        _read_at_offsets,
        from_arrow_schema(_RECORDS),
    )


def _select_captures(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select response and revisit records. `holder` is the id of the record that contains the payload."""
    get_field = F.col("fields").getItem
    record_type = F.lower(get_field("warc-type"))
    return records.where(record_type.isin(RESPONSE, REVISIT)).select(
        get_field(PAGE_ID_FIELD.lower()).try_cast("bigint").alias("page_id"),
        get_field("warc-target-uri").alias("url"),
        record_type.alias("record_type"),
        F.when(record_type == REVISIT, get_field("warc-refers-to"))
        .otherwise(get_field("warc-record-id"))
        .alias("holder"),
        *columns,
    )


def _resolve_revisits(captures: DataFrame, *payload_cols: str) -> DataFrame:
    """Join each revisit to its response's `payload_cols` and page id (as `refers_to`), or nulls if it is missing."""
    captures = stored(captures)
    responses, revisits = (
        captures.where(F.col("record_type") == kind) for kind in (RESPONSE, REVISIT)
    )
    referenced = lookup(
        responses, revisits.select("holder").distinct(), ["holder"], "left_semi"
    )
    originals = referenced.groupBy("holder").agg(
        F.min(F.struct(F.col("page_id").alias("refers_to"), *payload_cols)).alias(
            "held"
        )
    )
    resolved_revisits = lookup(
        revisits.drop(*payload_cols), originals.select("holder", "held.*"), ["holder"]
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "holder"
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Build an index of responses and revisits with `page_id`, `url`, `record_type`, `path`, `offset` and `length`.

    `payload_bytes` and `payload_digest` are computed from the actual payload; a revisit uses the payload of
    the response it `refers_to`. `is_intact` indicates whether the declared digest matches the computed one.
    """
    captures = _select_captures(
        records,
        "path",
        "offset",
        "length",
        F.col("fields")["warc-payload-digest"].alias("declared"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"),
    )
    is_intact = F.upper("declared") == F.concat(F.lit("SHA1:"), "payload_digest")
    return (
        _resolve_revisits(captures, "payload_bytes", "payload_digest")
        .withColumn("is_intact", is_intact)
        .drop("declared")
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for each response and revisit. `html` is null if a revisit's response is missing."""
    html = F.col("payload").cast("string").alias("html")
    return _resolve_revisits(_select_captures(records, "payload"), "payload").select(
        "page_id", "url", html
    )
