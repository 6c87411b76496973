"""Write web pages as WARC 1.1 archives (ISO 28500) and read them back.

Each record is a separate gzip member. IDs, dates, lengths and digests are derived only from the input, so the output
is byte-identical regardless of input partitioning. Each payload is stored once, and later duplicates get a revisit
record. Deduplication runs on digests, so payloads are shuffled only once, during range partitioning.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierhouse.llm.file_sets import (
    FILE_COLUMNS,
    MAX_RANGES,
    RANGE_BYTES,
    FileSet,
    partition_by_range,
    repartition_by_file,
    build_sort_key,
)
from tierhouse.llm.keys import digest
from tierhouse.llm.runtime import prepare_python_tasks, working_steps
from tierhouse.operators.joins import lookup
from tierhouse.session import materialize

# Constants defined by the WARC format.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
RECORD_END = b"\r\n\r\n"

UNKNOWN_URI = "urn:tierhouse:unknown"
MANIFEST_COLUMNS = f"{FILE_COLUMNS}, records long"
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

_HEADER_BYTES = 512
_BATCH_BYTES = 8 << 20
_MAX_FILE_BYTES = 1_000_000_000
_FILES_PER_UNCOMPRESSED_RANGE = 8


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
    file_bytes: int | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row, sorted by ID with nulls last, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first occurrence is a response record and the rest,
    including duplicate rows, are revisit records. Null HTML is written as an empty payload, a null URL is written as
    `UNKNOWN_URI`, and characters that are invalid in a URI are percent-encoded.

    Files roll over before exceeding `file_bytes` (compressed), but always contain at least one page record. Each range
    of about `range_bytes` (uncompressed) is written to separate files, so its last file may be smaller. `file_bytes`
    defaults to one eighth of the range size, which grows for large corpora, and that default is capped at 1 GB.
    """
    spark = pages.sparkSession
    prepare_python_tasks(spark)
    files = FileSet(spark, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = (
        pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
        )
        .withColumn("key", digest("payload"))
        .withColumn(
            "place", build_sort_key("page_id", F.concat_ws(" ", F.hex("key"), "url"))
        )
    )
    with working_steps(spark):
        page_metadata = materialize(
            rows.withColumn("size", F.length("payload")).drop("payload")
        )
        revisit_refs = _find_revisit_references(
            page_metadata.where(F.col("size") >= min_revisit_bytes)
        )
        merged = rows.drop("key").unionByName(revisit_refs, allowMissingColumns=True)
        sizes = page_metadata.withColumn("size", F.col("size") + _HEADER_BYTES)
        ordered = partition_by_range(merged, sizes, range_bytes).sortWithinPartitions(
            "place", F.isnull("original")
        )
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        if file_bytes is None:
            file_bytes = _default_file_bytes(sizes, range_bytes)
        write_partition = partial(
            _write_files, files=files, date=date, file_bytes=file_bytes
        )
        files.commit(ordered.mapInArrow(write_partition, MANIFEST_COLUMNS))
    return files.manifest(spark, MANIFEST_COLUMNS)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records of a committed file set as `RECORD_SCHEMA`. Corrupt or missing records raise an error.

    Revisit records have a null `payload`, but carry the payload size and digest of the page in `refers_to`.
    """
    prepare_python_tasks(spark)
    files = FileSet(spark, folder)
    entries = repartition_by_file(files.manifest(spark, MANIFEST_COLUMNS))
    return entries.mapInArrow(
        partial(_read_files, files=files), from_arrow_schema(RECORD_SCHEMA)
    )


def _default_file_bytes(sizes: DataFrame, range_bytes: int) -> int:
    """Return a file size limit small enough for a range to reach after compression."""
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    return min(
        max(range_bytes, total_bytes // MAX_RANGES) // _FILES_PER_UNCOMPRESSED_RANGE,
        _MAX_FILE_BYTES,
    )


def _find_revisit_references(metadata: DataFrame) -> DataFrame:
    """Map each sort key (`place`) with a duplicated payload to the `original` page that stores the payload."""
    first_page = F.min(F.struct("place", "page_id", "url")).alias("original")
    originals = (
        metadata.groupBy("key")
        .agg(first_page, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup(
        metadata.select("key", "place").distinct(), originals, ["key"], "inner"
    ).select("place", "original")


def _write_files(
    batches: Iterator[pa.RecordBatch], files: FileSet, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for range_id, range_rows in groupby(rows, itemgetter("range")):
        records, part = _page_records(range_rows, date), 0
        record = next(records, None)
        while record:
            with files.create(f"pages-{range_id:05d}-{part:05d}.warc.gz") as file:
                file.write(_encode_warcinfo_record(file.name, date))
                record_count = 0
                while record and (
                    not record_count or file.size + len(record) <= file_bytes
                ):
                    file.write(record)
                    record_count, record = record_count + 1, next(records, None)
            yield file.entry(records=record_count)
            part += 1


def _page_records(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    """Yield encoded records from sorted rows. Each revisit reference must directly precede the pages it applies to."""
    for sort_key, group in groupby(rows, itemgetter("place")):
        first_row = next(group)
        original = first_row["original"]
        for occurrence, page in enumerate(
            group if original else chain([first_row], group)
        ):
            is_revisit = original is not None and (
                occurrence > 0 or original["place"] != sort_key
            )
            yield _encode_page_record(
                page, occurrence, original if is_revisit else None, date
            )


def _encode_page_record(
    page: dict, occurrence: int, original: dict | None, date: str
) -> bytes:
    payload = page["payload"]
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["place"], occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _sha1(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None:
        return _encode_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _record_id(date, original["place"], 0),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _encode_record(fields | revisit_fields, http_header)


def _encode_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename, 0),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: tierhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_record(fields: dict, block: bytes) -> bytes:
    header = _encode_header(
        VERSION,
        fields | {"WARC-Block-Digest": _sha1(block), "Content-Length": len(block)},
    )
    return gzip.compress(header + block + RECORD_END, compresslevel=6, mtime=0)


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _record_id(date: str, name: str, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}/{occurrence}').urn}>"


def _target_uri(url: str | None) -> str:
    return UNKNOWN_URI if url is None else quote(url, URI_PUNCTUATION)


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_files(
    entries: Iterator[pa.RecordBatch], files: FileSet
) -> Iterator[pa.RecordBatch]:
    for entry, file in files.open_each(entries):
        rows, buffered_bytes, record_count = [], 0, 0
        for fields, block in _parse_records(gzip.GzipFile(fileobj=file, mode="rb")):
            if fields["WARC-Type"] != "warcinfo":
                rows.append(_parse_page_row(fields, block) | {"file": entry["file"]})
                buffered_bytes = buffered_bytes + len(block) + _HEADER_BYTES
                record_count = record_count + 1
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {record_count} records, not the {entry['records']} listed"
            )
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        fields = _parse_fields(iter(stream.readline, b"\r\n"))
        block = stream.read(int(fields["Content-Length"]))
        is_well_formed = (
            version.startswith(b"WARC/") and stream.read(len(RECORD_END)) == RECORD_END
        )
        if not is_well_formed or _sha1(block) != fields["WARC-Block-Digest"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    return {
        name: value.strip()
        for name, value in (line.decode().split(":", 1) for line in lines)
    }


def _parse_page_row(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(RECORD_END)
    is_revisit = fields["WARC-Type"] == "revisit"
    ids = {
        "page_id": fields.get("WARC-Page-ID"),
        "refers_to": fields.get("WARC-Refers-To-Page-ID"),
    }
    return {name: int(value) for name, value in ids.items() if value} | {
        "url": (
            None
            if fields["WARC-Target-URI"] == UNKNOWN_URI
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "payload_bytes": (
            int(_parse_fields(http_header.splitlines()[1:])["Content-Length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": (
            fields["WARC-Payload-Digest"] if is_revisit else _sha1(payload)
        ).removeprefix("sha1:"),
        "payload": None if is_revisit else payload,
    }
