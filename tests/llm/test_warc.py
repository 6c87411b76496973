"""Test WARC round trips, the on-disk format and failure handling."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.llm.corpora import make_dataframe, generate_text, read_rows, write_corpus
from tierhouse.llm.file_sets import FileSet
from tierhouse.llm.jobs import warc_round_trip
from tierhouse.llm.warc import read_warc, write_warc

# Synthetic pages, including a payload that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    *(
        (i, f"https://example.com/{i}", generate_text(i % 25, 300))
        for i in range(-10, 50)
    ),
    (
        60,
        "https://example.com/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (61, None, None),
    (62, "", ""),
    (2**63 - 1, "https://example.com/long", generate_text("long", 50_000)),
    (None, "https://example.com/no-id", generate_text(3, 300)),
    *[(63, "https://example.com/twice", "<p>twice</p>")] * 2,
]


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def sort_pages(pages: list[tuple]) -> list[tuple]:
    return sorted(pages, key=lambda page: (page[0] is None, page[0]))


def read_warc_records(file: Path) -> list[tuple[dict, bytes]]:
    """Parse one WARC record per gzip member, independently of the library."""
    records, remaining = [], file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
        records.append((dict(line.split(": ", 1) for line in lines), block[:-4]))
        remaining = decompressor.unused_data
    return records


def test_round_trip_job_preserves_all_pages(spark, tmp_path, corpus):
    pages = PAGES + [
        (page_id + 100, url, html) for page_id, url, html in read_rows(corpus, "pages")
    ]
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sort_pages(pages):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected.append((page_id, len(payload), sha1(payload), *type_and_ref))
        first_id_by_payload.setdefault(payload, page_id)
    assert_rows(warc_round_trip(spark, write_corpus(tmp_path, pages=pages)), expected)


def test_files_are_valid_ordered_size_limited_and_independent_of_partitioning(
    spark, tmp_path
):
    def write_pages(dir_name, pages, num_partitions):
        pages_df = make_dataframe(spark, "pages", pages, num_partitions)
        return sorted(
            write_warc(
                pages_df, str(tmp_path / dir_name), file_bytes=5000, range_bytes=40_000
            ).collect()
        )

    manifest = write_pages("a folder", PAGES, 1)
    assert manifest == write_pages("other", PAGES[::-1], 7)
    assert len({entry.file[:11] for entry in manifest}) in range(3, len(manifest))
    assert sorted(path.name for path in (tmp_path / "other").glob("pages*")) == [
        entry.file for entry in manifest
    ]
    records = []
    for entry in manifest:
        file = tmp_path / "a folder" / entry.file
        (warcinfo, _), *page_records = read_warc_records(file)
        assert (warcinfo["WARC-Filename"], len(page_records)) == (
            entry.file,
            entry.records,
        )
        assert hashlib.sha256(file.read_bytes()).hexdigest() == entry.sha256
        assert entry.bytes <= 5000 or entry.records == 1
        records += page_records
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert [
        headers.get("WARC-Page-ID", "None") for headers in headers_by_id.values()
    ] == [str(p[0]) for p in sort_pages(PAGES)]
    for headers, block in records:
        assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{sha1(block)}",
        )
        response = headers_by_id[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ]
        assert (response["WARC-Type"], response["WARC-Payload-Digest"]) == (
            "response",
            headers["WARC-Payload-Digest"],
        )


def test_files_roll_by_compressed_size_by_default(spark, tmp_path):
    def write_and_get_sizes(dir_name, make_html):
        pages_df = make_dataframe(
            spark,
            "pages",
            [(page_id, None, make_html(page_id)) for page_id in range(100)],
        )
        return [
            entry.bytes
            for entry in sorted(
                write_warc(pages_df, str(tmp_path / dir_name)).collect()
            )
        ]

    *rolled_sizes, last_size = write_and_get_sizes(
        "noise", lambda page_id: random.Random(page_id).randbytes(50_000).hex()
    )
    assert (
        len(rolled_sizes) == 2
        and all(2_000_000 < size <= 2 << 20 for size in rolled_sizes)
        and last_size <= 2 << 20
    )
    assert_rows(
        read_warc(spark, str(tmp_path / "noise")).select("page_id"),
        [(page_id,) for page_id in range(100)],
    )
    assert (
        len(
            write_and_get_sizes("repetitive", lambda page_id: f"{page_id:05d}" * 20_000)
        )
        == 1
    )


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    pages = [(1, "https://example.com/a", "é"), (2, None, "é")]
    (entry,) = write_warc(
        make_dataframe(spark, "pages", pages), str(tmp_path), min_revisit_bytes=3
    ).collect()
    result_df = read_warc(spark, str(tmp_path)).selectExpr(
        "page_id", "url", "string(payload)", "record_type"
    )
    assert_rows(result_df, [(*page, "response") for page in pages])
    with pytest.raises(FileExistsError):
        write_warc(make_dataframe(spark, "pages", []), str(tmp_path))
    (tmp_path / entry.file).write_bytes((tmp_path / entry.file).read_bytes()[:-1])
    with pytest.raises(PythonException, match="listed"):
        read_warc(spark, str(tmp_path)).collect()


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    file_set = FileSet(spark, str(tmp_path))
    with pytest.raises(OSError), file_set.create("pages-00000-00000.warc.gz") as file:
        file.write(b"half")
        raise OSError("the disk is gone")
    assert not list(tmp_path.iterdir())

    with file_set.create("pages-00000-00001.warc.gz") as orphan_file:
        orphan_file.write(b"from a job that failed later")
    with pytest.raises(Exception, match="lost"):
        file_set.commit(
            spark.range(1).select(
                F.raise_error(F.lit("lost")).cast("string").alias("file")
            )
        )
    with pytest.raises(AnalysisException):
        read_warc(spark, str(tmp_path))
    write_warc(make_dataframe(spark, "pages", PAGES[:3]), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 3
