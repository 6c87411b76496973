"""Test ingestion of CSV files and raw CSV text. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import strategies as st

from tests.archives import D1, write_archive
from tests.comparison import assert_rows
from tierhouse.jobs.store_files import store_file_health
from tierhouse.plans.model import ORDERS, PRODUCTS
from tierhouse.plans.store_files import StoreFiles
from tierhouse.sources.archive import Archive
from tierhouse.sources.feeds import FEEDS

SPECIAL_CHAR_TEXT = st.text(alphabet=' ,"\\#;\t\n\raé🙂', max_size=6)


def test_health_report_includes_header_only_store_file(spark, tmp_path):
    header = ",".join(FEEDS["produto"])
    lines = [
        ("empty", 1, header),
        ("full", 1, header),
        ("full", 2, "1,2,Bola,x"),
        ("full", 3, "1,2"),
    ]
    archive_dir = write_archive(
        tmp_path,
        csv_lines=[
            (file_name, line_no, "produto", text, D1)
            for file_name, line_no, text in lines
        ],
    )
    assert_rows(
        store_file_health(spark, archive_dir).drop("entity"),
        [("empty", 0, 0, 0, None), ("full", 2, 1, 0, 3)],
    )


def test_quarantined_lines_preserve_raw_text(spark, warehouse, odd_archive):
    store_files = StoreFiles(warehouse, ORDERS)
    store_files.load_good_lines(Archive(spark, odd_archive).rows("csv_lines"))
    rejected_df = (
        store_files.quarantine.read()
        .filter("line_no IN (5, 7)")
        .select("line_text", "reject_reason")
    )
    assert_rows(rejected_df, [("", "shape"), ("1,2023-02-30,SP,1", "type")])


def test_rejected_file_is_reported_with_first_invalid_line(
    spark, warehouse, odd_archive
):
    store_files = StoreFiles(warehouse, PRODUCTS)
    store_files.load_whole_files(Archive(spark, odd_archive).rows("csv_lines"))
    assert_rows(
        store_files.rejected_files.read(), [("b/produto.csv", 3, "", "shape", 2)]
    )
