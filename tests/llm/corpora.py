"""Helpers for building small test corpora. All words, addresses and pages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

SYLLABLES = {
    "north": "ka ki ku sk ør yn hv ål an".split(),
    "south": "la li lo ña ci ón ez ue an".split(),
    "east": "ша чи ко ри на ве то му".split(),
}


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate deterministic text in a synthetic language. Different seeds give unrelated texts."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows)).repartition(
        num_partitions
    )


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all four tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty or very long text, duplicates, and reused or extreme ids."""
    return [
        (None, None, None, None),
        (None, generate_text("no id", 60), "north", "web"),
        (-1, None, "north", "web"),
        (-2, "", "south", None),
        (-3, " \t\r\n\n ", None, "web"),
        (-4, "12 34 !!! ---", "south", "figures"),
        (-5, generate_text("twice", 70, "south"), "south", "books"),
        (-5, generate_text("twice", 70, "south"), "south", "books"),
        (-6, generate_text("same id", 50), "north", "Web"),
        (-6, generate_text("other text", 50), "north", "é"),
        (-7, "ÀB çD İ 😀 \x00 ẞ x <|endoftext|>", None, None),
        (-(2**63), generate_text("least", 9), "north", "web"),
        (2**63 - 1, generate_text("long", 60_000), "north", "books"),
        (-8, "z" * 50_000, None, "books"),
    ]
