"""Test token IDs against the reference tokenizer and round-trip them through the token file format."""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows
from tests.llm.corpora import make_dataframe, generate_text, read_rows
from tierhouse.llm.encoding import Encoder
from tierhouse.llm.jobs import TOKENIZER, token_file_round_trip
from tierhouse.llm.token_files import (
    PlaneLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)

FRAGMENTS = [
    *"   \n\t\r\x00\x1c\x85\xa0  　<'é—1.,)😀",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
    "<|end",
]


def get_tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def both_encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, remembered_bytes=500), Tokenizer.from_str(
        tokenizer_json
    )


def build_expected_token_rows(documents: list[tuple], end_id: int) -> list[tuple]:
    """Return each document's ID, start offset, token count and serialized token IDs."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = []
    start = 0
    documents = [(doc_id, text or "") for doc_id, text, *_ in documents]
    documents.sort(
        key=lambda row: (
            row[0] is None,
            row[0],
            hashlib.sha256(row[1].encode()).digest(),
        )
    )
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        rows.append(
            (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        start += len(token_ids)
    return rows


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_cached_fragment_encoding_matches_full_text_tokenization(both_encoders, texts):
    encoder, tokenizer = both_encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_splits_token_ids_into_byte_or_bit_planes():
    token_ids = np.array([0x0102, 0x0304, 0x8001], np.uint32)
    assert PlaneLayout(2, 8, 3).split(token_ids).tolist() == [[2, 4, 1], [1, 3, 0x80]]
    bits = np.unpackbits(PlaneLayout(2, 1, 3).split(token_ids), axis=1)[:, :3]
    assert bits.tolist() == [(token_ids >> bit & 1).tolist() for bit in range(16)]


def test_round_trip_job_matches_reference_tokenizer(spark, corpus):
    expected = [
        (*row, zlib.crc32(token_bytes))
        for *row, token_bytes in build_expected_token_rows(
            read_rows(corpus, "documents"), 0
        )
    ]
    assert_rows(token_file_round_trip(spark, corpus), expected)


@pytest.mark.parametrize(("plane_bits", "end_id"), [(8, 2**32 - 1), (1, 50_256)])
def test_token_ids_round_trip_across_files_and_chunks(
    spark, tmp_path, plane_bits, end_id
):
    documents = [
        (i * 3**30, generate_text(i, i % 7 * 20)) for i in range(-20, 20)
    ] + [(None, None)]
    docs_df = make_dataframe(spark, "documents", documents)
    expected = build_expected_token_rows(documents, end_id)
    manifest_df = write_token_files(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(),
        end_id,
        plane_bits,
        101,
        range_bytes=3000,
    )
    assert manifest_df.count() > 3
    assert_rows(read_token_files(spark, str(tmp_path)), expected)

    content = (tmp_path / "tokens-00000.bin").read_bytes()
    token_bytes = b"".join(row[-1] for row in expected)
    # Deliberately corrupt the first plane; reads of later chunks must not depend on it.
    corrupted_file = TokenFile(
        pa.BufferReader(content[:12] + bytes([content[12] ^ 1]) + content[13:])
    )
    assert corrupted_file.ids(150, 404).tobytes() == token_bytes[4 * 150 : 4 * 404]
    with pytest.raises(zstandard.ZstdError):
        corrupted_file.ids(0, 1)
