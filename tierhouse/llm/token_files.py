"""Read and write tokenised corpora as compressed, byte- or bit-shuffled binary files.

The token ids of a range of documents are split into fixed-size chunks. Each chunk is transposed into planes, each
holding the same byte (or bit) of every id, and each plane is compressed separately with Zstandard. A chunk index
provides random access to any range of ids. All numbers are little-endian:

    planes of chunk 0, of chunk 1, ...
    document table    one `DOCUMENT_DTYPE` record per document, compressed
    chunk index       an unsigned 64-bit file offset for each plane and for the start and end of the document table
    footer            `FOOTER`
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.llm.arrays import to_binary_array, lengths_to_offsets, iter_row_ranges
from tierhouse.llm.encoding import worker_encoder
from tierhouse.llm.file_sets import (
    FILE_COLUMNS,
    RANGE_BYTES,
    FileSet,
    OutputFile,
    partition_by_range,
    repartition_by_file,
    build_sort_key,
)
from tierhouse.llm.runtime import prepare_python_tasks, working_steps

MAGIC = b"TOKPLAN1"
# Bytes per id, bits per plane, ids per chunk, chunk index offset, and magic bytes.
FOOTER = struct.Struct("<BBIQ8s")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

MANIFEST_COLUMNS = f"{FILE_COLUMNS}, documents long, tokens long"
MAX_TOKENIZER_BYTES = 64 << 20

_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout of a file's token ids: `chunk_ids` per chunk, `id_bytes` per id, in planes of 1 or 8 bits."""

    id_bytes: int
    plane_bits: int
    chunk_ids: int

    @property
    def per_chunk(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk of ids into a matrix with one plane per row, least significant first."""
        byte_planes = (
            ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : self.id_bytes].T
        )
        if self.plane_bits == 8:
            return byte_planes
        return np.packbits(
            np.unpackbits(byte_planes, axis=0, bitorder="little"), axis=1
        )

    def join(self, planes: np.ndarray) -> np.ndarray:
        """Invert `split`. Bit planes are padded to whole bytes, so the result may have up to seven extra ids."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1), axis=0, bitorder="little"
            )
        ids = np.zeros((planes.shape[1], 4), np.uint8)
        for byte_idx, plane in enumerate(planes):
            ids[:, byte_idx] = plane
        return ids.view("<u4").ravel()[: self.chunk_ids]


class TokenFile:
    """Random-access reader for the `documents` and token ids of an open file."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - FOOTER.size
        *layout, index_start, magic = FOOTER.unpack(
            file.read_at(FOOTER.size, footer_start)
        )
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._file = file
        self.planes = PlaneLayout(*layout)
        self._frames = np.frombuffer(
            file.read_at(footer_start - index_start, index_start), "<u8"
        ).tolist()
        self.documents = np.frombuffer(
            self._decompress(*self._frames[-2:]), DOCUMENT_DTYPE
        )
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from `start` to `end` (exclusive), reading only the chunks that contain them."""
        if not 0 <= start < end <= self.offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {end}")
        first_chunk, offset = divmod(start, self.planes.chunk_ids)
        chunks = map(
            self._chunk, range(first_chunk, (end - 1) // self.planes.chunk_ids + 1)
        )
        return np.concatenate(list(chunks))[offset : offset + end - start]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        frames = pairwise(
            self._frames[
                chunk_idx
                * self.planes.per_chunk : (chunk_idx + 1)
                * self.planes.per_chunk
                + 1
            ]
        )
        return self.planes.join(
            np.array(
                [np.frombuffer(self._decompress(*frame), np.uint8) for frame in frames]
            )
        )

    def _decompress(self, start: int, end: int) -> bytes:
        return zstandard.decompress(self._file.read_at(end - start, start))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 17,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write the token ids of each full `text` followed by `end_id`, by ascending `doc_id`, and return the manifest.

    Null text is treated as empty. Null document ids sort last, and ties are broken by a digest of the text.
    Duplicate rows are preserved. `tokenizer_path` is read on the driver and broadcast to the executors.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1 or not 0 <= end_id < 1 << 32:
        raise ValueError(
            "planes have 1 or 8 bits, chunks at least one id, and ids 32 bits at most"
        )
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"a tokenizer of over {MAX_TOKENIZER_BYTES} bytes isn't broadcast"
        )
    spark = docs.sparkSession
    prepare_python_tasks(spark)
    files = FileSet(spark, folder)
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    text = F.coalesce("text", F.lit(""))
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        build_sort_key("doc_id", text).alias("place"),
    )
    with working_steps(spark):
        sizes = keyed_docs.select(
            "place", (F.octet_length("text") + DOCUMENT_DTYPE.itemsize).alias("size")
        )
        sorted_docs = partition_by_range(
            keyed_docs, sizes, range_bytes
        ).sortWithinPartitions("place")
        sorted_docs = sorted_docs.select(
            "range", "doc_id", F.make_valid_utf8("text").alias("text")
        )
        write_partition = partial(
            _write_file,
            files=files,
            tokenizer=tokenizer,
            end_id=end_id,
            plane_bits=plane_bits,
            chunk_ids=chunk_ids,
        )
        files.commit(sorted_docs.mapInArrow(write_partition, MANIFEST_COLUMNS))
    return files.manifest(spark, MANIFEST_COLUMNS)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed file set as one row per document: `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`. A corrupt plane raises an error.
    """
    prepare_python_tasks(spark)
    files = FileSet(spark, folder)
    # An unpartitioned window is safe: the manifest has one row per range, and the number of ranges is bounded.
    start = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    entries = repartition_by_file(
        files.manifest(spark, MANIFEST_COLUMNS).withColumn("start", start)
    )
    return entries.mapInArrow(
        partial(_read_files, files=files),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class _TokenFileWriter:
    def __init__(self, file: OutputFile, layout: PlaneLayout):
        self._file, self._planes = file, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frames = [0]
        self._pending = np.empty(0, np.uint32)

    def add(self, ids: np.ndarray) -> None:
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._planes.chunk_ids:
            self._write_chunk()

    def finish(self, documents: np.ndarray) -> None:
        if len(self._pending):
            self._write_chunk()
        self._write_frame(documents)
        layout = self._planes
        footer = FOOTER.pack(
            layout.id_bytes, layout.plane_bits, layout.chunk_ids, self._file.size, MAGIC
        )
        self._file.write(np.array(self._frames, "<u8").tobytes() + footer)

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._planes.chunk_ids])
        for plane in self._planes.split(chunk):
            self._write_frame(plane)

    def _write_frame(self, values: np.ndarray) -> None:
        self._file.write(self._compressor.compress(values.tobytes()))
        self._frames.append(self._file.size)


def _write_file(
    batches: Iterator[pa.RecordBatch],
    files: FileSet,
    tokenizer: Broadcast,
    end_id: int,
    plane_bits: int,
    chunk_ids: int,
) -> Iterator[pa.RecordBatch]:
    """Write the partition's single range to a token file and yield its manifest entry."""
    if (first_batch := next(batches, None)) is None:
        return
    encoder = worker_encoder(tokenizer.value)
    document_tables = []
    id_bytes = (max(encoder.largest_id, end_id, 1).bit_length() + 7) // 8
    with files.create(f"tokens-{first_batch['range'][0].as_py():05d}.bin") as file:
        writer = _TokenFileWriter(file, PlaneLayout(id_bytes, plane_bits, chunk_ids))
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            writer.add(np.insert(ids, offsets[1:], end_id))
            doc_ids = batch["doc_id"]
            document_tables.append(
                np.rec.fromarrays(
                    [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets) + 1],
                    DOCUMENT_DTYPE,
                )
            )
        documents = np.concatenate(document_tables)
        writer.finish(documents)
    yield file.entry(documents=len(documents), tokens=int(documents["n_tokens"].sum()))


def _read_files(
    entries: Iterator[pa.RecordBatch], files: FileSet
) -> Iterator[pa.RecordBatch]:
    for entry, file in files.open_each(entries):
        token_file = TokenFile(file)
        for start, end in iter_row_ranges(token_file.offsets, _IDS_PER_BATCH):
            documents = token_file.documents[start:end]
            offsets = token_file.offsets[start : end + 1]
            ids = token_file.ids(offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        ids.view(np.uint8), ids.itemsize * (offsets - offsets[0])
                    ).cast(pa.binary()),
                }
            )
