"""Token ids in binary files from which single documents can be read.

A file is a series of independent zstandard frames, one for each document, and any
zstandard tool can decompress it. Each document's frame holds its ids as
little-endian unsigned 32-bit integers. The file ends with

* one frame with the ids of the documents (8 bytes each, then one byte each that
  is 1 unless the id is null),
* a skippable frame with a seek table: for each document frame its stored length,
  plain length and the CRC-32 of its plain bytes, then the length of the frame
  before and the number of documents.

Spark's text writer writes the files, one frame a line. The line end is an empty
skippable frame, so it is part of the format and not of the data.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import library_encoder

FRAME_END = "P*M\x18\0\0\0\0"
_TABLE_MAGIC = 0x184D2A5E
_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("check", "<u4")])
_FOOTER = struct.Struct("<II")
_LEVEL = 3


def _frames(documents: Iterable[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The frames of one file."""
    compressor = zstandard.ZstdCompressor(level=_LEVEL)
    ids, entries = [], []
    for doc_id, plain in documents:
        frame = compressor.compress(plain)
        ids.append(doc_id)
        entries.append((len(frame) + len(FRAME_END), len(plain), zlib.crc32(plain)))
        yield frame
    if not ids:
        return
    names = np.array([i or 0 for i in ids], dtype="<i8").tobytes() + bytes(i is not None for i in ids)
    names_frame = compressor.compress(names)
    yield names_frame
    table = np.array(entries, dtype=_ENTRY).tobytes() + _FOOTER.pack(len(names_frame) + len(FRAME_END), len(ids))
    yield struct.pack("<II", _TABLE_MAGIC, len(table)) + table


def seek_table(content: bytes) -> tuple[list[int | None], np.ndarray]:
    """The document ids of a file, and the place, lengths and checksum of each document's frame."""
    end = len(content) - len(FRAME_END)
    names_length, count = _FOOTER.unpack_from(content, end - _FOOTER.size)
    start = end - _FOOTER.size - count * _ENTRY.itemsize
    entries = np.frombuffer(content, dtype=_ENTRY, count=count, offset=start)
    names_end = start - 8
    names = zstandard.ZstdDecompressor().decompress(content[names_end - names_length:names_end - len(FRAME_END)])
    ids = np.frombuffer(names, dtype="<i8", count=count).tolist()
    return [i if known else None for i, known in zip(ids, names[8 * count:], strict=True)], entries


def documents_in(content: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, tokens before it in the file, its id bytes); only frames of ``wanted`` are decompressed.

    Raises ValueError if a frame doesn't match its checksum.
    """
    ids, entries = seek_table(content)
    stored = entries["stored"].astype(np.int64)
    places = (np.cumsum(stored) - stored).tolist()
    plain = entries["plain"].astype(np.int64)
    before = ((np.cumsum(plain) - plain) // 4).tolist()
    decompressor = zstandard.ZstdDecompressor()
    for doc_id, place, length, start, check in zip(ids, places, stored.tolist(), before, entries["check"].tolist(),
                                                   strict=True):
        if wanted is None or doc_id in wanted:
            data = decompressor.decompress(content[place:place + length - len(FRAME_END)])
            if zlib.crc32(data) != check:
                raise ValueError(f"damaged frame of document {doc_id}")
            yield doc_id, start, data


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, files: int) -> None:
    """Write the ids of ``documents`` (doc_id, text) in ascending doc_id order to at most ``files`` new files.

    ``end_id`` follows every document. A null text is empty, a null doc_id comes first, and
    repeated rows are all written. A table without rows gives files without documents.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file)

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_texts(batch.column(1).to_pylist()),
                                       strict=True):
                    yield doc_id, ids + end

        for frame in _frames(encoded()):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(files, "doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(encode, "frame binary")
     .select(F.col("frame").cast("string").alias("value"))
     .write.text(path, lineSep=FRAME_END))


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.filter("length > 0").select("path", "content")


def read_token_files(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """Documents of token files: file, doc_id, start (tokens before it in its file) and ids (packed bytes).

    With ``wanted``, only the frames of those documents are decompressed.
    """
    chosen = None if wanted is None else set(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path_, content in zip(batch.column(0), batch.column(1), strict=True):
                name = path_.as_py()
                for doc_id, start, ids in documents_in(content.as_py(), chosen):
                    yield pa.RecordBatch.from_pydict({"file": [name], "doc_id": pa.array([doc_id], pa.int64()),
                                                      "start": [start], "ids": pa.array([ids], pa.binary())})
    return _files(spark, path).mapInArrow(read, "file string, doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document in ascending doc_id order of its place: doc_id, start (tokens of all documents
    before it), n_tokens and ids_crc32, each checked against the decompressed ids."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                ids, entries = seek_table(content.as_py())
                yield pa.RecordBatch.from_pydict({"file": [name.as_py()], "first": pa.array(ids[:1], pa.int64()),
                                                  "tokens": [int(entries["plain"].sum(dtype=np.int64)) // 4]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = [(doc_id, start, len(ids) // 4, zlib.crc32(ids))
                        for doc_id, start, ids in documents_in(content.as_py())]
                columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(rows)), *columns],
                                                 ["file", "doc_id", "at", "n_tokens", "ids_crc32"])

    files = _files(spark, path)
    # One row for each file.
    order = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (files.mapInArrow(totals, "file string, first long, tokens long")
               .select("file", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before")))
    documents = files.mapInArrow(digest, "file string, doc_id long, at long, n_tokens long, ids_crc32 long")
    return (documents.join(offsets, "file")
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))
