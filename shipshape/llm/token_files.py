"""Token ids of a corpus in seekable zstandard files.

A file is a row of independent zstandard frames, one per document, holding its ids
as little-endian unsigned 32-bit integers. Two skippable frames follow: the documents'
ids, and the seek table of the public zstandard seekable format with each frame's
compressed size, size and checksum. Any zstandard tool can decompress the file, and a
reader that wants a few documents fetches and decompresses only their frames.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.tables import stored
from shipshape.llm.tokens import in_slices, word_encoder
from shipshape.session import range_partitions

SKIPPABLE_DOCUMENTS = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEK_TABLE_END = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
#: Stands for a document without an id.
NO_ID = -(2**63)

ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes one document per frame to an open binary file."""

    def __init__(self, out, level: int = 3):
        self.out = out
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.entries.append((len(frame), len(ids), _checksum(ids)))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.tokens += len(ids) // 4

    def finish(self) -> None:
        names = np.array(self.doc_ids, dtype="<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_DOCUMENTS, len(names)) + names)
        table = np.array(self.entries, dtype=ENTRY).tobytes()
        table += struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEK_TABLE_END)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table)) + table)


class FrameReader:
    """Reads single documents of a file that ``FrameWriter`` wrote.

    ``source`` is a seekable binary file of ``size`` bytes.
    """

    def __init__(self, source, size: int):
        self.source = source
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEK_TABLE_END:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - count * ENTRY.itemsize - 8 - count * 8)
        self.doc_ids = np.frombuffer(source.read(count * 8), "<i8")
        source.seek(size - 9 - count * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.tokens_before = np.concatenate([[0], np.cumsum(self.entries["size"] // 4, dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, k: int) -> bytes:
        """The packed ids of the file's ``k``-th document; raises if they are damaged."""
        self.source.seek(int(self.starts[k]))
        packed, size, checksum = self.entries[k].tolist()
        data = self.decompressor.decompress(self.source.read(packed), max_output_size=max(size, 1))
        if len(data) != size or _checksum(data) != checksum:
            raise ValueError(f"document {k} of the file is damaged")
        return data


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all texts of ``docs`` (doc_id, text) below ``folder``.

    Documents are written in ascending ``doc_id`` order (nulls first, equal ids by
    text), each as its ids by the word-level ``tokenizer`` file plus ``end_id``; a
    null or empty text is the end id alone. ``folder`` must be shared storage that
    pyarrow can write. Returns a row per file: part (its place in the order), path,
    size in bytes, documents and tokens. A repeated task writes a file of its own, so
    files without a row here are leftovers of failed attempts.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder = end = writer = None
        for batch in batches:
            if writer is None:
                encoder = word_encoder(tokenizer, keeps_space=False)
                end = np.array([end_id], dtype="<u4").tobytes()
                files, root = pafs.FileSystem.from_uri(folder)
                files.create_dir(root, recursive=True)
                path = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}.zst"
                out = files.open_output_stream(path, compression=None)
                writer = FrameWriter(out)
            ids = batch.column(0).to_pylist()
            for first, texts in in_slices(batch.column(1).to_pylist()):
                for doc_id, packed in zip(ids[first:first + len(texts)], encoder.encode(texts), strict=True):
                    writer.add(doc_id, packed + end)
        if writer is not None:
            writer.finish()
            size = out.tell()
            out.close()
            name = f"{folder.rstrip('/')}/{path.rsplit('/', 1)[1]}"
            yield pa.record_batch([[task.partitionId()], [name], [size], [len(writer.entries)], [writer.tokens]],
                                  names=["part", "path", "size", "documents", "tokens"])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(range_partitions(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, "part long, path string, size long, documents long, tokens long"),
                  "token-files")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read files listed by ``write_token_files``: a row per document.

    Returns doc_id, start (tokens of all documents before it), n_tokens (with the end
    id) and ids_crc32 (CRC-32 of its packed ids).
    """
    # One row per file, as many as there were partitions: small enough to number here.
    listed = sorted((r["part"], r["path"], r["size"], r["tokens"]) for r in files.collect())
    starts = np.concatenate([[0], np.cumsum([x[3] for x in listed], dtype=np.int64)]).tolist()
    rows = [(path, size, start) for (_, path, size, _), start in zip(listed, starts, strict=False)]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = pafs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    reader = FrameReader(source, row["size"])
                    sums = [zlib.crc32(reader.ids(k)) for k in range(len(reader.entries))]
                named = reader.doc_ids != NO_ID
                yield pa.record_batch([
                    pa.array(reader.doc_ids, mask=~named), pa.array(row["start"] + reader.tokens_before[:-1]),
                    pa.array((reader.entries["size"] // 4).astype(np.int64)), pa.array(sums, pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(rows, "path string, size long, start long").repartition(max(1, len(rows)))
    return table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
