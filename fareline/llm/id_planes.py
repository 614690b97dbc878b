"""Token ids in plane-shuffled binary files.

Ids of one document after the other fill blocks of a fixed size.  A block is
transposed into planes: all lowest bytes, then all second bytes, and so on
(or single bits).  Planes hold like values, so zstandard packs them well; the
upper ones nearly vanish.  A file is

    planes of block 0, planes of block 1, ...   each compressed by itself
    document table                              doc_id, n_tokens, in file order
    block index                                 offset, n_ids, sizes of the planes
    footer                                      offsets of both tables, magic

so a reader finds any block without reading the others.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.encoders import encoder
from fareline.llm.storage import create_file, open_file, saved

MAGIC = b"IDPLANE1"
FOOTER = struct.Struct("<QQ8s")
BLOCK_IDS = 1 << 16
# A file is closed when it holds this many ids, so no file or document table grows without bound.
FILE_IDS = 1 << 26
# Readers hold the list of a file's documents whole.
FILE_DOCUMENTS = 1 << 20


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The planes of unsigned 32-bit ids, lowest first: 4 of bytes or 32 of bits."""
    octets = ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [plane.tobytes() for plane in octets.T]
    return [np.packbits(plane).tobytes() for plane in np.unpackbits(octets, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    octets = np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
    if len(planes) == 32:
        bits = np.unpackbits(octets, axis=0, count=n_ids)
        octets = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").reshape(-1)


class PlaneWriter:
    """Writes one file; memory holds one block and the document table."""

    def __init__(self, out: BinaryIO, block_ids: int = BLOCK_IDS, plane_bits: int = 8) -> None:
        self._out, self._block_ids, self._plane_bits = out, block_ids, plane_bits
        self._pack = zstandard.ZstdCompressor(level=3).compress
        self._pending = bytearray()
        self._documents: list[tuple[int | None, int]] = []
        self._blocks: list[tuple[int, int, list[int]]] = []
        self._offset = 0
        self.n_ids = 0

    @property
    def n_documents(self) -> int:
        return len(self._documents)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._documents.append((doc_id, len(ids) // 4))
        self.n_ids += len(ids) // 4
        self._pending += ids
        size = 4 * self._block_ids
        if len(self._pending) >= size:
            whole = len(self._pending) // size * size
            for at in range(0, whole, size):
                self._write_block(self._pending[at : at + size])
            del self._pending[:whole]

    def _put(self, data: bytes) -> int:
        self._out.write(data)
        self._offset += len(data)
        return len(data)

    def _write_block(self, ids: bytes) -> None:
        start = self._offset
        sizes = [self._put(self._pack(plane)) for plane in to_planes(np.frombuffer(bytes(ids), "<u4"), self._plane_bits)]
        self._blocks.append((start, len(ids) // 4, sizes))

    def _write_table(self, columns: dict[str, pa.Array]) -> int:
        table, sink, start = pa.table(columns), pa.BufferOutputStream(), self._offset
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        self._put(self._pack(sink.getvalue().to_pybytes()))
        return start

    def close(self) -> None:
        if self._pending:
            self._write_block(self._pending)
        ids, counts = zip(*self._documents) if self._documents else ((), ())
        documents = self._write_table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
        starts, n_ids, sizes = zip(*self._blocks) if self._blocks else ((), (), ())
        index = self._write_table(
            {"offset": pa.array(starts, pa.int64()), "n_ids": pa.array(n_ids, pa.int64()), "sizes": pa.array(sizes, pa.list_(pa.int64()))}
        )
        self._put(FOOTER.pack(documents, index, MAGIC))
        self._out.close()


class PlaneReader:
    """Reads one file; ``block`` gives any block, ``documents`` all documents in order."""

    def __init__(self, file) -> None:
        self._file = file
        self._unpack = zstandard.ZstdDecompressor().decompress
        size = file.size()
        documents, index, magic = FOOTER.unpack(self._read(size - FOOTER.size, FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a file of id planes")
        self._documents = self._table(documents, index)
        self._blocks = self._table(index, size - FOOTER.size).to_pylist()

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)

    def _table(self, start: int, end: int) -> pa.Table:
        # Streams of unknown length declare no size to the decompressor; these frames do.
        return pa.ipc.open_stream(self._unpack(self._read(start, end - start))).read_all()

    @property
    def n_blocks(self) -> int:
        return len(self._blocks)

    def block(self, k: int) -> np.ndarray:
        at = self._blocks[k]
        data, planes, start = self._read(at["offset"], sum(at["sizes"])), [], 0
        for size in at["sizes"]:
            planes.append(self._unpack(data[start : start + size]))
            start += size
        return from_planes(planes, at["n_ids"])

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        blocks, pending = iter(range(self.n_blocks)), np.empty(0, "<u4")
        for batch in self._documents.to_batches(max_chunksize=10_000):
            for doc_id, n in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist()):
                parts, have = [pending], len(pending)
                while have < n:
                    parts.append(self.block(next(blocks)))
                    have += len(parts[-1])
                joined = np.concatenate(parts) if len(parts) > 1 else pending
                yield doc_id, joined[:n]
                pending = joined[n:]


def write_id_planes(
    documents: DataFrame,
    tokenizer: str,
    folder: str,
    end_id: int | None = None,
    block_ids: int = BLOCK_IDS,
    plane_bits: int = 8,
    file_ids: int = FILE_IDS,
) -> DataFrame:
    """Encode ``doc_id, text`` into files below ``folder``, in ascending ``doc_id`` order.

    Returns one row per file: ``path, n_documents, n_ids, start`` (ids in all
    files before it).  Null texts count as empty; documents without an id come
    first; rows that share an id follow each other by text.  An empty table
    gives no file.  Tasks take ranges of ``doc_id`` and write under names of
    their own, so a repeated task leaves the others' files alone, and only
    files of tasks that succeeded are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer).ids
        end = b"" if end_id is None else struct.pack("<I", end_id)
        partition, rows, path, writer = TaskContext.get().partitionId(), [], "", None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if writer is None:
                    path, out = create_file(folder, ".planes")
                    writer = PlaneWriter(out, block_ids, plane_bits)
                writer.add(doc_id, encode(text or "") + end)
                if writer.n_ids >= file_ids or writer.n_documents >= FILE_DOCUMENTS:
                    writer.close()
                    rows.append((partition, len(rows), path, writer.n_documents, writer.n_ids))
                    writer = None
        if writer is not None:
            writer.close()
            rows.append((partition, len(rows), path, writer.n_documents, writer.n_ids))
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["task", "part", "path", "n_documents", "n_ids"])

    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    files = saved(ordered.mapInArrow(write, "task long, part long, path string, n_documents long, n_ids long"), "plane-files")
    # One row per file of some hundred megabytes: few enough for a single running total.
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_ids").over(before), F.lit(0))
    return files.select("path", "n_documents", "n_ids", start.alias("start"))


def read_id_planes(files: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before; the checksum is over the
    ids as little-endian unsigned 32-bit integers, which ``ids`` holds as bytes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

        def emit(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows, held = [], 0
                with open_file(path) as file:
                    for doc_id, ids in PlaneReader(file).documents():
                        data = ids.tobytes()
                        rows.append((doc_id, start, len(ids), zlib.crc32(data), data))
                        start, held = start + len(ids), held + len(data)
                        if held > 4_000_000 or len(rows) >= 5_000:
                            yield emit(rows)
                            rows, held = [], 0
                if rows:
                    yield emit(rows)

    listed = saved(files.select("path", "start"), "plane-starts")
    tasks = max(1, min(listed.count(), 100_000))
    return listed.repartition(tasks, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    )
