"""Web archives of individually compressed records with a shared dictionary.

A file starts with a skippable frame that holds a Zstandard dictionary built
from its own records; every record is a frame of its own, so any of them can
be read at its offset.  A payload that is archived already is not stored
again: its record only refers to the first one.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.storage import create_file, open_file, saved

# The frame that holds the dictionary, as archive readers expect it.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Records that the dictionary is built from, at the start of each file.
SAMPLE_BYTES = 4 << 20
FILE_BYTES = 1 << 30
# Shorter payloads are stored again; a reference would not be shorter.
MIN_SHARED_BYTES = 100
DATE = "1970-01-01T00:00:00Z"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def archive_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """A response, or a revisit that keeps the response's header but not its payload."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = header + (payload if refers_to is None else b"")
    address = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = record_id(refers_to)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Fields of the record, fields of the response in it, and the payload."""

    def fields(block: bytes) -> dict[str, str]:
        lines = block.decode("utf-8", "surrogatepass").split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines)

    head, _, rest = record.partition(b"\r\n\r\n")
    own = fields(head)
    response, _, payload = rest[: int(own["Content-Length"])].partition(b"\r\n\r\n")
    return own, fields(response), payload


def page_of(identifier: str) -> int | None:
    number = identifier.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


class ArchiveWriter:
    """Writes one file; memory holds the sample for the dictionary, then one record."""

    def __init__(self, out: BinaryIO, sample_bytes: int = SAMPLE_BYTES) -> None:
        self._out, self._sample_bytes = out, sample_bytes
        self._sample: list[bytes] | None = []
        self._held = self.n_records = self.n_bytes = 0

    def add(self, record: bytes) -> None:
        self.n_records += 1
        self.n_bytes += len(record)
        if self._sample is None:
            self._out.write(self._pack(record))
            return
        self._sample.append(record)
        self._held += len(record)
        if self._held >= self._sample_bytes:
            self._begin()

    def _begin(self) -> None:
        """Build the dictionary, then write it and the records held back so far."""
        records, self._sample = self._sample, None
        try:
            words = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 128 << 10] for r in records], k=1024, d=8).as_bytes()
        except zstandard.ZstdError:  # too few or too small records to learn from
            words = b"".join(records)[-DICTIONARY_BYTES:]
        self._out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
        self._pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words)).compress
        for record in records:
            self._out.write(self._pack(record))

    def close(self) -> None:
        if self._sample is not None:
            self._begin()
        self._out.close()


def read_archive(file: BinaryIO, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The records of a file in order, one in memory at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("no dictionary frame at the start of the archive")
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    data = b""
    while data := data or file.read(chunk):
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(chunk)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def first_pages(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload a page with a smaller id has too."""
    html = F.coalesce("html", F.lit(""))
    digests = saved(
        pages.select("page_id", F.unhex(F.sha2(html, 256)).alias("digest")).where(
            (F.octet_length(html) >= min_bytes) & F.col("page_id").isNotNull()
        ),
        "payload-digests",
    )
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = digests.join(firsts, "digest").where("page_id <> refers_to")
    return later.groupBy("page_id", "digest").agg(F.first("refers_to").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_SHARED_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive ``page_id, url, html`` below ``folder``; returns ``path, n_records`` per file.

    Null payloads are empty.  Of records with the same payload of at least
    ``min_bytes``, those with the smallest id are responses and the others
    revisits; rows without an id are always responses.  Only digests are
    compared, and pages move by id at most, so any number of copies is dealt
    out evenly.  Tasks write files of their own names, and only those of tasks
    that succeeded are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, path, writer = [], "", None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if writer is None:
                    path, out = create_file(folder, ".warc.zst")
                    writer = ArchiveWriter(out)
                writer.add(archive_record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers_to))
                if writer.n_bytes >= file_bytes:
                    writer.close()
                    rows.append((path, writer.n_records))
                    writer = None
        if writer is not None:
            writer.close()
            rows.append((path, writer.n_records))
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["path", "n_records"])

    digest = F.unhex(F.sha2(F.coalesce("html", F.lit("")), 256))
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", digest.alias("digest"))
    later = saved(first_pages(pages, min_bytes), "revisits")
    marked = keyed.join(later, ["page_id", "digest"], "left").select("page_id", "url", "html", F.col("refers_to").cast("long"))
    return saved(marked.mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """``page_id, url, payload_bytes, payload_digest, record_type, refers_to, html`` of the listed files.

    A revisit tells the length and digest of the payload that it refers to; its ``html`` is null.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def emit(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, held = [], 0
                with open_file(path) as file:
                    for record in read_archive(file):
                        own, response, payload = parse_record(record)
                        first = own.get("WARC-Refers-To")
                        rows.append(
                            (
                                page_of(own["WARC-Record-ID"]),
                                own["WARC-Target-URI"],
                                int(response["Content-Length"]),
                                own["WARC-Payload-Digest"].removeprefix("sha256:"),
                                own["WARC-Type"],
                                first and page_of(first),
                                None if first else payload.decode("utf-8", "surrogatepass"),
                            )
                        )
                        held += len(record)
                        if held > 4_000_000 or len(rows) >= 5_000:
                            yield emit(rows)
                            rows, held = [], 0
                if rows:
                    yield emit(rows)

    tasks = max(1, min(files.count(), 100_000))
    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return files.repartition(tasks, "path").mapInArrow(read, columns)
