"""WARC archives compressed with Zstandard, one frame per record.

An archive may start with a skippable frame that carries the dictionary of all
later frames, itself plain or compressed. Every record is a frame of its own,
so a reader can start at any record's offset.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.files import create, new_folder, one_task_each, open_file
from cohortflow.llm.staging import staged

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Written pages carry no fetch time of their own.
DATE = "1970-01-01T00:00:00Z"

ARCHIVE_BYTES = 64 << 20
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10
READ_BYTES = 1 << 20


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in [*headers, ("Content-Length", str(len(block)))])]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Header names in lower case; a line that starts with white space continues the one before."""
    headers, name = {}, None
    for line in lines:
        if line[:1] in (b" ", b"\t") and name:
            headers[name] += " " + line.strip().decode()
            continue
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError(f"a header line without a colon: {name[:80]!r}")
        name = name.strip().lower()
        headers[name] = value.strip()
    return headers


def parse_record(data: bytes) -> Record:
    """One record, checked: version, required headers, block length, ending."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ValueError("a frame does not start with a WARC header")
    headers = parse_headers(lines)
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in headers:
            raise ValueError(f"a record lacks {name}")
    length = headers["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"record {headers['warc-record-id']} is not as long as it says")
    return Record(headers, rest[:-4])


class ArchiveWriter:
    """Writes records to one archive; its first records train the dictionary."""

    def __init__(self, stream):
        self.stream, self.waiting, self.size, self.compressor = stream, [], 0, None

    def add(self, record: bytes) -> None:
        if self.compressor:
            self.stream.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting)
        except zstandard.ZstdError:  # too few or too small records: the archive has no dictionary
            self.compressor = zstandard.ZstdCompressor(write_content_size=True)
        else:
            data = zstandard.ZstdCompressor().compress(trained.as_bytes())
            self.stream.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            self.compressor = zstandard.ZstdCompressor(dict_data=trained, write_content_size=True)
        waiting, self.waiting = self.waiting, []
        for record in waiting:
            self.add(record)

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.stream.close()


def read_archive(stream) -> Iterator[Record]:
    """The records of an archive in order, in bounded memory beside the record at hand."""
    dictionary, data = None, stream.read(8)
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        (length,) = struct.unpack("<I", data[4:])
        raw = stream.read(length)
        if len(raw) != length:
            raise ValueError("the dictionary frame is cut off")
        if raw.startswith(ZSTD_FRAME):
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, data = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_FULLDICT), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while data or (data := stream.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield parse_record(b"".join(parts))


def http_block(payload: bytes, length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + payload


def page_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, revisits: bool) -> bytes:
    """A response with its payload, or a revisit with only the HTTP header of the payload it repeats."""
    headers = [
        ("WARC-Type", "revisit" if revisits else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if revisits:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{first_id}>")]
    return record_bytes(headers, http_block(b"" if revisits else payload, len(payload)))


def write_pages(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and list the archives: ``(path, n_records)``.

    A null html is an empty payload. Of equal payloads of at least
    ``revisit_bytes`` bytes the smallest ``page_id`` is written as response
    and the others as revisits of it. Rows that share that smallest id are all
    responses, and so are rows without an id if no equal payload has one.
    """
    folder = new_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = writer = None
        count = 0
        for batch in batches:
            ids, firsts = batch["page_id"].astype("Int64"), batch["first_id"].astype("Int64")
            for page_id, url, html, first_id in zip(ids, batch["url"], batch["html"], firsts, strict=True):
                page_id, first_id = (None if pd.isna(x) else int(x) for x in (page_id, first_id))
                if writer is None:
                    path, stream = create(folder, ".warc.zst")
                    writer, count = ArchiveWriter(stream), 0
                writer.add(page_record(page_id, url, bytes(html), first_id, first_id is not None and first_id != page_id))
                count += 1
                if stream.tell() >= ARCHIVE_BYTES:
                    writer.close()
                    writer = None
                    yield pd.DataFrame({"path": [path], "n_records": [count]})
        if writer is not None:
            writer.close()
            yield pd.DataFrame({"path": [path], "n_records": [count]})

    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    repeats = (
        rows.where(F.octet_length("html") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first_id")
    )
    rows = rows.join(repeats, "digest", "left").select("page_id", "url", "html", "first_id")
    return staged(rows.mapInPandas(write, "path string, n_records long"))


def page_id_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_pages(archives: DataFrame) -> DataFrame:
    """What the archives hold per page: ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)``.

    A response's payload is checked against its length and digest headers; a
    revisit states both of the payload that it repeats.
    """

    def page(record: Record) -> tuple:
        headers, (head, _, payload) = record.headers, record.block.partition(b"\r\n\r\n")
        length = int(parse_headers(head.split(b"\r\n")[1:])["content-length"])
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if headers["warc-type"] == "response" and (len(payload) != length or digest_of(payload) != digest):
            raise ValueError(f"the payload of {headers['warc-record-id']} is not what its headers say")
        return (
            page_id_of(headers["warc-record-id"]), length, digest, headers["warc-type"],
            page_id_of(headers.get("warc-refers-to")), headers["warc-target-uri"],
        )

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, expected in zip(batch["path"], batch["n_records"], strict=True):
                with open_file(path) as stream:
                    rows = [page(record) for record in read_archive(stream)]
                if len(rows) != expected:
                    raise ValueError(f"{path} has {len(rows)} records instead of {expected}")
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return one_task_each(archives).mapInPandas(read, schema)
