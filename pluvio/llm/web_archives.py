"""Web archives in ZIP packages: write WARC records, find them and read them by range.

A package holds its WARC file and an index of the records as *stored* members, so
a record's bytes lie at a known place of the package.  Readers parse the ZIP's
central directory, in its ZIP64 form where sizes or places need it, and then
read single records; nothing is extracted.  Every record is compressed alone.
"""

from __future__ import annotations

import gzip
import json
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.shared_files import new_file, open_file
from pluvio.session import run_folder, stored_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Stands for "see the ZIP64 field" in 32-bit and 16-bit fields.
_FULL, _FULL_COUNT = 0xFFFFFFFF, 0xFFFF
_DATE = "1980-01-01T00:00:00Z"


# --- ZIP packages -----------------------------------------------------------


class PackageWriter:
    """Writes stored members to a stream that can't seek; sizes follow in descriptors."""

    def __init__(self, out):
        self._out, self._at, self._members = out, 0, []

    def _write(self, data: bytes) -> None:
        self._out.write(data)
        self._at += len(data)

    def member(self, name: str, chunks) -> None:
        start, raw, size, crc = self._at, name.encode(), 0, 0
        # Version 4.5, sizes in a descriptor, names in UTF-8, stored, 1980-01-01; a
        # ZIP64 field makes the descriptor's sizes 64 bits wide.
        extra = struct.pack("<HHQQ", 1, 16, 0, 0)
        self._write(struct.pack("<4sHHHHHIIIHH", b"PK\3\4", 45, 0x808, 0, 0, 33, 0, _FULL, _FULL, len(raw), len(extra)) + raw + extra)
        for chunk in chunks:
            self._write(chunk)
            size, crc = size + len(chunk), zlib.crc32(chunk, crc)
        self._write(struct.pack("<4sIQQ", b"PK\7\x08", crc, size, size))
        self._members.append((raw, start, size, crc))

    def close(self) -> None:
        start = self._at
        for raw, at, size, crc in self._members:
            extra = struct.pack("<HHQQQ", 1, 24, size, size, at)
            head = struct.pack("<4sHHHHHHIIIHHHHHII", b"PK\1\2", 45, 45, 0x808, 0, 0, 33, crc, _FULL, _FULL, len(raw), len(extra), 0, 0, 0, 0, _FULL)
            self._write(head + raw + extra)
        size, n, end = self._at - start, len(self._members), self._at
        self._write(struct.pack("<4sQHHIIQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, n, n, size, start))
        self._write(struct.pack("<4sIQI", b"PK\6\7", 0, end, 1))
        self._write(struct.pack("<4sHHHHIIH", b"PK\5\6", 0, 0, _FULL_COUNT, _FULL_COUNT, _FULL, _FULL, 0))


def _range(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Place and size of the data of each stored member of a ZIP package.

    ``file`` can be read by ranges; packages with or without ZIP64 records and
    with a comment at the end are understood.  Compressed members are left out.
    """
    file.seek(0, 2)
    length = file.tell()
    tail_at = max(0, length - 22 - 0xFFFF - 20)
    tail = _range(file, tail_at, length - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if _FULL_COUNT == count or _FULL in (size, start):
        _, _, at, _ = struct.unpack_from("<4sIQI", tail, end - 20)
        count, size, start = struct.unpack_from("<QQQ", _range(file, at, 56), 32)
    directory, at, found = _range(file, start, size), 0, {}
    for _ in range(count):
        method, packed, full, names, extras, comment, place = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of the full fields, in this order
                values = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(values) if full == _FULL else full
                packed = next(values) if packed == _FULL else packed
                place = next(values) if place == _FULL else place
            extra = extra[4 + width :]
        if method == 0:
            own_names, own_extras = struct.unpack("<26xHH", _range(file, place, 30))
            found[name] = (place + 30 + own_names + own_extras, packed)
        at += 46 + names + extras + comment
    return found


# --- WARC records -----------------------------------------------------------


def warc_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record; a revisit keeps the HTTP head but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": " ".join((uri or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def parse_record(data: bytes) -> dict:
    """Fields of one compressed response or revisit record, and its payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = _fields(head)
    http_head, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return {
        "record_id": warc["warc-record-id"].strip("<>"),
        "uri": warc["warc-target-uri"],
        "record_type": warc["warc-type"],
        "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": int(_fields(http_head)["content-length"]),
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha256:"),
        "payload": None if warc["warc-type"] == "revisit" else payload,
    }


# --- Spark jobs -------------------------------------------------------------


def write_archives(pages: DataFrame, least_revisit_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to packages; returns their addresses (path).

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with
    the smallest page_id keeps the payload and the others refer to it.  A null
    html is an empty payload.  Record ids are ``urn:page:<page_id>``; a page_id
    that occurs several times with one payload gives several equal records.
    """
    folder = run_folder(pages.sparkSession, "web_archives") + "/files"
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("page_id").alias("number"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    same = (
        pages.select("page_id", F.sha2(payload, 256).alias("same"), F.length(payload).alias("bytes"))
        .where(F.col("bytes") >= least_revisit_bytes)
        .groupBy("same")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    linked = rows.join(same, F.col("digest") == F.col("same"), "left")
    refers_to = F.when(F.col("first") != F.col("number"), F.concat(F.lit("urn:page:"), F.col("first").cast("string")))
    records = linked.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: list[str] = []

        def chunks() -> Iterator[bytes]:
            at = 0
            for batch in batches:
                for page_id, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                    data = warc_record(f"urn:page:{page_id}", url, html, digest, first)
                    index.append(json.dumps({"offset": at, "length": len(data)}))
                    at += len(data)
                    yield data

        with new_file(folder, "pages.wacz") as (out, path):
            package = PackageWriter(out)
            package.member(ARCHIVE, chunks())
            package.member(INDEX, ["\n".join(index).encode()])
            package.close()
        if index:
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored_table(records.mapInArrow(write, "path string"), "web_archives")


def locate_records(packages: DataFrame) -> DataFrame:
    """Place of every record in ``packages`` (path): path, start and length in the package."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as file:
                    members = stored_members(file)
                    archive = members[ARCHIVE][0]
                    entries = [json.loads(x) for x in _range(file, *members[INDEX]).splitlines()]
                starts = [archive + e["offset"] for e in entries]
                yield pa.RecordBatch.from_pydict({"path": [path] * len(entries), "start": starts, "length": [e["length"] for e in entries]})

    return packages.select("path").repartition(max(1, packages.count()), "path").mapInArrow(locate, "path string, start long, length long")


RECORD = "record_id string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def read_records(places: DataFrame) -> DataFrame:
    """Read the records at ``places`` (path, start, length), each by its own range."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            rows = batch.to_pylist()
            for at in range(0, len(rows), 500):
                found, opened, file = [], None, None
                for r in rows[at : at + 500]:
                    if r["path"] != opened:
                        if file:
                            file.close()
                        opened, file = r["path"], open_file(r["path"])
                    found.append(parse_record(_range(file, r["start"], r["length"])))
                file.close()
                yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], types.get(n, pa.string())) for n in names], names)

    return places.select("path", "start", "length").mapInArrow(read, RECORD)
