"""Web archives packaged in ZIP files, read by ranges.

A package holds ``archive/data.warc.gz``, WARC records that are each a gzip
member of their own, and ``indexes/index.cdx``, one JSON line per record with
its place. Both are stored without ZIP compression, so a record is found and read
inside the package without unpacking it: the reader takes the end of the file,
follows the central directory (or the ZIP64 one beyond 4 GB or 65,535 members)
to the members, and then reads only the bytes it needs.

Of pages with equal payloads, the one with the largest id is stored in full and
the others as revisits of it. A null payload is empty, and empty payloads are equal
too. A null page id comes before all others. Rows that repeat the chosen id and
its payload are all stored in full. An empty table gives no package and no rows.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.files import new_name, one_task_each, open_input, open_output, read_range, stored
from examlake.session import work_dir
from examlake.sources.tables import read_table

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdx"
PACKAGE_BYTES = 1 << 30  # a task starts another package beyond this size
RECORD_DATE = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, n_records long"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: str | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def named_page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the headers of the response but no payload."""
    target = "".join(c for c in url or "" if c >= " ")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": record_name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


class PackageWriter:
    """Writes one package; the index follows the records."""

    def __init__(self, path: str):
        self.path, self.index, self.size = path, [], 0
        self.file = open_output(path)
        self.package = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.records = self.package.open(RECORDS, "w", force_zip64=True)

    def append(self, page_id: str | None, record: bytes) -> None:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.records.write(data)
        self.index.append(json.dumps({"page": page_id, "offset": self.size, "length": len(data)}))
        self.size += len(data)

    def close(self) -> None:
        self.records.close()
        self.package.writestr(INDEX, "\n".join(self.index))
        self.package.close()
        self.file.close()


class PackageReader:
    """Reads members and records of a package by ranges."""

    def __init__(self, source: BinaryIO, size: int):
        self.source = source
        self.members = self._directory(size)

    def _directory(self, size: int) -> dict[str, tuple[int, int]]:
        """Name -> (place of the local header, length) of the stored members."""
        tail_at = max(0, size - 65_557 - 20)  # the longest comment, and the ZIP64 locator before the end record
        tail = read_range(self.source, tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
            end = tail.rfind(b"PK\x05\x06", 0, end)
        if end < 0:
            raise ValueError("not a ZIP file")
        count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
        if 0xFFFF == count or 0xFFFFFFFF in (length, start):
            locator = tail[end - 20 : end]
            if not locator.startswith(b"PK\x06\x07"):
                raise ValueError("the ZIP64 directory is missing")
            wide = read_range(self.source, struct.unpack("<Q", locator[8:16])[0], 56)
            count, length, start = struct.unpack("<QQQ", wide[32:56])
        entries, at, members = read_range(self.source, start, length), 0, {}
        for _ in range(count):
            method, = struct.unpack("<H", entries[at + 10 : at + 12])
            packed, full, n_name, n_extra, n_comment = struct.unpack("<IIHHH", entries[at + 20 : at + 34])
            offset, = struct.unpack("<I", entries[at + 42 : at + 46])
            name = entries[at + 46 : at + 46 + n_name].decode()
            extra = entries[at + 46 + n_name : at + 46 + n_name + n_extra]
            full, packed, offset = self._wide(extra, full, packed, offset)
            if method == zipfile.ZIP_STORED:
                members[name] = (offset, packed)
            at += 46 + n_name + n_extra + n_comment
        return members

    @staticmethod
    def _wide(extra: bytes, *values: int) -> list[int]:
        """``values`` with those that do not fit 32 bits taken from the ZIP64 field."""
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack("<HH", extra[at : at + 4])
            if kind == 1:
                numbers = iter(struct.unpack(f"<{length // 8}Q", extra[at + 4 : at + 4 + length // 8 * 8]))
                return [next(numbers) if value == 0xFFFFFFFF else value for value in values]
            at += 4 + length
        return list(values)

    def place(self, name: str) -> tuple[int, int]:
        """First byte and length of a stored member's content."""
        offset, length = self.members[name]
        n_name, n_extra = struct.unpack("<HH", read_range(self.source, offset + 26, 4))
        return offset + 30 + n_name + n_extra, length

    def records(self) -> Iterator[bytes]:
        """Every record that the index lists, each from its own range."""
        first, _ = self.place(RECORDS)
        for line in read_range(self.source, *self.place(INDEX)).splitlines():
            entry = json.loads(line)
            yield zlib.decompress(read_range(self.source, first + entry["offset"], entry["length"]), 31)


def with_originals(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id``, ``url``, ``html`` (null: empty), and the id that stands for its payload.

    Only the digests of repeated payloads are joined. Spark knows the size of their stored
    list, so it can send it to the pages, or else split the pages of a frequent payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("payload_key"))
    repeated = rows.groupBy("payload_key").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).filter("n > 1")
    placed = rows.join(stored(repeated, f"{folder}/repeated"), "payload_key", "left")
    return placed.select("page_id", "url", "html", F.when(F.col("n").isNull(), F.col("page_id")).otherwise(F.col("latest")).alias("original"))


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` under ``folder``; returns the packages' manifest."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, done = None, []
        for batch in batches:
            for page_id, original, url, html in zip(batch["page_id"], batch["original"], batch["url"], batch["html"]):
                if writer is None:
                    writer = PackageWriter(new_name(folder, "pages", ".zip"))
                writer.append(page_id, write_record(page_id, url, html.encode("utf-8", "replace"), original, page_id != original))
                if writer.size > package_bytes:
                    writer.close()
                    done.append(writer)
                    writer = None
        if writer is not None:
            writer.close()
            done.append(writer)
        if done:
            yield pd.DataFrame({"path": [x.path for x in done], "n_records": [len(x.index) for x in done]})

    # Ids travel as text: pandas would turn a column with nulls into inexact floats.
    rows = with_originals(pages, folder).withColumns({name: F.col(name).cast("string") for name in ("page_id", "original")})
    return stored(rows.mapInPandas(write, MANIFEST), f"{folder}/manifest")


def read_packages(manifest: DataFrame) -> DataFrame:
    """Per record of the packages: its page, payload size and digest, record type,
    the page it revisits and its address."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_input(path) as source:
                    rows = []
                    for record in PackageReader(source, source.size()).records():
                        fields, http, payload = parse_record(record)
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        revisit = fields["warc-type"] == "revisit"
                        if not revisit and payload_digest(payload) != digest:
                            raise ValueError(f"{path}: a payload does not match its digest")
                        refers_to = named_page(fields["warc-refers-to"]) if revisit else None
                        rows.append((named_page(fields["warc-record-id"]), int(http["content-length"]), digest, fields["warc-type"], refers_to, fields["warc-target-uri"]))
                        if len(rows) == 10_000:
                            yield _page_rows(rows)
                            rows = []
                    yield _page_rows(rows)

    return one_task_each(manifest.sparkSession, manifest).mapInPandas(read, PAGES)


def _page_rows(rows: list[tuple]) -> pd.DataFrame:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return pd.DataFrame(rows, columns=names, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package the table ``pages`` in the shared folder and list the records read back."""
    folder = work_dir(spark, "web-archive")
    return read_packages(write_packages(read_table(spark, data_dir, "pages"), folder))


# The same records from the pages themselves. DuckDB has no base32, so digests are left out.
ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       CASE WHEN page_id IS NOT DISTINCT FROM original THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM original THEN original END AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original FROM pages)
"""
