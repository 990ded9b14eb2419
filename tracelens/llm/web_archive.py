"""Web archives packed in ZIP files, read by ranges.

A package is a ZIP file with two stored (not deflated) members: the WARC file,
in which every record is compressed on its own, and an index with each
record's place.  The reader parses the central directory, ZIP64 included, to
find the members, then reads single records by their ranges; nothing is
extracted.

Packages lie in the folder that all executors share.  A package counts only
once its writer's row has been checkpointed, so one left behind by a lost
executor is never read.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import shared_folder

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 32 << 20     # a package is closed when its records reach this size
LEAST_REVISIT = 100          # shorter payloads are always stored
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def members(file: BinaryIO) -> dict[str, tuple[int, int]]:
    """``(offset, size)`` of the data of every stored member of a ZIP file."""
    size = file.seek(0, io.SEEK_END)
    tail_at = max(0, size - 65_557 - 20)     # longest comment, end record, ZIP64 locator
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while directory[at:at + 4] == b"PK\1\2":
        method, packed, unpacked = struct.unpack_from("<10xH8xII", directory, at)
        name_size, extra_size, comment_size, header = struct.unpack_from("<HHH8xI", directory, at + 28)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        if 0xFFFFFFFF in (packed, unpacked, header):
            packed, header = _wide(extra, packed, unpacked, header)
        if method == zipfile.ZIP_STORED:
            file.seek(header)
            found[name] = header + 30 + sum(struct.unpack("<26xHH", file.read(30))), packed
        at += 46 + name_size + extra_size + comment_size
    return found


def _wide(extra: bytes, packed: int, unpacked: int, header: int) -> tuple[int, int]:
    """Packed size and header offset, where the ZIP64 field replaces full 32-bit ones."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            values = [next(wide) if v == 0xFFFFFFFF else v for v in (unpacked, packed, header)]
            return values[1], values[2]
        at += 4 + size
    raise ValueError("a ZIP64 member lacks its sizes")


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed on its own; a revisit keeps only the HTTP header."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
              "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> tuple[str | None, int, str, str, str | None]:
    """Page, payload size, payload digest, record type and page referred to."""
    head, _, block = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: fields.get(name, "")[len("<urn:page:"):-1] or None
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rpartition(b": ")[2])
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return page("WARC-Record-ID"), size, digest, fields["WARC-Type"], page("WARC-Refers-To")


def write_packages(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row into packages below ``folder``; returns ``(package, n_records)``.

    The payload is the html in UTF-8, empty for null.  Of rows with equal
    payloads of at least ``LEAST_REVISIT`` bytes, the one with the smallest id
    is stored and the others revisit it.  Rows without an id are always stored.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = (pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    shared = (rows.filter(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("page").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first"))
    # Only digests of repeated payloads are joined; a very common one is split by the skew join.
    marked = (rows.join(shared, "digest", "left")
              # Ids travel as text: pandas would turn longs beside nulls into doubles.
              .select(F.col("page").cast("string"), "url", "payload", "digest",
                      F.expr("IF(page != first, first, NULL)").cast("string").alias("refers_to")))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, index = io.BytesIO(), []
        for frame in frames:
            for page, url, payload, digest, refers_to in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                start = archive.tell()
                archive.write(record(page, url, payload, digest, refers_to, date))
                index.append({"offset": start, "length": archive.tell() - start, "digest": digest, "url": url})
                if archive.tell() >= PACKAGE_BYTES:
                    yield close(archive, index)
                    archive, index = io.BytesIO(), []
        if index:
            yield close(archive, index)

    def close(archive: io.BytesIO, index: list[dict]) -> pd.DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0])
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            package.writestr(ARCHIVE, archive.getbuffer())
            package.writestr(INDEX, "".join(f"{json.dumps(entry)}\n" for entry in index))
        return pd.DataFrame({"package": [path], "n_records": [len(index)]})

    return marked.mapInPandas(write, "package string, n_records long")


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record: page, payload size and digest, record type, page
    referred to.  Payloads are checked against their digests."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["package"]:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    places = members(file)
                    start, size = places[INDEX]
                    file.seek(start)
                    rows = []
                    for entry in map(json.loads, file.read(size).splitlines()):
                        file.seek(places[ARCHIVE][0] + entry["offset"])
                        rows.append(parse_record(file.read(entry["length"])))
                page, size, digest, kind, refers_to = zip(*rows)
                yield pd.DataFrame({"page_id": pd.Series(page, dtype=object), "payload_bytes": size, "payload_digest": digest,
                                    "record_type": kind, "refers_to": pd.Series(refers_to, dtype=object)})

    # One task per package; a partitioning by key would be merged into few tasks.
    records = packages.repartition(max(1, packages.count())).mapInPandas(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to packages in a new folder of the shared one and read them back."""
    folder = f"{shared_folder(spark)}/web-archive-{uuid.uuid4().hex}"
    return read_packages(write_packages(pages, folder).checkpoint())
