"""Web archives packed in ZIP files: writing pages, and reading records in place.

An archive holds gzip-compressed WARC records, one compressed member each, and an
index of where each begins.  Both are stored in the ZIP file without further
compression, so a reader goes from the ZIP directory to the index and from there to
any record by reading byte ranges; nothing is unpacked to disk.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored
from cohortlab.sources import new_run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
LEAST_REVISIT = 100
RANGE = 8 << 20
_FIELDS = "record_type string, page_id bigint, url string, refers_to bigint, payload_bytes bigint, payload_digest string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The store and inner path of a URI or local path."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if path.startswith(("s3a:", "s3n:")):  # Spark's names for the same store
        path = "s3" + path[3:]
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def warc_record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One record.  With ``first``, the page that has this payload already, it is a
    revisit and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": name(page),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = name(first)
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def read_record(record: bytes) -> dict:
    """The fields of one uncompressed record.  The digest of a response is worked out
    from its payload, and must be the one on record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    head = _headers(head)
    http, _, payload = rest[: int(head["content-length"])].partition(b"\r\n\r\n")
    number = lambda k: int(v) if (v := head.get(k, "").strip("<>").rpartition(":")[2]) else None
    digest = head["warc-payload-digest"].partition(":")[2]
    revisit = head["warc-type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {head['warc-record-id']} is damaged")
    return {
        "record_type": head["warc-type"], "page_id": number("warc-record-id"), "url": head["warc-target-uri"],
        "refers_to": number("warc-refers-to"), "payload_bytes": int(_headers(http)["content-length"]),
        "payload_digest": digest, "payload": None if revisit else payload,
    }


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each uncompressed member of a ZIP file begins, and its length.

    The directory is found from the end of the file; sizes and places beyond 32 bits
    come from its ZIP64 parts."""
    size = file.size()
    start = max(0, size - (1 << 16) - 22 - 20)
    file.seek(start)
    tail = file.read(size - start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        file.seek(struct.unpack("<Q", tail[end - 12 : end - 4])[0])
        count, length, at = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(at)
    directory, place, found = file.read(length), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, place + 10)[0]
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, place + 20)
        offset = struct.unpack_from("<I", directory, place + 42)[0]
        name = directory[place + 46 : place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size : place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, those values that are all ones before
                long = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(long) if full == 0xFFFFFFFF else full
                packed = next(long) if packed == 0xFFFFFFFF else packed
                offset = next(long) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + width :]
        if method == 0:
            file.seek(offset + 26)
            found[name] = (offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        place += 46 + name_size + extra_size + note_size
    return found


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every row as a record; returns the table of archive files (path).

    Of equal payloads of ``LEAST_REVISIT`` bytes or more, the page with the smallest id
    is a response, and so is a row that repeats this id; the others revisit it.  A null
    text is an empty payload.  A file counts only if its task ended well; others that a
    lost executor may leave are not in the table."""
    text = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), text.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long = rows.where(F.octet_length("html") >= LEAST_REVISIT)
    again = long.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored(again, "repeated_payloads"), "digest", "left")
    rows = rows.select("page", "url", "html", "digest", F.when(F.col("page").isNull() | (F.col("page") != F.col("first")), F.col("first")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", None, [], 0
        store, inner = _open(path)
        for batch in batches:
            if file is None and len(batch):
                store.create_dir(inner.rpartition("/")[0])
                out = store.open_output_stream(inner)
                file = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                data = file.open(RECORDS, "w", force_zip64=True)
            for page, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                packer = zlib.compressobj(3, wbits=31)
                record = packer.compress(warc_record(page, url, html.encode(), digest, first)) + packer.flush()
                data.write(record)
                index.append(json.dumps({"offset": at, "length": len(record), "digest": digest}))
                at += len(record)
        if file:
            data.close()
            file.writestr(INDEX, "\n".join(index))
            file.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return stored(rows.mapInArrow(run, "path string"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in column ``path``, one row each; ``payloads`` adds
    the payload (null for a revisit).  An archive is read in ranges of about 8 MB, by
    as many tasks as it has ranges."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = _open(path)
                with store.open_input_file(inner) as file:
                    members = stored_members(file)
                    begin, (at, size) = members[RECORDS][0], members[INDEX]
                    file.seek(at)
                    starts, ends = [], []
                    for line in file.read(size).splitlines():
                        entry = json.loads(line[line.index(b"{") :])
                        if not starts or entry["offset"] != ends[-1] or ends[-1] - starts[-1] >= RANGE:
                            starts.append(entry["offset"])
                            ends.append(0)
                        ends[-1] = entry["offset"] + entry["length"]
                columns = [path] * len(starts), [begin + s for s in starts], [e - s for s, e in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["path", "start", "size"])

    fields = _FIELDS + (", payload binary" if payloads else "")
    names = [f.split()[0] for f in fields.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in fields.split(", ")])
        for batch in batches:
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, inner = _open(path)
                with store.open_input_file(inner) as file:
                    file.seek(start)
                    data, rows = file.read(size), []
                while data:
                    member = zlib.decompressobj(wbits=31)
                    record = read_record(member.decompress(data) + member.flush())
                    data = member.unused_data
                    rows.append({k: record[k] for k in names})
                yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = archives.select("path").mapInArrow(locate, "path string, start bigint, size bigint")
    # With the number given, the few rows that name the ranges are not gathered in one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, fields)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in a new folder of the shared work folder."""
    return write_archives(pages, new_run_dir(pages.sparkSession, "web_archive"))
