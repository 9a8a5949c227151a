"""Web archives (WARC) with an index, read back by byte ranges.

Each task writes the pages of its partition to one archive, every record
compressed by itself, and returns an index row per record: file, offset, length,
URL and payload digest.  Selected records are read by sorting their index rows
and joining neighbouring ranges into one read.  An archive of a task that was
lost and run again is in no index row, so readers never see it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INDEX = "page_id bigint, url string, digest string, record_type string, file string, offset bigint, length bigint"
_RECORD = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, payload binary"
)
#: Ranges this close are read together, up to so many bytes.
_GAP, _READ = 1 << 16, 1 << 23


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [pa.field(name, types[kind]) for name, kind in (column.split() for column in schema.split(", "))]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=pa.schema(fields)
    )


def _storage(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        location = "file:///" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)


def _record(page_id, url, payload: bytes, refers_to, is_revisit: bool, date: str) -> tuple[bytes, str]:
    """The bytes of one record and its payload's SHA-1."""
    digest = hashlib.sha1(payload).hexdigest()
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="/:?&=#%+,;@!$'()*[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if is_revisit else None,
        "WARC-Refers-To": name(refers_to) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", digest


def _parse(record: bytes, url: str | None) -> tuple:
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda key: int(fields[key]) if key in fields else None
    if fields["WARC-Type"] == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"payload of page {fields.get('Page-ID')} does not match its digest")
    return number("Page-ID"), url, fields["WARC-Type"], size, digest, number("Refers-To-Page-ID"), payload


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = 1000):
    """Write a record per page to archives in ``folder`` and return their index.

    ``pages`` needs ``page_id``, ``url`` and ``html``; the payload is the html in
    UTF-8, null giving an empty one.  Of pages with equal payloads of at least
    ``revisit_from`` bytes, the one with the greatest id is stored as response
    and the others as revisits without payload; rows that repeat that id are
    responses too.  A page without an id is a response unless another has its
    payload and an id.  The index is a table in ``folder``.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("sha"))
    keys = rows.select("page_id", "sha", F.octet_length("payload").alias("size")).where(F.col("size") >= revisit_from)
    groups = keys.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = keys.join(groups, "sha").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
    r, v = rows.alias("r"), revisits.alias("v")
    same = F.col("r.page_id").eqNullSafe(F.col("v.page_id")) & (F.col("r.sha") == F.col("v.sha"))
    records = r.join(v, same, "left").select(
        "r.page_id", "url", "payload", "refers_to", F.col("v.sha").isNotNull().alias("is_revisit")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _storage(folder)
        file, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                index = []
                for at in range(batch.num_rows):
                    page_id, url, payload, refers_to, is_revisit = (column[at].as_py() for column in batch.columns)
                    record, digest = _record(page_id, url, payload, refers_to, is_revisit, date)
                    packed = gzip.compress(record, 6, mtime=0)
                    if out is None:
                        store.create_dir(path, recursive=True)
                        out = store.open_output_stream(f"{path}/{file}", compression=None)
                    out.write(packed)
                    kind = "revisit" if is_revisit else "response"
                    index.append((page_id, url, digest, kind, f"{folder}/{file}", offset, len(packed)))
                    offset += len(packed)
                yield _batch(index, _INDEX)
        finally:
            if out is not None:
                out.close()

    records.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the ``index`` rows, in any selection.

    Columns ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-1), ``refers_to`` and ``payload``, which is
    null for revisits and without ``with_payload``.  Size and digest are always
    those of the full payload; a response whose payload doesn't match its digest
    fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = None
        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            start = 0
            while start < len(rows):
                file, first, end = rows[start][1], rows[start][2], rows[start][2] + rows[start][3]
                stop = start + 1
                while (
                    stop < len(rows)
                    and rows[stop][1] == file
                    and rows[stop][2] - end <= _GAP
                    and rows[stop][2] + rows[stop][3] - first <= _READ
                ):
                    end = max(end, rows[stop][2] + rows[stop][3])
                    stop += 1
                if store is None:
                    store, _ = _storage(file)
                with store.open_input_file(_storage(file)[1]) as archive:
                    data = archive.read_at(end - first, first)
                found = []
                for url, _, offset, length in rows[start:stop]:
                    record = _parse(gzip.decompress(data[offset - first : offset - first + length]), url)
                    found.append(record if with_payload else (*record[:-1], None))
                yield _batch(found, _RECORD)
                start = stop

    ranges = index.select("url", "file", "offset", "length").repartitionByRange("file", "offset")
    return ranges.sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)
