"""Web archives: write pages as WARC records, read them back one by one.

Every record is a gzip member of its own. The reader decompresses a file bit by
bit, takes each record's body by its stated length, and checks its digest, so it
holds one record at a time whatever the size of the file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import stored

_READ = 1 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Days of all records written here: the tables hold no time of fetching.
_DATE = "1970-01-01T00:00:00Z"


class BadRecord(ValueError):
    """A WARC file breaks off, is framed wrongly or fails its digest."""


def sha1_label(hex_digest: str) -> str:
    """A hexadecimal SHA-1 as WARC headers write it."""
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def record(page_id: int | None, url: str | None, payload: bytes, hex_digest: str, refers_to: int | None) -> bytes:
    """One gzip member: a response, or a revisit of the page ``refers_to``, which
    leaves its payload out but keeps the HTTP headers with the payload's length. A
    page without an id gets a random record id."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": "".join((url or "").split()),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": sha1_label(hex_digest),
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    headers |= {"WARC-Block-Digest": sha1_label(hashlib.sha1(block).hexdigest()), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record, in file order."""
    waiting = b""
    while waiting or (waiting := file.read(_READ)):
        unpacker, held, headers, length = zlib.decompressobj(31), bytearray(), None, 0
        while not unpacker.eof:
            if not waiting and not (waiting := file.read(_READ)):
                raise BadRecord("the file ends within a record")
            held += unpacker.decompress(waiting, _READ)
            waiting = unpacker.unconsumed_tail or unpacker.unused_data
            if headers is None and (end := held.find(b"\r\n\r\n")) >= 0:
                version, *lines = held[:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise BadRecord(f"no WARC record: {version[:40]!r}")
                headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                length = int(headers["content-length"])
                del held[:end + 4]
        if headers is None or len(held) != length + 4 or held[length:] != b"\r\n\r\n":
            raise BadRecord("a record's length differs from its content-length")
        block = bytes(held[:length])
        stated = headers.get("warc-block-digest")
        if stated and stated != sha1_label(hashlib.sha1(block).hexdigest()):
            raise BadRecord(f"block digest of {headers.get('warc-record-id')} is wrong")
        yield headers, block


def arrow_uri(folder: str) -> str:
    """``folder`` as Arrow names it: Hadoop has schemes of its own for S3."""
    scheme, mark, rest = folder.partition("://")
    return {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + mark + rest


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``; null html: empty) as WARC
    files below ``folder``, one for each task, and return their paths.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is stored, and the others are revisits of it. Pages
    without a page_id are stored whole. A task that runs again writes a new file,
    and only files of finished tasks are returned.
    """
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = known.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("bytes"))
    large = keyed.where(F.col("bytes") >= least_bytes)
    owners = large.groupBy("digest").agg(F.max("page_id").alias("owner"), F.min("page_id").alias("other")).where("owner > other")
    # Repeated pages go before the join, so that nothing keeps Spark from splitting the pages of a very common payload.
    revisits = large.select("page_id", "digest").distinct().join(owners.select("digest", "owner"), "digest").where("page_id < owner")
    told = (known.withColumn("digest", F.sha1(F.col("html").cast("binary")))
            .join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "owner"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(arrow_uri(folder))
        target.create_dir(root, recursive=True)
        path, count = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0
        with target.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["owner"]))
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "n_records"])

    return stored(told.mapInArrow(run, "path string, n_records bigint"), "archives")


def read_archives(paths: DataFrame, folder: str) -> DataFrame:
    """One row for each record of the files in ``paths``: ``page_id`` (null if the page had none), ``url``,
    ``payload_bytes`` and ``payload_digest`` of the full payload (hexadecimal
    SHA-1), ``record_type``, ``refers_to``, and ``payload`` (null for revisits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, _ = fs.FileSystem.from_uri(arrow_uri(folder))
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows: list[dict] = []
                held = 0
                with source.open_input_stream(path, compression=None) as file:
                    for headers, block in read_records(file):
                        rows.append(_row(headers, block))
                        held += len(block)
                        if held > 16 * _READ:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    return (paths.select("path").repartition(max(1, paths.count()), "path")
            .mapInArrow(run, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
                             "refers_to bigint, payload binary"))


def _row(headers: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(headers[name].rstrip(">").rpartition(":")[2]) if headers.get(name, "").startswith("<urn:page:") else None
    lengths = [int(x.partition(b":")[2]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    whole = headers["warc-type"] == "response"
    if whole and (len(payload) != lengths[0] or hashlib.sha1(payload).hexdigest() != digest):
        raise BadRecord(f"payload digest of {headers['warc-record-id']} is wrong")
    return {"page_id": number("warc-record-id"), "url": headers["warc-target-uri"], "payload_bytes": lengths[0],
            "payload_digest": digest, "record_type": headers["warc-type"], "refers_to": number("warc-refers-to"),
            "payload": payload if whole else None}
