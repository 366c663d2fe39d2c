"""WARC archives with an index that is written first and read by byte ranges.

Every page becomes one gzip member, so any record can be read alone. The
index table lists each record's file, offset, length, URL and payload
digest. Reading a selection sorts its index rows and merges neighbouring
byte ranges into one request.

Pages with equal payloads are stored once: the one with the largest page id
is a ``response``, the others are ``revisit`` records that name it.

Defined results: a null payload is empty; a null URL is replaced by the
record's own name; white space and control characters in URLs are percent
encoded; null page ids are kept and never chosen over a known id; repeated
rows give a record each, all but one of equal ids and payloads also being
responses; an empty table gives an index without rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm import files

# Ranges closer than this are fetched together, up to the size of one request.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
FILE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAME = "urn:page:"

_INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"{NAME}{'' if page_id is None else page_id}"


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record; a revisit keeps only the HTTP header of its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_name(page_id)}>",
            f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <{_name(refers_to)}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one uncompressed record; ``payload`` is None for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(name[len(NAME) + 1:-1]) if name and len(name) > len(NAME) + 2 else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page to WARC files below ``folder``; returns the stored index.

    Payloads shorter than ``min_revisit_bytes`` are always stored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, part = None, 0, TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    (file, out), offset = files.writer(folder, f"pages-{part:05d}", ".warc.gz"), 0
                address = re.sub(r"[\x00-\x20\x7f-\xa0  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), page["url"] or "")
                body = (page["payload"] or "").encode()
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = packer.compress(record(page["page_id"], address or _name(page["page_id"]), body, page["refers_to"], date)) + packer.flush()
                out.write(data)
                rows.append((page["page_id"], address, payload_digest(body), "response" if page["refers_to"] is None else "revisit",
                             file, offset, len(data)))
                offset += len(data)
            if rows:
                names = ["page_id", "url", "digest", "record_type", "file", "offset", "length"]
                types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
        if out is not None:
            out.close()

    spark = pages.sparkSession
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(payload).alias("payload"),
                        F.when(F.octet_length(body) >= min_revisit_bytes, F.sha1(body)).alias("same"))
    latest = (rows.where("same is not null").groupBy("same").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    (rows.join(latest, "same", "left")
     .select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest")).alias("refers_to"))
     .mapInArrow(write, _INDEX).write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all of it, or any selection) points to."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                 "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            names, offsets, lengths = (batch.column(c).to_pylist() for c in ("file", "offset", "length"))
            first = 0
            while first < len(names):
                last, end = first + 1, offsets[first] + lengths[first]
                while (last < len(names) and names[last] == names[first] and offsets[last] - end <= GAP_BYTES
                       and offsets[last] + lengths[last] - offsets[first] <= READ_BYTES):
                    end = offsets[last] + lengths[last]
                    last += 1
                with files.reader(folder, names[first]) as file:
                    file.seek(offsets[first])
                    data = file.read(end - offsets[first])
                at = [offsets[i] - offsets[first] for i in range(first, last)]
                found = [parse(zlib.decompress(data[a:a + n], 31)) for a, n in zip(at, lengths[first:last], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([f[name] for f in found], t) for name, t in types.items()], names=list(types))
                first = last
    return (index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
                              "payload_bytes long, payload binary"))
