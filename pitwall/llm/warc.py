"""Web archives (WARC 1.1): written and read as Spark tables, with record boundaries proven from each file's start."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"WARC/1.1\r\n"
END = "\r\n\r\n"
#: Shorter payloads are always stored again.
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER = re.compile(rb"([\w-]+):[ \t]*([^\r\n]*)\r\n")


def write_archive(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record for each page to gzip-compressed WARC files under ``path``, which must not exist.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is a response and the others are
    revisits that name it; smaller payloads are all responses. A null page has an empty payload. A null URL is written
    as empty, a null id as ``null``. Repeated rows with the id of a response are responses too. ``date`` is the
    capture time in ISO 8601. ``records_per_file`` bounds what one task reads back at once.
    """
    rows = pages.select(F.col(page_id).cast("string").alias("name"), F.col(page_id).alias("id"), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", "").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    first = rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("id").cast("string").alias("first"))
    named = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c, F.lit("null")), F.lit(">"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("name"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), named(F.col("name")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), named(F.col("first")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END))
    (rows.join(first, "digest", "left").select(F.concat(header, block).alias("record"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def candidates(data: bytes) -> Iterator[dict]:
    """Every place that starts like a record, inside payloads too, with the offset where its successor would start."""
    at = data.find(MAGIC)
    while at >= 0:
        end = data.find(b"\r\n\r\n", at)
        fields = {k.lower(): v for k, v in HEADER.findall(data, at + len(MAGIC), end + 2)} if end >= 0 else {}
        size = fields.get(b"content-length", b"")
        if size.isdigit():
            block = end + 4
            yield {"offset": at, "next": block + int(size) + 4, "block": block, "size": int(size), "fields": fields}
        at = data.find(MAGIC, at + 1)


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which records a chain from offset 0 reaches, by pointer jumping: each round doubles the length of a jump."""
    end = len(offsets)
    place = np.searchsorted(offsets, successors)
    jump = np.append(np.where((place < end) & (offsets[np.minimum(place, end - 1)] == successors), place, end), end)
    seen = np.zeros(end + 1, bool)
    seen[:1] = offsets[:1] == 0
    while True:
        more = seen.copy()
        more[jump[seen]] = True
        if np.array_equal(more[:end], seen[:end]) and (jump == end).all():
            return seen[:end]
        seen, jump = more, jump[jump]


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each true record of the WARC files under ``path``.

    Columns: path, offset (in the uncompressed file), record_type, record_id, refers_to, url, payload_digest (SHA-256
    of the payload as stored), stated_digest and stated_bytes (as the headers give them) and, if asked for, payload.
    Text inside a payload that looks like a record is no record, as no chain of lengths from the file's start leads
    there. One task reads one file, so files should hold a bounded number of records. An empty file has none.
    """
    schema = ("path string, offset long, record_type string, record_id string, refers_to string, url string, "
              "payload_digest string, stated_digest string, stated_bytes long" + ", payload binary" * payloads)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = content.as_buffer().to_pybytes()
                data = zlib.decompress(data, 47) if data[:2] == b"\x1f\x8b" else data
                found = list(candidates(data))
                if not found:
                    continue
                keep = reachable(np.array([c["offset"] for c in found]), np.array([c["next"] for c in found]))
                rows = [_record(path, data, found[i], payloads) for i in np.flatnonzero(keep)]
                for start in range(0, len(rows), 500):
                    part = rows[start:start + 500]
                    yield pa.RecordBatch.from_pylist(part, schema=_arrow_schema(names))

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def _arrow_schema(names: list[str]) -> pa.Schema:
    kinds = {"offset": pa.int64(), "stated_bytes": pa.int64(), "payload": pa.binary()}
    return pa.schema([(n, kinds.get(n, pa.string())) for n in names])


def _record(path: str, data: bytes, found: dict, payloads: bool) -> dict:
    fields = {k.decode(): v.decode("utf-8", "replace") for k, v in found["fields"].items()}
    block = data[found["block"]:found["block"] + found["size"]]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = dict((k.lower(), v) for k, v in HEADER.findall(http + b"\r\n")).get(b"content-length")
    return {"path": path, "offset": found["offset"], "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"),
            "payload_digest": hashlib.sha256(payload).hexdigest(), "stated_digest": fields.get("warc-payload-digest", "").rpartition(":")[2],
            "stated_bytes": int(length) if length and length.isdigit() else None} | ({"payload": payload} if payloads else {})


def resolved(records: DataFrame) -> DataFrame:
    """Records with the digest and size of their full payload: a revisit takes them from the response that it names.

    Adds ``full_digest`` and ``full_bytes``; both are null for a revisit whose response is not in the archive.
    """
    own = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("response_id")).agg(
        F.min("payload_digest").alias("response_digest"), F.min("stated_bytes").alias("response_bytes"))
    revisits = records.where("record_type = 'revisit'").join(own, F.col("refers_to") == F.col("response_id"), "left")
    others = records.where("record_type <> 'revisit'")
    return (others.withColumn("full_digest", F.col("payload_digest")).withColumn("full_bytes", F.col("stated_bytes"))
            .unionByName(revisits.withColumn("full_digest", F.col("response_digest")).withColumn("full_bytes", F.col("response_bytes"))
                         .drop("response_id", "response_digest", "response_bytes")))
