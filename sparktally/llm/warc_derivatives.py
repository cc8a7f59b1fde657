"""Derive metadata and plain-text conversion records from archived web responses.

Each response of a web archive (WARC 1.1) gives two records that name it in
``WARC-Refers-To``: a ``metadata`` record with the source's HTTP headers and digests, and
a ``conversion`` record with the page's visible text.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.html_text import text_blocks

FIELDS = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
          "block string, block_digest string, source_digest string")


def digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode()).digest()).decode()


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for record_id, uri, date, headers, payload, known in zip(*(c.to_pylist() for c in batch.columns)):
            source = known or digest(payload or "")
            kept = [f"source-{line.strip()}" for line in (headers or "").splitlines()[1:] if ":" in line]
            status = (headers or "").splitlines()[:1]
            fields = [*(f"source-status: {s.strip()}" for s in status), *kept, f"source-payload-digest: {source}"]
            text = "\n".join(b.text for b in text_blocks(payload or ""))
            for kind, mime, block in (("metadata", "application/warc-fields", "".join(f"{f}\r\n" for f in fields)),
                                      ("conversion", "text/plain", text)):
                # The same source always gives the same ids, so a repeated run adds no new records.
                own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id} {uri} {date}')}>"
                rows.append((kind, own, record_id, uri, date, mime, block, digest(block), source))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response, linked to it by ``refers_to``.

    ``responses`` has the columns in FIELDS; others are ignored.  A missing digest is
    computed; null headers and payloads count as empty.
    """
    return responses.select(*[F.col(c).cast("string") for c in FIELDS]).mapInArrow(_derive_batches, SCHEMA)


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as compressed WARC files, one for each partition."""
    header = lambda name, column: F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), column, F.lit("\r\n"))).otherwise("")
    text = F.concat(F.lit("WARC/1.1\r\n"), header("WARC-Type", "record_type"), header("WARC-Record-ID", "record_id"),
                    header("WARC-Refers-To", "refers_to"), header("WARC-Target-URI", "target_uri"), header("WARC-Date", "date"),
                    header("WARC-Block-Digest", "block_digest"), header("Content-Type", "content_type"),
                    F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), "block")
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
