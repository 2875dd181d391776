"""Web archives that store each repeated payload once.

Only headers are grouped by payload digest to find the original of each repeated
payload. Records that repeat it are written as revisits: a fresh header that names the
original, and no payload. Archives are gzipped WARC 1.1 files, written by Spark's text
writer, whose line separator is the end of a record.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import durable

#: Smaller payloads are stored again each time: a revisit header would save little.
REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20


def _uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One header line; a NULL value leaves it out, and line breaks can't split it."""
    clean = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.concat(F.lit(f"\r\n{name}: "), clean)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", records_per_file: int = 20_000) -> None:
    """Writes one record per row of ``pages`` to new archives below ``path``.

    Of rows with equal payloads of at least :data:`REVISIT_BYTES` the one with the largest id is the
    original; rows repeated with that same id are all stored in full. A NULL payload is an empty one.
    NULL ids never are the original where another row has an id.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                           F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    originals = durable(records.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
                        .agg(F.count("*").alias("copies"), F.max(F.struct("id", "url")).alias("original"))
                        .where("copies > 1"))
    found = records.join(originals, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original.id"))
    only_revisits = [F.when(revisit, x) for x in (
        _uri(F.col("original.id")), F.col("original.url"), F.lit(_PROFILE))]
    header = F.concat_ws(
        "", F.lit("WARC/1.1"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _uri(F.col("id"))), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Refers-To", only_revisits[0]), _field("WARC-Refers-To-Target-URI", only_revisits[1]),
        _field("WARC-Profile", only_revisits[2]), _field("Payload-Length", F.col("bytes")),
        _field("Content-Type", F.lit("text/html")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))), F.lit("\r\n\r\n"))
    block = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    (found.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
     .text(path))


def _parsed(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record; lengths, not separators, say where a block ends."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as stream:
        while stream.readline():
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode("utf-8", "replace").partition(": ")
                fields[name] = value
            block = stream.read(int(fields["Content-Length"]))
            stream.read(4)
            yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``.

    (id, url, record_type, refers_to, payload_digest, payload_bytes, payload); ids are text. The digest and
    length of a revisit are those of the payload it stands for, its own ``payload`` is NULL.
    One archive at a time is held in a task's memory.
    """
    names = ["id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def page(uri: str | None) -> str | None:
        return uri[len("<urn:page:"):-1] or None if uri else None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True))
            types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for content in batch["content"]:
                found, size = [], 0
                for fields, block in _parsed(content.as_py()):
                    kind = fields["WARC-Type"]
                    found.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                                  page(fields.get("WARC-Refers-To")), fields["WARC-Payload-Digest"].partition(":")[2],
                                  int(fields["Payload-Length"]), None if kind == "revisit" else block))
                    size += len(block) + 500
                    if size >= _BATCH_BYTES:
                        yield batch_of(found)
                        found, size = [], 0
                if found:
                    yield batch_of(found)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        rows, "id string, url string, record_type string, refers_to string, payload_digest string, "
              "payload_bytes long, payload binary")
