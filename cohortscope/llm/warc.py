"""WARC archives of pages in which equal payloads are stored once.

Headers meet by payload digest: of equal payloads one page keeps the response, the others become revisit
records that refer to it. The records are written with fresh headers as WARC/1.1 by Spark's own writer,
so the archives can lie in any store that Spark reaches. Files are compressed as a whole: unpacked, each is
a plain WARC file.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, written
from cohortscope.session import new_run_dir

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
RECORD = "page_id {id}, record_type string, payload_bytes long, payload_digest string, refers_to {id}, url string, payload string"


def sha1_base32(payload: Column) -> Column:
    """The bare base32 SHA-1 of a text's UTF-8 bytes: five hex digits make four base32 digits."""
    digest = F.sha1(payload.cast("binary"))
    part = lambda i: F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*map(part, range(8))), CONV32, BASE32)


def plan_records(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """page_id, payload digest, and for revisits the page that keeps the response (else NULL).

    Of payloads of at least ``smallest`` bytes that are equal, the largest page_id keeps the response.
    Only headers are shuffled, and counted before they are.
    """
    headers = pages.select("page_id", sha1_base32(F.coalesce("html", F.lit(""))).alias("digest"),
                           F.octet_length(F.coalesce("html", F.lit(""))).alias("size")).where(F.col("size") >= smallest)
    headers = written(headers, "payload-headers")
    shared = written(headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "shared-payloads")
    return headers.join(shared, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, smallest: int = 0, date: datetime | None = None, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    NULL html is an empty payload. A page without an address gets its record's id as its target. Rows that
    repeat a page_id each get a record.
    """
    revisits = written(plan_records(pages, smallest), "revisits").withColumnRenamed("page_id", "__page")
    pages = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("__page")), "left").drop("__page")
    line = lambda name, *value: F.concat(F.lit(f"\r\n{name}: "), *value)
    page_uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    is_revisit = F.col("refers_to").isNotNull()
    digest = F.concat(F.lit("sha1:"), sha1_base32(F.col("html")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(END))
    block = F.when(is_revisit, http).otherwise(F.concat(http, "html"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", page_uri(F.col("page_id"))), line("WARC-Date", F.lit(stamp)),
        line("WARC-Target-URI", F.coalesce("url", page_uri(F.col("page_id")))), line("WARC-Payload-Digest", digest),
        F.when(is_revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", page_uri(F.col("refers_to"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(block)), F.lit(END))
    rows.select(F.concat(header, block).alias("value")).write.option("lineSep", END).option("compression", compression).text(path)


def parse_records(batches: Iterator[pa.RecordBatch], id_type: pa.DataType, with_payload: bool) -> Iterator[pa.RecordBatch]:
    """Put the pieces of each file together again and take the records out by their stated lengths."""
    gap, buffer, need, file, rows = END.encode(), bytearray(), 0, None, []
    number = lambda uri: None if (text := uri[len("<urn:page:") : -1]) == "none" else text

    def whole() -> None:
        if need or buffer not in (b"", gap):
            raise ValueError(f"{file} ends within a record")

    def out() -> pa.RecordBatch:
        ids, kinds, sizes, digests, refers, urls, payloads = zip(*rows)
        rows.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.string()).cast(id_type), pa.array(kinds), pa.array(sizes, pa.int64()), pa.array(digests), pa.array(refers, pa.string()).cast(id_type), pa.array(urls, pa.string()), pa.array(payloads, pa.string())],
            ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "url", "payload"])

    for batch in batches:
        held = 0
        for piece, name in zip(batch.column("value").to_pylist(), batch.column("file").to_pylist()):
            if name != file:
                whole()
                buffer, file = bytearray(piece.encode()), name
            else:
                buffer += gap + piece.encode()
            while True:
                if not need and buffer.startswith(gap):  # the end of the record before
                    del buffer[: len(gap)]
                at = -1 if need else buffer.find(gap)
                if at >= 0:
                    fields = dict(x.split(": ", 1) for x in buffer[:at].decode().split("\r\n")[1:])
                    start = at + len(gap)
                    need = start + int(fields["Content-Length"])
                if not need or len(buffer) < need:
                    break
                http, _, payload = bytes(buffer[start:need]).partition(gap)
                del buffer[:need]
                need = 0
                digest, refers = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
                if not refers and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{file}: the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                url = fields["WARC-Target-URI"]
                rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Type"], size, digest, refers and number(refers),
                             None if url.startswith("<urn:page:") else url, payload.decode() if with_payload and not refers else None))
                held += len(payload) if with_payload else 0
                if held > 8 << 20:
                    yield out()
                    held = 0
        if rows:
            yield out()
    whole()


def read_archives(spark: SparkSession, path: str, id_type: str = "long", payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``; with ``payloads``, revisits get the payload they refer to.

    Compressed files are read by one task each, as a stream, and every response is held against its digest.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(RECORD.format(id=id_type))
    pieces = spark.read.option("lineSep", END).text(path).select("value", F.input_file_name().alias("file"))
    kind = to_arrow_type(schema["page_id"].dataType)
    records = pieces.mapInArrow(lambda batches: parse_records(batches, kind, payloads), schema)
    if not payloads:
        return records.drop("payload")
    first = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("__page")).agg(F.any_value("payload").alias("__payload"))
    return records.join(first, F.col("refers_to") == F.col("__page"), "left").withColumn("payload", F.coalesce("payload", "__payload")).drop("__page", "__payload")


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and return what the archives then hold."""
    pages, path = corpus_table(spark, data_dir, "pages"), new_run_dir(spark, "archives")
    write_archives(pages, path)
    return read_archives(spark, path, pages.schema["page_id"].dataType.simpleString(), payloads=False)
