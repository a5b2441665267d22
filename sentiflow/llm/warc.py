"""Write web pages as WARC archives in which repeated payloads are revisit records, and read them back.

Payloads are compared by digest.  Only small headers are shuffled to find the first page of each
payload; later pages with the same payload become revisit records that refer to it.  Spark writes
the archives as text, a record ending in two line breaks as the format asks, so writing works on
any file system and a failed task leaves nothing behind.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import tables
from sentiflow.session import run_folder

#: Payloads with fewer bytes are always stored in full.
LEAST_REVISIT_BYTES = 100
#: Records in one archive file; the reader holds one file at a time.
RECORDS_PER_FILE = 2000

RECORD_SCHEMA = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"
END = "\r\n"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload`` (html, or empty for null), its size and SHA-256, the record type, and ``refers_to``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes the smallest ``page_id``
    keeps the response; the others revisit it.  Rows that share that smallest id all stay responses.
    A page without an id is never referred to.
    """
    payload = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha2(F.encode(payload, "UTF-8"), 256).alias("payload_digest"))
    headers = full.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).select("payload_digest", "page_id")
    shared = (headers.groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    found = tables.join_hot(full, shared, ["payload_digest"], "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return found.select("page_id", "url", "payload", "payload_bytes", "payload_digest",
                        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                        F.when(revisit, F.col("original")).alias("refers_to"))


def _record() -> Column:
    """The text of one record, without the line breaks that end it."""
    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))

    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), "payload_bytes", F.lit(END * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    return F.concat(
        F.lit(f"WARC/1.1{END}"), header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("x-"), F.expr("uuid()"))), F.lit(">"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        F.when(revisit, f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}").otherwise(""),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write the records of ``resolve_revisits`` as gzipped WARC files to the new folder ``path``."""
    (resolved.select(_record()).write.option("lineSep", END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive, in order; a response's digest and size are taken from its payload."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        header = dict(re.findall(r"([\w-]+): (.*)\r\n", data[at:body].decode()))
        size = int(header["Content-Length"])
        http, _, payload = data[body:body + size].partition(b"\r\n\r\n")
        full = header["WARC-Type"] == "response"
        page, refers = (re.fullmatch(r"<urn:page:(-?\d+)>", header.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (page and int(page[1]), header.get("WARC-Target-URI"),
               len(payload) if full else int(re.search(rb"Content-Length: (\d+)", http)[1]),
               hashlib.sha256(payload).hexdigest() if full else header["WARC-Payload-Digest"].removeprefix("sha256:"),
               header["WARC-Type"], refers and int(refers[1]), payload.decode() if full else None)
        at = body + size + 4


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the gzipped WARC files in folder ``path``; without ``payloads`` that column is null."""

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        for frame in frames:
            for data in frame["content"]:
                rows = [row if payloads else (*row[:-1], None) for row in parse_archive(gzip.decompress(data))]
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(records, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then report what each record of the archives holds."""
    path = run_folder(spark, "archives")
    write_archives(resolve_revisits(tables.read(spark, folder, "pages")), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
