"""WARC archives of web pages in which repeated payloads are stored once."""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import vectors as V
from gridledger.llm.storage import stored
from gridledger.session import new_run_root

#: Shorter payloads are always stored: a reference would save little.
LEAST_BYTES = 1000
#: Records in one archive file, which a reader holds in memory as a whole.
FILE_RECORDS = 500

_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """(page_id, digest, refers_to, refers_url) for pages whose payload another page with a larger page_id has too.

    Only digests and ids are shuffled.
    """
    payload = F.coalesce("html", F.lit(""))
    headers = pages.select("page_id", "url", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    headers = headers.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
    originals = headers.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.min("page_id").alias("least")
    ).where("least < original.page_id")
    joined = headers.join(originals, "digest").where("page_id < original.page_id")
    return joined.select("page_id", "digest", F.col("original.page_id").alias("refers_to"), F.col("original.url").alias("refers_url")).distinct()


def write_archive(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write one WARC record per page (page_id, url, html) as gzip files under a new folder `path`.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with the largest page_id
    becomes a response record and the others revisit records that refer to it.  A null html is an
    empty payload; blanks in a URL are written as %20.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    rows = rows.join(revisits(pages, least_bytes), ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page(column: str) -> F.Column:
        return F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    def address(column: str) -> F.Column:
        return F.regexp_replace(column, r"\s", "%20")

    size = F.octet_length("payload").cast("string")
    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(_END),
        F.when(again, F.lit("")).otherwise(F.col("payload")),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", address("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(line("WARC-Refers-To", page("refers_to")), line("WARC-Refers-To-Target-URI", address("refers_url")), line("WARC-Profile", F.lit(_REVISIT_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", _END).option(
        "maxRecordsPerFile", FILE_RECORDS
    ).option("compression", "gzip").text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, payload) of each record of an uncompressed archive file."""
    at = 0
    while at < len(content):
        end = content.index(_END.encode(), at)
        lines = content[at:end].decode().split("\r\n")[1:]
        headers = {name.lower(): value for name, _, value in (x.partition(": ") for x in lines)}
        start, at = end + 4, end + 4 + int(headers["content-length"])
        yield headers, content[content.index(_END.encode(), start) + 4 : at]
        at += len(_END)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archive files back: page_id, record_type, url, declared_digest, refers_to, payload.

    A revisit record's payload is empty; `refers_to` names the page that holds it.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(value: str | None) -> int | None:
            digits = (value or "").removeprefix("<urn:x-page:").removesuffix(">")
            return int(digits) if digits else None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = {"page_id": pa.int64(), "record_type": pa.string(), "url": pa.string(), "declared_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))

        for files in batches:
            for content in files.column("content"):
                rows = []
                for h, payload in parse_records(gzip.decompress(content.as_py())):
                    rows.append((number(h["warc-record-id"]), h["warc-type"], h.get("warc-target-uri"), h["warc-payload-digest"].removeprefix("sha1:"), number(h.get("warc-refers-to")), payload))
                yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, record_type string, url string, declared_digest string, refers_to long, payload binary")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive pages under the shared folder, read the archive back and resolve its revisits.

    Returns per page: page_id, payload_bytes and payload_digest (of the payload that the record holds
    or refers to), record_type, refers_to, and intact (the digest is the one in the record's header).
    """
    spark = pages.sparkSession
    V.use_small_batches(spark)
    path = f"{new_run_root(spark, 'archive')}/warc"
    write_archive(pages, path)
    read = read_archive(spark, path).select(
        "page_id", "record_type", "refers_to", "declared_digest", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest")
    )
    read = stored(read, "records")
    held = read.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("size").alias("held_size"), F.col("digest").alias("held_digest"), F.col("digest").alias("declared_digest")).distinct()
    joined = read.join(held, ["refers_to", "declared_digest"], "left")
    digest = F.coalesce("held_digest", "digest")
    return joined.select(
        "page_id", F.coalesce("held_size", "size").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to", (digest == F.col("declared_digest")).alias("intact")
    )
