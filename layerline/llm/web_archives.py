"""Web archives (WARC) in which repeated payloads are stored once.

Records are compared by payload digest: only digests, sizes and ids are
grouped. Of equal payloads one record stays a response; the others become
revisit records that name it and carry no payload. Records that come as
revisits, out of earlier archives, are joined to a response of their digest in
the same way, so that archives of several crawls merge into one set.

Records are packed into archives of bounded size, however long single pages are,
because a reader holds one archive at a time. Spark's text writer writes each
archive as one value, and the two line breaks that end its last record are the line
separator. So archives are committed like any table and a lost executor leaves no
half file behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.sources.landing import read_table
from layerline.sources.staging import shared_path, staged

# Payloads under this many bytes are cheaper to store again than to refer to.
LEAST_SHARED_BYTES = 1000
# An archive is larger only if it holds a single record.
ARCHIVE_BYTES = 64 << 20
RECORD_END = b"\r\n\r\n"

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("id long, url string, payload binary, payload_bytes long, digest string, record_type string, "
           "refers_to long")


def page_records(pages: DataFrame) -> DataFrame:
    """A record for each row of ``pages`` (``page_id``, ``url``, ``html``); a null html is an empty payload."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    return pages.select(F.col("page_id").alias("id"), "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("digest"))


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``records`` with ``refers_to`` and ``refers_to_url``: the response that stands for each, null for responses.

    The response of a digest is the record with a payload and the largest id.
    Rows that repeat its id stay responses too, as do payloads under
    ``least_bytes``. A record without a payload keeps its old reference, if it
    has one, where no response of its digest is there.
    """
    old = F.col("refers_to") if "refers_to" in records.columns else F.lit(None)
    records = records.select("id", "url", "payload", "payload_bytes", "digest", old.cast("long").alias("old"))
    shared = records.where(F.col("payload_bytes") >= least_bytes)
    responses = shared.groupBy("digest").agg(
        F.max(F.when(F.col("payload").isNotNull(), F.struct("id", "url"))).alias("response"),
        F.count(F.lit(1)).alias("records")).where("records > 1").select("digest", "response")
    # A table of its own lets the join split a digest that very many records share.
    responses = staged(responses, "responses")
    joined = records.join(responses, "digest", "left")
    other = (F.col("payload_bytes") >= least_bytes) & ~F.col("response.id").eqNullSafe(F.col("id"))
    refers_to = F.when(other | F.col("payload").isNull(), F.coalesce("response.id", "old"))
    return joined.select("id", "url", "payload", "payload_bytes", "digest", refers_to.alias("refers_to"),
                         F.when(refers_to.isNotNull(), F.col("response.url")).alias("refers_to_url"))


def _header(name: str, value: Column) -> Column:
    """A header line; nothing if the value is null. Blanks and control characters would break the line."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x20\x7F]", "%20")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _record_id(of: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), of.cast("string"), F.lit(">"))


def _packer(archive_bytes: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Records joined into archives; the end of an archive's last record is left to the writer."""
        held, size = [], 0
        for batch in batches:
            for record in batch["record"]:
                length = len(record) + len(RECORD_END)
                if held and size + length > archive_bytes:
                    yield pd.DataFrame({"archive": [RECORD_END.join(held)]})
                    held, size = [], 0
                held.append(record)
                size += length
        if held:
            yield pd.DataFrame({"archive": [RECORD_END.join(held)]})

    return pack


def write_archives(records: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write resolved ``records`` as WARC files with fresh headers below ``path``.

    A file has at most ``archive_bytes``, unless a single record is longer.
    """
    revisit = F.col("refers_to").isNotNull() | F.col("payload").isNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"),
                    _header("Content-Length", F.col("payload_bytes")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload").cast("string")))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(_record_id(F.col("id")), F.lit("<urn:page:>"))),
        _header("WARC-Date", written),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", _record_id(F.col("refers_to"))),
        _header("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(F.col("block"))),
        F.lit("\r\n"))
    whole = records.withColumn("block", block).select(F.concat(head, "block").cast("binary").alias("record"))
    archives = whole.mapInPandas(_packer(archive_bytes), "archive binary")
    (archives.select(F.col("archive").cast("string")).write
     .option("lineSep", RECORD_END.decode()).option("maxRecordsPerFile", 1).text(path))


def _parse(archive: bytes) -> Iterator[tuple]:
    """The records of one archive file, found by their stated lengths."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8").split("\r\n")
        head = dict(line.split(": ", 1) for line in lines[1:])
        block_end = end + 4 + int(head["Content-Length"])
        http_end = archive.index(b"\r\n\r\n", end + 4, block_end) + 4
        http = dict(line.split(b": ", 1) for line in archive[end + 4:http_end - 4].split(b"\r\n")[1:])
        payload = archive[http_end:block_end] if head["WARC-Type"] == "response" else None
        page, response = (head.get(name, "").removeprefix("<urn:page:").rstrip(">") for name in (
            "WARC-Record-ID", "WARC-Refers-To"))
        yield (int(page) if page else None, head.get("WARC-Target-URI"), payload, int(http[b"Content-Length"]),
               head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"], int(response) if response else None)
        at = block_end + 4


def _parse_files(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in files:
        for archive in batch["content"]:
            rows = pd.DataFrame(_parse(archive), columns=[c.split()[0] for c in RECORDS.split(", ")])
            yield rows.astype({"id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``; a revisit has no payload, but its response's size and digest."""
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(_parse_files, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as deduplicated archives and report every record as read back from them."""
    path = shared_path(spark, "archives")
    write_archives(resolve_revisits(page_records(read_table(spark, sf_dir, "pages"))), path)
    return read_archives(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        "record_type", "refers_to")
