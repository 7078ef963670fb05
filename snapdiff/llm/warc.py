"""Web archives without repeated payloads: WARC files with revisit records.

Only headers are shuffled by payload digest, to find each digest's original response. Pages that
repeat it are written as revisit records, which refer to that response instead of holding the
payload again. Every record gets fresh headers, with an id that no other run uses.

Archives are plain WARC files, not compressed, so each record can be read from its own offset.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Payloads shorter than this aren't worth a revisit record.
LEAST_BYTES = 1000
# Archives hold about this many bytes of text, so that one fits a task's memory with ease.
ARCHIVE_BYTES = 24 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"
# Spark's text writer ends each value with this, as WARC ends each record.
RECORD_END = CRLF * 2
_RECORD_ID = "urn:page:"


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Add refers_to to (page, digest, bytes): the largest page of the same digest, if another.

    Null for pages that hold their own payload, which those under ``least_bytes`` always do.
    """
    large = F.col("bytes") >= least_bytes
    originals = (
        pages.where(large)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    other = F.when(large & (F.col("original") != F.col("page")), F.col("original"))
    return pages.join(originals, "digest", "left").withColumn("refers_to", other).drop("original")


def _record_id(run: str, page: Column) -> Column:
    return F.concat(F.lit(f"<{_RECORD_ID}{run}:"), F.col("digest"), F.lit(":"), page, F.lit(">"))


def _header(lines: list[tuple[str, Column]]) -> Column:
    """Header lines, without those whose value is null."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in lines))


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_bytes: int = LEAST_BYTES,
) -> None:
    """Write a WARC record per page to archives under ``path``.

    A null page text counts as empty. Line breaks in a URL become spaces; a null URL has no header.
    Pages without an id are written but never referred to. Rows that repeat an id are each written; they
    share a record id only if their payloads are equal too.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "bytes": F.octet_length("payload").cast("long")}
    )
    headers = rows.select("page", "digest", "bytes")
    revisits = resolve_revisits(headers, least_bytes).where("refers_to IS NOT NULL").select("page", "digest", "refers_to").distinct()
    total = headers.agg(F.sum("bytes")).first()[0] or 0

    run = uuid.uuid4().hex
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}"),
        F.lit(f"Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(CRLF * 2),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header(
            [
                ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
                ("WARC-Record-ID", _record_id(run, F.coalesce(F.col("page").cast("string"), F.lit("")))),
                ("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                ("WARC-Profile", F.when(revisit, PROFILE)),
                ("WARC-Refers-To", _record_id(run, F.col("refers_to").cast("string"))),
                ("Content-Type", F.lit("application/http;msgtype=response")),
                ("Content-Length", F.octet_length(block).cast("string")),
            ]
        ),
        F.lit(CRLF),
        block,
    )
    archives = max(total // ARCHIVE_BYTES + 1, 1)
    (
        rows.repartition(int(archives), "page", "digest")
        .join(revisits, ["page", "digest"], "left")
        .select(record.alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "none")
        .text(path)
    )


def _records(data: bytes):
    """Each record's header fields, by lower-case name, and its block, found by the stated length."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(re.findall(r"(?m)^([^:\r\n]+): ?(.*?)\r?$", data[at:end].decode()))
        fields = {name.lower(): value for name, value in fields.items()}
        size = int(fields["content-length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size + len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back, a row per record: page_id, url, record_type, refers_to, payload_digest,
    payload_bytes and payload (null for a revisit).
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def page_of(field: str | None) -> int | None:
        digits = (field or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in _records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["warc-type"] == "revisit"
                    rows.append(
                        {
                            "page_id": page_of(fields["warc-record-id"]),
                            "url": fields.get("warc-target-uri"),
                            "record_type": fields["warc-type"],
                            "refers_to": page_of(fields.get("warc-refers-to")),
                            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                            "payload_bytes": int(re.search(rb"(?i)content-length: *(\d+)", http)[1]),
                            "payload": None if revisit else payload,
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, from_arrow_schema(schema))


def fill_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Give each revisit the ``columns`` of the response it refers to, which has its payload digest.

    Responses pass through; a revisit whose response is missing gets nulls.
    """
    response = [F.col("page_id").alias("refers_to"), "payload_digest", F.struct(*columns).alias("held")]
    keys = ["refers_to", "payload_digest"]
    held = records.where("record_type = 'response'").select(*response).dropDuplicates(keys)
    revisit = F.col("record_type") == "revisit"
    return (
        records.join(held, keys, "left")
        .withColumns({c: F.when(revisit, F.col("held")[c]).otherwise(F.col(c)) for c in columns})
        .select(records.columns)
    )
