"""Web archives: writing pages as WARC records, and joining records into captures.

Each page becomes a request, a response (or a revisit, if an earlier page has
the same payload) and a metadata record.  The latter two name the request in
WARC-Concurrent-To, which is how the parts of a capture find each other again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Pages in one archive file, which a reader holds in memory.
PAGES_A_FILE = 2_000
RECORD = "id string, type string, concurrent_to string, refers_to string, url string, date string, digest string, length long, body string"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text in upper-case base32: five hexadecimal digits make four of base32."""
    digits = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(kind: str, key: Column) -> Column:
    """A name for a record, the same whenever the page is written."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), key))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def record(kind: str, name: Column, media: str, body: Column, **fields: Column) -> Column:
    """One whole record; fields that are null are left out."""
    lines = [F.lit(f"WARC/1.1{END}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), name)]
    lines += [F.concat(F.lit(f"WARC-{f.replace('_', '-')}: "), value) for f, value in fields.items()]
    lines += [F.concat(F.lit(f"Content-Type: {media}{END}Content-Length: "), F.octet_length(body).cast("string"))]
    return F.concat(F.concat_ws(END, *lines), F.lit(END + END), body, F.lit(END + END))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write page_id, url and html as compressed archives under ``path``, which must not exist.

    Of pages with equal payloads the one with the smallest page_id is the
    response, and the others revisit it.  A null html is an empty payload, a
    null url an empty one.  Rows without page_id are left out.  A page_id must
    be unique: rows that share one would be read back as one capture.
    """
    base = pages.where("page_id is not null").select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("html")
    )
    digests = base.select("page_id", base32_sha1(F.col("html")).alias("digest"))
    # Counted before the shuffle: a third of all pages may be empty.
    holders = digests.groupBy("digest").agg(F.min("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(holders, "digest").where("page_id > holder").select("page_id", "holder").distinct()
    key = F.col("page_id").cast("string")
    request, response = record_id("request", key), record_id("response", key)
    told = {"Date": F.lit(date), "Target_URI": F.col("url")}
    digest = F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))
    host = F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)
    asked = F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END))
    answer = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}")
    media = "application/http; msgtype="
    main = F.when(
        F.col("holder").isNull(),
        record("response", response, media + "response", F.concat(answer, F.col("html")), **told, Concurrent_To=request, Payload_Digest=digest),
    ).otherwise(
        record(
            "revisit", response, media + "response", answer, **told, Concurrent_To=request, Payload_Digest=digest,
            Refers_To=record_id("response", F.col("holder").cast("string")),
            Profile=F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )
    )
    about = record("metadata", record_id("metadata", key), "application/warc-fields", F.concat(F.lit("page_id: "), key, F.lit(END)), **told, Concurrent_To=request)
    records = F.concat(record("request", request, media + "request", asked, **told), main, about)
    lines = base.join(revisits, "page_id", "left").select(records.alias("value"))
    lines.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", PAGES_A_FILE).text(path)


def parse(data: bytes) -> Iterator[tuple]:
    """The records of one archive; a payload is hashed and measured here."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split(END)[1:])
        size = int(fields["Content-Length"])
        body = data[end + 4 : end + 4 + size]
        at = end + 4 + size
        payload = body.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
        digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
        if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't have its digest")
        told = (fields.get(f"WARC-{f}") for f in ("Concurrent-To", "Refers-To", "Target-URI", "Date"))
        yield fields["WARC-Record-ID"], fields["WARC-Type"], *told, digest, None if payload is None else len(payload), (body if payload is None else payload).decode()


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records under ``path``; without ``payloads``, responses have no body."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "type", "concurrent_to", "refers_to", "url", "date", "digest", "length", "body"]
        for batch in batches:
            for content in batch.column("content"):
                rows = [r if payloads or r[1] != "response" else (*r[:-1], None) for r in parse(gzip.decompress(content.as_py()))]
                for low in range(0, len(rows), 1_000):
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows[low : low + 1_000]], schema=shape)

    shape = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in RECORD.split(", ")])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: its request, response or revisit, and metadata.

    Parts are joined by the request that they name.  A capture without a
    request or metadata record has null there; records that name no request
    and aren't one belong to no capture.
    """
    part = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    of = lambda *kinds: F.max(F.when(F.col("type").isin(*kinds), part))
    request = F.when(F.col("type") == "request", F.col("id")).otherwise(F.col("concurrent_to"))
    joined = records.where(request.isNotNull()).groupBy(request.alias("capture"))
    return joined.agg(of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata"))


def captured_pages(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of each capture.

    A revisit has the size of the payload it refers to.
    """
    found = captures(records).select(
        F.regexp_extract("metadata.body", r"page_id: (-?\d+)", 1).cast("long").alias("page_id"), "response.*"
    )
    holders = found.where("type = 'response'").select(F.col("id").alias("refers_to"), F.col("page_id").alias("holder"), F.col("length").alias("size"))
    return found.join(holders, "refers_to", "left").select(
        "page_id", F.coalesce("length", "size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), F.col("holder").alias("refers_to")
    )
