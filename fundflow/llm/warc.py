"""Writes pages to WARC archives in which each payload is stored once, and reads archives back.

Only headers (id, digest and size) are shuffled to find the original of each payload; every later page with the same
payload becomes a revisit record that refers to it. A filter of bounded size then tells most pages apart from revisits,
so their payloads go straight from the table to an archive. Spark's text writer puts two line ends after each record,
as the format asks, so that each of its gzip files is an archive.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.shared import key_filter, stored, with_filter

#: Shorter payloads are stored each time; a reference would save nothing.
LEAST_BYTES = 100
#: Payload bytes in one archive, more or less.
ARCHIVE_BYTES = 32 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def find_revisits(headers: DataFrame) -> DataFrame:
    """id, digest and original (the smallest id with the same payload) of each page that repeats an earlier payload.

    headers: id, digest and bytes of each page. Pages without an id come after all others; rows that repeat the
    original's id are originals too. Short payloads have no revisits.
    """
    long = headers.where(F.col("bytes") >= LEAST_BYTES).groupBy("digest", "id").agg(F.count(F.lit(1)).alias("rows"))
    originals = (
        long.groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("id").alias("original"), F.sum("rows").alias("_rows"))
        .where("_rows > 1 and original is not null")
    )
    later = F.col("id").isNull() | (F.col("id") != F.col("original"))
    return long.join(originals, F.col("digest") == F.col("_digest")).where(later).select("id", "digest", "original")


def _page_key(id: Column, digest: Column) -> Column:
    return F.concat_ws(" ", digest, id.cast("string"))


def resolve_revisits(rows: DataFrame) -> DataFrame:
    """Adds original to rows with id, digest, bytes and payload: the id whose payload a revisit repeats, else null.

    Rows that the filter clears are not joined, so their payloads stay where they were read.
    """
    revisits = stored(find_revisits(rows.select("id", "digest", "bytes")))
    key = _page_key(F.col("id"), F.col("digest"))
    maybe = with_filter(rows, key, stored(key_filter(revisits.select(key))), "_maybe")
    known = revisits.select(key.alias("_key"), "original")
    joined = maybe.where("_maybe").join(known, key == F.col("_key"), "left").drop("_key")
    cleared = maybe.where("not _maybe").withColumn("original", F.lit(None).cast(rows.schema["id"].dataType))
    return cleared.unionByName(joined).drop("_maybe")


def _name(id: Column) -> Column:
    """The name of a page's record; that of a page without an id ends after the colon."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(id.cast("string")), F.lit("")), F.lit(">"))


def _record(uri: Column, date: Column) -> Column:
    """The text of one record, without the line ends that close it."""
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n")
    )
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _name(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _name(F.col("original")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))),
    )
    return F.concat(header, F.lit("\r\n\r\n"), "http", F.when(revisit, "").otherwise(F.col("payload"))), http


def write(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Writes one record per page to gzip archives in a new folder.

    A null payload counts as empty; a null url leaves out the target; line ends in a url are escaped. Other columns
    are left out.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256)).withColumn(
        "bytes", F.octet_length("payload").cast("long")
    )
    mean = rows.agg(F.avg("bytes")).first()[0] or 1
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    record, http = _record(uri, F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    (
        resolve_revisits(rows)
        .withColumn("http", http)
        .select(record.alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / max(mean, 1))))
        .text(folder)
    )


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """The header lines up to the next empty one, by lower-case name; empty at the end of the archive."""
    headers = {}
    stream.readline()
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def records(archive: bytes) -> Iterator[tuple[str | None, str | None, int, str, str, str | None, str | None]]:
    """(page id, url, payload bytes, digest, type, page it refers to, payload) of each record of a gzip archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)))
    page = lambda value: unquote_plus(value[10:-1]) if value and value != "<urn:page:>" else None
    while headers := _headers(stream):
        body = io.BytesIO(stream.read(int(headers["content-length"])))
        stream.read(4)
        kind, size = headers["warc-type"], int(_headers(body)["content-length"])
        yield (
            page(headers["warc-record-id"]), headers.get("warc-target-uri"), size,
            headers["warc-payload-digest"].removeprefix("sha256:"), kind, page(headers.get("warc-refers-to")),
            body.read().decode() if kind == "response" else None,
        )


def read(spark: SparkSession, folder: str, payloads: bool = True, id_type: str = "bigint") -> DataFrame:
    """One row per record of the archives in a folder; a revisit has no payload of its own (see with_payloads).

    id_type: the type of the page ids that were written. An empty string as an id is read as null.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
    names, kinds = (names, kinds) if payloads else (names[:-1], kinds[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows: list[tuple] = []
                for row in records(archive.as_py()):
                    rows.append(row[: len(names)])
                    if len(rows) == 1000:
                        yield _batch(rows, names, kinds)
                        rows = []
                if rows:
                    yield _batch(rows, names, kinds)

    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    files = spark.read.format("binaryFile").load(folder).select("content")
    found = files.mapInArrow(run, schema + (", payload string" if payloads else ""))
    return found.withColumns({name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")})


def with_payloads(found: DataFrame) -> DataFrame:
    """The records that read returns, each revisit with the payload of the response that it refers to.

    Only responses that a revisit refers to are shuffled.
    """
    revisit = F.col("record_type") == "revisit"
    wanted = found.where(revisit).select(F.col("refers_to").alias("page_id"), "payload_digest").distinct()
    originals = (
        found.where(~revisit)
        .join(wanted, ["page_id", "payload_digest"], "left_semi")
        .dropDuplicates(["page_id", "payload_digest"])
        .select(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"), F.col("payload").alias("_payload"))
    )
    same = (F.col("refers_to") == F.col("_page")) & (F.col("payload_digest") == F.col("_digest"))
    filled = found.where(revisit).join(originals, same, "left").withColumn("payload", F.col("_payload"))
    return found.where(~revisit).unionByName(filled.select(*found.columns))


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)], names)
