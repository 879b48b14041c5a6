"""Web archives: segmented WARC records with chunked HTTP bodies, written and read back."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from drivesense.llm.storage import start_run, stored

#: Longest chunk of a body and longest segment of a record, in characters.
CHUNK_CHARS, SEGMENT_CHARS = 8192, 32768
#: Records in one file: with full segments a file unpacks to 70 MB or less of ASCII text.
FILE_RECORDS = 2000
#: Equal payloads of at least this many bytes are stored once.
LEAST_REVISIT_BYTES = 1000

PARTS = ("page_id long, url string, record_type string, refers_to long, digest string, origin string, "
         "segment int, total_length long, payload binary, problem string")
_LENGTH = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")


def _pieces(text: Column, length: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{length}}}"), F.lit(0))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a null value leaves its line out."""
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped files in ``path``.

    The payload is the html in UTF-8 (null: empty), in an HTTP response with
    chunked framing. Of equal payloads of 1000 bytes or more, the rows with the
    largest page_id are stored as responses, and the others as revisits that
    refer to it. A record longer than a segment goes on in continuation records.
    Only page ids and digests are compared, and the html moves once, by page_id.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha1(html).alias("digest"))
    long_rows = rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    last = long_rows.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = (long_rows.join(last, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
                .select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "refers_to"))
    known = rows["page_id"].eqNullSafe(F.col("id")) & (rows["digest"] == F.col("of"))
    rows = rows.join(revisits, known, "left").drop("id", "of")

    is_revisit = F.col("refers_to").isNotNull()
    chunks = F.transform(_pieces(F.col("html"), CHUNK_CHARS), lambda x: F.concat(F.hex(F.octet_length(x).cast("long")), F.lit("\r\n"), x, F.lit("\r\n")))
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = F.when(is_revisit, F.lit(head + "\r\n")).otherwise(
        F.concat(F.lit(head + "Transfer-Encoding: chunked\r\n\r\n"), F.array_join(chunks, ""), F.lit("0\r\n\r\n")))
    rows = rows.select("page_id", "url", "digest", "refers_to", block.alias("block"), F.expr("uuid()").alias("id"))
    rows = rows.select("*", F.octet_length("block").alias("total"), _pieces(F.col("block"), SEGMENT_CHARS).alias("segments"))
    rows = rows.drop("block").select("*", F.size("segments").alias("n"), F.posexplode("segments").alias("k", "segment"))
    first, alone, last_one = F.col("k") == 0, F.col("n") == 1, F.col("k") == F.col("n") - 1
    uri = F.regexp_replace("url", "[\\x00-\\x20]", "%20")
    header = F.concat(F.lit("WARC/1.1\r\n"), _lines(
        ("WARC-Type", F.when(~first, "continuation").when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(first, F.col("id")).otherwise(F.expr("uuid()")), F.lit(">"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.when(first, uri)),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("Page-ID", F.when(first, F.col("page_id"))),
        ("Refers-To-Page-ID", F.when(first, F.col("refers_to"))),
        ("WARC-Segment-Number", F.when(~alone, F.col("k") + 1)),
        ("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:uuid:"), F.col("id"), F.lit(">")))),
        ("WARC-Segment-Total-Length", F.when(~alone & last_one, F.col("total"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("segment"))), F.lit("\r\n"))
    rows.select(F.concat(header, "segment").alias("value")).write.options(
        lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path)


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of every record in an unpacked archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        body = data.find(b"\r\n\r\n", at) + 4
        if body < 4:
            return
        fields = dict(line.split(": ", 1) for line in data[at:body - 4].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        at = body + int(fields.get("Content-Length", 0))
        yield fields, data[body:at]


def http_payload(block: bytes) -> tuple[bytes | None, str | None]:
    """The body of an HTTP response with its chunked framing undone, or what is wrong with it."""
    end = block.find(b"\r\n\r\n")
    if end < 0:
        return None, "no end of the HTTP header"
    if b"transfer-encoding: chunked" not in block[:end].lower():
        return block[end + 4:], None
    at, chunks = end + 4, []
    while size := _LENGTH.match(block, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(chunks), None
        at = size.end() + length
        if block[at:at + 2] != b"\r\n":
            return None, "a chunk has another length than it says"
        chunks.append(block[size.end():at])
        at += 2
    return None, "the last chunk is missing"


def _unpack(content: bytes) -> bytes:
    """All gzip members of a file; a file that isn't packed stays as it is."""
    if content[:2] != b"\x1f\x8b":
        return content
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out)


def _read_files(batches):
    names = [x.split()[0] for x in PARTS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.string()]
    number = lambda text: int(text) if text is not None else None

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for files in batches:
        for content in files.column(0):
            rows, size = [], 0
            for fields, block in _records(_unpack(content.as_py())):
                kind, segment = fields.get("WARC-Type"), number(fields.get("WARC-Segment-Number"))
                if kind not in ("response", "revisit", "continuation"):
                    continue
                payload, problem = (block, None) if segment else http_payload(block)
                origin = fields.get("WARC-Segment-Origin-ID") or fields.get("WARC-Record-ID")
                rows.append((number(fields.get("Page-ID")), fields.get("WARC-Target-URI"), kind, number(fields.get("Refers-To-Page-ID")),
                             fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), origin, segment,
                             number(fields.get("WARC-Segment-Total-Length")), payload, problem))
                size += len(block)
                if size > 8 << 20:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


def _join_segments(numbers: pa.Array, totals: pa.Array, blocks: pa.Array) -> pa.Array:
    """Whole payloads from the segments of each record, in order of their numbers."""
    out = []
    for order, total, parts in zip(numbers.to_pylist(), totals.to_pylist(), blocks, strict=True):
        whole = b"".join(parts[k].as_py() for k in sorted(range(len(order)), key=order.__getitem__))
        if sorted(order) != list(range(1, len(order) + 1)):
            payload, problem = None, "a segment is missing or repeated"
        elif total != len(whole):
            payload, problem = None, "the segments have another total length than the last one says"
        else:
            payload, problem = http_payload(whole)
        out.append({"payload": payload, "problem": problem})
    return pa.array(out, pa.struct([("payload", pa.binary()), ("problem", pa.string())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of all archives in ``path``, segments put together.

    Returns one row per record: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``digest``, ``payload`` (the body without chunked framing) and
    ``problem``, which says why a payload is null: a missing or repeated segment,
    a total length that doesn't fit, or broken framing. Only records in several
    segments are shuffled, by the id of their first.
    """
    parts = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read_files, PARTS)
    out = ["page_id", "url", "record_type", "refers_to", "digest", "payload", "problem"]
    first = F.struct(*(F.col(c) for c in out[:5]))
    grouped = parts.where("segment IS NOT NULL").groupBy("origin").agg(
        F.max(F.when(F.col("segment") == 1, first)).alias("first"), F.max("total_length").alias("total"),
        F.collect_list(F.struct("segment", "payload")).alias("parts"))
    join = F.arrow_udf(_join_segments, "struct<payload:binary,problem:string>")
    joined = grouped.select("first.*", join(F.col("parts")["segment"], "total", F.col("parts")["payload"]).alias("whole"))
    return parts.where("segment IS NULL").select(out).union(joined.select(*out[:5], "whole.payload", "whole.problem"))


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, read the archives back and describe each page's record and full payload."""
    spark = pages.sparkSession
    folder = start_run(spark, "archives")
    write_archives(pages, f"{folder}/warc")
    records = stored(read_archives(spark, f"{folder}/warc").select(
        "page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("n"), F.sha1("payload").alias("own")),
        folder, "records")
    stored_once = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("own").alias("digest"), F.col("n").alias("full"), F.col("own").alias("full_digest")).distinct()
    revisits = records.where("record_type = 'revisit'").join(stored_once, ["refers_to", "digest"], "left").select(
        "page_id", F.col("full").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"), "record_type", "refers_to")
    return records.where("record_type = 'response'").select(
        "page_id", F.col("n").alias("payload_bytes"), F.col("own").alias("payload_digest"), "record_type", "refers_to").union(revisits)
