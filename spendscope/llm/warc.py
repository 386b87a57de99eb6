"""Writes pages as WARC archives and reads them back as a table of chunks.

A payload longer than ``segment_bytes`` is written as WARC's own segments: the
response holds the first and continuation records hold the rest, so no step
after the page's own row needs the whole payload in memory. Reading yields one
row per record and chunk, with the payload's length and SHA-256 up to there;
the last chunk of a record has the digest of the whole.

A payload of at least ``revisit_bytes`` that several pages share is written
once, with the smallest page id; the other pages refer to it.

Archives are written and read by Spark's text source with WARC's record end as
line separator, so they can lie in any store Spark reaches. Files are gzipped
and therefore read in order, one task each.

Defined results for odd rows: null html is an empty payload; a null page id
counts as larger than any other and stays null; of rows that repeat the
smallest id all are responses; line breaks in urls are dropped; other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.common import LAST_ID, new_folder, read_table, spread_join, written

RECORD_END = b"\r\n\r\n"
CHUNKS = (
    "page_id long, record_type string, refers_to long, declared_digest string, "
    "chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean"
)


def with_revisits(pages: DataFrame, revisit_bytes: int = 100) -> DataFrame:
    """Adds ``payload``, its ``digest`` and ``refers_to``: the page that holds the
    same payload under a smaller id, if any."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(LAST_ID)).alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        payload.alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    keys = written(
        pages.where(F.octet_length("payload") >= revisit_bytes).select("page_id", "digest"), "warc-digests"
    )
    shared = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = (
        spread_join(keys, shared.where("n > 1").drop("n"), ["digest"], F.col("page_id"))
        .where("refers_to < page_id")
        .distinct()
    )
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, path: str, date: str, segment_bytes: int = 1 << 18) -> None:
    """Writes rows of ``with_revisits`` as gzipped WARC 1.1 files under ``path``."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    number = lambda column: column.cast("string")
    urn = lambda page_id: F.concat(F.lit("<urn:page:"), number(page_id), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        number(F.octet_length("payload")),
        F.lit("\r\n\r\n"),
    )
    size = F.octet_length("payload")
    count = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(size / segment_bytes))).cast("int")
    first = F.col("segment") == 1
    part = F.substring(F.col("payload"), (F.col("segment") - 1) * segment_bytes + 1, F.lit(segment_bytes))
    segments = pages.withColumn("segments", count).withColumn("segment", F.explode(F.sequence(F.lit(1), "segments")))
    block = F.concat(
        F.when(first, http).otherwise("").cast("binary"), F.when(revisit, F.lit(b"")).otherwise(part)
    )
    many = F.col("segments") > 1
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        line(
            "WARC-Record-ID",
            F.when(first, urn(F.col("page_id"))).otherwise(
                F.concat(F.lit("<urn:page:"), number(F.col("page_id")), F.lit(":"), number(F.col("segment")), F.lit(">"))
            ),
        ),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        F.when(first, line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))).otherwise(""),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", urn(F.col("refers_to"))),
            ),
        ).otherwise(""),
        F.when(many, line("WARC-Segment-Number", number(F.col("segment")))).otherwise(""),
        F.when(many & ~first, line("WARC-Segment-Origin-ID", urn(F.col("page_id")))).otherwise(""),
        F.when(
            many & (F.col("segment") == F.col("segments")), line("WARC-Segment-Total-Length", number(size + F.length(http)))
        ).otherwise(""),
        F.when(first, line("Content-Type", F.lit("application/http; msgtype=response"))).otherwise(""),
        line("Content-Length", number(F.octet_length("block"))),
        F.lit("\r\n"),
    )
    records = segments.withColumn("block", block).select(F.concat(head.cast("binary"), "block").cast("string").alias("value"))
    records.write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(path)


def _records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Headers and block of each record. A piece is what lies between two record
    ends; a block may contain record ends itself, so its length decides."""
    held = bytearray()
    pieces = iter(pieces)
    for piece in pieces:
        held += piece + RECORD_END
        while True:
            del held[: len(held) - len(held.lstrip(b"\r\n"))]
            end = held.find(RECORD_END)
            if end < 0:
                break
            headers = dict(x.split(b": ", 1) for x in bytes(held[:end]).split(b"\r\n")[1:])
            del held[: end + 4]
            length = int(headers[b"Content-Length"])
            while len(held) < length + 4:
                held += next(pieces) + RECORD_END
            yield headers, bytes(held[:length])
            del held[: length + 4]


def _page(urn: bytes | None) -> int | None:
    return int(urn.strip(b"<>").split(b":")[2]) if urn else None


def _read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("declared_digest", pa.string())]
        + [("chunk", pa.int32()), ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string())]
        + [("last", pa.bool_())]
    )
    rows: list[tuple] = []
    size = 0
    digest, total, expected, origin = hashlib.sha256(), 0, 0, ()
    for headers, block in _records(piece.as_py() for batch in batches for piece in batch["value"]):
        number = int(headers.get(b"WARC-Segment-Number", b"1"))
        if number == 1:
            http, _, block = block.partition(RECORD_END)
            kind = headers[b"WARC-Type"].decode()
            expected = 0 if kind == "revisit" else int(http.rpartition(b": ")[2])
            declared = headers[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
            origin = (_page(headers[b"WARC-Record-ID"]), kind, _page(headers.get(b"WARC-Refers-To")), declared)
            digest, total = hashlib.sha256(), 0
        digest.update(block)
        total += len(block)
        rows.append((*origin, number, block, total, digest.hexdigest(), total == expected))
        size += len(block) + 200
        if size > 1 << 23:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of all archives under ``path``: record, chunk number, data,
    and the payload's length and digest up to that chunk."""
    pieces = spark.read.option("lineSep", RECORD_END.decode()).text(path)
    return pieces.select(F.col("value").cast("binary").alias("value")).mapInArrow(_read_chunks, CHUNKS)


def archived_payloads(records: DataFrame) -> DataFrame:
    """Per record, the length and digest of its full payload: its own, or for a
    revisit that of the page it refers to."""
    records = written(records.where("last").drop("data", "chunk", "last"), "warc-records")
    held = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"),
        F.col("digest_so_far").alias("declared_digest"),
        F.col("bytes_so_far").alias("held_bytes"),
    )
    revisits = spread_join(
        records.where("record_type = 'revisit'"), held.distinct(), ["refers_to", "declared_digest"], F.col("page_id")
    )
    columns = ["page_id", "record_type", "refers_to"]
    return records.where("record_type = 'response'").select(
        *columns, F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest")
    ).unionByName(
        revisits.select(*columns, F.col("held_bytes").alias("payload_bytes"), F.col("declared_digest").alias("payload_digest"))
    )


def pages_round_trip(spark: SparkSession, data_dir: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archives every page and returns what the archives hold of each."""
    path = new_folder(spark, "warc")
    write_archives(with_revisits(read_table(spark, data_dir, "pages")), path, date)
    found = archived_payloads(read_archives(spark, path))
    return found.select(
        F.when(F.col("page_id") != LAST_ID, F.col("page_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
