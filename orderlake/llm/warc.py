"""Writing and reading web archives (WARC) compressed with a Zstandard dictionary.

Each file starts with a skippable frame that embeds the dictionary built from
the file's own records, followed by one compressed frame per record, so that
small pages compress well and a record can still be read alone. Spark's text
writer commits the files, on any file system and safe against repeated tasks;
what it writes between rows is an empty skippable frame, which decoders pass over.

Of pages with equal payloads, only the one with the largest id is stored in
full; the others are ``revisit`` records that refer to it.

Defined cases: a null payload is empty; a null address is left out of its
record; rows may repeat ids; an empty table gives no records.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import stored

# Little-endian magic numbers of skippable frames: the dictionary's, and an empty one that is plain ASCII.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "\x5e\x2a\x4d\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 8 * 1024
# Lengths of the stretches that training chooses among and compares; given, it need not try out several.
SEGMENT_BYTES, MATCH_BYTES = 1024, 8
FILE_BYTES = 32_000_000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")


def _record(row: dict, date: str) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit, which keeps its payload's digest and length only."""
    revisit, payload = row["refers_to"] is not None, row["payload"] or b""
    block = HTTP_HEAD + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{row['id']}>",
        "WARC-Date": date, "WARC-Target-URI": row["uri"] and "".join(row["uri"].splitlines()),
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(), "WARC-Payload-Length": len(payload),
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary from evenly spread stretches of every record; empty if the records are too few to train on."""
    samples = [r[i:i + SAMPLE_BYTES] for r in records for i in range(0, len(r), max(SAMPLE_BYTES, len(r) // 4))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=MATCH_BYTES).as_bytes()
    except zstandard.ZstdError:
        return b""


def _frames(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    records = [_record(row, date) for batch in batches for row in batch.to_pylist()]
    if not records:
        return
    dictionary = _dictionary(records)
    trained = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    compressor = zstandard.ZstdCompressor(level=3, **trained)
    yield pa.RecordBatch.from_pydict(
        {"frame": [DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary]})
    for i in range(0, len(records), 100):
        yield pa.RecordBatch.from_pydict({"frame": [compressor.compress(r) for r in records[i:i + 100]]})


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = 1000, file_bytes: int = FILE_BYTES,
                  date: datetime | None = None) -> None:
    """Write a record per row to files of about ``file_bytes`` (uncompressed) in the new folder ``path``.

    Payloads under ``min_revisit_bytes`` are always stored in full. ``date`` is the records' date, by default now.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.col(uri_col).cast("string").alias("uri"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    rows = rows.withColumn("content", F.when(long_enough, F.sha2("payload", 256)))
    # Stored, so that its size is known: if small enough to broadcast, the payloads need not be shuffled to meet it.
    repeated = stored(rows.where(long_enough).groupBy("content")
                      .agg(F.max("order").alias("last"), F.count("*").alias("n"))
                      .where("n > 1").select("content", "last"), "repeated-pages")
    decided = rows.join(repeated, "content", "left").select(
        "id", "uri", "payload", F.when(F.col("order") != F.col("last"), F.col("last").cast("string")).alias("refers_to"))
    total = rows.agg(F.sum(F.octet_length("payload") + 500)).first()[0] or 0
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    frames = (decided.repartition(total // file_bytes + 1)
              .mapInArrow(lambda batches: _frames(batches, stamp), "frame binary"))
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(path)


def _parse(content: bytes) -> Iterator[dict]:
    """The records of one archive file, one in memory at a time."""
    size = struct.unpack("<I", content[4:8])[0] if content[:4] == DICTIONARY_MAGIC else 0
    trained = {"dict_data": zstandard.ZstdCompressionDict(content[8:8 + size])} if size else {}
    stream = io.BufferedReader(zstandard.ZstdDecompressor(**trained).stream_reader(
        io.BytesIO(content), read_across_frames=True))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name.lower()] = value
        _, _, payload = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")
        stream.read(4)
        yield {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
               "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
               "payload_digest": fields["warc-payload-digest"].partition(":")[2],
               "payload_bytes": int(fields.get("warc-payload-length", len(payload))),
               "payload": payload if fields["warc-type"] == "response" else None}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder; a revisit has no payload, but its digest and length."""
    schema = pa.schema([(name, {"bigint": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                        for name, kind in (c.split() for c in RECORD.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held = []
                for record in _parse(content.as_py()):
                    held.append(record)
                    if len(held) == 100:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD)
