"""Web archives compressed with a dictionary of their own (.warc.zst).

Records of one crawl repeat the same headers and markup, and each has to be
readable alone. So a Zstandard dictionary is built from archived records, each
file begins with it in a skippable frame, and every record is a frame of its
own, compressed with it.

Archives are written by Spark's text writer, which commits whole files only and
reaches any storage that Spark does. It ends every row with a separator; that
is an empty skippable frame here, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorpace.llm.sampling import drawn
from floorpace.shared import new_folder

#: First four bytes of the frame that holds the dictionary, and an empty frame to skip.
DICTIONARY_FRAME = bytes.fromhex("5d2a4d18")
EMPTY_FRAME = bytes.fromhex("502a4d1800000000")
#: The dictionary is built from about this many records at most, cut to so many bytes each.
SAMPLE_RECORDS, SAMPLE_BYTES = 2000, 20_000
DICTIONARY_BYTES = 64_000
#: Payload bytes of one archive, on average.
ARCHIVE_BYTES = 64_000_000
LEVEL = 6
#: Compressed bytes that the reader takes at once.
PIECE_BYTES = 16_384

_ID = "<urn:page:{}>"
_SPACE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: a response, or without the payload a revisit of an earlier one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    uri = _SPACE.sub(lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_ID.format(page_id)}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_ID.format(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record that :func:`record` wrote; the payload's digest and size are computed anew where it is there."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:"):-1]) not in ("", "None") else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload": None if revisit else payload}


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like the samples; where they are too few to learn from, their own bytes serve as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b" ")


def frames(data: bytes) -> Iterator[bytes]:
    """The records of one archive, each decompressed alone."""
    if not data:
        return
    if data[:4] != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with its dictionary")
    at = 8 + int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:at]))
    while at < len(data):
        if data[at:at + 1] != b"\x28":  # a frame to skip
            at += 8 + int.from_bytes(data[at + 4:at + 8], "little")
            continue
        # Fed in pieces: what follows a frame's end is copied, and that mustn't be the rest of the archive.
        one, out = reader.decompressobj(), []
        while not one.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a record")
            out.append(one.decompress(data[at:at + PIECE_BYTES]))
            at += PIECE_BYTES
        at = min(at, len(data)) - len(one.unused_data)
        yield b"".join(out)


def write_archives(pages: DataFrame, path: str, least_revisit: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives below ``path``.

    Of equal payloads of ``least_revisit`` bytes or more, that with the largest
    page_id is a response and the others are revisits of it. NULL html is an
    empty payload. An empty table gives no records. A page without an id is a
    response; rows that repeat an id are written each.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    digest = F.unhex(F.sha1(payload))
    size, rows = pages.agg(F.sum(F.octet_length(payload)), F.count("*")).first()
    # Drawn by a hash, so that the tasks send the driver no more than the sample.
    sample = pages.filter(drawn(min(1.0, SAMPLE_RECORDS / max(1, rows)), "page_id", "url"))
    sample = sample.select("page_id", "url", F.substring(payload, 1, SAMPLE_BYTES).alias("html")).collect()
    dictionary = build_dictionary([record(r.page_id, r.url, r.html.encode()[:SAMPLE_BYTES], None) for r in sample])

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        begun = False
        for pdf in batches:
            out = [] if begun or not len(pdf) else [DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary]
            begun = begun or bool(len(pdf))
            for page_id, url, html, first in zip(pdf["page_id"], pdf["url"], pdf["html"], pdf["first"], strict=True):
                out.append(writer.compress(record(page_id, url, html.encode(), None if first == page_id else first)))
            yield pd.DataFrame({"frame": out})

    # Only ids and digests are grouped: a payload that most pages share is as small here as any.
    ids = pages.select("page_id", digest.alias("digest"), F.octet_length(payload).alias("size")).filter(F.col("size") >= least_revisit)
    first = ids.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    known = ids.join(first, "digest").groupBy(F.col("page_id").alias("id")).agg(F.max(F.struct("digest", "first")).alias("f"))
    rows = pages.select("page_id", "url", payload.alias("html"), digest.alias("own"))
    rows = rows.join(known, (rows["page_id"] == known["id"]) & (rows["own"] == known["f.digest"]), "left")
    rows = rows.select(F.col("page_id").cast("string"), "url", "html", F.col("f.first").cast("string").alias("first"))
    archives = max(1, -(-(size or 0) // ARCHIVE_BYTES), spark.sparkContext.defaultParallelism)
    (rows.repartition(archives, "page_id").mapInPandas(archive, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode()).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload."""
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def table(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for data in pdf["content"]:
                rows, size = [], 0
                for frame in frames(data):
                    rows.append(parse_record(frame))
                    size += len(frame)
                    if size > 8_000_000:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(parsed, "page_id long, url string, payload_bytes long, payload_digest string, "
                                     "record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of a folder in the shared folder and list the records read back."""
    path = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).drop("payload")
