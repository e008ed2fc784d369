"""Converting legacy ARC archives to WARC, and reading WARC archives back.

An ARC file opens with a version block; the version decides which fields the
header line of every record has.  Each line ends with the record's length in
bytes, which is all that separates records.  WARC needs more than ARC holds:
record identifiers, types, ISO timestamps and digests are made from what is
there, so that converting the same archive again gives the same records.

Captures with equal payloads are stored once; the others become ``revisit``
records that refer to the first.  Archives are written and read by Spark, so
they can lie wherever the cluster's file systems reach.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line, by ARC version.
HEADER_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
# Payloads shorter than this are always stored.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 2000
# Field of revisit records with the length of the payload they leave out; HTTP headers may lack it or state another.
PAYLOAD_BYTES = "X-Payload-Bytes"
_DATE = re.compile(rb"\d{14}\Z")


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file, in order, without its version block.

    Lines that are no header of the file's version (torn records, stray
    blank lines) are skipped.  A last record cut short has the bytes there are.
    """
    content, at, fields = _plain(content), 0, HEADER_FIELDS[b"1"]
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line, at = content[at:end].rstrip(b"\r"), end + 1
        opening = line.startswith(b"filedesc://")
        values = line.rsplit(b" ", 4 if opening else len(fields) - 1)
        if len(values) != (5 if opening else len(fields)) or not values[-1].isdigit() or not _DATE.match(values[2]):
            continue
        length = int(values[-1])
        block, at = content[at : at + length], at + length
        if opening:
            fields = HEADER_FIELDS.get(block[:1], fields)
        else:
            yield dict(zip(fields, values, strict=True)) | {"block": block}


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a block with its closing blank line (empty if there is none), and the payload."""
    if block.startswith(b"HTTP/"):
        head, gap, payload = block.partition(b"\r\n\r\n")
        return head + gap, payload
    return b"", block


def header_value(head: bytes, name: str) -> str | None:
    """A field of a block of header lines, whatever its case."""
    for line in head.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def arc_records(archives: DataFrame, rank_header: str) -> DataFrame:
    """Records of ARC files (``content``), with the identifier, date and digest that WARC needs.

    ``rank`` is the number in the HTTP header field ``rank_header``.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in parse_arc(content):
                    head, payload = http_parts(record["block"])
                    rank = header_value(head, rank_header)
                    digest = hashlib.sha256(payload).hexdigest()
                    date = record["date"].decode()
                    url = record["url"].decode("utf-8", "replace")
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {date} {rank} {digest}")
                    iso = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
                    rank = int(rank) if rank and re.fullmatch(r"-?\d+", rank) else None
                    rows.append((f"urn:uuid:{name}", rank, url, record["ip"].decode("latin-1"), iso, digest, len(payload), head, payload))
                yield pd.DataFrame(rows, columns=columns.split()).astype({"rank": "Int64"})

    columns = "record_id rank url ip date payload_digest payload_bytes head payload"
    kinds = "string long string string string string long binary binary"
    schema = ", ".join(map(" ".join, zip(columns.split(), kinds.split(), strict=True)))
    return archives.select(F.col("content").cast("binary").alias("content")).mapInPandas(parse, schema)


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as compressed WARC files into ``folder``.

    Of records with equal payloads of at least 100 bytes, the one with the
    least ``rank`` (then identifier) is a ``response``; the others are
    ``revisit`` records that keep the HTTP header and refer to it.
    """
    long = records.filter(F.col("payload_bytes") >= REVISIT_BYTES)
    first = F.min(F.struct(F.col("rank").isNull().alias("unranked"), "rank", "record_id"))
    firsts = long.groupBy("payload_digest").agg(first["record_id"].alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    joined = records.join(firsts.select("payload_digest", "first_id"), "payload_digest", "left")
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    body = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(F.length("head") > 0, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.col("date")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Refers-To", F.concat(F.lit("<"), "first_id", F.lit(">"))),
                line(PAYLOAD_BYTES, F.col("payload_bytes").cast("string")),
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(F.length("head") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", F.length(body).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer copies bytes as they are and ends each record with the two line ends that WARC asks for.
    archive = joined.select(F.concat(header.cast("binary"), body).cast("string").alias("value"))
    writer = archive.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_warc(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of one WARC file."""
    content, at = _plain(content), 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        head = content[at:end]
        length = int(header_value(head, "Content-Length") or 0)
        yield head, content[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def read_warc(spark: SparkSession, folder: str, rank_header: str) -> DataFrame:
    """Index of the WARC files in ``folder``.

    Digest and length are those of the stored payload; for a ``revisit``,
    which stores none, those that its headers state.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in parse_warc(content):
                    kind, (http, payload) = header_value(head, "WARC-Type"), http_parts(block)
                    digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                    if kind == "revisit":
                        digest = (header_value(head, "WARC-Payload-Digest") or "").removeprefix("sha256:")
                        size = int(header_value(head, PAYLOAD_BYTES) or header_value(http, "Content-Length") or 0)
                    ids = [(header_value(head, name) or "").strip("<>") or None for name in ("WARC-Record-ID", "WARC-Refers-To")]
                    rank = header_value(http, rank_header)
                    rows.append((*ids, int(rank) if rank and re.fullmatch(r"-?\d+", rank) else None, kind, digest, size))
                names = ["record_id", "refers_to_id", "rank", "record_type", "payload_digest", "payload_bytes"]
                yield pd.DataFrame(rows, columns=names).astype({"rank": "Int64"})

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(
        index, "record_id string, refers_to_id string, rank long, record_type string, payload_digest string, payload_bytes long"
    )


def convert_arc(archives: DataFrame, folder: str, rank_header: str = "X-Capture-Number") -> DataFrame:
    """Convert ARC files to WARC files in ``folder`` and return the index read back from them.

    ``archives`` has the files' bytes in ``content``, as Spark's ``binaryFile``
    source reads them; other columns are ignored, and null, empty or foreign
    contents hold no records.  One row per record: ``record_id``, ``rank``,
    ``record_type``, ``payload_digest``, ``payload_bytes`` and ``refers_to``,
    the ``rank`` of the record that a ``revisit`` refers to.
    """
    write_warc(arc_records(archives.filter("content is not null"), rank_header), folder)
    index = read_warc(archives.sparkSession, folder, rank_header)
    stored = index.filter("record_type != 'revisit'").select(F.col("record_id").alias("refers_to_id"), F.col("rank").alias("refers_to"))
    return index.join(stored, "refers_to_id", "left").drop("refers_to_id")
