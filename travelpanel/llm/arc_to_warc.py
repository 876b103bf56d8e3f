"""Convert legacy ARC archives to WARC, storing repeated payloads once.

An ARC file starts with a record that names the fields of all header lines; each
record is a header line and as many bytes as it declares. WARC identifiers,
timestamps, types and digests are made from them.
"""

from __future__ import annotations

import gzip
import logging
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


FIELDS = ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length")
#: What a header field may hold; others hold no spaces.
PATTERNS = {"URL": "(.*)", "Archive-date": r"(\d{8,14})", "Content-type": "(.*)", "Archive-length": r"(\d+)"}


def header_fields(line: str, fields: tuple[str, ...]) -> dict[str, str] | None:
    """The named fields of a header line, or None if there are too few; URLs and content types may hold spaces."""
    found = re.fullmatch(" ".join(PATTERNS.get(f, r"(\S*)") for f in fields), line, re.DOTALL)
    values = found.groups() if found else line.rsplit(" ", len(fields) - 1)
    return dict(zip(fields, values, strict=True)) if len(values) == len(fields) else None


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file of either version, plain or gzipped.

    A record whose header line has too few fields is skipped with a warning. A line
    without a length is an error, since nothing after it can be read.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, FIELDS
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        if not line:  # records are parted by line ends
            at = end + 1
            continue
        length = re.search(r" ([0-9]+)$", line)
        if not length:
            raise ValueError(f"no record length in the ARC header line at byte {at}: {line[:200]!r}")
        start, at = end + 1, end + 1 + int(length[1])
        body = content[start:at]
        if line.startswith("filedesc:"):
            fields = tuple(body.decode("utf-8", "replace").split("\n")[1].rstrip("\r").split(" "))
            continue
        named = header_fields(line, fields)
        if named is None:
            logging.getLogger(__name__).warning("skipped an ARC record with too few header fields: %.200r", line)
            continue
        head, split, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
        yield {
            "url": named["URL"], "ip": named["IP-address"], "archived": named["Archive-date"], "mime": named["Content-type"],
            "http": head + split, "payload": payload,
        }


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files, given as rows with ``content`` (Spark's binaryFile source)."""
    names = ("url", "ip", "archived", "mime", "http", "payload")
    kinds = [pa.string()] * 4 + [pa.binary()] * 2

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in arc_records(content.as_py() or b""):
                    rows.append(record)
                    if len(rows) == 500:
                        yield _batch(rows, names, kinds)
                        rows = []
                yield _batch(rows, names, kinds)

    return files.select("content").mapInArrow(run, "url string, ip string, archived string, mime string, http binary, payload binary")


def _batch(rows: list[dict], names: tuple, kinds: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], list(names))


def record_id(*parts: Column) -> Column:
    """A WARC identifier that depends on ``parts`` alone."""
    digest = F.md5(F.concat_ws(" ", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def to_warc(records: DataFrame, key: Column, least: int = 1000) -> DataFrame:
    """WARC records (``value``, without the last line end) of ARC records.

    ``key`` is a number that tells the records apart. Of records with equal payloads of
    at least ``least`` bytes the one with the largest key holds the payload, and the
    others are revisits that refer to it.
    """
    rows = records.withColumns({"key": key, "digest": F.sha1("payload"), "size": F.octet_length("payload")})
    first = rows.where(F.col("size") >= least).groupBy("digest").agg(F.max("key").alias("refers_to"))
    rows = rows.join(first, "digest", "left")
    revisit = F.coalesce(F.col("refers_to") != F.col("key"), F.lit(False))
    date = F.regexp_replace(F.rpad("archived", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    web = F.octet_length("http") > 0
    head = F.concat_ws(
        LINE,
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(web, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("key"))),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: "), record_id(F.col("refers_to")))),
        # Extension fields: what a reader would otherwise have to look up in the record referred to.
        F.concat(F.lit("Source-Key: "), F.col("key").cast("string")),
        F.when(revisit, F.concat(F.lit("Refers-To-Source-Key: "), F.col("refers_to").cast("string"))),
        F.concat(F.lit("Payload-Length: "), F.col("size").cast("string")),
        F.concat(F.lit("Content-Type: "), F.when(web, "application/http;msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return rows.select(F.concat(head.cast("binary"), F.lit(LINE * 2).cast("binary"), block, F.lit(LINE).cast("binary")).cast("string").alias("value"))


def write_warc(warc: DataFrame, folder: str, records_per_file: int = 2_000) -> None:
    """Write gzipped WARC files of at most ``records_per_file`` records to a new folder."""
    options = {"lineSep": LINE, "compression": "gzip", "maxRecordsPerFile": records_per_file}
    warc.write.options(**options).text(folder)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC file."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").split(LINE)
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        yield fields, content[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """``fields`` (a map) and ``payload`` of every WARC record in a folder; revisits have no payload."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    fields, binary = pa.map_(pa.string(), pa.string()), pa.binary()

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for head, block in warc_records(content.as_py()):
                    web = head["WARC-Type"] != "resource"
                    payload = None if head["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2] if web else block
                    rows.append({"fields": list(head.items()), "payload": payload})
                yield _batch(rows, ("fields", "payload"), [fields, binary])

    return files.mapInArrow(run, "fields map<string, string>, payload binary")


def archive_index(warc: DataFrame) -> DataFrame:
    """Key, payload size and digest, type and record referred to of each record read back.

    Sizes and digests of responses are measured on the payload itself.
    """
    field = F.col("fields").getItem
    return warc.select(
        field("Source-Key").cast("long").alias("key"),
        F.coalesce(F.octet_length("payload").cast("long"), field("Payload-Length").cast("long")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index(field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        field("Refers-To-Source-Key").cast("long").alias("refers_to"),
    )
