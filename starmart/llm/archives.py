"""Converting ARC web archives, the format before WARC, to WARC and reading WARC back.

An ARC archive opens with a block that names its version; the version says which fields the
header line of each record has, and the line ends with the record's declared length. What WARC
asks for beyond that is made from the record: an identifier, the timestamp, the record type and
the payload's digest. Equal payloads are stored once: the earliest record is the response, and
the others become revisits that refer to it.

WARC files are written by Spark's own text writer, so a lost executor leaves no partial file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.store import stored

#: Fields after the URL on a record's header line, by archive version. A URL may hold spaces.
HEADER_FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: ("ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
#: Shorter payloads are cheaper to repeat than to refer to.
MIN_REVISIT_BYTES = 100

_ARC_RECORD = (
    "archive_id long, position long, url string, ip string, date string, content_type string, "
    "head binary, payload binary, digest string"
)


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped, without the opening version block. A line
    that is no header, as after a wrong length, is passed over."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    fields, at, position = HEADER_FIELDS[1], 0, 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        values = content[at:end].strip().rsplit(b" ", len(fields))
        at = end + 1
        if values[0].startswith(b"filedesc:"):
            size = int(values[-1]) if values[-1].isdigit() else 0
            lines = content[at : at + size].split(b"\n")
            version = lines[0].split(b" ")[0]
            fields = HEADER_FIELDS.get(int(version) if version.isdigit() else 1, HEADER_FIELDS[1])
            at += size
            continue
        if len(values) <= len(fields) or not values[-1].isdigit():
            continue
        size = int(values[-1])
        record = dict(zip(fields, (v.decode("latin-1") for v in values[1:])))
        block, at = content[at : at + size], at + size
        head = b""
        if block.startswith(b"HTTP/"):
            cut = min((k + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (k := block.find(gap)) >= 0), default=len(block))
            head, block = block[:cut], block[cut:]
        yield {
            "position": position,
            "url": values[0].decode("utf-8", "replace"),
            **{k: record[k] for k in ("ip", "date", "content_type")},
            "head": head,
            "payload": block,
            "digest": hashlib.sha256(block).hexdigest(),
        }
        position += 1


def read_arc_files(spark: SparkSession, path: str) -> DataFrame:
    """``archive_id`` and ``content`` of the ARC files under ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.xxhash64("path").alias("archive_id"), "content")


def parse_arcs(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives`` (archive_id, content)."""

    def run(batches):
        schema = pa.schema([(k, _ARROW[t]) for k, t in (x.split() for x in _ARC_RECORD.split(", "))])
        for batch in batches:
            for archive_id, content in zip(batch.column("archive_id").to_pylist(), batch.column("content")):
                rows = [{"archive_id": archive_id, **r} for r in arc_records(content.as_py() or b"")]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive_id", "content").mapInArrow(run, _ARC_RECORD)


_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _record_id(archive_id: Column, position: Column) -> Column:
    """The same identifier for the same record in every run, in the form of a UUID."""
    h = F.md5(F.concat_ws("/", archive_id.cast("string"), position.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-3"), parts[2], F.lit("-8"), parts[3], F.lit("-"), parts[4], F.lit(">"))


def _iso(date: Column) -> Column:
    """yyyyMMddHHmmss, of which old archives may lack the end, as WARC writes it."""
    full = F.concat(date, F.substring(F.lit("00000101000000"), F.length(date) + 1, F.lit(14)))
    return F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")


def to_warc(records: DataFrame) -> DataFrame:
    """One column ``value``: the WARC record of each row of ``parse_arcs``, less its last line
    feed, which the text writer adds."""
    place = F.struct("archive_id", "position", "url", "date")
    repeated = (
        records.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("of_digest"), "first")
    )
    # Once stored, its size is known: payloads are only shuffled if it cannot be broadcast.
    joined = records.join(stored(repeated, "payloads"), F.col("digest") == F.col("of_digest"), "left")
    http = F.length("head") > 0
    revisit = F.coalesce(
        (F.col("first.archive_id") != F.col("archive_id")) | (F.col("first.position") != F.col("position")), F.lit(False)
    )
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", _record_id(F.col("archive_id"), F.col("position"))),
        line("WARC-Date", _iso(F.col("date"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, _record_id(F.col("first.archive_id"), F.col("first.position")))),
        line("WARC-Refers-To-Target-URI", F.when(revisit, F.regexp_replace("first.url", r"\s", "%20"))),
        line("WARC-Refers-To-Date", F.when(revisit, _iso(F.col("first.date")))),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("X-Source-Archive", F.col("archive_id")),
        line("X-Payload-Length", F.length("payload")),
        line("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block)),
        F.lit("\r\n"),
    )
    return joined.select(F.concat(header.cast("binary"), block, F.lit("\r\n\r").cast("binary")).cast("string").alias("value"))


def convert_arcs(archives: DataFrame, path: str) -> None:
    """Write the records of ``archives`` (archive_id, content) as gzipped WARC files to the new
    folder ``path``."""
    to_warc(parse_arcs(archives)).write.option("compression", "gzip").option("lineSep", "\n").text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file."""
    raw = io.BytesIO(content)
    source = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while first := source.readline():
        if not first.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := source.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, source.read(int(headers.get("content-length", 0)))


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``. Length and digest of a response are
    those of the payload as read; a revisit has those of the payload that it refers to."""

    def run(batches):
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in warc_records(content.as_py()):
                    kind = headers.get("warc-type")
                    size = headers.get("x-payload-length")
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
                    if kind != "revisit":
                        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else block
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    source = headers.get("x-source-archive")
                    rows.append((
                        headers.get("warc-record-id"), kind, headers.get("warc-target-uri"), headers.get("warc-date"),
                        headers.get("warc-refers-to"), source and int(source), size and int(size), digest,
                    ))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64() if n in ("archive_id", "payload_bytes") else pa.string()) for n, c in zip(names, zip(*rows))], names
                    )

    schema = (
        "record_id string, record_type string, url string, date string, refers_to_id string, archive_id long, "
        "payload_bytes long, payload_digest string"
    )
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, schema)
