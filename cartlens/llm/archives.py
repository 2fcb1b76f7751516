"""Conversion of legacy ARC web archives into WARC files with revisit records.

An ARC file begins with a version block that names the fields of its header lines; each record
is such a line followed by as many bytes as it declares.  Every record becomes a WARC record
with an identifier, date, type and payload digest of its own.  Of records with equal payloads
the last is written whole; the others refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.shared_files import new_file, open_file
from cartlens.session import materialize

REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_ID = "<urn:arc-record:{}:{}>"
# The fields of a header line where no version block names them.
ARC_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]


class ArcRecord(NamedTuple):
    fields: dict[str, str]
    body: bytes

    @property
    def payload_at(self) -> int:
        """Where the payload begins in the body: after the HTTP headers, if it has any."""
        end = self.body.find(b"\r\n\r\n") if self.body.startswith(b"HTTP/") else -1
        return end + 4 if end >= 0 else 0


def read_arc(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file of version 1 or 2, without its version block.

    A file may be compressed; if its end is missing or damaged, it is read up to there.  It ends at
    a header line that has no valid length, since what follows can't be told apart; an empty file has
    no records.  Without a version block that names fields, those of version 1 are meant.
    """
    if content[:2] == b"\x1f\x8b":
        content = _unzipped(content)
    names, at, started = ARC_FIELDS, 0, False
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip("\r")
        at = end + 1 if end >= 0 else len(content)
        if not line:
            continue
        values = line.split(" ")
        if not re.fullmatch(r"[0-9]{1,18}", values[-1]):
            return
        size = int(values[-1])
        body, at = content[at : at + size], at + size
        first, started = not started, True
        if line.startswith("filedesc:"):
            # A version block: its first line gives the version, its second the names of the fields.
            named = body.decode("utf-8", "replace").partition("\n")[2].partition("\n")[0].strip().split(" ")
            if named[0] == "URL":
                names = named
            if first or named[0] == "URL":
                continue
        # Only the first field, the URL, may hold spaces.
        rest = values[len(values) - len(names) + 1 :]
        yield ArcRecord(dict(zip(names, [" ".join(values[: len(values) - len(rest)]), *rest])), body)


def _unzipped(content: bytes) -> bytes:
    parts = []
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        try:
            while part := file.read1(1 << 20):
                parts.append(part)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            pass  # the rest can't be read
    return b"".join(parts)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for archive, content in zip(batch.column("archive"), batch.column("content")):
            for number, record in enumerate(read_arc(content.as_py() or b"")):
                payload = memoryview(record.body)[record.payload_at :]
                rows.append((archive.as_py(), number, hashlib.sha1(payload).hexdigest(), len(payload)))
        columns = list(zip(*rows)) or [[]] * 4
        types = [batch.schema.field("archive").type, pa.int32(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["archive", "number", "digest", "size"])


def _warc_record(record: ArcRecord, own: str, original: str | None) -> bytes:
    """A record of WARC 1.0; a revisit holds the HTTP headers alone."""
    payload_at, stamp = record.payload_at, record.fields.get("Archive-date", "")
    date = re.sub(r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", r"\1-\2-\3T\4:\5:\6Z", stamp)
    block = record.body[:payload_at] if original else record.body
    http = payload_at > 0
    headers = {
        "WARC-Type": "revisit" if original else "response" if http else "resource",
        "WARC-Record-ID": own,
        "WARC-Date": date if date != stamp else "1970-01-01T00:00:00Z",
        "WARC-Target-URI": record.fields.get("URL", ""),
        "WARC-IP-Address": record.fields.get("IP-address", ""),
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(record.body[payload_at:]).hexdigest(),
        "WARC-Refers-To": original or "",
        "WARC-Profile": _PROFILE if original else "",
        "Content-Type": "application/http; msgtype=response" if http else record.fields.get("Content-type", ""),
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def convert_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Convert ``archives`` (archive, content) into compressed WARC files in ``folder``.

    ``archive`` identifies an ARC file and ``content`` holds its bytes, as Spark's binaryFile
    source gives them.  Of records whose payloads are equal and hold 1000 bytes or more, the
    one of the largest archive (then the latest in it) is written whole.  Returns the place of
    each record: archive, number (from 0), file, offset, length.  ``archive`` is expected to be
    unique and not null; a null content has no records.  Other columns play no part.
    """
    archives = archives.select("archive", "content")
    kind = archives.schema["archive"].dataType.simpleString()
    records = materialize(archives.mapInArrow(_digests, f"archive {kind}, number int, digest string, size long"))
    large = records.filter(F.col("size") >= REVISIT_BYTES)
    last = large.groupBy("digest").agg(F.max(F.struct("archive", "number")).alias("last"), F.count("*").alias("n")).filter("n > 1")
    again = large.join(last, "digest").filter(F.struct("archive", "number") != F.col("last"))
    originals = again.groupBy("archive").agg(F.collect_list(F.struct("number", F.format_string(_ID.replace("{}", "%s"), "last.archive", "last.number").alias("original"))).alias("originals"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batch := next(batches := iter(batches), None)) is None:
            return
        with new_file(folder, ".warc.gz") as (uri, out):
            info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:file:%s>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
            offset = out.write(gzip.compress(info % uri.rpartition("/")[2].encode(), 4))
            while batch is not None:
                rows = []
                for archive, content, known in zip(*(batch.column(c) for c in ("archive", "content", "originals"))):
                    archive, known = archive.as_py(), {x["number"]: x["original"] for x in known.as_py() or []}
                    for number, record in enumerate(read_arc(content.as_py() or b"")):
                        # Each record is compressed by itself, so that it can be read alone.
                        size = out.write(gzip.compress(_warc_record(record, _ID.format(archive, number), known.get(number)), 4))
                        rows.append((archive, number, uri, offset, size))
                        offset += size
                types = [batch.schema.field("archive").type, pa.int32(), pa.string(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)]
                yield pa.RecordBatch.from_arrays(columns, ["archive", "number", "file", "offset", "length"])
                batch = next(batches, None)

    joined = archives.join(originals.hint("shuffle_hash"), "archive", "left")
    # Written at once: were the tasks to run again later, they would write other files.
    return materialize(joined.mapInArrow(write, f"archive {kind}, number int, file string, offset long, length long"))


def read_records(places: DataFrame) -> DataFrame:
    """Read WARC records back from ``places`` (archive, number, file, offset, length).

    Returns archive, number, ``uri``, ``date``, ``record_type``, ``payload_digest`` (bare
    hexadecimal SHA-1), ``payload_bytes`` (of the full payload, also for revisits, as their HTTP
    headers declare it) and ``refers_to`` (the archive of the record that a revisit repeats).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if place["file"] != opened:
                    opened, file = place["file"], open_file(place["file"])
                file.seek(place["offset"])
                head, _, block = gzip.decompress(file.read(place["length"])).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n") if "http" in fields.get("Content-Type", "") else (b"", b"", block[: int(fields["Content-Length"])])
                declared = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
                size = int(declared[1]) if fields["WARC-Type"] == "revisit" and declared else len(payload)
                refers = fields.get("WARC-Refers-To", "").removeprefix("<urn:arc-record:").rpartition(":")[0] or None
                rows.append((place["archive"], place["number"], fields.get("WARC-Target-URI"), fields["WARC-Date"], fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), size, refers))
            types = [batch.schema.field("archive").type, pa.int32(), *[pa.string()] * 4, pa.int64(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 8, types)]
            yield pa.RecordBatch.from_arrays(columns, ["archive", "number", "uri", "date", "record_type", "payload_digest", "payload_bytes", "refers_to"])

    kind = places.schema["archive"].dataType.simpleString()
    found = places.mapInArrow(read, f"archive {kind}, number int, uri string, date string, record_type string, payload_digest string, payload_bytes long, refers_to string")
    return found.withColumn("refers_to", F.col("refers_to").cast(kind))
