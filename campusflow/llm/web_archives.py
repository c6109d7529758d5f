"""Web archives (WARC): written as one gzip stream a file, rewritten so that every record can be read on its own.

Spark writes an archive as a single gzip stream, as many crawlers do; to get at a record, all before it must be
inflated. ``split_archives`` inflates each file once and compresses every record by itself. The result is still a
valid archive, and an index beside it tells each record's place. Archives are opened where they lie, on any file
system that pyarrow knows, and are read and written piece by piece, so memory follows the longest record alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.graph import evened

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = "archive string, offset long, length long, record_id string"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_PAGE = "<urn:page:%s>"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text in upper-case base32, as archives state it."""
    hexes = F.sha1(payload)
    # five hexadecimal digits make four letters
    parts = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(F.substring(hexes, i * 5 + 1, F.lit(5)), 16, 10).cast("int"))
    letters = F.transform(parts, lambda n: F.concat(*[F.substring(F.lit(BASE32), F.expr("1") + F.pmod(F.floor(n / (1 << shift)), F.lit(32)).cast("int"), F.lit(1)) for shift in (15, 10, 5, 0)]))
    return F.array_join(letters, "")


def archive_records(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One archive record (column ``record``) for each row of ``pages`` (page_id, url, html); other columns are ignored.

    Of pages with equal html of ``least_bytes`` or more, that with the largest page_id is stored as a response; the
    others become revisits that refer to it and hold no payload. A null html is an empty one. A page without an id
    is always a response. ``date`` is the time of the crawl.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    ids = rows.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest").distinct()
    shared = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = ids.join(evened(shared), "digest").where("page_id < refers_to")
    rows = rows.join(revisits, ["page_id", "digest"], "left")
    end, size = "\r\n", F.octet_length("payload")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "), size, F.lit(end + end))
    again = F.col("refers_to").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    own = F.coalesce(F.format_string(_PAGE, "page_id"), F.format_string("<urn:sha1:%s>", "digest"))
    uri = F.coalesce(F.nullif(F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), F.lit("")), F.regexp_replace(own, "[<>]", ""))
    head = F.concat(
        F.lit("WARC/1.1"), F.lit(f"{end}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"{end}WARC-Record-ID: "), own, F.lit(f"{end}WARC-Date: {date}{end}WARC-Target-URI: "), uri,
        F.lit(f"{end}WARC-Payload-Digest: sha1:"), "digest",
        F.when(again, F.concat(F.lit(f"{end}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{end}WARC-Refers-To: "), F.format_string(_PAGE, "refers_to"))).otherwise(""),
        F.lit(f"{end}Content-Type: application/http; msgtype=response{end}Content-Length: "), F.octet_length(block), F.lit(end + end))
    return rows.select(F.concat(head, block).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write ``record`` texts to archives below ``folder``, each file one gzip stream."""
    records.select("record").write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(folder)


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def _head(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str]]:
    """The next lines up to an empty one, as they are and as fields by lower-case name."""
    lines = [stream.readline()]
    while lines[-1].strip():
        lines.append(stream.readline())
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in fields}


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Head, its fields and block of each record of an archive."""
    while start := stream.readline():
        if not start.strip():
            continue  # the lines between two records
        if not start.startswith(b"WARC/"):
            raise ValueError(f"no archive record starts with {start[:40]!r}")
        rest, fields = _head(stream)
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError(f"the archive ends within record {fields.get('warc-record-id')}")
        yield start + rest, fields, block


def split_archives(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Rewrite all ``*.gz`` archives of ``folder`` to ``target`` with a gzip member for each record.

    Beside each archive lies its index, one JSON line a record; all of them are returned (see ``archive_index``). A
    file comes into place whole, so a task that runs again, or twice at a time, does no harm. An archive that breaks
    off raises an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                store, path = _opened(source)
                name = re.sub(r"(\.txt|\.warc)?\.gz$", "", posixpath.basename(path)) + "-" + hashlib.sha1(source.encode()).hexdigest()[:8]
                out, root = _opened(target)
                part, places, offset = f"{root}/_{uuid.uuid4().hex}", [], 0
                with store.open_input_stream(path, compression=None) as raw, out.open_output_stream(part, compression=None) as to:
                    for head, fields, block in _records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                        member = gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)
                        to.write(member)
                        places.append({"offset": offset, "length": len(member), "record_id": fields.get("warc-record-id")})
                        offset += len(member)
                out.move(part, f"{root}/{name}.warc.gz")
                with out.open_output_stream(part, compression=None) as to:
                    to.write("".join(json.dumps(place) + "\n" for place in places).encode())
                out.move(part, f"{root}/{name}.warc.gz.index")
                yield pa.RecordBatch.from_pydict({"n": pa.array([len(places)], pa.int64())})

    store, root = _opened(target)
    store.create_dir(root)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    files.mapInArrow(run, "n long").agg(F.sum("n")).collect()
    return archive_index(spark, target)


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record of the archives in ``folder`` lies: archive, offset and length of its gzip member, record_id.

    Partitions follow the size of the archives, not of their indexes, and so does what ``read_records`` makes of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("path").to_pylist():
                store, path = _opened(archive)
                with store.open_input_stream(f"{path}.index", compression=None) as lines:
                    places = [json.loads(line) for line in io.BufferedReader(lines)]
                columns = [pa.array([archive] * len(places), pa.string())] + [pa.array([p[c] for p in places], t) for c, t in (("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["archive", "offset", "length", "record_id"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")
    return files.mapInArrow(run, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """The records at the places that ``index`` names (archive, offset, length), each inflated on its own.

    Returns record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes and payload. Digest and size
    are those of the payload; a revisit has none of its own and states those of the response that it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        name, file, rows, size = None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if archive != name:
                    if file:
                        file.close()
                    store, path = _opened(archive)
                    name, file = archive, store.open_input_file(path)
                for _, fields, block in _records(io.BytesIO(gzip.decompress(file.read_at(length, offset)))):
                    body = io.BytesIO(block)
                    _, http = _head(body) if fields.get("content-type", "").startswith("application/http") else (b"", {})
                    payload = None if fields["warc-type"] == "revisit" else body.read()
                    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    digest = stated if payload is None else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest, int(http.get("content-length", 0)) if payload is None else len(payload), payload))
                    size += len(block)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
        if file:
            file.close()

    return index.select("archive", "offset", "length").mapInArrow(run, RECORD)


def page_id(record_id: str) -> Column:
    """The page whose record has the id in column ``record_id``; null for other records."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
