"""WARC archives with one Zstandard frame per record and a dictionary in front.

An archive starts with a skippable frame (magic number 0x184D2A5D) that holds the dictionary,
plain or itself compressed.  Each record follows as one frame, so a reader can start at any
frame and holds one record in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.sources.readers import read_table
from prepflow.workspace import fresh_dir

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
READ_BYTES = 1 << 20
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, error string"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(lines: list[tuple[str, str | None]]) -> bytes:
    return b"".join(f"{k}: {v}\r\n".encode() for k, v in lines if v is not None) + b"\r\n"


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that refers to another record.

    A revisit keeps the response's HTTP headers, and with them the length of the payload.
    """
    http = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))])
    block = http if refers_to else http + payload
    head = _headers([
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if uri is None else quote(uri, safe="!#$%&'()*+,/:;=?@[]~")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", refers_to and f"<{refers_to}>"),
        ("WARC-Profile", refers_to and REVISIT_PROFILE),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ])
    return b"WARC/1.1\r\n" + head + block + b"\r\n\r\n"


def _parse_headers(head: bytes) -> dict[str, str]:
    found = {}
    for line in head.split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon or not name.strip():
            raise ValueError("a header line has no name")
        found.setdefault(name.strip().lower().decode("latin-1"), value.strip().decode("utf-8", "replace"))
    return found


def parse_record(record: bytes) -> dict:
    """Take a record apart; ``ValueError`` if its headers, lengths or digest are wrong."""
    first, _, rest = record.partition(b"\r\n")
    if first not in VERSIONS:
        raise ValueError("the record does not start with a WARC version")
    head, gap, body = rest.partition(b"\r\n\r\n")
    if not gap:
        raise ValueError("the headers do not end")
    headers = _parse_headers(head)
    missing = [h for h in ("warc-type", "warc-record-id", "warc-date", "content-length") if h not in headers]
    if missing:
        raise ValueError(f"missing headers: {', '.join(missing)}")
    length = headers["content-length"]
    if not length.isdecimal() or len(body) != int(length) + 4 or body[-4:] != b"\r\n\r\n":
        raise ValueError("the block is not as long as Content-Length says")
    http, _, payload = body[:-4].partition(b"\r\n\r\n")
    kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = len(payload)
    if kind == "revisit":
        stated = _parse_headers(http.partition(b"\r\n")[2]).get("content-length", "")
        size = int(stated) if stated.isdecimal() else None
    elif digest and digest != payload_digest(payload):
        raise ValueError("the payload does not have the stated digest")
    plain = lambda name: headers[name].strip("<>") if name in headers else None
    return {
        "record_id": plain("warc-record-id"), "record_type": kind, "target_uri": headers.get("warc-target-uri"),
        "refers_to": plain("warc-refers-to"), "payload_digest": digest, "payload_bytes": size, "payload": payload,
    }


def write_dictionary(archive: BinaryIO, dictionary: bytes) -> None:
    """Put a dictionary in front of an archive as a skippable frame."""
    archive.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)


def read_records(archive: BinaryIO) -> Iterator[bytes]:
    """Decode the records of an archive one by one, with the dictionary in front if it has one."""
    held = archive.read(8)
    options = {}
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_MAGIC:
        dictionary = archive.read(struct.unpack("<I", held[4:])[0])
        if dictionary.startswith(FRAME_MAGIC):
            dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
        options, held = {"dict_data": zstandard.ZstdCompressionDict(dictionary)}, b""
    decompressor = zstandard.ZstdDecompressor(**options)
    while held := held or archive.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not held:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(held))
            held = frame.unused_data if frame.eof else archive.read(READ_BYTES)
        yield b"".join(parts)


def _writer(folder: str, dictionary: bytes, archive_bytes: int, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, **options)
        out, name, n, done = None, "", 0, []

        def close() -> None:
            done.append((name, n, out.tell()))
            out.close()

        for batch in batches:
            for row in zip(*(c for c in batch.columns)):
                record_id, uri, payload, refers_to = (v.as_py() for v in row)
                if out is None:
                    name, n = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    if dictionary:
                        write_dictionary(out, dictionary)
                payload = payload or b""
                out.write(compressor.compress(record_bytes(record_id, uri, payload, payload_digest(payload), refers_to, date)))
                n += 1
                if out.tell() >= archive_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["archive", "records", "bytes"])

    return run


def train_dictionary(payloads: DataFrame, column: str = "payload", samples: int = 400, sample_bytes: int = 8192, size: int = 32768) -> bytes:
    """Train a compression dictionary on the starts of about ``samples`` payloads, picked at random.

    Returns no bytes when the payloads are too few or too short to learn from.
    """
    share = samples / max(1, payloads.count())
    picked = payloads.where(F.rand(7) < share).select(F.col(column).cast("binary").substr(1, sample_bytes).alias("start"))
    starts = [bytes(r.start) for r in picked.where("length(start) > 0").limit(2 * samples).collect()]
    try:
        return zstandard.train_dictionary(size, starts).as_bytes() if len(starts) >= 16 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(records: DataFrame, folder: str, date: str, dictionary: bytes = b"", archive_bytes: int = 256 << 20) -> None:
    """Write ``records`` as WARC archives into the new folder ``folder``.

    ``records`` has ``record_id`` (a URI), ``target_uri``, ``payload`` (binary; NULL as empty) and
    ``refers_to`` (the record that holds the same payload; NULL for a response).  ``dictionary``
    stands in front of every archive, unless it is empty.  Each task writes its own archives and
    starts another one beyond ``archive_bytes``.  The table
    ``manifest`` beside them lists the archives of the tasks that succeeded; files that a lost
    task leaves are not in it.  No records give a manifest without rows.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = records.select("record_id", "target_uri", "payload", "refers_to")
    write = _writer(folder, dictionary, archive_bytes, date)
    rows.mapInArrow(write, "archive string, records long, bytes long").write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archives that ``write_archives`` left in ``folder``, a row per record.

    A record with wrong headers, lengths or digest gives a row with ``error`` set and the rest
    NULL; so does an archive that breaks off, after its good records.  Without ``payloads`` the
    column ``payload`` stays NULL; lengths and digests are checked all the same.
    """
    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
    schema = pa.schema(list(zip(names, types)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as archive:
                records = read_records(archive)
                while True:
                    try:
                        record = next(records, None)
                        if record is None:
                            break
                        row = parse_record(record)
                    except (ValueError, zstandard.ZstdError) as e:
                        row = {"error": str(e)}
                    if not payloads:
                        row.pop("payload", None)
                    rows.append(row | {"archive": name})
                    held += len(row.get("payload") or b"") + 200
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = spark.read.parquet(f"{folder}/manifest").select("archive")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(run, RECORD_COLUMNS)


def pages_to_records(pages: DataFrame, id_column: str, url_column: str, payload_column: str, least_bytes: int = 0) -> DataFrame:
    """Records of pages: of equal payloads the page with the largest id is the response.

    Payloads under ``least_bytes`` are always responses.  Pages without an id are responses too,
    and repeated ids give repeated records.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("_id"), F.col(url_column).alias("target_uri"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("_digest", F.sha1("payload"))
    latest = rows.groupBy("_digest").agg(F.max("_id").alias("_latest"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    other = (F.col("_latest") != F.col("_id")) & (F.length("payload") >= least_bytes)
    return rows.join(latest, "_digest").select(
        name("_id").alias("record_id"), "target_uri", "payload", F.when(other, name("_latest")).alias("refers_to")
    )


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the archives back: size, digest and kind of each page's record."""
    archives, pages = fresh_dir(spark, "warc"), read_table(spark, folder, "pages")
    records = pages_to_records(pages, "page_id", "url", "html")
    write_archives(records, archives, "2024-01-01T00:00:00Z", train_dictionary(pages, "html"))
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, archives, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "archive", "error",
    )
