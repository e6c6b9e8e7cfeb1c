"""WARC archives of web pages with a Zstandard dictionary.

Each archive holds a dictionary built from its own records, embedded in a
leading skippable frame, and then every record as a frame of its own, so a
record can be read by itself and small pages still compress well. Pages whose
payload was archived before become revisit records that refer to the first.

Tasks write the archives themselves, through the file system named in the
path, under a temporary name that is replaced at the end; a repeated task
writes the same archives again. The table of archives comes from the tasks
that succeeded.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.tables import materialize, small_side

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Bytes of records, evenly spaced over an archive in pieces, from which its dictionary is built.
SAMPLE_BYTES = 2 << 20
PIECE_BYTES = 8 << 10
# Uncompressed bytes of one archive; a task holds one archive at a time.
ARCHIVE_BYTES = 32 << 20
LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """Response record of a page, or its revisit record when ``refers_to`` names the page with the same payload."""
    kind = "response" if refers_to is None else "revisit"
    uri = quote(url or "", safe="%/:=&?~#+!$,;'@()*[]") or f"urn:page:{page_id}"
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if refers_to is not None:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(headers, http + (payload if refers_to is None else b""))


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Dictionary from evenly spaced pieces of the records; None when there is too little to learn from."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    pieces = [(record, at) for record in records for at in range(0, len(record), PIECE_BYTES)]
    samples = [record[at : at + PIECE_BYTES] for record, at in pieces[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(path: str, records: list[bytes], date: str) -> int:
    """Write one archive, replacing it if it exists; returns its size in bytes."""
    info = _record(
        [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:archive:{path.rsplit('/', 1)[-1]}>"), ("WARC-Date", date),
         ("Content-Type", "application/warc-fields")],
        b"format: WARC File Format 1.1\r\n",
    )
    dictionary = build_dictionary(records)
    options = {}
    if dictionary:
        dictionary.precompute_compress(level=LEVEL)
        options["dict_data"] = dictionary
    compress = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, **options).compress
    system, name = _file_system(path)
    attempt = f"{name}.attempt-{TaskContext.get().taskAttemptId() if TaskContext.get() else 0}"
    with system.open_output_stream(attempt) as out:
        if dictionary:
            content = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for record in (info, *records):
            out.write(compress(record))
        size = out.tell()
    system.move(attempt, name)
    return size


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive."""
    system, name = _file_system(path)
    with system.open_input_file(name) as file:
        magic, length = struct.unpack("<II", file.read(8))
        options = {}
        if magic == DICTIONARY_FRAME:
            options["dict_data"] = zstandard.ZstdCompressionDict(file.read(length))
        else:
            file.seek(0)
        with zstandard.ZstdDecompressor(**options).stream_reader(file, read_across_frames=True) as stream:
            buffer = b""
            while True:
                while b"\r\n\r\n" not in buffer:
                    more = stream.read(1 << 16)
                    if not more:
                        if buffer:
                            raise ValueError(f"{path} ends within a record")
                        return
                    buffer += more
                head, _, buffer = buffer.partition(b"\r\n\r\n")
                lines = head.decode().split("\r\n")
                headers = dict(line.split(": ", 1) for line in lines[1:])
                need = int(headers["Content-Length"]) + 4
                parts, have = [buffer], len(buffer)
                while have < need:
                    more = stream.read(max(need - have, 1 << 16))
                    if not more:
                        raise ValueError(f"{path} ends within a record")
                    parts.append(more)
                    have += len(more)
                buffer = b"".join(parts)
                block, buffer = buffer[: need - 4], buffer[need:]
                yield headers, block


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns ``(path, records, bytes)``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest ``page_id`` becomes a response record and the others
    revisit records. A null payload is empty, a null address is replaced by the
    page's id. Other columns are ignored. Only archives in the returned table
    count: a task that was lost or repeated may leave others in the folder.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    first = known.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")
    )
    first = small_side(materialize(first.where("n > 1").select("digest", "first_id"), "repeated-payloads"))
    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    records = known.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, name = _file_system(folder)
    system.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, waiting, size = TaskContext.get(), 0, [], 0
        # a repeated task may meet its rows in another order, so each attempt has files of its own
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}"

        def flush() -> pa.RecordBatch:
            path = f"{folder}/{name}-{number:05d}.warc.zst"
            written = write_archive(path, waiting, date)
            return pa.RecordBatch.from_pydict({"path": [path], "records": [len(waiting)], "bytes": [written]})

        for batch in batches:
            for page_id, url, html, digest, refers in zip(*batch.columns):
                body = html.as_buffer().to_pybytes()
                waiting.append(page_record(page_id.as_py(), url.as_py(), body, digest.as_py(), refers.as_py(), date))
                size += len(waiting[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield flush()

    return materialize(records.mapInArrow(write, "path string, records long, bytes long"), "archives")


def read_pages(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read every page record of ``archives`` (``path``) back.

    Columns: ``page_id``, ``url``, ``payload`` (null for revisits, and for all
    without ``with_payload``), ``payload_bytes`` and ``payload_digest`` of the
    full payload, ``record_type`` and ``refers_to``. A response whose payload
    does not match its digest raises an error.
    """
    schema = (
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string,"
        " record_type string, refers_to long"
    )

    def number(record_id: str | None) -> int | None:
        text = (record_id or "").strip("<>").rpartition(":")[2]
        return int(text) if text.lstrip("-").isdigit() else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(",")]
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def made(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for headers, block in read_archive(path):
                    kind = headers["WARC-Type"]
                    if kind not in ("response", "revisit"):
                        continue
                    http, _, body = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response":
                        length = len(body)
                        if hashlib.sha256(body).hexdigest() != digest:
                            raise ValueError(f"{path}: payload of {headers['WARC-Record-ID']} is damaged")
                    else:
                        length = int(http.rpartition(b"Content-Length: ")[2])
                    page = number(headers["WARC-Record-ID"])
                    content = body if with_payload and kind == "response" else None
                    rows.append((page, headers["WARC-Target-URI"], content, length, digest, kind, number(headers.get("WARC-Refers-To"))))
                    size += len(body)
                    if len(rows) >= 5_000 or with_payload and size >= 8 << 20:
                        yield made(rows)
                        rows, size = [], 0
                if rows:
                    yield made(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)
